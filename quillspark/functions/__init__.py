"""Native Spark column expressions for cleaning, links, dates and ids."""
