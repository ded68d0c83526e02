"""Lossy ASCII text cleaning as native Spark expressions.

The stores keep biographies, firm names and story bodies in a cleaned form:
every run of whitespace or non-ASCII characters becomes one space and the
ends are trimmed. "Whitespace" is what Python's ``str.split()`` splits on in
the ASCII range: code points 9-13 and 28-32. Other control characters (0-8 and
127) are kept. NULL stays NULL and ``''`` stays ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of code points 9-13, 28-32 or above 127: the complement of the kept set.
DIRTY_RUN = r"[^\x00-\x08\x0E-\x1B\x21-\x7F]+"

# Any white space, line ends and separators of other scripts included; goes inside brackets.
WHITE_SPACE = r"\s\p{Z}\x1C-\x1F\x85"


def trim_white_space(c: Column) -> Column:
    return F.regexp_replace(c, rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")


def clean_text(c) -> Column:
    """Collapse whitespace and non-ASCII runs to one space, then trim spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(F.regexp_replace(col, DIRTY_RUN, " "), F.lit(" "))


def normalize_text(df: DataFrame, columns) -> DataFrame:
    """Clean the given string columns of ``df`` in place."""
    return df.withColumns({c: clean_text(c) for c in columns})


def value_digest(c) -> Column:
    """Digest of the cleaned text, to compare long values without moving them."""
    return F.md5(clean_text(c).cast("binary"))
