"""Fixed schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

CAPTURES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", S),
        T.StructField("html", S),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

START_PAGES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", S)])

START_FILES = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("content", S)])

AUTHOR_COLUMNS = ["url", "name", "followers", "picture", "user_id", "since", "description", "firm_name"]
AUTHORS = T.StructType([T.StructField(c, S) for c in AUTHOR_COLUMNS])

ARTICLE_COLUMNS = ["id", "url", "title", "update_date", "author_url", "text", "seen_on"]
ARTICLES = T.StructType(
    [T.StructField(c, S) for c in ARTICLE_COLUMNS[:-1]] + [T.StructField("seen_on", T.DateType())]
)

PENDING = T.StructType([T.StructField("url", S), T.StructField("kind", S)])

REJECTS = T.StructType(
    [
        T.StructField("url", S),
        T.StructField("stage", S),
        T.StructField("pos", T.IntegerType()),
        T.StructField("error", S),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", S),
        T.StructField("reason", S),
        T.StructField("deliveries", T.LongType()),
    ]
)
