"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and works on all of
them. Its result is written as Parquet in the shared working folder and read
back, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm import decontaminate, langid, packing, pii, simhash
from quillspark.llm.queries import tokenizer_file
from quillspark.llm.storage import numbered, written
from quillspark.session import prepare_session
from quillspark.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in."""
    prepare_session(spark)
    return langid.keep_known(docs, langid.train(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, if any has one."""
    prepare_session(spark)
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, "_row", shingle_words=3, max_bits=3)
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    prepare_session(spark)
    rows = numbered(docs)
    found = decontaminate.benchmark_overlap(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), "_row")
    return rows.join(found.filter("n_hit > 0").select("_row"), "_row", "left_anti").select(docs.columns)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks; ``n_chars`` follows the new text."""
    prepare_session(spark)
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    prepare_session(spark)
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("personal_data", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    prepare_session(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
