"""The corpus operators applied to whole tables: functions of (spark, tables_dir).

``tables_dir`` holds ``documents``, ``benchmark``, ``embeddings`` and ``pages``
as ``<name>.parquet``. Every query reads its whole table and returns the full
result in a compact form: ids, counts, spans and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_job
from ..sources.tables import table_path
from . import decontaminate, divergence, embeddings, langid, licences, packing, pii, simhash, substrings, tokens, url_rules


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@table_job
def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents whose fingerprints differ in at most 3 bits."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", simhash.hex_digits(F.col("bits")).alias("fingerprint"), "component_id")


@table_job
def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of the benchmark."""
    found = decontaminate.benchmark_overlap(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


@table_job
def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _read(spark, tables_dir, "documents")
    model = langid.train(docs.filter(~langid.held_out()))
    return langid.identify(docs, model).select("doc_id", F.coalesce(langid.held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


@table_job
def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the checked kinds, and all spans."""
    found = pii.find_spans(_read(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", _is_base(kind))).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def _is_base(kind: str):
    return lambda span: span["base"] & (span["kind"] == kind)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@table_job
def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 2048 tokens."""
    return packing.pack(_read(spark, tables_dir, "documents"), tokenizer_path or tokenizer_file())


@table_job
def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 200 that occur elsewhere."""
    return substrings.remove_repeated(_read(spark, tables_dir, "documents"), length=200)


@table_job
def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of vectors with the same label, at a cosine of 0.93 or more."""
    return embeddings.near_duplicates(_read(spark, tables_dir, "embeddings"), min_cosine=0.93)


@table_job
def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return licences.scan(_read(spark, tables_dir, "documents"))


@table_job
def token_counts(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return tokens.count_tokens(_read(spark, tables_dir, "documents"), vocabulary_path or tokenizer_file("piece_bpe_32k.model"))


# The rules of this report; a longer list would come from a table.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '(?s)^.*?://(.*)$', 1) AS rest FROM pages
), split AS (
    SELECT page_id, lower(regexp_extract(rest, '^[^/?#]*')) AS host, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM parts
), rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), fitting AS (
    SELECT page_id, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
           arg_max(rule_verdict, length(rule_host || rule_path)) AS verdict
    FROM split JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM split LEFT JOIN fitting USING (page_id)
"""


@table_job
def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rule that fits its URL best."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(_read(spark, tables_dir, "pages"), rules)


@table_job
def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's wording differs from other sources in the same language, and by which terms."""
    return divergence.source_divergences(_read(spark, tables_dir, "documents"), min_docs=3, top=200)
