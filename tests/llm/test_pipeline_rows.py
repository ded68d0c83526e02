"""Stages of the corpus pipeline on rows without an id and with repeated ids."""

import corpus_pipeline


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    # Invented texts and addresses.
    passage = "seven green lamps stood quietly beside the old river house tonight"
    rows = [(None, "write to a@b.org"), (3, "call c@d.org or e@f.org"), (3, "none here 12"), (None, passage), (4, "so " + passage),
            (5, "the very same words again"), (5, "the very same words again"), (None, "the very same words again"), (None, "only here"), (None, "only here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) AS n_chars")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = lambda df: sorted(((r.doc_id or 0, r.text) for r in df.collect()))
    assert texts(corpus_pipeline.redacted(spark, docs.limit(3), "")) == [(0, "write to <EMAIL>"), (3, "call <EMAIL> or <EMAIL>"), (3, "none here 12")]
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert clean.count() == 8 and clean.filter(f"contains(text, '{passage}')").count() == 0
    assert texts(corpus_pipeline.one_of_each_group(spark, docs.filter("text LIKE '%again' OR text LIKE 'only%'"), "")) == [
        (0, "only here"), (5, "the very same words again")]
