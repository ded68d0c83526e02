"""Streaming jobs over arrival files, resumed across runs, against batch results."""

from pyspark.sql import functions as F

from compare import spark_rows
from table_folders import data_dir
from quillspark.operators import captures as cap
from quillspark.sources.tables import load
from quillspark.streaming.capture_streams import CaptureStreamJobs, story_texts
from quillspark.plans.capture_reports import every_story_text


def test_capture_streams_resume_and_match_batch(spark, tmp_path):
    captures = load(spark, data_dir("sf0.01"), "captures")
    mid = captures.agg(F.percentile_approx("page_id", 0.5)).first()[0]
    arrivals = str(tmp_path / "arrivals")
    # First wave: the older half of the deliveries, in three files.
    captures.filter(F.col("page_id") < mid).repartition(3).write.parquet(f"{arrivals}/wave=1")
    root = str(tmp_path / "jobs")
    first = CaptureStreamJobs(spark, arrivals, root, max_files_per_trigger=1)
    first.dedup_deliveries()
    first.validate()
    first.latest_per_url()
    # Second wave: the rest, plus late repeats of some first-wave deliveries.
    repeats = captures.filter(F.col("page_id") < mid).orderBy("page_id").limit(25)
    captures.filter(F.col("page_id") >= mid).unionByName(repeats).repartition(2).write.parquet(
        f"{arrivals}/wave=2"
    )
    jobs = CaptureStreamJobs(spark, arrivals, root, max_files_per_trigger=1)
    deduped = jobs.dedup_deliveries()
    everything = captures.unionByName(repeats)

    assert deduped.count() == deduped.select("page_id").distinct().count()
    assert spark_rows(deduped.select("page_id", "url", "fetched_at")) == spark_rows(
        captures.select("page_id", "url", "fetched_at").distinct()
    )
    clean, quarantine = jobs.validate()
    _, batch_quarantine = cap.validate_captures(everything)
    assert spark_rows(quarantine) == spark_rows(batch_quarantine)
    assert clean.count() == clean.select("page_id").distinct().count()
    latest = jobs.latest_per_url()
    batch_latest = cap.latest_capture_per_url(everything).select(
        "url", "page_id", "fetched_at", "has_html", "captures"
    )
    assert spark_rows(latest) == spark_rows(batch_latest)


def test_story_stream_equals_batch_extraction(spark):
    captures = load(spark, data_dir("odd"), "captures")
    streamed = story_texts(captures)
    assert spark_rows(streamed.select("page_id", "url", "text")) == spark_rows(
        every_story_text(captures).select("page_id", "url", "text")
    )
