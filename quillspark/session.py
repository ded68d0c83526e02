"""Session settings and the shared working folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster). ``work_dir`` reads it from the session; ``build_session`` sets one
only when the caller passes it, as tests do.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (skew splitting
# and partition coalescing at run time) and modest Arrow batches, since one
# captured page can be tens of kilobytes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    # Streams that remember every id keep them on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[8]", app: str = "quillspark", checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings of RECOMMENDED_CONF to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    When neither is set and the session runs in local mode (one machine, as
    in tests), a fresh folder of this run is used. On a cluster the setting
    must name a shared file system, so a missing one is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="quillspark-ckpt-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write state need a shared folder"
        )
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def prepare_session(spark: SparkSession) -> None:
    """Settings a job relies on: UTC, adaptive execution, a checkpoint folder."""
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)


def table_job(fn):
    """Marks a job over a table folder, called as ``fn(spark, tables_dir, ...)``.

    The session is prepared before the plan is built, so every job sees UTC
    dates and has a checkpoint folder to cut lineage or keep stream state.
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs):
        prepare_session(spark)
        return fn(spark, tables_dir, *args, **kwargs)

    return run


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
            "spark.checkpoint.dir", None
        )
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write state need a shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
