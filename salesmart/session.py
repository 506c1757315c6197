"""Spark session helpers shared by the jobs and the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution (runtime
# broadcast conversion, skew-join splitting, partition coalescing) and ANSI
# arithmetic so that bad casts and overflows fail instead of turning NULL.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.scheduler.mode": "FAIR",
}


def build_session(master: str = "local[*]", app: str = "salesmart",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder used for checkpoints and job-owned tables.

    Taken from the context's checkpoint directory or the
    ``spark.checkpoint.dir`` setting. Only a local-mode session with neither
    set gets a fresh temporary folder; a cluster session must name a shared
    folder, because a machine-local one would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="salesmart-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from a small thread pool.

    Each task is a no-argument callable that triggers its own jobs; Spark
    schedules jobs from different threads side by side, so several small
    tables are written at once instead of one after another. Returns the
    results by task name and re-raises the first failure.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(max_workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def default_partitions(spark: SparkSession) -> int:
    """Partition count for explicit range repartitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
