"""Spark session helpers.

All computations in this package interpret timestamps in UTC, so every job
works in a session whose time zone is UTC.  JSON objects that repeat a key
keep its last value, as common JSON readers do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "storelens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for this package.

    Adaptive query execution re-plans joins and coalesces partitions at run
    time; skewed join partitions are split.  RocksDB keeps streaming state
    off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def ensure_utc(spark: SparkSession) -> None:
    """Make the session interpret and truncate timestamps in UTC and read a
    repeated JSON key as its last value."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; jobs that write tables, stream
    checkpoints or cut lineage need it.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        pass
    if not value and context is not None:
        value = context.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
    # DataFrame.checkpoint() reads the SparkContext setting.
    if context is not None and context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(value)
    return value.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint folder for one run of ``job``."""
    return f"{checkpoint_dir(spark)}/storelens/{job}/{uuid.uuid4().hex}"


def run_concurrently(jobs: dict, max_workers: int = 6) -> dict:
    """Run independent Spark actions from several threads so their stages
    share the cluster; return each job's result, or the exception it raised,
    by name.

    Used for work on unrelated tables, where one table's small stages would
    otherwise leave most executors idle.
    """
    from concurrent.futures import ThreadPoolExecutor
    outcomes = {}
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        for name, future in futures.items():
            try:
                outcomes[name] = future.result()
            except Exception as exc:
                outcomes[name] = exc
    return outcomes


def failures(outcomes: dict) -> dict:
    return {name: v for name, v in outcomes.items() if isinstance(v, Exception)}
