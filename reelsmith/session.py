"""Session helpers: sensible defaults and the shared folder for intermediate data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Adaptive execution: coalesce small shuffle partitions, split skewed join partitions,
    # and pick broadcast joins from measured sizes rather than estimates.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Aim for shuffle partitions and file splits of a few hundred MB, which fit executor
    # memory with room for the rating aggregates' hash maps and keep task counts sane at scale.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(master: str | None = None, app_name: str = "reelsmith", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    ANSI mode is required: the strict catalog conversions rely on casts that
    raise on malformed text.  Session time zone UTC keeps epoch conversions and
    date literals independent of the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables, from ``spark.checkpoint.dir``.

    Stand-in files, staged pieces and streaming checkpoints go below it, so
    that every executor can read them and they survive the loss of one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/reelsmith/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and kept below :func:`shared_dir` as Parquet, which takes a fraction of a checkpoint's room."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: As a limit of bytes this means none; rows are then not measured one by one, which takes longer than sending short ones.
ANY_SIZE = 2**31 - 1


@contextmanager
def python_batches(spark: SparkSession, most_bytes: int = ANY_SIZE, most_rows: int | None = None) -> Iterator[None]:
    """Hand Python workers about ``most_bytes`` or ``most_rows`` at a time, but at least a row, in the jobs that run inside.

    For tables with rows of a megabyte or more: a worker holds a whole batch, and so does the executor that sends it.
    """
    limits = {"spark.sql.execution.arrow.maxBytesPerBatch": most_bytes}
    if most_rows is not None:
        limits["spark.sql.execution.arrow.maxRecordsPerBatch"] = most_rows
    before = {name: spark.conf.get(name) for name in limits}
    for name, limit in limits.items():
        spark.conf.set(name, limit)
    try:
        yield
    finally:
        for name, limit in before.items():
            spark.conf.set(name, limit)
