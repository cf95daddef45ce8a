"""Session settings the jobs rely on, and where jobs may write their outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every bucket in this library (day, Monday week, calendar month) is a UTC calendar unit,
    so date derivations must not depend on the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is the storage every executor can reach; jobs write their durable
    outputs and lineage-cutting snapshots below it. Raises when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared root for one run of ``job``; never reused."""
    return f"{shared_root(spark)}/seiscope/{job}/{uuid.uuid4().hex}"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "seiscope") -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def spread_rows(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work (JSON parsing, text analysis) at least one task per core.

    A small table stored as one file arrives as one partition, and its parsing would run on one
    core. When the input has fewer partitions than the session's default parallelism, the rows
    are spread round-robin over that many; a large input already has more partitions than cores
    and passes through unchanged, with no shuffle. Filters and column pruning still reach the
    scan through the repartition.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if current < target else df
