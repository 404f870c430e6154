"""Session-level helpers: shared work folders, size-checked broadcasts, input spreading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables at or below this many rows are broadcast; larger ones are shuffled.
BROADCAST_MAX_ROWS = 200_000

# Driver-side lookups (label lists, lexicons, rule sets) must stay this small.
DRIVER_MAX_ROWS = 100_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the session names none (local runs and tests), a fresh folder is made
    and registered as the checkpoint folder, so later calls agree on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="sentio-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/sentio/{job}/{uuid.uuid4().hex}"


def bounded_rows(df: DataFrame, limit: int = DRIVER_MAX_ROWS, what: str = "table") -> list:
    """Collect a small lookup table, failing if it holds more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; too large to hold on the driver")
    return rows


def small_side(df: DataFrame, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast if it has at most ``limit`` rows, else leave it to a shuffle join."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def materialize(df: DataFrame, name: str, expr) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    A filter on a projected column is pushed below the projection by inlining
    the expression, which would rerun an expensive expression (a regex chain,
    a parse) once per reference. Producing the value through a one-element
    ``explode`` (a Generate node) stops that push, on batch and streaming
    plans alike.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def spread(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than cores.

    Small tables stored as one row group are read by a single task; the
    regex-heavy cleaning then runs on one core. Large inputs already have many
    partitions and are returned untouched, so no shuffle is added at scale.
    """
    spark = spark or df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
