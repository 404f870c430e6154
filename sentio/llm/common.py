"""Helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir


# Texts run from one word to megabytes, so batches for Python are bounded by bytes, not only by rows.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send at most BATCH_BYTES to Python at once, unless the session's limit is lower still."""
    limit = int(spark.conf.get(_BATCH_SETTING).rstrip("b"))
    if not 0 < limit <= BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return the stored table.

    It is computed a single time however often it is read, and a lost executor costs a
    re-read instead of the computation. The session's batches for Python are bounded first.
    """
    bound_batches(df.sparkSession)
    path = job_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds the objects of few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
