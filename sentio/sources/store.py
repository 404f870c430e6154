"""Parquet table writes, snapshots, and keyed tables that take updates.

A keyed table is plain Parquet, partitioned by a hash of the key. A merge rewrites only the
partitions in which rows are new or changed, by Spark's dynamic partition overwrite. The rows to
write are staged first, so a merge that dies while it swaps partitions is finished by the next one.
A snapshot table is a row of folders ``v<number>``; the newest finished one is in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The partition column of keyed tables.
BUCKET = "key_bucket"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet table at ``path`` (never overwriting) and return the path."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshots(spark: SparkSession, target: str) -> list[str]:
    """Completed snapshot folders of ``target``, oldest first."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(name)
    return [f"{target.rstrip('/')}/{n}" for n in sorted(done)]


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The newest completed snapshot of ``target``."""
    snaps = snapshots(spark, target)
    if not snaps:
        raise FileNotFoundError(f"no snapshot under {target}")
    return spark.read.parquet(snaps[-1])


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the keyed table at ``target``."""
    return spark.read.parquet(target).drop(BUCKET)


def _swap_buckets(spark: SparkSession, target: str, staged: str) -> None:
    """Put the staged buckets in place of the table's own; doing it twice changes nothing."""
    (spark.read.parquet(staged).hint("rebalance", BUCKET).write.partitionBy(BUCKET).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(target))
    fs, done = _fs(spark, f"{staged}/_APPLIED")
    fs.create(done).close()


def merge_by_key(spark: SparkSession, target: str, updates: DataFrame, key: str, buckets: int = 64) -> list[int]:
    """Upsert ``updates`` into the keyed table at ``target``; returns the hash buckets that were rewritten.

    Rows of ``updates`` replace the table's rows with the same key and new keys are added; copies of
    a key within ``updates`` count once. A null key is a key like any other. Buckets without a new or
    changed row aren't touched, so merging the same rows again writes nothing. ``buckets`` counts
    when the table is made: choose it so that one bucket is a few files. One merge runs at a time.
    """
    target = target.rstrip("/")
    if _is_file(spark, f"{target}/_layout/_SUCCESS"):
        buckets = spark.read.parquet(f"{target}/_layout").first()["buckets"]
        fs, root = _fs(spark, f"{target}/_merges")
        left = [f"{target}/_merges/{f.getPath().getName()}" for f in (fs.listStatus(root) if fs.exists(root) else [])]
        for staged in left:
            if _is_file(spark, f"{staged}/_SUCCESS") and not _is_file(spark, f"{staged}/_APPLIED"):
                _swap_buckets(spark, target, staged)
    else:
        spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(f"{target}/_layout")
    run = uuid.uuid4().hex
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    # The updates are read several times below; stage them once so every read sees the same rows.
    staged = write_parquet(updates.dropDuplicates([key]).withColumn(BUCKET, bucket), f"{target}/_updates/{run}")
    updates, changed = spark.read.parquet(staged), spark.read.parquet(staged)
    fs, root = _fs(spark, target)
    filled = any(f.getPath().getName().startswith(f"{BUCKET}=") for f in fs.listStatus(root))
    if filled:
        met = [r[0] for r in updates.select(BUCKET).distinct().collect()]  # at most ``buckets`` numbers
        current = spark.read.parquet(target).select(updates.columns).filter(F.col(BUCKET).isin(met))
        changed = updates.subtract(current)
    touched = sorted(r[0] for r in changed.select(BUCKET).distinct().collect())
    if not touched:
        return []
    merged = updates.filter(F.col(BUCKET).isin(touched))
    if filled:
        old, new = current.filter(F.col(BUCKET).isin(touched)), merged.select(F.col(key).alias("__key"))
        merged = old.join(new, old[key].eqNullSafe(new["__key"]), "left_anti").unionByName(merged)
    _swap_buckets(spark, target, write_parquet(merged, f"{target}/_merges/{run}"))
    return touched


def move_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder this run wrote to its final name, creating parent folders."""
    fs, s = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path``."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def partition_folders(spark: SparkSession, root: str, column: str) -> dict[str, str]:
    """``{value: folder}`` of the ``column=value`` folders directly under ``root``."""
    fs, r = _fs(spark, root)
    out = {}
    for st in fs.listStatus(r):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{column}="):
            out[name.split("=", 1)[1]] = f"{root.rstrip('/')}/{name}"
    return out
