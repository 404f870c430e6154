"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import job_dir


def _written(edges: DataFrame) -> DataFrame:
    """Each step is written to the shared folder, so its lineage stays short and survives lost executors."""
    path = job_dir(edges.sparkSession, "components")
    edges.write.option("compression", "zstd").parquet(path)
    return edges.sparkSession.read.parquet(path)


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with the lowest neighbour of u, itself included, as ``low``."""
    return pairs.join(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every higher neighbour of a node on the node's lowest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_lowest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its lower neighbours on the lowest of them. Edges point downwards (u > v)."""
    found = _with_lowest(edges)
    moved = found.filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return found.select("u", F.col("low").alias("v")).union(moved).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge to another node, as ``(node, root)``.

    ``edges`` has two columns of one orderable type; direction, repeats and loops don't matter.
    ``root`` is the lowest node of the component. The edge set never grows, and hubs are
    aggregated before they are joined.
    """
    a, b = edges.columns
    edges = _written(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct())
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen, edges = mark, _written(_small_star(_large_star(edges)))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
