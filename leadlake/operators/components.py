"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is looked up in a broadcast table, so that its
# rows stay where they are instead of meeting in one task.
HUB_ROWS = 1000


def with_lowest(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the smallest ``value`` among the rows with the same ``key``; rows without a key are dropped."""
    lowest = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(name), F.count(F.lit(1)).alias("_rows"))
    hubs = F.broadcast(lowest.where(F.col("_rows") > HUB_ROWS).drop("_rows"))
    others = lowest.where(F.col("_rows") <= HUB_ROWS).drop("_rows")
    return rows.join(hubs, key).unionByName(rows.join(hubs, key, "left_anti").join(others, key))


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Add ``low``, the smallest neighbour of ``u`` or ``u`` itself, to edges ``u, v``."""
    return with_lowest(edges, "u", "v", "low").withColumn("low", F.least("u", "low"))


def _edges(df: DataFrame, u: Column, v: Column) -> DataFrame:
    return df.select(u.alias("u"), v.alias("v")).where(F.col("u") != F.col("v")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every node that has a link; the root is the smallest node it can reach.

    Every round hangs a node's larger neighbours, then its smaller ones, on
    its smallest neighbour, which turns each component into a star in a
    number of rounds that grows with the logarithm of its size.
    """
    edges = _edges(links, F.greatest(a, b), F.least(a, b)).checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")) \
                .union(edges.select("v", "v").distinct())
        before = state
        both = _with_lowest(edges.union(edges.select("v", "u")))
        larger = _edges(both.where("v > u"), F.col("v"), F.col("low")).checkpoint()
        smaller = _with_lowest(larger)
        edges = _edges(smaller.select("v", "low").union(smaller.select("u", "low")), F.col("v"), F.col("low")).checkpoint()
