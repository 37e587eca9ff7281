"""Order-dependent building blocks that stay distributed.

``keep_first`` keeps the first row per key with a partial (map-side)
aggregation, so a key holding a third of all rows never lands in one task.

``sequence_rows`` numbers rows 1..n in a total order without a single-task
window: the rows are range-partitioned and sorted, written to the shared
checkpoint folder (which fixes the partitions, cuts lineage and survives
executor loss), counted per partition, and each row gets its partition's
offset plus its position inside the partition.  Only one row per partition
ever reaches a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.session import checkpoint_root

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row (smallest ``order``) per non-NULL key; rows with any NULL key part all survive.

    ``order`` must be a total order (end with a unique column).  One
    aggregation does both: rows are grouped by the key plus a salt that is
    NULL for keyed rows and the row's own unique order for keyless rows, so
    every keyless row is a group of its own.  The minimum is taken over a
    struct of the order and the whole row, which Spark combines on the map
    side before the shuffle, so a key holding a third of all rows costs one
    row per task, and the input is read only once.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    cols = df.columns
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    salted = df.withColumn("_salt", F.when(~keyed, ordered))
    packed = F.struct(ordered.alias("_ord"), F.struct(*cols).alias("_row"))
    winners = salted.groupBy(*keys, "_salt").agg(F.min(packed).alias("_m"))
    return winners.select("_m._row.*")


def sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by ``order`` and saved to the shared checkpoint folder.

    The numbering broadcasts tables of one row per partition, so they grow
    with the number of shuffle partitions and not with the rows.
    """
    checkpoint_root(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def sequence_rows(df: DataFrame, order: list[Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = position of each row in ``order`` (``start``, ``start + 1``, ...).

    ``order`` must be a total order for the numbering to be reproducible.
    """
    ordered = sorted_checkpoint(df, order)
    cols = ordered.columns
    with_id = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = with_id.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition, so the broadcast is bounded.
    joined = with_id.join(F.broadcast(offsets), part == F.col("_p"))
    rank = F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(start)
    return joined.select(*cols, rank.cast("long").alias(name))


def running_max_before(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name`` = the largest ``value`` among earlier rows (in ``order``) with the same ``keys``.

    The rows are sorted by ``keys`` then ``order`` into checkpointed range
    partitions, and each partition computes its own running maximum.  A
    key's rows are contiguous, so only the first key of a partition can have
    rows in earlier partitions, and every such partition ends with that key.
    The carry is therefore computed on a table of two rows per partition --
    its first key, and its last key with that key's largest value in it --
    ordered by key and partition, and broadcast with one row per partition.
    """
    ordered = sorted_checkpoint(df, [F.col(k) for k in keys] + order)
    cols = ordered.columns
    key = F.struct(*[F.col(k) for k in keys])
    with_part = ordered.withColumns({"_p": F.spark_partition_id(), "_key": key})
    bounds = with_part.groupBy("_p").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"))
    tails = with_part.join(F.broadcast(bounds), "_p").where(F.col("_key") == F.col("_last")) \
        .groupBy("_p", "_key").agg(F.max(value).alias("_v")).withColumn("_kind", F.lit(1))
    firsts = bounds.select("_p", F.col("_first").alias("_key"), F.lit(None).cast(ordered.schema[value].dataType)
                           .alias("_v"), F.lit(0).alias("_kind"))
    # Within a key, a partition's first-key row comes before its own tail, so
    # the running maximum there covers exactly the earlier partitions.
    running = Window.partitionBy("_key").orderBy("_p", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = firsts.unionByName(tails).select("_p", "_key", "_kind", F.max("_v").over(running).alias("_carry")) \
        .where((F.col("_kind") == 0) & F.col("_carry").isNotNull()).select("_p", "_key", "_carry")
    inside = Window.partitionBy("_p", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_part.withColumn("_local", F.max(value).over(inside))
    joined = local.join(F.broadcast(carried), ["_p", "_key"], "left")
    return joined.select(*cols, F.greatest("_local", "_carry").alias(name))


def value_before(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name`` = ``value`` of the row just before (in ``order``) with the same ``keys``; NULL for the first one.

    Rows are sorted into checkpointed range partitions, so a key with most of
    the rows is spread over many tasks.  A partition's first row finds the
    value before it at the end of the last partition that has rows, of which
    only that one row is passed on.
    """
    ordered = sorted_checkpoint(df, [F.col(c) for c in (*keys, *order)])
    key = F.struct(*[F.col(k) for k in keys])
    placed = ordered.withColumns({"_p": F.spark_partition_id(), "_key": key})
    ends = placed.groupBy("_p").agg(F.max_by(F.struct("_key", F.col(value).alias("_value")), F.struct(*keys, *order)).alias("_end"))
    carried = ends.select("_p", F.lag("_end").over(Window.orderBy("_p")).alias("_end"))
    inside = Window.partitionBy("_p", *keys).orderBy(*order)
    local = placed.withColumns({"_at": F.row_number().over(inside), "_local": F.lag(value).over(inside)})
    before = F.when(F.col("_at") > 1, F.col("_local")).when(F.col("_end._key") == F.col("_key"), F.col("_end._value"))
    return local.join(F.broadcast(carried), "_p", "left").select(*ordered.columns, before.alias(name))
