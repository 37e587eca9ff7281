"""Running sums within a key that stay distributed when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.operators.ordering import sorted_checkpoint


def running_sum(df: DataFrame, keys: list[str], order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name`` = the sum of ``value`` over the earlier rows (in ``order``) with the same ``keys``.

    Rows are sorted by key and order into range partitions, which splits a
    hot key over many tasks.  Each partition sums up its own part of a key;
    what earlier partitions hold of it comes from one row per partition and
    key.  ``keys`` must not be NULL, and ``order`` must be total for the
    result to be repeatable.
    """
    ordered = sorted_checkpoint(df, [F.col(k) for k in keys] + order)
    cols = ordered.columns
    placed = ordered.withColumns({"_part": F.spark_partition_id(), "_value": value})
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("_part", *keys).agg(F.sum("_value").alias("_sum")) \
        .select("_part", *keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return local.join(carried, ["_part", *keys]).select(*cols, (F.col("_carry") + F.col("_local")).alias(name))
