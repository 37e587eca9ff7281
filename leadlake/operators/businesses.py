"""One record per business from rows that share a phone or an email, also through other rows.

Rows with the same phone and email are one node of a graph, known by a number.
Each is linked to the first node with its phone and to the first with its
email, so a call-centre number on a tenth of all rows gives one link per
different email, however many rows carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.text import is_blank
from leadlake.operators.components import connected_components, with_lowest

# Columns of which a business gets the first value that isn't blank.
FIRST_VALUES = ("business_name", "city", "category", "website", "address")


def _combined(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows or records of ``as_record`` that share ``keys``, as one record each."""
    return rows.groupBy(*keys).agg(F.min("first").alias("first"), F.sum("rows").alias("rows"), *[F.min(c).alias(c) for c in FIRST_VALUES],
                                   F.array_sort(F.collect_set("phone")).alias("phones"), F.array_sort(F.collect_set("email")).alias("emails"))


def merge_businesses(rows: DataFrame) -> DataFrame:
    """``feed, row_id, rows, phones, emails`` and ``FIRST_VALUES`` of every business.

    ``rows`` has normalized contacts and is ordered by the unique ``feed_rank,
    row_id``.  A row without contacts is a business of its own.  A business is
    named by its first row and takes each value from the first row that has it.
    """
    place = F.struct("feed_rank", "row_id", "feed")

    def first(c: str) -> Column:
        return F.when(~is_blank(c), F.struct(place.alias("at"), F.col(c).alias("value"))).alias(c)

    records = rows.select("phone", "email", place.alias("first"), F.lit(1).alias("rows"), *[first(c) for c in FIRST_VALUES])
    alone = records.where("phone IS NULL AND email IS NULL") \
        .select("first", "rows", *FIRST_VALUES, *[F.array().cast("array<string>").alias(c) for c in ("phones", "emails")])
    # Rows with the same contacts are combined before anything is joined; the checkpoint keeps their numbers the same.
    pairs = _combined(records.where("phone IS NOT NULL OR email IS NOT NULL"), "phone", "email").drop("phones", "emails").checkpoint() \
        .withColumn("node", F.monotonically_increasing_id())
    links = [with_lowest(pairs.select("node", c), c, "node", "other").select("node", "other") for c in ("phone", "email")]
    named = pairs.join(connected_components(links[0].union(links[1]), "node", "other"), "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    merged = _combined(named, "root").select(*alone.columns)
    return merged.unionByName(alone).select(
        "first.feed", "first.row_id", F.col("rows").cast("long").alias("rows"), "phones", "emails", *[F.col(f"{c}.value").alias(c) for c in FIRST_VALUES])
