"""Mixing sources to target weights along a curriculum that changes over training.

Each source has a weight curve over training time.  The area under it is the
source's share of all training words; the curve's running area says how many
of those words are due at any time.  Turning that around gives every document
the time at which the words before it are used up, and sorting by it gives the
training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.rows import let
from leadlake.llm.running import running_sum

# Documents holding over one in so many words of their source are taken first,
# largest first, so that the last one taken is small against its source.
LARGE_PART = 100


def area(curve: Column) -> Column:
    """The area under a curve given by its heights at equally spaced times from 0 to 1."""
    inner = F.aggregate(curve, F.lit(0.0), lambda s, w: s + w)
    return (inner - (F.element_at(curve, 1) + F.element_at(curve, -1)) / 2) / (F.size(curve) - 1)


def time_of(curve: Column, part: Column) -> Column:
    """The time at which the given part (0 to 1) of a curve's area lies behind.

    Within a segment the running area is a quadratic; its root is taken in
    the form that also holds for flat segments.
    """
    steps = F.size(curve) - 1
    # Twice the area of each segment and before each segment, in units of a segment's width.
    doubled = F.transform(F.sequence(F.lit(1), steps), lambda i: F.element_at(curve, i) + F.element_at(curve, i + 1))
    before = F.transform(F.sequence(F.lit(0), steps - 1),
                         lambda i: F.aggregate(F.slice(doubled, F.lit(1), i), F.lit(0.0), lambda s, d: s + d))
    due = 2 * part * area(curve) * steps

    def within(passed: Column) -> Column:
        i = F.size(F.filter(passed, lambda b: b <= due))
        rest = due - F.element_at(passed, i)
        low, high = F.element_at(curve, i), F.element_at(curve, i + 1)
        root = low + F.sqrt(F.greatest(low * low + (high - low) * rest, F.lit(0.0)))
        return (i - 1 + F.when(root > 0, F.least(rest / root, F.lit(1.0))).otherwise(0.0)) / steps

    return let(before, within)


def source_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add ``target``: ``budget`` words shared by ``weight``, no source giving over ``max_repeats`` times its ``words``.

    What a full source can't take is shared again among the others.  Every
    pass fills at least one more source, and the driver only sees two sums.
    """
    most = F.lit(float(max_repeats)) * F.col("words")
    level = 0.0
    full = -1
    while True:
        capped = F.lit(level) * F.col("weight") >= most
        n, rest, weight = sources.agg(F.count(F.when(capped, 1)), F.sum(F.when(capped, most)),
                                      F.sum(F.when(~capped, F.col("weight")))).first()
        if n == full or not weight:
            break
        full, level = n, (budget - (rest or 0.0)) / weight
    unfilled = F.lit(level) * F.col("weight")
    return sources.withColumn("target", F.least(unfilled, most) if weight else most)


def in_training_order(docs: DataFrame, time: Column, row: Column) -> DataFrame:
    """``docs`` sorted into ranges by training time, equal times by ``row``; those without a time come last."""
    return docs.orderBy(time.asc_nulls_last(), row)


def curriculum_mix(docs: DataFrame, curves: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """How often and when training takes each document: ``docs`` with ``source_size, target, times`` added.

    ``docs`` has ``row`` (unique), ``doc_id``, ``source`` and ``size`` (words); ``curves``
    has each ``source`` (NULL is one, too), its number ``source_no`` and its
    weight ``curve``.  The mix holds ``share`` times all words, each source by
    the area of its curve and at most ``max_repeats`` times over.  ``times``
    lists when the document is taken, once for each copy; it is empty for
    documents left out.  Copies are whole, so a source misses its target by
    half a document at most.  The order within a source is a fixed shuffle.
    """
    totals = docs.groupBy("source").agg(F.sum("size").alias("words")).withColumnRenamed("source", "_source")
    sources = curves.join(totals, F.col("source").eqNullSafe(F.col("_source"))) \
        .select("source", "source_no", "curve", "words", area(F.col("curve")).alias("weight")).checkpoint()
    words = sources.agg(F.sum("words")).first()[0] or 0
    targets = source_targets(sources, share * words, max_repeats) \
        .select(F.col("source").alias("_source"), "source_no", "curve", F.col("words").alias("source_size"), "target")
    joined = docs.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    large = F.when(F.col("size") * LARGE_PART > F.col("source_size"), -F.col("size")).otherwise(0)
    placed = running_sum(joined.withColumns({"_large": large, "_mixed": F.xxhash64("doc_id")}), ["source_no"],
                         [F.col("_large"), F.col("_mixed"), F.col("size"), F.col("row")], F.col("size"), "_before")
    middle = F.col("_before") + F.col("size") / 2
    offsets = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda e: e * F.col("source_size") + middle)
    taken = F.filter(offsets, lambda at: at < F.col("target"))
    return placed.withColumn("times", F.transform(taken, lambda at: time_of(F.col("curve"), at / F.col("target")))) \
        .select(*docs.columns, "source_size", "target", "times")
