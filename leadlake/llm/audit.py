"""How the filters of a corpus overlap, and what their order changes.

A document that several filters reject is removed by whichever comes first, so
counting removals under one order says little about a filter.  Here every
document counts under all orders at once.  What a document's failures do, at
every step of every order, is written into the fields of one very wide integer,
and the integers of a part of the corpus are summed.  A field is as wide as a
row count can be, so no sum runs over into the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELD_BITS = 64

# Limits of the text filters, and characters that prose seldom has.
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
MARKUP = b"#$%&*|"
# The filters in the order of their bits.
FILTERS = "ABCDE"
COPY_BIT = FILTERS.index("E")
# A text with very many copies is compared in so many tasks.
SPREAD = 32

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
INSIDE_CHARACTERS = bytes(range(0x80, 0xC0))


def text_failures(text: bytes) -> int:
    """Which of the filters on a single text reject it, as bits.

    A: few words.  B: few different words.  C: many capitals.  D: markup
    characters.
    """
    words = text.split()
    characters = len(text.translate(None, INSIDE_CHARACTERS))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITAL_PERCENT * characters, len(text.translate(None, MARKUP)) < len(text))
    return sum(bit << i for i, bit in enumerate(failed))


def judge_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails`` of every document: the bits of all filters that reject it.

    ``docs`` has ``doc_id, source, text``.  NULL texts are empty ones, and a
    NULL source is the part with the empty name.  The last filter rejects a
    text that a document with a smaller id has, too; repeated rows of one id
    don't count against each other, and rows without an id are never rejected
    by it.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [], []
            for text in batch.column("text"):
                text = text.as_py()
                fails.append(text_failures(text))
                digests.append(hashlib.sha256(text).digest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int32()),
                                              pa.array(digests, pa.binary())], ["doc_id", "part", "fails", "digest"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    judged = texts.mapInArrow(judge, "doc_id long, part string, fails int, digest binary").checkpoint()
    # Only texts with copies are looked up, each under several keys, so that no task gets all copies of one.
    copied = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    dealt = judged.withColumn("spread", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    again = F.when(F.col("doc_id") > F.col("first"), F.lit(1 << COPY_BIT)).otherwise(0)
    return dealt.join(copied, ["digest", "spread"], "left").select("doc_id", "part", F.col("fails").bitwiseOR(again).alias("fails"))


@cache
def outcomes(fails: int, filters: str) -> int:
    """The wide integer of one document: 1 in the field of every order's step that removes it.

    Fields follow the orders as ``permutations`` gives them, and the steps within each.
    """
    wide = 0
    for row, order in enumerate(permutations(range(len(filters)))):
        step = next((i for i, f in enumerate(order) if fails >> f & 1), None)
        if step is not None:
            wide |= 1 << FIELD_BITS * (row * len(filters) + step)
    return wide


def unpacked(wide: int, fields: int) -> list[int]:
    """The sums in the fields of a wide integer."""
    data = wide.to_bytes(fields * FIELD_BITS // 8, "little")
    return [int.from_bytes(data[i:i + FIELD_BITS // 8], "little") for i in range(0, len(data), FIELD_BITS // 8)]


def audit_filters(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every step of every order, for each part of a corpus.

    ``judged`` has ``part``, ``fails`` (one bit for each filter) and the flags
    ``good`` and ``toxic``.  Counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (rejected, but gone before),
    ``unique_fails`` (rejected by this filter only), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removals
    summed over all orders.  A corpus without documents has no parts.
    """
    size = len(filters)

    def unpack(kinds: pd.DataFrame) -> pd.DataFrame:
        orders = list(permutations(range(size)))
        kinds = [(int(k.fails), int(k.documents), k.good, k.toxic) for k in kinds.itertuples()]
        removed, good, toxic = (unpacked(sum(n * outcomes(fails, filters) for fails, n, *flags in kinds if counts(*flags)), len(orders) * size)
                                for counts in (lambda g, t: True, lambda g, t: g, lambda g, t: t))
        # A filter removes all that it rejects where it comes first, and only what no other rejects where it comes last.
        at = {(order[step], step): row * size + step for row, order in enumerate(orders) for step in (0, size - 1)}
        shapley = [sum(removed[row * size + order.index(f)] for row, order in enumerate(orders)) for f in range(size)]
        out = []
        for row, order in enumerate(orders):
            kept = sum(n for _, n, *_ in kinds)
            for step, f in enumerate(order):
                i = row * size + step
                kept -= removed[i]
                out.append(("".join(filters[x] for x in order), step + 1, kept, removed[i], removed[at[f, 0]] - removed[i],
                            removed[at[f, size - 1]], good[i], toxic[i], shapley[f]))
        return pd.DataFrame(out, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                                          "toxic_lost", "shapley"])

    def with_part(key: tuple, kinds: pd.DataFrame) -> pd.DataFrame:
        rows = unpack(kinds)
        rows.insert(0, "part", key[0])
        return rows

    # A part has one row for each set of failures and flags, however many documents it has.
    kinds = judged.groupBy("part", "fails", "good", "toxic").agg(F.count(F.lit(1)).alias("documents"))
    return kinds.groupBy("part").applyInPandas(
        with_part, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                   "good_lost long, toxic_lost long, shapley long")
