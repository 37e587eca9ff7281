"""Language-model scores of documents by stupid backoff.

The score of a word is its share of what follows its context in the corpus.
Where the corpus holds the n-gram only once, which is no evidence, the context
is shortened by a word at a fixed discount.

Most n-grams of a corpus are rare, so a row for each would take many times the
room of the texts.  Documents are dealt into blocks instead.  A block sends
each of its n-grams once, packed with those of the same hash range.  Every
range counts its n-grams over all blocks and answers each block in the order
it asked in.  So common words cost a range one entry per block, not one per
use, and blocks and ranges keep their size however large the corpus is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.llm.rows import word_count

DISCOUNT = 0.4
MIN_COUNT = 2
MIX = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text in a block; longer texts are blocks of their own size.
BLOCK_BYTES = 8 << 20


def gram_hashes(text: str | None, order: int) -> list[np.ndarray]:
    """Hashes of 56 bits, for each length up to ``order``: the n-gram that ends just before the text, then that of every word.

    Words are lower-cased and end at ASCII white space; before the first one stand empty words.
    """
    words = (text or "").lower().encode().split()
    known = {w: xxhash.xxh64_intdigest(w) for w in {b"", *words}}
    hashes = np.fromiter((known[w] for w in [b""] * order + words), np.uint64, len(words) + order)
    grams = [hashes[order - 1:]]
    for back in range(1, order):
        mixed = (grams[-1] ^ (grams[-1] >> np.uint64(29))) * MIX
        grams.append(mixed + hashes[order - 1 - back:len(hashes) - back])
    return [g >> np.uint64(8) for g in grams]


def block_grams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``gram_hashes`` of all texts one after the other, a row for each length, and where each text ends."""
    found = [gram_hashes(text.as_py(), order) for text in texts]
    return np.stack([np.concatenate(parts) for parts in zip(*found)]), np.cumsum([len(grams[0]) for grams in found])


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with all first bytes together, then all second ones: most of these are zero."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def count_grams(blocks: DataFrame, order: int, ranges: int) -> DataFrame:
    """``block, range, times, ends``: how often the corpus has each n-gram that a block has in a hash range, and ends a text with it."""
    starts = np.array([(r << 56) // ranges for r in range(1, ranges)], np.uint64)

    def ask(table: pa.Table) -> pa.Table:
        grams, text_ends = block_grams(table.column("text"), order)
        keys, times = np.unique(grams, return_counts=True)
        # The longest n-grams are no contexts, so it doesn't matter where they end.
        ends = np.bincount(np.searchsorted(keys, grams[:-1, text_ends - 1].ravel()), minlength=len(keys))
        bounds = [0, *np.searchsorted(keys, starts), len(keys)]
        asked = [(r, slice(a, b)) for r, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        block = table.column("block")[0].as_py()
        return pa.table({
            "block": pa.array([block] * len(asked), pa.int64()), "range": pa.array([r for r, _ in asked], pa.int64()),
            # Sorted hashes are sent as the steps between them.
            "keys": pa.array([pack(np.diff(keys[part], prepend=np.uint64(0))) for _, part in asked], pa.binary()),
            "times": pa.array([pack(times[part]) for _, part in asked], pa.binary()),
            "ends": pa.array([pack(ends[part]) for _, part in asked], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k.as_py()), dtype=np.uint64) for k in table.column("keys")]
        bounds = np.cumsum([len(k) for k in keys])[:-1]
        places, _ = pd.factorize(np.concatenate(keys))
        totals = {}
        for name in ("times", "ends"):
            counts = np.concatenate([unpack(c.as_py()) for c in table.column(name)])
            totals[name] = pa.array([pack(t) for t in np.split(np.bincount(places, counts)[places], bounds)], pa.binary())
        return pa.table({"block": table.column("block"), "range": table.column("range"), **totals})

    asked = blocks.groupBy("block").applyInArrow(ask, "block long, range long, keys binary, times binary, ends binary")
    return asked.groupBy("range").applyInArrow(answer, "block long, range long, times binary, ends binary")


def score_documents(docs: DataFrame, key: str, order: int = 3) -> DataFrame:
    """``key, n_words, log_score`` of every row: the mean log score of its words, NULL for texts without words.

    A word is judged by the ``order - 1`` words before it, at least one.
    ``key`` is unique and not NULL.  Every n-gram of every text counts.  A
    word that occurs once in the corpus scores as a single occurrence does.
    """
    words, size = docs.agg(F.sum(word_count(F.col("text"))), F.sum(F.octet_length("text"))).first()
    parts = (size or 0) // BLOCK_BYTES + 1
    blocks = docs.select(F.pmod(F.xxhash64(key), F.lit(parts)).alias("block"), F.col(key).alias("key"), "text")

    def score(table: pa.Table, counted: pa.Table) -> pa.Table:
        grams, text_ends = block_grams(table.column("text"), order)
        places, keys = pd.factorize(grams.ravel())
        # Answers come in the order of the sorted hashes.
        rank = np.empty(len(keys), np.int64)
        rank[np.argsort(keys)] = np.arange(len(keys))
        places = rank[places].reshape(order, -1)
        counted = counted.sort_by("range")
        times, ends = (np.concatenate([unpack(c.as_py()) for c in counted.column(name)]).astype(float) for name in ("times", "ends"))
        # Each text begins with what stands before it, which is a context but no word.
        lengths = np.diff(text_ends, prepend=0) - 1
        at = np.delete(np.arange(places.shape[1]), text_ends - lengths - 1)
        logs = np.log(times[places[0, at]] / max(words or 0, 1))
        for n in range(1, order):
            seen, context = times[places[n, at]], places[n - 1, at - 1]
            share = seen / (times[context] - ends[context])
            logs = np.where(seen >= MIN_COUNT, np.log(share), logs + np.log(DISCOUNT))
        sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), logs, len(lengths))
        means = pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)
        return pa.table({"key": table.column("key"), "n_words": pa.array(lengths), "log_score": means})

    columns = T.StructType().add("key", docs.schema[key].dataType).add("n_words", "long").add("log_score", "double")
    scored = blocks.groupBy("block").cogroup(count_grams(blocks, order, parts).groupBy("block")).applyInArrow(score, columns)
    return scored.withColumnRenamed("key", key)
