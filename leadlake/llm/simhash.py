"""Near-duplicate texts by SimHash, found through the Golay code.

A fingerprint is cut into three segments.  If two fingerprints differ in at
most three bits, then either every segment differs in at most one bit, or one
segment differs in two or three, and of the others one is equal and one
differs in at most one bit.
The binary Golay code puts every 23-bit word within three bits of exactly one
codeword, so words one bit apart have a codeword in common: the nearest one of
either is within four bits of the other.  Fingerprints meet under the indices
of such codewords for all three segments, or under one whole segment and the
index for another.  These keys have 33 bits or more, so that even among
billions of fingerprints few meet by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Bits of the three segments; the Golay code takes words of up to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GENERATOR = 0b101011100011
# Shingles hashed at once, so that memory doesn't grow with the text.
CHUNK = 1 << 16


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text's lower-cased (A-Z) word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = words[start:start + CHUNK + SHINGLE_WORDS - 1]
        shingles = list(zip(*[part[i:] for i in range(SHINGLE_WORDS)])) or [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8", len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every 23-bit word the index of its nearest codeword and the number of its error; for each error, more indices.

    The last table has, for an error of three bits, what leads from the
    nearest codeword's index to those of the five codewords four bits away;
    for smaller errors, which have none, it has zeros.
    """
    codewords = np.zeros(1 << 12, np.uint32)
    for bit in range(12):
        codewords[1 << bit:2 << bit] = codewords[:1 << bit] ^ np.uint32(GENERATOR << bit)
    errors = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)]
    nearest, error_of = np.zeros(1 << 23, np.uint16), np.zeros(1 << 23, np.uint16)
    for i, error in enumerate(errors):
        nearest[codewords ^ np.uint32(error)] = np.arange(1 << 12)
        error_of[codewords ^ np.uint32(error)] = i
    sevens = np.flatnonzero(np.bitwise_count(codewords) == 7).astype(np.uint16)
    more = np.zeros((len(errors), 5), np.uint16)
    for i, error in enumerate(errors):
        if error.bit_count() == 3:
            more[i] = sevens[(codewords[sevens] & np.uint32(error)) == error]
    return nearest, error_of, more


def meeting_keys(prints: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of fingerprints on one side of the join, and the position of each key's fingerprint.

    Where one side takes only the nearest codeword of a segment, the other
    takes all near ones.
    """
    nearest, error_of, more = golay_tables()
    words = [((prints >> np.uint64(start)) & np.uint64((1 << bits) - 1)).astype(np.int64) for start, bits in SEGMENTS]

    def codes(segment: int, all_near: bool) -> np.ndarray:
        """A row of codeword indices per fingerprint, -1 where it has fewer."""
        first = nearest[words[segment]][:, None].astype(np.int64)
        if not all_near:
            return first
        steps = more[error_of[words[segment]]]
        return np.hstack([first, np.where(steps > 0, first ^ steps, -1)])

    # What a key begins with, and the 12-bit codeword indices that follow.
    none = np.zeros((len(prints), 1), np.int64)
    kinds = [(none, [codes(0, side == 0), codes(1, side == 1), codes(2, side == 1)])]
    for number, (same, other) in enumerate(permutations(range(len(SEGMENTS)), 2), 1):
        kinds.append((number << 24 | words[same][:, None], [codes(other, side == 1)]))
    keys, places = [], []
    for key, parts in kinds:
        wanted = key >= 0
        for part in parts:
            key = (key[:, :, None] << 12 | part[:, None]).reshape(len(prints), -1)
            wanted = (wanted[:, :, None] & (part >= 0)[:, None]).reshape(len(prints), -1)
        keys.append(key[wanted])
        places.append(np.nonzero(wanted)[0])
    return np.concatenate(keys), np.concatenate(places)


def near_pairs(prints: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of the distinct fingerprints in column ``bits`` (long) that differ in 1 to 3 bits.

    A fingerprint has 43,744 such neighbours at most, so the pairs grow with
    the number of fingerprints, however many texts look alike.
    """

    def side(number: int) -> DataFrame:
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = batch.column(0).to_numpy()
                keys, places = meeting_keys(bits.view(np.uint64), number)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[places])], ["key", "bits"])

        return prints.select("bits").mapInArrow(emit, "key long, bits long")

    left, right = side(0).withColumnRenamed("bits", "a"), side(1).withColumnRenamed("bits", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return left.join(right, "key").where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def add_fingerprints(docs: DataFrame, key: str) -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed 64-bit number, of every row with a ``text``."""

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["key", "bits"])

    schema = docs.select(F.col(key).alias("key"), F.lit(0).cast("long").alias("bits")).schema
    return docs.select(key, F.col("text").cast("string")).mapInArrow(hash_all, schema).withColumnRenamed("key", key)


def near_duplicate_groups(docs: DataFrame, key: str) -> DataFrame:
    """``key, bits, first`` of every row: its fingerprint and the smallest ``key`` among its near-duplicates.

    Fingerprints that differ in at most three bits are linked, and groups are
    what links connect.  Texts without words (NULL ones too) have fingerprint
    0 and are linked like any other.  ``key`` may repeat; NULL keys are never
    the first unless a group has no other.
    """
    printed = add_fingerprints(docs, key).checkpoint()
    prints = printed.groupBy("bits").agg(F.min(key).alias("first")).checkpoint()
    roots = connected_components(near_pairs(prints), "a", "b")
    placed = prints.join(roots, F.col("bits") == F.col("node"), "left") \
        .select("bits", "first", F.coalesce("root", "bits").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("first").alias("first"))
    groups = placed.drop("first").join(firsts, "root").select("bits", "first").checkpoint()
    return printed.join(groups, "bits").select(key, "bits", "first")
