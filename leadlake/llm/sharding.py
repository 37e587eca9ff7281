"""Byte-balanced shards of indivisible groups by Karmarkar-Karp differencing.

Every group starts as a partial partition: one part of its own size, the
others empty.  The two partial partitions whose parts differ most are
combined again and again, the fullest part of one with the emptiest of the
other, until one is left.  Blocks of groups are combined side by side; a block
is then a partial partition itself, and blocks are combined the same way, so
no task or driver ever holds more than a block.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups, or partial partitions of blocks, that one task combines.
BLOCK_GROUPS = 20_000
BLOCK_PARTITIONS = 2_000


def difference(parts: list[list[int]], shards: int) -> list[list[int]]:
    """For every partial partition, the shard that each of its parts goes to.

    ``parts`` holds lists of up to ``shards`` sizes; missing parts are empty.
    Ties are settled by position, so equal input gives equal output.
    """
    heap, made = [], []
    for i, sizes in enumerate(parts):
        padded = [*sizes, *[0] * (shards - len(sizes))]
        order = sorted(range(shards), key=padded.__getitem__, reverse=True)
        ranked = [padded[j] for j in order]
        heap.append((ranked[-1] - ranked[0], i, ranked))
        made.append((order, None, None))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, first = heapq.heappop(heap)
        _, b, second = heap[0]
        sums = [x + y for x, y in zip(first, reversed(second))]
        order = sorted(range(shards), key=sums.__getitem__, reverse=True)
        low = sums[order[-1]]
        ranked = [sums[j] - low for j in order]
        heapq.heapreplace(heap, (-ranked[0], len(made), ranked))
        made.append((order, a, b))
    given: list = [None] * len(made)
    if made:
        given[-1] = list(range(shards))
    for i in range(len(made) - 1, -1, -1):
        order, a, b = made[i]
        shard_of = [0] * shards
        for rank, j in enumerate(order):
            shard_of[j] = given[i][rank]
        if a is None:
            given[i] = shard_of
        else:
            given[a], given[b], given[i] = shard_of, shard_of[::-1], None
    return given[: len(parts)]


def balanced_shards(groups: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Assign every group to one of ``shards`` shards of nearly equal total size: ``key, shard``.

    ``key`` is unique and not NULL, ``size`` not negative.  A group is never
    split: one that is larger than an equal share fills a shard by itself.
    An empty table gives an empty table.
    """
    sized = groups.select(F.col(key).alias("item"), F.col(size).cast("long").alias("size"))
    blocks = max(1, math.ceil(sized.count() / BLOCK_GROUPS))

    def combine_groups(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "item"], ascending=[False, True])
        placed = difference([[s] for s in block["size"].tolist()], shards)
        return pd.DataFrame({"item": block["item"], "size": block["size"], "block": block["block"],
                             "part": [p[0] for p in placed]})

    kind = sized.schema["item"].dataType.simpleString()
    placed = sized.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")).groupBy("block") \
        .applyInPandas(combine_groups, f"item {kind}, size long, block int, part int").checkpoint()

    def combine_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        given = difference([list(map(int, x)) for x in rows["sizes"]], shards)
        return pd.DataFrame([(b, part, parent, to) for b, parent, shard_of in zip(rows["block"], rows["parent"], given)
                             for part, to in enumerate(shard_of)], columns=["block", "part", "parent", "to"])

    while blocks > 1:
        above = math.ceil(blocks / BLOCK_PARTITIONS)
        sums = placed.groupBy("block").agg(*[F.sum(F.when(F.col("part") == i, F.col("size")).otherwise(0)).alias(f"s{i}")
                                             for i in range(shards)])
        moves = sums.select("block", F.array(*[f"s{i}" for i in range(shards)]).alias("sizes"),
                            F.pmod("block", F.lit(above)).cast("int").alias("parent")).groupBy("parent") \
            .applyInPandas(combine_blocks, "block int, part int, parent int, to int")
        placed = placed.join(moves, ["block", "part"]) \
            .select("item", "size", F.col("parent").alias("block"), F.col("to").alias("part")).checkpoint()
        blocks = above
    return placed.select(F.col("item").alias(key), F.col("part").alias("shard"))
