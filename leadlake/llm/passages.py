"""Removing passages that occur earlier in the corpus, found with suffix arrays.

Every run of ``LENGTH`` bytes has an anchor: its short piece with the smallest
hash.  Equal runs have equal anchors in equal places, so only the surroundings
of anchors that occur more than once can hold a repeated run.  They meet by
anchor, and a suffix array of the different ones puts equal runs side by side.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.suffixes import suffix_array

LENGTH = 100
# Long enough that pieces rarely agree where runs differ; the sum of two powers of two.
PIECE = 48
# Texts are searched in blocks of so many bytes; the low bits of a hash give way to a place in the block.
PLACE_BITS = 20
BLOCK = (1 << PLACE_BITS) - LENGTH
# Surroundings of anchors for one suffix array, on average.
TASK_ANCHORS = 2_000
FACTOR = 0x9E3779B97F4A7C15
# The filter of repeated anchors goes to every task, so it stays under 32 MB.  In a corpus with more of them it lets
# more single ones pass, which the exact join behind it removes.
FILTER_WORDS = 1 << 22


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``PIECE`` bytes from each place on, built up by doubling."""
    one = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    parts, length, power = {1: one}, 1, FACTOR
    while length * 2 <= PIECE:
        last = parts[length]
        parts[length * 2] = last[:-length] * np.uint64(power) + last[length:]
        power, length = power * power % (1 << 64), length * 2
    rest = PIECE - length
    mixed = parts[length][:len(data) - PIECE + 1] * np.uint64(pow(FACTOR, rest, 1 << 64)) + parts[rest][length:]
    mixed ^= mixed >> np.uint64(31)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of a text: the hashes of its anchors, and the first and last start of the runs they stand for."""
    for begin in range(0, len(data) - LENGTH + 1, BLOCK):
        hashes = piece_hashes(data[begin:begin + BLOCK + LENGTH - 1])
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width, span = 1, LENGTH - PIECE + 1
        while width * 2 <= span:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if span > width:
            least = np.minimum(least[:width - span], least[span - width:])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least)) - 1
        yield hashes[(least[first] & low).astype(np.int64)].view(np.int64), first + begin, last + begin


def anchor_filter(repeated: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the column ``anchor``: 64-bit words, in one of which every anchor sets two bits."""
    size = min(FILTER_WORDS, 1 << (repeated.count() // 2).bit_length())
    bit = lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("anchor", shift).bitwiseAND(F.lit(63)).cast("int"))
    words = repeated.groupBy(F.shiftright("anchor", 12).bitwiseAND(F.lit(size - 1)).alias("at")) \
        .agg(F.bit_or(bit(0).bitwiseOR(bit(6))).alias("word")).toArrow()
    known = np.zeros(size, np.int64)
    known[words["at"].to_numpy()] = words["word"].to_numpy()
    return known


def may_repeat(anchor: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which anchors pass the filter."""
    bits = np.left_shift(1, anchor & 63) | np.left_shift(1, anchor >> 6 & 63)
    return known[anchor >> 12 & len(known) - 1] & bits == bits


def sharing_runs(different: dict[bytes, int]) -> dict[bytes, int]:
    """The surroundings with a run whose hash occurs again.  The others hold no repeats, so no suffix array need sort them."""
    if not different:
        return different
    sizes = np.fromiter(map(len, different), np.int64, len(different))
    pieces = piece_hashes(np.frombuffer(b"".join(different), np.uint8))
    runs = len(pieces) - LENGTH + PIECE
    # Three pieces cover a run.
    hashes = pieces[:runs] * np.uint64(3) + pieces[PIECE:PIECE + runs] * np.uint64(5) + pieces[LENGTH - PIECE:] * np.uint64(7)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(owner[:runs] == owner[LENGTH - 1:])
    order = inside[np.argsort(hashes[inside])]
    again = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(sizes), bool)
    shared[owner[order[1:][again]]] = shared[owner[order[:-1][again]]] = True
    return {around: number for (around, number), kept in zip(different.items(), shared) if kept}


def repeated_runs(group: pd.DataFrame) -> pd.DataFrame:
    """The runs among the surroundings of some anchors that also start earlier: the bytes to remove.

    Equal surroundings are looked at once: all but the earliest are repeats throughout.  Those without bytes were
    found to be such repeats before.  Runs are only equal around equal anchors, so the suffix array is built of the
    anchors that have different surroundings.
    """
    known = group[group["around"].isna()]
    group = group[group["around"].notna()].sort_values(["place", "row", "start"])
    found, different = [], {}
    for number, around in enumerate(group["around"]):
        if around in different:
            found.append((number, 0, len(around)))
        else:
            different[around] = number
    anchor = group["anchor"].to_numpy()
    kinds = Counter(anchor[number] for number in different.values())
    different = {around: number for around, number in different.items() if kinds[anchor[number]] > 1}
    different = sharing_runs(different)
    if different:
        joined = b"".join(different)
        sizes = np.fromiter(map(len, different), np.int64, len(different))
        begins = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.array(suffix_array(joined))
        order = order[order + LENGTH <= (begins + sizes)[owner[order]]]
        runs = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), LENGTH)
        same = np.zeros(len(order), bool)
        for i in range(1, len(order), 1 << 15):
            at = order[i - 1:i + (1 << 15)]
            same[i:i + (1 << 15)] = (runs[at[1:]] == runs[at[:-1]]).all(1)
        # Surroundings are joined in reading order, so the smallest place of equal runs is the earliest.
        kind = np.cumsum(~same)
        earliest = np.full(kind[-1] + 1, len(joined))
        np.minimum.at(earliest, kind, order)
        later = np.sort(order[order > earliest[kind]])
        numbers = np.fromiter(different.values(), np.int64, len(different))
        breaks = np.flatnonzero(np.diff(later) > 1) + 1
        for part in np.split(later, breaks) if len(later) else []:
            for whose in np.unique(owner[part]):
                own = part[owner[part] == whose]
                found.append((numbers[whose], own[0] - begins[whose], own[-1] - own[0] + LENGTH))
    rows = group.iloc[[f[0] for f in found]]
    runs = pd.DataFrame({"row": rows["row"].to_numpy(), "place": rows["place"].to_numpy(),
                         "start": rows["start"].to_numpy() + np.array([f[1] for f in found], np.int64),
                         "length": np.array([f[2] for f in found], np.int64)})
    return pd.concat([known[["row", "place", "start", "length"]], runs])


def later_copies(docs: DataFrame) -> DataFrame:
    """The whole text, as bytes to remove, of every document whose text an earlier one has."""
    size = F.octet_length("text").cast("long")
    texts = docs.where(size >= LENGTH).select("row", "place", F.unhex(F.md5("text")).alias("digest"), size.alias("length")).checkpoint()
    firsts = texts.groupBy("digest").agg(F.min(F.struct("place", "row")).alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select("digest", "first").checkpoint()
    return texts.join(firsts, "digest").where(F.struct("place", "row") != F.col("first")) \
        .select("row", "place", F.lit(0).cast("long").alias("start"), "length")


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``row, place, kept, n_bytes, n_removed, n_spans`` of every document: its text without bytes in repeated runs.

    ``docs`` has ``place`` (a whole number giving the reading order), ``row``
    (another one, to tell documents in the same place apart) and ``text``.  A byte goes if some run of ``LENGTH`` bytes over it also starts
    earlier, in an earlier document or before in its own.  ``kept`` is binary,
    as a cut may fall within a character; a NULL text is an empty one.  With
    ``as_text`` it is text, without the halves of characters at a cut.
    """

    def anchor_rows(batches: Iterator[pa.RecordBatch], passing: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, hashes, starts = [], [], [], []
            for row, whole, text in zip(batch.column("row").to_pylist(), batch.column("whole").to_pylist(), batch.column("text")):
                for hashed, first, _ in anchors(np.frombuffer((text.as_py() or "").encode(), np.uint8)):
                    if passing is not None:
                        wanted = may_repeat(hashed, passing.value)
                        hashed, first = hashed[wanted], first[wanted]
                    for column, value in ((rows, np.full(len(first), row)), (texts, np.full(len(first), whole)),
                                          (hashes, hashed), (starts, first)):
                        column.append(value)
            columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (rows, texts, hashes, starts)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row", "whole", "anchor", "start"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around = []
            for row, place, text, wanted in zip(batch.column("row").to_pylist(), batch.column("place").to_pylist(),
                                                batch.column("text"), batch.column("starts")):
                data = text.as_py().encode()
                wanted = wanted.values.to_numpy()
                for hashed, first, last in anchors(np.frombuffer(data, np.uint8)):
                    for i in np.flatnonzero(np.isin(first, wanted)):
                        around.append((place, row, int(first[i]), int(hashed[i]), data[first[i]:last[i] + LENGTH]))
            # Of equal surroundings only the earliest need to travel with their bytes.
            around.sort(key=itemgetter(0, 1, 2))
            seen: set[bytes] = set()
            sent = []
            for *_, run in around:
                sent.append(None if run in seen else run)
                seen.add(run)
            columns = [[a[i] for a in around] for i in (1, 0, 3, 2)] + [[len(a[4]) for a in around]]
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns], pa.array(sent, pa.binary())],
                                             ["row", "place", "anchor", "start", "length", "around"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            for place, text, spans in zip(batch.column("place").to_pylist(), batch.column("text"), batch.column("spans").to_pylist()):
                data = (text.as_py() or "").encode()
                kept, at, gone, n = [], 0, 0, 0
                for begin, end in merged([s for s in spans or [] if s["place"] == place]):
                    kept.append(data[at:begin])
                    at, gone, n = end, gone + end - begin, n + 1
                kept.append(data[at:])
                left = "".join(k.decode(errors="ignore") for k in kept) if as_text else b"".join(kept)
                for column, value in zip(out, (left, len(data), gone, n)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("place"), pa.array(out[0], pa.string() if as_text else pa.binary()),
                                              *[pa.array(c, pa.int64()) for c in out[1:]]],
                                             ["row", "place", "kept", "n_bytes", "n_removed", "n_spans"])

    hashed, columns = docs.withColumn("whole", F.xxhash64("text")), "row long, whole long, anchor long, start long"
    found = hashed.mapInArrow(anchor_rows, columns)
    # An anchor in the same place of equal texts is no news: later copies go as a whole, and the first one stands for them.
    at = F.xxhash64("whole", "start")
    again = found.groupBy("anchor").agg(F.min(at).alias("least"), F.max(at).alias("most")).where("least != most").select("anchor").checkpoint()
    # Most anchors occur once; few of those pass the filter, so the second look at the texts passes little on.
    passing = docs.sparkSession.sparkContext.broadcast(anchor_filter(again))
    found = hashed.mapInArrow(lambda batches: anchor_rows(batches, passing), columns)
    copies = later_copies(docs).checkpoint()
    copied = copies.groupBy("row").agg(F.collect_set("place").alias("copied"))
    wanted = found.select("row", "anchor", "start").join(again, "anchor") \
        .groupBy("row").agg(F.collect_list("start").alias("starts"), F.count(F.lit(1)).alias("n")).join(copied, "row", "left").checkpoint()
    tasks = max(1, math.ceil((wanted.where("copied IS NULL").agg(F.sum("n")).first()[0] or 0) / TASK_ANCHORS))
    # Texts are joined by the same key twice, so that they are shuffled once.
    around = docs.join(wanted, "row").where(~F.coalesce(F.array_contains("copied", F.col("place")), F.lit(False))) \
        .select("row", "place", "text", "starts") \
        .mapInArrow(surroundings, "row long, place long, anchor long, start long, length long, around binary")
    meeting = F.when(F.col("around").isNull(), F.xxhash64("row", "start")).otherwise(F.xxhash64("anchor"))
    spans = around.withColumn("task", F.pmod(meeting, F.lit(tasks))) \
        .groupBy("task").applyInPandas(repeated_runs, "row long, place long, start long, length long")
    removed = spans.unionByName(copies).groupBy("row").agg(F.collect_list(F.struct("place", "start", "length")).alias("spans"))
    return docs.join(removed, "row", "left").select("row", "place", "text", "spans") \
        .mapInArrow(cut, f"row long, place long, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Begin and end of the maximal stretches that spans of ``start`` and ``length`` cover; touching ones are one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["start"], s["start"] + s["length"]) for s in spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out
