"""Runs of repeated words: stretches of a text that say the same few words over and over.

Periods grow by scales that double.  At each scale a hash selects positions of
the text in such a way that equal surroundings are selected alike (a string
synchronising set).  A run repeats its selected positions at the distance of its
period, so pairs of neighbouring positions with equal surroundings propose all
periods of the scale.  Stretches with a far smaller period would select nothing
or everything; they are known from the scales before and left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A run has at least so many words, and so many times its period.
MIN_LENGTH = 6
MIN_TIMES = 4
# Periods below the first scale are found by comparing each word with the one so many places on.
FIRST_SCALE = 4
# Texts of similar length are searched together, up to so many words at a time.
BATCH_WORDS = 1 << 15
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The 64-bit names of pairs of neighbouring stretches, from the names of both."""
    mixed = left * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed = (mixed + right) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(29)


def close_runs(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of all runs with one of the smallest periods."""
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[period:] == words[:len(words) - period]
    turns = np.flatnonzero(np.diff(same))
    begin, end = turns[::2], turns[1::2] + period
    long = end - begin >= MIN_TIMES * period
    begin, end = begin[long], end[long]
    if period > 1:
        # The periods 2 and 3 only hide a smaller one where all words are equal.
        mixed = (words[begin[:, None] + np.arange(1, period)] != words[begin, None]).any(1)
        begin, end = begin[mixed], end[mixed]
    return begin, end


def selected(names: np.ndarray, scale: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The synchronising positions of a scale: where the least hash among the next ``scale`` stretches is at either end.

    ``names`` are those of the stretches of ``scale`` words.  Stretches within
    the runs from ``begin`` to ``end``, whose periods are far smaller, take no part.
    """
    inside = np.zeros(len(names) + 1, np.int64)
    long = end - begin >= scale
    np.add.at(inside, begin[long], 1)
    np.add.at(inside, end[long] - scale + 1, -1)
    order = np.where(np.cumsum(inside[:-1]) > 0, NEVER, names)
    least, width = order, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero(((least == order[:len(least)]) | (least == order[scale:])) & (least != NEVER))


def growth(words: np.ndarray, at: np.ndarray, gap: np.ndarray, way: int, width: int) -> np.ndarray:
    """How many words from ``at`` on (backwards if ``way`` is -1) equal those ``gap`` places further."""
    total = np.zeros(len(at), np.int64)
    active = np.arange(len(at))
    while len(active):
        places = (at + way * total)[active, None] + way * np.arange(width)
        others = places + gap[active, None]
        same = (places >= 0) & (others < len(words))
        same &= words[places.clip(0)] == words[others.clip(max=len(words) - 1)]
        more = np.where(same.all(1), width, same.argmin(1))
        total[active] += more
        active = active[more == width]
    return total


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``begin, end, period`` of all runs in a row of word numbers that has no repeated stretch over ``longest`` words."""
    close = {p: close_runs(words, p) for p in range(1, FIRST_SCALE)}
    found = [np.stack([begin, end, np.full(len(begin), p)], 1) for p, (begin, end) in close.items()]
    names = words.astype(np.uint64)
    scale = 1
    while scale * MIN_TIMES <= longest:
        if scale >= FIRST_SCALE:
            known = np.concatenate(found)
            known = known[known[:, 2] * MIN_TIMES <= scale]
            places = selected(names, scale, known[:, 0], known[:, 1])
            context = joined(names[:-scale], names[scale:])[places]
            order = np.argsort(context, kind="stable")
            before, after = order[:-1], order[1:]
            gap = places[after] - places[before]
            pairs = (context[before] == context[after]) & (gap >= scale) & (gap < 2 * scale)
            gap, at = gap[pairs], places[before][pairs]
            order = np.lexsort((at, gap))
            gap, at = gap[order], at[order]
            # Pairs of one period whose equal surroundings touch belong to one stretch.
            first = np.ones(len(at), bool)
            first[1:] = (gap[1:] != gap[:-1]) | (at[1:] - at[:-1] > 2 * scale)
            begin, gap, end = at[first], gap[first], at[np.roll(first, -1)] + 2 * scale
            begin = begin - growth(words, begin - 1, gap, -1, scale)
            end = end + growth(words, end, gap, 1, scale) + gap
            long = end - begin >= MIN_TIMES * gap
            found.append(np.unique(np.stack([begin, end, gap], 1)[long], axis=0))
        names, scale = joined(names[:-scale], names[scale:]), scale * 2
    runs = np.concatenate(found)
    return runs[runs[:, 1] - runs[:, 0] >= MIN_LENGTH]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """``start, length, period`` of the runs of every text, by start and period.  Texts are lists of words."""
    known = dict(zip(dict.fromkeys(w for text in texts for w in text), count(len(texts) + 1)))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes + 1) - sizes
    # Before each text stands a word of its own, so that nothing repeats across texts.
    words = np.zeros(int(sizes.sum()) + len(texts), np.int64)
    words[begins - 1] = np.arange(1, len(texts) + 1)
    for begin, text in zip(begins, texts):
        words[begin:begin + len(text)] = list(map(known.__getitem__, text))
    runs = find_runs(words, int(sizes.max(initial=0)))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs = np.stack([runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that are left if every run says its period once, joined by spaces."""
    if len(runs):
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~dropped)]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame, key: str) -> DataFrame:
    """``key, runs, collapsed`` of every row: its runs of repeated words, and its text with each run cut to one period.

    Words end at ASCII white space.  A run is a stretch of at least
    ``MIN_LENGTH`` words and ``MIN_TIMES`` times its smallest period that no
    neighbouring word continues.  NULL and empty texts have no runs and an
    empty rest.  ``key`` may be NULL or repeat; each row is judged by itself.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text.as_py() or "").encode().split() for text in batch.column("text")]
            runs: list = [None] * len(texts)
            together, n = [], 0
            for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
                if together and n + len(texts[i]) > BATCH_WORDS:
                    for j, found in zip(together, runs_of_texts([texts[j] for j in together])):
                        runs[j] = found
                    together, n = [], 0
                together.append(i)
                n += len(texts[i])
            for j, found in zip(together, runs_of_texts([texts[j] for j in together])):
                runs[j] = found
            rest = pa.array([collapsed(t, r).decode() for t, r in zip(texts, runs)], pa.string())
            items = np.concatenate([*runs, np.zeros((0, 3), np.int64)])
            offsets = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            fields = pa.StructArray.from_arrays([pa.array(items[:, i]) for i in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.ListArray.from_arrays(pa.array(offsets), fields), rest],
                                             [key, "runs", "collapsed"])

    types = "runs array<struct<start long, length long, period long>>, collapsed string"
    return docs.select(key, "text").mapInArrow(search, f"`{key}` {docs.schema[key].dataType.simpleString()}, {types}")
