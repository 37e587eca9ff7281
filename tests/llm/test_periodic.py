"""Runs of repeated words against a search of every period at every place."""

import hashlib
import random

from leadlake.llm import jobs
from leadlake.llm.periodic import find_periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, from comparing the words for every period in turn."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[str | None]:
    """Invented texts of few different words, with parts that repeat, one within another."""
    rng = random.Random(8)
    texts: list[str | None] = [None, "", " \t", "a", "a a a a a", "a a a a a a", "a b " * 4, "a\x0bb\x0ca b a b a b", "a b " * 9, "ab " * 3000,
                               "Thue Morse " * 2]
    for _ in range(150):
        words: list[str] = []
        kinds = rng.choice(["ab", "abc", "abcdefghijklmnop"])
        for _ in range(rng.randint(1, 6)):
            part = rng.choices(kinds, k=rng.choice([1, 2, 3, 5, 9, 17, 33])) * rng.choice([1, 1, 2, 4])
            words += (part * rng.choice([1, 4, 5, 9]))[:rng.randint(1, 150)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in find_periodic_runs(docs, "doc_id").collect()}
    brief = {r.doc_id: r for r in jobs.report_runs(docs).collect()}
    some = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        some += len(runs)
        assert [tuple(r) for r in found[i].runs] == runs, text
        again = {x for start, length, period in runs for x in range(start + period, start + length)}
        rest = " ".join(w for x, w in enumerate(words) if x not in again)
        assert found[i].collapsed == rest
        top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        assert tuple(brief[i])[1:] == (len(runs), *top, 1000 * top[1] // top[2] if runs else None,
                                       hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(rest.encode()).hexdigest())
    assert some > 150


def test_rows_without_or_with_equal_keys(spark):
    docs = spark.createDataFrame([(None, "x " * 9), (1, "x " * 9), (1, "x " * 9)], "doc_id long, text string")
    assert [r.n_runs for r in jobs.report_runs(docs).collect()] == [1, 1, 1]
    assert jobs.report_runs(docs.where("false")).collect() == []
