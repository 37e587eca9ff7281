"""Every text job over a small made-up corpus with odd rows, against plain-Python versions of its rules."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlake.llm import backoff, jobs, rows, simhash, sketches, stages
from leadlake.llm.packing import best_fill
from leadlake.llm.sharding import difference
from leadlake.llm.suffixes import suffix_array

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple]:
    """Invented documents: copies, near copies, shared passages, empty and missing texts, a repeated row, a long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(300)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    texts = ["\n".join(line(rng.randint(5, 30)) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    passage = line(40)
    texts += [texts[0], texts[0], texts[1] + " end", line(20) + passage + line(9), passage, line(3) + passage,
              None, "", " \t\n", "one", "Two words", "spam " * 400, line(4000), "#$ & " * 90]
    rows = [(i, t, "en", rng.choice(["a", "b", "é", None]), len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[7], None, None, None)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    documents = made_up_texts()
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, documents


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_packing_restores_every_document(spark, corpus):
    base, documents = corpus
    pieces = jobs.pack_sequences(spark, base).collect()
    fills, totals = Counter(), Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fills[p.sequence_id]
        fills[p.sequence_id] += p.length
        totals[p.doc_id] += p.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in fills.values())
    expected = Counter()
    for doc_id, total in {(p.doc_id, p.doc_tokens) for p in pieces}:
        expected[doc_id] += total * sum(d[0] == doc_id for d in documents)
    assert totals == expected


def test_best_fill_finds_the_largest_sum():
    rng = random.Random(1)
    for _ in range(200):
        pieces = [rng.randint(1, 12) for _ in range(rng.randint(0, 7))]
        room = rng.randint(0, 30)
        sums = {0}
        for p in pieces:
            sums |= {s + p for s in sums if s + p <= room}
        chosen = best_fill(Counter(pieces), room)
        assert sum(k * n for k, n in chosen.items()) == max(sums)
        assert all(Counter(pieces)[k] >= n for k, n in chosen.items())


def test_mix_meets_its_targets(spark, corpus):
    base, documents = corpus
    rows = jobs.mix_sources(spark, base).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((d[0], len(WORDS.findall(d[1] or ""))) for d in documents)
    assert all(r.taken <= 2 * r["size"] for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(r.taken == len(r.times) * r["size"] for r in rows)
    first = [min(r.times, default=2) for r in rows]
    assert first == sorted(first) and 0 <= first[0] < 1
    assert jobs.mix_sources(spark, base).collect() == rows


def test_shards_are_even_and_keep_equal_texts_together(spark, corpus):
    base, documents = corpus
    rows = jobs.shard_documents(spark, base).collect()
    assert len(rows) == len(documents)
    shard_of = {}
    for r in rows:
        assert shard_of.setdefault((r["size"], r.text_crc32), r.shard) == r.shard
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_differencing_balances_sizes():
    rng = random.Random(2)
    sizes = [rng.randint(1, 1000) for _ in range(500)]
    sums = Counter()
    for size, given in zip(sizes, difference([[s] for s in sizes], 7)):
        sums[given[0]] += size
    assert max(sums.values()) - min(sums.values()) <= 5


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_are_what_links_connect(spark, corpus):
    base, documents = corpus
    prints = [(d[0], fingerprint(d[1])) for d in documents]
    group = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            group[i] = min(group[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 3)
    first = {g: min(d for (d, _), h in zip(prints, group) if h == g and d is not None) for g in set(group)}
    expected = Counter((d, f"{p:016x}", first[g]) for (d, p), g in zip(prints, group))
    assert rows_of(jobs.group_near_duplicates(spark, base)) == expected


def test_prints_up_to_three_bits_apart_share_a_key():
    """Each of the 43,744 ways in which up to three bits can differ, from a few random fingerprints."""
    errors = np.array([sum(1 << b for b in bits) for n in range(1, 4) for bits in combinations(range(64), n)], np.uint64)
    for bits in np.random.default_rng(4).integers(0, 1 << 64, 5, np.uint64):
        for side in (0, 1):
            own, _ = simhash.meeting_keys(np.array([bits]), side)
            keys, places = simhash.meeting_keys(bits ^ errors, 1 - side)
            assert len(np.unique(places[np.isin(keys, own)])) == len(errors) == 43_744


def test_suffix_array_sorts_suffixes():
    rng = random.Random(3)
    for _ in range(500):
        text = bytes(rng.choices(b"abc"[:rng.randint(1, 3)], k=rng.randint(0, 40))) * rng.randint(1, 3)
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_are_removed(spark, corpus):
    base, documents = corpus
    seen, expected = set(), Counter()
    for d in sorted(documents, key=lambda d: (d[0] is None, d[0] or 0)):
        data = (d[1] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\x01" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\x01+", bytes(gone)))
        expected[d[0], len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert rows_of(jobs.remove_passages(spark, base)) == expected


def test_fingerprints_measure_edits(spark, corpus):
    base, documents = corpus
    rows = jobs.fingerprint_documents(spark, base).collect()
    assert Counter((r.doc_id, r.n_chars) for r in rows) == Counter((d[0], len(d[1] or "")) for d in documents)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].fingerprint == by_id[60].fingerprint
    text, following = documents[20][1], documents[19][1]
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    parts = [set(re.findall(r"[^\n]{1,256}\n?|\n", t)) for t in (text, edited)]
    assert by_id[20].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[20].near_edited == pytest.approx(1 - len(parts[0] ^ parts[1]) / sum(map(len, parts)))


def test_copies_of_a_paragraph_count(spark):
    texts = spark.createDataFrame([("a\nb\n", "b\na\nb\nb\n"), ("", "\n\n"), ("a\na\n", "a\na\n")], "a string, b string")
    a, b = (sketches.sketch(texts[c]) for c in "ab")
    assert [r[0] for r in texts.select(sketches.likeness(a, b)).collect()] == pytest.approx([1 - 2 / 6, 0, 1])


def test_fingerprints_alone_give_small_edits(spark):
    texts = spark.createDataFrame([("".join(f"{i}\n" for i in range(500)), "".join(f"{i}\n" for i in range(1, 501)))], "a string, b string")
    a, b = (sketches.sketch(texts[c]) for c in "ab")
    # Without the digests, only the cells of the fingerprints can tell.
    cells_only = [F.struct(F.array().cast("array<long>").alias("digests"), s["cells"].alias("cells")) for s in (a, b)]
    assert texts.select(sketches.differing(*cells_only)).first()[0] == 2


def test_digests_that_share_all_cells_differ(spark):
    # Made-up digests whose low bits, which choose the cells, are equal.
    lists = spark.createDataFrame([([5], [5 + (1 << 40)]), ([5, 9], [5 + (1 << 40), 9])], "a array<long>, b array<long>")
    a, b = (F.struct(F.col(c).alias("digests"), sketches.cells(F.col(c), sketches.PARTS[0]).alias("cells")) for c in "ab")
    assert [r[0] for r in lists.select(sketches.differing(a, b)).collect()] == [2, 2]


@pytest.mark.parametrize("block_bytes", [8 << 20, 5000])
def test_language_scores_back_off(spark, corpus, monkeypatch, block_bytes):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", block_bytes)
    base, documents = corpus
    texts = [WORDS.findall((d[1] or "").lower()) for d in documents]
    grams, follows = Counter(), Counter()
    # Each word with up to two before it; empty words stand before a text.
    ending = lambda t: [tuple((["", ""] + t)[i:i + 3]) for i in range(len(t))]
    for gram in (g for t in texts for g in ending(t)):
        for n in (1, 2, 3):
            grams[gram[-n:]] += 1
            follows[n, gram[-n:-1]] += 1

    def score(gram):
        if len(gram) == 1 or grams[gram] > 1:
            return math.log(grams[gram] / follows[len(gram), gram[:-1]])
        return math.log(0.4) + score(gram[1:])

    got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_words, r.log_score or 0.0) for r in jobs.score_language(spark, base).collect())
    expected = sorted((-1 if d[0] is None else d[0], len(t), sum(map(score, ending(t))) / max(1, len(t))) for d, t in zip(documents, texts))
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert [g[2] for g in got] == pytest.approx([e[2] for e in expected])


def test_quality_counts(spark, corpus):
    base, documents = corpus
    expected = Counter()
    for d in documents:
        text, words = d[1] or "", WORDS.findall(d[1] or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        expected[d[0], len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated,
                 len(words) < 50 or 100 * repeated > 50 * len(words)] += 1
    judged = jobs.weigh_documents(spark, base)
    assert rows_of(judged.drop("kept", "quality")) == expected
    assert judged.where("base_failed AND kept").isEmpty()


def test_url_rules(spark, tmp_path):
    urls = [None, "", "no scheme.net/", "http://net/", "http://A.Example.NET/en/x?q", "https://x.example.net/de/", "ftp://example.com/de/#a",
            "http://notexample.com/de/", "http://w.org/fr/", "http://w.org/fr", "http://net", "http://x.net?a=/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in jobs.judge_pages(spark, str(tmp_path)).collect()}
    none = (None, "allow")
    assert [got[i] for i in range(len(urls))] == [
        none, none, none, ("net/", "block"), ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"),
        none, ("org/fr/", "allow"), none, none, none]


def test_toxicity_on_held_out_labels(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    scored = jobs.score_documents(spark, base).where("held_out")
    labels = spark.read.parquet(f"{base}/labels.parquet").join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    # Only English texts carry enough examples at this size.
    rows = scored.join(labels.where("lang = 'en'"), "doc_id").select("toxic", "predicted").collect()
    assert sum(r.toxic == r.predicted for r in rows) >= 0.95 * len(rows)


# Names that the stages use themselves on the way.
CLASHING = ("row", "score", "features", "place", "whole", "kept", "time", "times", "size", "file", "at", "first", "spans", "n_removed",
            "_row", "_place", "_kept", "_removed", "_again", "_time")


def test_stages_take_odd_and_empty_tables(spark, corpus):
    base, _ = corpus
    docs = spark.read.parquet(f"{base}/documents.parquet").selectExpr("*", *[f"'x' AS {c}" for c in CLASHING])
    for stage in (stages.drop_toxic, stages.drop_near_duplicates, stages.cut_repeated_passages, stages.mix):
        assert stage(spark, docs, base).columns == docs.columns
        assert stage(spark, docs.limit(0), base).count() == 0
        kept = stage(spark, docs, base)
        assert kept.count() > 0
    assert stages.pack(spark, docs.limit(0), base).count() == 0


def test_sequences_follow_the_training_time(spark, tmp_path):
    rng = random.Random(4)
    # Made-up documents; their lengths differ so much that the files of the mix do, too.
    made = [(i, " ".join(["word"] * int(10 ** rng.uniform(0, 4))), rng.choice("ab")) for i in range(120)]
    spark.createDataFrame(made, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stages.mix(spark, docs, "").write.parquet(f"{tmp_path}/mix")
        pieces = stages.pack(spark, spark.read.parquet(f"{tmp_path}/mix"), "").where("start = 0").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    due = [doc_id for _, _, doc_id in sorted((time, r.row, r.doc_id) for r in jobs.mixed(docs).collect() for time in r.times)]
    tasks = {}
    for p in pieces:
        tasks.setdefault(p.sequence_id >> 33, []).append(p.doc_id)
    assert len(tasks) > 2
    for _, packed in sorted(tasks.items()):
        assert sorted(packed) == sorted(due[:len(packed)])
        due = due[len(packed):]
    assert not due


def test_checksums_of_pieces(spark, corpus):
    from leadlake.llm.packing import END_ID

    base, _ = corpus
    empty = [p for p in jobs.pack_sequences(spark, base).collect() if p.doc_tokens == 1]
    assert empty and {p.ids_crc32 for p in empty} == {zlib.crc32(END_ID.to_bytes(4, "little"))}


def test_cut_texts_keep_their_own_replacement_characters(spark, tmp_path):
    # Made up: a passage that begins and ends within a character where it repeats, in a text that holds U+FFFD itself.
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdefghij", k=150))
    texts = [f"é{passage}é", f"odd \ufffd sign ê{passage}ê and more \ufffd"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/docs")
    kept = {r.doc_id: r.text for r in stages.cut_repeated_passages(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()}
    assert kept[0] == texts[0]
    assert kept[1] in ("odd \ufffd sign ê and more \ufffd", "odd \ufffd sign êê and more \ufffd", "odd \ufffd sign  and more \ufffd")


def test_fingerprints_of_long_texts_take_time_in_proportion(spark):
    def seconds(lines: int) -> float:
        # Two invented texts without a line in common.
        df = spark.range(1).select(*[F.array_join(F.transform(F.sequence(F.lit(1), F.lit(lines)), lambda i: F.concat(F.lit(c), i)), "\n").alias(c)
                                     for c in "ab"]).checkpoint()
        began = time.monotonic()
        a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
        assert df.select(rows.let(F.struct(a.alias("a"), b.alias("b")), lambda d: sketches.likeness(d["a"], d["b"])).alias("near")).first().near == 0
        return time.monotonic() - began

    seconds(100)
    assert seconds(8000) < 3.5 * seconds(4000) + 2


def test_packed_ids_are_the_tokenizer_s(spark, corpus):
    base, documents = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for _, text, *_ in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[tuple(ids)] += 1
    found: dict = {}
    docs = spark.read.parquet(f"{base}/documents.parquet").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    for p in sorted(stages.pack(spark, docs, base).collect(), key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += p.ids
    assert len(found) > 70 and all(expected[tuple(ids)] for ids in found.values())
