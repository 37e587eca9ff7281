"""The filter audit against a plain count of what each filter removes, order by order."""

import re
from collections import Counter
from itertools import permutations

import pytest

from leadlake.llm import audit, jobs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")

plain = " ".join(f"w{i}" for i in range(200))
# Invented texts at and beside the limits of each filter.
TEXTS = [plain, plain, plain, plain.replace("w199", ""), " ".join(["a", "b"] * 100), " ".join(f"w{i % 100}" for i in range(200)),
         " ".join(f"w{i % 99}" for i in range(200)), "A" * 2 + "é" * 98, "A" * 3 + "é" * 97, plain + " ABCDEFGHIJKLMNOPQRSTUVWXYZ", plain + " #", "100% | *",
         None, "", " ", " ".join(["x"] * 300), plain]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("audit"))
    docs = [(i * 5 % 17, text, ["a", "b", "", None][i % 4]) for i, text in enumerate(TEXTS)]
    docs += [docs[0], (None, plain, "a")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(12)] + [(3, 0, 0), (None, 1, 1)]
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, fails int").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, docs, labels


def failures(doc_id, text, docs) -> set[str]:
    text = text or ""
    words = WORDS.findall(text)
    rules = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)),
             "E": doc_id is not None and any(d[0] is not None and d[0] < doc_id and (d[1] or "") == text for d in docs)}
    return {name for name, fails in rules.items() if fails}


def test_audit_counts_every_order(spark, corpus):
    base, docs, labels = corpus
    good = {i for i, quality, _ in labels if quality and i is not None}
    toxic = {i for i, _, bad in labels if bad and i is not None}
    judged = [(d[0], d[2] or "", failures(d[0], d[1], docs)) for d in docs]
    expected, shapley = {}, Counter()
    for part in {p for _, p, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in judged if p == part]
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = sum(name in f for _, p, f in judged if p == part)
                shapley[part, name] += len(gone)
                expected[part, order, step] = (len(left), len(gone), failing - len(gone), sum(f == {name} for _, p, f in judged if p == part),
                                               sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    found = jobs.audit_filters(spark, base).collect()
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step], r
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_fields_hold_very_large_counts(spark):
    # Counts near the largest row count there can be must not run over into the next field.
    n = (1 << 62) + 1
    assert audit.unpacked(n * audit.outcomes(1, "AB"), 4) == [n, 0, 0, n]
    assert audit.unpacked(n * audit.outcomes(3, "AB") + n * audit.outcomes(2, "AB"), 4) == [n, n, 2 * n, 0]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.audit_filters(spark, str(tmp_path)).collect() == []
