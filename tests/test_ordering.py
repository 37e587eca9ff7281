"""Distributed numbering and running maxima against plain-Python versions."""

import random

from pyspark.sql import functions as F

from leadlake.operators.ordering import keep_first, running_max_before, sequence_rows


def test_sequence_rows_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 3), i, rnd.random() < 0.3) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, id long, flag boolean").repartition(9)
    order = [F.col("flag"), F.col("g").desc(), F.col("id")]
    got = {r["id"]: r["n"] for r in sequence_rows(df, order, "n", start=11).collect()}
    expected = sorted(rows, key=lambda r: (r[2], -r[0], r[1]))
    assert got == {r[1]: i + 11 for i, r in enumerate(expected)}


def test_running_max_before(spark):
    rnd = random.Random(5)
    rows = [(k, i, rnd.choice([None, rnd.randint(0, 100)])) for k in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, i long, v long").repartition(5)
    got = {(r["k"], r["i"]): r["m"] for r in running_max_before(df, ["k"], [F.col("i")], "v", "m").collect()}
    for k in ("a", "b"):
        best = None
        for _, i, v in [r for r in rows if r[0] == k]:
            assert got[(k, i)] == best
            if v is not None:
                best = v if best is None else max(best, v)


def test_keep_first_hot_key(spark):
    rows = [(i, "hot" if i % 3 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, key string")
    kept = keep_first(df, ["key"], [F.col("id")])
    assert kept.count() == 1 + sum(1 for r in rows if r[1] is None)
    assert kept.where(F.col("key") == "hot").first()["id"] == 1


def test_running_max_before_keys_across_many_partitions(spark):
    rnd = random.Random(11)
    # One key holds most rows and spans many sorted partitions; many keys hold a row or two.
    rows = [("hot", i, rnd.choice([None, rnd.randint(0, 10_000)])) for i in range(3000)]
    rows += [(f"k{j:03d}", i, rnd.choice([None, rnd.randint(0, 50)])) for j in range(200) for i in range(rnd.randint(1, 3))]
    df = spark.createDataFrame(rows, "k string, i long, v long").repartition(7)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                              "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["k"], r["i"]): r["m"] for r in running_max_before(df, ["k"], [F.col("i")], "v", "m").collect()}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    best = {}
    expected = {}
    for k, i, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(k, i)] = best.get(k)
        if v is not None:
            best[k] = v if best.get(k) is None else max(best[k], v)
    assert len(got) == len(rows)
    assert got == expected
