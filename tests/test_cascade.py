"""The contact filter and the three-pass dedup cascade."""

import random

from pyspark.sql import functions as F

from leadlake.functions.phones import DialRule
from leadlake.operators import cleaning as C
from leadlake.sources.tables import RAW_COLUMNS

# Any ten digits after +91 are accepted, so the test phones stay as written.
PERMISSIVE = [DialRule("IN", "91", "0", r"\d{10}")]

COLS = ["feed", "feed_rank", "row_id"] + list(RAW_COLUMNS)


def raw_frame(spark, rows):
    """rows: (row_id, name, city, phone, email, website) in the search feed."""
    full = []
    for row_id, name, city, phone, email, website in rows:
        rec = dict.fromkeys(COLS)
        rec.update(feed="search", feed_rank=1, row_id=row_id, business_name=name, city=city, phone=phone,
                   email=email, website=website)
        full.append(tuple(rec[c] for c in COLS))
    schema = "feed string, feed_rank int, row_id long, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(full, schema)


def cascade_ids(spark, df):
    leads = C.clean_leads(df, PERMISSIVE, "2027-01-01")
    return [r["row_id"] for r in leads.orderBy("lead_rank").collect()]


def test_golden_cascade(spark):
    p1, p2, p3, p4 = "+919000000001", "+919000000002", "+919000000003", "+919000000004"
    df = raw_frame(spark, [
        (1, "Alpha", "Pune", None, "e1@x.example", None),
        (2, "Beta", "Pune", p1, "e1@x.example", None),
        (3, "Gamma", "Pune", p1, "e2@x.example", None),
        (4, "Delta", "Pune", None, "e2@x.example", None),
        (5, "Echo", "Delhi", p2, None, None),
        (6, "Echo", "Delhi", None, "e3@x.example", None),
        (7, "echo", "Delhi", p3, None, None),
        (8, None, "Delhi", p4, "e4@x.example", None),
        (9, "Fox", "Delhi", None, None, "w"),
        (10, "Golf", "Delhi", None, None, None),
    ])
    assert cascade_ids(spark, df) == [2, 4, 6, 7, 9, 8]


def brute_force(rows):
    """A plain-Python reading of the cascade rules, giving the expected result."""
    def keep_first(items, key, order):
        seen, kept, keyless = set(), [], []
        for r in sorted(items, key=order):
            k = key(r)
            if k is None:
                keyless.append(r)
            elif k not in seen:
                seen.add(k)
                kept.append(r)
        return kept + keyless

    reach = [r for r in rows if r[3] or r[4] or r[5]]
    a = keep_first(reach, lambda r: r[3], lambda r: r[0])
    b = keep_first(a, lambda r: r[4], lambda r: (r[3] is None, r[0]))
    c = keep_first(b, lambda r: (r[1], r[2]) if r[1] is not None and r[2] is not None else None,
                   lambda r: (r[4] is None, r[3] is None, r[0]))
    return [r[0] for r in sorted(c, key=lambda r: (r[1] is None or r[2] is None, r[4] is None, r[3] is None, r[0]))]


def test_cascade_matches_brute_force_and_partitioning(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(1, 400):
        rows.append((
            i,
            rnd.choice([None, "A", "B", "C", "a", "D"]),
            rnd.choice([None, "X", "Y"]),
            rnd.choice([None, None, "+919000000001", "+919000000002", "+919000000003"] + [f"+91900000{i:04d}"]),
            rnd.choice([None, None, "e1@x.example", "e2@x.example", f"u{i}@x.example"]),
            rnd.choice([None, None, "w"]),
        ))
    df = raw_frame(spark, rows)
    expected = brute_force(rows)
    assert cascade_ids(spark, df) == expected
    assert cascade_ids(spark, df.repartition(7, "row_id")) == expected


def test_cascade_keys_unique(spark):
    rows = [(i, f"N{i % 5}", "C", f"+91900000{i % 9:04d}", f"e{i % 4}@x.example", None) for i in range(1, 60)]
    leads = C.clean_leads(raw_frame(spark, rows), PERMISSIVE, "2027-01-01")
    for key in ("phone", "email"):
        dup = leads.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").count()
        assert dup == 0
    assert leads.select("lead_rank").distinct().count() == leads.count()
