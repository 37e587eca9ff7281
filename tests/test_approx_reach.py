"""Approximate reach per city against the exact distinct count."""

import os

import duckdb
import pytest

from leadlake.plans import cleaning
from leadlake.plans import sql as checks

# Exact distinct normalized phones and rows per city, from the SQL of the phone rule.
EXACT_REACH = checks.check_statements()["normalize_phones"].replace(
    "SELECT feed, row_id, phone_raw, phone FROM normalized",
    "SELECT r.city, count(*), count(DISTINCT n.phone) FROM normalized n JOIN raw r USING (feed, row_id) "
    "WHERE r.city IS NOT NULL GROUP BY r.city")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_estimates_within_five_percent(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    exact = {city: (rows, distinct) for city, rows, distinct in con.execute(EXACT_REACH).fetchall()}
    got = {r["city"]: (r["rows"], r["phones_est"]) for r in cleaning.approx_city_reach(spark, folder).collect()}
    assert set(got) == set(exact)
    for city, (rows, distinct) in exact.items():
        assert got[city][0] == rows
        assert abs(got[city][1] - distinct) <= 0.05 * distinct
