"""Coverage upkeep, SQL checks on the stored tables, and streaming restarts."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from leadlake.operators import coverage as V
from leadlake.plans import cleaning, coverage, master
from leadlake.plans.sql import check_statements
from leadlake.streaming import jobs as J


def test_reset_ledger(spark):
    ledger = spark.createDataFrame([("gmaps:A:x", None), ("gsearch:A:x", None), ("gsearch_smm:A", None)],
                                   "task_key string, completed_at timestamp_ntz")
    assert [r[0] for r in V.reset_ledger(ledger, "gsearch").collect()] == ["gmaps:A:x"]
    assert V.reset_ledger(ledger, "ALL").count() == 0


def test_pending_and_done_add_up(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    report = coverage.plan_coverage(spark, base)
    pending = coverage.pending_tasks(spark, base).count()
    assert report.count() == pending + report.where("done").count()


JOBS = {"expand_targets": coverage.expand_targets, "pending_tasks": coverage.pending_tasks,
        "record_completed": coverage.record_completed, "reset_ledger": coverage.reset_ledger,
        "read_leads": master.read_leads, "union_feeds": cleaning.union_feeds}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_jobs_match_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for t in ("city_targets", "task_ledger", "master_leads", "map_listings", "search_leads", "directory_leads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = sorted(map(tuple, con.execute(check_statements()[name]).fetchall()), key=repr)
    got = sorted((tuple(r) for r in JOBS[name](spark, base).collect()), key=repr)
    assert got == expected


def land(df, folder):
    """Drop one file of rows into a landing folder, as an upstream writer would."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_status_merge_restart_and_regrouping(spark, scratch):
    landing = f"{scratch}/landing"
    marks_schema = "phone string, cycle_id string"
    m = spark.createDataFrame([(1, "+911", "New"), (2, "+912", "replied"), (3, "+913", "New")],
                              "master_seq long, phone string, status string")
    land(spark.createDataFrame([("+911", "c1")], marks_schema), landing)

    def marks():
        return J.file_stream(spark, landing, "*.parquet", spark.read.parquet(landing).schema)

    first = J.stream_status_merge(marks(), m, f"{scratch}/out")
    assert {r["master_seq"]: r["status"] for r in first.collect()} == {1: "contacted", 2: "replied", 3: "New"}
    land(spark.createDataFrame([("+912", "c2"), ("+913", "c2"), ("+911", "c2")], marks_schema), landing)
    again = J.stream_status_merge(marks(), m, f"{scratch}/out")
    assert {r["master_seq"]: r["status"] for r in again.collect()} == {1: "contacted", 2: "replied", 3: "contacted"}
    replay = J.stream_status_merge(marks(), m, f"{scratch}/out")
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, again.collect()))


def test_first_seen_drops_late_rows(spark, scratch):
    landing = f"{scratch}/listings"
    schema = "row_id long, business_name string, city string, search_keyword string, scraped_at string"
    land(spark.createDataFrame([(1, "Cafe", "A", "x", "2026-03-10T00:00:00"),
                                (2, " cafe ", "A", "x", "2026-03-10T01:00:00")], schema), landing)

    def stream():
        return J.file_stream(spark, landing, "*.parquet", spark.read.parquet(landing).schema, 1)

    J.stream_first_seen(stream(), f"{scratch}/out")
    land(spark.createDataFrame([(3, "Old", "A", "x", "2026-03-01T00:00:00"),
                                (4, "New", "A", "x", "2026-03-09T12:00:00")], schema), landing)
    keys = J.stream_first_seen(stream(), f"{scratch}/out")
    assert sorted(r["name_key"] for r in keys.collect()) == ["cafe", "new"]
