"""Feeds as collected or scraped can be read, and collection runs add up in one ledger."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from leadlake.plans import cleaning, outreach, pages
from leadlake.sources import sinks
from leadlake.sources.tables import CLEAN_COLUMNS, MAP_FEED, damaged_files, read_feed, table


def test_csv_feed_without_row_ids_is_read_by_header(spark, scratch):
    # Made-up listings, with the columns in another order than the layout's.
    with open(f"{scratch}/listings.csv", "w") as f:
        f.write('phone,business_name,city\n+91001,"Shop, ""One""\nLane 2",Pune\n0042,Two,Delhi\n')
    rows = read_feed(spark, scratch, MAP_FEED, fmt="csv").orderBy("row_id").collect()
    assert [(r["business_name"], r["phone"], r["city"], r["category"]) for r in rows] == [
        ('Shop, "One"\nLane 2', "+91001", "Pune", None), ("Two", "0042", "Delhi", None)]
    assert rows[0]["row_id"] < rows[1]["row_id"]


def test_damaged_files_are_skipped_and_listed(spark, scratch):
    spark.range(20).selectExpr("id AS row_id", "'x' AS business_name").repartition(2).write.parquet(f"{scratch}/feed")
    # Deliberately not a Parquet file.
    with open(f"{scratch}/feed/part-damaged.parquet", "w") as f:
        f.write("made up for the test")
    assert read_feed(spark, f"{scratch}/feed", MAP_FEED).count() == 20
    assert [os.path.basename(r["path"]) for r in damaged_files(spark, f"{scratch}/feed").collect()] == ["part-damaged.parquet"]


def test_collection_runs_share_a_ledger_and_repeat_safely(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    first = pages.collect_map_leads(spark, base, "run0001", scratch).collect()
    pages.collect_directory_leads(spark, base, "run0001", scratch)
    assert sorted(pages.collect_map_leads(spark, base, "run0001", scratch).collect()) == sorted(first)
    assert read_feed(spark, f"{scratch}/map_feed", MAP_FEED).count() == len(first)
    ledger = {r["task_key"]: r["completed_at"] for r in pages.current_ledger(spark, base, scratch).collect()}
    for kinds in (("place", "feed"), ("cards",)):
        for r in pages.finished_tasks(pages.flagged(spark, base, *kinds)).collect():
            assert ledger[r["task_key"]] >= r["completed_at"]


def test_task_with_a_flagged_page_stays_pending(spark):
    at = datetime(2027, 1, 1)
    parsed = spark.createDataFrame([("a", None, at), ("a", "blocked", at), ("b", None, at), (None, None, at)],
                                   "task_key string, reason string, captured_at timestamp")
    assert [r["task_key"] for r in pages.finished_tasks(parsed).collect()] == ["b"]


def test_clean_snapshot_holds_the_clean_columns(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    rows = cleaning.write_clean(spark, base, out=scratch).count()
    cleaning.write_clean(spark, base, out=scratch)
    stored = sinks.read_clean(spark, scratch)
    assert stored.columns == [*CLEAN_COLUMNS, "lead_rank"]
    assert stored.count() == rows > 0


def test_draining_stops_at_an_empty_queue(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    table(spark, base, "model_responses").write.parquet(f"{scratch}/model_responses.parquet")
    table(spark, base, "master_leads").withColumn("status", F.lit("contacted")).write.parquet(f"{scratch}/master_leads.parquet")
    assert outreach.drain_outreach(spark, scratch, out=f"{scratch}/out").count() == 0
    assert not os.path.exists(f"{scratch}/out/master")
