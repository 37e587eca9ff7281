"""Runs that follow each other go on from what the last one left."""

import os
import time

from leadlake.functions.emails import find_emails
from leadlake.plans import master, outreach, streams
from leadlake.sources.tables import table


def test_next_cycle_takes_the_next_leads(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    first, second, again = (
        {r["master_seq"] for r in outreach.outreach_cycle(spark, base, cycle, out=scratch).collect()}
        for cycle in ("cyc0001", "cyc0002", "cyc0002"))
    assert first and second and not first & second
    assert again == second


def test_second_sync_adds_nothing_and_keeps_the_first(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    first = master.append_master(spark, base, "run0001", out=scratch)
    second = master.append_master(spark, base, "run0002", out=scratch)
    assert sorted(first.collect()) == sorted(second.collect())
    assert second.select("master_seq").distinct().count() == second.count()


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    for name in ("outreach_marks", "master_leads"):
        table(spark, base, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    expected = sorted(map(tuple, streams.stream_status_merge(spark, base).collect()))
    assert sorted(map(tuple, streams.stream_status_merge(spark, scratch).collect())) == expected


def test_long_unbroken_text_is_searched_in_linear_time(spark):
    row = spark.range(1).selectExpr("concat(repeat('a', 1000000), ' write to info@shop.example') AS text")
    began = time.monotonic()
    assert row.select(find_emails("text").alias("found")).first()["found"] == ["info@shop.example"]
    assert time.monotonic() - began < 30
