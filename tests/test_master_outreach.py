"""New-lead detection, status marks, the outreach queue and successive cycles."""

import os

from pyspark.sql import functions as F

from leadlake.operators import master as M
from leadlake.operators import outreach as O
from leadlake.plans import outreach as plans_outreach
from leadlake.plans.outreach import run_cycle
from leadlake.sources import master_log

MASTER_SCHEMA = ("master_seq long, business_name string, category string, city string, phone string, email string, "
                 "website string, google_maps_url string, address string, rating string, source string, "
                 "date_added string, status string, search_keyword string, scraped_at string, search_query string, "
                 "is_linkedin string")


def master_frame(spark, rows):
    """rows: (master_seq, name, phone, email, status)."""
    full = [(s, n, "Cafe", "Pune", p, e, None, None, None, "4.1", "google_maps", "2026-01-01", st, "cafes",
             "2026-01-01T00:00:00", None, None) for s, n, p, e, st in rows]
    return spark.createDataFrame(full, MASTER_SCHEMA)


def test_new_leads_two_anti_joins(spark):
    master = master_frame(spark, [(1, "A", "p1", "e1", "New")])
    clean = spark.createDataFrame([("f", 1, "p1", "e9"), ("f", 2, "p9", " E1 "), ("f", 3, "p8", "e8"),
                                   ("f", 4, None, None)], "feed string, row_id long, phone string, email string")
    first = M.new_leads(clean, master)
    assert sorted(r["row_id"] for r in first.collect()) == [3, 4]
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    grown = master.unionByName(master_frame(spark, [(2, "B", "p8", "e8", "New"), (3, "C", None, None, "New")]))
    assert sorted(r["row_id"] for r in M.new_leads(clean, grown).collect()) == [4]


def test_mark_contacted_keeps_final_status(spark):
    master = master_frame(spark, [(1, "A", " +911 ", None, "New"), (2, "B", "+911", None, " Replied"),
                                  (3, "C", "+912", None, "contacted"), (4, "D", "+913", None, None)])
    marks = spark.createDataFrame([("+911",), ("+911 ",), ("+912",), (None,), ("  ",)], "phone string")
    got = {r["master_seq"]: (r["status"], r["changed"]) for r in O.mark_contacted(master, marks).collect()}
    assert got == {1: ("contacted", True), 2: (" Replied", False), 3: ("contacted", False), 4: (None, False)}


def test_queue_dedups_dial_keys_in_master_order(spark):
    master = master_frame(spark, [(5, "A", "+919876543210", None, "New"), (3, "B", "09876543210", None, "New"),
                                  (4, "", "9123456789", None, "New"), (6, "C", "98765 43211", None, "new "),
                                  (7, None, "98765 43212", None, "New")])
    queue = O.outreach_queue(O.queue_items(master)).collect()
    assert [(r["queue_rank"], r["master_seq"], r["clean_phone"], r["business_name"]) for r in queue] == [
        (1, 3, "919876543210", "B"), (2, 7, "919876543212", "Business")]


def test_cycles_drain_backlog(spark, scratch):
    rows = [(i, f"Shop {i}", f"+9198765{i:05d}", None, "New") for i in range(1, 26)]
    master = master_frame(spark, rows)
    master.write.parquet(f"{scratch}/master_leads.parquet")
    spark.createDataFrame([], "request_id string, body string").write.parquet(f"{scratch}/model_responses.parquet")
    sizes = [run_cycle(spark, scratch, f"cyc{k:04d}", f"{scratch}/out").count() for k in range(1, 5)]
    assert sizes == [10, 10, 5, 0]
    last = master_log.history(spark, f"{scratch}/out/master")[-1].read(spark)
    assert last.where(F.col("status") == "contacted").count() == 25
    assert run_cycle(spark, scratch, "cyc0001", f"{scratch}/out").count() == 10


def test_outbox_history_matches_the_cycles(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch, "history")
    assert plans_outreach.outbox_history(spark, out).count() == 0
    drained = plans_outreach.drain_outreach(spark, base, cycles=3, out=out).collect()
    history = plans_outreach.outbox_history(spark, out).collect()
    assert sorted((r["master_seq"], int(r["cycle_id"][3:]), r["queue_rank"]) for r in history) == \
        sorted((r["master_seq"], r["cycle"], r["queue_rank"]) for r in drained)
    assert all(r["request_id"] == f"{r['cycle_id']}:{r['master_seq']}" for r in history)
    assert all(r["message"] and r["wa_link"].startswith("https://wa.me/" + r["clean_phone"]) for r in history)
    assert len({r["master_seq"] for r in history}) == len(history) == 30
