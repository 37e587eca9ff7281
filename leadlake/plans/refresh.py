"""Runs that take stored pages all the way into the master, and master histories replayed from the feeds.

All tables of a run live under one ``out`` folder: what was collected for each
feed, the ledger, the clean snapshots, the added leads, and the history of the
master that outreach reads, too.  Every step stores its result under the run's
id before the next one starts, so a run that stopped goes on after its last
finished step, and a finished run that is repeated changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators import cleaning as C
from leadlake.operators import master as M
from leadlake.operators import pages as PG
from leadlake.operators.ordering import sequence_rows
from leadlake.plans import outreach
from leadlake.plans import pages as P
from leadlake.plans.inputs import DEFAULT_RUN_DATE, master, master_for, plan_rules, raw_leads
from leadlake.session import work_dir
from leadlake.sources import master_log, sinks
from leadlake.sources.tables import FEEDS, RAW_COLUMNS, FeedLayout, tag_feed, union_feeds

# Where a collected row comes from: its page, the card or hit on it, and the lead of the hit.
ORIGIN = ("page_id", "item_index", "lead_index")
ADDED_COLUMNS = ("master_seq", "feed", "row_id", *ORIGIN, "business_name", "city", "phone", "email")


def collected_rows(spark: SparkSession, base: str, parsed: DataFrame, layout: FeedLayout) -> DataFrame:
    """New rows of one feed from parsed pages, with their ``ORIGIN``."""
    none = F.lit(0)
    if layout.feed == "map":
        rows = P.dedup_map_rows(P.map_rows(parsed.where("kind = 'place'"))).withColumns({"item_index": none, "lead_index": none})
    elif layout.feed == "directory":
        rows = P.directory_rows(parsed.where("kind = 'cards'"), P.glyph_map(spark, base)) \
            .withColumnRenamed("card_index", "item_index").withColumn("lead_index", none)
    else:
        rows = P.search_rows(parsed.where("kind = 'serp'"), parsed.where("kind = 'site'")).withColumnRenamed("hit_index", "item_index")
    return rows.select(*ORIGIN, *layout.columns)


def extend_feed(spark: SparkSession, base: str, parsed: DataFrame, layout: FeedLayout, root: str) -> DataFrame:
    """Collected rows numbered behind all stored and earlier collected rows of their feed, in the order of capture."""
    captured = parsed.select("page_id", "captured_at")
    rows = collected_rows(spark, base, parsed, layout).join(captured, "page_id")
    earlier = raw_leads(spark, base).where(F.col("feed") == layout.feed).select("row_id")
    written = [path for _, path in sinks.finished_versions(spark, root)]
    if written:
        earlier = earlier.unionByName(spark.read.parquet(*written).select("row_id"))
    last = earlier.agg(F.max("row_id")).first()[0]
    start = 0 if last is None else last + 1
    return sequence_rows(rows, [F.col(c) for c in ("captured_at", *ORIGIN)], "row_id", start=start).drop("captured_at")


def collected_feeds(spark: SparkSession, out: str, run_id: str) -> DataFrame:
    """All feed rows that the runs under ``out`` up to ``run_id`` have collected, with ``ORIGIN``."""
    parts = []
    for layout in FEEDS:
        runs = sinks.finished_versions(spark, f"{out}/{layout.feed}_feed")
        parts.append(tag_feed(spark.read.parquet(*[path for run, path in runs if run <= run_id]), layout))
    return union_feeds(*parts).select("feed", F.col("feed_rank").cast("int").alias("feed_rank"), "row_id", *RAW_COLUMNS, *ORIGIN)


@dataclass(frozen=True)
class StoredFeeds:
    """Rows of the stored feeds, and the cleaning keys of those that can be reached."""

    rows: DataFrame
    keys: DataFrame


def stored_feeds(spark: SparkSession, base: str) -> StoredFeeds:
    rows = raw_leads(spark, base)
    return StoredFeeds(rows, C.reachable_keys(rows, plan_rules(spark, base)))


def lasting_feeds(spark: SparkSession, base: str) -> StoredFeeds:
    """The stored feeds for several cleanings, each with more collected rows than the one before.

    A row that another one with its phone precedes is dropped by all of them.
    So it is left out here, and contacts are normalized only once.
    """
    feeds, path = stored_feeds(spark, base), work_dir(spark, "lasting-feeds")
    C.dedup_phone(feeds.keys).write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    feeds.rows.join(keys.select("feed", "row_id"), ["feed", "row_id"], "left_semi").write.parquet(f"{path}/rows")
    return StoredFeeds(spark.read.parquet(f"{path}/rows"), keys)


def refresh(spark: SparkSession, base: str, pages: DataFrame, run_id: str, out: str, run_date: str = DEFAULT_RUN_DATE,
            known_by_name: bool | None = None, stored: Callable[[], StoredFeeds] | None = None) -> DataFrame:
    """Collect leads from ``pages``, add them to the feeds, clean the feeds and add unseen leads to the newest master.

    Returns the added leads.  Runs under one ``out`` have ids that sort in the
    order in which they run.  A lead without phone and email is compared by
    name and place where ``known_by_name`` says so, by default on masters
    that earlier runs have continued.  Several runs can share what ``stored``
    gives for the stored feeds.
    """
    done = sinks.finished_version(spark, f"{out}/report", run_id)
    if done:
        return spark.read.parquet(sinks.finished_version(spark, f"{out}/added", run_id)).select(*ADDED_COLUMNS)
    parsed = sinks.step(spark, f"{out}/parsed", run_id, lambda: PG.parse_with_flags(pages))
    for layout in FEEDS:
        root = f"{out}/{layout.feed}_feed"
        sinks.step(spark, root, run_id, lambda: extend_feed(spark, base, parsed, layout, root))
    sinks.step(spark, f"{out}/ledger", run_id, lambda: P.record_completed(
        P.current_ledger(spark, base, out).unionByName(P.finished_tasks(parsed))))

    def add() -> DataFrame:
        feeds = stored() if stored else stored_feeds(spark, base)
        collected = collected_feeds(spark, out, run_id)
        rows = collected.drop(*ORIGIN)
        survivors = C.dedup_cascade(feeds.keys.unionByName(C.reachable_keys(rows, plan_rules(spark, base))))
        leads = C.rank_leads(C.with_all_columns(survivors, feeds.rows.unionByName(rows), run_date))
        snapshot = sinks.write_clean(leads, f"{out}/snapshot")
        by_name = parent is not None if known_by_name is None else known_by_name
        fresh = M.number_new_leads(M.new_leads(snapshot, old, use_fallback_key=by_name), old)
        origins = collected.select("feed", F.col("row_id").alias("feed_row_id"), *ORIGIN)
        return fresh.withColumnRenamed("row_id", "feed_row_id").join(origins, ["feed", "feed_row_id"], "left") \
            .withColumn("row_id", F.when(F.col("page_id").isNull(), F.col("feed_row_id")))

    old, parent = master_for(spark, base, f"{out}/master", run_id)
    added = sinks.step(spark, f"{out}/added", run_id, add)
    master_log.append(old, added, f"{out}/master", run_id, parent)
    clean = sinks.read_clean(spark, f"{out}/snapshot")
    sinks.write_version(M.sync_report(old, clean, added), f"{out}/report", run_id)
    return added.select(*ADDED_COLUMNS)


def refresh_master(spark: SparkSession, base: str, run_id: str = "run0001", out: str | None = None) -> DataFrame:
    """Whole run from stored pages to master: the leads that it adds, each with the feed row or page it comes from."""
    return refresh(spark, base, P.pages(spark, base), run_id, out or work_dir(spark, "refresh"))


# The ends of the periods that a year's collection is split into.
PERIOD_ENDS = ("2026-04-01", "2026-07-01", "2026-10-01")


def period_of(time: Column, ends: tuple[str, ...] = PERIOD_ENDS) -> Column:
    """The number of the period, from 1, in which ``time`` falls."""
    number = F.lit(len(ends) + 1)
    for i in range(len(ends), 0, -1):
        number = F.when(time < F.to_timestamp_ntz(F.lit(ends[i - 1])), i).otherwise(number)
    return number


def run_season(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Four periods that each collect, clean, add leads and contact the next ones: every lead, and when that happened to it."""
    out = out or work_dir(spark, "season")
    periods = range(1, len(PERIOD_ENDS) + 2)
    added, drafted = [], []
    stored = cache(lambda: lasting_feeds(spark, base))
    for period in periods:
        pages = P.pages(spark, base).where(period_of(F.col("captured_at")) == period)
        new = refresh(spark, base, pages, f"run{period:04d}", out, known_by_name=True, stored=stored)
        added.append(new.select("master_seq", F.lit(period).alias("added")))
        drafts = outreach.run_cycle(spark, base, f"cyc{period:04d}", out)
        drafted.append(drafts.select("master_seq", F.lit(period).alias("drafted")))
    last = master_log.history(spark, f"{out}/master")[-1].read(spark)
    rows = last.join(union_feeds(*added), "master_seq", "left").join(union_feeds(*drafted), "master_seq", "left")
    return rows.select("master_seq", F.coalesce("added", F.lit(0)).alias("added"), "drafted", "business_name", "city", "phone", "email", "status")


def rebuild_master(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """The master built from nothing by four cleaning runs over the feeds as they grew, with the run that added each lead.

    Rows without a valid capture time are seen by every run.  Each run writes a master version of its own.
    """
    out = out or work_dir(spark, "rebuild")
    raw = raw_leads(spark, base)
    rules = plan_rules(spark, base)
    seen_from = F.coalesce(period_of(F.col("scraped_at").try_cast("timestamp_ntz")), F.lit(1))
    empty = master(spark, base).where("false").withColumns(
        {"run": F.lit(None).cast("int"), "feed": F.lit(None).cast("string"), "row_id": F.lit(None).cast("long")})
    for run in range(1, len(PERIOD_ENDS) + 2):
        run_id = f"run{run:04d}"
        if master_log.version_of(spark, f"{out}/master", run_id):
            continue
        parent = master_log.state_for(spark, f"{out}/master", run_id)
        old = parent.read(spark) if parent else empty
        clean = C.cleaned_survivors(raw.where(seen_from <= run), rules, run_date)
        new = M.number_new_leads(M.new_leads(clean, old, use_fallback_key=True), old, C.output_order())
        master_log.append(old, new.withColumn("run", F.lit(run)), f"{out}/master", run_id, parent)
    rebuilt = master_log.history(spark, f"{out}/master")[-1].read(spark)
    return rebuilt.select("master_seq", "run", "feed", "row_id", "business_name", "city", "phone", "email")
