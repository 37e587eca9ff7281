"""Master-table jobs: scan, sync new leads, append versions, mark contacted, reports."""

from __future__ import annotations

from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from leadlake.operators import master as M
from leadlake.operators import outreach as O
from leadlake.operators import cleaning as C
from leadlake.plans.cleaning import CLEAN_LEADS_SQL, survivors
from leadlake.plans.inputs import DEFAULT_RUN_DATE, master, master_for, plan_rules, raw_leads
from leadlake.session import work_dir
from leadlake.sources import master_log, sinks
from leadlake.sources.tables import table


def read_leads(spark: SparkSession, base: str, status: str | None = "New") -> DataFrame:
    """Master leads, optionally only those with one exact status."""
    return sinks.read_leads(master(spark, base), status)


def new_leads(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Clean leads whose phone and email are both unknown to the master."""
    fresh = M.new_leads(survivors(spark, base, run_date), master(spark, base))
    return fresh.select("feed", "row_id", "phone", "email")


def comparable_leads(spark: SparkSession, base: str, raw: DataFrame) -> DataFrame:
    """Cleaning survivors with only what the comparison with the master needs; new ones get their other columns later."""
    return C.dedup_cascade(C.reachable_keys(raw, plan_rules(spark, base), ("website", "google_maps_url")))


def numbered_new_leads(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE,
                       old: DataFrame | None = None, continued: bool = False) -> DataFrame:
    """New leads numbered after the largest sequence number of ``old`` (the stored master), in cascade order.

    A master that earlier runs continued also knows leads without phone and
    email, by name and place, so they aren't added again.
    """
    old = master(spark, base) if old is None else old
    raw = raw_leads(spark, base)
    fresh = M.new_leads(comparable_leads(spark, base, raw), old, use_fallback_key=continued)
    return M.number_new_leads(C.with_all_columns(fresh, raw, run_date), old, C.output_order())


def sync_master(spark: SparkSession, base: str, run_id: str = "run0001", run_date: str = DEFAULT_RUN_DATE,
                out: str | None = None) -> DataFrame:
    """Whole sync job: new leads get sequence numbers after the master's largest,
    a new master version is written (the one read is never overwritten), and
    the sync counts are written beside it.  Returns the appended rows."""
    out = out or work_dir(spark, "sync")
    old, parent = master_for(spark, base, f"{out}/master", run_id)
    # New leads are numbered straight in the cascade's final order, which is
    # the clean snapshot's lead_rank order; the survivors are kept while the
    # job runs because the report counts them too.
    raw = raw_leads(spark, base)
    clean = comparable_leads(spark, base, raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fresh = C.with_all_columns(M.new_leads(clean, old, use_fallback_key=parent is not None), raw, run_date)
        numbered = M.number_new_leads(fresh, old, C.output_order())
        added = M.sync_rows(numbered)
        master_log.append(old, added, f"{out}/master", run_id, parent)
        sinks.write_version(M.sync_report(old, clean, added), f"{out}/report", run_id)
    finally:
        clean.unpersist()
    return added.select("feed", "row_id", "master_seq", *M.SYNC_COLUMNS)


def sync_report(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Leads already held, added, skipped and the new total for one sync."""
    old = master(spark, base)
    clean = survivors(spark, base, run_date)
    return M.sync_report(old, clean, M.new_leads(clean, old))


def append_master(spark: SparkSession, base: str, run_id: str = "run0001", run_date: str = DEFAULT_RUN_DATE,
                  out: str | None = None) -> DataFrame:
    """The master version after appending this run's new leads (idempotent per run id)."""
    out = out or work_dir(spark, "append-master")
    old, parent = master_for(spark, base, f"{out}/master", run_id)
    added = M.sync_rows(numbered_new_leads(spark, base, run_date, old, parent is not None))
    version = master_log.append(old, added, f"{out}/master", run_id, parent)
    return version.read(spark).select("master_seq", "business_name", "city", "phone", "email", "status")


def mark_contacted(spark: SparkSession, base: str, run_id: str = "marks0001", out: str | None = None) -> DataFrame:
    """Statuses after applying the outreach marks to the newest master; the result is written as a new version."""
    out = out or work_dir(spark, "mark-contacted")
    old, parent = master_for(spark, base, f"{out}/master", run_id)
    marked = O.mark_contacted(old, table(spark, base, "outreach_marks"))
    master_log.write(marked.drop("changed"), f"{out}/master", run_id, parent)
    return marked.select("master_seq", "status", "changed")


def master_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Master leads and distinct phones per normalized outreach status."""
    return M.master_status_summary(master(spark, base))


def master_duplicate_phones(spark: SparkSession, base: str) -> DataFrame:
    """Normalized phones held by two or more master leads, with first sequence and statuses."""
    return M.master_duplicate_phones(master(spark, base), plan_rules(spark, base))



# SQL statements (DuckDB dialect) of what the master jobs return, written
# independently of the DataFrame code as checks of it.  They read the stored
# tables registered as views under their own names; ``_TRIM`` trims Unicode
# whitespace from both ends.
READ_NEW_LEADS_SQL = "SELECT * FROM master_leads WHERE status = 'New'"

_TRIM = r"'^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g'"

MASTER_STATUS_SUMMARY_SQL = f"""
SELECT coalesce(nullif(lower(regexp_replace(status, {_TRIM})), ''), 'unknown') AS status_key, count(*),
       count(DISTINCT nullif(regexp_replace(phone, {_TRIM}), ''))
FROM master_leads GROUP BY 1
"""

NEW_CLEAN_LEADS_SQL = f"""
WITH phones AS (
    SELECT DISTINCT regexp_replace(phone, {_TRIM}) AS k FROM master_leads
), emails AS (
    SELECT DISTINCT lower(regexp_replace(email, {_TRIM})) AS k FROM master_leads
)
SELECT * FROM ({CLEAN_LEADS_SQL}) c
WHERE coalesce(regexp_replace(c.phone, {_TRIM}), '') NOT IN (SELECT k FROM phones WHERE k <> '')
  AND coalesce(lower(regexp_replace(c.email, {_TRIM})), '') NOT IN (SELECT k FROM emails WHERE k <> '')
"""

NEW_LEADS_SQL = f"SELECT feed, row_id, phone, email FROM ({NEW_CLEAN_LEADS_SQL})"

SYNC_MASTER_SQL = f"""
SELECT feed, row_id,
       (SELECT max(master_seq) FROM master_leads) + row_number() OVER (ORDER BY lead_rank) AS master_seq,
       business_name, category, city, phone, email, website, google_maps_url, address, rating, source, date_added,
       status, search_keyword, scraped_at, search_query, is_linkedin
FROM ({NEW_CLEAN_LEADS_SQL})
"""

SYNC_REPORT_SQL = f"""
SELECT h.n, a.n, c.n - a.n, h.n + a.n
FROM (SELECT count(*) AS n FROM master_leads) h,
     (SELECT count(*) AS n FROM ({NEW_LEADS_SQL})) a,
     (SELECT count(*) AS n FROM ({CLEAN_LEADS_SQL})) c
"""

MARK_CONTACTED_SQL = f"""
WITH marks AS (
    SELECT DISTINCT regexp_replace(phone, {_TRIM}) AS p FROM outreach_marks
), flagged AS (
    SELECT master_seq, status,
           coalesce(regexp_replace(phone, {_TRIM}) IN (SELECT p FROM marks WHERE p <> ''), false)
           AND NOT coalesce(lower(regexp_replace(status, {_TRIM})) IN ('replied', 'converted', 'not_interested'),
                            false) AS hit
    FROM master_leads
)
SELECT master_seq, CASE WHEN hit THEN 'contacted' ELSE status END,
       hit AND status IS DISTINCT FROM 'contacted'
FROM flagged
"""

MASTER_DUPLICATE_PHONES_SQL = (Path(__file__).parent / "master_duplicate_phones.sql").read_text()
