"""Each cleaning and coverage job against its independently written SQL statement.

The SQL runs in DuckDB over the same stored tables, registered as views under
their own names, at two sizes: a regular sample and a small copy full of
NULLs, repeated rows and repeated keys.
"""

import os

import duckdb
import pytest

from leadlake.plans import cleaning, coverage, master, outreach, pages
from leadlake.plans import sql as checks

JOBS = {
    "read_raw_leads": cleaning.read_raw_leads,
    "union_feeds": cleaning.union_feeds,
    "normalize_phones": cleaning.normalize_phones,
    "validate_emails": cleaning.validate_emails,
    "require_contact": cleaning.require_contact,
    "finalize_leads": cleaning.finalize_leads,
    "dedup_phone": cleaning.dedup_phone,
    "dedup_email": cleaning.dedup_email,
    "dedup_name_city": cleaning.dedup_name_city,
    "clean_leads": lambda spark, base: cleaning.clean_lead_table(spark, base).drop("feed_rank"),
    "city_reach": cleaning.city_reach,
    "leads_by_city": cleaning.leads_by_city,
    "leads_by_source": cleaning.leads_by_source,
    "contact_completeness": cleaning.contact_completeness,
    "cleaning_funnel": cleaning.cleaning_funnel,
    "duplicate_pressure": cleaning.duplicate_pressure,
    "daily_yield": cleaning.daily_yield,
    "quality_report": cleaning.quality_report,
    "expand_targets": coverage.expand_targets,
    "pending_tasks": coverage.pending_tasks,
    "record_completed": coverage.record_completed,
    "reset_ledger": coverage.reset_ledger,
    "read_leads": master.read_leads,
    "master_status_summary": master.master_status_summary,
    "new_leads": master.new_leads,
    "sync_master": master.sync_master,
    "sync_report": master.sync_report,
    "mark_contacted": master.mark_contacted,
    "eligible_leads": outreach.eligible_leads,
    "dial_keys": outreach.dial_keys,
    "dedup_dial_key": outreach.dedup_dial_key,
    "classify_websites": outreach.classify_websites,
    "queue_items": outreach.queue_items,
    "outreach_queue": outreach.outreach_queue,
    "assign_batches": outreach.assign_batches,
    "plan_coverage": coverage.plan_coverage,
    "coverage_report": coverage.coverage_report,
    "lead_yield_by_task": coverage.lead_yield_by_task,
    "late_rows_report": cleaning.late_rows_report,
    "dedup_task_names": cleaning.dedup_task_names,
    "master_duplicate_phones": master.master_duplicate_phones,
    "extract_emails": pages.extract_emails,
    "extract_phones": pages.extract_phones,
    "stamp_provenance": pages.stamp_provenance,
    "contact_freshness": cleaning.contact_freshness,
    "stale_tasks": coverage.stale_tasks,
    "assign_offers": outreach.assign_offers,
}


def duck(folder):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_every_check_names_a_job():
    assert set(checks.check_statements()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(set(JOBS) & set(checks.check_statements())))
def test_job_matches_sql(spark, folder, name):
    expected = sorted((tuple(r) for r in duck(folder).execute(checks.check_statements()[name]).fetchall()), key=repr)
    got = sorted((tuple(r) for r in JOBS[name](spark, folder).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected
