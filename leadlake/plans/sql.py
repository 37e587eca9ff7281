"""SQL statements (DuckDB dialect) of what some jobs return, by job name.

They read the stored tables registered as views under their own names and
serve as independent checks of the DataFrame jobs.
"""

from __future__ import annotations

from leadlake.plans.cleaning import (
    CITY_REACH_SQL, CLEANING_FUNNEL_SQL, CLEAN_LEADS_SQL, CONTACT_COMPLETENESS_SQL, CONTACT_FRESHNESS_SQL,
    DAILY_YIELD_SQL, DEDUP_EMAIL_SQL, DEDUP_NAME_CITY_SQL, DEDUP_PHONE_SQL, DEDUP_TASK_NAMES_SQL,
    DUPLICATE_PRESSURE_SQL, FINALIZE_LEADS_SQL, LATE_ROWS_REPORT_SQL, LEADS_BY_CITY_SQL, LEADS_BY_SOURCE_SQL,
    NORMALIZE_PHONES_SQL, QUALITY_REPORT_SQL, READ_RAW_LEADS_SQL, REQUIRE_CONTACT_SQL, UNION_FEEDS_SQL,
    VALIDATE_EMAILS_SQL,
)
from leadlake.plans.coverage import (
    COVERAGE_REPORT_SQL, EXPAND_TARGETS_SQL, LEAD_YIELD_BY_TASK_SQL, PENDING_TASKS_SQL, PLAN_COVERAGE_SQL,
    RECORD_COMPLETED_SQL, RESET_GSEARCH_SQL, STALE_TASKS_SQL,
)
from leadlake.plans.master import (
    MARK_CONTACTED_SQL, MASTER_DUPLICATE_PHONES_SQL, MASTER_STATUS_SUMMARY_SQL, NEW_LEADS_SQL, READ_NEW_LEADS_SQL,
    SYNC_MASTER_SQL, SYNC_REPORT_SQL,
)
from leadlake.plans.outreach import (
    ASSIGN_BATCHES_SQL, ASSIGN_OFFERS_SQL, CLASSIFY_WEBSITES_SQL, DEDUP_DIAL_KEY_SQL, DIAL_KEYS_SQL,
    ELIGIBLE_LEADS_SQL, OUTREACH_QUEUE_SQL, QUEUE_ITEMS_SQL,
)
from leadlake.plans.pages import (
    EXTRACT_EMAILS_SQL, EXTRACT_PHONES_SQL, STAMP_PROVENANCE_SQL,
)


def check_statements() -> dict[str, str]:
    """SQL statement (DuckDB dialect) per job name, for checking the jobs over the same stored tables."""
    return {
        "expand_targets": EXPAND_TARGETS_SQL,
        "pending_tasks": PENDING_TASKS_SQL,
        "record_completed": RECORD_COMPLETED_SQL,
        "reset_ledger": RESET_GSEARCH_SQL,
        "read_leads": READ_NEW_LEADS_SQL,
        "union_feeds": UNION_FEEDS_SQL,
        "read_raw_leads": READ_RAW_LEADS_SQL,
        "normalize_phones": NORMALIZE_PHONES_SQL,
        "validate_emails": VALIDATE_EMAILS_SQL,
        "require_contact": REQUIRE_CONTACT_SQL,
        "finalize_leads": FINALIZE_LEADS_SQL,
        "dedup_phone": DEDUP_PHONE_SQL,
        "dedup_email": DEDUP_EMAIL_SQL,
        "dedup_name_city": DEDUP_NAME_CITY_SQL,
        "clean_leads": CLEAN_LEADS_SQL,
        "city_reach": CITY_REACH_SQL,
        "leads_by_city": LEADS_BY_CITY_SQL,
        "leads_by_source": LEADS_BY_SOURCE_SQL,
        "contact_completeness": CONTACT_COMPLETENESS_SQL,
        "cleaning_funnel": CLEANING_FUNNEL_SQL,
        "duplicate_pressure": DUPLICATE_PRESSURE_SQL,
        "daily_yield": DAILY_YIELD_SQL,
        "quality_report": QUALITY_REPORT_SQL,
        "master_status_summary": MASTER_STATUS_SUMMARY_SQL,
        "new_leads": NEW_LEADS_SQL,
        "sync_master": SYNC_MASTER_SQL,
        "sync_report": SYNC_REPORT_SQL,
        "mark_contacted": MARK_CONTACTED_SQL,
        "eligible_leads": ELIGIBLE_LEADS_SQL,
        "dial_keys": DIAL_KEYS_SQL,
        "dedup_dial_key": DEDUP_DIAL_KEY_SQL,
        "classify_websites": CLASSIFY_WEBSITES_SQL,
        "queue_items": QUEUE_ITEMS_SQL,
        "outreach_queue": OUTREACH_QUEUE_SQL,
        "assign_batches": ASSIGN_BATCHES_SQL,
        "plan_coverage": PLAN_COVERAGE_SQL,
        "coverage_report": COVERAGE_REPORT_SQL,
        "lead_yield_by_task": LEAD_YIELD_BY_TASK_SQL,
        "late_rows_report": LATE_ROWS_REPORT_SQL,
        "dedup_task_names": DEDUP_TASK_NAMES_SQL,
        "master_duplicate_phones": MASTER_DUPLICATE_PHONES_SQL,
        "extract_emails": EXTRACT_EMAILS_SQL,
        "extract_phones": EXTRACT_PHONES_SQL,
        "stamp_provenance": STAMP_PROVENANCE_SQL,
        "contact_freshness": CONTACT_FRESHNESS_SQL,
        "stale_tasks": STALE_TASKS_SQL,
        "assign_offers": ASSIGN_OFFERS_SQL,
    }
