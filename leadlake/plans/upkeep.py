"""Jobs that keep the master complete and correct, and tell what outreach achieved.

Jobs that change leads write a new version of the master under ``out``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators import businesses as B
from leadlake.operators import cleaning as C
from leadlake.operators import pages as PG
from leadlake.operators import upkeep as U
from leadlake.plans import master as master_jobs
from leadlake.plans.inputs import master, master_for, plan_rules, raw_leads
from leadlake.plans.pages import flagged
from leadlake.session import checkpoint_root, work_dir
from leadlake.sources import master_log, sinks
from leadlake.sources.tables import table, union_feeds


def merge_businesses(spark: SparkSession, base: str) -> DataFrame:
    """Raw and past leads merged into one record per business: rows that share a phone or email, even through others."""
    checkpoint_root(spark)
    past = table(spark, base, "past_leads").withColumnRenamed("lead_id", "row_id").withColumns({"feed": F.lit("past"), "feed_rank": F.lit(3)})
    rows = union_feeds(raw_leads(spark, base), past.drop("added_on"))
    return B.merge_businesses(C.require_contact(C.normalize_contacts(rows, plan_rules(spark, base))))


def enrich_master(spark: SparkSession, base: str, run_id: str = "enrich0001", out: str | None = None) -> DataFrame:
    """Missing emails and phones of master leads, found on stored visits to their own websites."""
    out = out or work_dir(spark, "enrich")
    old, parent = master_for(spark, base, f"{out}/master", run_id)
    visits = PG.page_contacts(flagged(spark, base, "site"))
    gains = sinks.step(spark, f"{out}/found", run_id, lambda: U.found_contacts(old, visits, plan_rules(spark, base)))
    master_log.write(U.filled(old, gains, {"email": "email_found", "phone": "phone_found"}), f"{out}/master", run_id, parent)
    return gains


def complete_master(spark: SparkSession, base: str, run_id: str = "complete0001", out: str | None = None) -> DataFrame:
    """Websites, emails and categories that master leads lack and raw rows with their phone number show."""
    out = out or work_dir(spark, "complete")
    old, parent = master_for(spark, base, f"{out}/master", run_id)
    gains = sinks.step(spark, f"{out}/known", run_id, lambda: U.known_values(old, raw_leads(spark, base), plan_rules(spark, base)))
    master_log.write(U.filled(old, gains, {c: c for c in ("category", "email", "website")}), f"{out}/master", run_id, parent)
    return gains


def repair_master(spark: SparkSession, base: str, run_id: str = "repair0001", out: str | None = None) -> DataFrame:
    """The master, extended by new leads, with one lead per phone number; ``<out>/replaced`` lists what each removed lead became."""
    out = out or work_dir(spark, "repair")
    if not master_log.version_of(spark, f"{out}/master", run_id):
        master_jobs.append_master(spark, base, f"{run_id}-leads", out=out)
    old, parent = master_for(spark, base, f"{out}/master", run_id)
    keyed = U.with_lead_key(old, plan_rules(spark, base))
    leads = sinks.step(spark, f"{out}/leads", run_id, lambda: U.repaired_leads(keyed))
    groups = leads.where("_phone IS NOT NULL AND rows > 1").select("_phone", F.col("master_seq").alias("replaced_by"))
    replaced = keyed.join(groups, "_phone").where("master_seq <> replaced_by").select("master_seq", "replaced_by")
    sinks.write_version(replaced, f"{out}/replaced", run_id)
    master_log.write(sinks.align_to(leads, old.schema), f"{out}/master", run_id, parent)
    return leads.select("master_seq", "rows", "phone", "status", "business_name", "category", "city", "email", "website")


def phone_changes(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose phone number changed between captures, to correct the master before anyone is contacted."""
    return U.phone_changes(table(spark, base, "map_listings"), plan_rules(spark, base))


def outreach_results(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of drafted leads by offer and source, with subtotals, to see which offers win customers."""
    return U.outreach_results(table(spark, base, "model_responses"), master(spark, base))


def reconcile_outreach(spark: SparkSession, base: str) -> DataFrame:
    """Outreach that a stopped run left half done: drafts not handed over, and leads still open after a handover."""
    return U.outreach_gaps(table(spark, base, "model_responses"), table(spark, base, "outreach_marks"), master(spark, base), plan_rules(spark, base))
