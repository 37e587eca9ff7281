"""Keeping master leads complete and correct: missing contacts, changed phones, one lead per number, outreach outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.emails import validate_email
from leadlake.functions.phones import DialRule, normalize_phone
from leadlake.functions.text import is_blank, utrim
from leadlake.functions.web import is_real_website, resolve_website
from leadlake.operators.drafts import assign_offers, parse_responses
from leadlake.operators.master import status_key
from leadlake.operators.ordering import value_before
from leadlake.operators.outreach import classify_websites

# Outcomes from the one that says most to the one that says least.
OUTCOMES = ("converted", "not_interested", "replied", "contacted")


def site_of(url: Column) -> Column:
    """What tells websites apart in a URL: the host without ``www.``, in lower case."""
    bare = F.regexp_replace(F.lower(utrim(url)), r"(?s)^.*?://", "")
    return F.regexp_extract(F.regexp_replace(bare, r"^www\.", ""), r"^[^/?#]*", 0)


def found_contacts(master: DataFrame, visits: DataFrame, rules: list[DialRule], region: str = "IN") -> DataFrame:
    """``master_seq, page_id, email_found, phone_found`` of leads that gain a contact from the latest visit to their site.

    ``visits`` has ``page_id, url, captured_at, emails, phones`` of visited
    pages.  Only missing contacts are looked for.
    """
    latest = visits.groupBy(site_of(F.col("url")).alias("site")).agg(F.max(F.struct("captured_at", "page_id", "emails", "phones")).alias("v"))

    def usable(values: str, rule) -> Column:
        return F.get(F.filter(F.transform(values, rule), lambda x: x.isNotNull()), 0)

    pages = latest.select("site", "v.page_id", usable("v.emails", lambda e: validate_email(e)).alias("email_found"),
                          usable("v.phones", lambda p: normalize_phone(p, rules, region)).alias("phone_found")) \
        .where("email_found IS NOT NULL OR phone_found IS NOT NULL")
    wanting = master.where((is_blank("phone") | is_blank("email")) & is_real_website("website"))
    gained = wanting.withColumn("site", site_of(F.col("website"))).join(pages, "site").select(
        "master_seq", "page_id", F.when(is_blank("email"), F.col("email_found")).alias("email_found"),
        F.when(is_blank("phone"), F.col("phone_found")).alias("phone_found"))
    return gained.where("email_found IS NOT NULL OR phone_found IS NOT NULL")


def known_values(master: DataFrame, raw: DataFrame, rules: list[DialRule], region: str = "IN") -> DataFrame:
    """``master_seq, category, email, website`` that leads lack and that the newest raw rows with their phone show.

    Every column is chosen on its own.  A social or short link counts as no website.
    """
    link = resolve_website("website", F.lit(None).cast("string"))
    usable = {"category": F.when(~is_blank("category"), F.col("category")), "email": validate_email("email"),
              "website": F.when(is_real_website("website") & is_real_website(link), link)}
    age = F.struct(F.col("scraped_at").try_cast("timestamp_ntz").alias("time"), (-F.col("feed_rank")).alias("feed"), "row_id")
    rows = raw.select(normalize_phone("phone", rules, region).alias("_phone"), age.alias("age"), *[v.alias(c) for c, v in usable.items()]) \
        .where("_phone IS NOT NULL AND coalesce(category, email, website) IS NOT NULL")
    newest = rows.groupBy("_phone").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("age"))).alias(f"_{c}") for c in usable])
    lacks = {"category": is_blank("category"), "email": is_blank("email"), "website": ~is_real_website("website")}
    leads = master.select("master_seq", normalize_phone("phone", rules, region).alias("_phone"), *[v.alias(c) for c, v in lacks.items()]) \
        .where("_phone IS NOT NULL AND (category OR email OR website)")
    gained = leads.join(newest, "_phone").select("master_seq", *[F.when(F.col(c), F.col(f"_{c}")).alias(c) for c in lacks])
    return gained.where("coalesce(category, email, website) IS NOT NULL")


def filled(master: DataFrame, gains: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The master with what leads gained: ``columns`` maps each master column to that of ``gains`` that goes over it."""
    new = gains.select(F.col("master_seq").alias("_seq"), *[F.col(g).alias(f"_{c}") for c, g in columns.items()])
    joined = master.join(new, F.col("master_seq") == F.col("_seq"), "left")
    return joined.select(*[F.coalesce(f"_{c}", c).alias(c) if c in columns else F.col(c) for c in master.columns])


def phone_changes(listings: DataFrame, rules: list[DialRule], region: str = "IN") -> DataFrame:
    """Captures of a listing (one ``google_maps_url``) whose phone differs from that of the capture before.

    Captures without a usable phone are passed over.  Those at no valid time
    come first.  ``latest`` marks a listing's last change.
    """
    captures = listings.select("google_maps_url", F.col("scraped_at").try_cast("timestamp_ntz").alias("_time"), "row_id",
                               normalize_phone("phone", rules, region).alias("new_phone"), "scraped_at").where("new_phone IS NOT NULL")
    changed = value_before(captures, ["google_maps_url"], ["_time", "row_id"], "new_phone", "old_phone").where("old_phone <> new_phone")
    last = changed.groupBy("google_maps_url").agg(F.max(F.struct("_time", "row_id")).alias("last")).select(F.col("last.row_id").alias("_last"))
    return changed.join(last, F.col("row_id") == F.col("_last"), "left").select(
        "row_id", "google_maps_url", "old_phone", "new_phone", F.col("scraped_at").alias("changed_at"), F.col("_last").isNotNull().alias("latest"))


def outreach_results(responses: DataFrame, master: DataFrame) -> DataFrame:
    """What became of drafted leads, by offer and source, with subtotals (NULL stands for all).

    A lead counts once however many drafts it got.
    """
    drafted = parse_responses(responses).select("master_seq").where("master_seq IS NOT NULL").distinct()
    leads = assign_offers(classify_websites(master)).select("master_seq", "offer", "source", status_key().alias("_status"))
    outcome = {c: F.count_if(F.col("_status") == c).alias(c) for c in ("replied", "converted", "not_interested")}
    counts = leads.join(drafted, "master_seq").cube("offer", "source").agg(F.count(F.lit(1)).alias("drafted"), *outcome.values())
    # The grand total of no leads at all would be a row of zeros.
    return counts.where("drafted > 0").select("offer", "source", "drafted", *outcome, (
        F.col("drafted") - F.col("replied") - F.col("converted") - F.col("not_interested")).alias("waiting"),
        (F.col("converted") / F.col("drafted")).alias("conversion_rate"))


def with_lead_key(master: DataFrame, rules: list[DialRule], region: str = "IN") -> DataFrame:
    """Add ``_phone``, the lead's number, and ``_own``, its own sequence number where it has none."""
    keyed = master.withColumn("_phone", normalize_phone("phone", rules, region))
    return keyed.withColumn("_own", F.when(F.col("_phone").isNull(), F.col("master_seq")))


def repaired_leads(keyed: DataFrame) -> DataFrame:
    """One lead per phone number from ``with_lead_key`` rows, under the smallest sequence number, with the number of ``rows``.

    The outcome that says most wins; other columns take the first value that isn't blank.
    """
    columns = [c for c in keyed.columns if c not in ("master_seq", "phone", "status", "_phone", "_own")]

    def first(c: str, unless_blank: bool = True) -> Column:
        value = F.struct("master_seq", F.col(c).alias("value"))
        return F.min(F.when(~is_blank(c), value) if unless_blank else value)["value"].alias(c)

    reached = [F.when(F.bool_or(status_key() == s), s) for s in OUTCOMES]
    groups = keyed.groupBy("_phone", "_own").agg(
        F.min("master_seq").alias("master_seq"), F.count(F.lit(1)).alias("rows"), first("phone", False), first("status", False),
        F.coalesce(*reached).alias("_reached"), *[first(c) for c in columns])
    return groups.withColumns({"phone": F.coalesce("_phone", "phone"), "status": F.coalesce("_reached", "status")})


def outreach_gaps(responses: DataFrame, marks: DataFrame, master: DataFrame, rules: list[DialRule], region: str = "IN") -> DataFrame:
    """Drafts that were never handed over, and handovers whose leads are still open, by cycle and phone."""
    leads = master.select("master_seq", normalize_phone("phone", rules, region).alias("phone"), (F.col("status") == "New").alias("open")) \
        .where("phone IS NOT NULL")
    drafts = parse_responses(responses).select("cycle_id", "request_id", "master_seq").join(leads, "master_seq") \
        .groupBy("cycle_id", "phone").agg(F.array_sort(F.collect_set("request_id")).alias("request_ids"))
    handed = marks.select("cycle_id", normalize_phone("phone", rules, region).alias("phone")).where("phone IS NOT NULL").distinct() \
        .withColumn("handed", F.lit(True))
    still_open = leads.groupBy("phone").agg(F.count_if("open").alias("open_leads"))
    both = drafts.join(handed, ["cycle_id", "phone"], "full").join(still_open, "phone", "left")
    gap = F.when(F.col("handed").isNull(), "handover").when(F.col("open_leads") > 0, "mark")
    return both.withColumn("missing", gap).where("missing IS NOT NULL").select(
        "cycle_id", "phone", "missing", F.coalesce("request_ids", F.array().cast("array<string>")).alias("request_ids"),
        F.coalesce("open_leads", F.lit(0)).cast("long").alias("open_leads"))
