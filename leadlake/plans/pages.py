"""Extraction and collection jobs over the stored pages table.

The collection jobs turn stored pages into raw feed rows, append them to
their feed (partitioned by source, earlier files untouched) and record the
tasks whose pages were usable in a new ledger version.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.emails import find_emails
from leadlake.functions.phones import find_phones
from leadlake.functions.text import utrim
from leadlake.operators import pages as PG
from leadlake.operators import search as S
from leadlake.operators.coverage import record_completed
from leadlake.operators.ordering import keep_first
from leadlake.session import checkpoint_root, work_dir
from leadlake.sources import sinks
from leadlake.sources.tables import table

# The glyph table maps one class token to one character; it is configuration
# that doesn't grow with the data and is turned into a map literal.
def glyph_map(spark: SparkSession, base: str) -> Column:
    """The directory pages' phone glyph classes as a lookup map (a small configuration table)."""
    rows = table(spark, base, "phone_glyphs").select("glyph", "digit").collect()
    if not rows:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[x for r in rows for x in (F.lit(r["glyph"]), F.lit(r["digit"]).cast("string"))])


def pages(spark: SparkSession, base: str) -> DataFrame:
    """The stored web pages."""
    return table(spark, base, "web_pages")


def flagged(spark: SparkSession, base: str, *kinds: str) -> DataFrame:
    """Stored pages of the given kinds, parsed once, with the reason each unusable page is set aside."""
    p = pages(spark, base)
    return PG.parse_with_flags(PG.pages_of(p, *kinds) if kinds else p)


def flag_unusable_pages(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages that were blocked or hold no results, with the reason."""
    return PG.flag_unusable_pages(flagged(spark, base, "serp", "cards", "feed"))


def extract_places(spark: SparkSession, base: str) -> DataFrame:
    """One listing per usable place page with a name."""
    return PG.extract_places(flagged(spark, base, "place"))


def extract_cards(spark: SparkSession, base: str) -> DataFrame:
    """Listings from directory result pages, one per named card."""
    return PG.extract_cards(flagged(spark, base, "cards"))


def resolve_card_phone(spark: SparkSession, base: str) -> DataFrame:
    """A phone per directory card, with the method that found it."""
    cards = PG.all_cards(flagged(spark, base, "cards"))
    return PG.resolve_card_phone(cards, glyph_map(spark, base)).select("page_id", "card_index", "phone", "method")


def resolve_website(spark: SparkSession, base: str) -> DataFrame:
    """The business website of every place page (NULL when it has no usable link)."""
    f = flagged(spark, base, "place")
    p = F.col("place")
    site = F.when(p["site_found"], PG.resolve_website(p["site_href"], F.coalesce(p["site_text"], F.lit(""))))
    return f.select("page_id", site.alias("website"))


def extract_hits(spark: SparkSession, base: str) -> DataFrame:
    """The first ten result blocks of each usable search page, with contacts found before the snippet is cut."""
    hits = PG.extract_hits(flagged(spark, base, "serp"))
    return hits.select("page_id", "hit_index", "title", "url", "snippet", "emails", "phones", "is_linkedin")


def extract_emails(spark: SparkSession, base: str) -> DataFrame:
    """Distinct plausible email addresses in each stored page's raw text."""
    return pages(spark, base).select("page_id", find_emails("html").alias("emails"))


def extract_phones(spark: SparkSession, base: str) -> DataFrame:
    """Distinct Indian mobile numbers in each stored page's raw text."""
    return pages(spark, base).select("page_id", find_phones("html").alias("phones"))


def page_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Emails and phones of each visited business page."""
    return PG.page_contacts(flagged(spark, base, "site")).select("page_id", "url", "emails", "phones")


def profile_names(spark: SparkSession, base: str) -> DataFrame:
    """Which search hits are professional profiles, and the person's name cut from the title."""
    hits = PG.extract_hits(flagged(spark, base, "serp"))
    return PG.profile_names(hits).select("page_id", "hit_index", "is_linkedin", "person_name")


def filter_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Search hits outside the large platforms, leaving pages worth visiting."""
    return PG.filter_hosts(PG.extract_hits(flagged(spark, base, "serp"))).select("page_id", "hit_index", "url", "host")


def stamp_provenance(spark: SparkSession, base: str) -> DataFrame:
    """City, source label, capture time and keyword or cut query of each place, cards and search page."""
    return PG.stamp_provenance(pages(spark, base))


def snippet_leads(spark: SparkSession, base: str) -> DataFrame:
    """Leads from business search hits that show a contact."""
    return S.snippet_leads(PG.extract_hits(flagged(spark, base, "serp")))


def profile_leads(spark: SparkSession, base: str) -> DataFrame:
    """Leads from social-media-manager hits: one per profile hit, other hits fanned out by email."""
    return S.profile_leads(PG.extract_hits(flagged(spark, base, "serp")))


def deep_leads(spark: SparkSession, base: str) -> DataFrame:
    """Leads for business hits without contacts, from the stored visit of the hit's page."""
    hits = PG.extract_hits(flagged(spark, base, "serp"))
    return S.deep_leads(hits, PG.page_contacts(flagged(spark, base, "site"))).select(
        "page_id", "hit_index", "lead_index", "site_page_id", "business_name", "email", "phone", "website", "source")


def plan_visits(spark: SparkSession, base: str) -> DataFrame:
    """Pages that stored result pages point to but nobody has fetched yet, to go on with an interrupted collection."""
    return S.plan_visits(flagged(spark, base, "feed", "serp"), PG.pages_of(pages(spark, base), "place", "site"))


# --- collection jobs -------------------------------------------------------

MAP_FEED_COLUMNS = ("page_id", "business_name", "category", "phone", "website", "google_maps_url", "address",
                    "rating", "city", "source", "search_keyword", "scraped_at")
DIRECTORY_FEED_COLUMNS = ("page_id", "card_index", "business_name", "category", "city", "phone", "website",
                          "address", "rating", "source", "search_keyword", "scraped_at")
SEARCH_FEED_COLUMNS = ("page_id", "hit_index", "lead_index", "business_name", "city", "email", "phone", "website",
                       "source", "search_query", "is_linkedin", "scraped_at")

def map_rows(parsed: DataFrame) -> DataFrame:
    """Map-feed rows from place pages, before the per-task name dedup."""
    places = PG.extract_places(parsed, extra=("task_key", "city", "keyword", "captured_at"))
    return places.select(
        "page_id", "business_name", "category", "phone", "website", "google_maps_url", "address", "rating",
        "city", F.lit("google_maps").alias("source"), F.col("keyword").alias("search_keyword"),
        PG.iso_text("captured_at").alias("scraped_at"), "task_key", "captured_at",
    )


def dedup_map_rows(rows: DataFrame) -> DataFrame:
    """The first listing per (task, trimmed lowercased name) in capture order."""
    keyed = rows.withColumn("_name_key", F.lower(utrim("business_name")))
    kept = keep_first(keyed, ["task_key", "_name_key"], [F.col("captured_at"), F.col("page_id")])
    return kept.drop("_name_key")


def directory_rows(parsed: DataFrame, glyphs: Column) -> DataFrame:
    """Directory feed rows from parsed directory pages."""
    cards = PG.resolve_card_phone(PG.all_cards(parsed), glyphs).where(F.col("name").isNotNull())

    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    return cards.select(
        "page_id", "card_index", F.col("name").alias("business_name"), text("keyword").alias("category"),
        text("city").alias("city"), "phone", F.lit("").alias("website"), text("address").alias("address"),
        text("rating").alias("rating"), F.lit("justdial").alias("source"),
        text("keyword").alias("search_keyword"), PG.iso_text("captured_at").alias("scraped_at"),
    )


def search_rows(serps: DataFrame, sites: DataFrame) -> DataFrame:
    """Search-feed rows from parsed result pages and parsed visited pages."""
    extra = ("query", "captured_at")
    hits = PG.extract_hits(serps)
    leads = (
        S.snippet_leads(hits, extra)
        .unionByName(S.profile_leads(hits, extra))
        .unionByName(S.deep_leads(hits, PG.page_contacts(sites), extra=extra).drop("site_page_id"))
    )
    return leads.select(
        "page_id", "hit_index", "lead_index", "business_name", "city", "email", "phone", "website", "source",
        F.substring("query", 1, PG.QUERY_CHARS).alias("search_query"), "is_linkedin",
        PG.iso_text("captured_at").alias("scraped_at"))


def parsed_once(spark: SparkSession, base: str, *kinds: str) -> DataFrame:
    """Parsed pages written to the shared checkpoint folder, so a job that
    reads them several times parses each page once."""
    checkpoint_root(spark)
    return flagged(spark, base, *kinds).checkpoint(eager=True)


def done_tasks(parsed: DataFrame) -> DataFrame:
    """Ledger rows for usable pages: their task, completed at capture time."""
    return parsed.where(F.col("reason").isNull() & F.col("task_key").isNotNull()).select(
        "task_key", F.col("captured_at").cast("timestamp_ntz").alias("completed_at"))


def finished_tasks(parsed: DataFrame) -> DataFrame:
    """Ledger rows for tasks none of whose pages was set aside; the others stay pending."""
    tasks = parsed.where(F.col("task_key").isNotNull()).groupBy("task_key").agg(
        F.max(F.col("captured_at").cast("timestamp_ntz")).alias("completed_at"), F.bool_and(F.col("reason").isNull()).alias("usable"))
    return tasks.where("usable").drop("usable")


def current_ledger(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The stored ledger together with what every finished run recorded under ``out``, whichever job it was."""
    ledger = table(spark, base, "task_ledger").select("task_key", F.col("completed_at").cast("timestamp_ntz"))
    written = [path for _, path in sinks.finished_versions(spark, f"{out}/ledger")]
    return record_completed(ledger.unionByName(spark.read.parquet(*written)) if written else ledger)


def _record(spark: SparkSession, base: str, done: DataFrame, out: str, version: str) -> str:
    ledger = record_completed(current_ledger(spark, base, out).unionByName(done))
    return sinks.write_version(ledger, f"{out}/ledger", version)


def collect_map_leads(spark: SparkSession, base: str, run_id: str = "run0001", out: str | None = None) -> DataFrame:
    """Extract listings from place pages, drop repeated names per task, append to the map feed."""
    out = out or work_dir(spark, "collect-map")
    parsed = parsed_once(spark, base, "place", "feed")
    rows = dedup_map_rows(map_rows(parsed)).drop("task_key", "captured_at")
    stored = sinks.append_run(rows, f"{out}/map_feed", run_id)
    _record(spark, base, finished_tasks(parsed), out, f"{run_id}-map")
    return stored.select(*MAP_FEED_COLUMNS)


def collect_directory_leads(spark: SparkSession, base: str, run_id: str = "run0001",
                            out: str | None = None) -> DataFrame:
    """Extract cards from directory pages, decode phones, append to the directory feed."""
    out = out or work_dir(spark, "collect-directory")
    parsed = parsed_once(spark, base, "cards")
    rows = directory_rows(parsed, glyph_map(spark, base))
    stored = sinks.append_run(rows, f"{out}/directory_feed", run_id)
    _record(spark, base, finished_tasks(parsed), out, f"{run_id}-directory")
    return stored.select(*DIRECTORY_FEED_COLUMNS)


def collect_search_leads(spark: SparkSession, base: str, run_id: str = "run0001", out: str | None = None) -> DataFrame:
    """Extract hits from usable result pages; emit snippet, profile and page-visit leads."""
    out = out or work_dir(spark, "collect-search")
    serps = parsed_once(spark, base, "serp")
    rows = search_rows(serps, flagged(spark, base, "site"))
    stored = sinks.append_run(rows, f"{out}/search_feed", run_id)
    _record(spark, base, finished_tasks(serps), out, f"{run_id}-search")
    return stored.select(*SEARCH_FEED_COLUMNS)


def record_progress(spark: SparkSession, base: str, version: str = "run0001", out: str | None = None) -> DataFrame:
    """New ledger version: old ledger plus tasks of usable pages, latest completion per task."""
    out = out or work_dir(spark, "progress")
    return spark.read.parquet(_record(spark, base, done_tasks(flagged(spark, base)), out, version))


def extraction_report(spark: SparkSession, base: str) -> DataFrame:
    """Per page kind: pages stored, flagged, rows extracted and pages that failed to parse."""
    parsed = parsed_once(spark, base)
    per_page = parsed.select(
        "page_id", "kind", F.col("reason").isNotNull().alias("_flagged"),
        F.col("parse_error").isNotNull().alias("_failed"),
        F.when(F.col("kind") == "cards", F.size(F.filter("cards", lambda c: c["name"].isNotNull())))
        .when(F.col("kind") == "serp", F.when(F.col("reason").isNull(), F.size("hits")).otherwise(F.lit(0)))
        .when(F.col("kind") == "place", F.when(F.col("place.name").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
        .otherwise(F.lit(0)).alias("_rows"),
    )
    sites = PG.page_contacts(parsed).select(
        "page_id", ((F.size("emails") > 0) | (F.size("phones") > 0)).cast("int").alias("_site_rows"))
    joined = per_page.join(sites, "page_id", "left")
    rows = F.when(F.col("kind") == "site", F.coalesce("_site_rows", F.lit(0))).otherwise(F.greatest("_rows", F.lit(0)))
    return joined.groupBy("kind").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("_flagged").alias("flagged"),
        F.sum(rows).cast("long").alias("extracted"), F.count_if("_failed").alias("failed"),
    )


# SQL statements (DuckDB dialect) of what some page jobs return, written
# independently of the DataFrame code as checks of it.
EXTRACT_EMAILS_SQL = (Path(__file__).parent / "extract_emails.sql").read_text()
EXTRACT_PHONES_SQL = (Path(__file__).parent / "extract_phones.sql").read_text()
STAMP_PROVENANCE_SQL = (Path(__file__).parent / "stamp_provenance.sql").read_text()
