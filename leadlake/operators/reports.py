"""Reports over raw feeds and clean leads.

Every report is one aggregation (partial aggregation before the shuffle) over
tables that grow with the data; ranks are assigned only on the small
aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.emails import validate_email
from leadlake.functions.phones import DialRule, normalize_phone
from leadlake.functions.text import is_blank, is_missing, utrim
from leadlake.operators.ordering import keep_first, running_max_before
from leadlake.sources.tables import RAW_COLUMNS


def contact_completeness(clean: DataFrame) -> DataFrame:
    """Leads in total and with a phone, email, website and map URL."""
    return clean.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("phone").alias("with_phone"),
        F.count("email").alias("with_email"),
        F.count("website").alias("with_website"),
        F.count("google_maps_url").alias("with_map_url"),
    )


def city_reach(clean: DataFrame) -> DataFrame:
    """Per city (NULL city as its own row): leads, with phone, with email, with either."""
    return clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("phone").alias("with_phone"),
        F.count("email").alias("with_email"),
        F.count_if(F.col("phone").isNotNull() | F.col("email").isNotNull()).alias("with_phone_or_email"),
    )


def ranked_counts(clean: DataFrame, key: str) -> DataFrame:
    """Leads per non-NULL ``key``, ranked by count descending then key ascending."""
    counts = clean.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("leads"))
    w = Window.orderBy(F.col("leads").desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def leads_by_city(clean: DataFrame) -> DataFrame:
    return ranked_counts(clean, "city")


def leads_by_source(clean: DataFrame) -> DataFrame:
    return ranked_counts(clean, "source")


def quality_report(raw: DataFrame, rules: list[DialRule], default_region: str = "IN") -> DataFrame:
    """Per feed: contact data present but unusable, missing names and cities, exact repeats."""
    phone_present = ~is_missing("phone")
    email_present = ~is_missing("email")
    norm_phone = normalize_phone("phone", rules, default_region)
    norm_email = validate_email("email")
    per_row = raw.select(
        "feed",
        phone_present.alias("pp"),
        (phone_present & norm_phone.isNull()).alias("pi"),
        email_present.alias("ep"),
        (email_present & norm_email.isNull()).alias("ei"),
        is_missing("business_name").alias("nm"),
        is_missing("city").alias("cm"),
    )
    counts = per_row.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("pp").alias("phone_present"),
        F.count_if("pi").alias("phone_invalid"),
        F.count_if("ep").alias("email_present"),
        F.count_if("ei").alias("email_invalid"),
        F.count_if("nm").alias("name_missing"),
        F.count_if("cm").alias("city_missing"),
    )
    # Exact repeats: rows beyond the first of each group of identical contents.
    # Rows are grouped by a SHA-256 digest of their JSON form (which tells NULL
    # from ""), so the shuffle moves 32 bytes per distinct row, not its text.
    content = [c for c in RAW_COLUMNS if c in raw.columns]
    digest = F.sha2(F.to_json(F.struct(*content)), 256)
    groups = raw.groupBy("feed", digest.alias("_d")).agg(F.count(F.lit(1)).alias("n"))
    repeats = groups.groupBy("feed").agg(F.sum(F.col("n") - 1).alias("exact_repeats"))
    out = counts.join(repeats, "feed", "left")
    return out.select(
        "feed", *[F.col(c).cast("long").alias(c) for c in (
            "rows", "phone_present", "phone_invalid", "email_present", "email_invalid",
            "name_missing", "city_missing")],
        F.coalesce("exact_repeats", F.lit(0)).cast("long").alias("exact_repeats"),
    )


def phone_rows(raw: DataFrame, rules: list[DialRule], default_region: str = "IN") -> DataFrame:
    return raw.select("feed", "city", "business_name",
                      normalize_phone("phone", rules, default_region).alias("phone"))


def duplicate_pressure(raw: DataFrame, rules: list[DialRule], top: int = 20, default_region: str = "IN") -> DataFrame:
    """The ``top`` phones repeated most across the feeds: rows, feeds and distinct names."""
    phones = phone_rows(raw, rules, default_region).where(F.col("phone").isNotNull())
    # Pre-aggregate per (phone, feed, name) so a phone shared by a third of the
    # rows is combined on the map side before the distinct counts.
    per_name = phones.groupBy("phone", "feed", "business_name").agg(F.count(F.lit(1)).alias("n"))
    per_phone = per_name.groupBy("phone").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("feed").cast("int").alias("feeds"),
        F.count_distinct("business_name").alias("names"),
    )
    top_rows = per_phone.orderBy(F.col("rows").desc(), F.col("phone").asc()).limit(top)
    w = Window.orderBy(F.col("rows").desc(), F.col("phone").asc())
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "phone",
                           F.col("rows").cast("long").alias("rows"), "feeds", "names")


def approx_city_reach(raw: DataFrame, rules: list[DialRule], rsd: float = 0.01, default_region: str = "IN") -> DataFrame:
    """Per city: exact rows and an estimate (HyperLogLog++) of distinct valid phones."""
    phones = phone_rows(raw, rules, default_region).where(F.col("city").isNotNull())
    return phones.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("phone", rsd).cast("double").alias("phones_est"),
    )


def scrape_day(c: str = "scraped_at"):
    """Date of an ISO capture time: its first 10 characters when they form a date."""
    return F.to_date(F.try_to_timestamp(F.substring(F.col(c), 1, 10), F.lit("yyyy-MM-dd")))


def daily_yield(raw: DataFrame, survivors: DataFrame) -> DataFrame:
    """Raw rows captured per (feed, day) and how many of them survive cleaning."""
    raw_days = raw.groupBy("feed", scrape_day().alias("day")).agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = survivors.groupBy("feed", scrape_day().alias("day")).agg(F.count(F.lit(1)).alias("clean_rows"))
    joined = raw_days.join(kept, (raw_days.feed == kept.feed) & raw_days.day.eqNullSafe(kept.day), "left")
    return joined.select(raw_days.feed, raw_days.day, F.col("raw_rows").cast("long"),
                         F.coalesce(kept.clean_rows, F.lit(0)).cast("long").alias("clean_rows"))


def contact_freshness(survivors: DataFrame) -> DataFrame:
    """Clean leads per city and capture month, with how many can be reached by phone or email.

    Old months in a city are the ones to collect again.  ``month`` is the
    first day of the month of ``scraped_at`` (NULL when it is not a date);
    NULL cities are left out.
    """
    month = F.trunc(scrape_day(), "month")
    return survivors.where(F.col("city").isNotNull()).groupBy("city", month.alias("month")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("phone").alias("with_phone"),
        F.count("email").alias("with_email"),
    )


def dedup_task_names(listings: DataFrame) -> DataFrame:
    """Map listings: the first row (smallest row_id) per task (city, keyword) and trimmed, lowercased name."""
    keyed = listings.select("row_id", "city", "search_keyword", F.lower(utrim("business_name")).alias("name_key"))
    named = keyed.where(~is_blank("name_key"))
    return keep_first(named, ["city", "search_keyword", "name_key"], [F.col("row_id")])


HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def late_rows_report(raw: DataFrame) -> DataFrame:
    """Per feed, rows bucketed by how far their capture time lags behind the
    latest capture time of the rows that arrived before them."""
    timed = raw.select("feed", "row_id", F.unix_micros(F.try_to_timestamp(F.col("scraped_at"))).alias("t"))
    with_max = running_max_before(timed, ["feed"], [F.col("row_id")], "t", "_prior")
    lag = F.greatest(F.col("_prior") - F.col("t"), F.lit(0))
    bucket = (
        F.when(F.col("t").isNull(), F.lit("bad_time"))
        .when(F.col("_prior").isNull() | (lag == 0), F.lit("on_time"))
        .when(lag < HOUR_MICROS, F.lit("under_1h"))
        .when(lag <= DAY_MICROS, F.lit("1h_to_24h"))
        .otherwise(F.lit("over_24h"))
    )
    lagged = with_max.select("feed", bucket.alias("bucket"),
                             F.when(F.col("t").isNotNull(), F.coalesce(lag, F.lit(0))).alias("_lag"))
    return lagged.groupBy("feed", "bucket").agg(
        F.count(F.lit(1)).alias("rows"), (F.max("_lag") / 1_000_000).cast("long").alias("max_lag_s"))
