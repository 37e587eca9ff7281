"""Cleaning jobs over a folder of stored tables.

Each function takes ``(spark, base)`` -- ``base`` is the folder holding the
tables -- and returns a DataFrame.  Jobs that write take their output folder
as an argument and default to a fresh folder under the shared checkpoint
folder.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.emails import validate_email
from leadlake.functions.phones import normalize_phone
from leadlake.operators import cleaning as C
from leadlake.operators import reports as R
from leadlake.operators.ordering import sequence_rows
from leadlake.plans.inputs import DEFAULT_REGION, DEFAULT_RUN_DATE, plan_rules, raw_leads
from leadlake.session import work_dir
from leadlake.sources import sinks
from leadlake.sources.tables import CLEAN_COLUMNS, table


def read_raw_leads(spark: SparkSession, base: str) -> DataFrame:
    """All three feeds, each read with its own layout, united by name, with the feed order key."""
    return raw_leads(spark, base)


def union_feeds(spark: SparkSession, base: str) -> DataFrame:
    """The three feeds united by column name: feed, row id and the contact columns."""
    return raw_leads(spark, base).select("feed", "row_id", "business_name", "phone", "email", "website",
                                         "google_maps_url", "city")


def normalize_phones(spark: SparkSession, base: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Every feed row's stored phone and its E.164 form (NULL when no plan rule accepts it)."""
    rules = plan_rules(spark, base)
    raw = raw_leads(spark, base)
    return raw.select("feed", "row_id", F.col("phone").alias("phone_raw"),
                      normalize_phone("phone", rules, region).alias("phone"))


def validate_emails(spark: SparkSession, base: str) -> DataFrame:
    """Every search-feed row's stored email and its cleaned form (NULL when unusable)."""
    search = table(spark, base, "search_leads")
    return search.select("row_id", F.col("email").alias("email_raw"), validate_email("email").alias("email"))


def normalized(spark: SparkSession, base: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Every feed row with its phone in E.164, its email validated and blank text as NULL."""
    return C.normalize_contacts(raw_leads(spark, base), plan_rules(spark, base), region)


def require_contact(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows that carry a way to reach the business, with which ways they carry."""
    rows = C.require_contact(normalized(spark, base))
    return rows.select("feed", "row_id", *C.contact_flags(rows))


def finalize_leads(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Reachable rows stamped with status and run date, standard columns first."""
    stamped = C.finalize_leads(C.require_contact(normalized(spark, base)), run_date)
    return stamped.select("feed", "row_id", "business_name", "city", "phone", "email", "date_added", "status")


def dedup_phone(spark: SparkSession, base: str) -> DataFrame:
    """First dedup pass with its output order as ``pass_rank``."""
    keys = C.reachable_keys(raw_leads(spark, base), plan_rules(spark, base))
    ranked = sequence_rows(C.dedup_phone(keys), C.email_pass_order(), "pass_rank")
    return ranked.select("feed", "row_id", "phone", "pass_rank")


def dedup_email(spark: SparkSession, base: str) -> DataFrame:
    """Second dedup pass with its output order as ``pass_rank``."""
    keys = C.reachable_keys(raw_leads(spark, base), plan_rules(spark, base))
    ranked = sequence_rows(C.dedup_email(C.dedup_phone(keys)), C.name_pass_order(), "pass_rank")
    return ranked.select("feed", "row_id", "email", "pass_rank")


def dedup_name_city(spark: SparkSession, base: str) -> DataFrame:
    """Third dedup pass; its order is the final lead order."""
    keys = C.reachable_keys(raw_leads(spark, base), plan_rules(spark, base))
    ranked = sequence_rows(C.dedup_cascade(keys), C.output_order(), "lead_rank")
    return ranked.select("feed", "row_id", "business_name", "city", "lead_rank")


def survivors(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE,
              carry: tuple[str, ...] | None = ()) -> DataFrame:
    """Cleaning survivors carrying only the cascade columns and ``carry`` (``None``: every column)."""
    return C.cleaned_survivors(raw_leads(spark, base), plan_rules(spark, base), run_date, carry=carry)


def clean_lead_table(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The clean snapshot without writing it: cascade survivors numbered by ``lead_rank``."""
    return C.clean_leads(raw_leads(spark, base), plan_rules(spark, base), run_date)


def clean_leads(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """Whole cleaning job: clean, write the snapshot and the funnel side table, return the snapshot."""
    out = out or work_dir(spark, "clean")
    raw = raw_leads(spark, base)
    rules = plan_rules(spark, base)
    # The snapshot and the funnel both need the three passes: they are kept
    # while the job runs, so the cascade is computed once.
    passes = C.cascade_passes(raw, rules).persist()
    try:
        leads = C.rank_leads(C.with_all_columns(passes.after_name, raw, run_date))
        snapshot = sinks.write_clean(leads, f"{out}/snapshot")
        sinks.write_next(C.cleaning_funnel(raw, rules, passes=passes), f"{out}/funnel", "run")
    finally:
        passes.unpersist()
    return snapshot.select("feed", "row_id", "lead_rank", *CLEAN_COLUMNS)


def write_clean(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE, out: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write the clean snapshot (replacing any earlier one) and read it back."""
    out = out or work_dir(spark, "clean-snapshot")
    leads = clean_lead_table(spark, base, run_date).select(*CLEAN_COLUMNS, "lead_rank")
    return sinks.write_clean(leads, out, fmt).select("lead_rank", "business_name", "phone", "email", "status")


def cleaning_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Rows at each cleaning stage, per feed and in total, so losses can be traced to a stage."""
    return C.cleaning_funnel(raw_leads(spark, base), plan_rules(spark, base))


def contact_completeness(spark: SparkSession, base: str) -> DataFrame:
    """How many clean leads carry a phone, an email, a website and a map URL."""
    return R.contact_completeness(survivors(spark, base, carry=("website", "google_maps_url")))


def city_reach(spark: SparkSession, base: str) -> DataFrame:
    """Distinct reachable businesses per city, and how many have a phone or an email."""
    return R.city_reach(survivors(spark, base))


def leads_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Clean leads per city, largest first, to see where the pipeline has coverage."""
    return R.leads_by_city(survivors(spark, base))


def leads_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Clean leads per source label, largest first, to compare the collection channels."""
    return R.leads_by_source(survivors(spark, base, carry=("source",)))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: contact data present but unusable, missing names and cities, and exact repeats."""
    return R.quality_report(raw_leads(spark, base), plan_rules(spark, base))


def duplicate_pressure(spark: SparkSession, base: str) -> DataFrame:
    """The twenty phones repeated most across the raw feeds, where dedup work concentrates."""
    return R.duplicate_pressure(raw_leads(spark, base), plan_rules(spark, base))


def approx_city_reach(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct valid phones per city (HyperLogLog++), for quick sizing at scale."""
    return R.approx_city_reach(raw_leads(spark, base), plan_rules(spark, base))


def daily_yield(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows captured per day and feed, and how many survive cleaning, as a time series."""
    raw = raw_leads(spark, base)
    return R.daily_yield(raw, C.cleaned_survivors(raw, plan_rules(spark, base), DEFAULT_RUN_DATE,
                                                  carry=("scraped_at",)))


def contact_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Clean leads per city and capture month, to see which cities need collecting again."""
    return R.contact_freshness(survivors(spark, base, carry=("scraped_at",)))


def dedup_task_names(spark: SparkSession, base: str) -> DataFrame:
    """First listing per trimmed, lowercased name within one map search task."""
    return R.dedup_task_names(table(spark, base, "map_listings"))


def late_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """How many rows of each feed arrived late, and by how much, to size the streaming lateness allowance."""
    return R.late_rows_report(raw_leads(spark, base))


# SQL statement of the feed union, over the stored tables registered as views.
UNION_FEEDS_SQL = """
SELECT 'map' AS feed, row_id, business_name, phone, CAST(NULL AS VARCHAR) AS email, website, google_maps_url, city
FROM map_listings
UNION ALL
SELECT 'search', row_id, business_name, phone, email, website, CAST(NULL AS VARCHAR), city FROM search_leads
UNION ALL
SELECT 'directory', row_id, business_name, phone, CAST(NULL AS VARCHAR), website, CAST(NULL AS VARCHAR), city
FROM directory_leads
"""


# SQL statements (DuckDB dialect) of what the cleaning jobs return, written
# independently of the DataFrame code as checks of it.  They share the WITH
# clause of the cleaning stages and read the feeds and the numbering plan
# registered as views under their own names.
CLEANING_STAGES_SQL = (Path(__file__).parent / "cleaning_stages.sql").read_text()

READ_RAW_LEADS_SQL = CLEANING_STAGES_SQL + """
SELECT feed, feed_rank, row_id, business_name, category, city, phone, email, website, google_maps_url, address,
       rating, source, search_keyword, search_query, is_linkedin, scraped_at
FROM raw
"""

NORMALIZE_PHONES_SQL = CLEANING_STAGES_SQL + "SELECT feed, row_id, phone_raw, phone FROM normalized"

VALIDATE_EMAILS_SQL = CLEANING_STAGES_SQL + "SELECT row_id, email_raw, email FROM normalized WHERE feed = 'search'"

REQUIRE_CONTACT_SQL = CLEANING_STAGES_SQL + """
SELECT feed, row_id, phone IS NOT NULL, email IS NOT NULL, website IS NOT NULL, google_maps_url IS NOT NULL
FROM reachable
"""

FINALIZE_LEADS_SQL = CLEANING_STAGES_SQL + """
SELECT feed, row_id, business_name, city, phone, email, '2027-01-01', 'New' FROM reachable
"""

DEDUP_PHONE_SQL = CLEANING_STAGES_SQL + """
SELECT feed, row_id, phone, row_number() OVER (ORDER BY phone IS NULL, feed_rank, row_id) FROM after_phone
"""

DEDUP_EMAIL_SQL = CLEANING_STAGES_SQL + """
SELECT feed, row_id, email, row_number() OVER (ORDER BY email IS NULL, phone IS NULL, feed_rank, row_id)
FROM after_email
"""

CLEAN_LEADS_SQL = CLEANING_STAGES_SQL + """
SELECT feed, row_id,
       row_number() OVER (ORDER BY business_name IS NULL OR city IS NULL, email IS NULL, phone IS NULL,
                                   feed_rank, row_id) AS lead_rank,
       business_name, category, city, phone, email, website, google_maps_url, address, rating, source,
       '2027-01-01' AS date_added, 'New' AS status, search_keyword, scraped_at, search_query, is_linkedin
FROM after_name
"""

DEDUP_NAME_CITY_SQL = f"SELECT feed, row_id, business_name, city, lead_rank FROM ({CLEAN_LEADS_SQL})"

CITY_REACH_SQL = f"""
SELECT city, count(*), count(phone), count(email), count_if(phone IS NOT NULL OR email IS NOT NULL)
FROM ({CLEAN_LEADS_SQL}) GROUP BY city
"""

LEADS_BY_CITY_SQL = f"""
SELECT city, count(*) AS leads, row_number() OVER (ORDER BY count(*) DESC, city)
FROM ({CLEAN_LEADS_SQL}) WHERE city IS NOT NULL GROUP BY city
"""

LEADS_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS leads, row_number() OVER (ORDER BY count(*) DESC, source)
FROM ({CLEAN_LEADS_SQL}) WHERE source IS NOT NULL GROUP BY source
"""

CONTACT_COMPLETENESS_SQL = f"""
SELECT count(*), count(phone), count(email), count(website), count(google_maps_url) FROM ({CLEAN_LEADS_SQL})
"""

CLEANING_FUNNEL_SQL = CLEANING_STAGES_SQL + """,
stages AS (
    SELECT 'raw' AS stage, 0 AS pos, feed FROM normalized
    UNION ALL SELECT 'valid_phone', 1, feed FROM normalized WHERE phone IS NOT NULL
    UNION ALL SELECT 'valid_email', 2, feed FROM normalized WHERE email IS NOT NULL
    UNION ALL SELECT 'contact', 3, feed FROM reachable
    UNION ALL SELECT 'after_phone', 4, feed FROM after_phone
    UNION ALL SELECT 'after_email', 5, feed FROM after_email
    UNION ALL SELECT 'after_name', 6, feed FROM after_name
),
counts AS (
    SELECT s.stage, s.pos, count(x.feed) AS rows, count_if(x.feed = 'map') AS map_rows,
           count_if(x.feed = 'search') AS search_rows, count_if(x.feed = 'directory') AS directory_rows
    FROM (VALUES ('raw', 0), ('valid_phone', 1), ('valid_email', 2), ('contact', 3), ('after_phone', 4),
                 ('after_email', 5), ('after_name', 6)) s(stage, pos)
    LEFT JOIN stages x ON x.stage = s.stage
    GROUP BY s.stage, s.pos
)
SELECT c.stage, c.rows,
       CASE WHEN c.pos < 3 THEN 0 ELSE p.rows - c.rows END,
       c.map_rows, c.search_rows, c.directory_rows
FROM counts c LEFT JOIN counts p ON p.pos = CASE WHEN c.pos = 3 THEN 0 ELSE c.pos - 1 END
"""

DUPLICATE_PRESSURE_SQL = CLEANING_STAGES_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, phone), phone, count(*), count(DISTINCT feed),
       count(DISTINCT name_raw)
FROM normalized WHERE phone IS NOT NULL
GROUP BY phone
ORDER BY count(*) DESC, phone
LIMIT 20
"""

DAILY_YIELD_SQL = CLEANING_STAGES_SQL + """,
raw_days AS (
    SELECT feed, try_strptime(substr(scraped_at, 1, 10), '%Y-%m-%d')::DATE AS day, count(*) AS raw_rows
    FROM raw GROUP BY ALL
),
clean_days AS (
    SELECT feed, try_strptime(substr(scraped_at, 1, 10), '%Y-%m-%d')::DATE AS day, count(*) AS clean_rows
    FROM after_name GROUP BY ALL
)
SELECT r.feed, r.day, r.raw_rows, coalesce(c.clean_rows, 0)
FROM raw_days r LEFT JOIN clean_days c ON c.feed = r.feed AND c.day IS NOT DISTINCT FROM r.day
"""

QUALITY_REPORT_SQL = CLEANING_STAGES_SQL + r""",
trimmed AS (
    SELECT feed, phone, email,
           lower(regexp_replace(phone_raw, '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g')) AS p,
           lower(regexp_replace(email_raw, '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g')) AS e,
           lower(regexp_replace(name_raw, '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g')) AS n,
           lower(regexp_replace(city, '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g')) AS c
    FROM normalized
),
flags AS (
    SELECT feed,
           coalesce(p NOT IN ('', 'n/a', 'none', 'null', 'nan'), false) AS pp,
           coalesce(e NOT IN ('', 'n/a', 'none', 'null', 'nan'), false) AS ep,
           phone IS NULL AS pn, email IS NULL AS en,
           coalesce(n IN ('', 'n/a', 'none', 'null', 'nan'), true) AS nm,
           coalesce(c IN ('', 'n/a', 'none', 'null', 'nan'), true) AS cm
    FROM trimmed
),
repeats AS (
    SELECT feed, sum(n - 1) AS exact_repeats FROM (
        SELECT feed, count(*) AS n FROM raw
        GROUP BY feed, business_name, category, city, phone, email, website, google_maps_url, address, rating,
                 source, search_keyword, search_query, is_linkedin, scraped_at
    ) GROUP BY feed
)
SELECT f.feed, count(*), count_if(pp), count_if(pp AND pn), count_if(ep), count_if(ep AND en), count_if(nm),
       count_if(cm), coalesce(any_value(r.exact_repeats), 0)
FROM flags f LEFT JOIN repeats r ON r.feed = f.feed
GROUP BY f.feed
"""

LATE_ROWS_REPORT_SQL = CLEANING_STAGES_SQL + """,
timed AS (
    SELECT feed, row_id, try_cast(scraped_at AS TIMESTAMP) AS t FROM raw
),
prior AS (
    SELECT *, max(t) OVER (PARTITION BY feed ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
    FROM timed
),
lagged AS (
    SELECT feed, t, CASE WHEN t IS NULL THEN NULL WHEN p IS NULL OR p <= t THEN 0
                         ELSE epoch_us(p) - epoch_us(t) END AS lag
    FROM prior
)
SELECT feed,
       CASE WHEN t IS NULL THEN 'bad_time' WHEN lag = 0 THEN 'on_time' WHEN lag < 3600000000 THEN 'under_1h'
            WHEN lag <= 86400000000 THEN '1h_to_24h' ELSE 'over_24h' END AS bucket,
       count(*), max(lag) // 1000000
FROM lagged GROUP BY ALL
"""

DEDUP_TASK_NAMES_SQL = r"""
SELECT row_id, city, search_keyword, name_key
FROM (
    SELECT row_id, city, search_keyword,
           lower(regexp_replace(business_name, '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g'))
               AS name_key
    FROM map_listings
)
WHERE name_key <> ''
QUALIFY row_number() OVER (PARTITION BY city, search_keyword, name_key ORDER BY row_id) = 1
"""

CONTACT_FRESHNESS_SQL = CLEANING_STAGES_SQL + """
SELECT city, date_trunc('month', try_strptime(substr(scraped_at, 1, 10), '%Y-%m-%d'))::DATE AS month, count(*),
       count(phone), count(email)
FROM after_name WHERE city IS NOT NULL GROUP BY ALL
"""
