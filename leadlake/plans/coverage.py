"""Coverage jobs: expected tasks, ledger upkeep, coverage and yield reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators import cleaning as C
from leadlake.operators import coverage as V
from leadlake.operators import task_ranking
from leadlake.plans.cleaning import CLEANING_STAGES_SQL
from leadlake.plans.inputs import DEFAULT_RUN_DATE, plan_rules, raw_leads
from leadlake.session import checkpoint_root
from leadlake.sources.tables import table


def targets(spark: SparkSession, base: str) -> DataFrame:
    """The configured target cities with their keywords."""
    return table(spark, base, "city_targets")


def ledger(spark: SparkSession, base: str) -> DataFrame:
    """The completion ledger, completion times as local timestamps."""
    return table(spark, base, "task_ledger").select("task_key", F.col("completed_at").cast("timestamp_ntz"))


def expand_targets(spark: SparkSession, base: str, city: str | None = None, keyword: str | None = None) -> DataFrame:
    """Expected coverage: one task per source, city and keyword, plus one social-media task per city."""
    return V.expand_targets(targets(spark, base), city, keyword)


def expand_queries(spark: SparkSession, base: str) -> DataFrame:
    """Query text and request URL per task, to tie stored pages to the tasks that asked for them."""
    return V.expand_queries(V.expand_targets(targets(spark, base)), table(spark, base, "query_templates"))


def pending_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Coverage gaps: expected tasks that the ledger has never recorded as done."""
    tasks = V.expand_targets(targets(spark, base))
    return V.pending_tasks(tasks, ledger(spark, base)).select("task_key", "prefix", "city", "keyword")


def record_completed(spark: SparkSession, base: str) -> DataFrame:
    """The ledger reduced to each task's latest completion, plus the time of the last run."""
    return V.record_completed(ledger(spark, base))


def reset_ledger(spark: SparkSession, base: str, prefix: str | None = "gsearch") -> DataFrame:
    """The ledger without one source's tasks (``gsearch`` also removes ``gsearch_smm``); ``ALL`` empties it."""
    return V.reset_ledger(ledger(spark, base), prefix)


def plan_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Every expected task with whether it is done, its last completion and its raw lead count."""
    return V.plan_coverage(V.expand_targets(targets(spark, base)), ledger(spark, base), raw_leads(spark, base))


def stale_tasks(spark: SparkSession, base: str, as_of: str = "2027-01-01 00:00:00",
                max_age_days: int = 30) -> DataFrame:
    """Tasks done once but not within ``max_age_days`` of ``as_of`` (or at an unknown time), to schedule re-runs."""
    return V.stale_tasks(plan_coverage(spark, base), as_of, max_age_days)


def coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source: tasks in total, done and pending, and raw leads collected."""
    return V.coverage_report(plan_coverage(spark, base))


def lead_yield_by_task(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Raw rows and surviving clean leads per collection task, to see which searches pay off."""
    rules = plan_rules(spark, base)

    def survivors(keyed: DataFrame) -> DataFrame:
        return C.cleaned_survivors(keyed, rules, run_date, carry=("task_key",))

    return V.lead_yield_by_task(raw_leads(spark, base), survivors, V.expand_targets(targets(spark, base)))


def rank_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Collection tasks by how many businesses each adds to those before it, to see which slow searches can be dropped."""
    checkpoint_root(spark)
    return task_ranking.rank_tasks(raw_leads(spark, base), plan_rules(spark, base))


# SQL statements of what some of these jobs return, over the stored tables
# registered as views under their names; tests compare the jobs with them.
EXPAND_TARGETS_SQL = """
WITH kw AS (
    SELECT city, keywords[i] AS keyword, CAST(i - 1 AS INTEGER) AS keyword_pos
    FROM city_targets, range(1, len(keywords) + 1) AS t(i)
), tasks AS (
    SELECT p.prefix || ':' || city || ':' || keyword AS task_key, p.prefix, city, keyword,
           min(keyword_pos) AS keyword_pos
    FROM kw, (VALUES ('gmaps'), ('justdial'), ('gsearch')) AS p(prefix)
    GROUP BY ALL
)
SELECT task_key, prefix, city, keyword, keyword_pos FROM tasks
UNION ALL
SELECT DISTINCT 'gsearch_smm:' || city, 'gsearch_smm', city, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER)
FROM city_targets
"""

PENDING_TASKS_SQL = f"""
WITH expected AS ({EXPAND_TARGETS_SQL})
SELECT task_key, prefix, city, keyword FROM expected
WHERE task_key NOT IN (SELECT task_key FROM task_ledger WHERE task_key IS NOT NULL)
"""

RECORD_COMPLETED_SQL = """
SELECT task_key, max(completed_at) AS completed_at FROM task_ledger
WHERE task_key <> '__last_run__' GROUP BY task_key
UNION ALL
SELECT '__last_run__', max(completed_at) FROM task_ledger WHERE task_key <> '__last_run__'
"""

RESET_GSEARCH_SQL = """
SELECT task_key, completed_at FROM task_ledger WHERE NOT starts_with(task_key, 'gsearch')
"""

PLAN_COVERAGE_SQL = f"""
WITH tasks AS ({EXPAND_TARGETS_SQL}),
ledger AS (
    SELECT task_key, max(completed_at) AS last_completed FROM task_ledger GROUP BY task_key
)
SELECT t.task_key, t.prefix, t.city, t.keyword, l.task_key IS NOT NULL AS done, l.last_completed,
       CASE t.prefix
           WHEN 'gmaps' THEN (SELECT count(*) FROM map_listings m
                              WHERE m.source = 'google_maps' AND m.city = t.city AND m.search_keyword = t.keyword)
           WHEN 'justdial' THEN (SELECT count(*) FROM directory_leads d
                                 WHERE d.city = t.city AND d.search_keyword = t.keyword)
           WHEN 'gsearch' THEN (SELECT count(*) FROM search_leads s
                                WHERE s.source IN ('google_search', 'google_search_deep') AND s.city = t.city
                                  AND contains(s.search_query, t.keyword))
           ELSE (SELECT count(*) FROM search_leads s
                 WHERE s.source IN ('google_search_smm', 'google_search_linkedin') AND s.city = t.city)
       END AS leads
FROM tasks t LEFT JOIN ledger l ON l.task_key = t.task_key
"""

COVERAGE_REPORT_SQL = f"""
SELECT prefix, count(*), count_if(done), count(*) - count_if(done), sum(leads)
FROM ({PLAN_COVERAGE_SQL}) GROUP BY prefix
"""

LEAD_YIELD_BY_TASK_SQL = CLEANING_STAGES_SQL + f""",
keyed AS (
    SELECT feed, row_id,
           CASE WHEN feed = 'map' THEN 'gmaps:' || city || ':' || search_keyword
                WHEN feed = 'directory' THEN 'justdial:' || city || ':' || search_keyword
                WHEN feed = 'search' AND source IN ('google_search_smm', 'google_search_linkedin')
                     THEN 'gsearch_smm:' || city
           END AS task_key
    FROM raw
),
raw_counts AS (
    SELECT task_key, count(*) AS raw_rows FROM keyed WHERE task_key IS NOT NULL GROUP BY task_key
),
clean_counts AS (
    SELECT k.task_key, count(*) AS clean_rows
    FROM after_name a JOIN keyed k ON k.feed = a.feed AND k.row_id = a.row_id
    WHERE k.task_key IS NOT NULL GROUP BY k.task_key
)
SELECT r.task_key, r.raw_rows, coalesce(c.clean_rows, 0),
       r.task_key IN (SELECT task_key FROM ({EXPAND_TARGETS_SQL}))
FROM raw_counts r LEFT JOIN clean_counts c ON c.task_key = r.task_key
"""

STALE_TASKS_SQL = f"""
SELECT task_key, prefix, city, keyword, last_completed,
       CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_completed)) / 86400000000) AS BIGINT)
           AS age_days,
       leads
FROM ({PLAN_COVERAGE_SQL})
WHERE done AND (last_completed IS NULL
                OR floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_completed)) / 86400000000) > 30)
"""
