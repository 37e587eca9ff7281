"""Coverage: which collection tasks are expected, which are done, and what they yielded.

A task is ``<prefix>:<city>:<keyword>`` for the map (``gmaps``), directory
(``justdial``) and search (``gsearch``) sources, plus ``gsearch_smm:<city>``
for the social-media-manager searches of each city.  Targets and templates
are small configuration tables; tasks are generated from them with
``explode`` and equi-joins on the template family, never a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIXES = ("gmaps", "justdial", "gsearch")
SMM_PREFIX = "gsearch_smm"
LAST_RUN_KEY = "__last_run__"


def _ci_equal(c: Column, value: str) -> Column:
    return F.lower(c) == F.lit(value.lower())


def expand_targets(targets: DataFrame, city: str | None = None, keyword: str | None = None) -> DataFrame:
    """One row per distinct task: ``task_key, prefix, city, keyword, keyword_pos``."""
    t = targets if city is None else targets.where(_ci_equal(F.col("city"), city))
    kw = t.select("city", F.posexplode("keywords").alias("keyword_pos", "keyword"))
    if keyword is not None:
        kw = kw.where(_ci_equal(F.col("keyword"), keyword))
    per_source = kw.select("city", "keyword", "keyword_pos", F.explode(F.array(*[F.lit(p) for p in PREFIXES]))
                           .alias("prefix"))
    keyed = per_source.select(F.concat_ws(":", "prefix", "city", "keyword").alias("task_key"), "prefix", "city",
                              "keyword", F.col("keyword_pos").cast("int").alias("keyword_pos"))
    tasks = keyed.groupBy("task_key", "prefix", "city", "keyword").agg(F.min("keyword_pos").alias("keyword_pos"))
    smm = t.select(F.concat(F.lit(SMM_PREFIX + ":"), F.col("city")).alias("task_key"), F.lit(SMM_PREFIX).alias("prefix"),
                   "city", F.lit(None).cast("string").alias("keyword"), F.lit(None).cast("int").alias("keyword_pos"))
    return tasks.unionByName(smm.dropDuplicates(["task_key"]))


def numbered_templates(templates: DataFrame) -> DataFrame:
    """Templates with their 0-based position within their family, in stored order."""
    ordered = templates.select("family", "template", F.col("_metadata.file_path").alias("_f"),
                               F.col("_metadata.row_index").alias("_r"))
    w = Window.partitionBy("family").orderBy("_f", "_r")
    return ordered.select("family", "template", (F.row_number().over(w) - 1).cast("int").alias("template_index"))


def _fill(template: Column, keyword: Column, city: Column) -> Column:
    return F.replace(F.replace(template, F.lit("{keyword}"), F.coalesce(keyword, F.lit(""))),
                     F.lit("{city}"), F.coalesce(city, F.lit("")))


def expand_queries(tasks: DataFrame, templates: DataFrame) -> DataFrame:
    """Query text and request URL per task and template."""
    numbered = numbered_templates(templates)
    family = F.when(F.col("prefix") == "gsearch", F.lit("business")).when(F.col("prefix") == SMM_PREFIX, F.lit("smm"))
    search = tasks.where(F.col("prefix").isin("gsearch", SMM_PREFIX)).withColumn("family", family) \
        .join(numbered, "family")
    q = _fill(F.col("template"), F.col("keyword"), F.col("city"))
    search_rows = search.select("task_key", "template_index", q.alias("query"),
                                F.concat(F.lit("https://search.example/search?q="), F.replace(q, F.lit(" "), F.lit("+")))
                                .alias("url"))
    maps = tasks.where(F.col("prefix") == "gmaps").select(
        "task_key", F.lit(0).alias("template_index"), F.lit(None).cast("string").alias("query"),
        F.concat(F.lit("https://maps.example/search/"), F.replace("keyword", F.lit(" "), F.lit("+")), F.lit("+in+"),
                 F.col("city")).alias("url"))
    directory = tasks.where(F.col("prefix") == "justdial").select(
        "task_key", F.lit(0).alias("template_index"), F.lit(None).cast("string").alias("query"),
        F.concat(F.lit("https://listings.example/"), F.col("city"), F.lit("/"),
                 F.replace("keyword", F.lit(" "), F.lit("-"))).alias("url"))
    return search_rows.unionByName(maps).unionByName(directory)


def record_completed(ledger: DataFrame) -> DataFrame:
    """One row per task with its latest completion, plus the ``__last_run__`` row."""
    per_task = ledger.groupBy("task_key").agg(F.max("completed_at").alias("completed_at"))
    real = per_task.where(F.col("task_key") != LAST_RUN_KEY)
    last = ledger.where(F.col("task_key") != LAST_RUN_KEY).agg(F.max("completed_at").alias("completed_at")) \
        .select(F.lit(LAST_RUN_KEY).alias("task_key"), "completed_at")
    return real.unionByName(last)


def reset_ledger(ledger: DataFrame, prefix: str | None) -> DataFrame:
    """Remove one source's tasks (``gsearch`` also removes ``gsearch_smm``); ``ALL`` removes every task."""
    if prefix == "ALL":
        return ledger.limit(0)
    if not prefix:
        return ledger
    return ledger.where(~F.col("task_key").startswith(prefix))


def pending_tasks(tasks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Expected tasks whose key is in no ledger row (exact text)."""
    return tasks.join(ledger.select("task_key").distinct(), "task_key", "left_anti")


def task_leads(tasks: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw feed rows per task.

    Map and directory rows match on (city, keyword) exactly.  Search rows are
    first counted per (city, query, source), so a hot city is combined before
    any join, then matched to search tasks of that city whose keyword appears
    in the query.  Social-media-manager tasks count profile rows of their city.
    """
    exact = raw.where(F.col("feed").isin("map", "directory") & (
        (F.col("feed") == "directory") | (F.col("source") == "google_maps"))).select(
        F.concat_ws(":", F.when(F.col("feed") == "map", F.lit("gmaps")).otherwise(F.lit("justdial")),
                    "city", "search_keyword").alias("task_key"))
    exact_counts = exact.groupBy("task_key").agg(F.count(F.lit(1)).alias("leads"))

    search = raw.where(F.col("feed") == "search")
    per_query = search.groupBy("city", "search_query", "source").agg(F.count(F.lit(1)).alias("n"))
    kw_tasks = tasks.where(F.col("prefix") == "gsearch").select("task_key", "city", "keyword")
    business = per_query.where(F.col("source").isin("google_search", "google_search_deep"))
    matched = business.join(kw_tasks, "city").where(F.instr(F.col("search_query"), F.col("keyword")) > 0)
    kw_counts = matched.groupBy("task_key").agg(F.sum("n").alias("leads"))

    smm = per_query.where(F.col("source").isin("google_search_smm", "google_search_linkedin")) \
        .groupBy("city").agg(F.sum("n").alias("leads")) \
        .select(F.concat(F.lit(SMM_PREFIX + ":"), F.col("city")).alias("task_key"), "leads")
    return exact_counts.unionByName(kw_counts).unionByName(smm).groupBy("task_key").agg(F.sum("leads").alias("leads"))


def plan_coverage(tasks: DataFrame, ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Every expected task with its state, last completion and lead count."""
    done = ledger.groupBy("task_key").agg(F.max("completed_at").alias("last_completed"))
    leads = task_leads(tasks, raw)
    out = tasks.join(done, "task_key", "left").join(leads, "task_key", "left")
    seen = ledger.select("task_key").distinct().withColumn("_seen", F.lit(True))
    out = out.join(seen, "task_key", "left")
    return out.select(
        "task_key", "prefix", "city", "keyword", F.coalesce("_seen", F.lit(False)).alias("done"),
        F.col("last_completed").cast("timestamp_ntz").alias("last_completed"),
        F.coalesce("leads", F.lit(0)).cast("long").alias("leads"),
    )


def stale_tasks(coverage: DataFrame, as_of: str, max_age_days: int) -> DataFrame:
    """Done tasks whose latest completion is more than ``max_age_days`` before ``as_of``,
    or unknown, oldest first in ``age_days``; never-done tasks are pending, not stale."""
    as_of_ts = F.to_timestamp_ntz(F.lit(as_of))
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("last_completed"), as_of_ts) / F.lit(86_400_000_000))
    done = coverage.where(F.col("done")).withColumn("age_days", age.cast("long"))
    return done.where(F.col("age_days").isNull() | (F.col("age_days") > max_age_days)).select(
        "task_key", "prefix", "city", "keyword", "last_completed", "age_days", "leads")


def coverage_report(coverage: DataFrame) -> DataFrame:
    """Per prefix: tasks, done, pending and leads."""
    return coverage.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if("done").alias("done"), F.sum("leads").cast("long").alias("leads"),
    ).select("prefix", "tasks", "done", (F.col("tasks") - F.col("done")).alias("pending"), "leads")


def raw_task_key() -> Column:
    """Collection task of a raw row, NULL when the feed does not store it."""
    return (
        F.when(F.col("feed") == "map", F.concat_ws(":", F.lit("gmaps"), "city", "search_keyword"))
        .when(F.col("feed") == "directory", F.concat_ws(":", F.lit("justdial"), "city", "search_keyword"))
        .when((F.col("feed") == "search") & F.col("source").isin("google_search_smm", "google_search_linkedin"),
              F.concat(F.lit(SMM_PREFIX + ":"), F.col("city")))
    )


def lead_yield_by_task(raw: DataFrame, clean_survivors, tasks: DataFrame) -> DataFrame:
    """Raw rows and surviving clean leads per collection task, and whether the task is expected.

    ``clean_survivors`` maps a raw table (which then carries its ``task_key``
    column) to its cleaning survivors, so a survivor's task is the one its raw
    row was collected for.
    """
    keyed = raw.withColumn("task_key", raw_task_key())
    raw_counts = keyed.where(F.col("task_key").isNotNull()).groupBy("task_key") \
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = clean_survivors(keyed).where(F.col("task_key").isNotNull()).groupBy("task_key") \
        .agg(F.count(F.lit(1)).alias("clean_rows"))
    expected = tasks.select("task_key", F.lit(True).alias("expected"))
    out = raw_counts.join(kept, "task_key", "left").join(expected, "task_key", "left")
    return out.select("task_key", F.col("raw_rows").cast("long"),
                      F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
                      F.coalesce("expected", F.lit(False)).alias("expected"))
