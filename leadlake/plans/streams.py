"""Streaming jobs over a folder of stored tables.

The stored tables stand for landing folders: each job streams the files of
its table from ``base`` and writes its checkpoint, per-batch folders and
table versions under ``out`` (default: a fresh folder under the shared
checkpoint folder).  Each returns its final result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators import coverage as V
from leadlake.plans.inputs import DEFAULT_RUN_DATE, master, plan_rules
from leadlake.plans.pages import glyph_map
from leadlake.session import is_folder, work_dir
from leadlake.sources.tables import FEEDS, table, table_path
from leadlake.streaming import jobs as J
from leadlake.streaming.pages import stream_page_leads as _stream_page_leads


# Every micro-batch has costs of its own, such as a whole new version of the
# master.  So its files are limited by size: many small files make one batch.
BATCH_BYTES = 256 << 20


def table_stream(spark: SparkSession, base: str, name: str, bytes_per_batch: int | None = BATCH_BYTES) -> DataFrame:
    """A stored table read as a stream of its files, about ``bytes_per_batch`` of them per micro-batch."""
    schema = table(spark, base, name).schema
    path = table_path(base, name)
    # Large tables are folders of files, small ones a single file.
    folder, pattern = (path, "*") if is_folder(spark, path) else (base, f"{name}.parquet")
    return J.file_stream(spark, folder, pattern, schema, bytes_per_batch=bytes_per_batch)


def stream_first_seen(spark: SparkSession, base: str, delay: str = "24 hours", out: str | None = None) -> DataFrame:
    """Each business name once per task as map listings arrive; rows too late for the watermark are dropped."""
    out = out or work_dir(spark, "stream-first-seen")
    return J.stream_first_seen(table_stream(spark, base, "map_listings"), out, delay)


def stream_ingest(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """Leads appended to the master as the three feeds arrive."""
    out = out or work_dir(spark, "stream-ingest")
    # All files that have landed go into one micro-batch, so a first run
    # appends exactly what one sync over all feed rows would.
    streams = {layout.feed: table_stream(spark, base, layout.table, bytes_per_batch=None) for layout in FEEDS}
    added = J.stream_ingest(streams, master(spark, base), plan_rules(spark, base), out, run_date)
    return added.select("feed", "row_id", "master_seq", "business_name", "city", "phone", "email")


def stream_page_leads(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Raw feed rows from stored pages as they arrive."""
    out = out or work_dir(spark, "stream-pages")
    return _stream_page_leads(table_stream(spark, base, "web_pages"), glyph_map(spark, base), out)


def stream_status_merge(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Master statuses after all outreach marks have streamed in."""
    out = out or work_dir(spark, "stream-status")
    merged = J.stream_status_merge(table_stream(spark, base, "outreach_marks"), master(spark, base), out)
    return merged.select("master_seq", "status")


def stream_coverage(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Done and pending tasks per source after the ledger has streamed in."""
    out = out or work_dir(spark, "stream-coverage")
    ledger = table_stream(spark, base, "task_ledger").select("task_key", F.col("completed_at"))
    tasks = V.expand_targets(table(spark, base, "city_targets"))
    return J.stream_coverage(ledger, tasks, out)
