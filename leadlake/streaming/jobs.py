"""Structured Streaming jobs.

Every job reads files as they land, processes each micro-batch with
``foreachBatch`` and writes one folder per batch id.  A batch whose folder
already finished is skipped, so a restart from the checkpoint never repeats
or loses a batch, and replaying a batch id adds nothing.  Jobs run with
``trigger(availableNow=True)``: they drain what has arrived and stop, which
suits scheduled runs; the same code runs continuously with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.functions.phones import DialRule
from leadlake.functions.text import is_blank, utrim
from leadlake.operators import cleaning as C
from leadlake.operators import master as M
from leadlake.operators import outreach as O
from leadlake.sources import master_log, sinks
from leadlake.sources.tables import FEEDS, RAW_COLUMNS


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """Files matching ``pattern`` in ``folder`` as a stream, optionally a few files or so many bytes of them per micro-batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


def batch_folders(spark: SparkSession, root: str, key: str = "batch_id") -> list[str]:
    """Finished per-batch folders under ``root``, one per batch id."""
    return [path for _, path in sinks.finished_versions(spark, root, key)]


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every finished batch under ``root`` as one table (empty when there is none)."""
    folders = batch_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def batch_done(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The finished folder of one batch under ``root``, or None."""
    return sinks.finished_version(spark, root, f"{batch_id:012d}", key="batch_id")


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Store one batch's rows under ``root`` unless that batch already finished; return the folder."""
    return sinks.write_version(df, root, f"{batch_id:012d}", key="batch_id")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now with ``handler(batch_df, batch_id)``; wait for it."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- first seen listing per task ------------------------------------------

def first_seen_keys(listings: DataFrame, delay: str = "24 hours") -> DataFrame:
    """Stream of (city, search_keyword, name_key) the first time each appears.

    State is bounded by the watermark: a row whose event time is more than
    ``delay`` behind the largest event time of earlier micro-batches is
    dropped here (it stays in the raw feed).
    """
    keyed = listings.select(
        "city", "search_keyword", F.lower(utrim("business_name")).alias("name_key"),
        F.try_to_timestamp(F.col("scraped_at")).alias("event_time"),
    ).where(~is_blank("name_key") & F.col("event_time").isNotNull())
    return keyed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(
        ["city", "search_keyword", "name_key"])


def stream_first_seen(listings: DataFrame, out: str, delay: str = "24 hours") -> DataFrame:
    """Run the first-seen dedup; keys already emitted in earlier batches are not emitted again."""
    spark = listings.sparkSession
    sink = f"{out}/first_seen"
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("city", "search_keyword", "name_key")])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, sink, batch_id):
            return
        # Keys seen before grow with the stream, so they are never broadcast through the driver.
        seen = read_batches(spark, sink, schema).hint("merge")
        fresh = batch.select("city", "search_keyword", "name_key").dropDuplicates()
        write_batch(fresh.join(seen, fresh.columns, "left_anti"), sink, batch_id)

    run_available(first_seen_keys(listings, delay), handle, f"{out}/checkpoint")
    return read_batches(spark, sink, schema)


# --- ingest: raw feeds to master ------------------------------------------

def tagged_feed_streams(streams: dict[str, DataFrame]) -> DataFrame:
    """Feed streams tagged with feed name and rank, united by column name."""
    parts = []
    for layout in FEEDS:
        if layout.feed in streams:
            s = streams[layout.feed]
            parts.append(s.select(F.lit(layout.feed).alias("feed"), F.lit(layout.rank).alias("feed_rank"),
                                  "row_id", *[F.col(c).cast("string") for c in layout.columns]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("feed", F.col("feed_rank").cast("int"), "row_id",
                      *[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS])


def stream_ingest(streams: dict[str, DataFrame], master: DataFrame, rules: list[DialRule], out: str,
                  run_date: str) -> DataFrame:
    """Append unseen leads to the master as feed rows arrive.

    Each micro-batch is stored under its batch id first.  The cascade is not
    incremental (a later row can displace an earlier winner), so every batch
    re-cleans all stored rows, then appends the clean leads the current
    master version does not know, matching on phone, email, or -- for leads
    with neither -- the (name, city, website, map URL) key.  Rows once
    appended are never retracted.
    """
    spark = master.sparkSession
    history_root, master_root, appended_root = f"{out}/history", f"{out}/master", f"{out}/appended"
    united = tagged_feed_streams(streams)
    history_schema = united.schema
    appended_schema = T.StructType(
        [T.StructField("feed", T.StringType()), T.StructField("row_id", T.LongType()),
         T.StructField("master_seq", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in M.SYNC_COLUMNS])

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"ingest-{batch_id:012d}"
        if batch_done(spark, appended_root, batch_id):
            return
        write_batch(batch, history_root, batch_id)
        history = read_batches(spark, history_root, history_schema)
        # A batch replayed after a stop may have written its version already; it starts from the one before.
        parent = master_log.state_for(spark, master_root, run)
        current = parent.read(spark) if parent else master
        clean = C.cleaned_survivors(history, rules, run_date)
        fresh = M.new_leads(clean, current, use_fallback_key=True)
        added = M.sync_rows(M.number_new_leads(fresh, current, C.output_order()))
        master_log.append(current, added, master_root, run, parent)
        write_batch(added, appended_root, batch_id)

    run_available(united, handle, f"{out}/checkpoint")
    return read_batches(spark, appended_root, appended_schema)


# --- status merge ---------------------------------------------------------

def stream_status_merge(marks: DataFrame, master: DataFrame, out: str) -> DataFrame:
    """Keep master statuses current as outreach marks arrive; one master version per batch.

    Marking is idempotent and only ever moves a status to ``contacted``, so
    the result does not depend on how marks are grouped into batches.
    """
    spark = master.sparkSession
    master_root = f"{out}/master"

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"marks-{batch_id:012d}"
        if master_log.version_of(spark, master_root, run):
            return
        parent = master_log.state_for(spark, master_root, run)
        updated = O.mark_contacted(parent.read(spark) if parent else master, batch).drop("changed")
        master_log.write(updated, master_root, run, parent)

    run_available(marks, handle, f"{out}/checkpoint")
    versions = master_log.history(spark, master_root)
    return versions[-1].read(spark) if versions else master


# --- coverage -------------------------------------------------------------

def stream_coverage(ledger: DataFrame, tasks: DataFrame, out: str) -> DataFrame:
    """Done and pending tasks per source as ledger rows arrive; repeated keys count once.

    The stream keeps one state entry per distinct task key (bounded by the
    number of tasks) and stores each batch's new keys.
    """
    spark = tasks.sparkSession
    keys_root = f"{out}/keys"
    schema = T.StructType([T.StructField("task_key", T.StringType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("task_key"), keys_root, batch_id)

    run_available(ledger.select("task_key").dropDuplicates(["task_key"]), handle, f"{out}/checkpoint")
    seen = read_batches(spark, keys_root, schema).distinct()
    flagged = tasks.join(seen.withColumn("done", F.lit(True)), "task_key", "left")
    return flagged.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(F.coalesce("done", F.lit(False))).alias("done"),
    ).select("prefix", "tasks", "done", (F.col("tasks") - F.col("done")).alias("pending"))

