"""Jobs over the scraped CSV files as the collectors leave them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators import cleaning as C
from leadlake.operators.ordering import sequence_rows
from leadlake.plans.inputs import DEFAULT_RUN_DATE, plan_rules
from leadlake.session import work_dir
from leadlake.sources import feed_files, sinks
from leadlake.sources.tables import CLEAN_COLUMNS, RAW_COLUMNS, table

# Finished raw files; clean exports and half-written files are called otherwise.
RAW_FILE_ENDING = "_raw.csv"
# The feed that a file belongs to, by the beginning of its name.
FEED_OF_PREFIX = {"maps": "map", "search": "search", "directory": "directory"}


def parsed_files(spark: SparkSession, base: str) -> DataFrame:
    """The raw files with their header and records, or the reason why they can't be read."""
    files = table(spark, base, "feed_files").where(F.col("file_name").endswith(RAW_FILE_ENDING))
    return feed_files.parse_files(files.select("file_id", "file_name", "content"))


def load_feed_files(spark: SparkSession, base: str, run_id: str = "run0001", out: str | None = None) -> DataFrame:
    """Every record of the scraped CSV files, matched by column name; skipped files are listed under ``<out>/skipped``."""
    out = out or work_dir(spark, "load-feed-files")
    skipped = feed_files.file_report(parsed_files(spark, base), ["file_id", "file_name"]).where("state = 'skipped'")
    sinks.write_version(skipped.select("file_id", "file_name", "reason"), f"{out}/skipped", run_id)
    return feed_files.file_records(parsed_files(spark, base), ["file_id"], RAW_COLUMNS)


def feed_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Per scraped CSV file, the records loaded, or why the file was skipped."""
    return feed_files.file_report(parsed_files(spark, base), ["file_id", "file_name"])


def file_leads(spark: SparkSession, base: str) -> DataFrame:
    """The records of the scraped files as raw leads, in the order of file names.

    The files are one feed in that order, as ``row_id`` numbers them; ``feed`` only says where a row comes from.
    """
    records = feed_files.file_records(parsed_files(spark, base), ["file_name", "file_id"], RAW_COLUMNS).drop("extra")
    numbered = sequence_rows(records, [F.col(c) for c in ("file_name", "file_id", "record_no")], "row_id")
    prefix = F.substring_index("file_name", "_", 1)
    known = F.create_map(*[F.lit(x) for pair in FEED_OF_PREFIX.items() for x in pair])
    return numbered.select(F.coalesce(F.try_element_at(known, prefix), prefix).alias("feed"), F.lit(0).alias("feed_rank"), "row_id",
                           *RAW_COLUMNS, "file_id", "record_no")


def clean_feed_files(spark: SparkSession, base: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The clean leads of the scraped CSV files, with the file and record that each comes from."""
    raw = file_leads(spark, base)
    survivors = C.cleaned_survivors(raw, plan_rules(spark, base), run_date)
    ranked = sequence_rows(survivors, C.output_order(), "lead_rank")
    return ranked.select("file_id", "record_no", "lead_rank", *CLEAN_COLUMNS)
