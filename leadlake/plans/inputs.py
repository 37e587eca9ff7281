"""Loading the inputs every job starts from, given a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.functions.phones import DialRule, dial_rules
from leadlake.sources import master_log
from leadlake.sources.master_log import Version
from leadlake.sources.tables import feed_paths, read_raw_leads, table

# Parameters of a cleaning run; jobs take them as arguments so runs repeat exactly.
DEFAULT_RUN_DATE = "2027-01-01"
DEFAULT_REGION = "IN"


def plan_rules(spark: SparkSession, base: str) -> list[DialRule]:
    """The numbering plan as dial rules (a small configuration table, size-checked)."""
    return dial_rules(table(spark, base, "dial_plan"))


def raw_leads(spark: SparkSession, base: str) -> DataFrame:
    """The three raw feeds united by column name, with their feed order key."""
    return read_raw_leads(spark, feed_paths(base))


def master(spark: SparkSession, base: str) -> DataFrame:
    """The stored master lead table."""
    return table(spark, base, "master_leads")


def master_for(spark: SparkSession, base: str, root: str, run_id: str) -> tuple[DataFrame, Version | None]:
    """The master that ``run_id`` works on, as the runs before it left it under ``root``, and its version.

    The stored master and None if there were none.
    """
    version = master_log.state_for(spark, root, run_id)
    return (version.read(spark) if version else master(spark, base)), version
