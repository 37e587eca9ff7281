"""Jobs over stored listing pages whose layouts change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.operators import listings as L
from leadlake.session import work_dir
from leadlake.sources import sinks
from leadlake.sources.tables import table


def extract_by_selectors(spark: SparkSession, base: str, run_id: str = "run0001", out: str | None = None) -> DataFrame:
    """Fields of the listings on stored pages, found by the stored selectors.

    What each page gave is stored under ``<out>/read``, pages that can't be
    parsed under ``<out>/failed``; a repeated run reads no page again.
    """
    out = out or work_dir(spark, "listings")
    pages = table(spark, base, "listing_snapshots").select("page_id", "kind", "html")
    read = spark.read.parquet(sinks.write_version(
        L.read_listings(pages, L.read_layouts(table(spark, base, "page_selectors"))), f"{out}/read", run_id))
    sinks.write_version(read.where("parse_error IS NOT NULL").select("page_id", "kind", "parse_error"), f"{out}/failed", run_id)
    return L.listing_fields(read)


def selector_health(spark: SparkSession, base: str) -> DataFrame:
    """Per month, how often each selector still finds its field, to notice that a site changed its layout."""
    layouts = L.read_layouts(table(spark, base, "page_selectors"))
    pages = table(spark, base, "listing_snapshots").select("kind", "captured_at", "html")
    return L.selector_health(L.read_listings(pages, layouts), layouts)
