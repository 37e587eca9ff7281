"""Streaming extraction: stored pages become raw feed rows as they arrive.

Each micro-batch of pages is parsed once; the parsed pages (without their
HTML) are stored under the batch id, because a search hit may be matched to
a visited page that arrives in another batch.  Map, directory, snippet and
profile rows come from the batch's own pages.  Page-visit rows can only
change for URLs that this batch touched -- through a new search hit or a new
visit -- so only stored hits and visits of those URLs are matched again.  The
batch stores all page-visit rows of these URLs, which replace those of earlier
batches.  Pages that fail to parse go to a side table and yield one ``error``
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.operators import pages as PG
from leadlake.operators import search as S
from leadlake.streaming.jobs import batch_done, read_batches, run_available, write_batch

LEAD_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("position", T.IntegerType()), T.StructField("business_name", T.StringType()),
    T.StructField("phone", T.StringType()), T.StructField("email", T.StringType()),
])


# Page-visit rows per batch that touched their URL; a URL without any has one row without a feed.
VISIT_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("batch", T.LongType()), *LEAD_SCHEMA.fields])


def _as_leads(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEAD_SCHEMA.fields])


def page_leads(parsed: DataFrame, glyph_map: Column) -> DataFrame:
    """Lead rows of parsed pages, tagged with feed and position (page visits excluded)."""
    maps = PG.extract_places(parsed).select(
        F.lit("map").alias("feed"), "page_id", F.lit(0).alias("position"), "business_name", "phone",
        F.lit(None).cast("string").alias("email"))
    cards = PG.resolve_card_phone(PG.all_cards(parsed), glyph_map).where(F.col("name").isNotNull()).select(
        F.lit("directory").alias("feed"), "page_id", F.col("card_index").alias("position"),
        F.col("name").alias("business_name"), "phone", F.lit(None).cast("string").alias("email"))
    hits = PG.extract_hits(parsed)
    search_rows = S.snippet_leads(hits).unionByName(S.profile_leads(hits)).select(
        F.lit("search").alias("feed"), "page_id", (F.col("hit_index") * 100 + F.col("lead_index")).alias("position"),
        "business_name", "phone", "email")
    errors = parsed.where(F.col("parse_error").isNotNull()).select(
        F.lit("error").alias("feed"), "page_id", F.lit(0).alias("position"), F.lit(None).cast("string"),
        F.lit(None).cast("string"), F.lit(None).cast("string"))
    out = maps.unionByName(cards).unionByName(search_rows)
    return _as_leads(out.unionByName(errors.toDF(*out.columns)))


def visit_leads(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Page-visit lead rows with their ``url``: hits matched to the latest stored visit of it."""
    deep = S.deep_leads(hits, PG.page_contacts(sites))
    return deep.select(
        F.col("website").alias("url"), F.lit("search").alias("feed"), "page_id",
        (F.col("hit_index") * 100 + F.col("lead_index")).cast("int").alias("position"), "business_name", "phone", "email")


def stored_leads(spark: SparkSession, out: str) -> DataFrame:
    """All lead rows under ``out``: page-visit rows are those of the last batch that touched their URL."""
    visits = read_batches(spark, f"{out}/visits", VISIT_SCHEMA)
    last = visits.groupBy("url").agg(F.max("batch").alias("batch"))
    current = visits.where(F.col("feed").isNotNull()).join(last, ["url", "batch"], "left_semi")
    return read_batches(spark, f"{out}/leads", LEAD_SCHEMA).unionByName(_as_leads(current))


def touched_urls(batch: DataFrame) -> DataFrame:
    """URLs of a batch's usable search hits and of its visited pages."""
    hit_urls = PG.extract_hits(batch).select("url")
    site_urls = batch.where(F.col("kind") == "site").select("url")
    return hit_urls.unionByName(site_urls).where(F.col("url").isNotNull()).distinct()


def stream_page_leads(pages: DataFrame, glyph_map: Column, out: str) -> DataFrame:
    spark = pages.sparkSession
    parsed_root, leads_root, errors_root = f"{out}/parsed", f"{out}/leads", f"{out}/errors"
    parsed_stream = PG.parse_with_flags(pages)
    parsed_schema = parsed_stream.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, leads_root, batch_id):
            return
        mine = spark.read.parquet(write_batch(batch, parsed_root, batch_id))
        everything = read_batches(spark, parsed_root, parsed_schema)
        urls = touched_urls(mine)
        hits = PG.extract_hits(everything.where(F.col("kind") == "serp")).join(urls, "url", "left_semi")
        sites = everything.where(F.col("kind") == "site").join(urls, "url", "left_semi")
        visits = urls.withColumn("batch", F.lit(batch_id).cast("long")).join(visit_leads(hits, sites), "url", "left")
        write_batch(visits, f"{out}/visits", batch_id)
        write_batch(mine.where(F.col("parse_error").isNotNull()).select("page_id", "kind", "url", "parse_error"),
                    errors_root, batch_id)
        write_batch(page_leads(mine, glyph_map), leads_root, batch_id)

    run_available(parsed_stream, handle, f"{out}/checkpoint")
    return stored_leads(spark, out)
