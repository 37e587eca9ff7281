"""Reading the stored tables and the three raw lead feeds.

Each raw feed has its own column order, so every feed is read on its own with
its own layout and the feeds are then united by column name.  A single
multi-file CSV read would apply one header to all files by position and mix
the columns up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.operators.ordering import sequence_rows
from leadlake.sources import feed_files


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


@dataclass(frozen=True)
class FeedLayout:
    """One raw feed: its short name, its rank in the load order, and its columns in file order."""

    feed: str
    rank: int
    table: str
    columns: tuple[str, ...]

    def schema(self) -> T.StructType:
        fields = [T.StructField("row_id", T.LongType())]
        fields += [T.StructField(c, T.StringType()) for c in self.columns]
        return T.StructType(fields)


MAP_FEED = FeedLayout(
    "map", 0, "map_listings",
    ("business_name", "category", "phone", "website", "google_maps_url", "address", "rating",
     "city", "source", "search_keyword", "scraped_at"),
)
SEARCH_FEED = FeedLayout(
    "search", 1, "search_leads",
    ("business_name", "city", "email", "phone", "website", "source", "search_query", "is_linkedin", "scraped_at"),
)
DIRECTORY_FEED = FeedLayout(
    "directory", 2, "directory_leads",
    ("business_name", "category", "city", "phone", "website", "address", "rating", "source",
     "search_keyword", "scraped_at"),
)
FEEDS = (MAP_FEED, SEARCH_FEED, DIRECTORY_FEED)
FEED_BY_NAME = {f.feed: f for f in FEEDS}

# Every column any feed carries, in the order the united table shows them.
RAW_COLUMNS = (
    "business_name", "category", "city", "phone", "email", "website", "google_maps_url",
    "address", "rating", "source", "search_keyword", "search_query", "is_linkedin", "scraped_at",
)

# The clean lead columns, in their standard order.
CLEAN_COLUMNS = (
    "business_name", "category", "city", "phone", "email", "website", "google_maps_url",
    "address", "rating", "source", "date_added", "status",
    "search_keyword", "scraped_at", "search_query", "is_linkedin",
)


def read_feed(spark: SparkSession, path: str, layout: FeedLayout, fmt: str = "parquet") -> DataFrame:
    """Read one feed with its own layout, every column as text.

    CSV files are read each by its own header (see ``feed_files``), so files
    with other or fewer columns don't disturb the rest, and phones keep their
    ``+`` and leading zeros.  Files that can't be read are skipped:
    ``feed_files.file_report`` lists them for CSV, ``damaged_files`` for
    Parquet.

    Feeds without a ``row_id`` get one: their rows are numbered by file name
    and position in the file, however large the files are.
    """
    if fmt == "csv":
        parsed = feed_files.parse_files(feed_files.csv_files(spark, path))
        rows = feed_files.file_records(parsed, ["file_name", "file_path"], layout.columns)
        return sequence_rows(rows, [F.col(c) for c in ("file_name", "file_path", "record_no")], "row_id") \
            .select("row_id", *layout.columns)
    df = spark.read.option("ignoreCorruptFiles", True).parquet(path)
    present = set(df.columns)
    cols = [(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c) for c in layout.columns]
    if "row_id" in present:
        return df.select(F.col("row_id").cast("long").alias("row_id"), *cols)
    meta = df.metadataColumn("_metadata")
    place = [meta.getField(f).alias(f"_{f}") for f in ("file_name", "file_path", "row_index")]
    placed = df.select(*cols, *place)
    return sequence_rows(placed, [F.col(c) for c in ("_file_name", "_file_path", "_row_index")], "row_id") \
        .select("row_id", *layout.columns)


def tag_feed(df: DataFrame, layout: FeedLayout) -> DataFrame:
    return df.select(F.lit(layout.feed).alias("feed"), F.lit(layout.rank).alias("feed_rank"), *df.columns)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union-all by column name; columns a feed lacks become NULL."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_raw_leads(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """All raw feeds as one table: ``feed, feed_rank, row_id`` and every raw column as stored.

    ``paths`` maps feed name (``map``, ``search``, ``directory``) to its
    location.  Feeds missing from ``paths`` contribute no rows.
    """
    parts = []
    for layout in FEEDS:
        if layout.feed in paths:
            parts.append(tag_feed(read_feed(spark, paths[layout.feed], layout, fmt), layout))
    if not parts:
        schema = T.StructType(
            [T.StructField("feed", T.StringType()), T.StructField("feed_rank", T.IntegerType()),
             T.StructField("row_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
        )
        return spark.createDataFrame([], schema)
    united = union_feeds(*parts)
    return united.select("feed", F.col("feed_rank").cast("int").alias("feed_rank"), "row_id",
                         *[F.col(c) if c in united.columns else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS])


def feed_paths(base: str) -> dict[str, str]:
    """Locations of the three stored feeds under a folder of tables."""
    return {layout.feed: table_path(base, layout.table) for layout in FEEDS}


def damaged_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, length, declared, readable`` of the files of a Parquet feed that a read skips, wholly or in part.

    ``declared`` is the number of rows that a file says it has, NULL if it
    can't even say that; ``readable`` is how many of them a read gets.
    """
    feed = spark.read.option("ignoreCorruptFiles", True).parquet(path)

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(feed.metadataColumn("_metadata").getField("file_path").alias("path")).agg(F.count(F.lit(1)).alias(name))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length")
    # Counting needs only the footers; a condition on the hash of every column reads all of a file.
    declared = counted(feed, "declared")
    readable = counted(feed.where(F.concat(F.lit("row "), F.xxhash64(*[F.col(f"`{c}`") for c in feed.columns])) != ""), "readable")
    checked = files.join(declared, "path", "left").join(readable, "path", "left") \
        .select("path", "length", "declared", F.coalesce("readable", F.lit(0)).alias("readable"))
    return checked.where("declared IS NULL OR readable < declared")
