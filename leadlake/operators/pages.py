"""Extraction over stored web pages.

Each page is parsed once, inside ``mapInArrow`` tasks, into a row of raw
fields (see ``leadlake.functions.html``).  Everything after that -- contact
patterns, website unwrapping, glyph decoding, flags and provenance -- is a
Spark column expression.  Pages are filtered by kind and projected before
the parse, so the Python step only sees the pages and columns it needs.  A
page that cannot be parsed yields a row with ``parse_error`` set instead of
failing the job.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.functions import html as page_fields
from leadlake.functions.emails import find_emails
from leadlake.functions.phones import FOUND_PHONE_SEPARATORS, MOBILE_PATTERN, find_phones
from leadlake.functions.text import col_of
from leadlake.functions.web import on_platform_host, resolve_website, url_host

# URL marker of a professional-profile page in stored search results.
PROFILE_MARKER = "linkedin.com.example/in/"
SNIPPET_CHARS = 200
QUERY_CHARS = 100
# A batch from Spark can hold ten thousand pages.  Their fields take many times
# the room of the stored text, so a task reads and passes on a few at a time.
PAGES_AT_ONCE = 100

PLACE_T = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("phone_href", T.StringType()), T.StructField("phone_text", T.StringType()),
    T.StructField("site_found", T.BooleanType()), T.StructField("site_href", T.StringType()),
    T.StructField("site_text", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("rating", T.StringType()),
])
CARD_T = T.StructType([
    T.StructField("card_index", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("rating", T.StringType()),
    T.StructField("glyphs", T.ArrayType(T.ArrayType(T.StringType()))), T.StructField("tel", T.StringType()),
    T.StructField("text", T.StringType()),
])
HIT_T = T.StructType([
    T.StructField("hit_index", T.IntegerType()), T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("snippet", T.StringType()),
])
PARSED_FIELDS = [
    T.StructField("parse_error", T.StringType()),
    T.StructField("place", PLACE_T),
    T.StructField("cards", T.ArrayType(CARD_T)),
    T.StructField("hits", T.ArrayType(HIT_T)),
    T.StructField("body_text", T.StringType()),
    T.StructField("mailtos", T.ArrayType(T.StringType())),
    T.StructField("place_urls", T.ArrayType(T.StringType())),
    T.StructField("card_count", T.IntegerType()),
    T.StructField("has_feed", T.BooleanType()),
]


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"no Arrow type for {dt}")


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per page: the page's own columns but ``html``, plus its parsed fields."""
    keep = [f for f in pages.schema.fields if f.name != "html"]
    out_schema = T.StructType(keep + PARSED_FIELDS)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])
    keep_names = [f.name for f in keep]
    # Ship the page reader with the task itself, so executors need no copy of
    # this package installed.
    cloudpickle.register_pickle_by_value(page_fields)
    parse_page = page_fields.parse_page
    pages_at_once = PAGES_AT_ONCE

    def parse_batches(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, pages_at_once):
                cols = batch.slice(at, pages_at_once).to_pydict()
                rows = []
                for i in range(len(cols["kind"])):
                    row = {k: cols[k][i] for k in keep_names}
                    try:
                        parsed = parse_page(cols["kind"][i], cols["html"][i])
                        row.update({"parse_error": None, **{f.name: parsed.get(f.name) for f in PARSED_FIELDS[1:]}})
                    except Exception as exc:
                        row.update({f.name: None for f in PARSED_FIELDS})
                        row["parse_error"] = f"{type(exc).__name__}: {exc}"
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return pages.mapInArrow(parse_batches, out_schema)


def pages_of(pages: DataFrame, *kinds: str) -> DataFrame:
    """Pages of the given kinds (the filter reaches the Parquet scan)."""
    return pages.where(F.col("kind").isin(*kinds))


def is_blocked(html: Column | str = "html") -> Column:
    low = F.lower(col_of(html))
    return low.contains("unusual traffic") | low.contains("captcha")


def flag_reasons(parsed_or_pages: DataFrame, blocked_col: str = "_blocked") -> Column:
    """Why a page is unusable, or NULL: blocked search page, directory page without
    cards, map results page without a feed."""
    return (
        F.when((F.col("kind") == "serp") & F.col(blocked_col), F.lit("blocked"))
        .when((F.col("kind") == "cards") & (F.coalesce(F.col("card_count"), F.lit(0)) == 0), F.lit("no_cards"))
        .when((F.col("kind") == "feed") & ~F.coalesce(F.col("has_feed"), F.lit(False)), F.lit("no_feed"))
    )


def parse_with_flags(pages: DataFrame) -> DataFrame:
    """Parsed pages with ``reason`` (NULL for usable pages)."""
    marked = pages.withColumn("_blocked", F.when(F.col("kind") == "serp", is_blocked()).otherwise(F.lit(False)))
    parsed = parse_pages(marked)
    return parsed.withColumn("reason", flag_reasons(parsed)).drop("_blocked")


def flag_unusable_pages(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNotNull()).select("page_id", "kind", "task_key", "reason")


def extract_places(flagged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One listing per usable place page with a name; ``extra`` page columns ride along."""
    p = F.col("place")
    site = F.when(p["site_found"], resolve_website(p["site_href"], F.coalesce(p["site_text"], F.lit(""))))
    return flagged.where((F.col("kind") == "place") & p["name"].isNotNull() & F.col("parse_error").isNull()).select(
        "page_id", p["name"].alias("business_name"), p["category"].alias("category"),
        F.coalesce(p["phone_href"], p["phone_text"]).alias("phone"), site.alias("website"),
        F.col("url").alias("google_maps_url"), p["address"].alias("address"), p["rating"].alias("rating"),
        *extra,
    )


def all_cards(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("kind") == "cards").select(
        "*", F.explode("cards").alias("card")).select(
        "page_id", "city", "keyword", "task_key", "captured_at", "card.*")


def extract_cards(flagged: DataFrame) -> DataFrame:
    cards = all_cards(flagged).where(F.col("name").isNotNull())
    return cards.select("page_id", "card_index", F.col("name").alias("business_name"), "address", "rating",
                        F.col("keyword").alias("category"))


def glyph_digits(glyph_map: Column, spans: Column | str = "glyphs") -> Column:
    """Digits decoded from each span's first class token known to the glyph map."""
    def digit(tokens: Column) -> Column:
        known = F.filter(tokens, lambda t: F.map_contains_key(glyph_map, t))
        return F.when(F.size(known) > 0, F.element_at(glyph_map, F.get(known, 0)))

    return F.array_join(F.filter(F.transform(col_of(spans), digit), lambda d: d.isNotNull()), "")


def resolve_card_phone(cards: DataFrame, glyph_map: Column) -> DataFrame:
    """A phone per card: glyph digits, else the first tel link, else the first phone in the text."""
    digits = glyph_digits(glyph_map)
    found = F.regexp_extract(F.coalesce("text", F.lit("")), MOBILE_PATTERN, 0)
    text_phone = F.when(found != "", F.translate(found, FOUND_PHONE_SEPARATORS, ""))
    with_parts = cards.withColumns({"_g": digits, "_t": text_phone})
    return with_parts.select(
        "*",
        F.when(F.col("_g") != "", F.col("_g")).when(F.col("tel").isNotNull(), F.col("tel"))
        .when(F.col("_t").isNotNull(), F.col("_t")).otherwise(F.lit("")).alias("phone"),
        F.when(F.col("_g") != "", F.lit("glyphs")).when(F.col("tel").isNotNull(), F.lit("tel"))
        .when(F.col("_t").isNotNull(), F.lit("text")).otherwise(F.lit("none")).alias("method"),
    ).drop("_g", "_t")


def is_profile(url: Column | str) -> Column:
    return F.coalesce(F.lower(col_of(url)).contains(PROFILE_MARKER), F.lit(False))


def extract_hits(flagged: DataFrame) -> DataFrame:
    """The first ten result blocks of each usable search page, with contacts
    found in title, full snippet and URL before the snippet is cut."""
    hits = flagged.where((F.col("kind") == "serp") & F.col("reason").isNull()).select(
        "page_id", "city", "query", "query_family", "task_key", "captured_at", F.explode("hits").alias("h"),
    ).select("page_id", "city", "query", "query_family", "task_key", "captured_at", "h.*")
    blob = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("snippet", F.lit("")),
                       F.coalesce("url", F.lit("")))
    return hits.withColumns({
        "emails": find_emails(blob),
        "phones": find_phones(blob),
        "is_linkedin": is_profile("url"),
    }).withColumn("snippet", F.substring("snippet", 1, SNIPPET_CHARS))


def profile_names(hits: DataFrame) -> DataFrame:
    """Flag profile hits and cut the person's name out of the title."""
    cut = F.substring_index(F.substring_index(F.coalesce("title", F.lit("")), " - ", 1), " | ", 1)
    name = F.trim(F.replace(cut, F.lit(" LinkedIn"), F.lit("")))
    return hits.withColumn("person_name", F.when(F.col("is_linkedin"), name))


def filter_hosts(hits: DataFrame) -> DataFrame:
    """Hits whose host is not a large platform; NULL URLs are dropped."""
    return hits.where(F.col("url").isNotNull() & ~on_platform_host("url")).withColumn("host", url_host("url"))


def page_contacts(flagged: DataFrame) -> DataFrame:
    """Visited business pages: body-text emails then mailto addresses, and body-text phones."""
    sites = flagged.where(F.col("kind") == "site")
    return sites.select(
        "page_id", "url", "captured_at",
        F.array_distinct(F.concat(find_emails("body_text"), F.coalesce("mailtos", F.array().cast("array<string>"))))
        .alias("emails"),
        find_phones("body_text").alias("phones"),
    )


def iso_text(ts: Column | str) -> Column:
    """ISO text of a timestamp, ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` (fraction only when non-zero)."""
    full = F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def stamp_provenance(pages: DataFrame) -> DataFrame:
    """City, source label, capture time and keyword or cut query for place, cards and serp pages."""
    kind, fam = F.col("kind"), F.col("query_family")
    source = (
        F.when(kind == "place", F.lit("google_maps")).when(kind == "cards", F.lit("justdial"))
        .when((kind == "serp") & (fam == "business"), F.lit("google_search"))
        .when((kind == "serp") & (fam == "smm"), F.lit("google_search_smm"))
    )
    return pages.where(kind.isin("place", "cards", "serp")).select(
        "page_id", "city", source.alias("source"),
        F.when(kind != "serp", F.col("keyword")).alias("search_keyword"),
        F.when(kind == "serp", F.substring("query", 1, QUERY_CHARS)).alias("search_query"),
        iso_text("captured_at").alias("scraped_at"),
    )
