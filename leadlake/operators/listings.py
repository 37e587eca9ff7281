"""Listings from pages of changing layouts, found by selectors that users keep in a table.

The table says, for each kind of page and each field, which selectors to try and
in which order.  When a site changes its markup, a row more is all it takes, and
``selector_health`` shows from which month on it was needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions import html, selectors
from leadlake.functions.selectors import ITEM, Layouts

NAME = "name"


def read_layouts(page_selectors: DataFrame) -> Layouts:
    """The selector table as a lookup.  It is written by hand, so it is small; a wrong selector is refused here."""
    layouts: Layouts = {}
    rows = page_selectors.select("kind", "field", "position", "selector", "attribute").collect()
    for kind, field, position, selector, attribute in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        selectors.compile_selector(selector)
        layouts.setdefault(kind, {}).setdefault(field, []).append((position, selector, attribute))
    return layouts


READ_PAGE = "parse_error string, item_position long, listings array<array<struct<field string, position long, value string>>>"


def read_listings(pages: DataFrame, layouts: Layouts) -> DataFrame:
    """Pages without their ``html`` but with what the selectors of their ``kind`` find; other kinds are left out.

    A page that can't be parsed keeps the reason in ``parse_error`` and has no listings.
    """
    kept = [f for f in pages.schema if f.name != "html"]
    # The reader travels with the tasks, so executors need no copy of this package.
    for module in (html, selectors):
        cloudpickle.register_pickle_by_value(module)
    make_reader = selectors.page_reader

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = make_reader(layouts)
        field = pa.struct([("field", pa.string()), ("position", pa.int64()), ("value", pa.string())])
        for batch in batches:
            errors, positions, found = [], [], []
            for kind, text in zip(batch.column("kind").to_pylist(), batch.column("html")):
                try:
                    position, listings = read(kind, text.as_py())
                    errors.append(None)
                except Exception as exc:
                    position, listings = None, []
                    errors.append(f"{type(exc).__name__}: {exc}")
                positions.append(position)
                found.append([[dict(zip(("field", "position", "value"), f)) for f in fields] for fields in listings])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], pa.array(errors, pa.string()), pa.array(positions, pa.int64()),
                 pa.array(found, pa.list_(pa.list_(field)))], [*[f.name for f in kept], "parse_error", "item_position", "listings"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return pages.where(F.col("kind").isin(*layouts)).mapInArrow(parse, f"{types}, {READ_PAGE}")


def listing_fields(read: DataFrame) -> DataFrame:
    """One row per named listing and field that has a value, with the position of the selector that found it."""
    items = read.select("page_id", F.posexplode("listings").alias("item_index", "fields"))
    named = F.exists("fields", lambda f: (f["field"] == NAME) & f["value"].isNotNull())
    return items.where(named).select("page_id", "item_index", F.explode("fields").alias("f")).where("f.value IS NOT NULL") \
        .select("page_id", "item_index", "f.field", "f.position", "f.value")


def selector_health(read: DataFrame, layouts: Layouts) -> DataFrame:
    """Per month, kind and field, how many listings each selector gave a value; ``position`` NULL: none did.

    For the field that finds the listings themselves, pages are counted.
    """
    month = F.date_format("captured_at", "yyyy-MM").alias("month")
    with_items = [kind for kind, fields in layouts.items() if ITEM in fields]
    pages = read.where("parse_error IS NULL").where(F.col("kind").isin(*with_items)) \
        .select(month, "kind", F.lit(ITEM).alias("field"), F.col("item_position").alias("position"))
    fields = read.select(month, "kind", F.explode(F.flatten("listings")).alias("f")).select("month", "kind", "f.field", "f.position")
    return pages.unionByName(fields).groupBy("month", "kind", "field", "position").agg(F.count(F.lit(1)).alias("finds"))
