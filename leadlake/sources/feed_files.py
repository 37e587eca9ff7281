"""Scraped CSV files whose columns differ from file to file.

Each file is split into records by its own quotes and read by its own header.
A file that can't be read as a whole gives no rows and keeps the reason, so
that it can be looked after.  Files are read whole, which suits what scrapers
write (hundreds of records each); a file has to fit into a task's memory.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts that stand for a missing value in scraped files.
MISSING_VALUES = (
    "", "N/A", "n/a", "NA", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
# A quoted field with what may follow its closing quote, or a plain field; then a comma, a line end or the file's end.
FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)("?)([^,\n]*+)|([^,\n]*+))(,|\n|\Z)')

PARSED_FILE = "reason string, header array<string>, records array<array<string>>"


def split_records(text: str) -> Iterator[list[str] | None]:
    """The records of a CSV text, blank lines left out; a final None says that a quote never closed."""
    at, record, quoted = 0, [], False
    while at < len(text) or record:
        field = FIELD.match(text, at)
        inside, closing, tail, plain, end = field.groups()
        if inside is not None and not closing:
            yield None
            return
        value = plain if inside is None else inside.replace('""', '"') + (tail.removesuffix("\r") if end == "\n" else tail)
        record.append(value.removesuffix("\r") if inside is None and end == "\n" else value)
        quoted |= inside is not None
        at = field.end()
        if end != ",":
            if len(record) > 1 or quoted or record[0].strip():
                yield record
            record, quoted = [], False


def read_text(text: str | None) -> tuple[str | None, list[str] | None, list[list[str]]]:
    """Why a file's text can't be read (or None), its header and its records.

    The first reason that applies: ``no_header``, ``open_quote`` or
    ``extra_fields`` (a record longer than the header).
    """
    records = list(split_records((text or "").removeprefix("﻿")))
    if not records:
        return "no_header", None, []
    if records[-1] is None:
        return "open_quote", None, []
    header, *records = records
    if any(len(r) > len(header) for r in records):
        return "extra_fields", None, []
    return None, header, records


def parse_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Replace the text of each file by its header and records, or by the reason why it is skipped."""
    kept = [f.name for f in files.schema if f.name != content]
    # The reader travels with the tasks, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    read = read_text

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [read(text) for text in batch.column(content).to_pylist()]
            reasons, headers, records = zip(*parsed) if parsed else ((), (), ())
            text, row = pa.string(), pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(reasons, text), pa.array(headers, row),
                                              pa.array(records, pa.list_(row))], [*kept, "reason", "header", "records"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema if f.name != content)
    return files.mapInArrow(parse, f"{types}, {PARSED_FILE}")


def file_records(parsed: DataFrame, keys: list[str], columns: tuple[str, ...]) -> DataFrame:
    """One row per record of the files that could be read: ``keys``, ``record_no``, ``columns`` and ``extra``.

    Columns are found by their exact name in the file's own header (the first
    of that name); those it lacks, and fields missing at a record's end, are
    NULL.  ``extra`` lists the file's other columns that have a value as
    ``name=value``.
    """
    rows = parsed.where("reason IS NULL").select(*keys, "header", F.posexplode("records").alias("at", "record"))

    def value(field: Column) -> Column:
        return F.when(~field.isin(*MISSING_VALUES), field)

    fields = {c: value(F.get("record", F.array_position("header", F.lit(c)).cast("int") - 1)) for c in columns}
    named = F.zip_with("header", "record", lambda name, field: F.when(~name.isin(*columns), F.concat(name, F.lit("="), value(field))))
    return rows.select(*keys, (F.col("at") + 1).cast("long").alias("record_no"), *[v.alias(c) for c, v in fields.items()],
                       F.array_compact(named).alias("extra"))


def file_report(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Per file: whether it was loaded or skipped, how many records it gave, and the reason if it was skipped."""
    return parsed.select(*keys, F.when(F.col("reason").isNull(), "loaded").otherwise("skipped").alias("state"),
                         F.size("records").cast("long").alias("records"), "reason")


def csv_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, file_path, content`` of every CSV file in a folder."""
    texts = spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).text(path, wholetext=True)
    meta = texts.metadataColumn("_metadata")
    return texts.select(meta.getField("file_name").alias("file_name"), meta.getField("file_path").alias("file_path"),
                        F.col("value").alias("content"))
