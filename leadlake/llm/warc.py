"""Web captures in WARC archives: writing them, and reading them back as one row for each capture.

A capture is a transaction of several records: the request, the response (or a
``revisit`` that refers to an earlier one with the same payload) and metadata.
The others name the response in ``WARC-Concurrent-To``.

Archives are gzip files of text rows as Spark's text writer makes them, which
is what the format asks for; Spark's text reader gives the records back one by
one, so that no archive has to fit into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm import rows

# Payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT = 100
# A payload with very many copies is dealt out to so many tasks.
SPREAD = 32
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# What stands before every record but a file's first.  A payload may hold it too: lengths decide where records end.
BETWEEN = "\nWARC/"


def find_revisits(captures: DataFrame) -> DataFrame:
    """Add ``digest`` and ``original`` to captures: the payload's SHA-256, and the capture whose payload it repeats.

    ``captures`` has ``name`` (text, unique), ``order`` (sortable, unique) and
    ``payload`` (binary).  ``original`` is the name of the first capture with
    the same payload, or NULL for that capture itself and for short payloads.
    """
    known = captures.withColumn("digest", F.sha2("payload", 256))
    copied = known.where(F.octet_length("payload") >= MIN_REVISIT).groupBy("digest") \
        .agg(F.min(F.struct("order", "name")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select("digest", "first.name", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread")) \
        .withColumnRenamed("name", "first")
    dealt = known.withColumn("spread", F.pmod(F.xxhash64("name"), F.lit(SPREAD)).cast("int"))
    return dealt.join(copied, ["digest", "spread"], "left").select(
        *captures.columns, "digest", F.when(F.col("first") != F.col("name"), F.col("first")).alias("original"))


def record_id(capture: Column, kind: str) -> Column:
    """The id of a capture's record of one kind, the same whenever it is written."""
    digits = F.md5(F.concat_ws(" ", capture, F.lit(kind)))
    parts = [digits.substr(a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, headers: dict[str, Column], block: Column) -> Column:
    """A whole record but for the line ends behind it, as text that may hold any bytes.  NULL headers are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in
             ({"WARC-Type": kind} | headers | {"Content-Length": F.octet_length(block).cast("string")}).items()]
    return F.concat(F.concat_ws("\r\n", F.lit(VERSION), *lines), F.lit("\r\n\r\n"), block.cast("string"))


def write_archives(captures: DataFrame, path: str, date: str) -> None:
    """Write captures as gzipped WARC archives into the new folder ``path``.

    ``captures`` has the columns that ``find_revisits`` returns, and ``url``.
    ``date`` is the time of capture in ISO form.  Line breaks in a URL are
    percent-encoded, as a header can't hold them; a NULL URL has no header.
    Each capture's name goes into its metadata record.
    """
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    main = record_id(F.col("name"), "response")
    address = F.regexp_extract(url, r"^(?:.*?://)?([^/?#]*)([^#]*)", 1), F.regexp_extract(url, r"^(?:.*?://)?([^/?#]*)([^#]*)", 2)
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": url}
    request = _record("request", common | {
        "WARC-Record-ID": record_id(F.col("name"), "request"), "WARC-Concurrent-To": main,
        "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce(F.when(address[1].startswith("/"), address[1]), F.concat(F.lit("/"), address[1]), F.lit("/")),
                 F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(address[0], F.lit("")), F.lit("\r\n\r\n")))
    again = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    response = _record(F.when(again, "revisit").otherwise("response"), common | {
        "WARC-Record-ID": main, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Profile": F.when(again, F.lit(REVISIT_PROFILE)),
        "WARC-Refers-To": F.when(again, record_id(F.col("original"), "response")),
        "Content-Type": F.lit("application/http; msgtype=response")},
        F.when(again, http).otherwise(F.concat(http, F.col("payload").cast("string"))))
    metadata = _record("metadata", common | {
        "WARC-Record-ID": record_id(F.col("name"), "metadata"), "WARC-Concurrent-To": main,
        "Content-Type": F.lit("application/warc-fields")}, F.concat(F.lit("capture: "), F.col("name"), F.lit("\r\n")))
    captures.select(F.explode(F.array(request, response, metadata)).alias("record")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


RECORD_TYPES = ("record_id string, type string, concurrent_to string, refers_to string, url string, date string, "
                "declared_digest string, http_length long, payload_bytes long, payload_digest string, payload binary, complete boolean")


def parse_record(record: bytes, complete: bool, with_payload: bool) -> tuple:
    """The ``RECORD_TYPES`` of a record: its headers, and the payload behind the HTTP headers if it has such."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = header_fields(head)
    payload, http_length = block, None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = header_fields(http).get("content-length", "")
        http_length = int(length) if length.isdecimal() else None
    return (headers.get("warc-record-id"), headers.get("warc-type"), headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
            headers.get("warc-target-uri"), headers.get("warc-date"), headers.get("warc-payload-digest"), http_length, len(payload),
            hashlib.sha256(payload).hexdigest(), payload if with_payload or headers.get("warc-type") == "metadata" else None, complete)


def header_fields(head: bytes) -> dict[str, str]:
    """Header values by lower-cased name; the first line has none."""
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all gzipped archives under ``path``, one row each, as ``RECORD_TYPES`` says.

    Gzip files aren't split, so each is read from its start by one task, a
    record at a time.  A record that an archive's end cuts off is not
    ``complete``.  Without ``with_payload`` only metadata keeps its bytes.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [t.split()[0] for t in RECORD_TYPES.split(", ")]
        types = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
        kinds = [types[t.split()[1]] for t in RECORD_TYPES.split(", ")]

        def as_batch(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        def finished(parts: list[bytes], complete: bool) -> tuple:
            record = BETWEEN.encode().join(parts)
            return parse_record(record[:needed(record)], complete, with_payload)

        def needed(record: bytes) -> int:
            at = record.find(b"\r\n\r\n")
            length = header_fields(record[:at]).get("content-length", "") if at >= 0 else ""
            return at + 4 + int(length) if length.isdecimal() else len(record)

        parts: list[bytes] = []
        file, size, want = None, 0, 0
        for batch in batches:
            found = []
            for name, part in zip(batch.column("file").to_pylist(), batch.column("value")):
                part = part.as_py()
                if parts and name == file and size < want:
                    # What looked like the beginning of a record was inside a payload.
                    parts.append(part)
                    size += len(BETWEEN) + len(part)
                else:
                    if parts:
                        found.append(finished(parts, size >= want))
                    parts, size, want, file = [part], len(part), needed(part), name
            yield as_batch(found)
        if parts:
            yield as_batch([finished(parts, size >= want)])

    pieces = spark.read.option("lineSep", BETWEEN).option("pathGlobFilter", "*.gz").text(path)
    return pieces.select(pieces.metadataColumn("_metadata").getField("file_path").alias("file"), F.col("value").cast("binary").alias("value")) \
        .mapInArrow(parse, RECORD_TYPES)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture: its response or revisit with the request and metadata records that belong to it.

    Columns: those of the response, and ``request`` and ``metadata`` as nested
    rows, NULL where the archive has none.  Of several requests or metadata
    records of one capture the one with the smallest id counts.  Records that
    belong to no response are no captures.
    """
    others = records.where("type IN ('request', 'metadata')").select(
        F.col("concurrent_to").alias("record_id"), "type", F.struct(*[c for c in records.columns if c != "concurrent_to"]).alias("other"))
    least = lambda kind: F.min_by(F.when(F.col("type") == kind, F.col("other")), F.when(F.col("type") == kind, F.col("other.record_id")))
    sides = others.groupBy("record_id").agg(least("request").alias("request"), least("metadata").alias("metadata"))
    return records.where("type IN ('response', 'revisit')").join(sides, "record_id", "left")


def resolve_revisits(captures: DataFrame, name: str) -> DataFrame:
    """Add ``original``: the column ``name`` of the capture that a revisit refers to.

    Only captures that some revisit names are looked up, each under several
    keys, so that one with very many revisits doesn't meet all of them in one task.
    """
    wanted = captures.where("type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct()
    found = captures.select("record_id", F.col(name).alias("original")).join(wanted, "record_id") \
        .select(F.col("record_id").alias("refers_to"), "original", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    # Captures that refer to nothing are dealt out by their own id and find nothing.
    dealt = captures.withColumns({"spread": F.pmod(F.xxhash64("record_id"), F.lit(SPREAD)).cast("int"),
                                  "refers_to": F.coalesce("refers_to", "record_id")})
    joined = dealt.join(found, ["refers_to", "spread"], "left")
    return joined.select(*[c for c in captures.columns if c != "refers_to"],
                         F.when(F.col("type") == "revisit", F.col("refers_to")).alias("refers_to"),
                         F.when(F.col("type") == "revisit", F.col("original")).alias("original"))


def named_captures(pages: DataFrame, page_id: str, url: str, text: str) -> DataFrame:
    """``name, order, url, payload`` of a ``rows.stored`` table of pages.

    The name is the page's id; repeated and missing ids are told apart by the row's place in its file.
    """
    row = rows.row_key(pages)
    order = F.struct(F.col(page_id).isNull().alias("unnamed"), F.col(page_id).alias("id"), row.alias("row"))
    name = F.concat_ws(" ", F.coalesce(F.col(page_id).cast("string"), F.lit("-")), row["file"].cast("string"), row["at"].cast("string"))
    return pages.select(name.alias("name"), order.alias("order"), F.col(url).alias("url"), F.coalesce(text, F.lit("")).cast("binary").alias("payload"))
