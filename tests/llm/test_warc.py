"""Web captures through WARC archives and back, over made-up pages with odd rows."""

import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest

from leadlake.llm import jobs, warc
from leadlake.session import work_dir

# Invented pages: copies, short ones, empty and missing ones, ones that look like archives, one over several read buffers.
RNG = random.Random(3)
LONG = "".join(RNG.choices("abc \r\n", k=300_000)) + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello"
HTML = ["<p>é</p>" * 20, "<p>é</p>" * 20, "short", "short", "", None, LONG, LONG, "\nWARC/" * 40, "\r\n\r\n" * 40, "x" * 99, "x" * 99, "x" * 100, "x" * 100,
        *["\r\n" * RNG.randrange(200) + "\nWARC/1.1" * RNG.randrange(3) for _ in range(200)]]


def pages() -> list[tuple]:
    rows = [(i * 7 % 1009, f"https://site{i}.example/a?b={i}#c", html) for i, html in enumerate(HTML)]
    rows[3] = (rows[3][0], None, "short")
    rows[4] = (rows[4][0], "odd\r\naddress", "")
    return [*rows, rows[0], (None, "http://none.example", HTML[0])]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    spark.createDataFrame([(*p, "extra") for p in pages()], "page_id long, url string, html string, name string") \
        .repartition(3).write.parquet(f"{folder}/pages.parquet")
    return folder


def test_captures_survive_the_archives(spark, base):
    texts = {}
    for page_id, _, html in pages():
        texts.setdefault((html or "").encode(), []).append(page_id)
    expected = Counter()
    for data, ids in texts.items():
        ids.sort(key=lambda i: (i is None, i))
        for n, page_id in enumerate(ids):
            again = n > 0 and len(data) >= 100
            expected[page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", ids[0] if again else None] += 1
    assert Counter(map(tuple, jobs.archive_pages(spark, base).collect())) == expected


def test_captures_are_assembled_from_their_records(spark):
    captures = spark.createDataFrame([("a", "http://x.example/p q", "first"), ("b", None, "second")], "name string, url string, payload string") \
        .selectExpr("name", "name AS order", "url", "CAST(payload AS BINARY) AS payload")
    path = work_dir(spark, "archives")
    warc.write_archives(warc.find_revisits(captures), path, "2027-01-01T00:00:00Z")
    found = {r["payload"].decode(): r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert set(found) == {"first", "second"}
    assert found["first"]["url"] == "http://x.example/p q" and found["second"]["url"] is None
    for r in found.values():
        assert r["complete"] and r["http_length"] == len(r["payload"])
        assert r["declared_digest"] == "sha256:" + hashlib.sha256(r["payload"]).hexdigest()
        assert r["request"]["type"] == "request" and r["metadata"]["payload"].startswith(b"capture: ")


def test_a_cut_off_record_is_reported(spark, tmp_path):
    whole = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    Path(tmp_path, "cut.warc.gz").write_bytes(gzip.compress(whole % 1) + gzip.compress((whole % 2)[:-6]))
    Path(tmp_path, "whole.warc.gz").write_bytes(gzip.compress(whole % 3))
    found = {r["record_id"]: (r["complete"], r["payload"]) for r in warc.read_records(spark, str(tmp_path)).collect()}
    assert found == {"<urn:x:1>": (True, b"body"), "<urn:x:2>": (False, b"bo"), "<urn:x:3>": (True, b"body")}


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archive_pages(spark, str(tmp_path)).collect() == []
