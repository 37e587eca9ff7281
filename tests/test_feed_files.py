"""Scraped CSV files of mixed layouts, against Python's own CSV reader and made-up broken files."""

import csv
import io
import os
from collections import Counter

import pytest

from leadlake.plans import feed_files as jobs
from leadlake.sources.feed_files import MISSING_VALUES, read_text
from leadlake.sources.tables import MAP_FEED, RAW_COLUMNS, damaged_files, read_feed, table


@pytest.mark.parametrize("text, expected", [
    (None, ("no_header", None, [])),
    ("", ("no_header", None, [])),
    ("﻿\r\n\n", ("no_header", None, [])),
    ("a,b", (None, ["a", "b"], [])),
    ('﻿"a",b\r\n\r\n1,"x, ""y""\r\nz"\r\n2\n', (None, ["a", "b"], [["1", 'x, "y"\r\nz'], ["2"]])),
    ('a,b\n"",\n,\n', (None, ["a", "b"], [["", ""], ["", ""]])),
    ('a\n""\n', (None, ["a"], [[""]])),
    ('a,b\n1,5" pipe\n', (None, ["a", "b"], [["1", '5" pipe']])),
    ('a,b\n1,"x\n2,3\n', ("open_quote", None, [])),
    ('a,b\n1,2,3\n4,"x', ("open_quote", None, [])),
    ("a,b\n1,2,3\n", ("extra_fields", None, [])),
    ("a,b\n1,2,\n", ("extra_fields", None, [])),
    ("a,b\n1,", (None, ["a", "b"], [["1", ""]])),
])
def test_made_up_files(text, expected):
    assert read_text(text) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_files_equal_the_standard_reader(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    report = {r.file_id: r for r in jobs.feed_file_report(spark, base).collect()}
    expected, loaded = Counter(), 0
    for f in table(spark, base, "feed_files").collect():
        if not f.file_name.endswith("_raw.csv"):
            assert f.file_id not in report
            continue
        r = report[f.file_id]
        if r.state == "skipped":
            assert r.records == 0 and r.reason in ("no_header", "open_quote", "extra_fields")
            continue
        loaded += 1
        header, *records = [x for x in csv.reader(io.StringIO(f.content.lstrip("﻿"), newline="")) if x]
        assert r.records == len(records) and r.reason is None
        for n, record in enumerate(records, 1):
            values = {k: None if v in MISSING_VALUES else v for k, v in zip(header, record)}
            extra = tuple(f"{k}={v}" for k, v in values.items() if k not in RAW_COLUMNS and v is not None)
            expected[f.file_id, n, *[values.get(c) for c in RAW_COLUMNS], extra] += 1
    rows = jobs.load_feed_files(spark, base).collect()
    assert Counter((*tuple(r)[:-1], tuple(r.extra)) for r in rows) == expected
    assert loaded and len(rows) == sum(r.records for r in report.values())


def test_files_are_cleaned_in_name_order(spark, scratch):
    # Made-up listings that share a phone: the one in the file with the smaller name stays.
    files = [(1, "search_2_raw.csv", "phone,business_name,city\n9876543210,Late,Pune\n"),
             (2, "maps_1_raw.csv", "business_name,phone,city\nEarly,098765 43210,Pune\nOther,9876543211,Pune\n"),
             (3, "maps_0_raw.csv", 'business_name,phone\n"Broken,1\n'), (4, "maps_0_raw.csv.part", "business_name,phone\nPart,9876543210\n")]
    spark.createDataFrame(files, "file_id long, file_name string, content string").write.parquet(f"{scratch}/feed_files.parquet")
    spark.createDataFrame([("IN", "91", "0", "[6-9][0-9]{9}")], "region string, country_code string, trunk_prefix string, national_pattern string") \
        .write.parquet(f"{scratch}/dial_plan.parquet")
    leads = jobs.clean_feed_files(spark, scratch).orderBy("lead_rank").collect()
    assert [(r.file_id, r.record_no, r.business_name, r.phone) for r in leads] == [(2, 1, "Early", "+919876543210"), (2, 2, "Other", "+919876543211")]
    jobs.load_feed_files(spark, scratch, out=f"{scratch}/out")
    skipped = spark.read.parquet(f"{scratch}/out/skipped").select("file_id", "reason").collect()
    assert list(map(tuple, skipped)) == [(3, "open_quote")]


def test_feeds_without_row_ids_keep_the_order_of_file_names(spark, scratch):
    # The later file is by far the larger one, which Spark reads first.
    for name, rows in (("b", 3000), ("a", 2)):
        spark.range(rows).selectExpr(f"concat('{name}', id) AS business_name").coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch}/feed", exist_ok=True)
        os.link(f"{scratch}/{name}/{part}", f"{scratch}/feed/{name}.parquet")
    names = [r.business_name for r in read_feed(spark, f"{scratch}/feed", MAP_FEED).orderBy("row_id").limit(4).collect()]
    assert names == ["a0", "a1", "b0", "b1"]


def test_csv_files_with_different_headers_make_one_feed(spark, scratch):
    for name, text in (("b.csv", "city,notes,phone\nPune,x,+91001\n"), ("a.csv", "phone,business_name\n0042,One\n"), ("c.csv", 'phone\n"1\n')):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    rows = read_feed(spark, scratch, MAP_FEED, fmt="csv").orderBy("row_id").collect()
    assert [(r.row_id, r.business_name, r.phone, r.city) for r in rows] == [(1, "One", "0042", None), (2, None, "+91001", "Pune")]


def test_half_damaged_files_are_listed(spark, scratch):
    # Many row groups, so that damage to the middle leaves readable rows before it.
    rows = spark.range(200_000).selectExpr("id AS row_id", "sha2(cast(id AS string), 256) AS business_name").coalesce(1)
    rows.write.option("parquet.block.size", 1 << 20).parquet(f"{scratch}/feed")
    rows.limit(10).write.mode("append").parquet(f"{scratch}/feed")
    large = max((os.path.join(f"{scratch}/feed", f) for f in os.listdir(f"{scratch}/feed") if f.endswith(".parquet")), key=os.path.getsize)
    with open(large, "r+b") as f:
        f.seek(os.path.getsize(large) // 2)
        f.write(b"\xff" * 200_000)
    listed = damaged_files(spark, f"{scratch}/feed").collect()
    assert [(os.path.basename(r.path), r.declared) for r in listed] == [(os.path.basename(large), 200_000)]
    assert read_feed(spark, f"{scratch}/feed", MAP_FEED).count() >= 10 and listed[0].readable < 200_000
