"""Streaming page extraction against one batch over all pages."""

import os
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadlake.operators import pages as PG
from leadlake.plans.pages import glyph_map
from leadlake.streaming.jobs import file_stream
from leadlake.streaming.pages import page_leads, stream_page_leads, visit_leads


def split_pages(src, folder, parts):
    """Write the stored pages as ``parts`` files, interleaved so that search
    pages and the pages they lead to arrive in different files."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder)
    for k in range(parts):
        idx = [i for i in range(n) if (i * 7 + 3) % parts == k]
        pq.write_table(table.take(pa.array(idx)), os.path.join(folder, f"part-{k:02d}.parquet"))


def test_streamed_leads_equal_one_batch_over_all_pages(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    landing = os.path.join(scratch, "landing")
    split_pages(os.path.join(base, "web_pages.parquet"), landing, 4)
    pages = spark.read.parquet(os.path.join(base, "web_pages.parquet"))
    glyphs = glyph_map(spark, base)
    got = stream_page_leads(file_stream(spark, landing, "*.parquet", pages.schema, files_per_batch=1), glyphs,
                            os.path.join(scratch, "out"))

    parsed = PG.parse_with_flags(pages)
    visits = visit_leads(PG.extract_hits(parsed), parsed.where(F.col("kind") == "site")).drop("url")
    assert visits.count() > 0
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, page_leads(parsed, glyphs).unionByName(visits).collect()))


def test_a_newer_visit_replaces_the_contacts_of_the_older(spark, data_dir, scratch):
    """Made-up pages: one search hit, then three visits of its page, the last of which shows no email."""
    base = os.path.join(data_dir, "sf0.01")
    schema = spark.read.parquet(os.path.join(base, "web_pages.parquet")).schema
    url, landing, out = "https://shop.example/contact", os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    hit = f'<div class="hit"><a href="{url}"><h3>Shop</h3></a><div class="snip">Open daily</div></div>'
    site = "<html><body>{}</body></html>"
    steps = [
        (dict(kind="serp", url="https://search.example/?q=shop", html=hit, query="shop", query_family="business"), []),
        (dict(kind="site", url=url, html=site.format("old@shop.example and more@shop.example")), ["old@shop.example", "more@shop.example"]),
        (dict(kind="site", url=url, html=site.format("new@shop.example")), ["new@shop.example"]),
        (dict(kind="site", url=url, html=site.format("closed")), []),
    ]
    for n, (page, emails) in enumerate(steps):
        row = dict.fromkeys(schema.names) | page | {"page_id": n, "captured_at": datetime(2026, 3, 1 + n), "city": "Pune"}
        spark.createDataFrame([tuple(row[c] for c in schema.names)], schema).coalesce(1).write.mode("append").parquet(landing)
        leads = stream_page_leads(file_stream(spark, landing, "*.parquet", schema), glyph_map(spark, base), out)
        assert sorted(r.email for r in leads.collect()) == sorted(emails)
