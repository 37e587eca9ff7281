"""Unusable-page flags over the stored pages, against a small independent scan
with the standard library's HTML tokenizer (script and style bodies are not
markup, comments are skipped)."""

import os
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from leadlake.plans import pages


class Markers(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.has_card = False
        self.has_feed = False

    def handle_starttag(self, tag, attrs):
        values = dict((k.lower(), v or "") for k, v in attrs)
        if tag == "div" and "card" in values.get("class", "").split():
            self.has_card = True
        if values.get("role") == "feed":
            self.has_feed = True

    handle_startendtag = handle_starttag


def reason(kind, html):
    if kind == "serp":
        low = (html or "").lower()
        return "blocked" if "unusual traffic" in low or "captcha" in low else None
    if kind not in ("cards", "feed"):
        return None
    m = Markers()
    m.feed(html or "")
    m.close()
    if kind == "cards":
        return None if m.has_card else "no_cards"
    return None if m.has_feed else "no_feed"


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_flags(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    stored = pq.read_table(os.path.join(folder, "web_pages.parquet"),
                           columns=["page_id", "kind", "task_key", "html"]).to_pylist()
    expected = {}
    for p in stored:
        why = reason(p["kind"], p["html"])
        if why:
            expected[p["page_id"]] = (p["kind"], p["task_key"], why)
    got = {r["page_id"]: (r["kind"], r["task_key"], r["reason"])
           for r in pages.flag_unusable_pages(spark, folder).collect()}
    assert {w for _, _, w in expected.values()} >= {"blocked", "no_cards"}
    assert got == expected
