"""Selectors on made-up markup, and stored listing pages against a matcher written for the stored selectors alone."""

import os
import re
from collections import Counter
from html.parser import HTMLParser

import pytest

from leadlake.functions import selectors
from leadlake.functions.html import find_all, parse_html
from leadlake.functions.selectors import compile_selector
from leadlake.operators.listings import read_layouts, read_listings
from leadlake.plans import listings
from leadlake.sources.tables import table

PAGE = parse_html("""<body id=top><div class="a b"><p id=1>x</p><p id=2 lang=en-GB data-k="One Two">y</p><b id=3></b></div>
<div class=c><span id=4><p id=5>z</p></span><!-- <p id=9> --><script>'<p id=8>'</script></div><p id=6>last</p></body>""")


@pytest.mark.parametrize("selector, ids", [
    ("p", "1256"), ("*[id='3']", "3"), ("div p", "125"), ("div > p", "12"), ("div.a.b > p, [id='6']", "126"), ("p + p", "2"), ("p ~ b", "3"), ("p+b", "3"),
    ("[data-k]", "2"), ("[data-k~=Two]", "2"), ("[data-k='one two' i]", "2"), ("[lang|=en]", "2"), ("[data-k^=One]", "2"), ("[data-k$=Two]", "2"),
    ("[data-k*='e T']", "2"), ("[data-k^='']", ""), ("p:first-child", "15"), ("p:last-child", "56"), ("p:nth-child(2)", "2"), ("p:not(div p)", "6"),
    ("span:has(p)", "4"), ("span:has(> b)", ""), ("p:has(+ b)", "2"), (":is(b, span)", "34"), ("body > div > span p", "5"), ("P , B", "12356"),
])
def test_selectors(selector, ids):
    assert "".join(el.get("id") for el in find_all(PAGE, compile_selector(selector))) == ids


@pytest.mark.parametrize("selector", ["", "p >", "p:hover", "[x", "p:has(b", "a,,b", "p)"])
def test_selectors_that_are_not_understood(selector):
    with pytest.raises(ValueError):
        compile_selector(selector)


class Flat(HTMLParser):
    """All elements of a page in order, each as (path of (tag, attributes, number), text parts by number)."""

    def __init__(self, text):
        super().__init__()
        self.path, self.elements, self.texts = [], [], []
        self.feed(text)
        self.close()

    def handle_starttag(self, tag, attrs):
        here = (*[p for p in self.path], (tag, {k: v or "" for k, v in attrs}, len(self.elements)))
        self.elements.append(here)
        if tag not in ("br", "img", "i-void", "meta", "link", "input"):
            self.path = list(here)

    def handle_endtag(self, tag):
        for i in range(len(self.path) - 1, -1, -1):
            if self.path[i][0] == tag:
                self.path = self.path[:i]
                return

    def handle_data(self, data):
        if not any(p[0] in ("script", "style") for p in self.path):
            self.texts.append(({p[2] for p in self.path}, data))


def simple(part: str, el: tuple) -> bool:
    """One compound of the stored selectors, without ``:has``."""
    tag, attrs, _ = el
    name = re.match(r"[a-z0-9]*", part).group()
    tests = [not name or tag == name]
    tests += [c in attrs.get("class", "").split() for c in re.findall(r"\.([\w-]+)", re.sub(r"\[.*?\]", "", part))]
    tests += [attrs.get("id") == i for i in re.findall(r"#([\w-]+)", part)]
    for attr, op, value in re.findall(r'\[([\w-]+)(?:([*^]?=)"([^"]*)")?\]', part):
        have = attrs.get(attr)
        tests.append(have is not None and {"": True, "=": have == value, "*=": value in have, "^=": have.startswith(value)}[op])
    return all(tests)


def matches(selector: str, path: tuple, page: Flat) -> bool:
    def one(sel: str) -> bool:
        inner = re.search(r":has\((.*?)\)", sel)
        if inner:
            below = [e for e in page.elements if len(e) > len(path) and e[len(path) - 1][2] == path[-1][2]]
            if not any(simple(inner.group(1), e[-1]) for e in below):
                return False
            sel = sel.replace(inner.group(), "")
        parts = sel.replace(" > ", " >").split(" ")
        if not simple(parts[-1].lstrip(">"), path[-1]):
            return False
        if len(parts) == 1:
            return True
        above = path[-2:-1] if parts[-1].startswith(">") else path[:-1]
        return any(simple(parts[0], e) for e in above)

    return any(one(s.strip()) for s in selector.split(","))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_listings_equal_a_plain_matcher(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    tries: dict = {}
    for r in sorted(table(spark, base, "page_selectors").collect(), key=lambda r: (r.position, r.selector)):
        tries.setdefault(r.kind, {}).setdefault(r.field, []).append((r.position, r.selector, r.attribute))
    expected, health = Counter(), Counter()
    for page in table(spark, base, "listing_snapshots").collect():
        if page.kind not in tries:
            continue
        flat, month = Flat(page.html or ""), page.captured_at.strftime("%Y-%m")
        items, position = [()], None
        if "item" in tries[page.kind]:
            for position, selector, _ in tries[page.kind]["item"]:
                items = [e for e in flat.elements if matches(selector, e, flat)]
                if items:
                    break
            position = position if items else None
            health[month, page.kind, "item", position] += 1
        for index, item in enumerate(items):
            values = {}
            for field, options in tries[page.kind].items():
                if field == "item":
                    continue
                won = None
                for at, selector, attribute in options:
                    inside = (e for e in flat.elements if len(e) > len(item) and (not item or e[len(item) - 1][2] == item[-1][2]))
                    first = next((e for e in inside if matches(selector, e, flat)), None)
                    if first:
                        value = first[-1][1].get(attribute) if attribute else "".join(t for above, t in flat.texts if first[-1][2] in above).strip()
                        if value and value.strip():
                            won, values[field] = at, (at, value)
                            break
                health[month, page.kind, field, won] += 1
            if "name" in values:
                for field, (at, value) in values.items():
                    expected[page.page_id, index, field, at, value] += 1
    assert Counter(map(tuple, listings.extract_by_selectors(spark, base).collect())) == expected and expected
    assert {tuple(r)[:4]: r.finds for r in listings.selector_health(spark, base).collect()} == dict(health)


def test_missing_pages_and_unknown_kinds(spark):
    layouts = {"place": {"name": [(1, "h1", None)]}}
    pages = spark.createDataFrame([(1, "place", "<h1>A</h1>"), (2, "place", None), (3, "other", "<h1>B</h1>")], "page_id long, kind string, html string")
    rows = {r.page_id: r for r in read_listings(pages, layouts).collect()}
    assert set(rows) == {1, 2} and rows[1].listings[0][0].value == "A" and rows[2].listings[0][0].value is None
    assert read_layouts(spark.createDataFrame([("k", "f", 2, "b", None), ("k", "f", 1, "a", None)],
                                              "kind string, field string, position long, selector string, attribute string")) == {
        "k": {"f": [(1, "a", None), (2, "b", None)]}}


def test_a_page_that_fails_to_parse_is_set_aside(spark, scratch, monkeypatch):
    def refuse(text):
        if text == "broken":
            raise AssertionError("made up for the test")
        return parse_html(text)

    monkeypatch.setattr(selectors, "parse_html", refuse)
    spark.createDataFrame([(1, "place", "<h1>A</h1>"), (2, "place", "broken")], "page_id long, kind string, html string") \
        .write.parquet(f"{scratch}/listing_snapshots.parquet")
    spark.createDataFrame([("place", "name", 1, "h1", None)], "kind string, field string, position long, selector string, attribute string") \
        .write.parquet(f"{scratch}/page_selectors.parquet")
    assert [r.value for r in listings.extract_by_selectors(spark, scratch, out=f"{scratch}/out").collect()] == ["A"]
    assert [r.page_id for r in spark.read.parquet(f"{scratch}/out/failed").collect()] == [2]
