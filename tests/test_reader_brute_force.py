"""The page reader's place, card and search-hit fields over every stored page,
against a flat scan of the standard library's tokenizer events.

The scan builds no tree: each wanted element is a capture that opens on its
start tag and closes when the end tags of that name balance again; text is
collected by every open capture, except inside script, style, template and
noscript bodies.
"""

import os
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from leadlake.operators import pages as page_ops

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SKIP = {"script", "style", "template", "noscript"}


class Capture:
    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.depth = 1
        self.parts = []
        self.inner = []

    def text(self):
        return "".join(self.parts)

    def clean(self):
        return self.text().strip() or None


def has_class(attrs, cls):
    return cls in (attrs.get("class") or "").split()


class Scan(HTMLParser):
    """Calls ``want(tag, attrs, open_captures)`` on each start tag; a truthy
    result opens a capture, which is recorded under that key."""

    def __init__(self, want):
        super().__init__(convert_charrefs=True)
        self.want = want
        self.open = []
        self.done = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        if tag in SKIP:
            self.skip += 1
        for c in self.open:
            if c.tag == tag and tag not in VOID:
                c.depth += 1
        key = self.want(tag, attrs, self.open)
        if key:
            c = Capture(tag, attrs)
            c.key = key
            parent = next((o for o in reversed(self.open) if o.key in ("hit", "card")), None)
            (parent.inner if parent is not None else self.done).append(c)
            if tag not in VOID:
                self.open.append(c)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in SKIP and self.skip:
            self.skip -= 1
        for c in list(self.open):
            if c.tag == tag:
                c.depth -= 1
                if c.depth == 0:
                    self.open.remove(c)

    def handle_data(self, data):
        if not self.skip:
            for c in self.open:
                c.parts.append(data)


def scan(html, want):
    s = Scan(want)
    s.feed(html or "")
    s.close()
    return s.done


def first(caps, key):
    return next((c for c in caps if c.key == key), None)


def place_fields(html):
    def want(tag, a, _):
        if tag == "h1":
            return "pname" if has_class(a, "pname") else "h1"
        if tag == "button" and has_class(a, "pcat"):
            return "pcat"
        if has_class(a, "pphone"):
            return "pphone_a" if tag == "a" else "pphone"
        if tag == "a" and has_class(a, "psite"):
            return "psite"
        if tag == "div" and has_class(a, "paddr"):
            return "paddr"
        if tag == "span" and has_class(a, "pstars"):
            return "pstars"
        return None

    caps = scan(html, want)
    name = first(caps, "pname") or first(caps, "h1")
    phone_a = first(caps, "pphone_a")
    phone_any = next((c for c in caps if c.key in ("pphone", "pphone_a")), None)
    href = phone_a.attrs.get("href") if phone_a else None
    if href is not None:
        href = href.removeprefix("tel:").strip() or None
    site = first(caps, "psite")

    def clean(c):
        return c.clean() if c else None

    return {
        "name": clean(name), "category": clean(first(caps, "pcat")),
        "phone_href": href, "phone_text": clean(phone_any),
        "site_found": site is not None, "site_href": site.attrs.get("href") if site else None,
        "site_text": site.text() if site else None,
        "address": clean(first(caps, "paddr")), "rating": clean(first(caps, "pstars")),
    }


def hit_fields(html):
    def want(tag, a, open_caps):
        hit = next((o for o in reversed(open_caps) if o.key == "hit"), None)
        if tag == "div" and has_class(a, "hit"):
            return "hit"
        if hit is None:
            return None
        if tag == "h3":
            return "h3"
        if tag == "a" and "href" in a:
            return "a"
        if tag == "div" and has_class(a, "snip"):
            return "snip"
        return None

    hits = [c for c in scan(html, want) if c.key == "hit"][:page_ops.page_fields.MAX_HITS]
    out = []
    for i, h in enumerate(hits):
        title, link, snip = first(h.inner, "h3"), first(h.inner, "a"), first(h.inner, "snip")
        out.append({"hit_index": i, "title": title.clean() if title else None,
                    "url": link.attrs["href"] if link else None, "snippet": snip.clean() if snip else None})
    return out


def card_fields(html):
    def want(tag, a, open_caps):
        card = next((o for o in reversed(open_caps) if o.key == "card"), None)
        if tag == "div" and has_class(a, "card"):
            return "card"
        if card is None:
            return None
        in_box = any(o.key == "cphone" for o in open_caps)
        if tag == "h2" and has_class(a, "cname"):
            return "cname"
        if tag == "div" and has_class(a, "caddr"):
            return "caddr"
        if tag == "span" and has_class(a, "crate"):
            return "crate"
        if tag == "div" and has_class(a, "cphone"):
            return "cphone"
        if tag == "span" and has_class(a, "mob") and in_box:
            return "mob"
        if tag == "a" and (a.get("href") or "").startswith("tel:"):
            return "tel"
        return None

    cards = [c for c in scan(html, want) if c.key == "card"]
    out = []
    for i, c in enumerate(cards):
        def get(key, card=c):
            return first(card.inner, key)

        tel = get("tel")
        boxes = [x for x in c.inner if x.key == "cphone"]
        out.append({
            "card_index": i,
            "name": get("cname").clean() if get("cname") else None,
            "address": get("caddr").clean() if get("caddr") else None,
            "rating": get("crate").clean() if get("crate") else None,
            "glyphs": [(x.attrs.get("class") or "").split() for x in c.inner if x.key == "mob"] if boxes else [],
            "tel": tel.attrs["href"][4:] if tel else None,
            "text": c.text(),
        })
    return out


def as_dict(value):
    if value is None:
        return None
    if isinstance(value, list):
        return [as_dict(v) for v in value]
    if hasattr(value, "asDict"):
        return {k: as_dict(v) for k, v in value.asDict().items()}
    return value


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_reader_fields(spark, data_dir, size):
    path = os.path.join(data_dir, size, "web_pages.parquet")
    stored = pq.read_table(path, columns=["page_id", "kind", "html"]).to_pylist()
    expected = {}
    for p in stored:
        if p["kind"] == "place":
            expected[p["page_id"]] = ("place", place_fields(p["html"]))
        elif p["kind"] == "serp":
            expected[p["page_id"]] = ("serp", hit_fields(p["html"]))
        elif p["kind"] == "cards":
            expected[p["page_id"]] = ("cards", card_fields(p["html"]))
    parsed = page_ops.parse_pages(
        spark.read.parquet(path).select("page_id", "kind", "html").where("kind in ('place', 'serp', 'cards')"))
    got = {}
    for r in parsed.collect():
        assert r["parse_error"] is None
        field = {"place": "place", "serp": "hits", "cards": "cards"}[r["kind"]]
        got[r["page_id"]] = (r["kind"], as_dict(r[field]))
    assert any(v for k, v in expected.values() if k == "serp")
    assert any(v for k, v in expected.values() if k == "cards")
    assert got == expected
