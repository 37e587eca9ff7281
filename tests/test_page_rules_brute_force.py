"""Directory-card phones and place-page websites over the stored pages, against
plain-Python versions of the decision rules applied to the parsed page fields."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlake.operators import pages as PG
from leadlake.plans import pages
from leadlake.plans.pages import flagged

# Unicode White_Space.
WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
WS_CLASS = re.escape(WS)
MOBILE = re.compile(rf"(?:\+91[-{WS_CLASS}]?)?(?:0)?[6-9][0-9]{{4}}[-{WS_CLASS}]?[0-9]{{5}}")
SEPARATORS = set(WS) | set("-()")
BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


def card_phone(card, glyphs):
    digits = ""
    for tokens in card["glyphs"] or []:
        known = [t for t in tokens if t in glyphs]
        if known and glyphs[known[0]] is not None:
            digits += glyphs[known[0]]
    if digits:
        return digits, "glyphs"
    if card["tel"] is not None:
        return card["tel"], "tel"
    m = MOBILE.search(card["text"] or "")
    if m:
        return "".join(ch for ch in m.group(0) if ch not in SEPARATORS), "text"
    return "", "none"


def percent_decode(value):
    if BAD_ESCAPE.search(value):
        return value
    raw = bytearray()
    i = 0
    while i < len(value):
        if value[i] == "%":
            raw.append(int(value[i + 1:i + 3], 16))
            i += 3
        else:
            raw.extend(value[i].encode("utf-8"))
            i += 1
    return raw.decode("utf-8", errors="replace")


def website(place):
    if not place["site_found"]:
        return None
    href, text = place["site_href"], (place["site_text"] or "").strip(WS)
    if href is not None and "go.example/url?" in href:
        m = re.search(r"[?&]q=([^&#]*)", href)
        if m:
            href = percent_decode(m.group(1))
    if href and "go.example" not in href:
        chosen = href
    elif text and "go.example" not in text.lower():
        chosen = text
    else:
        return None
    return chosen if chosen.startswith("http") else "https://" + chosen


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_card_phones(spark, folder):
    table = pq.read_table(os.path.join(folder, "phone_glyphs.parquet")).to_pydict()
    glyphs = dict(zip(table["glyph"], table["digit"]))
    cards = PG.all_cards(flagged(spark, folder, "cards")).select("page_id", "card_index", "glyphs", "tel", "text")
    expected = {(r["page_id"], r["card_index"]): card_phone(r, glyphs) for r in cards.collect()}
    got = {(r["page_id"], r["card_index"]): (r["phone"], r["method"])
           for r in pages.resolve_card_phone(spark, folder).collect()}
    assert {m for _, m in expected.values()} >= {"glyphs", "tel", "text"}
    assert got == expected


def test_place_websites(spark, folder):
    places = flagged(spark, folder, "place").select("page_id", F.col("place.*"))
    expected = {r["page_id"]: website(r) for r in places.collect()}
    got = {r["page_id"]: r["website"] for r in pages.resolve_website(spark, folder).collect()}
    assert any(v is not None for v in expected.values())
    assert got == expected
