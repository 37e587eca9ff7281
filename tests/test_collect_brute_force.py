"""The collection jobs against plain-Python compositions of their steps:
listings, named cards or search leads, provenance from the stored page, and for
maps the first listing per trimmed, lowercased name within a task in capture
order."""

import os

import pyarrow.parquet as pq
import pytest

from leadlake.plans import pages

# Unicode White_Space.
WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def iso(ts):
    text = f"{ts:%Y-%m-%dT%H:%M:%S}"
    return text + f".{ts.microsecond:06d}" if ts.microsecond else text


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_collect_map_leads(spark, data_dir, scratch, size):
    folder = os.path.join(data_dir, size)
    stored = {p["page_id"]: p for p in pq.read_table(
        os.path.join(folder, "web_pages.parquet"),
        columns=["page_id", "task_key", "city", "keyword", "captured_at"]).to_pylist()}
    listings = sorted(pages.extract_places(spark, folder).collect(),
                      key=lambda r: (stored[r["page_id"]]["captured_at"], r["page_id"]))
    seen, expected = set(), {}
    for r in listings:
        page = stored[r["page_id"]]
        key = (page["task_key"], r["business_name"].strip(WS).lower())
        if page["task_key"] is not None and key in seen:
            continue
        seen.add(key)
        expected[r["page_id"]] = (r["business_name"], r["category"], r["phone"], r["website"], r["google_maps_url"],
                                  r["address"], r["rating"], page["city"], "google_maps", page["keyword"],
                                  iso(page["captured_at"]))
    rows = pages.collect_map_leads(spark, folder, out=scratch).collect()
    got = {r["page_id"]: tuple(r[c] for c in ("business_name", "category", "phone", "website", "google_maps_url",
                                                "address", "rating", "city", "source", "search_keyword", "scraped_at"))
           for r in rows}
    assert len(got) == len(rows)
    assert len(expected) < len(listings)
    assert got == expected


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_collect_directory_leads(spark, data_dir, scratch, size):
    folder = os.path.join(data_dir, size)
    stored = {p["page_id"]: p for p in pq.read_table(
        os.path.join(folder, "web_pages.parquet"), columns=["page_id", "city", "keyword", "captured_at"]).to_pylist()}
    phones = {(r["page_id"], r["card_index"]): r["phone"] for r in pages.resolve_card_phone(spark, folder).collect()}
    expected = {}
    for c in pages.extract_cards(spark, folder).collect():
        page = stored[c["page_id"]]
        expected[(c["page_id"], c["card_index"])] = (
            c["business_name"], page["keyword"] or "", page["city"] or "", phones[(c["page_id"], c["card_index"])], "",
            c["address"] or "", c["rating"] or "", "justdial", page["keyword"] or "", iso(page["captured_at"]))
    rows = pages.collect_directory_leads(spark, folder, out=scratch).collect()
    got = {(r["page_id"], r["card_index"]): tuple(r[c] for c in (
        "business_name", "category", "city", "phone", "website", "address", "rating", "source", "search_keyword",
        "scraped_at")) for r in rows}
    assert len(got) == len(rows)
    assert expected and got == expected


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_collect_search_leads(spark, data_dir, scratch, size):
    folder = os.path.join(data_dir, size)
    stored = {p["page_id"]: p for p in pq.read_table(
        os.path.join(folder, "web_pages.parquet"), columns=["page_id", "city", "query", "captured_at"]).to_pylist()}
    expected = {}
    for job in (pages.snippet_leads, pages.profile_leads, pages.deep_leads):
        for r in job(spark, folder).collect():
            lead, page = r.asDict(), stored[r["page_id"]]
            key = (lead["page_id"], lead["hit_index"], lead["lead_index"])
            assert key not in expected
            # Page-visit leads carry the search page's city and are never profiles.
            expected[key] = (lead["business_name"], lead.get("city", page["city"]), lead["email"], lead["phone"],
                             lead["website"], lead["source"], None if page["query"] is None else page["query"][:100],
                             lead.get("is_linkedin", "False"), iso(page["captured_at"]))
    rows = pages.collect_search_leads(spark, folder, out=scratch).collect()
    got = {(r["page_id"], r["hit_index"], r["lead_index"]): tuple(r[c] for c in (
        "business_name", "city", "email", "phone", "website", "source", "search_query", "is_linkedin", "scraped_at"))
        for r in rows}
    assert len(got) == len(rows)
    assert {v[5] for v in expected.values()} == {"google_search", "google_search_smm", "google_search_linkedin",
                                                 "google_search_deep"}
    assert got == expected
