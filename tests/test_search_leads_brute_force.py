"""Snippet, profile and page-visit leads over the stored pages, against plain-Python
versions of the fan-out rules applied to the extracted hits and page contacts."""

import os

import pyarrow.parquet as pq
import pytest

from leadlake.operators import pages as PG
from leadlake.plans import pages
from leadlake.plans.pages import flagged

PLATFORMS = ("google.com", "facebook.com", "twitter.com", "youtube.com", "wikipedia.org", "instagram.com",
             "linkedin.com", "amazon.com", "flipkart.com", "quora.com", "reddit.com", "pinterest.com")


def host(url):
    rest = url.split("://", 1)[1] if "://" in url else url
    for i, ch in enumerate(rest):
        if ch in "/?#":
            return rest[:i].lower()
    return rest.lower()


def person_name(title):
    return (title or "").split(" - ", 1)[0].split(" | ", 1)[0].replace(" LinkedIn", "").strip(" ")


def fan_out(h, source, linkedin_text):
    first_phone = h["phones"][0] if h["phones"] else ""
    emails = h["emails"] or [""]
    return {(h["page_id"], h["hit_index"], i): (h["title"], h["city"], e, first_phone, h["url"], source, linkedin_text)
            for i, e in enumerate(emails)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def hits_and_folder(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    hits = [r.asDict() for r in PG.extract_hits(flagged(spark, folder, "serp")).collect()]
    return hits, folder


def lead_rows(df):
    return {(r["page_id"], r["hit_index"], r["lead_index"]):
            (r["business_name"], r["city"], r["email"], r["phone"], r["website"], r["source"], r["is_linkedin"])
            for r in df.collect()}


def test_snippet_leads(spark, hits_and_folder):
    hits, folder = hits_and_folder
    expected = {}
    for h in hits:
        if h["query_family"] == "business" and (h["emails"] or h["phones"]):
            expected.update(fan_out(h, "google_search", "True" if h["is_linkedin"] else "False"))
    assert expected
    assert lead_rows(pages.snippet_leads(spark, folder)) == expected


def test_profile_leads(spark, hits_and_folder):
    hits, folder = hits_and_folder
    expected = {}
    for h in hits:
        if h["query_family"] != "smm":
            continue
        if h["is_linkedin"]:
            expected[(h["page_id"], h["hit_index"], 0)] = (
                person_name(h["title"]), h["city"], h["emails"][0] if h["emails"] else "",
                h["phones"][0] if h["phones"] else "", h["url"], "google_search_linkedin", "True")
        elif h["emails"] or h["phones"]:
            expected.update(fan_out(h, "google_search_smm", "False"))
    assert any(v[5] == "google_search_linkedin" for v in expected.values())
    assert lead_rows(pages.profile_leads(spark, folder)) == expected


def test_deep_leads(spark, hits_and_folder):
    hits, folder = hits_and_folder
    captured = dict(zip(*pq.read_table(os.path.join(folder, "web_pages.parquet"),
                                       columns=["page_id", "captured_at"]).to_pydict().values()))
    latest = {}
    for c in pages.page_contacts(spark, folder).collect():
        key = (captured[c["page_id"]], c["page_id"])
        if c["url"] not in latest or key > latest[c["url"]][0]:
            latest[c["url"]] = (key, c)
    expected = {}
    for h in hits:
        if (h["query_family"] != "business" or h["emails"] or h["phones"] or h["is_linkedin"] or h["url"] is None
                or any(p in host(h["url"]) for p in PLATFORMS) or h["url"] not in latest):
            continue
        site = latest[h["url"]][1]
        for i, e in enumerate(site["emails"][:3]):
            expected[(h["page_id"], h["hit_index"], i)] = (
                site["page_id"], h["title"], e, site["phones"][0] if site["phones"] else "", h["url"],
                "google_search_deep")
    got = {(r["page_id"], r["hit_index"], r["lead_index"]):
           (r["site_page_id"], r["business_name"], r["email"], r["phone"], r["website"], r["source"])
           for r in pages.deep_leads(spark, folder).collect()}
    assert expected
    assert got == expected
