"""Chat links, platform-host filtering and profile names over the stored pages
and responses, against plain-Python versions of the same rules."""

import os
from urllib.parse import quote

import pytest

from leadlake.plans import outreach, pages

# Large platforms whose pages are not worth visiting for contacts.
PLATFORMS = ("google.com", "facebook.com", "twitter.com", "youtube.com", "wikipedia.org", "instagram.com",
             "linkedin.com", "amazon.com", "flipkart.com", "quora.com", "reddit.com", "pinterest.com")


def host(url):
    rest = url.split("://", 1)[1] if "://" in url else url
    for i, ch in enumerate(rest):
        if ch in "/?#":
            rest = rest[:i]
            break
    return rest.lower()


def person_name(title, url):
    if url is None or "linkedin.com.example/in/" not in url.lower():
        return None
    cut = (title or "").split(" - ", 1)[0].split(" | ", 1)[0]
    return cut.replace(" LinkedIn", "").strip(" ")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_chat_links_encode_like_uri_components(spark, folder):
    drafts = {r["request_id"]: r for r in outreach.draft_messages(spark, folder).collect()}
    got = {r["request_id"]: r["wa_link"] for r in outreach.chat_links(spark, folder).collect()}
    expected = {rid: "https://wa.me/" + d["clean_phone"] + "?text=" + quote(d["message"], safe="-_.!~*'()")
                for rid, d in drafts.items() if d["clean_phone"] is not None}
    assert expected and got == expected


def test_filter_hosts(spark, folder):
    hits = {(r["page_id"], r["hit_index"]): r["url"] for r in pages.extract_hits(spark, folder).collect()}
    got = {(r["page_id"], r["hit_index"]): (r["url"], r["host"]) for r in pages.filter_hosts(spark, folder).collect()}
    expected = {k: (u, host(u)) for k, u in hits.items()
                if u is not None and not any(p in host(u) for p in PLATFORMS)}
    assert expected and got == expected
    assert len(got) < len(hits)


def test_profile_names(spark, folder):
    hits = {(r["page_id"], r["hit_index"]): (r["title"], r["url"]) for r in pages.extract_hits(spark, folder).collect()}
    got = {(r["page_id"], r["hit_index"]): (r["is_linkedin"], r["person_name"])
           for r in pages.profile_names(spark, folder).collect()}
    expected = {k: (person_name(t, u) is not None, person_name(t, u)) for k, (t, u) in hits.items()}
    assert any(flag for flag, _ in expected.values())
    assert got == expected
