"""Spark jobs against plain-Python readings of the same rules, row by row, on the stored tables."""

import os
import re

import pyarrow.parquet as pq
import pytest

from leadlake.plans import cleaning, outreach, pages

WS = r"[\s\-().]"


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def py_normalize(raw, plan, region="IN"):
    if raw is None:
        return None
    s = re.sub(WS, "", raw)
    if not s:
        return None
    if s.startswith("+") or s.startswith("00"):
        rest = s[1:] if s.startswith("+") else s[2:]
        if not re.fullmatch(r"[0-9]+", rest):
            return None
        for r in plan:
            if rest.startswith(r["country_code"]):
                rem = rest[len(r["country_code"]):]
                if r["trunk_prefix"] and rem.startswith(r["trunk_prefix"]):
                    rem = rem[len(r["trunk_prefix"]):]
                if re.fullmatch(r["national_pattern"], rem, re.ASCII):
                    return "+" + r["country_code"] + rem
        return None
    if not re.fullmatch(r"[0-9]+", s):
        return None
    home = [r for r in plan if r["region"] == region]
    code, trunk = home[0]["country_code"], home[0]["trunk_prefix"]
    cands = [s] + ([s[len(trunk):]] if s.startswith(trunk) else []) + ([s[len(code):]] if s.startswith(code) else [])
    for c in cands:
        if any(re.fullmatch(r["national_pattern"], c, re.ASCII) for r in home):
            return "+" + code + c
    return None


DENY = ("example.com", "test.com", "domain.com", "yourname@", "email@email", "noreply", "no-reply", "donotreply",
        "sentry.io", "wixpress.com", "w3.org", "schema.org", "googleapis.com", "gstatic.com")


def py_email(raw):
    if raw is None:
        return None
    e = raw.strip().lower().rstrip(".")
    if not re.fullmatch(r"[a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9-.]+", e) or any(d in e for d in DENY):
        return None
    return e


FOUND_DOMAINS = {"example.com", "test.com", "domain.com", "email.com", "sentry.io", "wixpress.com", "w3.org",
                 "schema.org", "googleapis.com", "gstatic.com", "facebook.com", "twitter.com", "instagram.com",
                 "google.com"}


def py_find_emails(text):
    out = []
    for m in re.findall(r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+", text or ""):
        e = m.lower().rstrip(".")
        if e.split("@")[-1] in FOUND_DOMAINS or any(f in e for f in ("noreply", "no-reply", "donotreply",
                                                                      "yourname", "user@")):
            continue
        if 6 <= len(e) <= 100 and e not in out:
            out.append(e)
    return out


def py_find_phones(text):
    out = []
    for m in re.findall(r"(?:\+91[\-\s]?)?(?:0)?[6-9][0-9]{4}[\-\s]?[0-9]{5}", text or ""):
        p = re.sub(r"[\s\-()]", "", m)
        if len(p) >= 10 and p not in out:
            out.append(p)
    return out


def py_dial_key(phone):
    p = re.sub(r"[^0-9+]", "", phone)
    if p.startswith("+91"):
        return p[1:]
    if p.startswith("0"):
        return "91" + p[1:]
    if not p.startswith("91") and len(p) == 10:
        return "91" + p
    return p


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_normalize_phones(spark, base):
    plan = table(base, "dial_plan")
    got = {(r["feed"], r["row_id"]): r["phone"] for r in cleaning.normalize_phones(spark, base).collect()}
    for feed, name in (("map", "map_listings"), ("search", "search_leads"), ("directory", "directory_leads")):
        for row in table(base, name):
            assert got[(feed, row["row_id"])] == py_normalize(row["phone"], plan), (feed, row["phone"])


def test_validate_emails(spark, base):
    got = {r["row_id"]: r["email"] for r in cleaning.validate_emails(spark, base).collect()}
    for row in table(base, "search_leads"):
        assert got[row["row_id"]] == py_email(row["email"]), row["email"]


def test_page_text_patterns(spark, base):
    emails = {r["page_id"]: r["emails"] for r in pages.extract_emails(spark, base).collect()}
    phones = {r["page_id"]: r["phones"] for r in pages.extract_phones(spark, base).collect()}
    for row in table(base, "web_pages"):
        assert emails[row["page_id"]] == py_find_emails(row["html"])
        assert phones[row["page_id"]] == py_find_phones(row["html"])


def test_dial_keys(spark, base):
    got = {r["master_seq"]: r["clean_phone"] for r in outreach.dial_keys(spark, base).collect()}
    expected = {}
    for row in table(base, "master_leads"):
        phone = row["phone"]
        if row["status"] == "New" and phone is not None and len(phone.strip()) >= 8:
            key = py_dial_key(phone)
            if len(key) >= 12:
                expected[row["master_seq"]] = key
    assert got == expected


def blank(v):
    return v is None or v.strip() == ""


def test_clean_leads_cascade(spark, base):
    plan = table(base, "dial_plan")
    rows = []
    for rank, (feed, name) in enumerate((("map", "map_listings"), ("search", "search_leads"),
                                         ("directory", "directory_leads"))):
        for r in table(base, name):
            rows.append({
                "feed": feed, "order": (rank, r["row_id"]), "phone": py_normalize(r.get("phone"), plan),
                "email": py_email(r.get("email")),
                "name": None if blank(r.get("business_name")) else r["business_name"],
                "city": None if blank(r.get("city")) else r["city"],
                "reach": not blank(r.get("website")) or not blank(r.get("google_maps_url")),
            })
    rows = [r for r in rows if r["phone"] or r["email"] or r["reach"]]

    def keep_first(items, key, order):
        seen, kept, keyless = set(), [], []
        for r in sorted(items, key=order):
            k = key(r)
            if k is None:
                keyless.append(r)
            elif k not in seen:
                seen.add(k)
                kept.append(r)
        return kept + keyless

    a = keep_first(rows, lambda r: r["phone"], lambda r: r["order"])
    b = keep_first(a, lambda r: r["email"], lambda r: (r["phone"] is None, r["order"]))
    c = keep_first(b, lambda r: (r["name"], r["city"]) if r["name"] is not None and r["city"] is not None else None,
                   lambda r: (r["email"] is None, r["phone"] is None, r["order"]))
    final = sorted(c, key=lambda r: (r["name"] is None or r["city"] is None, r["email"] is None,
                                     r["phone"] is None, r["order"]))
    expected = {(r["feed"], r["order"][1]): i + 1 for i, r in enumerate(final)}
    got = {(r["feed"], r["row_id"]): r["lead_rank"] for r in cleaning.clean_lead_table(spark, base).collect()}
    assert got == expected
