"""Message repair and response parsing over every stored response, against a
plain-Python version of the same rules."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from leadlake.plans import outreach

SENDER = "Mira"
# Unicode White_Space, plus the byte-order mark that a JavaScript-style trim also removes.
WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
JS_WS = WS + "\ufeff"
LINE_END = "\n\r\x85\u2028\u2029"
EMOJI = re.compile("[\U0001F300-\U0001FAFF\u2600-\u27BF\uFE0F]")


def parse(body):
    """(content, kind) of a stored response body."""
    if body is None:
        return None, "missing"
    try:
        obj = json.loads(body)
        value = obj["choices"][0]["message"]["content"]
    except (ValueError, KeyError, IndexError, TypeError):
        return None, "missing"
    if value is None:
        return None, "null"
    return (value, "text") if isinstance(value, str) else (None, "missing")


def sanitize(text, business, sender=SENDER):
    m = text.strip(JS_WS)
    if m[:1] in ('"', "'") and m.endswith(m[:1]):
        m = m[1:-1].strip(JS_WS)
    m = re.sub(r"(?i)\[your name\]", lambda _: sender, m)
    m = re.sub(r"(?i)\[name\]", lambda _: sender, m)
    m = re.sub(rf"- \[[^{LINE_END}]*?\](?=[{LINE_END}]|\Z)", lambda _: "- " + sender, m)
    greeting = re.compile(rf"(?i)^(?:hi|hello) {re.escape(sender)}[,{re.escape(JS_WS)}-]*")
    if greeting.search(m):
        m = "Hi " + business + " - " + greeting.sub("", m, count=1)
    m = EMOJI.sub("", m).strip(JS_WS)
    m = re.sub(r"\.\.+", ".", re.sub(r"  +", " ", m.replace("!", ".")))
    if ("- " + sender) not in m and ("-" + sender) not in m:
        m = m.rstrip(JS_WS) + " - " + sender
    if not m.lower().startswith("hi "):
        m = "Hi " + business + " - " + m
    return m


def expected_drafts(folder):
    names = dict(zip(*pq.read_table(os.path.join(folder, "master_leads.parquet"),
                                    columns=["master_seq", "business_name"]).to_pydict().values()))
    out = {}
    responses = pq.read_table(os.path.join(folder, "model_responses.parquet")).to_pylist()
    for r in responses:
        content, kind = parse(r["body"])
        if kind != "text":
            continue
        tail = r["request_id"].split(":", 1)[1] if ":" in r["request_id"] else None
        name = names.get(int(tail)) if tail and tail.isdigit() else None
        business = "Business" if name is None or name.strip(WS) == "" else name
        out[r["request_id"]] = sanitize(content, business)
    return out, responses


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_sanitize_matches_plain_python(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    expected, responses = expected_drafts(folder)
    got = {r["request_id"]: r["message"] for r in outreach.sanitize_drafts(spark, folder).collect()}
    assert len(expected) > 0
    assert got == expected


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_response_kinds_match_plain_python(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    responses = pq.read_table(os.path.join(folder, "model_responses.parquet")).to_pylist()
    expected = {r["request_id"]: parse(r["body"]) for r in responses}
    got = {r["request_id"]: (r["content"], r["content_kind"])
           for r in outreach.attach_responses(spark, folder).collect()}
    assert got == expected
    assert {k for _, k in expected.values()} == {"text", "null", "missing"}


# Social, chat, short-link, map, aggregator and app-store hosts that are not a business's own website.
NOT_A_WEBSITE = ("instagram.com", "facebook.com", "fb.com", "wa.me", "api.whatsapp.com", "whatsapp.com", "youtube.com",
                 "youtu.be", "twitter.com", "x.com", "linkedin.com", "tiktok.com", "linktr.ee", "linktree.com", "bit.ly",
                 "g.page", "maps.google.com", "goo.gl", "maps.app.goo.gl", "zomato.com", "swiggy.com", "justdial.com",
                 "play.google.com", "apps.apple.com")


def has_website(site):
    t = None if site is None else site.strip(WS)
    return (t is not None and t not in ("", "None", "none", "N/A") and len(t) >= 5
            and not any(d in t.lower() for d in NOT_A_WEBSITE))


def template(lead):
    if lead is None or not has_website(lead["website"]):
        return "website"
    cat = (lead["category"] or "").lower()
    for name, words in (("food", ("restaurant", "cafe", "bakery", "food", "kitchen")),
                        ("beauty", ("salon", "spa", "beauty", "parlour"))):
        if any(w in cat for w in words):
            return name
    return "generic"


def dial_key(phone):
    if phone is None:
        return None
    p = "".join(ch for ch in phone if ch.isdigit() and ch.isascii() or ch == "+")
    if p.startswith("+91"):
        p = p[1:]
    elif p.startswith("0"):
        p = "91" + p[1:]
    elif not p.startswith("91") and len(p) == 10:
        p = "91" + p
    return p if len(p) >= 12 else None


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_draft_kinds_templates_and_keys(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    leads = {r["master_seq"]: r for r in pq.read_table(os.path.join(folder, "master_leads.parquet")).to_pylist()}
    responses = pq.read_table(os.path.join(folder, "model_responses.parquet")).to_pylist()
    expected = {}
    for r in responses:
        tail = r["request_id"].split(":", 1)[1] if ":" in r["request_id"] else ""
        lead = leads.get(int(tail)) if tail.isdigit() else None
        kind = "generated" if parse(r["body"])[1] == "text" else "fallback"
        expected[r["request_id"]] = (kind, None if lead is None else dial_key(lead["phone"]),
                                     template(lead) if kind == "fallback" else None)
    drafts = {r["request_id"]: r for r in outreach.draft_messages(spark, folder).collect()}
    templates = {r["request_id"]: r["template"] for r in outreach.fallback_drafts(spark, folder).collect()}
    got = {rid: (d["kind"], d["clean_phone"], templates.get(rid)) for rid, d in drafts.items()}
    assert got == expected
    assert all(d["message"] for d in drafts.values())
    assert {t for _, _, t in expected.values()} >= {"website", "generic"}


def escape(text):
    return (text or "").replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_review_cards(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    leads = {r["master_seq"]: r for r in pq.read_table(os.path.join(folder, "master_leads.parquet")).to_pylist()}
    drafts = {r["request_id"]: r for r in outreach.draft_messages(spark, folder).collect()}
    links = {r["request_id"]: r["wa_link"] for r in outreach.chat_links(spark, folder).collect()}
    expected = {}
    for rid, link in links.items():
        lead = leads[drafts[rid]["master_seq"]]
        name = lead["business_name"]
        name = "Business" if name is None or name.strip(WS) == "" else name
        site = lead["website"] if has_website(lead["website"]) else ""
        head = (escape(lead["category"]) or "Business") + " | " + escape(lead["city"])
        if lead["rating"]:
            head += " | " + escape(lead["rating"])
        lines = [f"<b>{escape(name)}</b>", head, escape(lead["phone"]), escape(site) or "None", "",
                 f"<i>{escape(drafts[rid]['message'])}</i>", "", escape(link)]
        if lead["google_maps_url"]:
            lines.append(escape(lead["google_maps_url"]))
        expected[rid] = "\n".join(lines)
    got = {r["request_id"]: r["card"] for r in outreach.review_cards(spark, folder).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_draft_requests(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    queue = {r["master_seq"]: r for r in outreach.queue_items(spark, folder).collect()}
    offers = {r["master_seq"]: r["offer"] for r in outreach.assign_offers(spark, folder).collect()}
    rows = outreach.draft_requests(spark, folder).collect()
    assert len(rows) == len(queue)
    for r in rows:
        q = queue[r["master_seq"]]
        assert r["request_id"] == f"cyc0001:{r['master_seq']}"
        assert r["user_content"] == (f"Business: {q['business_name']}\nCategory: {q['category']}\nCity: {q['city']}\n"
                                     f"Rating: {q['rating']}\nHas website: {q['has_website']}\n"
                                     f"Offer: {offers[r['master_seq']]}")
        body = json.loads(r["body"])
        assert body["stream"] is False
        assert body["messages"][-1] == {"role": "user", "content": r["user_content"]}
        assert body["messages"][0]["role"] == "system"
