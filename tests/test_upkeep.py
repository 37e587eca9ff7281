"""Master upkeep jobs against plain-Python versions of their rules, over stored tables and made-up rows."""

import os
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadlake.functions.emails import validate_email
from leadlake.functions.phones import normalize_phone
from leadlake.functions.web import is_real_website, resolve_website
from leadlake.operators.businesses import FIRST_VALUES
from leadlake.operators.businesses import merge_businesses as merge
from leadlake.operators.components import HUB_ROWS, with_lowest
from leadlake.operators.ordering import value_before
from leadlake.plans import cleaning, outreach, pages, upkeep
from leadlake.plans.inputs import plan_rules, raw_leads
from leadlake.sources import master_log
from leadlake.sources.tables import table

OUTCOMES = ("converted", "not_interested", "replied", "contacted")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def blank(value) -> bool:
    return value is None or not value.strip()


def numbers(spark, base, df, key) -> dict:
    """The normalized phone of every row, by its key."""
    return {r[0]: r[1] for r in df.select(key, normalize_phone("phone", plan_rules(spark, base))).collect()}


def time_of(text):
    try:
        return datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return datetime.min


def linked(rows: list) -> dict:
    """Rows by business: each row is joined to those met before that share a contact."""
    root = {}

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, r in enumerate(rows):
        names = [("row", i), *[(c, r[c]) for c in ("phone", "email") if r[c] is not None]]
        for name in names:
            root.setdefault(name, name)
            root[find(name)] = find(names[0])
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[find(("row", i))].append(r)
    return groups


def expected_businesses(rows: list) -> set:
    out = set()
    for group in linked(sorted(rows, key=lambda r: (r["feed_rank"], r["row_id"]))).values():
        firsts = [next((r[c] for r in group if not blank(r[c])), None) for c in FIRST_VALUES]
        contacts = [tuple(sorted({r[c] for r in group if r[c] is not None})) for c in ("phone", "email")]
        out.add((group[0]["feed"], group[0]["row_id"], len(group), *contacts, *firsts))
    return out


def as_set(df) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_businesses(spark, base):
    rows = [r.asDict() for r in cleaning.normalized(spark, base).collect()]
    past = table(spark, base, "past_leads")
    contacts = past.select("lead_id", normalize_phone("phone", plan_rules(spark, base)).alias("phone"), validate_email("email").alias("email"))
    clean = {r.lead_id: r for r in contacts.collect()}
    for r in past.collect():
        rows.append({**r.asDict(), "feed": "past", "feed_rank": 3, "row_id": r.lead_id, "phone": clean[r.lead_id].phone,
                     "email": clean[r.lead_id].email, "category": None, "address": None, "google_maps_url": None})
    reachable = [r for r in rows if r["phone"] or r["email"] or not blank(r["website"]) or not blank(r["google_maps_url"])]
    assert as_set(upkeep.merge_businesses(spark, base)) == expected_businesses(reachable)


def test_businesses_behind_one_call_centre_and_along_a_chain(spark):
    # Made-up rows: a tenth share one phone, some of them with emails; fifty others hang together link by link.
    rows = [("map", 0, i, "+91100" if i % 10 == 0 else f"+912{i}", f"e{i}@x.example" if i % 20 == 0 else None) for i in range(2000)]
    rows += [("past", 3, i, f"+913{i // 2}", f"c{(i + 1) // 2}@x.example") for i in range(50)] + [("past", 3, 99, None, None), ("past", 3, 98, None, None)]
    schema = "feed string, feed_rank int, row_id long, phone string, email string, business_name string, city string, category string, website string, address string"
    df = spark.createDataFrame([(*r, f"n{r[2]}" if r[2] % 3 else " ", "Pune", None, None, None) for r in rows], schema)
    assert as_set(merge(df)) == expected_businesses([r.asDict() for r in df.collect()])


def test_phone_changes(spark, base):
    listings = table(spark, base, "map_listings")
    phones = numbers(spark, base, listings, "row_id")
    by_url = defaultdict(list)
    for r in listings.select("google_maps_url", "scraped_at", "row_id").collect():
        if phones[r.row_id]:
            by_url[r.google_maps_url].append((time_of(r.scraped_at), r.row_id, r.scraped_at))
    expected = set()
    for url, captures in by_url.items():
        captures.sort()
        changes = [(b[1], url, phones[a[1]], phones[b[1]], b[2]) for a, b in zip(captures, captures[1:]) if phones[a[1]] != phones[b[1]]]
        expected |= {(*c, c is changes[-1]) for c in changes}
    assert as_set(upkeep.phone_changes(spark, base)) == expected


def test_value_before_crosses_partitions(spark):
    rows = [("hot" if i % 5 else f"k{i}", i, i * 7 % 11) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(7)
    last, expected = {}, {}
    for k, at, v in rows:
        expected[at] = last.get(k)
        last[k] = v
    found = value_before(df, ["k"], ["at"], "v", "before").collect()
    assert {r["at"]: r["before"] for r in found} == expected


def test_outreach_results(spark, base):
    drafted = {int(r.request_id.split(":")[1]) for r in table(spark, base, "model_responses").collect() if re.search(r":\d+$", r.request_id or "")}
    sites = {r.master_seq: r.has_website for r in outreach.classify_websites(spark, base).collect()}
    words = {"order_auto_reply": "restaurant|cafe|bakery|food", "slot_booking": "salon|spa|beauty", "membership_auto_reply": "gym|fitness|yoga",
             "appointment_booking": "dental|doctor|clinic", "review_replies": ""}
    counts = defaultdict(Counter)
    for r in table(spark, base, "master_leads").collect():
        if r.master_seq in drafted:
            offer = "website" if sites[r.master_seq] == "NO" else next(o for o, w in words.items() if re.search(w, (r.category or "").lower()))
            status = (r.status or "").strip().lower()
            for key in {(offer, r.source), (offer, None), (None, r.source), (None, None)}:
                counts[key][status if status in OUTCOMES[:3] else "waiting"] += 1
    expected = {(*k, c.total(), c["replied"], c["converted"], c["not_interested"], c["waiting"], c["converted"] / c.total()) for k, c in counts.items()}
    assert as_set(upkeep.outreach_results(spark, base)) == expected and expected


def test_enriched_leads(spark, base, scratch):
    def site(url):
        return re.split(r"[/?#]", re.sub(r"^www\.", "", re.sub(r"^.*?://", "", url.strip().lower(), flags=re.S)))[0]

    visits = {}
    times = {r.page_id: r.captured_at for r in table(spark, base, "web_pages").select("page_id", "captured_at").collect()}
    contacts = pages.page_contacts(spark, base).collect()
    valid = {e: v for e, v in spark.createDataFrame([(e,) for r in contacts for e in r.emails] or [("x",)], "e string").select("e", validate_email("e")).collect()}
    found = spark.createDataFrame([(p,) for r in contacts for p in r.phones] or [("x",)], "phone string")
    dialled = numbers(spark, base, found, "phone")
    for r in contacts:
        visits[site(r.url)] = max(visits.get(site(r.url), (datetime.min, 0, None)), (times[r.page_id], r.page_id, r), key=lambda v: v[:2])
    real = {r.master_seq for r in outreach.classify_websites(spark, base).where("has_website = 'YES'").collect()}
    expected = set()
    for r in table(spark, base, "master_leads").collect():
        if r.master_seq in real and site(r.website) in visits:
            visit = visits[site(r.website)][2]
            email = next((valid[e] for e in visit.emails if valid[e]), None) if blank(r.email) else None
            phone = next((dialled[p] for p in visit.phones if dialled[p]), None) if blank(r.phone) else None
            if email or phone:
                expected.add((r.master_seq, visit.page_id, email, phone))
    assert as_set(upkeep.enrich_master(spark, base, out=scratch)) == expected
    after = {r.master_seq: r for r in master_log.history(spark, f"{scratch}/master")[-1].read(spark).collect()}
    gains = {e[0]: e for e in expected}
    for r in table(spark, base, "master_leads").collect():
        _, _, email, phone = gains.get(r.master_seq, (0, 0, None, None))
        assert (after[r.master_seq].email, after[r.master_seq].phone) == (email or r.email, phone or r.phone)


def test_completed_leads(spark, base, scratch):
    raw = raw_leads(spark, base)
    link = resolve_website("website", F.lit(None).cast("string"))
    rows = raw.select("feed_rank", "row_id", "scraped_at", "category", normalize_phone("phone", plan_rules(spark, base)).alias("number"),
                      validate_email("email").alias("email"), link.alias("link"), (is_real_website("website") & is_real_website(link)).alias("real")).collect()
    newest = defaultdict(dict)
    for r in sorted((r for r in rows if r.number), key=lambda r: (time_of(r.scraped_at), -r.feed_rank, r.row_id)):
        values = {"category": None if blank(r.category) else r.category, "email": r.email, "website": r.link if r.real else None}
        newest[r.number] |= {k: v for k, v in values.items() if v}
    leads = table(spark, base, "master_leads")
    phones = numbers(spark, base, leads, "master_seq")
    sites = {r.master_seq: r.has_website for r in outreach.classify_websites(spark, base).collect()}
    expected = set()
    for r in leads.collect():
        known = newest.get(phones[r.master_seq], {})
        gain = (known.get("category") if blank(r.category) else None, known.get("email") if blank(r.email) else None,
                known.get("website") if sites[r.master_seq] == "NO" else None)
        if any(gain):
            expected.add((r.master_seq, *gain))
    assert as_set(upkeep.complete_master(spark, base, out=scratch)) == expected
    assert master_log.history(spark, f"{scratch}/master")[-1].read(spark).count() == leads.count()


def test_repaired_leads(spark, base, scratch):
    leads = upkeep.repair_master(spark, base, out=scratch)
    before, after = (v.read(spark) for v in master_log.history(spark, f"{scratch}/master"))
    phones = numbers(spark, base, before, "master_seq")
    groups = defaultdict(list)
    for r in sorted(before.collect(), key=lambda r: r.master_seq):
        groups[phones[r.master_seq] or r.master_seq].append(r)
    expected, replaced = set(), set()
    for key, rows in groups.items():
        kinds = {(r.status or "").strip().lower() for r in rows}
        status = next((s for s in OUTCOMES if s in kinds), rows[0].status)
        firsts = [next((r[c] for r in rows if not blank(r[c])), None) for c in ("business_name", "category", "city", "email", "website")]
        expected.add((rows[0].master_seq, len(rows), phones[rows[0].master_seq] or rows[0].phone, status, *firsts))
        replaced |= {(r.master_seq, rows[0].master_seq) for r in rows[1:]}
    assert as_set(leads) == expected
    assert as_set(spark.read.parquet(f"{scratch}/replaced").select("master_seq", "replaced_by")) == replaced
    assert after.count() == len(expected) and after.columns == before.columns
    assert as_set(upkeep.repair_master(spark, base, out=scratch)) == expected


def test_outreach_gaps(spark, base):
    leads = table(spark, base, "master_leads")
    phones = numbers(spark, base, leads, "master_seq")
    open_leads = Counter(phones[r.master_seq] for r in leads.collect() if r.status == "New")
    drafts = defaultdict(set)
    for r in outreach.attach_responses(spark, base).collect():
        if phones.get(r.master_seq):
            drafts[r.cycle_id, phones[r.master_seq]].add(r.request_id)
    marks = table(spark, base, "outreach_marks")
    dialled = numbers(spark, base, marks, "phone")
    handed = {(r.cycle_id, dialled[r.phone]) for r in marks.collect() if dialled[r.phone]}
    expected = {(*k, "handover", tuple(sorted(ids)), open_leads[k[1]]) for k, ids in drafts.items() if k not in handed}
    expected |= {(*k, "mark", tuple(sorted(drafts.get(k, ()))), open_leads[k[1]]) for k in handed if open_leads[k[1]]}
    assert as_set(upkeep.reconcile_outreach(spark, base)) == expected and expected


def test_lowest_value_of_frequent_and_rare_keys(spark):
    """A key with very many rows gets the same answer as a rare one, and no row is copied to find it."""
    n = 2 * HUB_ROWS
    rows = spark.range(n).selectExpr("'often' AS k", "id + 5 AS v").union(spark.sql("SELECT * FROM VALUES ('once', 7L), ('twice', 9L), ('twice', 8L), (NULL, 1L)"))
    got = with_lowest(rows, "k", "v", "low").groupBy("k", "low").count().collect()
    assert sorted(map(tuple, got)) == [("often", 5, n), ("once", 7, 1), ("twice", 8, 2)]
