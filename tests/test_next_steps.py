"""Jobs that say what to fetch, whom to contact and what to search for next, against plain-Python versions of their rules."""

import os
import re
from collections import defaultdict
from html import unescape
from math import log

import pytest
from pyspark.sql import functions as F

from leadlake.functions.phones import normalize_phone
from leadlake.operators.coverage import raw_task_key
from leadlake.operators.lead_scores import score_leads
from leadlake.operators.task_ranking import added_phones
from leadlake.plans import coverage, outreach, pages
from leadlake.plans.inputs import plan_rules, raw_leads
from leadlake.sources.tables import table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_visits(spark, base):
    stored = {r.page_id: r for r in table(spark, base, "web_pages").collect()}
    links = defaultdict(set)
    for p in stored.values():
        before, feed, inside = (p.html or "").partition('role="feed"')
        if p.kind == "feed":
            for tag in re.findall(r"<a\b[^>]*\bplink\b[^>]*>", inside):
                links["place", unescape(re.search(r'href="([^"]*)"', tag)[1])].add(p.page_id)
    outside = {(r.page_id, r.hit_index) for r in pages.filter_hosts(spark, base).collect()}
    for h in pages.extract_hits(spark, base).collect():
        if stored[h.page_id].query_family == "business" and not (h.emails or h.phones or h.is_linkedin) and (h.page_id, h.hit_index) in outside:
            links["site", h.url].add(h.page_id)
    fetched = {(p.kind, p.url) for p in stored.values()}
    expected = {(*k, len(ids), tuple(sorted({stored[i].task_key for i in ids} - {None})), max(stored[i].captured_at for i in ids))
                for k, ids in links.items() if k not in fetched and k[1].strip()}
    found = {(r.kind, r.url, r.pages, tuple(r.tasks), r.last_seen) for r in pages.plan_visits(spark, base).collect()}
    assert found == expected and {k for k, *_ in found} == {"place", "site"}


def greedy(tasks: dict) -> list:
    """Task, phones and new phones in order, found one task after the other."""
    left, seen, out = dict(tasks), set(), []
    while left:
        task = min(left, key=lambda t: (-len(left[t] - seen), t))
        out.append((task, len(left[task]), len(left[task] - seen)))
        seen |= left.pop(task)
    return out


def test_ranked_tasks(spark, base):
    tasks = defaultdict(set)
    for task, phone in raw_leads(spark, base).select(raw_task_key(), normalize_phone("phone", plan_rules(spark, base))).collect():
        if task is not None:
            tasks[task] |= {phone} - {None}
    total, reached, expected = len(set().union(*tasks.values())), 0, []
    for step, (task, phones, new) in enumerate(greedy(tasks), 1):
        reached += new
        expected.append((task, step, phones, new, reached / total))
    assert [tuple(r) for r in coverage.rank_tasks(spark, base).orderBy("step").collect()] == expected


def test_tasks_that_overlap_heavily(spark):
    # Made-up phones: every task shares some with its neighbours, and one phone is shared by all.
    tasks = {f"t{i}": {p * p % 97 for p in range(i * 3, i * 3 + i % 7 + 4)} | {1000} for i in range(25)}
    df = spark.createDataFrame([(t, str(p)) for t, phones in tasks.items() for p in phones], "task_key string, phone string")
    found = {r.task_key: r.new_phones for r in added_phones(df).collect()}
    assert {t: found.get(t, 0) for t in tasks} == {t: new for t, _, new in greedy(tasks)}
    assert added_phones(df.limit(0)).count() == 0


def test_lead_scores_hold_on_unseen_leads(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    status = {r.master_seq: (r.status or "").strip().lower() for r in table(spark, base, "master_leads").collect()}
    won = {k: s in ("replied", "converted") for k, s in status.items() if s in ("contacted", "replied", "converted", "not_interested")}
    scores = outreach.score_leads(spark, base).collect()
    held = {r.master_seq: r.score for r in scores if r.held_out}
    assert held.keys() == {k for k in won if k % 5 == 0} and len(held) >= 500
    known = [w for k, w in won.items() if k % 5]
    share = sum(known) / len(known)

    def loss(chance):
        return -sum(log(chance(k) if won[k] else 1 - chance(k)) for k in held) / len(held)

    assert loss(held.get) <= 1.05 * loss(lambda _: share)
    assert abs(sum(held.values()) - sum(won[k] for k in held)) / len(held) <= 0.05
    queue = sorted((r for r in scores if not r.held_out), key=lambda r: (-r.score, r.master_seq))
    assert [r.rank for r in queue] == list(range(1, len(queue) + 1))
    assert {r.master_seq for r in queue} == {r.master_seq for r in outreach.queue_items(spark, base).collect()}


@pytest.mark.parametrize("winner", ["google_maps", "google_search", "justdial"])
def test_the_only_source_that_wins_ranks_first(spark, base, winner):
    leads = table(spark, base, "master_leads")
    ended = F.lower(F.trim("status")).isin("contacted", "replied", "converted", "not_interested")
    leads = leads.withColumn("status", F.when(ended, F.when(F.col("source") == winner, " Converted").otherwise("contacted")).otherwise(F.col("status")))
    source = {r.master_seq: r.source for r in leads.collect()}
    ranked = [source[r.master_seq] == winner for r in score_leads(leads).where("rank IS NOT NULL").orderBy("rank").collect()]
    assert ranked == sorted(ranked, reverse=True) and any(ranked)


@pytest.mark.parametrize("statuses", [("New",), ("New", "contacted"), ("New", "replied"), ("New", "replied", "contacted")])
def test_scores_with_little_to_learn_from(spark, base, statuses):
    leads = table(spark, base, "master_leads").where(F.col("status").isin(*statuses) & (F.col("master_seq") < 40))
    scores = score_leads(leads).collect()
    assert all(0 <= r.score <= 1 for r in scores) and sum(not r.held_out for r in scores) > 0
