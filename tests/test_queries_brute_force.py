"""Task queries and ledger updates against plain-Python versions: query text and
request URLs per task from the stored targets and templates (numbered in stored
order per family), and the ledger after a run from the usable stored pages."""

import os

import pyarrow.parquet as pq
import pytest

from leadlake.plans import coverage, pages


def expected_queries(folder):
    targets = pq.read_table(os.path.join(folder, "city_targets.parquet")).to_pylist()
    templates = pq.read_table(os.path.join(folder, "query_templates.parquet")).to_pylist()
    family = {}
    for t in templates:
        family.setdefault(t["family"], []).append(t["template"])
    out = {}
    for target in targets:
        city = target["city"]
        for keyword in target["keywords"]:
            for i, template in enumerate(family.get("business", [])):
                q = template.replace("{keyword}", keyword).replace("{city}", city)
                out[(f"gsearch:{city}:{keyword}", i)] = (q, "https://search.example/search?q=" + q.replace(" ", "+"))
            out[(f"gmaps:{city}:{keyword}", 0)] = (
                None, "https://maps.example/search/" + keyword.replace(" ", "+") + "+in+" + city)
            out[(f"justdial:{city}:{keyword}", 0)] = (
                None, "https://listings.example/" + city + "/" + keyword.replace(" ", "-"))
        for i, template in enumerate(family.get("smm", [])):
            q = template.replace("{keyword}", "").replace("{city}", city)
            out[(f"gsearch_smm:{city}", i)] = (q, "https://search.example/search?q=" + q.replace(" ", "+"))
    return out


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_expand_queries(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    rows = coverage.expand_queries(spark, folder).collect()
    got = {(r["task_key"], r["template_index"]): (r["query"], r["url"]) for r in rows}
    assert len(got) == len(rows)
    assert got == expected_queries(folder)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_record_progress(spark, data_dir, scratch, size):
    folder = os.path.join(data_dir, size)
    flagged_ids = {r["page_id"] for r in pages.flag_unusable_pages(spark, folder).collect()}
    stored = pq.read_table(os.path.join(folder, "web_pages.parquet"),
                           columns=["page_id", "task_key", "captured_at"]).to_pylist()
    done = [(p["task_key"], p["captured_at"]) for p in stored
            if p["task_key"] is not None and p["page_id"] not in flagged_ids]
    old = [(r["task_key"], r["completed_at"])
           for r in pq.read_table(os.path.join(folder, "task_ledger.parquet")).to_pylist()]
    latest = {}
    for key, at in old + done:
        if key == "__last_run__":
            continue
        current = latest.get(key)
        latest[key] = at if current is None else (current if at is None else max(current, at))
    times = [at for at in latest.values() if at is not None]
    expected = dict(latest, __last_run__=max(times) if times else None)
    got = {r["task_key"]: r["completed_at"] for r in pages.record_progress(spark, folder, out=scratch).collect()}
    assert flagged_ids and done
    assert got == expected
