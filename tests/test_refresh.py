"""Runs from pages to master, their restarts, and the master's single history."""

import os

import duckdb
import pytest

from leadlake.operators import cleaning as C
from leadlake.plans import master, outreach, pages, refresh
from leadlake.plans.cleaning import CLEAN_LEADS_SQL
from leadlake.plans.inputs import DEFAULT_RUN_DATE, plan_rules, raw_leads
from leadlake.plans.master import SYNC_MASTER_SQL
from leadlake.sources import master_log, sinks
from leadlake.sources.tables import FEEDS, table

TABLES = ("dial_plan", "master_leads", *[f.table for f in FEEDS])


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def views(folder: str, **changed: str) -> duckdb.DuckDBPyConnection:
    """The stored tables as views, some of them replaced by other statements."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS " + changed.get(name, f"SELECT * FROM '{folder}/{name}.parquet'"))
    return con


def test_syncs_and_cycles_on_one_master_lose_nothing(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    stored = {r.master_seq: r.status for r in table(spark, base, "master_leads").collect()}
    first = {r.master_seq for r in outreach.outreach_cycle(spark, base, "cyc0001", out=scratch).collect()}
    added = {r.master_seq for r in master.sync_master(spark, base, "run0001", out=scratch).collect()}
    second = {r.master_seq for r in outreach.outreach_cycle(spark, base, "cyc0002", out=scratch).collect()}
    again = {r.master_seq for r in master.sync_master(spark, base, "run0002", out=scratch).collect()}
    marked = master.mark_contacted(spark, base, out=scratch).count()
    history = master_log.history(spark, f"{scratch}/master")
    assert [(v.number, v.run, v.parent) for v in history] == [
        (1, "cyc0001", 0), (2, "run0001", 1), (3, "cyc0002", 2), (4, "run0002", 3), (5, "marks0001", 4)]
    last = {r.master_seq: r.status for r in history[-1].read(spark).collect()}
    assert added and not again and not first & second
    assert set(last) == set(stored) | added and marked == len(last)
    assert all(last[i] == "contacted" for i in first | second)
    # Repeating finished runs finds what they did and writes nothing.
    assert {r.master_seq for r in master.sync_master(spark, base, "run0001", out=scratch).collect()} == added
    assert {r.master_seq for r in outreach.outreach_cycle(spark, base, "cyc0002", out=scratch).collect()} == second
    assert master_log.history(spark, f"{scratch}/master") == history


def test_a_cycle_that_stopped_before_its_master_version_is_finished_first(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    drafts = outreach.write_drafts(table(spark, base, "master_leads"), table(spark, base, "model_responses"), "cyc0001", f"{scratch}/outbox")
    second = outreach.outreach_cycle(spark, base, "cyc0002", out=scratch)
    assert not {r.master_seq for r in drafts.collect()} & {r.master_seq for r in second.collect()}
    assert [v.run for v in master_log.history(spark, f"{scratch}/master")] == ["cyc0001", "cyc0002"]


def test_a_master_that_went_on_is_not_overwritten(spark, scratch):
    df = spark.createDataFrame([(1,)], "master_seq long")
    first = master_log.write(df, scratch, "a", None)
    assert master_log.write(df.limit(0), scratch, "a", None) == first
    with pytest.raises(RuntimeError, match="has gone on"):
        master_log.write(df, scratch, "b", None)
    assert master_log.state_for(spark, scratch, "a") is None and master_log.state_for(spark, scratch, "b") == first


def collected(spark, base: str, layout) -> list[str]:
    """Views of a feed and of what the collection job finds for it, numbered behind in the order of capture."""
    job = {"map": pages.collect_map_leads, "search": pages.collect_search_leads, "directory": pages.collect_directory_leads}[layout.feed]
    rows = job(spark, base).join(table(spark, base, "web_pages").select("page_id", "captured_at"), "page_id").toPandas()
    places = [c for c in ("captured_at", "page_id", "card_index", "hit_index", "lead_index") if c in rows]
    rows = rows.sort_values(places).reset_index(drop=True)
    last = table(spark, base, layout.table).agg({"row_id": "max"}).first()[0]
    rows["row_id"] = rows.index + last + 1
    return rows


def test_refresh_equals_a_sync_over_the_extended_feeds(spark, base, scratch):
    origin, changed = {}, {}
    for layout in FEEDS:
        rows = collected(spark, base, layout)
        for r in rows.to_dict("records"):
            origin[layout.feed, r["row_id"]] = (r["page_id"], r.get("card_index", r.get("hit_index", 0)), r.get("lead_index", 0))
        columns = ["row_id", *layout.columns]
        rows[columns].to_parquet(f"{scratch}/{layout.table}.parquet")
        changed[layout.table] = " UNION ALL BY NAME ".join(f"SELECT {', '.join(columns)} FROM '{f}/{layout.table}.parquet'" for f in (base, scratch))
    expected = set()
    for feed, row_id, seq, name, _, city, phone, email, *_ in views(base, **changed).execute(SYNC_MASTER_SQL).fetchall():
        page = origin.get((feed, row_id))
        expected.add((seq, feed, None if page else row_id, *(page or (None, None, None)), name, city, phone, email))
    out = f"{scratch}/out"
    assert {tuple(r) for r in refresh.refresh_master(spark, base, out=out).collect()} == expected
    assert any(e[3] is not None for e in expected) and any(e[2] is not None for e in expected)
    # The next cycle reads the master that the run wrote, and a repeated run changes nothing.
    history = master_log.history(spark, f"{out}/master")
    assert {tuple(r) for r in refresh.refresh_master(spark, base, out=out).collect()} == expected
    assert master_log.history(spark, f"{out}/master") == history
    outreach.outreach_cycle(spark, base, out=out)
    assert master_log.history(spark, f"{out}/master")[-1].parent == history[-1].number


def test_a_stopped_refresh_goes_on_after_its_last_finished_step(spark, base, scratch, monkeypatch):
    whole = sorted(map(tuple, refresh.refresh_master(spark, base, out=f"{scratch}/whole").collect()))
    writes, allowed = [0], [0]

    def stopping(write):
        def limited(*args, **kwargs):
            if writes[0] >= allowed[0]:
                raise InterruptedError("made up for the test")
            result = write(*args, **kwargs)
            writes[0] += 1
            return result
        return limited

    monkeypatch.setattr(sinks, "write_version", stopping(sinks.write_version))
    monkeypatch.setattr(master_log, "write", stopping(master_log.write))
    stops = 0
    while True:
        # Each attempt gets one step further, then stops; the last one isn't stopped.
        writes[0], allowed[0] = 0, 1 if stops < 8 else 99
        try:
            result = refresh.refresh_master(spark, base, out=f"{scratch}/stopped")
            break
        except InterruptedError:
            stops += 1
    assert stops == 8
    assert sorted(map(tuple, result.collect())) == whole
    last = [master_log.history(spark, f"{scratch}/{out}/master")[-1].read(spark) for out in ("whole", "stopped")]
    assert sorted(map(tuple, last[0].collect()), key=repr) == sorted(map(tuple, last[1].collect()), key=repr)


def test_rebuilt_master_equals_a_replay_in_sql(spark, base, scratch):
    expected, known = [], {"phone": set(), "email": set(), "place": set()}
    for run, end in enumerate(("2026-04-01", "2026-07-01", "2026-10-01", "9999-01-01"), 1):
        changed = {f.table: f"SELECT * FROM '{base}/{f.table}.parquet' WHERE coalesce(try_cast(scraped_at AS TIMESTAMP) < '{end}', true)" for f in FEEDS}
        rows = views(base, **changed).execute(CLEAN_LEADS_SQL + " ORDER BY lead_rank").fetchall()
        new = []
        for feed, row_id, _, name, _, city, phone, email, website, url, *_ in rows:
            place = None if phone or email else (name, city, website, url)
            if phone not in known["phone"] and email not in known["email"] and place not in known["place"]:
                new.append((phone, email, place))
                expected.append((len(expected) + 1, run, feed, row_id, name, city, phone, email))
        for keys, values in zip(known.values(), zip(*new)):
            keys.update(v for v in values if v)
    rebuilt = refresh.rebuild_master(spark, base, out=scratch)
    assert [tuple(r) for r in rebuilt.orderBy("master_seq").collect()] == expected
    assert [v.run for v in master_log.history(spark, f"{scratch}/master")] == ["run0001", "run0002", "run0003", "run0004"]
    assert len(expected) == refresh.rebuild_master(spark, base, out=scratch).count()


def test_a_season_keeps_every_lead_and_mark(spark, base, scratch):
    rows = {r.master_seq: r for r in refresh.run_season(spark, base, out=scratch).collect()}
    stored = {r.master_seq: r for r in table(spark, base, "master_leads").collect()}
    assert {i for i, r in rows.items() if r.added == 0} == set(stored)
    assert {r.added for r in rows.values()} == {0, 1, 2, 3, 4}
    assert all(r.drafted is None or r.status == "contacted" for r in rows.values())
    assert all(r.drafted is None or r.drafted >= r.added for r in rows.values())
    assert all(rows[i].status != "New" or r.status == "New" for i, r in stored.items())
    history = master_log.history(spark, f"{scratch}/master")
    assert [v.run for v in history] == [f"{kind}{n:04d}" for n in (1, 2, 3, 4) for kind in ("run", "cyc")]
    for earlier, later in zip(history, history[1:]):
        assert earlier.read(spark).select("master_seq").exceptAll(later.read(spark).select("master_seq")).isEmpty()
    assert {r.master_seq: r for r in refresh.run_season(spark, base, out=scratch).collect()} == rows


def test_a_season_normalizes_the_stored_feeds_once_and_cleans_them_whole(spark, base, scratch, monkeypatch):
    normalized, reachable_keys = [], C.reachable_keys

    def watched(raw, *args):
        normalized.extend(os.path.basename(path) for path in raw.inputFiles())
        return reachable_keys(raw, *args)

    monkeypatch.setattr(C, "reachable_keys", watched)
    refresh.run_season(spark, base, out=scratch)
    assert all(normalized.count(f"{f.table}.parquet") == 1 for f in FEEDS)
    # The last snapshot is that of one cleaning over all stored and collected rows.
    collected = refresh.collected_feeds(spark, scratch, "run0004").drop(*refresh.ORIGIN)
    rows = raw_leads(spark, base).unionByName(collected)
    whole = C.clean_leads(rows, plan_rules(spark, base), DEFAULT_RUN_DATE)
    assert sorted(map(repr, sinks.read_clean(spark, f"{scratch}/snapshot").collect())) == sorted(map(repr, whole.collect()))
