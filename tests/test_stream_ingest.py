"""The streaming ingest against one sync over the same feeds, also when a stopped batch is replayed."""

import os

from leadlake.plans import master, streams
from leadlake.sources import master_log, sinks


def test_ingest_equals_a_sync_and_survives_a_stop(spark, data_dir, scratch, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    expected = sorted(map(tuple, master.sync_master(spark, base).select(
        "feed", "row_id", "master_seq", "business_name", "city", "phone", "email").collect()))
    write = sinks.write_version

    def stopping(df, root, value, key="version", **options):
        # Stops after the master version is written, before the batch counts as done.
        if root.endswith("appended"):
            raise InterruptedError("made up for the test")
        return write(df, root, value, key=key, **options)

    monkeypatch.setattr(sinks, "write_version", stopping)
    try:
        streams.stream_ingest(spark, base, out=scratch)
        raise AssertionError("the stop had no effect")
    except Exception as stop:
        assert "made up for the test" in str(stop)
    monkeypatch.setattr(sinks, "write_version", write)
    assert sorted(map(tuple, streams.stream_ingest(spark, base, out=scratch).collect())) == expected
    assert [v.run for v in master_log.history(spark, f"{scratch}/master")] == ["ingest-000000000000"]
