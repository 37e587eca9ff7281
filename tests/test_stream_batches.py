"""Tables that land as many small files are streamed in few micro-batches and come out whole."""

import os

import pytest

from leadlake.plans import streams
from leadlake.session import list_dirs
from leadlake.sources.tables import table

# The streamed table of each job, the other table it reads, and the folder that gets an entry per micro-batch.
JOBS = {
    "stream_first_seen": ("map_listings", "city_targets", "first_seen"),
    "stream_status_merge": ("outreach_marks", "master_leads", "master"),
    "stream_coverage": ("task_ledger", "city_targets", "keys"),
    "stream_page_leads": ("web_pages", "phone_glyphs", "leads"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_files_share_a_micro_batch(spark, data_dir, scratch, name):
    base, (streamed, other, folder) = os.path.join(data_dir, "sf0.001"), JOBS[name]
    table(spark, base, streamed).repartition(4).write.parquet(f"{scratch}/{streamed}.parquet")
    table(spark, base, other).write.parquet(f"{scratch}/{other}.parquet")
    job = getattr(streams, name)
    got = sorted(map(repr, job(spark, scratch, out=f"{scratch}/out").collect()))
    assert got == sorted(map(repr, job(spark, base).collect()))
    # A second batch without rows may follow, which only clears state.
    assert len(list_dirs(spark, f"{scratch}/out/{folder}")) <= 2
