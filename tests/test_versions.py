"""Versioned folders: written once, never overwritten, readers see finished versions only."""

import os

from leadlake.sources import sinks


def test_unfinished_attempt_is_kept_and_retried_beside_it(spark, scratch):
    root = os.path.join(scratch, "master")
    # An attempt that stopped half way: a folder with a stray file and no _SUCCESS marker.
    broken = os.path.join(root, "version=run0001")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.partial"), "w") as fh:
        fh.write("half")
    assert sinks.finished_version(spark, root, "run0001") is None
    assert sinks.latest_version(spark, root) is None

    df = spark.createDataFrame([(1, "a"), (2, "b")], "master_seq long, name string")
    path = sinks.write_version(df, root, "run0001")
    assert path != "file:" + broken and os.path.basename(path).startswith("version=run0001~")
    assert os.path.exists(os.path.join(broken, "part-00000.partial"))
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [1, 2]

    # The version is finished now: writing it again changes nothing.
    again = sinks.write_version(df.limit(1), root, "run0001")
    assert again == path
    assert spark.read.parquet(again).count() == 2
    assert sinks.latest_version(spark, root) == path


def test_numbered_versions_follow_every_attempt(spark, scratch):
    root = os.path.join(scratch, "snapshot")
    os.makedirs(os.path.join(root, "snapshot=000001"))
    df = spark.createDataFrame([("x",)], "v string")
    first = sinks.write_next(df, root, "snapshot")
    second = sinks.write_next(df, root, "snapshot")
    assert os.path.basename(first) == "snapshot=000002"
    assert os.path.basename(second) == "snapshot=000003"
    assert [v for v, _ in sinks.finished_versions(spark, root, "snapshot")] == ["000002", "000003"]
