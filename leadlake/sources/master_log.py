"""One history of the master lead table, whichever job wrote it.

Every job that changes the master writes a whole new version into a folder of
its own, named ``v<number>.<run>.from<parent>``.  The number is one more than
that of the version it continued from, so syncs, outreach cycles and repairs
follow each other in the order in which they ran, and none loses what another
did.  Version 0 is the stored master that the first run starts from.

Runs on one master go one after another.  A run that stopped while writing
leaves an unfinished folder, which readers pass over, and can be repeated.  A
finished run that is repeated finds its version and the one it started from.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadlake.session import is_complete, list_dirs, path_exists
from leadlake.sources.sinks import align_to

FOLDER = re.compile(r"v(\d+)\.(.+)\.from(\d+)(?:~\w+)?")


@dataclass(frozen=True)
class Version:
    number: int
    run: str
    parent: int
    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def history(spark: SparkSession, root: str) -> list[Version]:
    """The finished versions under ``root``, oldest first."""
    found = []
    for name in list_dirs(spark, root):
        parts = FOLDER.fullmatch(name)
        if parts and is_complete(spark, f"{root}/{name}"):
            found.append(Version(int(parts[1]), parts[2], int(parts[3]), f"{root}/{name}"))
    return sorted(found, key=lambda v: v.number)


def version_of(spark: SparkSession, root: str, run: str) -> Version | None:
    """The version that ``run`` wrote, if it finished."""
    return next((v for v in history(spark, root) if v.run == run), None)


def state_for(spark: SparkSession, root: str, run: str) -> Version | None:
    """The version that ``run`` works on: the newest, or its own parent if the run has finished; None: the stored master."""
    versions = history(spark, root)
    own = next((v for v in versions if v.run == run), None)
    if own:
        return next((v for v in versions if v.number == own.parent), None)
    return versions[-1] if versions else None


def write(df: DataFrame, root: str, run: str, parent: Version | None) -> Version:
    """Store ``df`` as what ``run`` made of ``parent``, unless that run has finished before; return the version.

    Fails if another run has finished on the same parent meanwhile, as its changes would be lost.
    """
    spark = df.sparkSession
    versions = history(spark, root)
    own = next((v for v in versions if v.run == run), None)
    if own:
        return own
    before = parent.number if parent else 0
    if versions and versions[-1].number != before:
        raise RuntimeError(f"the master under {root} has gone on to version {versions[-1].number} ({versions[-1].run}) "
                           f"since {run} read version {before}; repeat the run")
    path = f"{root}/v{before + 1:06d}.{run}.from{before:06d}"
    if path_exists(spark, path):
        path = f"{path}~{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return Version(before + 1, run, before, path)


def append(master: DataFrame, new_rows: DataFrame, root: str, run: str, parent: Version | None) -> Version:
    """A version with every row of ``master`` unchanged plus ``new_rows``, aligned by column name."""
    return write(master.unionByName(align_to(new_rows, master.schema)), root, run, parent)
