"""Writing feeds, snapshots and table versions.

Parquet has no in-place update, so tables that change are kept as versions:
each version is a complete table in its own folder, written once and never
overwritten, and readers take the newest folder whose write finished
(Spark's ``_SUCCESS`` marker).  A job therefore never overwrites the path it
reads, and re-running a job with the same version name is a no-op.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.session import is_complete, list_dirs, path_exists


def append_raw(df: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Append rows to a raw feed partitioned by ``source``; earlier files stay untouched."""
    writer = df.write.mode("append").partitionBy("source")
    if fmt == "csv":
        writer.option("header", True).csv(root)
    else:
        writer.parquet(root)


def append_run(df: DataFrame, root: str, run_id: str) -> DataFrame:
    """Append one run's rows to a raw feed, partitioned by run and ``source``, and return them as stored.

    A run that finished before is not written again.
    """
    path = write_version(df, root, run_id, key="run_id", partition_by=("source",))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_raw(spark: SparkSession, root: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(root)
    return spark.read.parquet(root)


# A version folder is ``<key>=<value>``.  A write never replaces a folder: if
# an earlier attempt at the same version stopped half way, the new attempt
# goes beside it as ``<key>=<value>~<attempt>``, and readers take the first
# attempt that finished.  Unfinished attempts are left for the operator.
_ATTEMPT_SEP = "~"


def _attempts(spark: SparkSession, root: str, key: str) -> dict[str, list[str]]:
    """Version value -> names of its folders (every attempt, finished or not), sorted."""
    pat = re.compile(rf"^{re.escape(key)}=([^{_ATTEMPT_SEP}]+)(?:{_ATTEMPT_SEP}.+)?$")
    out: dict[str, list[str]] = {}
    for n in list_dirs(spark, root):
        m = pat.match(n)
        if m:
            out.setdefault(m.group(1), []).append(n)
    return out


def finished_version(spark: SparkSession, root: str, value: str | int, key: str = "version") -> str | None:
    """Path of the finished folder of one version, or None when no attempt at it finished."""
    for name in _attempts(spark, root, key).get(str(value), []):
        if is_complete(spark, f"{root.rstrip('/')}/{name}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def finished_versions(spark: SparkSession, root: str, key: str = "version") -> list[tuple[str, str]]:
    """``(value, path)`` of every finished version under ``root``, by value."""
    out = []
    for value in sorted(_attempts(spark, root, key)):
        path = finished_version(spark, root, value, key)
        if path:
            out.append((value, path))
    return out


def version_path(root: str, key: str, value: str | int) -> str:
    return f"{root.rstrip('/')}/{key}={value}"


def latest_version(spark: SparkSession, root: str, key: str = "version") -> str | None:
    """Path of the newest finished version under ``root`` (versions sort as zero-padded text)."""
    done = finished_versions(spark, root, key)
    return done[-1][1] if done else None


def write_version(df: DataFrame, root: str, value: str | int, key: str = "version", fmt: str = "parquet",
                  partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as version ``value`` unless that version already finished; return its path.

    Nothing is overwritten or removed: an unfinished earlier attempt stays
    where it is and this attempt gets a folder of its own.
    """
    spark = df.sparkSession
    done = finished_version(spark, root, value, key)
    if done:
        return done
    path = version_path(root, key, value)
    if path_exists(spark, path):
        path = f"{path}{_ATTEMPT_SEP}{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path


def write_next(df: DataFrame, root: str, key: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the next numbered version under ``root``; return its path."""
    spark = df.sparkSession
    numbers = [int(v) for v in _attempts(spark, root, key) if v.isdigit()]
    return write_version(df, root, f"{max(numbers, default=0) + 1:06d}", key=key, fmt=fmt)


def _read_snapshot(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    if fmt == "csv":
        df = spark.read.option("header", True).option("multiLine", True).option("escape", '"').schema(schema).csv(path)
        # A headed CSV has no NULL: missing text reads back as empty.
        return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                           else F.col(f.name) for f in schema.fields])
    return spark.read.parquet(path)


def write_clean(df: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Replace the clean snapshot under ``root`` and return it as read back.

    The new snapshot goes to a new numbered folder; readers of ``root`` see
    only the newest finished one, so the switch is atomic and the snapshot
    being read is never overwritten.
    """
    path = write_next(df, root, "snapshot", fmt)
    return _read_snapshot(df.sparkSession, path, fmt, df.schema)


def read_clean(spark: SparkSession, root: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """The newest finished clean snapshot under ``root``."""
    path = latest_version(spark, root, "snapshot")
    if path is None:
        raise FileNotFoundError(f"no finished clean snapshot under {root}")
    if fmt == "csv" and schema is None:
        raise ValueError("reading a CSV snapshot needs its schema")
    return _read_snapshot(spark, path, fmt, schema) if fmt == "csv" else spark.read.parquet(path)


def read_leads(df: DataFrame, status: str | None = None) -> DataFrame:
    """Leads, optionally only one exact status (the filter reaches the Parquet scan)."""
    return df if status is None else df.where(F.col("status") == F.lit(status))


def align_to(df: DataFrame, target: T.StructType) -> DataFrame:
    """Columns of ``target`` by name, in its order and types; extra columns dropped, missing ones NULL."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in target.fields])


def step(spark: SparkSession, root: str, run_id: str, make: Callable[[], DataFrame]) -> DataFrame:
    """What one step of a run stored under ``root``; ``make`` works it out unless it finished before."""
    return spark.read.parquet(finished_version(spark, root, run_id) or write_version(make(), root, run_id))
