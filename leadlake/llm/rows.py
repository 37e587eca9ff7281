"""Identity of rows, words and small expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.session import checkpoint_root, work_dir

# A word is a run of characters other than ASCII white space.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x09-\x0D\x20]+"


def stored(df: DataFrame) -> DataFrame:
    """``df`` if its rows come straight from files, else the same rows written to the shared folder and read back.

    Rows of a file have a fixed position in it, which names them however
    often they are read and whatever happens to an executor.
    """
    try:
        df.select(df.metadataColumn("_metadata").getField("row_index"))
        return df
    except AnalysisException:
        typed = df.select(*[F.col(f"`{n}`").cast("string").alias(n) if t == "void" else F.col(f"`{n}`")
                            for n, t in df.dtypes])
        path = work_dir(df.sparkSession, "rows")
        typed.write.parquet(path)
        return df.sparkSession.read.parquet(path)


def row_key(df: DataFrame) -> Column:
    """What tells a row of a ``stored`` table from all others, equal ones included: its file and its place there."""
    meta = df.metadataColumn("_metadata")
    return F.struct(F.xxhash64(meta.getField("file_path")).alias("file"), meta.getField("row_index").alias("at"))


def in_stored_order(df: DataFrame) -> DataFrame:
    """The rows of a ``stored`` table in the order they were written in; reading alone deals files out by size.

    A write numbers its files in order.  Numbers of more than five digits make
    a name longer, so shorter names come first.
    """
    meta = df.metadataColumn("_metadata")
    name = meta.getField("file_name")
    return df.orderBy(F.length(name), name, meta.getField("row_index"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for a text without any."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for NULL."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACE_RUN))).otherwise(0).cast("long")


def checkpoints(spark: SparkSession) -> None:
    """Make ``checkpoint()`` write to the shared folder that the session names."""
    checkpoint_root(spark)
