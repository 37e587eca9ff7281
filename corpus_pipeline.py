"""From raw documents to packed training sequences.

Run ``run(spark, folder)`` over a folder with ``documents`` and ``labels``.
Every stage is written to the shared checkpoint folder and read again, so a
lost executor costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.llm import stages
from leadlake.session import work_dir
from leadlake.sources.tables import table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near-duplicates", stages.drop_near_duplicates),
    ("repeated passages", stages.cut_repeated_passages),
    ("mixing", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
