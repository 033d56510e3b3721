"""From raw documents to packed training sequences.

``STAGES`` names each stage's function of (spark, documents, folder).  ``folder`` holds the
tables that some stages need beside the documents: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from adfunnel.llm.tables import read
from adfunnel.sources.workspace import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.without_toxic(docs, toxicity.training_rows(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_contaminated(docs, read(spark, folder, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return personal_data.sanitised(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, packing.byte_tokens())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage on ``documents``, storing each result before the next stage reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
