"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet and read again;
all but the last return the columns of `documents`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.llm.exact_dedup import drop_exact_duplicates
from punctual.llm.near_dedup import drop_near_duplicates
from punctual.llm.packing import pack_documents
from punctual.llm.quality import good_documents
from punctual.llm.source_mixing import mixed_documents
from punctual.llm.tables import read_documents, read_labels, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs, read_labels(spark, data_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
