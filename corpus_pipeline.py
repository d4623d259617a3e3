"""Turn raw documents into packed training windows, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder
of the tables. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.jaccard_join import drop_copies
from logloom.llm.packing import pack_documents
from logloom.llm.quality_classifier import drop_poor
from logloom.llm.quality_rules import drop_repetitive
from logloom.llm.secret_scan import mask_secrets
from logloom.llm.tables import read_table
from logloom.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat themselves or hardly have words."""
    return drop_repetitive(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are probably poor, judging by the labelled ones."""
    return drop_poor(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return drop_copies(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials; the documents stay."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack their tokens into training windows."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
