"""Reading the text tables, and picking the columns an operator works on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as empty."""
    return docs.select(F.col("doc_id").cast("long"), whole_text())


def whole_text() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")
