"""The operators of this subpackage, each applied to its whole table.

Every function takes the session and the folder that holds the tables, and
returns identifiers, counts and digests of what the operator produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.chat_format import format_conversations, read_loss_texts, read_turns
from logloom.llm.jaccard_join import similar_documents
from logloom.llm.lexicon import decode_documents, encode_documents
from logloom.llm.minhash import near_duplicates
from logloom.llm.nearest import nearest_neighbours
from logloom.llm.packing import pack_documents
from logloom.llm.quality_classifier import score_quality
from logloom.llm.quality_rules import quality_rules
from logloom.llm.runs import collapse_runs
from logloom.llm.secret_scan import STRONG, scan_secrets, span_list
from logloom.llm.tables import read_table
from logloom.llm.token_counts import token_counts
from logloom.llm.token_store import read_tokens, write_tokens
from logloom.session import new_work_dir


def counted_tokens(spark: SparkSession, tables_dir: str, budget: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and how much of it fits the budget."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), budget)
    over = (F.col("n_tokens") > budget).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over, "fit_chars")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the credentials in every document."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, STRONG),
        F.sha2(span_list(spans, *STRONG), 256).alias("base_sha256"),
        span_list(spans, *STRONG, "linked").alias("spans"),
    )


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    decoded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of what was read."""
    made = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    made = made.withColumn("loss", F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return made.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to a fresh token store and read them back."""
    path = new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path)
    stored = read_tokens(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training windows of 1024 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: sets of four-word shingles that are 85 percent equal."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def scored_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_quality(read_table(spark, tables_dir, "documents"), labels)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    judged = quality_rules(read_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector."""
    found = nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all runs and of what they leave."""
    found = collapse_runs(docs)
    best = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                        .when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int"))
    found = found.withColumn("best", F.get(best, F.lit(0)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    exponent = F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period", exponent,
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies by MinHash, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=5, percent=85)
