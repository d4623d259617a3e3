"""Turn conversations into training text, with the places that count for the loss.

A turn consists of typed parts. Text is written out; images, audio and documents
become placeholders, in order, whose references and token counts are kept beside the
text. Control strings start with ``<|``. Where a text holds ``<|`` itself, one
backslash is put between the two characters (and one more where there are some
already), so no text can end its turn, and reading back gives the same text.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

IMAGE_PATCH = 28  # pixels along each side that make one token
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``, ``attachments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and may have ``parts``,
    an array of :data:`PART` that then takes the place of ``text``. Turns are ordered
    by number, equal numbers by role and text; repeated rows are turns of their own.
    Null roles and texts are empty, as are turns without parts. Unknown part types
    count as text, and texts that follow each other are one part. ``loss_spans`` are the starts and ends, in characters of
    ``formatted``, of the text that the trained role wrote. ``attachments`` lists each
    placeholder's position, type, reference and expanded number of tokens.
    """
    if "parts" in turns.columns:
        parts = _texts_joined(F.coalesce(F.col("parts").cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>")))
    else:
        parts = F.array(F.from_json(F.lit("{}"), PART).withField("text", F.col("text")))
    role = F.coalesce("role", F.lit(""))
    order = F.struct("turn", role.alias("role"), F.col("text") if "text" in turns.columns else F.lit(None).alias("text"))
    written = turns.select("conv_id", role.alias("role"), order.alias("order"), F.transform(parts, _visit).alias("parts"))
    body = F.array_join(F.transform("parts", lambda p: p["written"]), "")
    written = written.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
    written = written.withColumn("segment", F.concat("head", body, F.lit(END)))

    in_order = Window.partitionBy("conv_id").orderBy("order")
    length = F.length("segment").cast("long")
    placed = written.withColumn("place", F.row_number().over(in_order)).withColumn(
        "start", F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - length + F.length("head")
    )
    placed = placed.withColumn("parts", F.transform("parts", _located))
    trained = F.when(F.col("role") == trained_role, F.filter("parts", lambda p: p["tokens"].isNull()))
    spans = F.transform(trained, lambda p: F.struct(p["start"].alias("start"), (p["start"] + F.length(p["written"])).alias("end")))
    attached = F.transform(
        F.filter("parts", lambda p: p["tokens"].isNotNull()),
        lambda p: F.struct(p["start"].alias("position"), p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens")),
    )
    row = F.struct("place", "segment", spans.alias("spans"), attached.alias("attached"))
    grouped = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    several = lambda name: F.flatten(F.filter(F.col(f"turns.{name}"), lambda x: x.isNotNull()))
    return grouped.select(
        "conv_id",
        F.array_join("turns.segment", "").alias("formatted"),
        several("spans").alias("loss_spans"),
        several("attached").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: role and text, placeholders left out."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, place: place > 0)

    def read(turn: Column) -> Column:
        halves = F.split(turn, r"<\|text\|>|<\|end\|>")
        text = F.regexp_replace(halves[1], r"<\|(image|audio|document)\|>", "")
        return F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were written."""
    part = lambda s: F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    return F.transform(loss_spans, lambda s: unescape(part(s)))


def _texts_joined(parts: Column) -> Column:
    """Neighbouring texts as one, so that no control string arises where two of them meet."""
    is_text = lambda p: ~F.coalesce(p["type"].isin(*PLACEHOLDERS), F.lit(False))
    text = lambda p: F.coalesce(p["text"], F.lit(""))

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(last.withField("text", F.concat(text(last), text(part)))))
        return F.when((F.size(done) > 0) & is_text(last) & is_text(part), longer).otherwise(F.concat(done, F.array(part)))

    return F.aggregate(parts, F.array().cast(f"array<{PART}>"), add)


def _visit(part: Column) -> Column:
    """Write one part out; parts that are not text get their number of tokens."""
    image = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    audio = F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND)
    document = (part["pages"] * DOCUMENT_TOKENS_PER_PAGE).cast("long")
    tokens = {"image": image, "audio": audio, "document": document}
    written, count = escape(F.coalesce(part["text"], F.lit(""))), F.lit(None).cast("long")
    for kind, placeholder in PLACEHOLDERS.items():
        written = F.when(part["type"] == kind, placeholder).otherwise(written)
        count = F.when(part["type"] == kind, F.greatest(F.coalesce(tokens[kind], F.lit(1)), F.lit(1))).otherwise(count)
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), written.alias("written"), count.alias("tokens"))


def _located(part: Column, place: Column) -> Column:
    """Where a part starts in the formatted conversation."""
    before = F.slice("parts", F.lit(1), place)
    start = F.aggregate(before, F.col("start"), lambda total, p: total + F.length(p["written"]))
    return F.struct(start.alias("start"), *(part[c].alias(c) for c in ("type", "ref", "written", "tokens")))
