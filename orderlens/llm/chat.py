"""Formatting conversations for training, with typed content parts.

Only DataFrame functions are used. Every part of a turn becomes a piece of the output: text is
escaped, an image, audio clip or document leaves a placeholder where it stood, and is noted in
order with its reference and the tokens that it will take up. A turn reads

    <turn>role
    text</turn>

Inside texts and roles ``\\`` is written as ``\\b``, ``<`` as ``\\l`` (and a line break in a role
as ``\\n``), so no text can imitate a turn mark or placeholder, and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
#: Tokens for each unit of an attachment: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
PART = "struct<type: string, text: string, ref: string, units: int>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _piece(text: Column, learn: Column) -> Column:
    return F.struct(text.alias("text"), learn.alias("learn"))


def text_part(text: Column) -> Column:
    """One text part, for conversations without attachments."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units")))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", parts_col: str = "parts",
                         learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted``, ``loss_spans`` (start and length, in
    characters from 0, of the texts to learn: those of ``learn_role``) and ``attachments``
    (type, ref, tokens, in the order of their placeholders).

    ``parts_col`` is an array of ``PART``. A NULL text, role or array counts as empty; parts of
    an unknown type leave a placeholder of no tokens. Turns are ordered by ``turn_col``, then by
    role and parts, so equal turns and repeated rows give one result. NULL ids are one
    conversation. A conversation is one row of output and must fit into memory.
    """
    role = F.coalesce(role_col, F.lit(""))
    learn = role == learn_role
    parts = F.coalesce(parts_col, F.array().cast(f"array<{PART}>"))
    head = F.concat(F.lit(OPEN), F.replace(escape(role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    body = F.transform(parts, lambda p: F.when(
        p.type == "text", _piece(escape(F.coalesce(p.text, F.lit(""))), learn)).otherwise(
        _piece(F.concat(F.lit("<"), escape(F.coalesce(p.type, F.lit("unknown"))), F.lit(">")), F.lit(False))))
    pieces = F.concat(F.array(_piece(head, F.lit(False))), body,
                      F.array(_piece(F.lit(CLOSE), F.lit(False))))
    each = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    files = F.transform(F.filter(parts, lambda p: ~p.type.eqNullSafe("text")), lambda p: F.struct(
        p.type.alias("type"), p.ref.alias("ref"),
        F.coalesce(F.try_element_at(each, F.coalesce(p.type, F.lit(""))) * F.coalesce(p.units, F.lit(1)),
                   F.lit(0)).alias("tokens")))
    rows = turns.select(F.col(id_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), pieces.alias("pieces"),
        files.alias("files")).alias("row"))
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "id", F.flatten("rows.pieces").alias("pieces"), F.flatten("rows.files").alias("attachments"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    walked = F.aggregate("pieces", start, lambda seen, p: F.struct(
        (seen.at + F.length(p.text)).alias("at"),
        F.when(p.learn & (p.text != ""), F.concat(seen.spans, F.array(F.struct(
            seen.at.alias("start"), F.length(p.text).alias("length"))))).otherwise(seen.spans).alias("spans")),
        lambda seen: seen.spans)
    return whole.select(F.col("id").alias(id_col), F.array_join("pieces.text", "").alias("formatted"),
                        walked.alias("loss_spans"), "attachments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``; attachments
    show as their placeholders."""
    marked = F.split(formatted, CLOSE)
    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        text = F.substring(x, F.length(role) + 2, F.length(x))
        role = F.replace(F.substring(role, len(OPEN) + 1, F.length(role)), F.lit("\\n"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.transform(F.slice(marked, 1, F.size(marked) - 1), turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s.start + 1, s.length))), "")
