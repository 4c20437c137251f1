"""Chat formatting: one training text per conversation, with a loss mask.

A message's content is a list of typed parts. Text parts are written out, with the characters that could form a
control string escaped; image, audio and document parts become placeholders in their order, and a list tells what
each refers to and how many tokens it will expand to. Everything runs as column expressions.

A turn is written ``<turn role>content</turn>``. In roles and texts ``&``, ``<`` and ``>`` are written as ``&amp;``,
``&lt;`` and ``&gt;``, so no text can open or close a turn or look like a placeholder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

#: A message's content: ``amount`` counts an image's tiles, an audio's seconds or a document's pages.
PARTS = "array<struct<type:string,text:string,ref:string,amount:long>>"
#: Tokens that one unit of each attachment expands to.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}


def escape(text: Column) -> Column:
    """Write a text without ``<`` and ``>``; ``unescape`` gives it back."""
    for sign, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(sign), F.lit(name))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for sign, name in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(name), F.lit(sign))
    return text


def text_part(text: Column) -> Column:
    """Content that is one text; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("amount"))).cast(PARTS)


def flatten(parts: Column) -> Column:
    """The text of a message's content; a part of unknown type counts as text, a null part as nothing."""
    written = F.transform(parts, lambda p: F.when(p["type"].isin(*UNIT_TOKENS), F.concat(F.lit("<"), p["type"], F.lit("/>"))).otherwise(escape(F.coalesce(p["text"], F.lit("")))))
    return F.coalesce(F.array_join(written, ""), F.lit(""))


def attachments(parts: Column, unit_tokens: Mapping[str, int] = UNIT_TOKENS) -> Column:
    """What a message's placeholders stand for, in their order: ``type``, ``ref`` and ``tokens``."""
    units = F.create_map(*(F.lit(x) for pair in unit_tokens.items() for x in pair))
    found = F.filter(F.coalesce(parts, F.array().cast(PARTS)), lambda p: F.coalesce(p["type"].isin(*unit_tokens), F.lit(False)))
    return F.transform(found, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), (F.coalesce(p["amount"], F.lit(1)) * F.try_element_at(units, p["type"])).cast("long").alias("tokens")))


def format_chats(messages: DataFrame, learn_from: Sequence[str] = ("assistant",)) -> DataFrame:
    """Format conversations given as ``conv_id``, ``turn``, ``role`` and ``parts`` (of type ``PARTS``).

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss_spans`` (start and length, in UTF-8 bytes of
    ``formatted``, of the content of turns whose role is in ``learn_from``) and ``attachments``. Turns go by
    number, null first; turns with one number by role and content, repeated ones as often as they come. A null
    role counts as empty. Other columns are ignored.
    """
    rows = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), flatten(F.col("parts")).alias("content"), attachments(F.col("parts")).alias("attached"))
    rows = rows.withColumn("head", F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))).withColumn("piece", F.concat("head", "content", F.lit("</turn>")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("end", F.sum(F.octet_length("piece").cast("long")).over(before))
    start = F.col("end") - F.octet_length("piece") + F.octet_length("head")
    span = F.when(F.col("role").isin(*learn_from), F.struct(start.alias("start"), F.octet_length("content").cast("long").alias("length")))
    turns = F.array_sort(F.collect_list(F.struct("end", "piece", span.alias("span"), "attached")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"), F.flatten("turns.attached").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Roles and escaped contents of a formatted conversation, as an array of structs."""
    pieces = F.filter(F.split(formatted, "</turn>"), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(unescape(F.substring_index(F.substr(x, F.lit(7)), ">", 1)).alias("role"), F.substr(x, F.instr(x, ">") + 1).alias("content")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text that a conversation is learned from, unescaped."""
    data = formatted.cast("binary")
    return unescape(F.array_join(F.transform(loss_spans, lambda s: F.decode(F.substring(data, (s["start"] + 1).cast("int"), s["length"].cast("int")), "UTF-8")), ""))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format text-only conversations and read them back: counts and checksums of turns and learned text.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    chats = format_chats(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    lines = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), unescape(t["content"]), F.lit("\n"))), "")
    loss = read_loss_text(F.col("formatted"), F.col("loss_spans"))
    return chats.select(
        "conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
