"""Chat formatting: conversations of typed content parts become training text with a loss mask.

A turn's content is a list of parts: text, image, audio or document. Text is copied with its
control strings escaped; every other part becomes a placeholder, in order, and leaves an
attachment record with its reference and the number of tokens the placeholder expands to.

A formatted turn reads ``<|im_start|>role<|im_sep|>content<|im_end|>``. All control strings begin
with ``<|``; inside roles and texts a backslash is put between these two characters (one more if
there are some already). Neighbouring text parts are joined first, and placeholders come from a
fixed list, so neither texts nor types can forge a border, and everything can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PART_TYPE = "array<struct<type:string,text:string,ref:string,units:int>>"
#: Tokens for each unit of a part: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 768}
#: Parts of any other type share one placeholder; their attachment records keep the type.
OTHER = "attachment"
_KINDS = "|".join([*TOKENS_PER_UNIT, OTHER])


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A plain text as a list of one text part (a null text is empty)."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))).cast(PART_TYPE)


def _content(parts: Column) -> Column:
    """Escaped texts and placeholders in order.

    While all parts are one string, to be escaped as a whole, a placeholder stands between the
    characters 1 and 2; a 1 in a text is told apart by a dot after it.
    """
    text = lambda p: F.coalesce(p["text"], F.lit(""))
    kind = lambda p: F.when(p["type"].isin(*TOKENS_PER_UNIT), p["type"]).otherwise(OTHER)
    mixed = F.array_join(F.transform(parts, lambda p: F.when(p["type"] == "text", F.replace(text(p), F.lit("\x01"), F.lit("\x01."))).otherwise(
        F.concat(F.lit("\x01"), kind(p), F.lit("\x02")))), "")
    placed = F.replace(F.regexp_replace(escape(mixed), f"\x01({_KINDS})\x02", "<|$1|>"), F.lit("\x01."), F.lit("\x01"))
    only_text = F.forall(parts, lambda p: p["type"].eqNullSafe("text"))
    return F.when(only_text, escape(F.array_join(F.transform(parts, text), ""))).otherwise(placed)


def _attachments(parts: Column) -> Column:
    cost = F.create_map(*[F.lit(x) for kv in TOKENS_PER_UNIT.items() for x in kv])
    record = lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                (F.coalesce(p["units"], F.lit(1)) * F.coalesce(cost[p["type"]], F.lit(1))).cast("long").alias("tokens"))
    return F.transform(F.filter(parts, lambda p: ~p["type"].eqNullSafe("text")), record)


def format_conversations(turns: DataFrame, parts: Column, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role") -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``segments``, ``attachments``, ``attachment_tokens``.

    ``segments`` is an array of ``(text, loss)``; its texts in order are the formatted
    conversation, and those with ``loss`` are what the model learns to write: the content of
    assistant turns. ``parts`` gives each row's content as an array of typed parts; null parts are
    no content, a null role is empty, a null ``conv_id`` is a conversation of its own. Turns with
    equal numbers are ordered by role and content, null numbers come first, repeated rows stay.
    Each turn is formatted before the shuffle; a conversation is one training text and so is
    built in one place.
    """
    parts = F.coalesce(parts, F.array().cast(PART_TYPE))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        _content(parts).alias("content"), _attachments(parts).alias("attachments")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("t", lambda t: F.array(
        piece(F.concat(F.lit(START), escape(t["role"]), F.lit(SEP)), F.lit(False)),
        piece(t["content"], t["role"] == "assistant"),
        piece(F.lit(END), F.lit(False)))))
    attachments = F.flatten(F.transform("t", lambda t: t["attachments"]))
    return grouped.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), segments.alias("segments"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda a, x: a + x["tokens"]).alias("attachment_tokens"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of ``(role, text)``, unescaped."""
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    inner = lambda t: F.split(F.substring_index(t, END, 1), r"<\|im_sep\|>", 2)
    return F.transform(turns, lambda t: F.struct(unescape(inner(t)[0]).alias("role"), unescape(inner(t)[1]).alias("text")))


def read_parts(formatted: Column) -> Column:
    """Read a formatted conversation back as typed content: an array of ``(role, parts)``.

    ``parts`` lists ``(type, text)`` in order; only texts have a text. A text that looks like a placeholder is a text.
    """
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    inner = lambda t: F.split(F.substring_index(t, END, 1), r"<\|im_sep\|>", 2)
    pieces = lambda t: F.filter(F.split(inner(t)[1], rf"(?=<\|(?:{_KINDS})\|>)|(?<=<\|(?:{_KINDS})\|>)"), lambda x: x != "")
    kind = lambda x: F.regexp_extract(x, rf"^<\|({_KINDS})\|>$", 1)
    part = lambda x: F.struct(F.when(kind(x) != "", kind(x)).otherwise("text").alias("type"), F.when(kind(x) == "", unescape(x)).alias("text"))
    return F.transform(turns, lambda t: F.struct(unescape(inner(t)[0]).alias("role"), F.transform(pieces(t), part).alias("parts")))
