"""Chat formatting with Spark expressions only.

A conversation becomes one training text:

    <|begin|><|user|>question<|end|><|assistant|>first part<|next|>second part<|end|>

Its turns are collected, sorted and merged where neighbours have the same role; ``<|next|>``
keeps the border between merged turns, so nothing is lost. Control strings inside roles and
texts are escaped (``&`` becomes ``&amp;``; the first character of a control string becomes
``&lt;`` or ``&#91;``, and ``|>`` in a role becomes ``|&gt;``), and reading back undoes that. The loss mask is a list of byte ranges
of the formatted text that hold assistant texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, NEXT, END = "<|begin|>", "<|next|>", "<|end|>"
LEARNT_ROLE = "assistant"
# Control strings of this and other common templates: <|...|>, <s>, </s>, [INST], [/INST].
_ANGLE = r"<(?=\||/?s>)"
_SQUARE = r"\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings; null is empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;"))
    return F.regexp_replace(F.regexp_replace(text, _ANGLE, "&lt;"), _SQUARE, "&#91;")


def unescape(text: Column) -> Column:
    for mark, plain in (("&lt;", "<"), ("&gt;", ">"), ("&#91;", "[")):
        text = F.replace(text, F.lit(mark), F.lit(plain))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: ``formatted`` text and ``loss_spans`` (first byte from 0, bytes).

    ``turns`` has conv_id, turn, role and text. Rows are ordered by turn, then role and text,
    so ties and repeated rows have a fixed place; nulls come first. A null role is an empty
    one and a null text an empty text. Rows with a null conv_id form one conversation.
    """
    turn = F.struct(
        F.col("turn"), F.replace(escape(F.col("role")), F.lit("|>"), F.lit("|&gt;")).alias("role"), escape(F.col("text")).alias("text"))
    sorted_ = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # A piece is a text with the marks before it: none of them are part of the loss.
    pieces = F.transform("turns", lambda t, i: F.struct(
        F.when(i == 0, F.concat(F.lit(BEGIN + "<|"), t["role"], F.lit("|>")))
        .when(F.get("turns", i - 1)["role"] == t["role"], F.lit(NEXT))
        .otherwise(F.concat(F.lit(END + "<|"), t["role"], F.lit("|>"))).alias("mark"),
        t["text"].alias("text"), (t["role"] == LEARNT_ROLE).alias("learnt")))
    placed = sorted_.select("conv_id", pieces.alias("pieces"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr("cast(array() as array<struct<start:bigint,bytes:bigint>>)").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.octet_length(piece["mark"])
        size = F.octet_length(piece["text"]).cast("bigint")
        span = F.array(F.struct(begin.alias("start"), size.alias("bytes")))
        return F.struct((begin + size).alias("at"), F.when(piece["learnt"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return placed.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(END)).alias("formatted"),
        F.aggregate("pieces", start, step, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """array<struct<role,text>> of the turns in a formatted text, merged ones apart again."""
    body = F.substring(formatted, len(BEGIN) + 1, 2**31 - 1)
    blocks = F.slice(F.split(body, r"<\|end\|>"), 1, F.size(F.split(body, r"<\|end\|>")) - 1)

    def turns_of(block: Column) -> Column:
        close = F.locate("|>", block)
        role = unescape(block.substr(F.lit(3), close - 3))
        texts = F.split(block.substr(close + 2, F.length(block)), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, with nothing between."""
    raw = F.encode(formatted, "UTF-8")
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.decode(F.substring(raw, (s["start"] + 1).cast("int"), s["bytes"].cast("int")), "UTF-8"))), "")
