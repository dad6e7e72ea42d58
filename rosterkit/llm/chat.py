"""Formats conversations for training, marking turns and the text that counts for the loss.

The template writes each run of turns by one role as a block::

    <|im_start|>ROLE
    TEXT<|im_sep|>TEXT<|im_end|>

``<|im_sep|>`` keeps apart adjacent turns that the same role spoke, so merging
them loses nothing. Texts and roles may contain control strings themselves: a
``<`` followed by bars gets one more bar, so no escaped text can hold ``<|``
followed by anything but a bar, and reading it back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Makes control strings inside a text harmless; ``unescape`` undoes it."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``formatted``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Rows are ordered by turn, then role and text, so repeated rows and ties keep
    a fixed order; a null turn comes first and null roles and texts count as
    empty. ``segments`` are the pieces of the formatted text in order, each with
    ``in_loss``: true for exactly the texts of ``trained_role``. ``formatted``
    is their concatenation. An empty table gives no rows.

    A conversation is one value of the result, so its turns meet in one task;
    texts are shuffled once and every step over them is linear in their length.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    collected = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("turn").alias("turn"), role.alias("role"), text.alias("text")))).alias("t"))

    def pieces(turn: Column, i: Column) -> Column:
        same = lambda other: F.coalesce(F.get("t", other)["role"] == turn["role"], F.lit(False))
        opening = F.when(same(i - 1), F.lit(SEPARATOR)).otherwise(F.concat(F.lit(START), escape(turn["role"]), F.lit("\n")))
        closing = F.when(same(i + 1), F.lit("")).otherwise(F.lit(END + "\n"))
        piece = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
        return F.array(piece(opening, F.lit(False)),
                       piece(escape(turn["text"]), turn["role"] == trained_role),
                       piece(closing, F.lit(False)))

    return (
        collected.select("conv_id", F.flatten(F.transform("t", pieces)).alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)``, unescaped.

    A role that contains a line break can't be told from its text and reads back
    cut at the break; ``format_conversations`` accepts it all the same.
    """
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.substr(block, F.length(role) + 2)
        name = unescape(F.substr(role, F.lit(len(START) + 1)))
        return F.transform(F.split(texts, r"<\|im_sep\|>"),
                           lambda t: F.struct(name.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def describe_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the output.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss.
    """
    read = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), ""))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
