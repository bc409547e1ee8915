"""Chat training examples: one for every assistant turn, with all turns before it as context.

A turn is written ``### role: text</turn>`` and a line break. Control strings inside a
role or text are escaped with a backslash, so a text can hold anything, turn marks and
backslashes included, and is read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, END = "### ", "</turn>\n"
TRAINED_ROLE = "assistant"
# Control strings and what stands for them in a text; a backslash itself is doubled first.
ESCAPES = {"###": "\\h", "</turn>": "\\e", ":": "\\c"}


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given: single backslashes start a code, double ones are one."""

    def plain(part: Column) -> Column:
        for text, code in ESCAPES.items():
            part = F.replace(part, F.lit(code), F.lit(text))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")


def training_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, formatted, loss_start, loss_chars, complete) from (conv_id, turn, role, text).

    Example n ends with the n-th assistant turn of its conversation; the loss mask covers
    the ``loss_chars`` characters of that reply from offset ``loss_start`` on, nothing else.
    Turns after the last reply, or a conversation without one, give a last example with an
    empty mask, so ``complete`` marks one example per conversation that has all its turns.

    Rows go by turn, nulls first, then by role and text; repeated rows are turns of their
    own, and a null role or text is empty. Rows with a null ``conv_id`` form one
    conversation. Every example repeats its context, so the output grows with the square
    of a conversation's length; other conversations are not held up by a long one.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = whole.select(
        "conv_id", F.size("turns").alias("n"),
        F.transform("turns", lambda t: t["role"] == TRAINED_ROLE).alias("trained"),
        F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("sizes"),
        F.transform("turns", lambda t: F.concat(
            F.lit(OPEN), escape(t["role"]), F.lit(": "), escape(t["text"]), F.lit(END))).alias("marked"))
    ends = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: F.element_at("trained", i) | (i == F.col("n")))
    each = written.select("*", F.posexplode(ends).alias("example", "end"))
    mask = F.when(F.element_at("trained", F.col("end")), F.element_at("sizes", F.col("end"))).otherwise(0)
    joined = each.select(
        "conv_id", "example", F.array_join(F.slice("marked", F.lit(1), F.col("end")), "").alias("formatted"),
        mask.alias("loss_chars"), (F.col("end") == F.col("n")).alias("complete"))
    return joined.select(
        "conv_id", "example", "formatted",
        (F.length("formatted") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars", "complete")


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) structs, read back from a formatted example."""
    marked = F.filter(F.split(formatted, END, -1), lambda t: t != "")

    def turn(t: Column) -> Column:
        cut = F.instr(t, ": ")
        role = F.substring(t, F.lit(len(OPEN) + 1), cut - len(OPEN) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(t, cut + 2, F.length(t))).alias("text"))

    return F.transform(marked, turn)


def read_loss(formatted: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The trainable text of an example, as it was before escaping."""
    return unescape(F.substring(formatted, loss_start + 1, loss_chars))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from examples.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` all trainable texts in order. ``formatted_chars`` adds up all examples.
    """
    turns = read_turns(F.col("formatted"))
    read = examples.select(
        "conv_id", "example", F.length("formatted").alias("chars"),
        read_loss(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")).alias("loss"),
        F.when(F.col("complete"), turns).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    found = read.select(
        "conv_id", "example", "chars", "loss", F.size("turns").cast("long").alias("n"),
        F.sha2(lines.cast("binary"), 256).alias("digest"))
    losses = F.array_sort(F.collect_list(F.struct("example", "loss")))
    gathered = found.groupBy("conv_id").agg(
        F.max("n").alias("n_turns"), F.max("digest").alias("turns_sha256"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(losses, lambda x: x["loss"]), "").alias("loss"))
    return gathered.select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
