"""Conversations as training examples, one for each reply.

Every assistant turn becomes an example: all turns before it are context, and
only the text of that reply is to be learned. Markers begin with ``<|``; where
a text has these characters itself, a backslash goes between them (and one more
where there already are some), so markers stay unique and texts come back
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def examples(conversations: DataFrame) -> DataFrame:
    """Examples of ``conversations(conv_id, turn, role, text)``.

    Result: ``conv_id``, ``example`` (from 1 in each conversation),
    ``formatted``, and the trainable part of it as ``loss_start`` and
    ``loss_chars`` in characters. Turns after the last reply come with all
    before them in a last example with nothing to learn, so each conversation's
    last example holds it whole. A null role or text counts as empty; turns of
    equal number, or without one, are ordered by role and text, and repeated
    rows stay. Rows without a conv_id form one conversation. Other columns are
    ignored. One example is one row, so a conversation must fit into memory.
    """
    plain = conversations.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said")
    )
    whole = plain.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    opened = F.transform("turns", lambda t: F.concat(F.lit(TURN), escaped(t.role), F.lit(TEXT)))
    texts = F.transform("turns", lambda t: escaped(t.text))
    is_end = lambda i: (F.get("turns", i - 1).role == ASSISTANT) | (i == F.size("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), is_end)
    parts = whole.select("conv_id", "turns", opened.alias("opened"), texts.alias("texts"), ends.alias("ends"))
    each = parts.select("conv_id", "turns", "opened", "texts", F.posexplode("ends").alias("place", "last"))
    before = F.zip_with(F.slice("opened", F.lit(1), F.col("last") - 1), F.slice("texts", F.lit(1), F.col("last") - 1), lambda o, t: F.concat(o, t, F.lit(END)))
    context = F.concat(F.array_join(before, ""), F.get("opened", F.col("last") - 1))
    reply = F.get("texts", F.col("last") - 1)
    learned = F.get("turns", F.col("last") - 1).role == ASSISTANT
    made = each.select("conv_id", (F.col("place") + 1).alias("example"), context.alias("context"), reply.alias("reply"), learned.alias("learned"))
    return made.select(
        "conv_id",
        "example",
        F.concat("context", "reply", F.lit(END)).alias("formatted"),
        F.length("context").alias("loss_start"),
        F.when(F.col("learned"), F.length("reply")).otherwise(0).alias("loss_chars"),
    )


def turns_of(formatted: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    pieces = F.split(formatted, r"\Q" + END + r"\E", -1)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescaped(F.substring(F.substring_index(p, TEXT, 1), len(TURN) + 1, 2**31 - 1)).alias("role"),
            unescaped(F.substring(p, F.length(F.substring_index(p, TEXT, 1)) + len(TEXT) + 1, F.lit(2**31 - 1))).alias("text"),
        ),
    )


def read_back(made: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read from their formatted text alone.

    Result: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, each
    with a line feed, turn by turn), ``loss_chars`` and ``loss_sha256`` (of all
    trainable text in order), ``formatted_chars`` (of all examples).
    """
    learned = unescaped(F.expr("substring(formatted, loss_start + 1, loss_chars)"))
    whole = made.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("last"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", learned.alias("text")))), lambda e: e.text), "").alias("learned"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    whole = whole.select("*", turns_of(F.col("last")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
