"""Chat turns as one marked-up training string per conversation, and back.

Turns are collected and sorted, adjacent turns of one role share a block, and the pieces are joined, all in
Spark expressions. The template is::

    <|turn user|>first text<|same|>next text of the same role<|turn assistant|>answer<|end|>

Control strings inside texts and roles are escaped with a backslash and a number, so texts cannot forge a
turn and ``read_turns`` gives back exactly what went in. The loss mask covers assistant texts, not markup.

Defined results: null texts and roles are empty strings; null turns sort first, equal turns by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Strings with a meaning in this template or in other common ones, which no text may contain unescaped.
CONTROL = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\0."))
    for i, control in enumerate(CONTROL, 1):
        text = F.replace(text, F.lit(control), F.lit(f"\\{i}."))
    return text


def unescape(text: Column) -> Column:
    for i, control in enumerate(CONTROL, 1):
        text = F.replace(text, F.lit(f"\\{i}."), F.lit(control))
    return F.replace(text, F.lit("\\0."), F.lit("\\"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """``conv_id, formatted, segments``; segments are ``struct<text, loss>`` and add up to ``formatted``."""
    own = turns.select(F.col(conversation).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"))
    listed = own.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        joins = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        mark = F.when(joins, F.lit("<|same|>")).otherwise(F.concat(F.lit("<|turn "), escape(t["role"]), F.lit("|>")))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == TRAINED_ROLE).alias("loss")))

    end = F.array(F.struct(F.lit("<|end|>").alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("turns", pieces)), end)
    return listed.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``."""
    body = F.substring(formatted, F.lit(1), F.length(formatted) - len("<|end|>"))
    blocks = F.split(body, r"<\|turn ", -1)

    def texts(block: Column) -> Column:
        role = F.substring_index(block, "|>", 1)
        rest = F.substring(block, F.length(role) + 3, F.length(block))
        return F.transform(F.split(rest, r"<\|same\|>", -1),
                           lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), texts))


def digest(formatted: DataFrame) -> DataFrame:
    """Checksums of what a reader gets back from formatted conversations: all turns, and the trained text."""
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
