"""Conversations as single training texts, with the parts that a model should learn from.

A conversation's turns are sorted, neighbouring turns of one role are merged,
and each merged group is written as ``<s>role<text>first text<text>second
text</s>``.  A text that holds one of these marks gets a backslash inside it,
which reading takes out again, so any text survives and none can pose as a turn.
Everything is plain Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<s>", "<text>", "</s>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?s>|text>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The text as it was before formatting."""
    return F.regexp_replace(text, r"<\\(\\*)(/?s>|text>)", "<$1$2")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _merged(turns: Column) -> Column:
    """The sorted ``turns`` cut where the role changes: one array of turns per group."""

    def cut(turns: Column, starts: Column) -> Column:
        return F.transform(starts, lambda start, k: F.slice(
            turns, start, F.coalesce(F.get(starts, k + 1), F.size(turns) + 1) - start
        ))

    def changes(turns: Column) -> Column:
        return F.filter(
            F.sequence(F.lit(1), F.size(turns)),
            lambda i: ~F.get(turns, i - 1)["role"].eqNullSafe(F.get(turns, i - 2)["role"]),
        )

    return _let(turns, lambda t: _let(changes(t), lambda starts: cut(t, starts)))


def _part(text: Column, learn: Column) -> Column:
    return F.struct(text.alias("text"), learn.alias("learn"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row ``(conv_id, formatted, parts)`` for each conversation in ``turns (conv_id, turn, role, text)``.

    ``parts`` is ``formatted`` cut into pieces ``(text, learn)``; ``learn`` is
    true for the texts of ``learned_role`` alone, so a tokenizer that takes the
    pieces in turn gets an exact loss mask.  Turns are ordered by ``turn``,
    then role and text; a null turn comes first, null roles and texts are
    empty, and repeated rows are repeated turns.  Rows with a null ``conv_id``
    are one conversation.  Other columns are ignored, and an empty table gives no
    rows.  A conversation is one row, so it must fit in a task's memory.
    """
    entry = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("turns"))

    def write(group: Column) -> Column:
        role = group[0]["role"]
        texts = F.transform(group, lambda t: F.array(
            _part(F.lit(TEXT), F.lit(False)), _part(_escape(t["text"]), role == learned_role)
        ))
        opening = _part(F.concat(F.lit(START), _escape(role)), F.lit(False))
        return F.concat(F.array(opening), F.flatten(texts), F.array(_part(F.lit(END), F.lit(False))))

    parts = collected.select("conv_id", F.flatten(F.transform(_merged(F.col("turns")), write)).alias("parts"))
    return parts.select("conv_id", F.array_join("parts.text", "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, merged ones apart again."""
    groups = F.filter(F.split(formatted, END, -1), lambda g: g != "")

    def turns(group: Column) -> Column:
        return _let(F.split(F.substring(group, len(START) + 1, 2**31 - 1), TEXT, -1), lambda pieces: F.transform(
            F.slice(pieces, F.lit(2), F.size(pieces) - 1),
            lambda text: F.struct(unescape(pieces[0]).alias("role"), unescape(text).alias("text")),
        ))

    return F.flatten(F.transform(groups, turns))


def learned_text(parts: Column) -> Column:
    """All text that the model learns from, as it was before formatting."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["learn"]), lambda p: unescape(p["text"])), "")
