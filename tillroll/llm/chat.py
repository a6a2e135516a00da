r"""Conversations as training text with a loss mask, by Spark expressions alone.

A conversation's turns are collected, sorted and cut into segments of text. Adjacent
turns of the same role form one message:

    <|turn:user|>Hello.<|next|>Are you there?<|end|>
    <|turn:assistant|>Yes.<|end|>

Only segments with an assistant's words count towards the loss. Control strings inside a
text or role are escaped with a backslash between their two characters (``<|`` becomes
``<\|``, and a text that already reads ``<\|`` gets one more backslash), so every text can
be read back exactly and no other text changes.

Null texts and roles count as empty. Turns are ordered by number (null first), those with
equal numbers by role and text; repeated rows are repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, NEXT, END = "<|turn:", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """No ``<|`` and no ``|>`` is left."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|"), r"\|(\\*)>", r"|$1\\>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\|(\\*)\\>", r"|$1>"), r"<(\\*)\\\|", r"<$1|")


def format_conversations(
    df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trained: str = "assistant"
) -> DataFrame:
    """One row for each conversation: its key and ``segments``, an array of (text, loss)
    whose texts joined are the formatted conversation."""
    plain = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
    turns = df.select(F.col(f"`{key}`").alias("key"), F.struct(F.col(f"`{turn}`").alias("turn"), plain(role).alias("role"), plain(text).alias("text")).alias("one"))
    sorted_turns = turns.groupBy("key").agg(F.sort_array(F.collect_list("one")).alias("turns"))

    def segments(one: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        head = F.when(before.eqNullSafe(one["role"]), F.lit("")).otherwise(F.concat(F.lit(TURN), escape(one["role"]), F.lit("|>")))
        tail = F.when(after.eqNullSafe(one["role"]), F.lit(NEXT)).otherwise(F.lit(END))
        part = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)), part(escape(one["text"]), one["role"] == trained), part(tail, F.lit(False)))

    return sorted_turns.select(F.col("key").alias(key), F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The text of a formatted conversation."""
    return F.array_join(F.col(segments)["text"], "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    messages = F.filter(F.split(text, r"<\|turn:"), lambda _, i: i > 0)

    def turns(message: Column) -> Column:
        # A message is its role, |>, and texts divided by NEXT up to END.
        role = F.substring_index(message, "|>", 1)
        body = F.substring(message, F.char_length(role) + 3, F.char_length(message) - F.char_length(role) - 2 - len(END))
        return F.transform(F.split(body, r"<\|next\|>"), lambda one: F.struct(unescape(role).alias("role"), unescape(one).alias("text")))

    return F.flatten(F.transform(messages, turns))


def loss_text(segments: str = "segments") -> Column:
    """All text that counts towards the loss, joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
