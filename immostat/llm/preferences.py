"""Preference pairs for training: one prompt, two completions, each with its loss mask.

Two conversations that begin alike are rendered once up to where they part. What follows in each is its
completion; only the assistant's words and the mark that ends them are learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is written as start mark, role, line break, text, end mark.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def _clean(turns: Column) -> Column:
    """The turns with text as strings; a null array is empty, null turns are left out."""
    present = F.filter(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), lambda t: t.isNotNull())
    return F.transform(
        present,
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(TURN_END))


def render(turns: Column) -> Column:
    """The turns as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def common_turns(one: Column, other: Column) -> Column:
    """Length of the longest prefix of equal turns."""
    shorter = F.least(F.size(one), F.size(other))
    same = F.zip_with(F.slice(one, F.lit(1), shorter), F.slice(other, F.lit(1), shorter), lambda a, b: a == b)
    parted = F.array_position(same, F.lit(False)).cast("int")
    return F.when(parted > 0, parted - 1).otherwise(shorter)


def learned_spans(turns: Column) -> Column:
    """Character spans of the rendered turns that count for the loss: start and stop of each."""
    parts = F.transform(
        turns,
        lambda t: F.struct(
            F.length(_head(t)).cast("long").alias("head"),
            F.length(_body(t)).cast("long").alias("body"),
            (t["role"] == LEARNED_ROLE).alias("learned"),
        ),
    )
    span = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    state = F.struct(F.lit(0).cast("long").alias("at"), span.alias("spans"))

    def add(held: Column, part: Column) -> Column:
        start = held["at"] + part["head"]
        found = F.array(F.struct(start.alias("start"), (start + part["body"]).alias("stop")))
        return F.struct(
            (start + part["body"]).alias("at"),
            F.when(part["learned"], F.concat(held["spans"], found)).otherwise(held["spans"]).alias("spans"),
        )

    return F.aggregate(parts, state, add, lambda held: held["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """Render each pair of conversations: prompt, two completions, two masks, and whether it can be learned.

    ``pairs`` has an id and ``chosen`` and ``rejected``, arrays of turns (role, text). The prompt is
    their longest common prefix of turns; where one conversation continues the other, or both are equal,
    a completion is empty. A null conversation is empty; null turns are left out, and null roles and
    texts are empty strings. ``usable`` is false where either completion has nothing to learn.
    """
    turns = pairs.select(
        pairs[id_col].alias("pair_id"), _clean(pairs["chosen"]).alias("chosen"), _clean(pairs["rejected"]).alias("rejected")
    ).withColumn("shared", common_turns(F.col("chosen"), F.col("rejected")))
    rest = {name: F.slice(name, F.col("shared") + 1, F.greatest(F.size(name), F.lit(1))) for name in ("chosen", "rejected")}
    parted = turns.select(
        "pair_id",
        F.col("shared").alias("prompt_turns"),
        render(F.slice("chosen", F.lit(1), F.col("shared"))).alias("prompt"),
        *[rest[name].alias(name) for name in rest],
    )
    return parted.select(
        "pair_id", "prompt_turns", "prompt",
        *[f(F.col(name)).alias(f"{name}{suffix}") for name in rest for f, suffix in ((render, ""), (learned_spans, "_spans"))],
        ((F.size(learned_spans(F.col("chosen"))) > 0) & (F.size(learned_spans(F.col("rejected"))) > 0)).alias("usable"),
    )
