"""Preference pairs as training text: one shared prompt and two masked completions.

A pair holds a chosen and a rejected conversation that begin alike. Their longest common
prefix of turns is rendered once as the prompt. What follows is rendered as two completions,
each with the character spans that a loss should count: the assistant's own words and the
mark that ends them, not the headers and not what others say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.native_words import let

HEAD, BODY, END = "<|", "|>\n", "<|end|>\n"


def _turns(side: str) -> Column:
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = F.array_sort(F.collect_set(F.when(F.col("side") == side, turn)))
    return F.transform(rows, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(HEAD), turn["role"], F.lit(BODY))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(END))), "")


def _after(turns: str, shared: str) -> Column:
    return F.slice(F.col(turns), F.col(shared) + 1, F.greatest(F.size(turns) - F.col(shared), F.lit(0)))


def _loss_spans(turns: Column) -> Column:
    """(start, end) of every assistant turn's text and end mark in the rendered turns."""

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn))
        end = begin + F.length(turn["text"]) + len(END)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        own = F.when(turn["role"] == "assistant", span).otherwise(F.slice(span, 1, 0))
        return F.struct(end.alias("at"), F.concat(state["spans"], own).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from rows (pair_id, side, turn, role, text), ``side`` being
    'chosen' or 'rejected': pair_id, shared_turns, prompt, chosen, chosen_spans, rejected,
    rejected_spans. Spans are character offsets (end exclusive) into their completion.

    Turns are ordered by number, then role and text; repeated rows count once. A missing role
    is a user's, a missing text is empty. A side without turns, or one that the other
    continues, has an empty completion. Rows without a pair_id or a side are left out, other
    columns are ignored.
    """
    sides = turns.filter(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected"))
    pairs = sides.groupBy("pair_id").agg(_turns("chosen").alias("c"), _turns("rejected").alias("r"))
    differs = F.transform(F.arrays_zip("c", "r"), lambda t: ~t["c"].eqNullSafe(t["r"]))
    first = let(differs, lambda d: F.when(F.array_contains(d, True), F.array_position(d, True) - 1).otherwise(F.size(d)))
    cut = pairs.withColumn("shared_turns", first.cast("int"))
    chosen, rejected = _after("c", "shared_turns"), _after("r", "shared_turns")
    return cut.select(
        "pair_id",
        "shared_turns",
        _rendered(F.slice("c", F.lit(1), F.col("shared_turns"))).alias("prompt"),
        _rendered(chosen).alias("chosen"),
        _loss_spans(chosen).alias("chosen_spans"),
        _rendered(rejected).alias("rejected"),
        _loss_spans(rejected).alias("rejected_spans"),
    )
