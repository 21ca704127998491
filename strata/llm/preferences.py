"""Preference pairs as one prompt and two masked completions.

A pair holds a chosen and a rejected conversation. The turns that both start
with are rendered once, as the prompt; what follows is rendered for each side.
Only what the assistant says in a completion is to be learned, so each
completion comes with the character ranges of its assistant turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|", "|>"


def _plain(value: Column) -> Column:
    """Text in which no turn marker can start."""
    return F.replace(F.coalesce(value, F.lit("")), F.lit(START), F.lit("< |"))


def render_turn(turn: Column) -> Column:
    return F.concat(F.lit(START), _plain(turn["role"]), F.lit(f"{END}\n"), _plain(turn["text"]), F.lit(f"{START}end{END}\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, render_turn), "")


def _learned(turns: Column) -> Column:
    """Start and end, in the rendered text, of what the assistant says, its end marker included."""
    header = F.length(F.lit(f"{START}assistant{END}\n"))
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("ranges"))

    def step(so_far: Column, turn: Column) -> Column:
        end = so_far["at"] + F.length(render_turn(turn))
        own = F.array(F.struct((so_far["at"] + header).alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(so_far["ranges"], own))
                        .otherwise(so_far["ranges"]).alias("ranges"))

    return F.aggregate(turns, empty, step, lambda s: s["ranges"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair of ``turns`` (pair_id, side, turn, role, text).

    ``side`` is ``chosen`` or ``rejected``; other rows are ignored. Returns
    pair_id, prompt, n_prompt_turns, chosen, chosen_learned, rejected and
    rejected_learned. Turns are taken in order of number, then role and text,
    and compared by role and text with nulls equal; rows repeated on a side
    count once. A null text renders as empty. A pair with one side only has an
    empty prompt and an empty completion for the other; equal sides are all
    prompt. Rows without a pair_id have no partner: each is a pair of its own.
    """
    def side(name: str) -> Column:
        own = F.when(F.col("side") == name, F.struct("turn", "role", "text"))
        said = F.transform(F.array_sort(F.collect_set(own)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
        return said.alias(name)

    alone = F.when(F.col("pair_id").isNull(), F.xxhash64("side", "turn", "role", "text"))
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id", alone.alias("alone")).agg(side("chosen"), side("rejected"))
    shortest = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("n_prompt_turns", F.when(first_other > 0, first_other - 1).otherwise(shortest))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("n_prompt_turns") + 1, F.size(name))

    return pairs.select(
        "pair_id", _rendered(F.slice("chosen", F.lit(1), F.col("n_prompt_turns"))).alias("prompt"), "n_prompt_turns",
        _rendered(rest("chosen")).alias("chosen"), _learned(rest("chosen")).alias("chosen_learned"),
        _rendered(rest("rejected")).alias("rejected"), _learned(rest("rejected")).alias("rejected_learned"))
