"""Preference pairs for training: one shared prompt and two masked completions.

A pair is two conversations, one preferred. The turns that both begin with are rendered once as the
prompt; what follows in each is its completion, cut into pieces of which only the assistant's are
learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _turns(side: str):
    """The side's turns in order; rows repeated whole count once."""
    turns = F.sort_array(F.collect_list(F.when(F.col("side") == side, F.struct("turn", "role", "text"))))
    return turns.alias(side)


def _without_repeats(name: str):
    return F.filter(name, lambda x, i: (i == 0) | ~x.eqNullSafe(F.get(name, i - 1))).alias(name)


def _rendered(turn):
    """A turn between role and end marks; a null role or text is left empty."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def preference_pairs(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, n_common, prompt, chosen and rejected.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and text. The completions
    are lists of pieces (text, learn) that follow the prompt when joined; ``learn`` marks the
    assistant's. Turns are compared by role and text. Turns with the same number stand by role,
    then text, nulls first. Where one side goes on from the whole other, the other's completion is
    empty; so are both if the sides are alike, and the prompt is if a side is missing.
    """
    both = turns.groupBy("pair_id").agg(_turns("chosen"), _turns("rejected"))
    both = both.select("pair_id", _without_repeats("chosen"), _without_repeats("rejected"))
    same = lambda c, r: c["role"].eqNullSafe(r["role"]) & c["text"].eqNullSafe(r["text"])
    parted = F.transform("chosen", lambda c, i: F.when((i < F.size("rejected")) & same(c, F.get("rejected", i)), None).otherwise(i))
    counted = both.withColumn("n_common", F.coalesce(F.array_min(parted), F.size("chosen")))
    rest = lambda side: F.transform(
        F.filter(side, lambda _, i: i >= F.col("n_common")),
        lambda t: F.struct(_rendered(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn")))
    return counted.select(
        "pair_id", "n_common", F.array_join(F.transform(F.filter("chosen", lambda _, i: i < F.col("n_common")), _rendered), "").alias("prompt"),
        rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
