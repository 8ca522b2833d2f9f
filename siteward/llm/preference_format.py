"""Preference pairs as training text: one prompt and two completions.

A pair is a chosen and a rejected conversation.  Their longest common run of opening turns is the
prompt, which is rendered once.  The turns after it are the two completions.  Only the assistant's
turns in a completion are trained on.  The mask says from which character on: the role marker before the
answer isn't trained, the end marker after it is.

A text that spells out a marker can't end a turn, as every ``<|`` in it gets a second bar.

Turns stay separate rows, in order, so that a conversation of any length spreads over tasks:
joining ``text`` by ``turn`` gives the prompt or a completion.

A turn is one (role, text) at its number; repeated rows count once, and several different rows with
one number are compared as a set and ordered by role and text.  A NULL text is empty and a NULL role
is ``unknown``.  Rows without a pair or turn number are left out.  Two equal conversations give a
prompt without completions.  If one side has no further turns, it has no completion rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteward.llm.common import settled

SIDES = ("chosen", "rejected")
TRAINED_ROLE = "assistant"


def role_marker(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.regexp_replace(role, r"[<|>\s]", "_"), F.lit("|>\n"))


def render_turn(role: Column, text: Column) -> Column:
    """A turn between its role marker and an end marker."""
    return F.concat(role_marker(role), F.replace(text, F.lit("<|"), F.lit("<||")), F.lit("\n<|end|>\n"))


def common_turns(turns: DataFrame) -> DataFrame:
    """(pair_id, parted): the number of the first turn in which the two sides differ, else NULL."""
    side = {s: F.sum(F.when(F.col("side") == s, F.xxhash64("role", "text").cast("decimal(38,0)"))) for s in SIDES}
    count = {s: F.count_if(F.col("side") == s) for s in SIDES}
    differs = ~(side["chosen"].eqNullSafe(side["rejected"]) & (count["chosen"] == count["rejected"]))
    return (
        turns.groupBy("pair_id", "turn").agg(differs.alias("differs"))
        .groupBy("pair_id").agg(F.min(F.when(F.col("differs"), F.col("turn"))).alias("parted"))
    )


def format_preferences(turns: DataFrame) -> DataFrame:
    """Rows (pair_id, part, turn, role, text, trained, trained_from) from rows (pair_id, side, turn, role, text).

    ``side`` is ``chosen`` or ``rejected``; ``part`` is ``prompt``, ``chosen`` or ``rejected``.  ``trained_from`` is the
    first character of ``text`` to train on, or NULL if none is.
    """
    clean = turns.where(F.col("side").isin(*SIDES) & F.col("pair_id").isNotNull() & F.col("turn").isNotNull()).select(
        "pair_id", "side", "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    clean = settled(clean, "preference-turns")
    parted = settled(common_turns(clean), "preference-prefixes")
    in_prompt = F.col("parted").isNull() | (F.col("turn") < F.col("parted"))
    trained = ~in_prompt & (F.col("role") == TRAINED_ROLE)
    return (
        clean.join(parted, "pair_id")
        .where(~in_prompt | (F.col("side") == "chosen"))
        .select(
            "pair_id",
            F.when(in_prompt, "prompt").otherwise(F.col("side")).alias("part"),
            "turn",
            "role",
            render_turn(F.col("role"), F.col("text")).alias("text"),
            trained.alias("trained"),
            F.when(trained, F.length(role_marker(F.col("role")))).alias("trained_from"),
        )
    )
