"""Known logins that an unknown one is probably a misspelling of.

Two strings are at most k edits apart only if deleting up to k characters from each can make them equal.  Each login is
therefore indexed under all strings that such deletions leave, and two logins are compared only if they share one.  The
index grows with the number of logins and, for two edits, with the square of their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _without_one(text: Column) -> Column:
    """All strings that deleting one character leaves."""
    def without(i: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))

    # An empty text has no character to delete, and a sequence from 1 to 0 would count down.
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), without)).otherwise(
        F.array().cast("array<string>")
    )


def _neighbourhood(frame: DataFrame, column: str, edits: int) -> DataFrame:
    """``(column, left)``: each distinct value with every string that at most ``edits`` deletions leave.

    Repeated strings are dropped within each row, so that a task never holds those of all its rows.
    """
    left = every = F.array(column)
    for _ in range(edits):
        left = F.array_distinct(F.flatten(F.transform(left, _without_one)))
        every = F.concat(every, left)
    return frame.select(column, F.explode(every).alias("left"))


def suggest_corrections(logins: DataFrame, users: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``(login, eid, distance)``: each login that no user has, with every eid at most ``edits`` characters off.

    Characters are inserted, deleted or replaced; case and blanks matter.
    """
    known = users.select("eid").where("eid IS NOT NULL").distinct()
    unknown = logins.select("login").where("login IS NOT NULL").distinct()
    unknown = unknown.join(known, unknown.login == known.eid, "left_anti")
    shared = _neighbourhood(unknown, "login", edits).join(_neighbourhood(known, "eid", edits), "left")
    pairs = shared.select("login", "eid", F.levenshtein("login", "eid").alias("distance"))
    return pairs.where(F.col("distance") <= edits).distinct()
