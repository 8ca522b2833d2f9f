"""Ids for rows that a change creates.

The platform database draws new page and tool ids at random.  A Spark plan may be
recomputed (a lost executor, a second action), and a page and the tool placed on it must
agree on the page id every time, so new ids are a hash of what the row is: its kind, its
parent's id and its title.  They have the same shape as the database's generated ids:
32 upper-case hexadecimal characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEP = "\u001f"


def stable_id(kind: str, *parts: Column) -> Column:
    """32 hex characters determined by ``kind`` and ``parts``; equal inputs give equal ids."""
    return F.upper(F.md5(F.concat_ws(_SEP, F.lit(kind), *[p.cast("string") for p in parts])))
