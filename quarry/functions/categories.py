"""Ordered categories as a text label plus an integer rank.

Comparing ordered levels as text is wrong ('2' >= '10' and '50-99' >= '1000-4999'
are both true as strings), so every comparison and sort goes through the rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def level_rank(c: str | Column, levels: Sequence[str]) -> Column:
    """1-based position of the value in ``levels`` (lowest first); null if absent or null."""
    x = F.col(c) if isinstance(c, str) else c
    arr = F.array(*[F.lit(v) for v in levels])
    return F.nullif(F.array_position(arr, x), F.lit(0)).cast("int")


def ordered_label(c: str | Column, levels: Sequence[str]) -> Column:
    """The value itself when it is one of ``levels``, otherwise null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(level_rank(x, levels).isNotNull(), x)
