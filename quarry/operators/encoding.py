"""Integer level codes for text features, learned from training rows.

Codes run from 1 in order of first appearance, where "first" follows explicit order
columns (a DataFrame has no row order of its own).  A null is a level like any
other; a value never seen in training gets ``unseen_code``.  The fitted codes are a
small model (one entry per level), collected once and applied as literal maps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_appearance_codes(df: DataFrame, columns: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per (feature, level_text) with ``code`` 1..k by first appearance.

    The text columns are unpivoted, reduced to one row per level with its earliest
    order key (partial aggregation keeps a frequent level cheap), then numbered
    within each feature; that window sees one row per level.
    """
    order_key = F.struct(*[F.col(c) for c in order_cols])
    long = df.select(
        order_key.alias("_o"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level_text"))
                            for c in columns])).alias("_f"),
    ).select("_f.feature", "_f.level_text", "_o")
    first = long.groupBy("feature", "level_text").agg(F.min("_o").alias("_first"))
    w = Window.partitionBy("feature").orderBy(F.col("_first"), F.col("level_text").asc_nulls_first())
    return first.select("feature", "level_text", F.row_number().over(w).cast("int").alias("code"))


def collect_codes(codes: DataFrame) -> dict[str, dict[str | None, int]]:
    """The fitted codes as ``{feature: {level: code}}`` (bounded by the number of levels)."""
    out: dict[str, dict[str | None, int]] = {}
    for r in codes.collect():
        out.setdefault(r["feature"], {})[r["level_text"]] = int(r["code"])
    return out


def code_column(c: str | Column, levels: dict[str | None, int], unseen_code: int = -1) -> Column:
    """Replace a text value by its code; unseen values get ``unseen_code``."""
    x = F.col(c) if isinstance(c, str) else c
    pairs: list[Column] = []
    for k, v in levels.items():
        if k is not None:
            pairs += [F.lit(k), F.lit(v)]
    known = F.try_element_at(F.create_map(*pairs), x.cast("string")) if pairs else F.lit(None)
    null_code = levels.get(None, unseen_code)
    return F.when(x.isNull(), F.lit(null_code)).otherwise(F.coalesce(known, F.lit(unseen_code))).cast("int")


def apply_codes(df: DataFrame, codes: dict[str, dict[str | None, int]], unseen_code: int = -1) -> DataFrame:
    """Replace every coded text column of ``df`` by its integer code."""
    return df.withColumns({c: code_column(c, lv, unseen_code) for c, lv in codes.items() if c in df.columns})
