"""Training shards that all have the mixture of the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.ranks import group_key, ranked
from quarry.operators.sampling import row_hash, uniform

#: Parts that each source, and then the whole order, is cut into for ranking (a power of two).
PARTS = 1 << 14


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot``, the row's place from 0 in its shard.

    The rows of each source are shuffled by a seeded hash of their content and get
    fractional ranks, evenly spread from 0 to 1.  All rows are then put in the order of
    these ranks and cut into shards whose row counts differ by one at most.  So every
    shard has the same share of each source, give or take a row or two, and its slots
    mix the sources evenly.  A source's ranks start at a seeded offset, which spreads
    small sources over the shards too.

    Rows without a source are a source of their own.  Rows that are equal in all columns
    get different slots; which gets which makes no difference.  The result depends on the
    rows and the seed only, not on their order or partitions.  An empty table gives an
    empty result.  Columns named ``shard`` or ``slot`` are replaced.
    """
    columns = {name: F.col(f"`{name}`") for name in rows.columns if name not in ("shard", "slot")}
    hashes = [row_hash(seed + i, list(columns.values())) for i in (0, 1)]
    shuffled = rows.select(
        F.struct(*columns.values()).alias("row"), group_key(f"`{source}`").alias("source"),
        hashes[0].alias("hash"), hashes[1].alias("tie"),
        F.shiftrightunsigned(hashes[0], 65 - PARTS.bit_length()).cast("int").alias("part"))
    own = ranked(shuffled, ["source"], "part", ["hash", "tie"])
    place = (F.col("rank") + uniform(seed, ["source"])) / F.col("size")
    placed = own.select("row", "source", place.alias("place"), F.floor(place * PARTS).cast("int").alias("part"),
                        F.lit(0).alias("whole"))
    line = ranked(placed, ["whole"], "part", ["place", "source"])
    shard = F.floor(F.expr(f"rank * {shards} div size")).cast("int")
    return line.withColumn("shard", shard).select(
        "row.*", "shard", F.expr(f"rank - (shard * size + {shards - 1}) div {shards}").alias("slot"))
