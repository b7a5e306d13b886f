"""Connected components of graphs with any number of nodes and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (columns a, b); roots name components.

    Randomised contraction: in each round every node merges into the neighbour that
    comes first in a random order, drawn anew each round, and links are rewritten to the
    merged nodes.  The number of nodes falls by a constant factor a round, for chains
    and stars alike.  A node with very many links is reduced by partial aggregation
    before the shuffle.  Links with a null end are ignored; a node linked to itself only
    is its own component; no links give no rows.
    """
    links = written(links.select("a", "b").where("a is not null and b is not null").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = nodes.select("node", F.col("node").alias("root"))
    links = links.where("a <> b")
    turn = 0
    while not links.isEmpty():
        turn += 1
        order = lambda column: F.struct(F.xxhash64(F.lit(turn), column), column)
        ends = links.union(links.select("b", "a"))
        merged = ends.groupBy("a").agg(F.min(order(F.col("b"))).alias("first")).select(
            F.col("a").alias("old"),
            F.when(F.col("first") < order(F.col("a")), F.col("first.b")).otherwise(F.col("a")).alias("new"))
        merged = written(merged, "merged")
        roots = written(
            roots.join(merged, roots["root"] == merged["old"], "left")
            .select("node", F.coalesce("new", "root").alias("root")), "roots")
        left, right = merged.toDF("a", "c"), merged.toDF("b", "d")
        links = written(links.join(left, "a").join(right, "b").where("c <> d")
                        .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
    return roots
