"""A hash tree over a dataset, with a proof for every row that it belongs to the dataset.

Whoever holds the root can check a single row: the row's digest, folded with the digests
of its siblings level by level, must give the root again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.ranks import group_key, in_ranges, ranked
from quarry.llm.tables import written

#: Nodes that share a parent, as a power of two, and the length of a digest in hexadecimal digits.
FAN_BITS = 4
DIGEST = 64
PROOF = "array<struct<left: string, right: string>>"


def digest(*values: str | Column) -> Column:
    """SHA-256 of the values' texts, each with its length in bytes before it; a null differs from every text."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def levels(size: Column) -> Column:
    """Levels of parents above ``size`` nodes: none above one node."""
    return F.when(size > 1, F.length(F.hex(size - 1))).otherwise(0)


def rolled_up(nodes: DataFrame, digits: int) -> DataFrame:
    """One row for each block of 16**digits nodes: its digest and, nested in each other, its nodes.

    The digits of a node's rank are columns.  Grouping drops them one by one, lowest first,
    and makes the structs of the rows that then agree the children of one struct.  All
    groupings share one shuffle, by block.  Rows without a digest bring what lies ``above``
    a block; they join its group last.
    """
    ranks = [F.shiftright("rank", FAN_BITS * k).bitwiseAND(F.lit((1 << FAN_BITS) - 1)).alias(f"digit_{k}") for k in range(digits)]
    rows = nodes.select("tree", F.shiftright("rank", FAN_BITS * digits).alias("block"), *ranks, "size", "digest", "item", "above")
    rows = rows.withColumnRenamed("item", "children").repartition("tree", "block")
    for k in range(digits):
        child = F.struct(f"digit_{k}", "digest", "children")
        rows = rows.groupBy("tree", "block", *[f"digit_{j}" for j in range(k + 1, digits)]).agg(
            F.max("size").alias("size"), F.first("above", ignorenulls=True).alias("above"),
            F.sort_array(F.collect_list(F.when(F.col("digest").isNotNull(), child))).alias("children"))
        parent = F.when(levels(F.col("size")) > k, F.sha2(F.array_join("children.digest", ""), 256))
        rows = rows.withColumn("digest", F.coalesce(parent, F.get("children.digest", F.lit(0))))
    return rows


def unrolled(blocks: DataFrame, digits: int) -> DataFrame:
    """The nodes of the blocks again, each with its proof: its siblings' digests, level by level up to the root."""
    rows = blocks.select("tree", "block", "size", "children", "above.top", "above.root", "above.proof")
    for k in reversed(range(digits)):
        rows = rows.withColumn("run", F.array_join("children.digest", "")).select(
            "tree", F.col("block").alias("upper"), "size", "top", "root", "proof", "run", F.posexplode("children").alias("i", "node"))
        sides = F.struct(F.substring("run", F.lit(1), F.col("i") * DIGEST).alias("left"),
                         F.substring("run", (F.col("i") + 1) * DIGEST + 1, F.length("run")).alias("right"))
        own = F.when(levels(F.col("size")) > k, F.array(sides)).otherwise(F.array().cast(PROOF))
        rows = rows.select(
            "tree", (F.shiftleft("upper", FAN_BITS) + F.col("i")).alias("block"), "size", "top", "root",
            F.concat(own, "proof").alias("proof"), F.col("node.digest").alias("digest"), F.col("node.children").alias("children"))
    return rows.withColumnRenamed("block", "rank").withColumnRenamed("children", "item")


def proven(nodes: DataFrame, largest: int, digits: int, joined: bool) -> DataFrame:
    """The nodes (tree, rank, size, digest, item) with ``proof``, ``top`` of their tree and ``root``.

    ``largest`` is the size of the largest tree.  Blocks of nodes are nodes of the next
    table, which is smaller by the size of a block, until each tree is one node.  These
    tops are then the nodes of one more tree if ``joined``; else they are the roots.
    """
    if largest <= 1:
        if not joined:
            return nodes.withColumns({"proof": F.array().cast(PROOF), "top": F.col("digest"), "root": F.col("digest")})
        tops = in_ranges(nodes.select("tree", "digest"), ["tree"]).withColumn("whole", F.lit(0))
        line = ranked(tops, ["whole"], "range", ["tree"]).select(
            F.lit("").alias("tree"), "rank", "size", "digest", F.struct("tree").alias("item"))
        whole = proven(line, tops.count(), digits, False)
        return whole.select("item.tree", F.lit(0).cast("long").alias("rank"), F.col("digest").alias("top"), "root", "proof")
    nothing = F.lit(None).cast(f"struct<top: string, root: string, proof: {PROOF}>")
    no_item = F.lit(None).cast("int").alias("item")
    size = 1 << FAN_BITS * digits
    blocks = rolled_up(nodes.withColumn("above", nothing).withColumn("item", no_item), digits)
    blocks = written(blocks.select(
        "tree", F.col("block").alias("rank"), F.ceil(F.col("size") / size).alias("size"), "digest", no_item), "blocks")
    above = proven(blocks, -(-largest // size), digits, joined).select(
        "tree", F.shiftleft("rank", FAN_BITS * digits).alias("rank"), F.struct("top", "root", "proof").alias("above"))
    return unrolled(rolled_up(nodes.withColumn("above", nothing).unionByName(above, allowMissingColumns=True), digits), digits)


def with_proofs(rows: DataFrame, leaf: str = "leaf", source: str = "source", order: str = "doc_id", digits: int = 3) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row of a dataset.

    ``leaf`` holds the rows' digests, for example from ``digest``.  The leaves of a source
    are ranked by ``order``; every 16 neighbours have a parent, whose digest is that of
    their joined digests, and so on up to one node, the source's ``subroot``.  Subroots,
    ordered by source, have parents in the same way up to the ``root``.  ``proof`` holds
    for each level the joined digests to the left and to the right of the row's own
    branch; ``folded(leaf, proof)`` gives the root.

    Rows without a source form one that comes first; null and equal ids come first and in
    the order of their digests; repeated rows are leaves of their own.  Leaves must not be
    null.  An empty table gives an empty result.  Columns named like the new ones are
    replaced.  A task holds one block of 16**digits leaves at a time, however large a source is.
    """
    kept = [F.col(f"`{name}`") for name in rows.columns if name not in ("subroot", "root", "proof")]
    leaves = in_ranges(rows.select(
        group_key(f"`{source}`").alias("tree"), F.col(f"`{order}`").alias("id"), F.col(f"`{leaf}`").alias("digest"),
        F.struct(*kept).alias("item")), ["tree", "id", "digest"])
    largest = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    nodes = ranked(leaves, ["tree"], "range", ["id", "digest"]).select("tree", "rank", "size", "digest", "item")
    return proven(nodes, max(largest, 2), digits, True).select("item.*", F.col("top").alias("subroot"), "root", "proof")
