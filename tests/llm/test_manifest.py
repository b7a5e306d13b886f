"""The hash tree of a dataset against one built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import digest, folded, with_proofs

SCHEMA = "doc_id long, source string, text string, root string, size int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the leaves, and for each leaf the joined digests beside its branch, level by level."""
    proofs, under, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for j in under[i]:
                    proofs[j].append(("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])))
        under = [[j for i in run for j in under[i]] for run in runs]
        nodes = [sha("".join(nodes[run.start:run.stop])) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    sources = defaultdict(list)
    for doc_id, source, text, *_ in rows:
        sources[(source is not None, (source or "").encode())].append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text)))
    trees = [sorted(sources[key]) for key in sorted(sources)]
    lower = [tree([digest for *_, digest in leaves]) for leaves in trees]
    root, upper = tree([top for top, _ in lower])
    return sorted((leaves[i][2], top, root, proof + upper[k])
                  for k, (leaves, (top, proofs)) in enumerate(zip(trees, lower)) for i, proof in enumerate(proofs))


def proven(spark, rows, digits):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return with_proofs(table.withColumn("leaf", digest("doc_id", "source", "text")), digits=digits)


@pytest.mark.parametrize("digits,sizes", [(1, {"a": 300, None: 17, "": 16, "é": 1, "z": 257}), (3, {"a": 300, "b": 1}), (2, {"only": 1}),
                                          (1, {str(i): 1 for i in range(40)}), (3, {"one": 33})])
def test_proofs_equal_a_plain_tree(spark, digits, sizes):
    rows = [(7 * i % 1009, source, None if i % 5 == 0 else "Té" * (i % 4), "x", 1) for source, n in sizes.items() for i in range(n)]
    rows += rows[:1] * 3 + [(None, rows[0][1], "lost", None, None)] * 2
    got = proven(spark, rows, digits)
    assert got.columns == ["doc_id", "source", "text", "size", "leaf", "subroot", "root", "proof"]
    assert sorted((r.leaf, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in got.collect()) == expected(rows)
    assert got.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    other = folded(digest("doc_id", "source", F.lit("changed")), F.col("proof"))
    assert got.where(other == F.col("root")).count() == 0


def test_long_text_and_empty_table(spark):
    got = proven(spark, [(1, "a", "é" * 500_000, None, None)], 3).collect()
    assert got[0].leaf == got[0].root == leaf(1, "a", "é" * 500_000) and got[0].proof == []
    assert proven(spark, [], 3).collect() == []
