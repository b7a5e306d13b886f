"""Missing-data operators on hand-made columns."""

from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.missing import (
    drop_sparse_columns, fill_constant, fill_mode, fill_proportional, fill_where, null_rows, sparse_columns,
)


def test_mode_tie_takes_smallest_and_keeps_present_values(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    assert sorted(r.v for r in fill_mode(df, "v").collect()) == ["a", "a", "a", "b", "b"]


def test_sparse_threshold_is_strict(spark):
    rows = [(i, None if i < 50 else 1.0, None if i < 51 else 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "k int, half double, more double")
    assert sparse_columns(df) == ["more"]
    assert drop_sparse_columns(df).columns == ["k", "half"]


def test_fills_and_null_rows(spark):
    df = spark.createDataFrame([(1, "0", None, None), (2, "5", None, "x"), (3, "0", "s", None)],
                               "k int, e string, size string, t string")
    out = fill_where(fill_constant(df, "t", "Missing"), "size", F.col("e") == "0", "0").orderBy("k").collect()
    assert [(r.size, r.t) for r in out] == [("0", "Missing"), (None, "x"), ("s", "Missing")]
    assert sorted(r.k for r in null_rows(df, ["size", "t"]).collect()) == [1, 2, 3]


def test_proportional_fill_only_touches_nulls_and_follows_shares(spark):
    rows = [(i, "a" if i % 4 == 0 else "b") for i in range(4000)] + [(10000 + i, None) for i in range(4000)]
    df = spark.createDataFrame(rows, "k int, v string")
    filled = fill_proportional(df, "v", 81, ["k"])
    before = {r.k: r.v for r in df.collect()}
    after = {r.k: r.v for r in filled.collect()}
    assert all(after[k] == v for k, v in before.items() if v is not None)
    drawn = Counter(v for k, v in after.items() if k >= 10000)
    assert abs(drawn["a"] / 4000 - 0.25) < 0.03 and None not in drawn


def test_proportional_fill_of_very_many_values(spark, monkeypatch):
    monkeypatch.setattr("quarry.operators.missing.BROADCAST_ROWS", 1000)
    present = spark.range(150_000).selectExpr("id as k", "case when id < 50000 then 'common' else concat('v', id) end as v")
    missing = spark.range(150_000, 180_000).selectExpr("id as k", "cast(null as string) as v")
    df = present.union(missing)
    filled = fill_proportional(df, "v", 5, ["k"])
    assert filled.columns == ["k", "v"] and filled.where("v is null").count() == 0
    assert filled.where("k < 150000").exceptAll(present).isEmpty() and filled.count() == 180_000
    drawn = filled.where("k >= 150000")
    assert abs(drawn.where("v = 'common'").count() / 30_000 - 1 / 3) < 0.01
    assert drawn.select("v").distinct().count() > 15_000
    again = fill_proportional(df.repartition(7), "v", 5, ["k"])
    assert again.exceptAll(filled).isEmpty()
    assert fill_proportional(missing, "v", 5).where("v is null").count() == 30_000


def test_row_numbers_are_a_permutation_and_follow_order(spark):
    from quarry.operators.relational import row_numbers, slice_rows

    rows = [(i % 97, i) for i in range(3000)] + [(5, 10000 + i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, k int").repartition(5)
    got = row_numbers(df, ["g", "k"], num_partitions=6).collect()
    nums = sorted(r.row_number for r in got)
    assert nums == list(range(1, len(rows) + 1))
    ordered = [(r.g, r.k) for r in sorted(got, key=lambda r: r.row_number)]
    assert ordered == sorted(rows)
    sl = slice_rows(df, ["g", "k"], 10, 20).collect()
    assert sorted((r.g, r.k) for r in sl) == sorted(rows)[10:20]
