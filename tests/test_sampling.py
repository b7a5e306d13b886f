"""Exact, partition-independent splits and seeded draws."""

from collections import Counter

from quarry.operators.sampling import exact_split, uniform, weighted_choice


def _split(df):
    return sorted((r.k, r.x, r.split) for r in exact_split(df, 0.2, 42).collect())


def test_exact_split_sizes(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(11)], "k long, x double")
    counts = Counter(r.split for r in exact_split(df, 0.2, 42).collect())
    assert counts == {"train": 8, "val": 3}


def test_exact_split_ignores_partitioning_and_keeps_copies(spark):
    rows = [(i % 40, float(i % 7)) for i in range(300)] + [(999, None)] * 50
    df = spark.createDataFrame(rows, "k long, x double")
    a = _split(df.repartition(1))
    b = _split(df.repartition(13, "x"))
    assert a == b
    assert len(a) == len(rows)
    assert Counter(s for *_, s in a) == {"val": 70, "train": 280}
    assert Counter((k, x) for k, x, _ in a) == Counter(rows)


def test_weighted_choice_follows_shares(spark):
    df = spark.range(20000).select(weighted_choice(uniform(81, ["id"]), ["a", "b", "c"], [1, 2, 7]).alias("v"))
    counts = {r.v: r["count"] for r in df.groupBy("v").count().collect()}
    assert abs(counts["a"] / 20000 - 0.1) < 0.01 and abs(counts["c"] / 20000 - 0.7) < 0.015
    again = spark.range(20000).repartition(7).select(
        "id", weighted_choice(uniform(81, ["id"]), ["a", "b", "c"], [1, 2, 7]).alias("v"))
    first = spark.range(20000).select("id", weighted_choice(uniform(81, ["id"]), ["a", "b", "c"], [1, 2, 7]).alias("v"))
    assert again.exceptAll(first).count() == 0


def test_refined_cut_gives_the_same_split(spark):
    rows = [(i % 300, float(i % 11)) for i in range(2000)] + [(7, 1.0)] * 400
    df = spark.createDataFrame(rows, "k long, x double")
    base = sorted(exact_split(df, 0.3, 5).collect())
    fine = sorted(exact_split(df, 0.3, 5, max_groups_ranked=2).collect())
    assert base == fine
    assert sum(r.split == "val" for r in base) == 720
