"""Statistics operators on hand-made inputs with known answers."""

import math

import random

import numpy as np

from quarry.operators.stats import (box_stats, describe, exact_quantiles, histogram, null_profile, pearson,
                                   quantiles, value_shares)


def test_histogram_integers_and_constant(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)] + [(None,)], "v double")
    rows = histogram(df, "v", 10).orderBy("bin").collect()
    assert [r.n for r in rows] == [1] * 9 + [2]
    assert rows[0].lower == 0.0 and math.isclose(rows[9].upper, 10.0)
    const = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v").orderBy("bin").collect()
    assert [r.n for r in const] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert math.isclose(const[0].lower, 2.5) and math.isclose(const[9].upper, 3.5)


def test_box_stats_example_and_groups(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "a"), (4.0, "a"), (100.0, "a"), (5.0, None)],
                               "v double, g string")
    r = box_stats(df.where("g = 'a'"), "v").first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)
    grouped = {r.g: r for r in box_stats(df, "v", ["g"]).collect()}
    assert grouped["a"].n_outliers == 1 and grouped[None].median == 5.0


def test_quantiles_interpolate_and_approx_is_a_value(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    q = quantiles(df, "v", [0.1, 0.9]).first()
    assert math.isclose(q.q0, 1.3) and math.isclose(q.q1, 8.2)
    a = quantiles(df, "v", [0.1, 0.9], approx_accuracy=10000).first()
    assert a.q0 in (1.0, 2.0, 4.0, 10.0) and a.q1 in (1.0, 2.0, 4.0, 10.0)


def test_pearson_null_for_constant_and_single(spark):
    df = spark.createDataFrame([("c", 1.0, 2.0), ("c", 1.0, 3.0), ("one", 1.0, 1.0), ("ok", 1.0, 2.0),
                                ("ok", 2.0, 4.1), ("ok", 3.0, 5.9), ("ok", None, 9.0)], "g string, x double, y double")
    got = {r.g: r.c for r in df.groupBy("g").agg(pearson("x", "y").alias("c")).collect()}
    assert got["c"] is None and got["one"] is None and got["ok"] > 0.99


def test_describe_value_shares_null_profile(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "a"), (None, None)], "x double, s string")
    d = describe(df, ["x"]).first()
    assert (d.n_values, d.mean_value, d.std_value, d.q25, d.q50, d.q75) == (3, 2.0, 1.0, 1.5, 2.0, 2.5)
    shares = {r.s: (r.n, r.share) for r in value_shares(df, "s").collect()}
    assert shares == {"a": (2, 2 / 3), "b": (1, 1 / 3)}
    prof = {r.column_name: r for r in null_profile(df).collect()}
    assert prof["x"].null_share == 0.25 and prof["x"].has_null and prof["s"].data_type == "string"


def test_exact_quantiles_equal_numpy(spark):
    # Skewed groups: one holds most rows, one a single value repeated, a null group,
    # repeated values and extreme magnitudes.
    rnd = random.Random(7)
    rows = [("hot", rnd.choice([rnd.uniform(-1e6, 1e6), float(rnd.randint(0, 9)), 1e300, -1e300, 1e-300, None]))
            for _ in range(2000)]
    rows += [("same", 4.5)] * 50 + [(None, 1.0), (None, 3.0), ("one", 2.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.333, 0.5, 0.9, 1.0]
    expected = {}
    for g, v in rows:
        if v is not None:
            expected.setdefault(g, []).append(v)
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    assert set(got) == set(expected)
    for g, vals in expected.items():
        want = np.quantile(np.array(vals), probs)
        for i, w in enumerate(want):
            assert math.isclose(got[g][f"q{i}"], w, rel_tol=1e-12, abs_tol=1e-12), (g, i)
    whole = quantiles(df, "v", [0.5]).first().q0
    assert whole == np.quantile([v for _, v in rows if v is not None], 0.5)
    assert quantiles(df.where("g = 'empty'"), "v", [0.5]).first().q0 is None


def test_quantiles_follow_a_rewritten_file_and_leave_no_cache(spark, tmp_path):
    import pandas as pd

    path = str(tmp_path / "values.parquet")
    for shift in (0, 450):
        pd.DataFrame({"v": [float(i + shift) for i in range(101)]}).to_parquet(path)
        assert quantiles(spark.read.parquet(path), "v", [0.5]).first().q0 == 50.0 + shift
    assert not spark.sparkContext._jsc.getPersistentRDDs() or not spark._jsparkSession.sharedState().cacheManager().numCachedEntries()


def test_quantiles_with_infinite_values(spark):
    df = spark.createDataFrame([(float(i),) for i in range(99)] + [(math.inf,), (-math.inf,)], "v double")
    row = exact_quantiles(df, "v", [0.0, 0.5, 1.0]).first()
    assert (row.q0, row.q1, row.q2) == (-math.inf, 49.0, math.inf)
