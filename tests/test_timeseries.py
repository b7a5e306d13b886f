"""Resampling, rolling means, ACF/PACF and ordered splits on hand-made series."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.timeseries import acf, index_series, ordered_split, pacf, regular_hourly, rolling_mean


def _ts(h, m):
    return dt.datetime(2026, 1, 1, h, m)


def test_regular_hourly_fills_gaps_per_series(spark):
    rows = [("a", _ts(0, 10), 2.0), ("a", _ts(0, 50), 4.0), ("a", _ts(3, 5), 9.0),
            ("b", _ts(1, 0), 1.0), ("b", _ts(2, 59), None), ("b", _ts(4, 1), 5.0)]
    df = spark.createDataFrame(rows, "s string, ts timestamp_ntz, v double").withColumn(
        "h", F.make_timestamp_ntz(F.year("ts"), F.month("ts"), F.dayofmonth("ts"), F.hour("ts"), F.lit(0), F.lit(0)))
    out = regular_hourly(df, ["s"], "h", "v").orderBy("s", "h").collect()
    a = [(r.h.hour, r.value, r.observed) for r in out if r.s == "a"]
    assert a == [(0, 3.0, True), (1, 3.0, False), (2, 3.0, False), (3, 9.0, True)]
    b = [(r.h.hour, r.value) for r in out if r.s == "b"]
    assert b == [(1, 1.0), (2, 1.0), (3, 1.0), (4, 5.0)]


def _series(spark, values, key="k"):
    return spark.createDataFrame([(key, i, float(v)) for i, v in enumerate(values)], "s string, i int, v double")


def test_rolling_mean_window(spark):
    df = _series(spark, [1, 2, 3, 4])
    got = [r.r for r in df.select("i", rolling_mean(df, ["s"], "i", "v", 3).alias("r")).orderBy("i").collect()]
    assert got == [None, None, 2.0, 3.0]


def test_acf_example_and_band(spark):
    rows = {r.lag_hours: r for r in acf(_series(spark, [1, 2, 3, 4, 5]), ["s"], "i", "v").collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert math.isclose(rows[1].acf, 0.4) and math.isclose(rows[2].acf, -0.1)
    assert rows[0].band == 0.0 and math.isclose(rows[1].band, 1.96 * math.sqrt(1 / 5))
    assert math.isclose(rows[2].band, 1.96 * math.sqrt((1 + 2 * 0.16) / 5))


def test_acf_constant_series_is_null(spark):
    for value in (3, 0.1):  # the mean of twelve 0.1 is not 0.1
        rows = {r.lag_hours: r for r in acf(_series(spark, [value] * 12), ["s"], "i", "v").collect()}
        assert rows[0].acf == 1.0 and rows[1].acf is None and rows[1].band is None


def test_pacf_matches_yule_walker(spark):
    rng = np.random.default_rng(3)
    y = np.zeros(300)
    for t in range(2, 300):
        y[t] = 0.5 * y[t - 1] - 0.3 * y[t - 2] + rng.normal()
    df = _series(spark, y)
    n = len(y)
    lim = F.least(F.floor(F.lit(10.0) * F.log10(F.col("_n"))), F.floor(F.col("_n") / 2) - 1).cast("int")
    a = acf(df, ["s"], "i", "v", lag_limit=lim)
    got = {r.lag_hours: r.pacf for r in pacf(a, df.groupBy("s").count().withColumnRenamed("count", "n"), ["s"]).collect()}
    d = y - y.mean()
    r = np.array([np.sum(d[k:] * d[: n - k]) for k in range(30)]) / np.sum(d * d)
    for k in range(1, 6):
        mat = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        want = np.linalg.solve(mat, r[1: k + 1])[-1]
        assert math.isclose(got[k], want, rel_tol=1e-9, abs_tol=1e-12)
    assert got[0] == 1.0


def test_ordered_split_sizes(spark):
    df = index_series(_series(spark, range(11)), ["s"], "i")
    rows = ordered_split(df).orderBy("i").collect()
    assert [r.split for r in rows] == ["train"] * 9 + ["test"] * 2
