"""Column helpers on hand-made values, odd ones included."""

import numpy as np
from pyspark.sql import functions as F

from quarry.functions import (
    half_precision, keep_digits, last_char_int, level_rank, map_values, parse_money, path_part, split_pair,
    strip_space, threshold_flag,
)


def test_split_pair_and_path_part(spark):
    df = spark.createDataFrame([("-9.5,-35.25", "|Brasil|Alagoas|"), (None, "|Brasil|"), ("x,1", None)],
                               "ll string, place string")
    lat, lon = split_pair("ll")
    rows = df.select(lat.alias("lat"), lon.alias("lon"), path_part("place", 2).alias("s"),
                     path_part("place", 9).alias("far")).collect()
    assert (rows[0].lat, rows[0].lon, rows[0].s, rows[0].far) == (-9.5, -35.25, "Alagoas", None)
    assert (rows[1].lat, rows[1].lon) == (None, None)
    assert rows[2].lat is None and rows[2].lon == 1.0


def test_money_digits_strip_last_char(spark):
    df = spark.createDataFrame([("$187,230.85", "city_21", " \tHas relevant experience \n", "Grade 4"),
                                ("12x", "abc", None, " Grade 2"), (None, None, "x", "Grade ?")],
                               "m string, c string, r string, g string")
    rows = df.select(parse_money("m").alias("m"), keep_digits("c").alias("c"), strip_space("r").alias("r"),
                     last_char_int("g").alias("g")).collect()
    assert rows[0] == (187230.85, "21", "Has relevant experience", 4)
    assert rows[1] == (None, "", None, 2)
    assert rows[2] == (None, None, "x", None)


def test_half_precision_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.uniform(-2, 2, 2000), rng.uniform(0.4, 1.0, 2000), rng.uniform(-70000, 70000, 500),
                             [0.0, 0.92, 1e-8, -1e-6, 65504.0, 65519.0, 70000.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = np.array([r[0] for r in df.select(half_precision("x")).collect()], dtype=np.float64)
    with np.errstate(over="ignore"):
        want = values.astype(np.float16).astype(np.float64)
    assert np.array_equal(got, want)
    assert spark.range(1).select(half_precision(F.lit(0.92))).first()[0] == np.float32(0.919921875)


def test_level_rank_orders_by_levels_not_text(spark):
    levels = [str(i) for i in range(1, 21)] + [">20"]
    df = spark.createDataFrame([("2",), ("10",), (">20",), ("<1",), (None,)], "e string")
    ranks = [r[0] for r in df.select(level_rank("e", levels)).collect()]
    assert ranks == [2, 10, 21, None, None]
    sizes = ["<10", "10-49", "50-99", "100-499", "500-999", "1000-4999", "5000-9999", "10000+"]
    a, b = spark.range(1).select(level_rank(F.lit("50-99"), sizes), level_rank(F.lit("1000-4999"), sizes)).first()
    assert a < b and "50-99" > "1000-4999"


def test_map_values_and_threshold(spark):
    df = spark.createDataFrame([("yes", 4.0), ("no", 3.0), ("maybe", None)], "a string, g double")
    rows = df.select(map_values("a", {"yes": True, "no": False}).alias("b"), threshold_flag("g", 3).alias("f")).collect()
    assert [(r.b, r.f) for r in rows] == [(True, 1), (False, 0), (None, None)]
