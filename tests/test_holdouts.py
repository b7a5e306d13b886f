"""Models judged on rows that they have not seen: another file, another district, the next day."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import air_quality, buildings, mexico


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_model_on_other_files(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = mexico.mexico_price_file_holdout(spark, data_dir).collect()
    cleaned = mexico.mexico_listings_wrangle(spark, data_dir).select("source_file", "price_aprox_usd").toPandas()
    assert {r.source_file for r in rows} == set(cleaned["source_file"])
    for r in rows:
        own = cleaned["source_file"] == r.source_file
        prices = cleaned["price_aprox_usd"]
        assert (r.n_train, r.n_test) == ((~own).sum(), own.sum())
        assert r.baseline_mae == pytest.approx((prices[own] - prices[~own].mean()).abs().mean())
        assert folder == "odd" or r.model_mae < r.baseline_mae


def test_sums_give_the_models_of_separate_fits(spark, sf001):
    cleaned = mexico.training_table(spark, sf001)
    rows = {r.source_file: r.model_mae for r in mexico.file_holdout(cleaned).collect()}
    for name in sorted(rows)[:2]:
        model = mexico.fit_price_model(cleaned.where(F.col("source_file") != name))
        error = model.transform(cleaned.where(F.col("source_file") == name)).agg(
            F.avg(F.abs(F.col("price_aprox_usd") - F.col("prediction")))).first()[0]
        assert rows[name] == pytest.approx(error, rel=1e-6)


def test_columns_without_training_values_count_as_zero(spark):
    schema = ("source_file string, borough string, surface_covered_in_m2 double, lat double, lon double, price_aprox_usd double")
    rows = [("a", None, 50.0 + i, None, float("nan"), 1000.0 * i) for i in range(9)]
    rows += [("b", "north" if i % 2 else None, 60.0 + i, 19.0 + i, 99.0, 1500.0 * i) for i in range(8)]
    table = spark.createDataFrame(rows, schema)
    got = {r.source_file: r for r in mexico.file_holdout(table).collect()}
    assert {name: (r.n_train, r.n_test) for name, r in got.items()} == {"a": (8, 9), "b": (9, 8)}
    # The model of file a: a line through the areas, with a penalty of 1 on its slope.
    slope = sum((i - 4) * 1000.0 * i for i in range(9)) / (sum((i - 4) ** 2 for i in range(9)) + 1)
    errors = [abs(1500.0 * i - 4000 - slope * (6 + i)) for i in range(8)]
    assert got["b"].model_mae == pytest.approx(sum(errors) / 8)
    assert got["b"].baseline_mae == pytest.approx(sum(abs(1500.0 * i - 4000) for i in range(8)) / 8)
    model = mexico.fit_price_model(table.where("source_file = 'a'"))
    priced = model.transform(table.where("source_file = 'b'")).orderBy("surface_covered_in_m2").collect()
    assert [r.prediction for r in priced] == pytest.approx([4000 + slope * (6 + i) for i in range(8)])
    assert [r.feature for r in mexico.coefficient_table(spark, model).collect()] == ["surface_covered_in_m2", "lat", "lon"]
    alone = mexico.file_holdout(table.where("source_file = 'a'")).collect()
    assert [tuple(r) for r in alone] == [("a", 0, 9, None, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_damage_tree_in_other_districts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = {r.district_id: r for r in buildings.damage_district_transfer(spark, data_dir).collect()}
    assert rows and 3 not in rows
    for district in sorted(rows)[:2]:
        r = rows[district]
        labels = buildings.building_dataset_extract(spark, data_dir, district).where("severe_damage is not null")
        n, severe = labels.agg(F.count(F.lit(1)), F.sum("severe_damage")).first()
        assert r.n_rows == n and r.majority_share == pytest.approx(max(severe, n - severe) / n)
        assert r.accuracy * n == pytest.approx(round(r.accuracy * n))


def test_day_ahead_starts_at_each_series_end(spark, sf001):
    rows = air_quality.site_day_ahead_forecast(spark, sf001).toPandas()
    series = air_quality.particle_series(spark, sf001).groupBy("site", "measurement").agg(
        F.max("hour_local").alias("last"), F.count(F.lit(1)).alias("n")).toPandas()
    both = rows.merge(series, on=["site", "measurement"])
    assert len(rows) == len(both) == 24 * len(series)
    assert ((both["hour_local"] - both["last"]).dt.total_seconds() == 3600 * both["horizon"]).all()
    assert (both["forecast"].isna() == (both["n"] < 53)).all()
