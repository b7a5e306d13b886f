"""Air-quality sensor documents: inventory, hourly series, diagnostics and forecasts.

Documents carry a nested ``metadata`` record (site, measurement, sensor) and one
value column per measurement.  The PM2.5 workflow builds a regular hourly series of
one site in local time, studies its autocorrelation, picks an autoregressive order on
training error and validates an order-26 model walking forward over the last tenth
of hours.  The ``site_series_*`` and ``readings_hourly_all_sites`` jobs run the same
analysis for every site and measurement at once, keyed by ``(site, measurement)``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.models.autoregression import fitted_value, order_sweep_coefficients, walk_forward, with_lags
from quarry.operators.stats import histogram
from quarry.operators.timeseries import (
    acf, hour_floor, index_series, local_time, pacf, regular_hourly, rolling_mean, train_count,
)
from quarry.sources import read_table

LOCAL_ZONE = "Africa/Dar_es_Salaam"
PM25_SITE = 11
PM25_MEASUREMENT = "P2"
OUTLIER_LIMIT = 100.0
PARTICLE_MEASUREMENTS = ["P1", "P2"]
# Measurement names and the value column each one fills.
VALUE_COLUMNS = {"P1": "p1", "P2": "p2", "temperature": "temperature", "humidity": "humidity"}
ORDERS = range(1, 31)
WALK_FORWARD_ORDER = 26
TRAIN_FRACTION = 0.9
ROLLING_HOURS = 168
SERIES_KEYS = ["site", "measurement"]
#: Stands for the model of a series with too few hours to fit one; no row is predicted with it.
NO_MODEL = {"p": 1, "coef": [0.0, 0.0]}


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_readings")


def reading_value(measurement: Column | None = None) -> Column:
    """The value of the column named by the document's measurement (null for other names)."""
    m = measurement if measurement is not None else F.col("metadata.measurement")
    expr = None
    for name, col in VALUE_COLUMNS.items():
        expr = F.when(m == name, F.col(col)) if expr is None else expr.when(m == name, F.col(col))
    return expr


def usable_readings(raw: DataFrame) -> DataFrame:
    """Flat readings with a site, a known measurement and a value (outliers and copies kept)."""
    flat = raw.select("oid", "ts", F.col("metadata.site").alias("site"),
                      F.col("metadata.measurement").alias("measurement"),
                      F.col("metadata.sensor_id").alias("sensor_id"),
                      F.col("metadata.sensor_type").alias("sensor_type"),
                      F.col("metadata.lat").alias("lat"), F.col("metadata.lon").alias("lon"),
                      reading_value().alias("value"))
    return flat.where(F.col("site").isNotNull() & F.col("measurement").isin(*VALUE_COLUMNS)
                      & F.col("value").isNotNull())


def series_readings(raw: DataFrame) -> DataFrame:
    """Readings that enter the hourly series: particle spikes of 100 or more are dropped."""
    u = usable_readings(raw)
    return u.where(~(F.col("measurement").isin(*PARTICLE_MEASUREMENTS) & (F.col("value") >= OUTLIER_LIMIT)))


# ---------------------------------------------------------------------------
# Inventory and data quality
# ---------------------------------------------------------------------------

def readings_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per site; documents without a site form one null-site row."""
    return readings(spark, data_dir).groupBy(F.col("metadata.site").alias("site")).agg(
        F.count(F.lit(1)).alias("n_documents"))


def readings_site_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (site, measurement): documents, documents with a value, first and last time."""
    raw = readings(spark, data_dir).where(F.col("metadata").isNotNull())
    return raw.groupBy(F.col("metadata.site").alias("site"), F.col("metadata.measurement").alias("measurement")).agg(
        F.count(F.lit(1)).alias("n_documents"), F.count(reading_value()).alias("n_values"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def site_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, measurement and local day: count, mean, min and max of the values."""
    u = usable_readings(readings(spark, data_dir))
    return u.groupBy("site", "measurement", F.to_date(local_time("ts", LOCAL_ZONE)).alias("day_local")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def site_spike_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: particle readings, those of 100 or more, and their share."""
    raw = readings(spark, data_dir)
    m = F.col("metadata.measurement")
    part = raw.where(m.isin(*PARTICLE_MEASUREMENTS)).select(
        F.col("metadata.site").alias("site"), reading_value().alias("value")).where(F.col("value").isNotNull())
    return part.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_particle"), F.count_if(F.col("value") >= OUTLIER_LIMIT).alias("n_spikes")
    ).withColumn("spike_share", F.col("n_spikes") / F.col("n_particle"))


COPY_KEY = ["ts", "site", "measurement", "sensor_id", "value"]


def readings_resent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: usable documents, groups of re-sent copies and the copies a de-duplication removes.

    Copies are counted per content group first (partial aggregation keeps a hot group
    cheap), then per site.
    """
    u = usable_readings(readings(spark, data_dir))
    groups = u.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("_c"))
    return groups.groupBy("site").agg(
        F.sum("_c").cast("bigint").alias("n_documents"), F.count_if(F.col("_c") > 1).alias("n_copy_groups"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("n_extra"))


def quarantine_reason() -> Column:
    """Why a document cannot be used (null when it can)."""
    m = F.col("metadata.measurement")
    return (
        F.when(F.col("metadata").isNull(), F.lit("missing metadata"))
        .when(F.col("metadata.site").isNull(), F.lit("missing site"))
        .when(m.isNull(), F.lit("missing measurement"))
        .when(~m.isin(*VALUE_COLUMNS), F.lit("unknown measurement"))
        .when(reading_value().isNull(), F.lit("missing value"))
    )


INGEST_COLUMNS = ["oid", "ts", "day_utc", "site", "measurement", "sensor_id", "sensor_type", "lat", "lon",
                  "reading_value"]


def ingest(raw: DataFrame) -> DataFrame:
    """Usable documents with re-sent copies removed (the smallest oid of each copy group kept)."""
    u = usable_readings(raw)
    kept = u.groupBy(*COPY_KEY).agg(F.min(F.struct("oid", "sensor_type", "lat", "lon")).alias("_k"))
    return kept.select(F.col("_k.oid").alias("oid"), "ts", F.to_date("ts").alias("day_utc"), "site", "measurement",
                       "sensor_id", F.col("_k.sensor_type").alias("sensor_type"), F.col("_k.lat").alias("lat"),
                       F.col("_k.lon").alias("lon"), F.col("value").alias("reading_value"))


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat, de-duplicated readings of the usable documents."""
    return ingest(readings(spark, data_dir))


def run_readings_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Write the quarantine (with reasons) and the flat readings partitioned by site and day.

    Both writes replace their whole table, so a rerun after a stop leaves the same result.
    The rows of a site and day are brought together first, so that they fill one file.
    """
    raw = readings(spark, input_dir)
    # A stated number of tasks is kept: opening the files takes longer than filling them.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull()) \
        .write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
    ingest(raw).repartition(tasks, "site", "day_utc").write.mode("overwrite").partitionBy("site", "day_utc").parquet(os.path.join(output_dir, "readings"))
    return {"readings": spark.read.parquet(os.path.join(output_dir, "readings")).count()}


# ---------------------------------------------------------------------------
# Hourly series
# ---------------------------------------------------------------------------

def hourly_series(usable: DataFrame) -> DataFrame:
    """Regular local-time hourly series per (site, measurement), forward filled."""
    hours = usable.select(*SERIES_KEYS, hour_floor(local_time("ts", LOCAL_ZONE)).alias("hour_local"), "value")
    return regular_hourly(hours, SERIES_KEYS, "hour_local", "value", "hourly_value")


def readings_hourly_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site and measurement as a regular hourly series in local time."""
    return hourly_series(series_readings(readings(spark, data_dir)))


def sensor_gaps(series: DataFrame) -> DataFrame:
    """Per series: hours in the span, hours observed, hours filled forward, longest outage.

    Consecutive unobserved hours share the running count of observed hours before them,
    so each outage is one group of that count; the longest outage is the largest group.
    The windows run per series over its hours.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("hour_local").rowsBetween(Window.unboundedPreceding, 0)
    marked = series.withColumn("_run", F.sum(F.col("observed").cast("int")).over(w))
    outages = marked.where(~F.col("observed")).groupBy(*SERIES_KEYS, "_run").agg(F.count(F.lit(1)).alias("_len"))
    longest = outages.groupBy(*SERIES_KEYS).agg(F.max("_len").alias("longest_gap_hours"))
    totals = series.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n_hours"),
                                              F.count_if("observed").alias("n_observed"))
    return totals.join(longest, SERIES_KEYS, "left").select(
        *SERIES_KEYS, "n_hours", "n_observed", (F.col("n_hours") - F.col("n_observed")).alias("n_filled"),
        F.coalesce(F.col("longest_gap_hours"), F.lit(0)).cast("bigint").alias("longest_gap_hours"))


def site_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every site's hourly series is filled forward, and its longest outage in hours."""
    return sensor_gaps(readings_hourly_all_sites(spark, data_dir))


def pm25_source(spark: SparkSession, data_dir: str, site: int = PM25_SITE,
                measurement: str = PM25_MEASUREMENT) -> DataFrame:
    """The PM2.5 documents of one site, filtered in the scan (nested-field pushdown)."""
    raw = readings(spark, data_dir).where(
        (F.col("metadata.site") == site) & (F.col("metadata.measurement") == measurement))
    return series_readings(raw)


def pm25_series(spark: SparkSession, data_dir: str, site: int = PM25_SITE,
                measurement: str = PM25_MEASUREMENT) -> DataFrame:
    """The hourly series of one site and measurement, keyed by both, indexed and split."""
    s = hourly_series(pm25_source(spark, data_dir, site, measurement))
    s = index_series(s, SERIES_KEYS, "hour_local")
    return s.withColumn("split", F.when(F.col("t") < train_count(F.col("n"), TRAIN_FRACTION), F.lit("train"))
                        .otherwise(F.lit("test")))


def pm25_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular hourly PM2.5 series of site 11 in local time."""
    return hourly_series(pm25_source(spark, data_dir)).select("hour_local", F.col("hourly_value").alias("pm25"))


def pm25_rolling_mean(spark: SparkSession, data_dir: str, window: int = ROLLING_HOURS) -> DataFrame:
    """Seven-day (168-hour) trailing mean of the PM2.5 series."""
    s = hourly_series(pm25_source(spark, data_dir))
    return s.select("hour_local", F.col("hourly_value").alias("pm25"),
                    rolling_mean(s, SERIES_KEYS, "hour_local", "hourly_value", window).alias("rolling_mean"))


def _materialised(df: DataFrame) -> DataFrame:
    from quarry.session import cut_lineage

    return cut_lineage(df)


def pm25_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of the PM2.5 series with its 95% band."""
    s = _materialised(hourly_series(pm25_source(spark, data_dir)))
    return acf(s, SERIES_KEYS, "hour_local", "hourly_value").select("lag_hours", "acf", "band")


def _pacf_of(series: DataFrame, keys: list[str]) -> DataFrame:
    sizes = series.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n"))
    lim = F.least(F.floor(F.lit(10.0) * F.log10(F.col("_n"))), F.floor(F.col("_n") / 2) - 1).cast("int")
    a = acf(series, keys, "hour_local", "hourly_value", lag_limit=lim)
    return pacf(a, sizes, keys)


def pm25_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation of the PM2.5 series (Yule-Walker) with its band."""
    s = _materialised(hourly_series(pm25_source(spark, data_dir)))
    return _pacf_of(s, SERIES_KEYS).select("lag_hours", "pacf", "band")


def pm25_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First nine tenths of hours train, the rest test."""
    return pm25_series(spark, data_dir).select("hour_local", F.col("hourly_value").alias("pm25"), "split")


def baseline(series: DataFrame, keys: list[str]) -> DataFrame:
    """Training mean and the error of always predicting it, per series."""
    train = series.where(F.col("split") == "train")
    mean = train.groupBy(*keys).agg(F.avg("hourly_value").alias("train_mean"))
    return train.join(mean, keys).groupBy(*keys, "train_mean").agg(
        F.avg(F.abs(F.col("hourly_value") - F.col("train_mean"))).alias("baseline_mae"))


def pm25_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of predicting the training mean on the training hours."""
    return baseline(pm25_series(spark, data_dir), SERIES_KEYS).select("train_mean", "baseline_mae")


def order_sweep(series: DataFrame, keys: list[str], orders: Sequence[int] = ORDERS) -> tuple[DataFrame, DataFrame]:
    """Per series and order: n_obs, training MAE, is_best; plus the coefficients.

    MAE is null when an order has fewer equations than unknowns (n_obs < p + 1).  The
    best order has the smallest MAE, the smaller order on a tie.
    """
    coefs = order_sweep_coefficients(series.where(F.col("split") == "train"), keys, "hourly_value", orders)
    # A series without training hours has every order too, with no equations.
    orders = series.select(*keys).distinct().withColumn("p", F.explode(F.array(*[F.lit(p) for p in orders])))
    coefs = orders.join(coefs, [*keys, "p"], "left").withColumn("n_obs", F.coalesce("n_obs", F.lit(0)))
    table = coefs.withColumn("mae", F.when(F.col("n_obs") >= F.col("p") + 1, F.col("mae")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("mae").asc_nulls_last(), F.col("p")))
    table = table.withColumn("is_best", (rank == 1) & F.col("mae").isNotNull())
    return table.select(*keys, F.col("p").cast("int"), F.col("n_obs").cast("bigint"), "mae", "is_best"), \
        table.select(*keys, "p", "coef", "is_best")


def pm25_ar_order_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MAE of AR(1) to AR(30) on the PM2.5 training hours and the best order."""
    table, _ = order_sweep(pm25_series(spark, data_dir), SERIES_KEYS)
    return table.select("p", "n_obs", "mae", "is_best")


def _best_model(spark: SparkSession, data_dir: str, p: int | None = None):
    """The series and its model of order ``p``, by default the best order; None if there are too few hours."""
    from quarry.session import cut_lineage

    series = cut_lineage(pm25_series(spark, data_dir))
    _, coefs = order_sweep(series, SERIES_KEYS, ORDERS if p is None else [p])
    return series, coefs.where("is_best" if p is None else "coef is not null").first()


def pm25_ar_fit(spark: SparkSession, data_dir: str, p: int | None = None) -> DataFrame:
    """Intercept and lag coefficients of the model of order ``p`` (default: the best order)."""
    _, best = _best_model(spark, data_dir, p)
    rows = [("const" if i == 0 else f"lag_{i}", float(v)) for i, v in enumerate(best["coef"] if best else [])]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _in_sample_best(series: DataFrame, best) -> DataFrame:
    if best is None:
        series, best = series.limit(0), NO_MODEL
    p = int(best["p"])
    train = with_lags(series.where(F.col("split") == "train"), SERIES_KEYS, "hour_local", "hourly_value", p)
    coef = F.array(*[F.lit(float(v)) for v in best["coef"]])
    used = train.where(F.col("t") >= p)
    fitted = fitted_value(coef, F.col("lags"), F.lit(p))
    return used.select("hour_local", F.col("hourly_value").alias("actual"), fitted.alias("fitted")).withColumn(
        "residual", F.col("actual") - F.col("fitted"))


def pm25_ar_in_sample(spark: SparkSession, data_dir: str, p: int | None = None) -> DataFrame:
    """Fitted values and residuals of the model of order ``p`` (default: the best order) on its training hours."""
    series, best = _best_model(spark, data_dir, p)
    return _in_sample_best(series, best)


def pm25_residual_histogram(spark: SparkSession, data_dir: str, p: int | None = None) -> DataFrame:
    """Ten-bin histogram of the model's training residuals."""
    series, best = _best_model(spark, data_dir, p)
    return histogram(_in_sample_best(series, best), "residual", 10)


def pm25_residual_acf(spark: SparkSession, data_dir: str, p: int | None = None) -> DataFrame:
    """Autocorrelation of the model's training residuals."""
    series, best = _best_model(spark, data_dir, p)
    res = _in_sample_best(series, best).withColumn("_series", F.lit(1))
    return acf(res, ["_series"], "hour_local", "residual").select("lag_hours", "acf", "band")


def pm25_ar_forecast_next(spark: SparkSession, data_dir: str, p: int | None = None) -> DataFrame:
    """Forecast for the hour after the training period from the model of order ``p`` (default: the best order)."""
    series, best = _best_model(spark, data_dir, p)
    if best is None:
        series, best = series.limit(0), NO_MODEL
    p = int(best["p"])
    train = with_lags(series.where(F.col("split") == "train"), SERIES_KEYS, "hour_local", "hourly_value", p)
    last = train.where(F.col("t") == train_count(F.col("n"), TRAIN_FRACTION) - 1)
    recent = F.concat(F.array(F.col("hourly_value")), F.col("lags"))
    coef = F.array(*[F.lit(float(v)) for v in best["coef"]])
    value = fitted_value(coef, recent, F.lit(p))
    return last.select(F.expr("timestampadd(HOUR, 1, hour_local)").alias("hour_local"), value.alias("forecast"))


def series_walk_forward(series: DataFrame, keys: list[str], p: int = WALK_FORWARD_ORDER,
                        min_equations: int | None = None) -> DataFrame:
    """Walk-forward forecasts of every test hour of every series."""
    return walk_forward(series, keys, "hour_local", "hourly_value", p,
                        train_count(F.col("n"), TRAIN_FRACTION), min_equations)


def pm25_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-26 walk-forward forecasts over the PM2.5 test hours."""
    return series_walk_forward(pm25_series(spark, data_dir), SERIES_KEYS).select("hour_local", "actual", "forecast")


def pm25_multi_step_forecast_mae(spark: SparkSession, data_dir: str, horizons: int = 24,
                                 order: int = WALK_FORWARD_ORDER) -> DataFrame:
    """Test error of 1- to 24-hour-ahead order-26 forecasts made walking forward over the test hours.

    Each test hour is an origin: the model is refitted on all earlier hours and
    iterated forward, feeding its own forecasts back as lags.
    """
    from quarry.models.autoregression import multi_step_errors

    series = pm25_series(spark, data_dir)
    errors = multi_step_errors(series, SERIES_KEYS, "hourly_value", order,
                               train_count(F.col("n"), TRAIN_FRACTION), horizons)
    return errors.select("horizon", "n_forecasts",
                         (F.col("abs_error_sum") / F.col("n_forecasts")).alias("mae"))


def pm25_forecast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and forecast PM2.5 of the test hours in long form."""
    wf = pm25_walk_forward(spark, data_dir)
    return wf.select("hour_local", F.explode(F.array(
        F.struct(F.lit("y_test").alias("series"), F.col("actual").alias("pm25")),
        F.struct(F.lit("y_pred_wfv").alias("series"), F.col("forecast").alias("pm25")))).alias("s")
    ).select("hour_local", "s.series", "s.pm25")


def particle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The P1 and P2 hourly series of every site, indexed and split."""
    raw = readings(spark, data_dir).where(F.col("metadata.measurement").isin(*PARTICLE_MEASUREMENTS))
    s = index_series(hourly_series(series_readings(raw)), SERIES_KEYS, "hour_local")
    return s.withColumn("split", F.when(F.col("t") < train_count(F.col("n"), TRAIN_FRACTION), F.lit("train"))
                        .otherwise(F.lit("test")))


def site_series_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation and band of every site's P1 and P2 hourly series."""
    s = _materialised(particle_series(spark, data_dir))
    return acf(s, SERIES_KEYS, "hour_local", "hourly_value")


def site_series_ar_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MAE of AR(1) to AR(30) for every site's particle series."""
    table, _ = order_sweep(particle_series(spark, data_dir), SERIES_KEYS)
    return table


def site_series_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-26 walk-forward forecasts of every site's particle series (null with too few hours)."""
    return series_walk_forward(particle_series(spark, data_dir), SERIES_KEYS,
                               min_equations=WALK_FORWARD_ORDER + 1)


def site_day_ahead_forecast(spark: SparkSession, data_dir: str, hours: int = 24,
                            order: int = WALK_FORWARD_ORDER) -> DataFrame:
    """Forecast of the next 24 hours of every site's particle series, each from its own last hour."""
    from quarry.models.autoregression import forecasts_ahead

    series = _materialised(particle_series(spark, data_dir))
    last = series.groupBy(*SERIES_KEYS).agg(F.max("hour_local").alias("last"))
    ahead = forecasts_ahead(series, SERIES_KEYS, "hourly_value", order, hours)
    return ahead.join(last, SERIES_KEYS).select(
        *SERIES_KEYS, "horizon", F.expr("timestampadd(HOUR, horizon, last)").alias("hour_local"), "forecast")


def run_site_day_ahead_forecast(spark: SparkSession, input_dir: str, output_dir: str, hours: int = 24,
                                order: int = WALK_FORWARD_ORDER) -> dict:
    """Write the forecasts of every site's next hours as a table."""
    path = os.path.join(output_dir, "day_ahead")
    site_day_ahead_forecast(spark, input_dir, hours, order).write.mode("overwrite").parquet(path)
    return {"forecasts": spark.read.parquet(path).count()}


def site_particle_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM10 and PM2.5 of every site side by side, for each hour that at least one series covers."""
    value = lambda name: F.max(F.when(F.col("measurement") == name, F.col("hourly_value")))
    raw = readings(spark, data_dir).where(F.col("metadata.measurement").isin(*PARTICLE_MEASUREMENTS))
    return hourly_series(series_readings(raw)).groupBy("site", "hour_local").agg(
        value("P1").alias("pm10"), value("P2").alias("pm25"))


def run_site_series_walk_forward(spark: SparkSession, input_dir: str, output_dir: str,
                                 order: int = WALK_FORWARD_ORDER) -> dict:
    """Write walk-forward forecasts of every site's particle series, partitioned by site.

    Also writes each series' test error (mean absolute difference of actual and forecast).
    """
    series = particle_series(spark, input_dir)
    wf = series_walk_forward(series, SERIES_KEYS, order, min_equations=order + 1)
    wf.write.mode("overwrite").partitionBy("site").parquet(os.path.join(output_dir, "walk_forward"))
    stored = spark.read.parquet(os.path.join(output_dir, "walk_forward"))
    errors = stored.groupBy("site", "measurement").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("test_mae"))
    errors.write.mode("overwrite").parquet(os.path.join(output_dir, "test_errors"))
    return {"series": spark.read.parquet(os.path.join(output_dir, "test_errors")).count()}


def air_quality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of the PM2.5 workflow: sizes, baseline, best order and test error."""
    from quarry.session import cut_lineage

    series = cut_lineage(pm25_series(spark, data_dir))
    sizes = series.agg(F.count(F.lit(1)).alias("n_hours")).withColumn(
        "n_train", train_count(F.col("n_hours"), TRAIN_FRACTION).cast("bigint")).withColumn(
        "n_test", F.col("n_hours") - F.col("n_train"))
    base = baseline(series, SERIES_KEYS)
    table, _ = order_sweep(series, SERIES_KEYS)
    best_p = table.where(F.col("is_best")).select(*SERIES_KEYS, F.col("p").alias("best_p"))
    wf = series_walk_forward(series, SERIES_KEYS)
    test_mae = wf.groupBy(*SERIES_KEYS).agg(F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("test_mae"))
    s = sizes.first()
    row = base.join(best_p, SERIES_KEYS, "left").join(test_mae, SERIES_KEYS, "left")
    return row.select(F.lit(s["n_hours"]).cast("bigint").alias("n_hours"),
                      F.lit(s["n_train"]).cast("bigint").alias("n_train"),
                      F.lit(s["n_test"]).cast("bigint").alias("n_test"), "train_mean", "baseline_mae",
                      F.col("best_p").cast("int"), "test_mae")


def run_air_quality_forecast(spark: SparkSession, input_dir: str, output_dir: str, site: int = PM25_SITE,
                             measurement: str = PM25_MEASUREMENT, order: int = WALK_FORWARD_ORDER) -> dict:
    """End-to-end forecast job of one site and measurement, writing every table below ``output_dir``.

    ``order`` is that of the walk-forward model.
    """
    def out(name: str) -> str:
        return os.path.join(output_dir, name)

    pm25_series(spark, input_dir, site, measurement).write.mode("overwrite").parquet(out("hourly_series"))
    series = spark.read.parquet(out("hourly_series"))
    series.select("hour_local", "hourly_value", rolling_mean(series, SERIES_KEYS, "hour_local", "hourly_value",
                                                             ROLLING_HOURS).alias("rolling_mean")) \
        .write.mode("overwrite").parquet(out("rolling_mean"))
    acf(series, SERIES_KEYS, "hour_local", "hourly_value").write.mode("overwrite").parquet(out("acf"))
    _pacf_of(series, SERIES_KEYS).write.mode("overwrite").parquet(out("pacf"))
    table, coefs = order_sweep(series, SERIES_KEYS)
    table.write.mode("overwrite").parquet(out("order_sweep"))
    best = coefs.where(F.col("is_best")).first()
    res = _in_sample_best(series, best)
    res.write.mode("overwrite").parquet(out("in_sample"))
    res = spark.read.parquet(out("in_sample"))
    histogram(res, "residual", 10).write.mode("overwrite").parquet(out("residual_histogram"))
    acf(res.withColumn("_series", F.lit(1)), ["_series"], "hour_local", "residual").drop("_series") \
        .write.mode("overwrite").parquet(out("residual_acf"))
    series_walk_forward(series, SERIES_KEYS, order).write.mode("overwrite").parquet(out("walk_forward"))
    wf = spark.read.parquet(out("walk_forward"))
    test_mae = wf.agg(F.avg(F.abs(F.col("actual") - F.col("forecast")))).first()[0]
    return {"best_p": best and int(best["p"]), "test_mae": test_mae}


AIR_READINGS_FLAT_SQL = """
SELECT oid, ts, metadata.site AS site, metadata.measurement AS measurement, metadata.sensor_id AS sensor_id,
  metadata.sensor_type AS sensor_type, metadata.lat AS lat, metadata.lon AS lon,
  CASE metadata.measurement WHEN 'P1' THEN p1 WHEN 'P2' THEN p2 WHEN 'temperature' THEN temperature
    WHEN 'humidity' THEN humidity END AS value
FROM air_readings
"""

USABLE_READINGS_SQL = f"""
SELECT * FROM ({AIR_READINGS_FLAT_SQL})
WHERE site IS NOT NULL AND measurement IN ('P1', 'P2', 'temperature', 'humidity') AND value IS NOT NULL
"""

READINGS_SITE_COUNTS_SQL = """
SELECT metadata.site AS site, count(*) AS n_documents FROM air_readings GROUP BY 1
"""

READINGS_SITE_MEASUREMENTS_SQL = f"""
SELECT site, measurement, count(*) AS n_documents, count(value) AS n_values, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({AIR_READINGS_FLAT_SQL}) f WHERE oid IN (SELECT oid FROM air_readings WHERE metadata IS NOT NULL)
GROUP BY site, measurement
"""

SITE_DAILY_SUMMARY_SQL = f"""
SELECT site, measurement, CAST(ts + INTERVAL 3 HOUR AS DATE) AS day_local, count(*) AS n_readings,
  avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM ({USABLE_READINGS_SQL}) GROUP BY ALL
"""

SITE_SPIKE_SHARE_SQL = f"""
SELECT site, count(*) AS n_particle, count(*) FILTER (WHERE value >= 100) AS n_spikes,
  CAST(count(*) FILTER (WHERE value >= 100) AS DOUBLE) / count(*) AS spike_share
FROM ({AIR_READINGS_FLAT_SQL}) WHERE measurement IN ('P1', 'P2') AND value IS NOT NULL GROUP BY site
"""

READINGS_RESENT_REPORT_SQL = f"""
WITH g AS (SELECT site, count(*) AS c FROM ({USABLE_READINGS_SQL})
           GROUP BY ts, site, measurement, sensor_id, value)
SELECT site, CAST(sum(c) AS BIGINT) AS n_documents, count(*) FILTER (WHERE c > 1) AS n_copy_groups,
  CAST(sum(c) - count(*) AS BIGINT) AS n_extra
FROM g GROUP BY site
"""

READINGS_INGEST_SQL = f"""
SELECT arg_min(oid, oid) AS oid, ts, CAST(ts AS DATE) AS day_utc, site, measurement, sensor_id,
  arg_min(sensor_type, oid) AS sensor_type, arg_min(lat, oid) AS lat, arg_min(lon, oid) AS lon, value AS reading_value
FROM ({USABLE_READINGS_SQL}) GROUP BY ts, site, measurement, sensor_id, value
"""

PM25_HOURLY_SERIES_SQL = """
WITH r AS (
  SELECT date_trunc('hour', ts + INTERVAL 3 HOUR) AS h, p2 FROM air_readings
  WHERE metadata.site = 11 AND metadata.measurement = 'P2' AND p2 IS NOT NULL AND p2 < 100
), m AS (SELECT h, avg(p2) AS v FROM r GROUP BY h),
g AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM m)
SELECT g.h AS hour_local,
  last_value(m.v IGNORE NULLS) OVER (ORDER BY g.h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pm25
FROM g LEFT JOIN m ON g.h = m.h
"""

PM25_TRAIN_TEST_SPLIT_SQL = f"""
WITH s AS ({PM25_HOURLY_SERIES_SQL}),
i AS (SELECT *, row_number() OVER (ORDER BY hour_local) - 1 AS t, count(*) OVER () AS n FROM s)
SELECT hour_local, pm25, CASE WHEN t < floor(0.9 * n) THEN 'train' ELSE 'test' END AS split FROM i
"""

PM25_BASELINE_MAE_SQL = f"""
WITH s AS ({PM25_TRAIN_TEST_SPLIT_SQL}), tr AS (SELECT * FROM s WHERE split = 'train'),
m AS (SELECT avg(pm25) AS mu FROM tr)
SELECT mu AS train_mean, avg(abs(pm25 - mu)) AS baseline_mae FROM tr, m GROUP BY mu
"""

PM25_ROLLING_MEAN_SQL = f"""
WITH s AS ({PM25_HOURLY_SERIES_SQL})
SELECT hour_local, pm25,
  CASE WHEN count(*) OVER w = 168 THEN avg(pm25) OVER w END AS rolling_mean
FROM s WINDOW w AS (ORDER BY hour_local ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
"""

READINGS_HOURLY_ALL_SITES_SQL = f"""
WITH r AS (
  SELECT site, measurement, date_trunc('hour', ts + INTERVAL 3 HOUR) AS h, value
  FROM ({USABLE_READINGS_SQL}) WHERE NOT (measurement IN ('P1', 'P2') AND value >= 100)
), m AS (SELECT site, measurement, h, avg(value) AS v FROM r GROUP BY ALL),
b AS (SELECT site, measurement, min(h) AS lo, max(h) AS hi FROM m GROUP BY ALL),
g AS (SELECT site, measurement, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM b)
SELECT g.site, g.measurement, g.h AS hour_local,
  last_value(m.v IGNORE NULLS) OVER (PARTITION BY g.site, g.measurement ORDER BY g.h
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hourly_value,
  m.v IS NOT NULL AS observed
FROM g LEFT JOIN m ON g.site = m.site AND g.measurement = m.measurement AND g.h = m.h
"""

PM25_ACF_SQL = f"""
WITH s AS ({PM25_HOURLY_SERIES_SQL}),
i AS (SELECT row_number() OVER (ORDER BY hour_local) - 1 AS t, pm25 FROM s),
st AS (SELECT count(*) AS n, avg(pm25) AS mu FROM i),
d AS (SELECT t, pm25 - mu AS d FROM i, st),
k AS (SELECT CAST(range AS INTEGER) AS lag_hours FROM range(0, 400)),
lim AS (SELECT least(floor(10 * log10(n)), n - 1) AS kmax, n FROM st),
s2 AS (SELECT k.lag_hours, sum(a.d * b.d) AS num FROM k, lim, d a JOIN d b ON b.t = a.t - k.lag_hours
       WHERE k.lag_hours <= lim.kmax GROUP BY k.lag_hours),
den AS (SELECT sum(d * d) AS den FROM d),
a AS (SELECT lag_hours, CASE WHEN lag_hours = 0 THEN 1.0 ELSE num / den END AS acf FROM s2, den)
SELECT lag_hours, acf,
  CASE WHEN lag_hours = 0 THEN 0.0 ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag_hours > 0 THEN acf * acf END)
    OVER (ORDER BY lag_hours ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / (SELECT n FROM st)) END AS band
FROM a
"""

SITE_PARTICLE_ALIGNMENT_SQL = f"""
WITH s AS ({READINGS_HOURLY_ALL_SITES_SQL}),
a AS (SELECT site, hour_local, hourly_value AS pm10 FROM s WHERE measurement = 'P1'),
b AS (SELECT site, hour_local, hourly_value AS pm25 FROM s WHERE measurement = 'P2')
SELECT site, hour_local, pm10, pm25 FROM a FULL JOIN b USING (site, hour_local)
"""

SITE_SENSOR_GAPS_SQL = f"""
WITH s AS ({READINGS_HOURLY_ALL_SITES_SQL}),
r AS (SELECT *, sum(CAST(observed AS INTEGER)) OVER (PARTITION BY site, measurement ORDER BY hour_local
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
g AS (SELECT site, measurement, run, count(*) AS len FROM r WHERE NOT observed GROUP BY ALL),
l AS (SELECT site, measurement, max(len) AS longest FROM g GROUP BY ALL),
t AS (SELECT site, measurement, count(*) AS n_hours, count(*) FILTER (WHERE observed) AS n_observed FROM s GROUP BY ALL)
SELECT t.site, t.measurement, n_hours, n_observed, n_hours - n_observed AS n_filled,
  CAST(coalesce(longest, 0) AS BIGINT) AS longest_gap_hours
FROM t LEFT JOIN l ON t.site = l.site AND t.measurement = l.measurement
"""
