"""Time-series operators over long frames ``(series keys..., time, value)``.

Every operator takes the series keys explicitly, so many series are processed at
once and spread over the cluster by key.  Windows are always partitioned by the
series keys; the rows of one series are its regular hourly values, whose number is
bounded by the time span, not by the volume of raw readings (the raw readings are
reduced by a partial aggregation before any shuffle).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_by_value

# Pandas functions defined here run in Python workers; send their code with the task
# so executors need not have this package installed.
ship_by_value(__name__)


def local_time(ts: str | Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of a zone-less timestamp that means UTC (stays zone-less)."""
    x = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), x)


def hour_floor(ts: str | Column) -> Column:
    """Start of the hour of a zone-less timestamp, still zone-less."""
    x = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(x), F.month(x), F.dayofmonth(x), F.hour(x), F.lit(0), F.lit(0))


def regular_hourly(df: DataFrame, keys: Sequence[str], hour_col: str, value_col: str,
                   out_col: str = "value") -> DataFrame:
    """Hourly mean per series, one row per hour from its first to its last non-empty hour.

    An hour without readings takes the value of the latest earlier hour (forward fill,
    without limit); ``observed`` tells whether the hour held readings.

    Plan: the raw rows are reduced to hourly means (partial aggregation before the one
    shuffle of raw data); the series' first and last hours come from a window over
    those hourly rows (a second, small shuffle by series key), so the raw data is
    scanned once.  The missing hours are generated from each series' first row,
    merged with the observed hours by an aggregation and forward filled by a running
    window; both reuse the series partitioning without another shuffle.
    """
    keys = list(keys)
    hourly = df.groupBy(*keys, hour_col).agg(F.avg(value_col).alias("_mean"))
    series = Window.partitionBy(*keys)
    spans = hourly.withColumn("_lo", F.min(hour_col).over(series)).withColumn("_hi", F.max(hour_col).over(series))
    # Each observed hour emits itself; the series' first hour also emits every hour of the span.
    own = F.array(F.struct(F.col(hour_col).alias("_h"), F.col("_mean").alias("_m")))
    span = F.expr(f"transform(sequence(0, timestampdiff(HOUR, _lo, _hi)), "
                  f"k -> named_struct('_h', timestampadd(HOUR, k, _lo), '_m', IF(k = 0, _mean, CAST(NULL AS DOUBLE))))")
    entries = spans.select(*keys, F.explode(F.when(F.col(hour_col) == F.col("_lo"), span).otherwise(own)).alias("_e"))
    merged = entries.groupBy(*keys, F.col("_e._h").alias(hour_col)).agg(F.max("_e._m").alias("_mean"))
    w = Window.partitionBy(*keys).orderBy(hour_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.select(*keys, hour_col, F.last("_mean", ignorenulls=True).over(w).alias(out_col),
                         F.col("_mean").isNotNull().alias("observed"))


def index_series(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``t`` (0-based position in the series) and ``n`` (series length)."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumn("t", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int"))


def train_count(n: Column, train_fraction: float = 0.9) -> Column:
    """Rows in the training part of an ordered split: floor(fraction * n)."""
    return F.floor(F.lit(train_fraction) * n).cast("int")


def ordered_split(indexed: DataFrame, train_fraction: float = 0.9, label_col: str = "split") -> DataFrame:
    """Label the first floor(fraction n) rows of each series 'train', the rest 'test'."""
    m = train_count(F.col("n"), train_fraction)
    return indexed.withColumn(label_col, F.when(F.col("t") < m, F.lit("train")).otherwise(F.lit("test")))


def rolling_mean(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, window: int) -> Column:
    """Trailing mean over the row and the ``window - 1`` rows before it; null until full."""
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(1 - window, Window.currentRow)
    return F.when(F.count(F.lit(1)).over(w) == window, F.avg(value_col).over(w))


def max_acf_lag(n: Column) -> Column:
    """Default number of lags: min(floor(10 log10 n), n - 1)."""
    return F.least(F.floor(F.lit(10.0) * F.log10(n)), n - 1).cast("int")


def acf(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
        lag_limit: Column | None = None) -> DataFrame:
    """Autocorrelation per series and lag, with the 95% Bartlett band.

    acf(k) is the lag-k sum of products of deviations from the series mean over the
    total sum of squares.  band(k) = 1.96 sqrt((1 + 2 sum_{j<k} acf(j)^2) / n), 0 at lag 0.
    Lags run to ``lag_limit`` (default min(floor(10 log10 n), n - 1)).  The products for
    all lags are formed in one ordered window pass with ``lag`` and summed in one
    aggregation per series; the band is a running sum over each series' lags.
    A constant series has null acf and band beyond lag 0.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    sized = df.where(F.col(value_col).isNotNull()).withColumn("_n", F.count(F.lit(1)).over(whole))
    limit = lag_limit if lag_limit is not None else max_acf_lag(F.col("_n"))
    # Deviations of equal values from their mean need not be exactly 0.
    constant = F.min(value_col).over(whole) == F.max(value_col).over(whole)
    sized = sized.withColumn("_K", limit).withColumn("_constant", constant)
    k_max = sized.agg(F.max("_K")).first()[0]
    if k_max is None:
        schema = df.select(*keys).schema.add("lag_hours", T.IntegerType()).add("acf", T.DoubleType()) \
            .add("band", T.DoubleType())
        return df.sparkSession.createDataFrame([], schema)
    k_max = max(int(k_max), 0)
    dev = sized.withColumn("_d", F.col(value_col) - F.avg(value_col).over(whole))
    w = Window.partitionBy(*keys).orderBy(order_col)
    prods = dev.select(*keys, "_n", "_K", "_constant", *[(F.col("_d") * F.lag("_d", k).over(w)).alias(f"_p{k}")
                                          for k in range(k_max + 1)])
    sums = prods.groupBy(*keys).agg(F.first("_n").alias("_n"), F.first("_K").alias("_K"),
                                    F.first("_constant").alias("_constant"),
                                    *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(k_max + 1)])
    long = sums.select(*keys, "_n", "_K", "_constant", "_s0", F.posexplode(F.array(*[F.col(f"_s{k}") for k in range(k_max + 1)]))
                       .alias("lag_hours", "_s")).where(F.col("lag_hours") <= F.col("_K"))
    value = F.when(F.col("lag_hours") == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("_s"), F.col("_s0")))
    long = long.withColumn("acf", F.when(F.col("_constant"), F.when(F.col("lag_hours") == 0, F.lit(1.0)))
                           .otherwise(value))
    lw = Window.partitionBy(*keys).orderBy("lag_hours").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum(F.when(F.col("lag_hours") > 0, F.col("acf") * F.col("acf"))).over(lw), F.lit(0.0))
    band = F.when(F.col("lag_hours") == 0, F.lit(0.0)).when(F.col("acf").isNull(), F.lit(None)).otherwise(
        F.lit(1.96) * F.sqrt((F.lit(1.0) + 2 * earlier) / F.col("_n")))
    return long.select(*keys, F.col("lag_hours").cast("int"), F.col("acf").cast("double"),
                       band.cast("double").alias("band"))


def _durbin_levinson(r: list[float], k_max: int) -> list[float]:
    """Partial autocorrelations 1..k_max from autocorrelations r[0..k_max] (r[0] = 1)."""
    out: list[float] = []
    phi_prev: list[float] = []
    for k in range(1, k_max + 1):
        if k == 1:
            phi_kk = r[1]
            phi = [phi_kk]
        else:
            num = r[k] - sum(phi_prev[j] * r[k - 1 - j] for j in range(k - 1))
            den = 1.0 - sum(phi_prev[j] * r[j + 1] for j in range(k - 1))
            phi_kk = num / den if den != 0 else float("nan")
            phi = [phi_prev[j] - phi_kk * phi_prev[k - 2 - j] for j in range(k - 1)] + [phi_kk]
        out.append(phi_kk)
        phi_prev = phi
    return out


def pacf(acf_df: DataFrame, sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial autocorrelation per series by Yule-Walker (Durbin-Levinson), band 1.96 / sqrt(n).

    ``acf_df`` holds ``keys, lag_hours, acf``; ``sizes`` holds ``keys, n``.  Lags run to
    min(floor(10 log10 n), floor(n / 2) - 1).  Each series' recursion sees only its
    own autocorrelations (a few dozen numbers), grouped by series key.
    """
    keys = list(keys)
    joined = acf_df.join(sizes, keys)
    out_schema = T.StructType([*(f for f in acf_df.schema.fields if f.name in keys),
                               T.StructField("lag_hours", T.IntegerType()), T.StructField("pacf", T.DoubleType()),
                               T.StructField("band", T.DoubleType())])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag_hours")
        n = int(pdf["n"].iloc[0])
        k_max = min(int(math.floor(10 * math.log10(n))) if n > 0 else 0, n // 2 - 1)
        r = [float(v) if v is not None and not pd.isna(v) else float("nan") for v in pdf["acf"].tolist()]
        k_max = max(min(k_max, len(r) - 1), 0)
        vals = [1.0] + (_durbin_levinson(r, k_max) if k_max > 0 else [])
        band = 1.96 / math.sqrt(n) if n > 0 else float("nan")
        rows = {k: pdf[k].iloc[0] for k in keys}
        return pd.DataFrame({**{k: [v] * (k_max + 1) for k, v in rows.items()},
                             "lag_hours": list(range(k_max + 1)),
                             "pacf": [None if (isinstance(v, float) and math.isnan(v)) else v for v in vals],
                             "band": [band] * (k_max + 1)})

    if keys:
        return joined.groupBy(*keys).applyInPandas(per_series, out_schema)
    return joined.withColumn("_one", F.lit(1)).groupBy("_one").applyInPandas(per_series, out_schema)
