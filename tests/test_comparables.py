"""The comparables job writes every apartment's neighbours, and values that follow from them."""

import os
import tempfile

from quarry.plans.comparables import mexico_comparable_prices, run_comparable_prices


def test_job_writes_comparables_and_values(spark, odd):
    out = tempfile.mkdtemp(prefix="comparables-")
    run_comparable_prices(spark, odd, out, k=3)
    nearest = spark.read.parquet(os.path.join(out, "comparables"))
    values = spark.read.parquet(os.path.join(out, "valuations"))
    want = {tuple(r) for r in mexico_comparable_prices(spark, odd, 3).collect()}
    assert {tuple(r) for r in values.collect()} == want and any(r[1] == 0 for r in want)
    counts = {r.listing_id: r["count"] for r in nearest.groupBy("listing_id").count().collect()}
    assert counts == {r[0]: r[1] for r in want if r[1]}
