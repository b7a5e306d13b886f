"""Idempotent hourly merges and the document stream, on hand-made documents."""

import datetime as dt
import os
import tempfile
import time

from quarry.sources.tables import AIR_READINGS
from quarry.streaming import forecast, hourly


def _docs(spark, rows):
    # Made-up sensor documents for the test: (oid, ts, site, measurement, value).
    data = []
    for oid, ts, site, meas, value in rows:
        meta = None if site is None and meas is None else (site, meas, 1, "X", 0.0, 0.0)
        cols = {"P1": None, "P2": None, "temperature": None, "humidity": None}
        if meas in cols:
            cols[meas] = value
        data.append((oid, ts, meta, cols["P1"], cols["P2"], cols["temperature"], cols["humidity"]))
    return spark.createDataFrame(data, AIR_READINGS)


def _t(h, m=0):
    return dt.datetime(2026, 1, 1, h, m)


ROWS = [("a", _t(0, 5), 11, "P2", 10.0), ("b", _t(0, 55), 11, "P2", 20.0), ("c", _t(1, 1), 11, "P2", 500.0),
        ("d", _t(0, 30), 12, "P1", 7.0), ("e", _t(0, 31), None, None, 3.0), ("f", _t(2, 0), 11, "P2", None),
        ("g", _t(0, 40), 11, "bogus", 1.0)]


def test_merge_is_idempotent_and_additive(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="hourly-"), "t")
    docs = _docs(spark, ROWS)
    hourly.merge_documents(docs.where("oid in ('a', 'd')"), table, 0)
    hourly.merge_documents(docs.where("oid in ('b', 'c', 'e', 'f', 'g')"), table, 1)
    hourly.merge_documents(docs.where("oid in ('b', 'c', 'e', 'f', 'g')"), table, 1)
    got = {(r.site, r.measurement, r.hour_utc.hour): (r.n_readings, r.value_sum, r.mean_value)
           for r in hourly.hourly_table(spark, table).collect()}
    assert got == {(11, "P2", 0): (2, 30.0, 15.0), (11, "P2", 1): (1, 500.0, 500.0), (12, "P1", 0): (1, 7.0, 7.0)}
    assert hourly.merged_batches(spark, table) == [0, 1]
    # A complete batch's id is not merged again, even with other documents.
    hourly.merge_documents(docs.where("oid = 'a'"), table, 1)
    assert sorted(r.n_readings for r in hourly.hourly_table(spark, table).collect()) == [1, 1, 2]


def test_first_batch_without_usable_documents(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="hourly-"), "t")
    docs = _docs(spark, ROWS)
    hourly.merge_documents(docs.where("oid in ('e', 'f')"), table, 0)
    assert hourly.hourly_table(spark, table).collect() == [] and hourly.merged_batches(spark, table) == [0]
    hourly.merge_documents(docs.where("oid = 'a'"), table, 1)
    assert [r.n_readings for r in hourly.hourly_table(spark, table).collect()] == [1]


def test_no_batches_before_the_first_merge(spark):
    assert hourly.merged_batches(spark, os.path.join(tempfile.mkdtemp(prefix="hourly-"), "new")) == []


def test_stream_survives_restart_and_late_documents(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(work, x) for x in ("landing", "table", "ckpt"))
    docs = _docs(spark, ROWS)
    docs.where("oid in ('b', 'c')").coalesce(1).write.parquet(os.path.join(landing, "f0"))
    q = hourly.start_hourly_stream(spark, os.path.join(landing, "*"), table, ckpt, files_per_batch=1)
    q.awaitTermination()
    time.sleep(1.1)
    # A late document for an hour already aggregated arrives after a restart.
    docs.where("oid in ('a', 'd', 'e')").coalesce(1).write.parquet(os.path.join(landing, "f1"))
    q = hourly.start_hourly_stream(spark, os.path.join(landing, "*"), table, ckpt, files_per_batch=1)
    q.awaitTermination()
    q = hourly.start_hourly_stream(spark, os.path.join(landing, "*"), table, ckpt, files_per_batch=1)
    q.awaitTermination()
    got = {(r.site, r.hour_utc.hour): r.n_readings for r in hourly.hourly_table(spark, table).collect()}
    assert got == {(11, 0): 2, (11, 1): 1, (12, 0): 1}


def test_forecasts_survive_restart_late_documents_and_replay(spark):
    work = tempfile.mkdtemp(prefix="forecast-")
    landing, hours, forecasts, ckpt = (os.path.join(work, x) for x in ("landing", "hours", "forecasts", "ckpt"))
    start = dt.datetime(2026, 1, 1)
    rows = [(str(h), start + dt.timedelta(hours=h), 11, "P2", 20 + (h * h) % 17 + h % 5) for h in range(60)]
    late = [("late", start + dt.timedelta(hours=7, minutes=30), 11, "P2", 90.0)]

    def run(name, documents):
        _docs(spark, [(*r[:4], float(r[4])) for r in documents]).write.parquet(os.path.join(landing, name))
        forecast.start_forecast_stream(spark, os.path.join(landing, "*"), hours, forecasts, ckpt, order=2).awaitTermination()
        return {r.hour_local: (r.actual, r.forecast) for r in forecast.forecasts_table(spark, forecasts).collect()}

    assert run("empty", [("x", start, 11, "P2", 500.0)]) == {}
    first = run("f0", rows[:40])
    second = run("f1", rows[40:])
    third = run("f2", late)
    assert len(first) == 4 and len(second) == len(third) == 6
    assert not first.keys() & second.keys()
    assert second.keys() == third.keys() and all(second[h][1] != third[h][1] for h in second)
    forecast.refresh_forecasts(spark, hours, forecasts, 3, order=2)
    again = {r.hour_local: (r.actual, r.forecast) for r in forecast.forecasts_table(spark, forecasts).collect()}
    assert again == third
