"""Pollution episodes on made-up sensor documents, in several orders and batches."""

import datetime as dt
import os
import random
import tempfile

from quarry.sources.tables import AIR_READINGS
from quarry.streaming.episodes import episodes_table, merge_episodes, start_episode_stream


def _docs(spark, rows):
    # Made-up sensor documents: (site, UTC hour of the day, PM2.5 value).
    return spark.createDataFrame([
        (f"{i:024x}", dt.datetime(2026, 1, 1, hour, 7 + i % 50), (site, "P2", 1, "X", 0.0, 0.0), None, value, None, None)
        for i, (site, hour, value) in enumerate(rows)], AIR_READINGS)


def _merged(spark, batches):
    """The table after each batch, as {(site, start hour): (end hour, hours, peak, mean, open)}; local time is UTC + 3."""
    folder = tempfile.mkdtemp(prefix="episodes-")
    hours, table = os.path.join(folder, "hours"), os.path.join(folder, "episodes")
    for i, rows in enumerate(batches):
        merge_episodes(_docs(spark, rows), hours, table, i)
        yield {(r.site, r.start_local.hour - 3): (r.end_local.hour - 3, r.n_hours, r.peak, round(r.mean_value, 9), r.is_open)
               for r in episodes_table(spark, table).collect()}


def test_late_documents_change_episodes(spark):
    steps = list(_merged(spark, [
        [(1, 0, 40.0), (1, 1, 36.0), (1, 2, 35.0), (1, 3, 50.0)],
        [(2, 5, 90.0), (2, 6, 120.0), (2, 7, None)],  # an outlier and a missing value are no readings
        [(1, 2, 45.0)],                               # joins both episodes of site 1
        [(1, 0, 0.0), (1, 6, 1.0)],                   # shortens the joined one; hours 4 and 5 are filled forward
        [(2, 5, 0.0), (2, 5, 0.0)],                   # undoes the episode of site 2
    ]))
    assert steps[0] == {(1, 0): (1, 2, 40.0, 38.0, False), (1, 3): (3, 1, 50.0, 50.0, True)}
    assert steps[1] == steps[0] | {(2, 5): (5, 1, 90.0, 90.0, True)}
    assert steps[2] == {(1, 0): (3, 4, 50.0, 41.5, True), (2, 5): (5, 1, 90.0, 90.0, True)}
    assert steps[3] == {(1, 1): (5, 5, 50.0, 45.2, False), (2, 5): (5, 1, 90.0, 90.0, True)}
    assert steps[4] == {(1, 1): (5, 5, 50.0, 45.2, False)}


def test_order_does_not_matter_and_batches_can_be_repeated(spark):
    draw = random.Random(3)
    rows = [(site, draw.randrange(20), draw.uniform(10, 60)) for site in (1, 2, 3) for _ in range(25)]
    whole = list(_merged(spark, [rows]))[-1]
    draw.shuffle(rows)
    parts = [[], rows[:10], rows[10:50], rows[50:]]
    assert len(whole) > 3 and list(_merged(spark, parts))[-1].keys() == whole.keys()

    folder = tempfile.mkdtemp(prefix="episodes-")
    hours, table = os.path.join(folder, "hours"), os.path.join(folder, "episodes")
    for batch in (0, 0, 1, 1):
        merge_episodes(_docs(spark, rows[batch::2]), hours, table, batch)
    assert {(r.site, r.start_local.hour - 3) for r in episodes_table(spark, table).collect()} == whole.keys()


def test_stream_goes_on_after_a_stop(spark):
    folder = tempfile.mkdtemp(prefix="episodes-")
    source, hours, table, progress = (os.path.join(folder, name) for name in ("in", "hours", "episodes", "progress"))
    for rows in ([(1, 0, 40.0)], [(1, 1, 60.0)]):
        _docs(spark, rows).write.mode("append").parquet(source)
        start_episode_stream(spark, source, hours, table, progress).awaitTermination()
    assert [(r.n_hours, r.peak, r.mean_value) for r in episodes_table(spark, table).collect()] == [(2, 60.0, 50.0)]
