"""Nearest neighbours on the globe against a comparison of all pairs."""

import math
import random

from quarry.operators.nearest import nearest_points, points_in_reach


def _metres(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return math.floor(2 * 6371000 * math.asin(math.sqrt(min(h, 1))) + 0.5)


def _wanted(places, points, k):
    out = set()
    for group, lat, lon in places:
        near = sorted((_metres((lat, lon), (a, b)), item) for g, a, b, item in points if g == group)
        out |= {(group, lat, lon, i + 1, item, metres) for i, (metres, item) in enumerate(near[:k])}
    return out


def test_equals_all_pairs(spark):
    draw = random.Random(5)
    # A dense town, a crowded address, both poles, both sides of the date line, and the rest of the world.
    spots = [(19.4 + draw.gauss(0, 0.02), -99.1 + draw.gauss(0, 0.02)) for _ in range(300)]
    spots += [(19.4, -99.1)] * 60 + [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.01, 179.99)]
    spots += [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(100)]
    points = [("a", lat, lon, i) for i, (lat, lon) in enumerate(spots)] + [("b", 1.0, 1.0, 7), ("b", -80.0, 3.0, 3)]
    places = {("a", lat, lon) for lat, lon in spots[::3]} | {("b", 50.0, 50.0), ("c", 0.0, 0.0), ("a", 89.9, -60.0), ("a", 0.0, -179.9)}
    frame = spark.createDataFrame(points, "town string, lat double, lon double, item long")
    asked = spark.createDataFrame(sorted(places) * 2, "town string, lat double, lon double")
    for k in (1, 10):
        got = [tuple(row) for row in nearest_points(asked, frame, k, ["town"]).collect()]
        assert len(got) == len(set(got)) and set(got) == _wanted(places, points, k)


def test_rows_without_location(spark):
    rows = [(None, 1.0, 1), (1.0, None, 2), (math.nan, 1.0, 3), (91.0, 0.0, 4), (0.0, 181.0, 5), (2.0, 2.0, 6)]
    points = spark.createDataFrame(rows, "lat double, lon double, item long")
    assert [(r.lat, r.rank, r.item, r.metres) for r in nearest_points(points, points, 3).collect()] == [(2.0, 1, 6, 0)]
    assert nearest_points(points, points.where("item = 0"), 3).isEmpty()
    assert nearest_points(points.where("item = 0"), points, 3).isEmpty()


def test_few_points_are_compared(spark):
    # An even grid of 3600 points, about 100 m apart.
    grid = spark.range(3600).selectExpr("19.4 + 0.001 * (id div 60) AS lat", "-99.1 + 0.001 * (id % 60) AS lon", "id AS item")
    compared = points_in_reach(grid, grid, 10).count() / 3600
    assert 10 <= compared <= 200
