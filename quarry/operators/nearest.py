"""Exact nearest neighbours on the globe, without comparing every place with every point.

Places and points become unit vectors in a cube that is halved again and again, so that
poles and the date line need no special care.  A place looks for the smallest cell around
it that holds k points.  Its k nearest are then no further away than that cell's farthest
corner, and only points within this reach are compared, found through the cells of twice the
size that it touches.  Where points are dense the cells are small, so a place meets a number of points that depends on k and on how abruptly the density
changes near it, not on the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0
#: Halvings of the cube around the globe; the smallest cells are about 100 m wide.
LEVELS = 17
#: Added to every reach, since points at equal whole metres are ranked by their items.
ROUNDING_M = 2.0


def has_location(lat: str = "lat", lon: str = "lon") -> Column:
    """Whether both coordinates are numbers within their ranges (false for null and NaN)."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def metres_between(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in whole metres."""
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + \
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))).cast("long")


def _with_vector(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})


def _index(axis: str, offset: Column | float = 0.0) -> Column:
    """Position along an axis of the cell that holds a vector moved by ``offset``, on the row's ``_level``."""
    cells = F.pow(F.lit(2.0), F.col("_level"))
    return F.greatest(F.least(F.floor((F.col(axis) + offset + 1) / 2 * cells), cells - 1), F.lit(0)).cast("long")


def _farthest_corner() -> Column:
    """Distance, in the cube, from a vector to the farthest corner of its cell on the row's ``_level``."""
    width = F.pow(F.lit(2.0), 1 - F.col("_level"))
    total = F.lit(0.0)
    for axis in ("_x", "_y", "_z"):
        inside = F.col(axis) + 1 - _index(axis) * width
        total += F.pow(F.greatest(inside, width - inside), 2)
    return F.sqrt(total)


def _cell(x: Column, y: Column, z: Column) -> Column:
    """One number for a cell of the row's ``_level``."""
    size = F.lit(1 << LEVELS).cast("long")
    return ((F.col("_level").cast("long") * size + x) * size + y) * size + z


def points_in_reach(places: DataFrame, points: DataFrame, k: int, within: Sequence[str] = ()) -> DataFrame:
    """Every distinct place with the points among which its k nearest are.

    Takes what ``nearest_points`` takes; returns the columns of ``within``, lat, lon, item and metres.
    """
    keys = [*within, "lat", "lon"]
    copies = F.row_number().over(Window.partitionBy(*keys).orderBy("item"))
    points = points.where(has_location()).select(*keys, "item").withColumn("_n", copies).where(F.col("_n") <= k)
    points = _with_vector(points.drop("_n")).withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    points = points.withColumn("_cell", _cell(_index("_x"), _index("_y"), _index("_z")))
    places = _with_vector(places.where(has_location()).select(*keys).distinct())

    full = points.groupBy(*within, "_cell").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k).drop("_n")
    own = places.withColumn("_level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))))
    own = own.withColumn("_cell", _cell(_index("_x"), _index("_y"), _index("_z")))
    finest = own.join(full, [*within, "_cell"]).groupBy(*keys).agg(F.max("_level").alias("_finest"))
    search = places.join(finest, keys, "left").withColumn("_level", F.coalesce("_finest", F.lit(0)))
    search = search.withColumn("_reach", _farthest_corner() + ROUNDING_M / EARTH_RADIUS_M)
    search = search.withColumn("_level", F.greatest(F.col("_level") - 1, F.lit(0)))

    for axis in ("_x", "_y", "_z"):
        search = search.withColumn(f"{axis}_at", F.explode(F.sequence(_index(axis, -F.col("_reach")), _index(axis, F.col("_reach")))))
    arc = 2 * EARTH_RADIUS_M * F.asin(F.least(F.col("_reach") / 2, F.lit(1.0))) + ROUNDING_M
    search = search.select(*keys, _cell(F.col("_x_at"), F.col("_y_at"), F.col("_z_at")).alias("_cell"), arc.alias("_metres"))
    found = search.join(
        points.select(*within, "_cell", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "item"), [*within, "_cell"])
    found = found.withColumn("metres", metres_between(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")))
    return found.where(F.col("metres") <= F.col("_metres")).select(*keys, "item", "metres")


def nearest_points(places: DataFrame, points: DataFrame, k: int, within: Sequence[str] = ()) -> DataFrame:
    """The k points nearest to every place, or all points if there are fewer.

    ``places`` has lat and lon, ``points`` has lat, lon and item, any value that can be
    ordered; both have the columns named in ``within``, and only points that equal a place in
    these are compared with it.  Distances are whole metres; on a tie the smaller item is
    nearer.  Returns one row per distinct place and neighbour: the columns of ``within``, lat,
    lon, rank (from 1), item and metres.  Rows without a valid location are ignored, and
    places without any point have no row.

    Of the points at one location only the k smallest can be neighbours, so places and points
    repeated any number of times are reduced before they are shuffled.
    """
    keys = [*within, "lat", "lon"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("metres", "item"))
    return points_in_reach(places, points, k, within).withColumn("rank", rank).where(F.col("rank") <= k).select(
        *keys, "rank", "item", "metres")
