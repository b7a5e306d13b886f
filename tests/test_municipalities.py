"""Damage totals of municipalities: exact counts, and predictions that follow what a district teaches."""

import os

import pytest

from conftest import duck
from quarry.plans.buildings import FEATURES, NUMERIC_FEATURES
from quarry.plans.municipalities import damage_municipality_totals, municipality_totals, surveyed_buildings

COUNTS_SQL = """
WITH b AS (SELECT DISTINCT district_id, vdcmun_id, building_id FROM id_map SEMI JOIN building_structure USING (building_id)),
g AS (SELECT building_id, max(TRY_CAST(right(damage_grade, 1) AS INTEGER)) AS grade FROM building_damage GROUP BY ALL)
SELECT district_id, vdcmun_id, count(*), count(grade), count(*) FILTER (WHERE grade > 3)
FROM b LEFT JOIN g USING (building_id) GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_and_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = damage_municipality_totals(spark, data_dir).collect()
    assert {tuple(r)[:5] for r in got} == set(duck(data_dir).execute(COUNTS_SQL).fetchall()) and len(got) > 1
    for r in got:
        assert 0 <= r.n_predicted <= r.n_buildings - r.n_assessed
        assert r.severe_share == (r.n_severe + r.n_predicted) / r.n_buildings


def _building(district, town, b_id, roof, severe):
    # A made-up building whose roof alone decides the damage.
    values = {name: 1 if name in NUMERIC_FEATURES else "x" for name in FEATURES} | {"roof_type": roof}
    return (district, town, b_id, *values.values(), severe)


def test_predictions_follow_the_district(spark):
    rows = [_building(1, 10, i, "tin" if i % 2 else "tile", i % 2) for i in range(40)]
    rows += [_building(1, 11, 50, "tin", None), _building(1, 11, 51, "tile", None), _building(1, 11, 52, "tin", None)]
    # The same roofs mean the opposite in district 2; all of district 3 is severe; nobody saw district 4.
    rows += [_building(2, 20, 100 + i, "tin" if i % 2 else "tile", 1 - i % 2) for i in range(40)]
    rows += [_building(2, 20, 150, "tin", None), _building(3, 30, 200, "tin", 1), _building(3, 31, 201, "tile", None)]
    rows += [_building(4, 40, 300, "tin", None)]
    kinds = ", ".join(f"{name} {'long' if name in NUMERIC_FEATURES else 'string'}" for name in FEATURES)
    buildings = spark.createDataFrame(rows, f"district_id long, vdcmun_id long, b_id long, {kinds}, severe_damage int")
    got = {(r.district_id, r.vdcmun_id): tuple(r)[2:] for r in municipality_totals(buildings).collect()}
    assert got == {(1, 10): (40, 40, 20, 0, 0.5), (1, 11): (3, 0, 0, 2, 2 / 3), (2, 20): (41, 40, 20, 0, 20 / 41),
                   (3, 30): (1, 1, 1, 0, 1.0), (3, 31): (1, 0, 0, 1, 1.0), (4, 40): (1, 0, 0, None, None)}
    assert municipality_totals(buildings.where("b_id < 0")).isEmpty()


def test_highest_grade_counts(spark):
    ids = spark.createDataFrame([(1, 3, 30), (1, 3, 30), (2, 3, 30), (9, 3, 30)], "building_id long, district_id long, vdcmun_id long")
    kinds = ", ".join(f"{name} {'long' if name in NUMERIC_FEATURES else 'string'}" for name in FEATURES)
    structure = spark.createDataFrame([_building(3, 30, i, "tin", None)[2:-1] for i in (1, 2)], f"building_id long, {kinds}")
    damage = spark.createDataFrame([(1, "Grade 2"), (1, " Grade 5"), (2, None)], "building_id long, damage_grade string")
    got = surveyed_buildings(ids, structure, damage).collect()
    assert {(r.b_id, r.severe_damage) for r in got} == {(1, 1), (2, None)} and len(got) == 2
