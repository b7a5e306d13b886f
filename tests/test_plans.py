"""Job-level rules on small hand-made tables written to a temporary folder."""

import os
import tempfile
from collections import Counter

from quarry.operators import relational
from quarry.plans import buildings, candidates, municipalities
from quarry.sources import TABLE_SCHEMAS, read_table


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _structure(bid, roof="Light"):
    return (bid, 2, 1, 10, 300, 18, "Flat", "Mud", roof, "Mud", "Timber", "Detached", "Rect", "Stone", 9, "Damaged")


def test_extract_keeps_distinct_grades_and_drops_copies(spark):
    folder = tempfile.mkdtemp(prefix="buildings-")
    _write(spark, folder, "id_map", [(1, 3, 30), (1, 3, 30), (2, 3, 30), (3, 3, 30), (4, 5, 50)])
    _write(spark, folder, "building_structure", [_structure(1), _structure(2), _structure(3, "Slab"), _structure(4)])
    _write(spark, folder, "building_damage", [
        (1, "Grade 4", "A", 0.0, "x"), (1, "Grade 4", "A", 0.0, "x"),
        (2, "Grade 4", "A", None, "x"), (2, " Grade 4", "A", None, "x"), (2, "Grade 2", "A", 1.0, "x"),
        (3, "Grade 1", "A", None, "x"), (4, "Grade 5", "A", None, "x")])
    ext = buildings.building_dataset_extract(spark, folder, 3).collect()
    assert Counter(r.b_id for r in ext) == {1: 1, 2: 3, 3: 1}
    assert sorted(r.severe_damage for r in ext if r.b_id == 2) == [0, 1, 1]
    assert "count_floors_pre_eq" not in buildings.building_dataset_extract(spark, folder, 3).columns
    rates = {r.roof_type: (r.n, r.severe_rate, r.rate_order)
             for r in buildings.roof_type_severe_rate(spark, folder, 3).collect()}
    assert rates == {"Slab": (1, 0.0, 1), "Light": (4, 0.75, 2)}
    conflicts = {r.building_id: (r.n_rows, r.min_grade, r.max_grade)
                 for r in buildings.damage_reassessment_conflicts(spark, folder).collect()}
    assert conflicts == {2: (3, 2, 4)}


def test_building_tables_are_not_joined_by_broadcast(spark):
    folder = tempfile.mkdtemp(prefix="buildings-")
    _write(spark, folder, "id_map", [(1, 3, 30), (2, 3, 30), (3, 3, 30)])
    _write(spark, folder, "building_structure", [_structure(1), _structure(2)])
    _write(spark, folder, "building_damage", [(1, "Grade 4", "A", 0.0, "x"), (3, "Grade 2", "A", 0.0, "x")])
    losses = buildings.building_join_losses(spark, folder)
    assert [tuple(r) for r in losses.collect()] == [(3, 3, 1, 1, 0, 1)]
    extract = buildings.building_dataset_extract(spark, folder, 3)
    assert [(r.b_id, r.severe_damage) for r in extract.collect()] == [(1, 1)]
    surveyed = municipalities.surveyed_buildings(
        *[read_table(spark, folder, name) for name in ("id_map", "building_structure", "building_damage")])
    assert sorted((r.b_id, r.severe_damage) for r in surveyed.collect()) == [(1, 1), (2, None)]
    for result in (losses, extract, surveyed):
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_partitions_of_the_extract_follow_the_rows(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="buildings-")
    _write(spark, folder, "id_map", [(i, 3, 30) for i in range(60)])
    _write(spark, folder, "building_structure", [_structure(i) for i in range(60)])
    _write(spark, folder, "building_damage", [(i, "Grade 4", "A", 0.0, "x") for i in range(60)])
    monkeypatch.setattr(relational, "ROWS_PER_PARTITION", 2)
    extract = buildings.building_dataset_extract(spark, folder, 3)
    assert extract.rdd.getNumPartitions() == 30
    assert sorted(r.b_id for r in extract.collect()) == list(range(60))


def _cand(sid, gender="Male", exp="12", size=None, last="2", edu="Graduate", enrol="no_enrollment",
          major="STEM", ctype=None, rel="Has relevant experience"):
    # Made-up candidate record for the test.
    return (sid, f"city_{sid % 7}", 0.92, gender, rel, enrol, edu, major, exp, size, ctype, last, 10, 1.0)


def test_clean_rules_and_shortlist_ranking(spark):
    folder = tempfile.mkdtemp(prefix="candidates-")
    rows = [
        _cand(1, size="1000-4999", exp=" 15 ", last="never", rel=" \tNo relevant experience"),
        _cand(2, size="5000-9999", exp="2", major=None),
        _cand(3, gender=None, size="10000+"),
        _cand(4, exp="0", size=None),
        _cand(5, size="10/49", exp=">20", edu="Phd"),
        _cand(6, size="1000-4999", exp="10", edu="Phd", enrol="Full time course"),
        _cand(7, size="1000-4999", exp="10", edu="Phd", enrol="Full time course"),
        _cand(8, size="50-99", exp="20"),
        _cand(9, size=None, exp="11", major="Arts"),
    ]
    _write(spark, folder, "candidates", rows)
    clean = {r.student_id: r for r in candidates.candidate_clean(spark, folder).collect()}
    assert 3 not in clean
    assert clean[1].experience == "15" and clean[1].last_new_job is None and clean[1].relevant_experience is False
    assert clean[1].city == "1" and abs(clean[1].city_development_index - 0.919921875) < 1e-9
    assert clean[2].major_discipline == "STEM" and clean[4].company_size is None
    assert clean[5].company_size is None and clean[1].company_type == "Missing" and clean[1].job_change is True
    # A drawn '0' or '10/49' is not a level and ends up null like any other off-list value.
    assert clean[9].company_size in {"1000-4999", "5000-9999", "10000+", "50-99", None}
    short = {r.student_id: r.sort_rank for r in candidates.candidate_shortlist(spark, folder).collect()}
    assert 2 not in short and 5 not in short and 8 not in short
    assert short[6] == short[7] == 1 and short[1] == 3


def test_ids_beyond_the_int_range_stay_whole(spark):
    for first, kind in ((1, "int"), (3_000_000_000, "bigint")):
        folder = tempfile.mkdtemp(prefix="candidates-")
        _write(spark, folder, "candidates", [_cand(first + i, size="1000-4999") for i in range(3)])
        clean = candidates.candidate_clean(spark, folder)
        assert dict(clean.dtypes)["student_id"] == kind
        for result in (clean, candidates.candidate_shortlist(spark, folder), candidates.candidate_job_change_model(spark, folder)):
            assert sorted(r.student_id for r in result.collect()) == [first, first + 1, first + 2]
