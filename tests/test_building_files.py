"""Buildings in text files get the classes that the same tree gives them in a table."""

import csv
import os
import tempfile

import pytest

from quarry.plans import buildings as B
from quarry.sources import read_table

ODD = [' leading, "quoted"', "two\nlines", "", None, "None", "É"]


def write_files(rows, columns, folder):
    """Two files with the columns in different orders."""
    for part, order in enumerate([columns[1:4] + columns[:1] + columns[4:], columns[::-1]]):
        with open(os.path.join(folder, f"part {part}.csv"), "w", newline="", encoding="utf-8") as out:
            out.write(",".join(order) + "\n")
            for row in rows[part::2]:
                values = [row[c] for c in order]
                out.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v) for v in values) + "\n")


def test_files_score_like_the_table(spark, sf001):
    tree, codes, _, _ = B.final_tree(spark, sf001)
    model, folder = tempfile.mkdtemp(prefix="model-"), tempfile.mkdtemp(prefix="buildings-")
    B.save_classifier(spark, tree, codes, model)
    table = read_table(spark, sf001, "building_test_features")
    rows = [r.asDict() for r in table.collect()]
    for i, text in enumerate(ODD):
        rows[i]["other_floor_type"] = text
    write_files(rows, table.columns, folder)
    got = B.score_building_files(spark, os.path.join(folder, "*.csv"), model)
    assert got.columns == ["b_id", *B.FEATURES, "severe_damage_pred"]
    found = {r.b_id: r for r in got.collect()}
    assert len(found) == len(rows)
    for row in rows:
        assert {c: found[row["b_id"]][c] for c in table.columns} == row
    changed = {row["b_id"] for row in rows[:len(ODD)]}
    expected = {r.b_id: r.severe_damage_pred for r in B.damage_classifier(spark, sf001).collect()}
    assert {i: r.severe_damage_pred for i, r in found.items() if i not in changed} == {i: c for i, c in expected.items() if i not in changed}


def test_missing_column_is_an_error(spark, sf001):
    tree, codes, _, _ = B.final_tree(spark, sf001)
    model, folder = tempfile.mkdtemp(prefix="model-"), tempfile.mkdtemp(prefix="buildings-")
    B.save_classifier(spark, tree, codes, model)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as out:
        csv.writer(out).writerows([["b_id", "age_building"], [1, 2]])
    with pytest.raises(ValueError, match="roof_type"):
        B.score_building_files(spark, os.path.join(folder, "*.csv"), model)
