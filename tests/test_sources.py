"""Round trips through delimited text and JSON documents written by the tests."""

import json
import os
import tempfile

from quarry.sources import (
    TABLE_SCHEMAS, count_by, distinct_values, find_documents, read_csv, read_documents, read_matching_files,
)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_csv_tokens_become_nulls(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "c.csv")
    _write(path, 'student_id,city,training_hours,job_change,company_size\n'
                 '1,city_1,10,1.0,"10-49"\n2,NA,,0,\n3,"city, 3",NA,1,<10\n')
    schema = TABLE_SCHEMAS["candidates"]
    rows = {r.student_id: r for r in read_csv(spark, path, schema).collect()}
    assert rows[2].city is None and rows[2].training_hours is None and rows[2].company_size is None
    assert rows[3].city == "city, 3" and rows[3].training_hours is None and rows[1].job_change == 1.0
    assert rows[1].gender is None
    inferred = read_csv(spark, path, key_column="student_id")
    assert dict(inferred.dtypes)["training_hours"] in ("int", "bigint")


def test_matching_files_with_different_headers(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    _write(os.path.join(folder, "listings-1.csv"), "listing_id,price\n1,10.5\n2,NA\n")
    _write(os.path.join(folder, "listings-2.csv"), "price,listing_id,rooms\n7.0,3,2\n")
    _write(os.path.join(folder, "listings-test.csv"), "listing_id,price\n9,1.0\n")
    df = read_matching_files(spark, os.path.join(folder, "listings-*.csv"))
    rows = {int(r.listing_id): r for r in df.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert dict(df.dtypes) == {"listing_id": "bigint", "price": "double", "rooms": "bigint", "source_file": "string"}
    assert float(rows[3].price) == 7.0 and rows[2].price is None and rows[1].rooms is None
    assert rows[3].source_file == "listings-2.csv"


def test_more_files_need_no_more_jobs(spark):
    headers = ["id,price", "price,id", 'id,"two\nlines",price']

    def jobs(n):
        folder = tempfile.mkdtemp(prefix="files-")
        for i in range(n):
            row = [f"{i},1.5", f"1.5,{i}", f"{i},x,1.5"][i % 3 if i < 3 else i % 2]
            lines = [headers[i % 3 if i < 3 else i % 2], row] + [row] * (60_000 if i == 1 else 0)
            _write(os.path.join(folder, f"Größe {i}+.csv"), "\n".join(lines) + "\n")
        _write(os.path.join(folder, "empty.csv"), "")
        spark.sparkContext.setJobGroup(folder, "reading files")
        df = read_matching_files(spark, os.path.join(folder, "*.csv"), multi_line=True)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(df.columns) == sorted(["id", "price", "two\nlines", "source_file"])
        assert {(r.id, r.price, r.source_file) for r in df.distinct().collect()} == {(i, 1.5, f"Größe {i}+.csv") for i in range(n)}
        assert df.count() == n + 60_000
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder))

    assert jobs(80) == jobs(110) > 0


def test_types_come_from_all_values(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "my file.csv")
    _write(path, 'a,b,c,d,e\nN/A,1,x,,1\n7,2.5,"two\nlines, ""quoted""",NA,99999999999999999999\n')
    df = read_matching_files(spark, path, multi_line=True)
    assert [t for _, t in df.dtypes] == ["bigint", "double", "string", "string", "double", "string"]
    rows = sorted(df.collect(), key=lambda r: r.b)
    assert tuple(rows[0]) == (None, 1.0, "x", None, 1.0, "my file.csv")
    assert tuple(rows[1]) == (7, 2.5, 'two\nlines, "quoted"', None, 1e20, "my file.csv")


def test_documents_filter_nested_fields(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    path = os.path.join(folder, "docs.json")
    docs = [
        {"oid": "a", "ts": "2026-01-01T00:10:00", "metadata": {"site": 11, "measurement": "P2"}, "p2": 5.0},
        {"oid": "b", "ts": "2026-01-01T00:20:00", "metadata": {"site": 12, "measurement": "P2"}, "p2": 6.0},
        {"oid": "c", "ts": "2026-01-01T00:30:00", "metadata": None, "p2": 7.0},
    ]
    _write(path, "\n".join(json.dumps(d) for d in docs))
    df = read_documents(spark, path, TABLE_SCHEMAS["air_readings"])
    got = find_documents(df, {"metadata.site": 11, "metadata.measurement": "P2"}, ["ts", "p2"]).collect()
    assert len(got) == 1 and got[0].p2 == 5.0 and got[0].ts.minute == 10
    assert {r.value for r in distinct_values(df, "metadata.site").collect()} == {11, 12, None}
    assert {r.site: r.n for r in count_by(df, "metadata.site").collect()} == {11: 1, 12: 1, None: 1}
