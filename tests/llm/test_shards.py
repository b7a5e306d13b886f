"""Interleaved shards: even sizes, an equal mixture everywhere, and a result that only the rows and the seed decide."""

import os
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.queries import sharded_documents
from quarry.llm.shards import interleaved_shards

SCHEMA = "doc_id long, source string, text string, rank int, `odd.name` string"
SOURCES = ["web"] * 200 + ["books"] * 61 + [None] * 30 + ["code"] * 2 + ["", "="] + ["news"]


@pytest.fixture(scope="module")
def rows(spark):
    made = [(i, source, None if i % 7 == 0 else "t" * (i % 5), i % 3, "x") for i, source in enumerate(SOURCES)]
    return spark.createDataFrame(made + [made[0]] * 9 + [(None, "web", None, None, None)] * 5, SCHEMA)


@pytest.mark.parametrize("shards", [1, 7, 16, 400])
def test_every_shard_has_the_mixture(rows, shards):
    got = interleaved_shards(rows, shards)
    assert got.columns == [*rows.columns, "shard", "slot"]
    got = got.collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(tuple(r) for r in rows.collect())
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[shard]) for shard in range(shards)]
    assert sum(sizes) == len(got) and max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    found, whole = Counter((r.shard, r.source) for r in got), Counter(r.source for r in got)
    for source, n in whole.items():
        for shard in range(shards):
            assert abs(found[shard, source] - n / shards) < 3


def test_order_and_partitions_make_no_difference(rows):
    first = interleaved_shards(rows, 5).collect()
    again = interleaved_shards(rows.orderBy(F.rand(3)).repartition(13), 5).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    other = interleaved_shards(rows, 5, seed=8).collect()
    assert Counter(map(tuple, first)) != Counter(map(tuple, other))


def test_empty_table_and_replaced_columns(spark, rows):
    assert interleaved_shards(rows.limit(0), 4).collect() == []
    once = interleaved_shards(rows, 4)
    assert interleaved_shards(once, 3).columns == once.columns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sizes_and_checksums_of_documents(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    texts = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text").collect()
    want = [(r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in texts]
    got = sharded_documents(spark, data_dir)
    assert got.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"),
                          ("shard", "int"), ("slot", "bigint"), ("grown_shard", "int")]
    rows = got.collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(want)
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
