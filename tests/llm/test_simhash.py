"""SimHash groups and their even joins against plain Python."""

import random

import xxhash
from pyspark.sql import functions as F

from quarry.llm.simhash import simhash_groups
from quarry.llm.tables import joined_evenly, written


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "one two"] + [" ".join(rng.choices(words, k=rng.choice([3, 12, 90]))) for _ in range(60)]
    for text in texts[20:40]:
        changed = text.split()
        changed[len(changed) // 2] = "other"
        texts += [text, text.upper(), " ".join(changed)]
    texts += [texts[10]] * 150
    rows = list(enumerate(texts))
    prints = {i: plain_fingerprint(text) for i, text in rows}
    root = dict(zip(prints, prints))
    for i in prints:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(map(tuple, got)) == [(i, f"{prints[i]:016x}", root[i]) for i in prints]
    assert len(set(root.values())) > 40


def test_hot_keys_are_dealt_out(spark):
    rows = written(spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key")), "rows")
    others = spark.range(25_000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("twice"))
    got = joined_evenly(rows, others, "key")
    assert got.columns == ["key", "id", "twice"]
    assert got.where("twice = 2 * key").count() == got.select("id").distinct().count() == 20_000
    assert joined_evenly(rows.limit(0), others, "key").count() == 0
