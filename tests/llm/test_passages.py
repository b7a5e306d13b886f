"""Passages whose hashes collide are told apart."""

from quarry.llm.passages import without_repeats


def test_windows_with_equal_hashes(spark):
    # Sums of letters times powers of any odd number, modulo 2^64, are equal for these two words.
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    start = "this passage has twelve words in front of a very long one"
    assert len(start.split()) == 12
    texts = [f"{start} {word}", f"{start} {other}", f"{start} {other}", f"so {start} {word}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in without_repeats(rows).collect()} == {0: 0, 1: 0, 2: 13, 3: 13}
