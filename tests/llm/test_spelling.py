"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from quarry.llm.spelling import near_words, spelling_forms, text_words, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def made_words(letters: str, sizes: range, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(n)})


@pytest.mark.parametrize("words", [
    made_words("ab", range(1, 10), 300, 1), made_words("abcdé", range(3, 8), 400, 2),
    ["a" * k for k in range(1, 40)] + ["a" * 3000, "a" * 2999, "a" * 1500 + "b" + "a" * 1499, "b" + "a" * 2999], ["alone"]])
def test_near_words_equal_all_pairs(spark, words):
    table = spark.createDataFrame([(word,) for word in words], "word string")
    got = [tuple(row) for row in near_words(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b)}


def test_forms_and_roots(spark):
    counts = {"receive": 1000, "recieve": 9, "receve": 100, "receves": 20, "recexve": 3, "deceive": 1000, "receivé": 200, "banana": 5}
    counts |= {"colour": 50, "color": 50, "colours": 10, "colr": 1}
    got = {r.word: r for r in spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(got) == set(counts)
    for word, n in counts.items():
        near = [other for other in counts if other != word and one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form = best if best and counts[best] >= 5 * n else None
        assert (got[word].n, got[word].n_near, got[word].form, got[word].form_n) == (n, len(near), form, form and counts[form])
    for word, r in got.items():
        while got[word].form:
            word = got[word].form
        assert r.root == word
    assert got["receves"].root == "receive"


def test_words_of_odd_texts(spark):
    texts = [None, "", "  ", "Été ÉTÉ ete", "a-b_c1d×e÷f", "İI", "x" * 100_000 + " " + "long " * 50_000]
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    got = text_words(documents)
    assert got.columns == ["doc_id", "word"]
    counts = Counter(row.word for row in got.collect())
    assert counts == {"Été": 1, "ÉtÉ": 1, "ete": 1, "a": 1, "b": 1, "c": 1, "d×e÷f": 1, "i": 1, "x" * 100_000: 1, "long": 50_000}
    frequent = word_counts(got, least_letters=4, least_count=2)
    assert [tuple(row) for row in frequent.collect()] == [("long", 50_000)]


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []
