"""Spelling variants: words one edit apart, found by walking a trie kept as a table of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import written

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the texts, A-Z in lower case; a null text has none."""
    words = F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))
    return documents.select("doc_id", F.explode(words).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def word_counts(words: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) for every distinct word of ``word`` that is long and frequent enough."""
    long = words.where(F.length("word") >= least_letters)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


#: Hashes of the last ``rest`` letters, cut into spans: half of what is left each time, rounded up.
SPANS = """transform(sequence(0, cast(length(bin(rest)) as int) - 1), i -> xxhash64(substring(
    letters, size - shiftright(rest, i) + 1, shiftright(rest, i) - shiftright(rest, i + 1))))"""


def node(size: str, letters: str) -> Column:
    """The trie node that the first ``letters`` of a word lead to; words of each size have a trie of their own."""
    return F.expr(f"xxhash64(side, {size}, substring(letters, 1, {letters}))")


def trie_edges(spelled: DataFrame) -> DataFrame:
    """(key, letter, child) for the second half of each word's path through the trie.

    An edge leads over the span that follows a node.  ``key`` stands for the node and the
    span.  A second edge skips a ``letter`` first; only an edit may take it.
    """
    at = spelled.withColumn("at", F.explode(F.expr("sequence((size + side) div 2, size)")))
    plain = at.withColumn("rest", F.expr("size - at")).withColumn("letter", F.lit(None).cast("string"))
    skipping = at.where("at < size").withColumn("rest", F.expr("size - at - 1")).withColumn(
        "letter", F.expr("substring(letters, at + 1, 1)"))
    return plain.unionByName(skipping).select(
        F.xxhash64(node("size", "at"), F.expr(SPANS)[0], F.col("letter").isNull()).alias("key"), "letter",
        node("size", "size - shiftright(rest, 1)").alias("child"))


def edits(spelled: DataFrame) -> DataFrame:
    """(word, key, letter, spans): each way to drop or replace a letter in the second half of a word.

    ``key`` is the edge to take after the edit, ``spans`` what must follow it.
    """
    at = spelled.withColumn("at", F.explode(F.expr("sequence((size + side) div 2, size - 1)"))).withColumn("rest", F.expr("size - at - 1"))
    dropped = at.select("word", node("size - 1", "at").alias("node"), F.lit(None).cast("string").alias("letter"), F.expr(SPANS).alias("spans"))
    replaced = at.select("word", node("size", "at").alias("node"), F.expr("substring(letters, at + 1, 1)").alias("letter"), F.expr(SPANS).alias("spans"))
    return dropped.unionAll(replaced).select(
        "word", F.xxhash64("node", F.col("spans")[0], F.col("letter").isNull()).alias("key"), "letter",
        F.expr("slice(spans, 2, size(spans))").alias("spans"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for every two distinct words of ``word`` that one inserted, dropped or replaced letter sets apart.

    All words form a trie, kept as a table of edges.  States (word, node, letters still to
    match) start where a letter was dropped or replaced and follow the edges level by
    level; those that reach the end of a word are its neighbours.  Edits in the first half
    of a word are found in the same way from its end, on a trie of reversed words, so that
    no state starts at the root, where all words meet.  An edge spans half of the letters
    that are left, so long words need few levels too.  Nodes are 64-bit hashes; words are
    compared in the end, so a collision can't make neighbours.
    """
    ids = words.select("word", F.xxhash64("word").alias("id"))
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("letters")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("letters")))
    spelled = ids.select(F.col("id").alias("word"), F.inline(sides)).withColumn("size", F.length("letters"))
    edges = written(trie_edges(spelled), "edges")
    differs = F.coalesce(F.col("states.letter") != F.col("edges.letter"), F.lit(True))
    states = edits(spelled).alias("states").join(edges.alias("edges"), "key").where(differs).select("word", "child", "spans")
    arrived = []
    while True:
        states = written(states, "states")
        arrived.append(states.where("size(spans) = 0").select("word", "child"))
        states = states.where("size(spans) > 0")
        if states.isEmpty():
            break
        states = states.select("word", F.xxhash64("child", F.col("spans")[0], F.lit(True)).alias("key"),
                               F.expr("slice(spans, 2, size(spans))").alias("spans"))
        states = states.join(edges.where("letter is null"), "key").select("word", "child", "spans")
    ends = spelled.select(node("size", "size").alias("child"), F.col("word").alias("near"))
    found = reduce(DataFrame.unionAll, arrived).distinct().join(ends, "child").select("word", "near").distinct()
    pairs = found.join(ids.toDF("left", "word"), "word").join(ids.toDF("right", "near"), "near").where(
        F.levenshtein("left", "right", 1) == 1)
    pairs = written(pairs.select("left", "right"), "pairs")
    return pairs.toDF("word", "near").union(pairs.select("right", "left")).distinct()


def spelling_forms(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``counts`` (word, n).

    A word's ``form`` is its most frequent neighbour (the first in code-point order of
    equals), if that is at least ``ratio`` times as frequent as the word; ``form_n`` is
    its count.  ``root`` is where forms lead to, the word itself if it has none; each step
    multiplies the count, so chains are short.  ``n_near`` counts the neighbours.  Words
    must be distinct and not null; no words give no rows.
    """
    counts = written(counts.select("word", "n"), "words")
    near = near_words(counts).join(counts.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("first"))
    kept = -F.col("first.n") >= ratio * F.col("n")
    forms = written(counts.join(near, "word", "left").select(
        "word", F.when(kept, F.col("first.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(kept, -F.col("first.n")).alias("form_n")), "forms")
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.toDF("root", "next")
        steps = written(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if steps.where("next is not null").isEmpty():
            break
        steps = steps.drop("next")
    return forms.join(steps.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
