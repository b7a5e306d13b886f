"""License, URL, toxicity and chat operations on random and odd rows: repeats, long texts, empty tables, clashing columns."""

import random
import re

from pyspark.sql import functions as F

from quarry.llm.chat import chat_examples, conversation_digests
from quarry.llm.licenses import license_notices
from quarry.llm.toxicity import toxicity_scores
from quarry.llm.urls import url_verdicts

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def test_license_phrases_equal_brute_force(spark):
    draw = random.Random(2)
    parts = "under the mit license Apache LICENSE version 2 cc by-nc by nc é x2 _ - under-the-MIT-license".split(" ")
    texts = [" ".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(200)]
    texts += [" ".join(draw.choices(parts, k=100_000)), "cc by nc by nc cc by nc", None, texts[0]]
    rows = spark.createDataFrame([(i % 203, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, n_words int, labels string")
    want = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + phrase.count(" ") + 1] == phrase.split()]
        starts = [at for at, _ in found]
        want.append((i % 203, len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in found}))))
    got = license_notices(rows)
    assert sorted((tuple(r)[:6] for r in got.collect()), key=repr) == sorted(want, key=repr)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got.collect())
    assert license_notices(rows.limit(0)).isEmpty()


def test_url_rules_equal_brute_force(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    draw = random.Random(4)
    hosts, paths = ["org", "Example.ORG", "a.example.org", "badexample.org", "x.com", "com", "y.net"], ["", "/", "/es/1", "/es", "/en/12", "/fr/", "/de/x", "/DE/x"]
    urls = [f"https://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '?q=/es/', '#/de/'])}" for _ in range(300)]
    urls += ["http://x.com/de/" + "z" * 200_000, "x.com/de/1", "", None]
    rows = spark.createDataFrame([(i, url, None, "h", "p", "v", "r") for i, url in enumerate(urls)],
                                 "page_id long, url string, html string, host string, path string, verdict string, root string")
    got = url_verdicts(rows).collect()
    assert len(got) == len(urls)
    for r in got:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert not fits or r.verdict == max(fits)[2]
    assert url_verdicts(rows.limit(0)).isEmpty()


def test_toxicity_of_repeated_long_and_missing_texts(spark):
    # A made-up insult marks the toxic texts.
    texts = [f"the old bridge near house {i} is {'gromblat' if i % 2 else 'closed'} today" for i in range(200)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, texts[3], "x"), (500, f"{texts[0]} " * 20_000, "x"), (501, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(3, 1), (None, 1), (4, None)], "doc_id long, toxic int")
    got = toxicity_scores(table, labels).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(150, 200)) and scores[500] < 0.7 and scores[501] < 0.7
    assert toxicity_scores(table.limit(0), labels).isEmpty()


def test_chats_with_long_turns_and_clashing_columns(spark):
    turns = [(1, 0, "user", "hi " * 300_000, 7, "x", "y"), (1, 1, "assistant", "yes " * 200_000, 7, "x", "y"), (2, None, None, None, 7, "x", "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, n int, head string, body string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(table).collect()}
    assert got == {1: (2, 800_000), 2: (1, 0)}
    assert chat_examples(table.where(F.lit(False))).isEmpty()
