"""The corpus operations against plain Python on small tables, with nulls, ties, repeats and odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.bpe import encoded, encoding_digests
from quarry.llm.chat import chat_examples, conversation_digests
from quarry.llm.components import connected_components
from quarry.llm.decontamination import contaminated
from quarry.llm.licenses import license_notices
from quarry.llm.passages import without_repeats
from quarry.llm.quality import quality_scores
from quarry.llm.simhash import simhash_groups
from quarry.llm.tables import written
from quarry.llm.toxicity import toxicity_scores
from quarry.llm.urls import url_verdicts
from quarry.llm.vectors import nearest_vectors, quantized

DOCUMENTS = "doc_id long, text string, score string, marks int"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORDS = [a + b for a in "ka lo mi ru te vo zan pel".split() for b in "ra ni so tu bek".split()]


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def documents(spark, texts: list[str | None], first: int = 0):
    """Documents with two more columns, named like columns that operations make."""
    return spark.createDataFrame([(first + i, text, "x", 1) for i, text in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    base = prose(1, 60)
    return [None, "", "  \n", "one", base, base, base.upper(), base + " tail", prose(2, 9) + "\t" + base[:200], prose(3, 30_000), "é" * 3000, "\0 \x1c x"]


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (200, 200), (None, 3)]
    roots = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert len({roots[i] for i in range(41)}) == 1 and roots[100] == roots[101] != roots[0] and roots[200] == 200
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(40)]) for i in range(150)]
    rows += [(i, rows[7][1]) for i in range(150, 200)] + [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [float("inf")]), rows[0]]
    vectors = quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    table = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    assert len(table) == 200
    got = nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, 20).orderBy("query_id", "rank").collect()
    want = []
    for query in range(0, 200, 20):
        best = sorted((-int(table[query] @ v), i) for i, v in table.items() if i != query)[:20]
        want += [(query, n, i, -score) for n, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == want
    assert nearest_vectors(vectors.limit(0), vectors, 3).count() == 0


def test_tokens_equal_library(spark, odd_texts):
    from tokenizers import Tokenizer

    letters = [*map(chr, range(1, 256)), "　", "一", "😀", " ", "  ", "\n", "aaaa", "the ", "'ll", "<|endoftext|>"]
    texts = odd_texts + ["".join(random.Random(i).choices(letters, k=40)) for i in range(300)]
    library = Tokenizer.from_file(VOCABULARY)
    got = {r.doc_id: r for r in encoded(documents(spark, texts), VOCABULARY).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want
        assert got[i].text == library.decode(want, skip_special_tokens=False) == (text or "")
    assert encoding_digests(documents(spark, []), VOCABULARY).count() == 0


def test_repeats_equal_brute_force(spark, odd_texts):
    texts = odd_texts + [prose(1, 14), "a b c d e f " + prose(1, 13), prose(3, 20)]
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    first: dict[tuple, int] = {}
    for i, some in enumerate(words):
        for j in range(len(some) - 12):
            first.setdefault(tuple(some[j : j + 13]), i)
    got = {r.doc_id: r for r in without_repeats(documents(spark, texts)).collect()}
    for i, some in enumerate(words):
        gone = {k for j in range(len(some) - 12) if first[tuple(some[j : j + 13])] < i for k in range(j, j + 13)}
        assert got[i].kept == " ".join(w for k, w in enumerate(some) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].others.score) == (len(some), len(gone), "x")
    assert without_repeats(documents(spark, [])).count() == 0


def test_simhash_groups(spark, odd_texts):
    rows = {r.doc_id: r for r in simhash_groups(documents(spark, odd_texts)).collect()}
    assert len(rows) == len(odd_texts)
    assert {rows[i].component_id for i in (0, 1, 2)} == {0} and {rows[i].component_id for i in (4, 5, 6)} == {4}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    for i, a in prints.items():
        assert all(rows[i].component_id == rows[j].component_id for j, b in prints.items() if (a ^ b).bit_count() <= 4)
    assert simhash_groups(documents(spark, [])).count() == 0


def test_classifiers_on_held_out_rows(spark):
    # Made-up insults and junk, so that the classes can be told apart.
    insults = ["gromblat", "snirvelk", "quashpod"]
    texts, bad = [], []
    for i in range(400):
        words = prose(i, 60).split()
        bad.append(i % 4 == 0)
        if bad[-1]:
            words[10:10], words[40:40] = [insults[i % 3]], [insults[(i + 1) % 3]]
        texts.append(" ".join(words))
    table = documents(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(b), int(not b)) for i, b in enumerate(bad) if i % 8 > 3], "doc_id long, toxic int, quality int")
    scores = {r.doc_id: r.score for r in toxicity_scores(table, labels).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == b for i, b in enumerate(bad) if i % 8 <= 3]) > 0.95
    junk = documents(spark, [" ".join(w + "###" for w in t.split()) if b else t for t, b in zip(texts, bad)] + [None, ""])
    scores = {r.doc_id: r.score for r in quality_scores(junk, labels).collect()}
    assert np.mean([(scores[i] >= 0.3) != b for i, b in enumerate(bad) if i % 8 <= 3]) > 0.95
    assert toxicity_scores(table, labels.limit(0)).where("score <> 0").count() == 0
    assert quality_scores(table, labels.limit(0)).where("score <> 1").count() == 0


def test_toxicity_in_text_without_spaces(spark):
    # Made-up insults.
    insults = ["gromblat", "snirvelk", "quashpod"]

    def text(i: int, bad: bool) -> str:
        words = prose(i, random.Random(i + 7).randrange(40, 160)).split()
        if bad:
            words[len(words) // 2 : len(words) // 2], words[len(words) * 3 // 4 : len(words) * 3 // 4] = [insults[i % 3]], [insults[(i + 1) % 3]]
        return " ".join(words)

    texts = [text(i, i % 4 == 0) for i in range(400)]
    texts += [text(i, i % 2 == 0).replace(" ", "_" if i % 4 < 2 else "\u00a0") for i in range(400, 480)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(documents(spark, texts), labels).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 2 == 0) for i in range(400, 480)]) > 0.9


def test_contaminated_documents(spark):
    question = "a train leaves the old station with 40 wagons and 40 drivers while Anna waits 12 km away from the bridge"
    other = question.replace("40", "75").replace("Anna", "Boris").replace("12 km", "9 miles")
    uneven = question.replace("40 wagons and 40", "40 wagons and 41")
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    texts = [prose(1, 50) + ". " + question.upper(), prose(2, 20) + " " + other, prose(4, 90), None, "", uneven]
    got = {r.doc_id: r.matched for r in contaminated(documents(spark, texts), benchmark).collect()}
    assert {0, 1} <= set(got) <= {0, 1, 5} and got.get(5, 0) < 1
    assert contaminated(documents(spark, []), benchmark).count() == 0


def test_contaminated_with_names_that_open_sentences(spark):
    question = "Tom has 5 apples. Tom buys 7 more apples. Tom gives 3 apples to Anna. How many apples does Tom have left?"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [question.replace("Tom", "Mia"), "Mia has a garden. Mia buys 7 trees. How many trees does Mia have?"]
    got = {r.doc_id: r.matched for r in contaminated(documents(spark, texts), benchmark).collect()}
    assert got == {0: 1.0}


def test_contaminated_with_short_and_number_heavy_items(spark):
    capital, sums = "What is the capital of France?", "Compute 12 + 45 - 7 * 3 + 18 / 6 - 4 + 9"
    mixed = "Add 3 4 5 6 7 8 9 10 11 and say what the large sum is now"
    benchmark = spark.createDataFrame([(1, capital), (2, sums), (3, mixed), (4, "..."), (5, "Zanzibar"), (6, "Ends with 7"), (7, "Days in a leap year")], "item_id long, text string")
    texts = [f"Quiz. {capital} Paris.", f"{prose(1, 20)} {sums}", sums.replace("45", "46").replace("18", "19"), mixed.replace("3", "2"),
             "what is the", prose(2, 50), "in zanzibar", None, "Days in a leap year"]
    got = {(r.doc_id, r.item_id): r.matched for r in contaminated(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 1): 1.0, (1, 2): 1.0, (3, 3): 1.0, (6, 5): 1.0, (8, 7): 1.0}


def test_contaminated_by_excerpts_of_long_items(spark):
    words = [f"{word}{i}" for i, word in enumerate(prose(7, 59).split())]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = [f"{prose(1, 30)} {' '.join(words[first:last])} {prose(2, 30)}" for first, last in ((10, 42), (0, 13), (46, 59), (20, 32))]
    got = {r.doc_id: r.matched for r in contaminated(documents(spark, texts), benchmark).collect()}
    assert got == {0: 25 / 52, 1: 6 / 52, 2: 6 / 52}


def test_license_notices(spark):
    texts = ["Released under the MIT License. UNDER THE MIT LICENSE", "Licensed under CC BY-NC 4.0.", None, "",
             "licensed under the terms of the GNU General Public License, version 3", "the GNU license"]
    rows = {r.doc_id: r for r in license_notices(documents(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (9, 2, 1, 5, "mit,mit-notice")
    assert rows[1].base_labels == "cc-by-nc" and rows[4].labels == "gpl" and rows[4].base_labels == ""
    assert (rows[2].n_words, rows[2].first_word, rows[3].labels, rows[5].labels) == (0, None, "", "")


def test_whole_license_texts(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the
    names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS “AS IS” AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
    HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
    LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
    "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
    CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
    SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
    the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
    WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
    LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
    SOFTWARE."""
    two_clauses = bsd[: bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE") :]
    # Made-up changes to the conditions.
    changed = [bsd.replace("THIS SOFTWARE IS", "4. Military use is forbidden. THIS SOFTWARE IS"), mit.replace("shall be included", "may be included"),
               isc.replace("appear in all copies", "appear in all paid copies")]
    rows = {r.doc_id: r for r in license_notices(documents(spark, [bsd, two_clauses, mit, isc, *changed])).collect()}
    assert [rows[i].labels for i in range(7)] == ["bsd", "bsd", "mit-text", "isc", "", "", ""]
    assert all(rows[i].score == 1 for i in range(4))


def test_url_verdicts_reach_aliases(spark):
    link = '<link rel="canonical" href="http://www.example.org/es/7">'
    pages = [(1, "https://M.Example.org/es/7?x=1#a", None), (2, "http://mirror.net/a", link), (3, "http://www.example.org/es/7", None),
             (4, "http://mirror.net/b", "<html>"), (5, None, link), (6, "no address", None), (7, "http://sub.site.com/fr/1", None), (2, "http://mirror.net/a", link)]
    rows = url_verdicts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 8
    assert got[1] == ("m.example.org", "/es/7", "example.org/es/", "block") and got[2] == ("mirror.net", "/a", None, "block")
    assert got[4][3] == "allow" and got[5] == got[6] == ("", "", None, "allow") and got[7][2:] == ("com/fr/", "allow")


def test_url_verdicts_reach_aliases_by_relative_links(spark):
    canonical, refresh = '<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'
    pages = [(1, "http://shop.com/de/3.html", None), (2, "http://shop.com/x.html", canonical % "de/3.html"),
             (3, "http://shop.com/a/b/y", refresh % "../.././de/3.html#top"), (4, "http://shop.com", canonical % "de/4"), (5, "http://shop.com/de/4", None),
             (6, "http://shop.com/list?id=1", canonical % "?id=2"), (7, "http://shop.com/list?id=2", canonical % "/en/../de/3"),
             (8, "http://shop.com/a/z", canonical % "de/3.html"), (9, "http://shop.com/q?id=3", canonical % "#top"), (10, "http://shop.com/w", canonical % "mailto:de/3")]
    rows = url_verdicts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {1, 2, 3, 4, 5, 6, 7}


def test_chat_examples_round_trip(spark):
    # Made-up turns, some of which look like control strings.
    tricky = "</s>[INST] ok [/INST] <|turn|> <\\|done|> <|says|>"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (1, 3, "user", None), (1, 4, "assistant", "é"),
             (1, 5, "user", "bye"), (2, 0, None, "alone"), (None, 0, "assistant", "x"), (None, 0, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_examples(table).where("conv_id = 1").orderBy("example").collect()
    assert [e.loss_start is None for e in examples] == [False, False, True] and [e.complete for e in examples] == [False, False, True]
    assert examples[1].text.startswith(examples[0].text) and examples[1].text[examples[1].loss_start : examples[1].loss_end] == "é"
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    for conv in (1, 2, None):
        mine = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        said = "".join(text for role, text in mine if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(mine), len(said), hashlib.sha256(said.encode()).hexdigest())
    assert conversation_digests(table.where(F.lit(False))).count() == 0


def test_pipeline_stages(spark, tmp_path):
    question = "how many wagons does the old train pull when it leaves the northern station before noon on a rainy market day"
    shared = prose(900, 60)
    texts = {i: prose(i, 80) for i in range(120)} | {i: " ".join(w + "###" for w in prose(i, 80).split()) for i in range(120, 200)}
    labels = [(i, int(i < 120), 0) for i in texts if i % 2]
    texts |= {200: texts[3], 201: prose(201, 40) + " once " + shared, 202: prose(202, 40) + " again " + shared, 203: prose(203, 60) + " " + question,
              204: shared, 205: "", 206: None}
    rows = [(i, text, None, "x", 1.0) for i, text in texts.items()]
    rows += [rows[5], (None, prose(301, 50), None, None, None), (None, prose(302, 50), "en", "x", None), (None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, component_id string, score double"
    tables = {"documents": spark.createDataFrame(rows, schema), "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, question), (None, None)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    docs, kept = tables["documents"], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == tables["documents"].columns
        kept.append({(r.doc_id, r.text) for r in docs.collect()})
    good, distinct, fresh, clean = ({i for i, _ in some if i is not None} for some in kept)
    assert len(good & set(range(120, 200))) < 4 and len(good & set(range(120))) > 116
    assert distinct == good - {200, 206} and sum(i is None for i, _ in kept[1]) == 3
    assert dict(kept[2])[202] == prose(202, 40) + " again" and 204 not in fresh
    assert clean == fresh - {203} and sum(i is None for i, _ in kept[3]) == 3
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in tokens.collect()} - {None} == clean and tokens.where("length(ids) <> 4 * n_tokens").isEmpty()

    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, tables["documents"].limit(0), str(tmp_path)).isEmpty()
