"""Removal of passages that already stand in an earlier document."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import written
from quarry.llm.text import MULTIPLIER, Words, mix, text_chunks

#: Words of an anchor.  Each window is known by the anchor in it with the smallest hash, so
#: equal windows have equal anchors, and neighbouring windows mostly share one.
ANCHOR = 7
#: Words of a source document whose passages travel together.
BLOCK_WORDS = 512
#: Documents that share an automaton.
SHARD_ROWS = 200
#: Factor of the words of a window in its second hash.
SECOND_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


class Windows:
    """All windows of ``size`` words in a chunk of texts: first word, row, hash and anchor of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int):
        self.data, self.size = data, size
        self.words = Words(data, offsets)
        self.start, self.hash = self.words.windows(size)
        self.row = np.repeat(np.arange(len(self.words.counts)), self.words.counts)[self.start]
        phrases = np.full(len(self.words.starts), np.iinfo(np.uint64).max)
        at, hashes = self.words.windows(min(ANCHOR, size))
        phrases[at] = hashes
        self.anchor = np.full(len(self.start), np.iinfo(np.uint64).max)
        for i in range(size - min(ANCHOR, size) + 1):
            self.anchor = np.minimum(self.anchor, phrases[self.start + i])

    def checks(self) -> np.ndarray:
        """A second hash of each window, 32 bits long, from other sums than the first.

        Each place of a word has a random factor, where the first hash has powers of one number.
        """
        if not len(self.start):
            return np.empty(0, np.int32)
        begins, lengths = self.words.starts, self.words.ends - self.words.starts
        heads = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(heads, lengths)
        factors = mix(np.arange(1, lengths.max() + 1).astype(np.uint64) * SECOND_MULTIPLIER)
        letters = self.data[np.repeat(begins, lengths) + place].astype(np.uint64) + np.uint64(1)
        hashes = mix(np.add.reduceat(letters * factors[place], heads))
        total = np.zeros(len(hashes) - self.size + 1, np.uint64)
        for i in range(self.size):
            total = total * SECOND_MULTIPLIER + hashes[i : i + len(total)]
        return (mix(total[self.start]) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def listed(values: np.ndarray, rows: np.ndarray, lists: pa.Array, first: int, count: int) -> np.ndarray:
    """For each value, whether the list of its row (rows ``first`` on) holds it; a null list is empty."""
    lists = lists.slice(first, count)
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    keys = lambda v, r: mix(v ^ mix(r.astype(np.uint64) * MULTIPLIER))
    known = keys(lists.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(count), sizes))
    return np.isin(keys(values, rows), known)


class PassageFinder:
    """An Aho-Corasick automaton over passages of earlier documents.

    Its patterns are phrases of half a window, cut from the passages without overlap, so a
    window of a passage always holds a whole phrase.  From a phrase found in a text the match
    is extended word by word, and counts if it has a window's length.
    """

    def __init__(self, passages: list[tuple[int, str]], size: int):
        self.size, self.phrase = size, (size + 1) // 2
        self.passages = [(source, text.split(" ")) for source, text in passages]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, words) in enumerate(self.passages):
            for i in range(0, len(words) - self.phrase + 1, self.phrase):
                places.setdefault(f" {' '.join(words[i : i + self.phrase])} ", []).append((n, i))
        self.automaton = ahocorasick.Automaton()
        for phrase, found in places.items():
            self.automaton.add_word(phrase, (len(phrase), found))
        self.automaton.make_automaton()

    def covered(self, doc_id: int, words: list[str]) -> bytearray:
        """For each word, 1 if a window of a passage from a smaller doc_id covers it."""
        flags = bytearray(len(words))
        if not len(self.automaton) or len(words) < self.size:
            return flags
        starts = list(accumulate((len(word) + 1 for word in words), initial=0))
        done: dict[tuple[int, int], int] = {}  # where the last match on a diagonal ended
        for end, (length, places) in self.automaton.iter(f" {' '.join(words)} "):
            at = bisect_right(starts, end - length + 1) - 1
            for n, i in places:
                source, passage = self.passages[n]
                if source >= doc_id or done.get((n, at - i), 0) > at:
                    continue
                first, last, shift = at, at + self.phrase, i - at
                while first and first + shift and words[first - 1] == passage[first - 1 + shift]:
                    first -= 1
                while last < len(words) and last + shift < len(passage) and words[last] == passage[last + shift]:
                    last += 1
                done[n, at - i] = last
                if last - first >= self.size:
                    flags[first:last] = b"\1" * (last - first)
        return flags


def without_repeats(documents: DataFrame, size: int = 13) -> DataFrame:
    """Documents without the words of every window that also starts in a document with a smaller doc_id.

    A window is ``size`` consecutive words; words are split at ASCII white space.  Returns
    doc_id, text (as given), kept (the words that stay, joined by one space), n_words,
    n_removed, and others: a struct of the input's further columns.

    Recurring windows are confirmed in two steps, since most stand in one document only.
    First the anchors of all documents are counted, about one for every four words; then the
    windows whose anchor recurs.  Where windows first stand, their runs are cut out as
    passages.  Each document gets the passages of the blocks that it shares a window with,
    and automata of the passages, one for each few hundred documents, find every occurrence.
    Windows are equal if two independent hashes of 96 bits together are; the automata then
    compare the words themselves.

    Null texts have no words.  Documents with a null doc_id are neither searched nor
    changed.  Rows that repeat a doc_id don't repeat each other.  An empty table gives an
    empty result.
    """
    rest = [F.col(f"`{name}`") for name in documents.columns if name not in ("doc_id", "text")]
    documents = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        (F.struct(*rest) if rest else F.lit(None).cast("int")).alias("others"))
    texts = documents.select("doc_id", "text").where("doc_id is not null")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in text_chunks(batch["text"]):
                found = Windows(data, offsets, size)
                new = np.ones(len(found.row), bool)
                new[1:] = (found.anchor[1:] != found.anchor[:-1]) | (found.row[1:] != found.row[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.anchor[new].view(np.int64)), pa.array(ids[first + found.row[new]])], ["anchor", "doc_id"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in text_chunks(batch["text"]):
                found = Windows(data, offsets, size)
                recurs = listed(found.anchor, found.row, batch["marks"], first, len(offsets) - 1)
                row = found.row[recurs]
                block = (found.start[recurs] - found.words.first[row]) // BLOCK_WORDS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.hash[recurs].view(np.int64)), pa.array(found.checks()[recurs]), pa.array(ids[first + row]),
                     pa.array(block.astype(np.int32))], ["window", "check", "doc_id", "block"])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in text_chunks(batch["text"]):
                found = Windows(data, offsets, size)
                chosen = np.flatnonzero(listed(found.hash, found.row, batch["marks"], first, len(offsets) - 1))
                start, row = found.start[chosen], found.row[chosen]
                block = (start - found.words.first[row]) // BLOCK_WORDS
                heads = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(row) != 0) | (np.diff(block) != 0)]) if len(start) else start
                tails = np.r_[heads[1:], len(start)][: len(heads)] - 1
                begins, ends = found.words.starts[start[heads]], found.words.ends[start[tails] + size - 1]
                texts = [b" ".join(data[a:b].tobytes().split()) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + row[heads]]), pa.array(block[heads].astype(np.int32)), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["first", "block", "passage"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), SHARD_ROWS):
                batch = whole.slice(start, SHARD_ROWS)
                sources = {(x["first"], x["passage"]) for some in batch["passages"].to_pylist() for x in some or ()}
                finder = PassageFinder(sorted(sources), size)
                kept, total, removed = [], [], []
                for doc_id, text, some in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["passages"]):
                    words = [word.decode() for word in (text or "").encode().split()]
                    gone = finder.covered(doc_id, words) if some.is_valid else bytearray(len(words))
                    kept.append(" ".join(compress(words, (not flag for flag in gone))))
                    total.append(len(words))
                    removed.append(sum(gone))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text"], pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                     pa.array(removed, pa.int64()), batch["others"]], ["doc_id", "text", "kept", "n_words", "n_removed", "others"])

    held = written(texts.mapInArrow(anchors, "anchor long, doc_id long"), "anchors")
    recurring = written(held.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .where("first < last").select("anchor"), "recurring-anchors")
    marks = written(held.join(recurring.hint("shuffle_hash"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("marks")), "marks")
    found = written(texts.join(marks, "doc_id").mapInArrow(windows, "window long, check int, doc_id long, block int"), "windows")
    firsts = written(
        found.groupBy("window", "check").agg(F.min(F.struct("doc_id", "block")).alias("source"), F.max("doc_id").alias("last"))
        .where("source.doc_id < last").select("window", "check", F.col("source.doc_id").alias("first"), F.col("source.block").alias("source_block")),
        "recurring-windows")
    shared = written(found.join(firsts.hint("shuffle_hash"), ["window", "check"]).where("first < doc_id")
                     .select("doc_id", "first", F.col("source_block").alias("block")).distinct(), "shared-blocks")
    chosen = firsts.groupBy(F.col("first").alias("doc_id")).agg(F.collect_set("window").alias("marks"))
    sources = written(texts.join(chosen, "doc_id").mapInArrow(passages, "first long, block int, passage string"), "passages")
    sent = written(shared.join(sources, ["first", "block"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "passage")).alias("passages")), "sent-passages")
    kind = documents.schema["others"].dataType.simpleString()
    return documents.join(sent, "doc_id", "left").mapInArrow(
        cut, f"doc_id long, text string, kept string, n_words long, n_removed long, others {kind}")
