"""Byte-level BPE: texts to token ids and back, equal to the tokenizer that the vocabulary file describes."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is cut into words before merging; white space as Unicode has it.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: White space that is longer than one character or ends a text.
LONG_SPACE = rf"[ \n](?:[{SPACE}]|\Z)"
#: Pieces of text whose ids a task remembers.
KNOWN_PIECES = 700_000
NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, and how each is merged from two others.

    ``order[t]`` is the position of token t's merge (-1 for single bytes), ``left[t]`` and
    ``right[t]`` its parts.
    """

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as stream:
            data = json.load(stream)
        letters = byte_letters()
        ids = data["model"]["vocab"]
        size = 1 + max([*ids.values(), *(t["id"] for t in data["added_tokens"])])
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = [b""] * size
        for token, i in ids.items():
            self.bytes[i] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.order = np.full(size, -1)
        self.left, self.right = np.arange(size), np.arange(size)
        pairs = []
        for n, merge in enumerate(data["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            made = ids[a + b]
            self.order[made], self.left[made], self.right[made] = n, ids[a], ids[b]
            pairs.append(ids[a] * size + ids[b])
        self.size = size
        self.pairs = np.sort(np.array([*pairs, NEVER]))
        self.pair_orders = np.append(np.argsort(np.array(pairs, np.int64)), NEVER)
        merged = np.flatnonzero(self.order >= 0)
        sound = np.ones(size, bool)  # a token that its own bytes do not merge to is never proposed
        sound[merged] = self.apart(self.left[merged], self.right[merged], self.order[merged])
        for t in merged[np.argsort(self.order[merged])]:
            sound[t] &= sound[self.left[t]] and sound[self.right[t]]
        self.ids = {self.bytes[i]: i for i in np.flatnonzero(sound).tolist() if self.bytes[i] and self.bytes[i].decode("latin-1") not in self.special}
        self.longest: dict[bytes, int] = {}  # of the tokens that start with these three bytes
        for token in self.ids:
            if len(token) > 2:
                self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))
        self.made = np.full(len(pairs), -1)
        self.made[self.order[merged]] = merged

    def merge_orders(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The position of the merge of each two tokens, or ``NEVER``."""
        pairs = a * self.size + b
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_orders[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of neighbours, whether no merge before position ``until`` joins text across their border.

        Merging is followed backwards.  The token next to the border that was made last is
        taken apart; the border's new neighbours existed until then, so a merge of the two
        that comes earlier would have been made.  Of equal merges the leftmost is made
        first: it wins against the right token's own merge, not against the left one's.
        """
        a, b = a.copy(), b.copy()
        until = np.broadcast_to(until, a.shape).astype(np.int64).copy()
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            joins = self.merge_orders(x, y) < until[open_]
            good[open_[joins]] = False
            open_, x, y = open_[~joins], x[~joins], y[~joins]
            split_right = self.order[y] >= self.order[x]
            until[open_] = np.where(split_right, self.order[y] + 1, self.order[x])
            a[open_] = np.where(split_right, x, self.right[x])
            b[open_] = np.where(split_right, self.left[y], y)
            open_ = open_[np.maximum(self.order[x], self.order[y]) >= 0]
        return good

    def propose(self, word: bytes) -> list[int]:
        """Cut a word into the longest tokens from the left."""
        found, start, size = [], 0, len(word)
        while start < size:
            end = min(size, start + self.longest.get(word[start : start + 3], 2))
            while (token := self.ids.get(word[start:end])) is None:
                end -= 1
            found.append(token)
            start = end
        return found

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Merge words exactly: always the earliest merge, and of equal ones the leftmost.

        All words take a step at once.  A step makes every place of a word's earliest merge,
        since merges of the new token come later; words without a merge are done.
        """
        done: list[list[int]] = [[] for _ in words]
        tokens = np.array([self.ids[bytes([b])] for b in range(256)])[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        while len(tokens):
            orders = np.full(len(tokens), NEVER)
            orders[:-1] = np.where(owner[1:] == owner[:-1], self.merge_orders(tokens[:-1], tokens[1:]), NEVER)
            heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[heads, len(tokens)])
            first = np.minimum.reduceat(orders, heads)
            for i in np.flatnonzero(first == NEVER).tolist():
                done[owner[heads[i]]] = tokens[heads[i] : heads[i] + sizes[i]].tolist()
            hits = (orders == np.repeat(first, sizes)) & (orders != NEVER)
            runs = np.arange(len(hits)) - np.maximum.accumulate(np.where(hits, -1, np.arange(len(hits))))
            places = np.flatnonzero(hits & (runs % 2 == 1))  # of overlapping places every other one, from the left
            tokens[places] = self.made[orders[places]]
            keep = np.repeat(first != NEVER, sizes)
            keep[places + 1] = False
            tokens, owner = tokens[keep], owner[keep]
        return done

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word: proposals where all neighbours stay apart, exact merging for the rest."""
        proposed = [self.propose(word) for word in words]
        ids = np.array([t for tokens in proposed for t in tokens], np.int64)
        ends = np.cumsum([len(tokens) for tokens in proposed])
        inner = np.ones(len(ids), bool)  # pairs that start with the last token of a word are none
        inner[ends[ends > 0] - 1] = False
        firsts = np.flatnonzero(inner)
        pairs, where = np.unique(ids[firsts] * self.size + ids[firsts + 1], return_inverse=True)
        failing = firsts[~self.apart(pairs // self.size, pairs % self.size)[where]]
        again = np.unique(np.searchsorted(ends, failing, "right")).tolist()
        for i, tokens in zip(again, self.merge([words[i] for i in again])):
            proposed[i] = tokens
        return proposed


class Encoder:
    """Encodes and decodes texts with one vocabulary, remembering the pieces of text it has seen."""

    def __init__(self, file: str):
        self.vocabulary = Vocabulary(file)
        self.words = regex.compile(SPLIT).findall
        self.long_space = re.compile(LONG_SPACE).search
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Cut a text where the ids of both sides don't depend on each other.

        A space or line feed between two words starts a new word or stands alone, so a text
        can be cut before it.  Texts with longer white space are cut into words.
        """
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else self.words(part))]
        if "\0" in text or self.long_space(text):
            return self.words(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces."""
        words = [self.words(piece) for piece in pieces]
        new = list(set().union(*words))
        ids = self.vocabulary.encode_words([word.encode() for word in new])
        packed = np.array([t for tokens in ids for t in tokens], "<u4").tobytes()
        cuts = (4 * np.cumsum([0, *map(len, ids)])).tolist()
        of_word = dict(zip(new, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))
        self.known.update((piece, b"".join([of_word[word] for word in some])) for piece, some in zip(pieces, words))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        if not self.known:
            self.known = {word: np.array(i, "<u4").tobytes() for word, i in self.vocabulary.special.items()}
        cut = [self.pieces(text) for text in texts]
        if new := set().union(*cut).difference(self.known):
            self.learn(list(new))
        for pieces in cut:
            yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text of ids from ``encode``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def shared_file(df: DataFrame, path: str) -> str:
    """Send a small local file to all executors and return the name by which tasks find it."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, text): every document's token ids and the text that they decode to.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file (JSON) on the driver.
    ``ids`` is binary: little-endian unsigned 32-bit integers.  Special tokens written out
    in a text get their own id.  A null or empty text has no ids and decodes to an empty
    text.  Repeated rows are repeated results.
    """
    name = shared_file(documents, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(SparkFiles.get(name))
            for part in slices(batch):
                ids = list(encoder.encode([text or "" for text in part["text"].to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "ids", "text"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary, text string")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut a batch, so that what is held besides its texts stays small."""
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def encoding_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, to compare corpora without moving them."""
    return encoded(documents, vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
