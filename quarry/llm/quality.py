"""Text quality scores: random-indexing word vectors, pooled per document, and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import labelled_sample
from quarry.llm.text import Words, text_chunks

#: Hashed vocabulary size, vector length, and vectors that travel in one row.
BUCKETS, SIZE, BLOCK = 1 << 14, 32, 256
#: Byte to token class: letters, digits and punctuation marks form tokens of their own.
TOKENS = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)


def tokens_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, tokens per row, bucket of each token) for chunks of texts."""
    for first, data, offsets in text_chunks(column):
        words = Words(data, offsets, TOKENS)
        yield first, words.counts, (words.hashes >> np.uint64(50)).astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The random sparse vector of each bucket: positions and signs of its two entries."""
    random = np.random.default_rng(7)
    return random.integers(0, SIZE, (2, BUCKETS)), random.choice([-1.0, 1.0], (2, BUCKETS))


def word_vectors(documents: DataFrame) -> np.ndarray:
    """A unit vector per bucket: the sum of its neighbours' index vectors over all documents.

    Tasks add up their own documents; the sums meet in two steps, so that no task gets
    more rows than there are tasks in a group.  The result has a constant size.
    """
    places, signs = index_vectors()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = np.zeros(BUCKETS * SIZE), 0
        for batch in batches:
            for _, counts, tokens in tokens_of(batch["text"]):
                seen += len(tokens)
                row = np.repeat(np.arange(len(counts)), counts)
                near = np.flatnonzero(row[1:] == row[:-1])
                for word, other in ((tokens[near], tokens[near + 1]), (tokens[near + 1], tokens[near])):
                    for place, sign in zip(places, signs):
                        sums += np.bincount(word * SIZE + place[other], sign[other], len(sums))
        if seen:
            blocks = sums.reshape(-1, BLOCK * SIZE)
            group = np.full(len(blocks), seen % 64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(blocks))), pa.array(group), pa.array(list(blocks))], ["block", "part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([row.values.to_numpy() for chunk in table["sums"].chunks for row in chunk], axis=0)
        return table.slice(0, 1).select(["block", "part"]).append_column("sums", pa.array([total]))

    schema = "block long, part long, sums array<double>"
    sums = documents.select(F.col("text").cast("string")).mapInArrow(count, schema)
    sums = sums.groupBy("block", "part").applyInArrow(add, schema).groupBy("block").applyInArrow(add, schema)
    vectors = np.zeros((BUCKETS // BLOCK, BLOCK * SIZE))
    for row in sums.collect():
        vectors[row["block"]] = row["sums"]
    vectors = vectors.reshape(BUCKETS, SIZE)
    return (vectors / np.maximum(1, np.linalg.norm(vectors, axis=1, keepdims=True))).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text, the mean of its word vectors, and of their products with the next and the next but one.

    The products are large where words repeat.  A text without words has zeros.
    """
    rows = np.zeros((len(column), 3 * SIZE))
    for first, counts, tokens in tokens_of(column):
        some = np.flatnonzero(counts)
        if not len(some):
            continue
        heads = (np.cumsum(counts) - counts)[some]
        mine = vectors[tokens]
        for n in range(3):
            values = mine
            if n:
                values = np.zeros_like(mine)
                values[:-n] = mine[:-n] * mine[n:]
            rows[first + some, n * SIZE : (n + 1) * SIZE] = np.add.reduceat(values, heads, axis=0) / counts[some, None]
    return rows


class Network:
    """A hidden layer of tanh units and a logistic output, with a temperature that calibrates it."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, hidden: int = 24, steps: int = 400):
        random = np.random.default_rng(11)
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        self.layers = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
        self.temperature = 1.0
        fit = np.arange(len(inputs)) % 5 > 0
        self.train((inputs[fit] - self.mean) / self.scale, labels[fit], weights[fit], steps)
        rest = (labels[~fit], weights[~fit], self.logits(inputs[~fit]))
        self.temperature = min(np.geomspace(0.25, 8, 60), key=lambda t: log_loss(rest[0], rest[1], rest[2] / t))

    def train(self, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int) -> None:
        """Full-batch Adam."""
        moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in self.layers]
        weights = weights / weights.sum()
        for step in range(1, steps + 1):
            a, b, c, d = self.layers
            inner = np.tanh(rows @ a + b)
            error = weights * (sigmoid(inner @ c + d) - labels)
            back = error[:, None] * c * (1 - inner**2)
            slopes = [rows.T @ back + 1e-4 * a, back.sum(axis=0), inner.T @ error + 1e-4 * c, error.sum(keepdims=True)]
            for layer, slope, (first, second) in zip(self.layers, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                layer -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((inputs - self.mean) / self.scale @ a + b) @ c + d

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_loss(labels: np.ndarray, weights: np.ndarray, logits: np.ndarray) -> float:
    return float((weights * np.logaddexp(0, np.where(labels == 1, -logits, logits))).sum())


def quality_scores(documents: DataFrame, labels: DataFrame, training_rows: int = 6000) -> DataFrame:
    """(doc_id, score): how likely each document is of good quality, 0 to 1.

    Word vectors come from all documents.  ``labels`` (doc_id, quality) are the labels to
    learn from; up to ``training_rows`` documents of each class are.  Null and empty texts
    have a score like any other, that of a text without words.  Without labels of both
    classes every score is 1, so nothing is rejected unlearned.  Repeated rows are
    repeated results.
    """
    vectors = documents.sparkSession.sparkContext.broadcast(word_vectors(documents))
    names = [f"x{i}" for i in range(3 * SIZE)]

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch["text"], vectors.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], *map(pa.array, rows.T)], ["doc_id", "label", *names])

    sample = labelled_sample(documents, labels, "quality", training_rows).mapInArrow(
        pool, "doc_id long, label int, " + ", ".join(f"{name} double" for name in names)).toPandas().sort_values(["doc_id", *names])
    known = sample["label"].to_numpy(float)
    if len(set(known)) < 2:
        return documents.select(F.col("doc_id").cast("long"), F.lit(1.0).alias("score"))
    share = labels.groupBy().agg(F.avg(F.col("quality").cast("double"))).first()[0]
    weights = np.where(known == 1, share / known.mean(), (1 - share) / (1 - known.mean()))
    network = Network(sample[names].to_numpy(), known, weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(network.scores(pooled(batch["text"], vectors.value)))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
