"""Toxicity scores from how much better a dictionary of toxic text compresses a document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import labelled_sample

ORDINARY_BYTES, TOXIC_BYTES = 60_000, 8_000
MARKS = b".,!?;:\"'()"
#: Longer words, as in scripts without spaces, are cut into windows of LONGEST_WORD bytes that
#: share OVERLAP bytes with the next, and count as one word for every USUAL_WORD bytes.
LONGEST_WORD, OVERLAP, USUAL_WORD = 64, 16, 7
#: Text behind every window.  Both dictionaries end with it, so only the window's own word
#: makes a difference, and the compressor looks for matches up to the word's end.
TAIL = b"<<<<0123456789abcdefghijklmnopqrstuvwxyz>>>>"
KNOWN_WORDS = 1_000_000


def words_of(text: str | None) -> tuple[list[bytes], int]:
    """The words of a text, long ones in overlapping windows, and how many words of usual length they make."""
    words = [word.strip(MARKS) for word in (text or "").encode("utf-8", "surrogatepass").lower().split()]
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words, len(words)
    size = sum(len(word) // USUAL_WORD if len(word) > LONGEST_WORD else 1 for word in words)
    step = LONGEST_WORD - OVERLAP
    return [word[at : at + LONGEST_WORD] for word in words for at in range(0, max(1, len(word) - OVERLAP), step)], size


def dictionary(words: list[bytes], size: int) -> bytes:
    """The first words up to ``size`` bytes, the most important last, where matches are cheapest."""
    ends = np.cumsum([len(word) + 1 for word in words])
    return b" " + b" ".join(reversed(words[: int(np.searchsorted(ends, size, "right"))])) + b" "


class CompressionDistance:
    """Two compressors, one with words of ordinary text, one that also has words typical of toxic text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = ordinary, toxic
        self.known: dict[bytes, int] = {}
        self.compress = []
        for content in (self.ordinary + TAIL, self.ordinary + self.toxic + TAIL):
            parameters = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=64, dict_size=len(content), write_content_size=False, write_dict_id=False)
            prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.compress.append(zstandard.ZstdCompressor(dict_data=prepared, compression_params=parameters).compress)

    def saved(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves on the window of one word."""
        found = self.known.get(word)
        if found is None:
            window = b" " + word + b" " + TAIL
            found = self.known[word] = len(self.compress[0](window)) - len(self.compress[1](window))
        return found

    def features(self, text: str | None) -> list[float]:
        """The four largest savings of a text, their mean, and the shares of words with clear savings."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words, size = words_of(text)
        saved = np.fromiter(map(self.saved, words), float, len(words))
        size = max(1, size)
        top = np.zeros(4)
        best = np.sort(saved)[::-1][:4]
        top[: len(best)] = best
        return [1.0, *top, np.log(size), saved.sum() / size, (saved >= 4).sum() / size, ((saved >= 3).sum() / size) ** 0.5]


def train_dictionaries(texts: list[str], labels: np.ndarray) -> CompressionDistance:
    """Dictionaries from labelled texts: the commonest words, and those found far more often in toxic texts."""
    counts = Counter(), Counter()
    for text, label in zip(texts, labels):
        counts[int(label)].update(set(words_of(text)[0]))
    size = [max(1, int((labels == value).sum())) for value in (0, 1)]
    toxic, ordinary = (lambda w: counts[1][w] / size[1]), (lambda w: (counts[0][w] + 0.5) / size[0])
    typical = [w for w, n in counts[1].items() if n >= 4 and len(w) > 2 and toxic(w) > 8 * ordinary(w)]
    typical.sort(key=lambda w: (-toxic(w) ** 2 / (toxic(w) + ordinary(w)), w))
    common = sorted(counts[0].keys() - set(typical), key=lambda w: (-counts[0][w], w))
    return CompressionDistance(dictionary(common, ORDINARY_BYTES), dictionary(typical, TOXIC_BYTES))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression on raw features (the first is constant), by Newton steps."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    # A feature that is the same in all rows says nothing; dividing by its rounding noise would blow it up.
    scale[scale < 1e-8] = 1
    mean[0] = 0
    rows, solution = (features - mean) / scale, np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ solution, -30, 30)))
        curve = (rows * (weights * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(solution))
        solution += np.linalg.solve(curve, rows.T @ (weights * (labels - p)) - ridge * solution)
    solution = solution / scale
    solution[0] -= (solution[1:] * mean[1:]).sum()
    return solution


def toxicity_scores(documents: DataFrame, labels: DataFrame, training_rows: int = 5000) -> DataFrame:
    """(doc_id, score): how likely each document is toxic, 0 to 1.

    ``labels`` (doc_id, toxic) are the labels to learn from; up to ``training_rows``
    documents of each class are.  A window is one word; what a dictionary of toxic text
    saves on it, compared with one of ordinary text, is its distance.  The windows that
    save most decide, with a threshold calibrated on the training documents.

    Null and empty texts are scored like a text without savings.  Without labels of both
    classes every score is 0.  Repeated rows are repeated results.
    """
    sample = labelled_sample(documents, labels, "toxic", training_rows).toPandas().sort_values(["doc_id", "text"])
    known = sample["label"].to_numpy(float)
    if len(set(known)) < 2:
        return documents.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"))
    distance = train_dictionaries(list(sample["text"]), known)
    shares = labels.groupBy().agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    weights = np.where(known == 1, shares / known.mean(), (1 - shares) / (1 - known.mean()))
    weight = fit_logistic(np.array([distance.features(text) for text in sample["text"]]), known, weights)
    model = documents.sparkSession.sparkContext.broadcast((distance.ordinary, distance.toxic, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *dictionaries, weight = model.value
        distance = CompressionDistance(*dictionaries)
        for batch in batches:
            rows = np.array([distance.features(text.as_py()) for text in batch["text"]]).reshape(-1, len(weight))
            scores = 1 / (1 + np.exp(-np.clip(rows @ weight, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
