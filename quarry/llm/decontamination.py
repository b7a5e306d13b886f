"""Documents that hold benchmark questions, also with other numbers, names or units in them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import LOWER, Words, text_chunks

#: Units that count as a placeholder behind a number.
UNITS = """mm cm m km in ft yd mi mg g kg t ml cl l s sec seconds min minutes h hours days weeks months years
inches feet yards miles grams kilograms pounds ounces liters litres gallons meters metres kilometers kilometres
dollars cents euros pounds percent degrees""".split()
#: Byte to word class: letters, digits and non-ASCII characters make words.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
#: With fewer words besides placeholders, a window only matches its exact copy.
FIXED_WORDS = 4
#: Windows with placeholders, windows that only match exact copies, and long runs of words as they are.
OPEN, EXACT, RUN = 0, 1, 2
#: The filter of benchmark windows has 2 ** FILTER_BITS bits, however many windows there are.
FILTER_BITS = 24


def unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return Words(data, np.array([0, len(data)]), LETTERS).hashes


def folded(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented Latin-1 capitals in lower case."""
    data = LOWER[data]
    data[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
    return data


class Templates:
    """Windows over words of which numbers, names and units are replaced by placeholders.

    There are three kinds of names.  With ``names`` 0 none is replaced, which also finds
    copies in other capitals; with 1, capitalised words that don't start a line or sentence
    are; with 2, all capitalised words, as questions often start with somebody's name.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.words = words = Words(folded(data), offsets, LETTERS)
        self.values = words.hashes
        self.kinds = [self.values] * 3
        if len(words.starts):
            padded = np.concatenate([np.frombuffer(b"\n\n", np.uint8), data, np.frombuffer(b"\n", np.uint8)])
            at = words.starts + 2
            letter, behind = padded[at], padded[at + 1]
            opens = (padded[at - 1] == 10) | np.isin(padded[at - 2], np.frombuffer(b".!?:\n", np.uint8)) | np.isin(words.starts, offsets)
            digits = np.append(np.cumsum((data >= 48) & (data <= 57)), 0)
            number = digits[words.ends - 1] - digits[words.starts - 1] == words.ends - words.starts
            name = (letter >= 65) & (letter <= 90) & (behind >= 97)
            unit = np.isin(self.values, unit_hashes())
            unit[1:] &= number[:-1]
            unit[words.first[words.first < len(unit)]] = False
            plain = np.where(number, NUMBER, np.where(unit, UNIT, self.values))
            free = name & ~number & ~unit
            self.kinds = [plain, np.where(free & ~opens, NAME, plain), np.where(free, NAME, plain)]

    def windows(self, size: int, names: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, key and kind (OPEN or EXACT) of the windows.

        Those with too few words besides placeholders are EXACT.  Only ``names`` 0 gives
        them, as the others would repeat them.
        """
        self.words.hashes = self.kinds[names]
        start, key = self.words.windows(size)
        filled = np.append(0, np.cumsum(self.kinds[names] <= UNIT))
        exact = size - (filled[start + size] - filled[start]) < min(FIXED_WORDS, size)
        if names:
            start, key, exact = start[~exact], key[~exact], exact[~exact]
        elif exact.any():
            key = np.where(exact, self.runs(size)[1], key)
        return start, key, np.where(exact, EXACT, OPEN)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, key and kind (RUN) of the windows without placeholders."""
        self.words.hashes = self.values
        start, key = self.words.windows(size)
        return start, key, np.full(len(start), RUN)

    def slot_values(self, start: int, size: int, names: int, kind: int) -> list[int]:
        """What stands in the placeholders of the window at ``start``."""
        if kind != OPEN:
            return []
        stretch = slice(start, start + size)
        return self.values[stretch][self.kinds[names][stretch] <= UNIT].view(np.int64).tolist()


def template_windows(texts: DataFrame, sizes: Sequence[int], run_size: int, wanted: np.ndarray | None = None) -> DataFrame:
    """(id, place, size, kind, key, slots) of the windows and of the runs of ``run_size`` words of each text.

    Without ``wanted``, windows are of the largest size that fits in the text; with it, of
    all sizes, but only what passes the filter is returned.
    """
    filter_bits = texts.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for first, data, offsets in text_chunks(batch["text"]):
                found = Templates(data, offsets)
                for size, names in [*product(sizes, range(3)), (run_size, None)]:
                    start, key, kind = found.runs(size) if names is None else found.windows(size, names)
                    row = np.searchsorted(found.words.first, start, "right") - 1
                    if filter_bits is not None:
                        spot = key >> np.uint64(64 - FILTER_BITS)
                        some = filter_bits.value[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1
                    else:
                        some = (kind == RUN) | (np.minimum(found.words.counts[row], max(sizes)) == size)
                    start, key, kind, row = (values[some.astype(bool)] for values in (start, key, kind, row))
                    slots = [found.slot_values(at, size, names, what) for at, what in zip(start.tolist(), kind.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[first + row]), pa.array(start - found.words.first[row]), pa.array(np.full(len(start), size, np.int32)),
                         pa.array(kind, pa.int32()), pa.array(key.view(np.int64)), pa.array(slots, pa.list_(pa.int64()))],
                        ["id", "place", "size", "kind", "key", "slots"])

    return texts.where("id is not null").mapInArrow(run, "id long, place long, size int, kind int, key long, slots array<long>")


def window_filter(windows: DataFrame) -> np.ndarray:
    """One bit for each value of the first ``FILTER_BITS`` bits of a key: whether any window has it."""
    spot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    rows = windows.groupBy(F.shiftright(spot, 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(key, %d) & 31 as int))" % (64 - FILTER_BITS))).alias("bits")).collect()
    words = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    for row in rows:
        words[row["word"]] = row["bits"]
    return words.view(np.uint8)


def contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 8, share: float = 0.5, run_size: int = 13) -> DataFrame:
    """(doc_id, item_id, matched): documents that hold a benchmark item or a long excerpt of it.

    They have at least ``share`` of the item's windows of ``size`` words or, however long
    the item is, ``run_size`` of its words in a row with the same numbers, names and units.

    Case and punctuation don't count.  In a matching window the placeholders must be filled
    consistently: where the item repeats a value the document does too, and nowhere else.
    ``matched`` is the share of the item's windows found.  Clean documents give no row.

    An item with fewer than ``size`` words is one window, so one of a single word is found
    wherever that word stands.  Windows made up mostly of placeholders only match exact
    copies; they don't count against a document that has the item's others.

    A filter of constant size drops most document windows where they are made; the rest is
    joined by hash with the benchmark's, of which there may be any number.  Null ids and
    texts match nothing.  Repeated rows count once.
    """
    items = template_windows(
        benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")), range(1, size + 1), run_size)
    items = items.distinct().withColumnsRenamed({"id": "item_id", "place": "item_place", "slots": "item_slots"})
    counted = lambda prefix: (F.count_if(F.col("kind") != RUN).alias(f"{prefix}windows"), F.count_if(F.col("kind") == OPEN).alias(f"{prefix}open"))
    sizes = items.select("item_id", "item_place", "kind").distinct().groupBy("item_id").agg(*counted("all_"))
    used = [row["size"] for row in items.where(F.col("kind") != RUN).select("size").distinct().collect()]
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    found = template_windows(texts, used, run_size, window_filter(items)).select(F.col("id").alias("doc_id"), "key", "slots")
    pattern = lambda slots: F.transform(slots, lambda value: F.array_position(slots, value))
    matches = found.join(items, "key").where(pattern(F.col("slots")) == pattern(F.col("item_slots")))
    hits = matches.select("doc_id", "item_id", "item_place", "kind").distinct().groupBy("doc_id", "item_id").agg(
        *counted("found_"), F.count_if(F.col("kind") == RUN).alias("runs"))
    matched = F.greatest(F.col("found_windows") / F.col("all_windows"), F.try_divide("found_open", "all_open"))
    return hits.join(sizes, "item_id").withColumn("matched", matched).where((F.col("matched") >= share) | (F.col("runs") > 0)).select(
        "doc_id", "item_id", "matched")
