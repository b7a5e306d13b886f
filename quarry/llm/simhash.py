"""Near-duplicate documents by SimHash fingerprints, compared as vertical bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import joined_evenly, written

SEED = 42
#: Rows of a bucket that one comparison cell takes from each side.
CELL_ROWS = 4096
#: Rows whose bit planes are held together in a task.
PLANE_ROWS = 1 << 17


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words.

    A bit is set if it is set in over half of the XXH64 hashes of the word shingles,
    repeats included.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, SEED)
    hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[shingle - 1 :])), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every document; fingerprints are 64 bits in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), shingle) for text in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


class Planes:
    """Fingerprints stored vertically: integer ``bits[i]`` holds bit i of every row."""

    def __init__(self, prints: np.ndarray):
        self.size = len(prints)
        rows = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        packed = np.packbits(np.ascontiguousarray(rows.T), axis=1, bitorder="little")
        self.bits = [int.from_bytes(plane.tobytes(), "little") for plane in packed]

    def near(self, shift: int, wanted: int, radius: int) -> int:
        """Of the rows in ``wanted``, those within ``radius`` bits of the row ``shift`` further on.

        Differences are counted for all rows at once in carry-save counters, one integer
        per binary digit.  Once every wanted row is beyond the radius the rest is skipped.
        """
        digits = [0] * radius.bit_length()
        beyond = 0
        for i, plane in enumerate(self.bits):
            carry = (plane ^ (plane >> shift)) & wanted
            for j, digit in enumerate(digits):
                digits[j], carry = digit ^ carry, digit & carry
            beyond |= carry
            if i % 8 == 7:
                if not wanted & ~(beyond | above(digits, radius)):
                    return 0
        return wanted & ~(beyond | above(digits, radius))


def above(digits: list[int], radius: int) -> int:
    """Rows whose binary counter is greater than ``radius``."""
    more, equal = 0, -1
    for j in reversed(range(len(digits))):
        if radius >> j & 1:
            equal &= digits[j]
        else:
            more |= equal & digits[j]
            equal &= ~digits[j]
    return more


def set_rows(mask: int, size: int) -> np.ndarray:
    """Indexes of the set bits of ``mask``."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(mask.to_bytes(size // 8 + 1, "little"), np.uint8), bitorder="little"))


def linked_rows(groups: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group within ``radius`` bits, enough to connect all rows that such pairs connect.

    ``groups`` is sorted.  Every row is compared with the row ``shift`` further on, for
    all groups at once and for growing shifts; rows of shorter groups leave the planes
    each time the shift doubles.  Rows that are already connected are not compared.
    """
    _, sizes = np.unique(groups, return_counts=True)
    sizes = np.repeat(sizes, sizes)
    root = np.arange(len(prints))
    shift = 1
    while len(rows := np.flatnonzero(sizes > shift)):
        planes = Planes(prints[rows])
        for shift in range(shift, min(2 * shift, len(rows))):
            left, right = rows[:-shift], rows[shift:]
            wanted = (groups[left] == groups[right]) & (root[left] != root[right])
            if not wanted.any():
                continue
            mask = int.from_bytes(np.packbits(wanted, bitorder="little").tobytes(), "little")
            near = set_rows(planes.near(shift, mask, radius), planes.size)
            joined = []
            for a, b in zip(left[near].tolist(), right[near].tolist()):
                x, y = a, b
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    root[max(x, y)] = min(x, y)
                    joined.append((a, b))
            if joined:
                while (root[root] != root).any():
                    root = root[root]
                a, b = np.array(joined).T
                yield a, b
        shift += 1


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    The 64 bits are cut into ``radius + 2`` parts.  Fingerprints within the radius agree
    in two parts at least, so each pair of parts is a key under which they meet.  A key
    with more than ``CELL_ROWS`` rows is dealt out: its rows get numbers, and there is a
    cell for every two numbers, so that each two rows still meet and no task holds a
    whole key.
    """
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    value = F.col("fingerprint")
    part = lambda i: F.shiftrightunsigned(value, edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1))
    keys = [F.struct(F.lit(n).alias("kind"), (F.shiftleft(part(j), 32) + part(i)).alias("key"))
            for n, (i, j) in enumerate(combinations(range(radius + 2), 2))]
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.inline(F.array(*keys)))
    crowded = keyed.groupBy("kind", "key").count().where("count > 1").select(
        "kind", "key", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    cells = keyed.join(crowded, ["kind", "key"]).select(
        "kind", "key", "fingerprint",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                              lambda other: F.struct(F.least(other, own).alias("x"), F.greatest(other, own).alias("y")))).alias("cell"))
    group = F.xxhash64("kind", "key", "cell")
    dealt = cells.select(group.alias("cell"), "fingerprint").repartition("cell").sortWithinPartitions("cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, values in whole_groups(batches):
            for a, b in linked_rows(groups, values.view(np.uint64), radius):
                yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted (group, value) batches so that no group is cut, about ``PLANE_ROWS`` rows at a time."""
    groups, values = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        groups = np.concatenate([groups, batch.column(0).to_numpy()])
        values = np.concatenate([values, batch.column(1).to_numpy()])
        if len(groups) >= PLANE_ROWS and (cut := int(np.searchsorted(groups, groups[-1]))):
            yield groups[:cut], values[:cut]
            groups, values = groups[cut:], values[cut:]
    if len(groups):
        yield groups, values


def simhash_groups(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included.  Texts are lower-cased (A-Z) and cut into words at ASCII white space.
    Null, empty and blank texts have fingerprint 0 and are linked like any other; a
    document without an id has a null component unless others share its group; repeated
    rows give repeated results; an empty table gives an empty result.
    """
    prints = written(fingerprints(documents, shingle), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    roots = connected_components(fingerprint_links(firsts, radius)).withColumnRenamed("node", "fingerprint")
    linked = written(firsts.join(roots, "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")), "linked")
    smallest = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = written(joined_evenly(linked, smallest, "root").select("fingerprint", "component_id"), "groups")
    return joined_evenly(prints, groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
