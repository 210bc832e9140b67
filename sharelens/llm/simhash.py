"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other belong together.

Candidates come from bit blocks: of ``radius + 3`` blocks of a fingerprint, two
within the radius share three at least, so each triple of blocks is a key under
which they meet. Fingerprints under one key are compared bit-sliced: plane b
holds bit b of all of them, one word operation adds 64 differences to counters
kept in carry-save form, and a word is abandoned once all its 64 pairs are
beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.components import connected_components
from sharelens.session import stage

SHINGLE_WORDS = 4
RADIUS = 4
# A key's fingerprints beyond this number are dealt out in tiles, each pair of which meets in some task.
TILE = 8192
# Rows that a task compares at a time.
CHUNK_ROWS = 500_000

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words."""
    import xxhash

    parts = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space parts words
    if not parts:
        return 0
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends[min(words, len(parts)) - 1:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        counts += np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; a missing text has no words."""
    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(batches_of, "doc_id bigint, fingerprint bigint"))


class BitPlanes:
    """Fingerprints as 64 planes of packed bits, to compare each with the one ``shift`` places on."""

    def __init__(self, prints: np.ndarray, radius: int):
        bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        words = -(-len(prints) // 64)
        self.planes = np.zeros((64, words + 2), np.uint64)
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        self.planes.view(np.uint8)[:, :packed.shape[1]] = packed
        self.radius = radius

    def _beyond(self, ones, twos, fours, eights):
        """Bits of the counters that are above the radius."""
        above, equal = eights.copy(), ~eights
        for counter, value in ((fours, 4), (twos, 2), (ones, 1)):
            if self.radius & value:
                equal &= counter
            else:
                above |= equal & counter
                equal &= ~counter
        return above

    def near(self, shift: int, rows: int) -> np.ndarray:
        """The rows i below ``rows`` whose fingerprint is within the radius of that of row i + shift."""
        skip, bit = divmod(shift, 64)
        # The words still compared; none reaches beyond the planes' last word.
        words = np.arange(min(-(-rows // 64), self.planes.shape[1] - 2 - skip))
        ones, twos, fours, eights = np.zeros((4, len(words)), np.uint64)
        for first in range(0, 64, 2):
            differ = []
            for plane in self.planes[first:first + 2]:
                other = plane[words + skip]
                if bit:
                    other = other >> np.uint64(bit) | plane[words + skip + 1] << np.uint64(64 - bit)
                differ.append(plane[words] ^ other)
            x, y = differ
            half = ones ^ x  # a full adder takes two planes into the ones
            carry = ones & x | half & y
            ones = half ^ y
            twos, carry = twos ^ carry, twos & carry
            fours, carry = fours ^ carry, fours & carry
            eights |= carry
            if first % 8 == 6 and first > 8:
                left = np.flatnonzero(self._beyond(ones, twos, fours, eights) != ALL)
                if len(left) < len(words):
                    words, ones, twos, fours, eights = (x[left] for x in (words, ones, twos, fours, eights))
                if not len(words):
                    return words
        within = ~self._beyond(ones, twos, fours, eights)
        at, lane = np.nonzero(np.unpackbits(within.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        found = words[at] * 64 + lane
        return found[found < rows]


def links_within(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of one bucket within the radius: enough of them to connect all that are linked."""
    _, group, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
    order = np.lexsort((group, -sizes[group]))  # large buckets first: a shift concerns the first rows only
    group, size = group[order], sizes[group[order]]
    planes, label = BitPlanes(prints[order], radius), np.arange(len(order))
    left, right = [], []
    for shift in range(1, int(size[0]) if len(size) else 0):
        rows = planes.near(shift, int(np.searchsorted(-size, -shift)))  # those in buckets larger than the shift
        rows = rows[rows + shift < len(group)]
        rows = rows[group[rows] == group[rows + shift]]
        rows = rows[label[rows] != label[rows + shift]]
        for i in rows.tolist():
            a, b = i, i + shift
            while label[a] != a:
                a = label[a]
            while label[b] != b:
                b = label[b]
            if a != b:
                label[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + shift)
        if len(rows):
            while (label[label] != label).any():
                label = label[label]
    return order[np.array(left, np.int64)], order[np.array(right, np.int64)]


def _links(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of rows (bucket, fingerprint, node) that come sorted by bucket, a chunk of whole buckets at a time."""
    held: list[np.ndarray] = []

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        a, b = links_within(rows[0], rows[1].view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(rows[2][a]), pa.array(rows[2][b])], ["a", "b"])

    for batch in batches:
        held.append(np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]))
        if sum(part.shape[1] for part in held) >= CHUNK_ROWS:
            rows = np.concatenate(held, axis=1)
            whole = np.searchsorted(rows[0], rows[0, -1])  # the last bucket may go on
            if whole:
                yield linked(rows[:, :whole])
            held = [rows[:, whole:]]
    if held:
        yield linked(np.concatenate(held, axis=1))


def near_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes(node, fingerprint)`` within ``radius`` bits of each other."""
    if not 0 <= radius <= 7:
        raise ValueError("the counters hold a radius of 0 to 7 bits")
    edges = np.linspace(0, 64, radius + 4).round().astype(int)
    masks = [sum(((1 << int(edges[b + 1] - edges[b])) - 1) << int(edges[b]) for b in some)
             for some in combinations(range(radius + 3), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
                     for k, m in enumerate(signed)])
    keyed = nodes.select("node", "fingerprint", F.explode(keys).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    # A merge join: the small file of nodes gives no idea of how many rows its keys are, which a broadcast would gather.
    met = (keyed.join(shared.hint("merge"), "bucket").withColumn("tiles", tiles).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
           .select(F.when(F.col("tiles") == 1, F.col("bucket"))
                   .otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket"),
                   "fingerprint", "node"))
    return (met.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: _links(radius, batches), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents within ``radius`` bits are linked, and what links connect is one
    component, named by its smallest ``doc_id``. Equal fingerprints, as of copies,
    are one node from the start. Texts without words, missing ones included,
    have fingerprint 0 and are linked like any other; rows that repeat a document
    id are kept; a row without one gets its component from the others, if any.
    """
    prints = stage(fingerprints(docs, words, doc_id, text), "fingerprints")
    nodes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    components = connected_components(near_links(nodes.where("node IS NOT NULL"), radius))
    named = nodes.join(components.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component of near duplicates; of equal rows one stays."""
    keyed = docs.withColumn("_row", F.xxhash64(doc_id, text))
    kept = near_duplicates(keyed, words, radius, "_row", text).where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return keyed.join(kept.hint("merge"), "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
