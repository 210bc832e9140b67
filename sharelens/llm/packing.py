"""Packing of documents into token sequences of a fixed length.

Only what is longer than a sequence is cut: into full pieces, behind one piece
with the remainder. Full pieces are sequences of their own; the shorter ones are
packed in bins, first by best fit in descending order of length, then by local
search: pieces move, or are exchanged one for one or two for one, between
underfull bins whenever that raises the sum of squared fills, until the emptiest
bins have lost all their pieces.

Documents are first dealt to tasks by a hash, as their lengths may be clustered in
the input, by source for example. Each task then packs the pieces it encodes, in
windows of bounded size, and each window holds a fair mixture of all lengths.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.tokens import END_ID, encode_in_parts, text_encoder, vocabulary_path

SEQUENCE_TOKENS = 1024
# Short pieces that a task holds and packs together.
WINDOW_PIECES = 16_384
# The search ends when this many of the emptiest bins in a row can't be emptied.
FAILED_BINS = 64
# Underfull bins that one bin's items are offered to: those with many items, short ones, first.
TAKERS = 2000
# Ids that leave a task in one batch.
BATCH_TOKENS = 2_000_000

PIECE_SCHEMA = "doc_id bigint, piece int, start long, length long, ids binary, sequence_id long, offset long"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes to the fullest bin that has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r more
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        if room > length:
            with_room[room - length].append(at)
            rooms |= 1 << room - length
    return bins


class _Bin:
    """An underfull bin: its items as sorted (length, item) pairs and its room."""

    def __init__(self, items: list[tuple[int, int]], capacity: int):
        self.items = sorted(items)
        self.room = capacity - sum(length for length, _ in items)

    def swap(self, out: list[tuple[int, int]], into: list[tuple[int, int]]) -> None:
        for pair in out:
            self.items.remove(pair)
            self.room += pair[0]
        for pair in into:
            insort(self.items, pair)
            self.room -= pair[0]


def _exchange(giver: _Bin, taker: _Bin) -> bool:
    """Make the best single swap from ``giver`` to ``taker`` that raises the sum of squared fills, if any does."""
    # Moving d ids raises the sum if the taker ends fuller than the giver began.
    best, swap = max(0, taker.room - giver.room), None
    for own in giver.items:
        if own[0] <= taker.room and own[0] > best:  # move
            best, swap = own[0], ([own], [])
        # One for one: the shortest item that still leaves room for this one.
        at = bisect_left(taker.items, (own[0] - taker.room, -1))
        if at < len(taker.items) and own[0] - taker.items[at][0] > best:
            best, swap = own[0] - taker.items[at][0], ([own], [taker.items[at]])
        # Two for one: two of the taker's items against this one.
        for k, first in enumerate(taker.items):
            at = bisect_left(taker.items, (own[0] - taker.room - first[0], -1), k + 1)
            if at < len(taker.items) and own[0] - first[0] - taker.items[at][0] > best:
                best, swap = own[0] - first[0] - taker.items[at][0], ([own], [first, taker.items[at]])
    if swap is None:
        return False
    giver.swap(*swap)
    taker.swap(swap[1], swap[0])
    return True


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Bins of item numbers, as few as best fit and local search find."""
    bins = best_fit(lengths, capacity)
    least = -(-sum(lengths) // capacity)
    full, open_bins = [], []
    for items in bins:
        held = _Bin([(lengths[i], i) for i in items], capacity)
        (open_bins if held.room else full).append(held)
    open_bins.sort(key=lambda b: b.room)  # the emptiest stands last
    kept: list[_Bin] = []
    failed = 0
    while open_bins and failed < FAILED_BINS and len(full) + len(open_bins) + len(kept) > least:
        giver = open_bins.pop()
        for taker in sorted(open_bins + kept, key=lambda b: (-len(b.items), -b.room))[:TAKERS]:
            while giver.items and _exchange(giver, taker):
                pass
            if not giver.items:
                break
        if giver.items:
            kept.append(giver)  # shorter items now: it may take from the next
            failed += 1
        else:
            failed = 0
    return [[item for _, item in b.items] for b in full + open_bins + kept]


def _pieces(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` ids: the first takes the remainder."""
    first = (n - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def _packed(path: str, capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(path), np.array([END_ID], "<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 32
    short: list[tuple] = []
    rows: list[tuple] = []
    held = 0

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    def window() -> Iterator[pa.RecordBatch]:
        nonlocal sequence, short
        for items in pack([piece[3] for piece in short], capacity):
            offset = 0
            for item in items:
                rows.append((*short[item], sequence, offset))
                offset += short[item][3]
            sequence += 1
            if len(rows) >= BATCH_TOKENS // capacity:
                yield batch_of(rows)
                rows.clear()
        short = []

    for batch in batches:
        keys = batch.column(0).to_pylist()
        for first, part in encode_in_parts(encoder, batch.column(1).to_pylist()):
            for key, ids in zip(keys[first:first + len(part)], part, strict=True):
                ids += end
                for piece, (start, length) in enumerate(_pieces(len(ids) // 4, capacity)):
                    row = (key, piece, start, length, ids[4 * start:4 * (start + length)])
                    if length < capacity:
                        short.append(row)
                        continue
                    rows.append((*row, sequence, 0))
                    sequence += 1
                    held += length
                    if held >= BATCH_TOKENS:
                        yield batch_of(rows)
                        rows.clear()
                        held = 0
                if len(short) >= WINDOW_PIECES:
                    yield from window()
    yield from window()
    if rows:
        yield batch_of(rows)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, with the end id behind it, and pack the ids into sequences.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset``, its place in that sequence. A missing text
    counts as empty and takes the end id alone; repeated rows are packed as often
    as they occur.
    """
    vocabulary = vocabulary or vocabulary_path()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartition(F.xxhash64("doc_id", "text"))
    return rows.mapInArrow(lambda batches: _packed(vocabulary, capacity, batches), PIECE_SCHEMA)
