"""Removal of repeated byte strings with suffix arrays.

The stretches of text that may hold a repeat are dealt to shards so that equal
strings meet: by their anchor (see ``windows``). A shard sorts its suffixes by
Larsson-Sadakane refinement and measures the common prefix of neighbours by
Kasai's rule; windows with a prefix of full length in common are repeats. Where
an anchor stands in too many contexts for one shard, several take a share each
and publish the windows they found no match for, and one of each match; a binary
search in their merged order then finds the matches across shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.hashing import Spans, byte_symbols, joined_bytes
from sharelens.llm.windows import compare_runs, covered, runs_of, text_key, with_ranges
from sharelens.session import stage

WINDOW_BYTES = 400
SEED_BYTES = 32
# Contexts of one anchor that a shard takes.
SHARD_CONTEXTS = 4096
# Shards are sorted together up to this size.
CHUNK_BYTES = 1_500_000
# Stands behind each stretch of text; UTF-8 never holds this byte.
END = b"\xff"


def suffix_array(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``raw`` in order, and the first 8 bytes at each place as a number.

    Groups of suffixes that agree so far are refined by the rank of what follows,
    twice as far each time; suffixes alone in their group are left in place.
    """
    n = len(raw)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)]).astype(np.uint64)
    heads = np.zeros(n, np.uint64)
    for k in range(8):
        heads |= padded[k:k + n] << np.uint64(56 - 8 * k)
    order = np.argsort(heads)
    sorted_heads = heads[order]
    new = np.append(True, sorted_heads[1:] != sorted_heads[:-1]) if n else np.zeros(0, bool)
    rank = np.zeros(n + 1, np.int64)  # from 1: the place of the group's first suffix; 0: behind the end
    at, reach = np.arange(n), 8
    rank[order] = np.maximum.accumulate(np.where(new, at, 0)) + 1
    while True:
        alone = new & np.append(new[1:], True)
        at, new = at[~alone], new[~alone]
        if not len(at):
            break
        some = order[at]
        both = rank[some] * (n + 1) + rank[np.minimum(some + reach, n)]
        by = np.argsort(both)  # groups keep their places, for their ranks lead
        order[at], both = some[by], both[by]
        new = np.append(True, both[1:] != both[:-1])
        rank[order[at]] = np.maximum.accumulate(np.where(new, at, 0)) + 1
        reach *= 2
    return order, heads


def common_prefixes(raw: np.ndarray, order: np.ndarray, heads: np.ndarray, firsts: np.ndarray, counts: np.ndarray,
                    length: int) -> np.ndarray:
    """By place in ``order``: the bytes, up to ``length``, shared with the suffix before it.

    Kasai's rule: a suffix that shares h bytes with its neighbour leaves h - 1 at
    least to the one that starts a byte later. All stretches (``counts`` starts from
    each of ``firsts``) are walked side by side.
    """
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    shared = np.zeros(len(order) + 1, np.int32)
    by_length = np.argsort(-counts)
    firsts, counts = firsts[by_length], counts[by_length]
    h = np.zeros(len(firsts), np.int64)
    last = len(raw) - 1
    for step in range(int(counts[0]) if len(counts) else 0):
        active = int(np.searchsorted(-counts, -step))  # stretches with more starts than this
        own = firsts[:active] + step
        at = place[own]
        other = order[np.maximum(at - 1, 0)]
        h = np.maximum(h[:active] - 1, 0)
        going = np.flatnonzero(at > 0)
        h[at == 0] = 0
        while len(going):  # whole words first
            a, b = own[going] + h[going], other[going] + h[going]
            same = (np.maximum(a, b) <= last) & (h[going] < length)
            same[same] = heads[a[same]] == heads[b[same]]
            h[going[same]] += 8
            rest, going = going[~same], going[same]
            while len(rest):  # then the bytes of the first word that differs
                a, b = own[rest] + h[rest], other[rest] + h[rest]
                same = (np.maximum(a, b) <= last) & (h[rest] < length)
                same[same] = raw[a[same]] == raw[b[same]]
                rest = rest[same]
                h[rest] += 1
        h = np.minimum(h, length)
        shared[at] = h
    return shared


def repeated_windows(stretches: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all starts in all stretches that have ``length`` bytes: (stretch, start within it, class of equal windows)."""
    raw = np.frombuffer(END.join([*stretches, b""]), np.uint8)
    sizes = np.array([len(x) for x in stretches])
    firsts = np.cumsum(sizes + 1) - sizes - 1
    counts = np.maximum(sizes - length + 1, 0)
    order, heads = suffix_array(raw)
    shared = common_prefixes(raw, order, heads, firsts, counts, length)
    kind = np.empty(len(raw), np.int64)
    kind[order] = np.cumsum(shared[:-1] < length)
    stretch = np.repeat(np.arange(len(stretches)), counts)
    start = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
    return stretch, start, kind[firsts[stretch] + start]


def _stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes under each run to compare."""
    names = ["anchor", "shard", "shards", "key", "first", "bytes"]
    for batch in batches:
        rows = []
        for key, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            raw = (text or "").encode()
            rows += [(r["anchor"], r["shard"], r["shards"], key, r["first"], raw[r["first"]:r["last"] + length]) for r in runs]
            if len(rows) >= 20_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], STRETCHES)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], STRETCHES)


STRETCHES = pa.schema([("anchor", pa.int64()), ("shard", pa.int32()), ("shards", pa.int32()), ("key", pa.int64()),
                       ("first", pa.int32()), ("bytes", pa.binary())])


def _matches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of rows sorted by anchor and shard, as ranges of starts; what other shards must see has a match hash."""
    held: list[pa.RecordBatch] = []

    def searched(table: pa.Table) -> pa.RecordBatch:
        keys, firsts, shards = (table[c].to_numpy() for c in ("key", "first", "shards"))
        stretches = table["bytes"].to_pylist()
        stretch, start, kind = repeated_windows(stretches, length)
        _, of, counts = np.unique(kind, return_inverse=True, return_counts=True)
        again = counts[of] > 1
        # Neighbouring starts of a stretch leave as one range.
        whole = np.flatnonzero(again)
        cut = np.flatnonzero((np.diff(stretch[whole], prepend=-1) != 0) | (np.diff(start[whole], prepend=-2) != 1))
        begin, end = whole[cut], whole[np.append(cut[1:], len(whole)) - 1] if len(whole) else whole
        # Of shards that share an anchor: each window without a match, and one of each match.
        single = np.zeros(len(kind), bool)
        single[np.unique(kind, return_index=True)[1]] = True
        told = np.flatnonzero((shards[stretch] > 1) & single) if len(stretch) else whole
        match = np.zeros(0, np.int64)
        if len(told):
            symbols = byte_symbols(np.frombuffer(b"".join(stretches), np.uint8))
            offset = np.cumsum([0, *map(len, stretches)])[stretch[told]] + start[told]
            match = Spans(symbols).hashes(offset, offset + length).view(np.int64)
        rows = np.concatenate([begin, told])
        last = np.concatenate([start[end], start[told]])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[stretch[rows]]), pa.array(firsts[stretch[rows]] + start[rows], pa.int32()),
             pa.array(firsts[stretch[rows]] + last, pa.int32()),
             pa.array(np.concatenate([np.zeros(len(begin), np.int64), match]), mask=np.arange(len(rows)) < len(begin))],
            names=["key", "first", "last", "match"])

    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.column("bytes").nbytes
        if size >= CHUNK_BYTES:
            table = pa.Table.from_batches(held)
            anchor, shard = table["anchor"].to_numpy(), table["shard"].to_numpy()
            changes = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(shard) != 0)) + 1
            before = np.concatenate([[0], np.cumsum(pc.binary_length(table["bytes"]).to_numpy())])
            begin = 0
            while before[-1] - before[begin] >= CHUNK_BYTES and len(changes := changes[changes > begin]):
                fitting = changes[before[changes] - before[begin] <= CHUNK_BYTES]
                stop = int(fitting[-1] if len(fitting) else changes[0])
                yield searched(table.slice(begin, stop - begin))
                begin = stop
            held, size = table.slice(begin).combine_chunks().to_batches(), int(before[-1] - before[begin])
    if held:
        yield searched(pa.Table.from_batches(held))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (key, first, match) sorted by match: those whose match stands more than once."""
    held: list[pa.RecordBatch] = []

    def found(table: pa.Table) -> pa.RecordBatch:
        match = table["match"].to_numpy()
        times = np.searchsorted(match, match, "right") - np.searchsorted(match, match, "left")
        rows = table.filter(pa.array(times > 1)).combine_chunks()
        return pa.RecordBatch.from_arrays([rows["key"].combine_chunks(), rows["first"].combine_chunks(),
                                           rows["first"].combine_chunks()], names=["key", "first", "last"])

    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        match = table["match"].to_numpy()
        whole = int(np.searchsorted(match, match[-1])) if len(match) else 0  # the last match may go on
        yield found(table.slice(0, whole))
        held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield found(pa.Table.from_batches(held))


def _bytes(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw, starts = joined_bytes(texts)
    return byte_symbols(raw), starts[:-1], starts[1:] - 1


def _without(length: int, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            gone = covered(ranges, len(raw), length)
            rows.append((len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=np.int8(0)) == 1).sum()),
                         raw[~gone].tobytes()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                         names=names)


def drop_repeated_bytes(docs: DataFrame, length: int = WINDOW_BYTES, seed: int = SEED_BYTES,
                        shard_contexts: int = SHARD_CONTEXTS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: the UTF-8 bytes of each text that no repeat covers.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
    else, in the same document or another; all copies go, and all are judged on the
    input. ``n_spans`` counts the runs removed. Missing and empty texts have no
    bytes; repeated rows are copies of each other.
    """
    if not 0 < seed <= length:
        raise ValueError("a seed has at least one byte and no more than a window")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), text_key(doc_id, text).alias("key"))
    settled, mixed = compare_runs(runs_of(rows.select("key", "text"), _bytes, length, seed))
    shards = mixed.groupBy("anchor").agg(F.ceil(F.count("*") / shard_contexts).cast("int").alias("shards"))
    dealt = mixed.join(shards, "anchor").withColumn("shard", F.pmod(F.xxhash64("key", "first"), "shards").cast("int"))
    stretches = (with_ranges(rows.select("key", "text"), dealt.select("key", "first", "last", "anchor", "shard", "shards"))
                 .where("ranges IS NOT NULL")
                 .mapInArrow(lambda b: _stretches(length, b),
                             "anchor long, shard int, shards int, key long, first int, bytes binary"))
    matches = stage(stretches.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
                    .mapInArrow(lambda b: _matches(length, b), "key long, first int, last int, match long"), "matches")
    across = (matches.where("match IS NOT NULL").select("key", "first", "match")
              .repartitionByRange("match").sortWithinPartitions("match")
              .mapInArrow(_merged, "key long, first int, last int"))
    ranges = settled.union(matches.where("match IS NULL").select("key", "first", "last")).union(across).distinct()
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return (with_ranges(rows, ranges)
            .mapInArrow(lambda b: _without(length, names, b),
                        "doc_id bigint, n_bytes long, n_removed long, n_spans long, kept binary"))
