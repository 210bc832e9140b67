"""Windows of a fixed length that occur more than once in a corpus: what passage removal by bytes and by words share.

Every window has one anchor: the short span inside it with the least hash. Equal
windows have equal anchors, so only documents that share an anchor need to be
compared. The windows of one anchor are a run of neighbouring starts, and a run
is one row: its anchor, and its context, the hash of all that its windows cover.
Equal contexts settle their runs as a whole; only where an anchor stands in
different contexts, at the edges of repeated passages, must single windows be
compared, and there one run for each context will do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.hashing import Spans, in_parts
from sharelens.session import stage

# texts -> symbols, first symbol of each text, and the one behind its last
Symbols = Callable[[list], tuple[np.ndarray, np.ndarray, np.ndarray]]


def window_runs(symbols: np.ndarray, firsts: np.ndarray, ends: np.ndarray, length: int, seed: int):
    """The runs of windows in each text: (text, first start, last start, anchor, context), starts within the text."""
    spans = Spans(symbols)
    hashes = spans.of_length(seed)
    texts = np.flatnonzero(ends - firsts >= length)
    counts = (ends - firsts)[texts] - length + 1
    text = np.repeat(texts, counts)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[text]
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    # The position in the low bits makes hashes differ, and the first of equal ones the least.
    low = np.uint64((1 << len(symbols).bit_length()) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    reach, wanted = 1, length - seed + 1
    while reach < wanted:  # the minimum over twice the reach, as far as needed
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least[starts] & low).astype(np.int64)
    change = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, last = starts[change], starts[np.append(change[1:], len(starts)) - 1]
    owner = text[change]
    return owner, first - firsts[owner], last - firsts[owner], hashes[anchor[change]], spans.hashes(first, last + length)


def text_key(doc_id: str, text: str) -> Column:
    """Tells documents apart, also where rows repeat an id with another text."""
    return F.xxhash64(doc_id, text)


def runs_of(rows: DataFrame, symbols: Symbols, length: int, seed: int) -> DataFrame:
    """``(key, first, last, anchor, context)`` of all runs of ``rows(key, text)``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = batch.column(0).to_numpy(), 0
            for texts in in_parts(batch.column(1).to_pylist()):
                text, first, last, anchor, context = window_runs(*symbols(texts), length, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at:at + len(texts)][text]), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                     pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64))],
                    names=["key", "first", "last", "anchor", "context"])
                at += len(texts)

    return rows.mapInArrow(found, "key long, first int, last int, anchor long, context long")


def compare_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settled runs ``(key, first, last)``, all of whose windows repeat, and those ``(key, first, last, anchor)`` to compare.

    Of each context under an anchor with several, one run stands for all.
    """
    runs = stage(runs, "runs")
    anchors = (runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("context").alias("a"), F.max("context").alias("b"))
               .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")))
    shared = stage(runs.join(stage(anchors, "anchors"), "anchor"), "shared-runs")
    contexts = stage(shared.where("mixed").groupBy("anchor", "context")
                     .agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("run")), "contexts")
    copied = shared.where("mixed").join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"])
    settled = shared.where("NOT mixed").select("key", "first", "last").union(copied.select("key", "first", "last"))
    return settled, contexts.select("run.*", "anchor")


def with_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """``rows`` with ``ranges``, the list of (first, last, ...) under their key, null if there is none."""
    listed = ranges.groupBy("key").agg(F.collect_list(F.struct(*[c for c in ranges.columns if c != "key"])).alias("ranges"))
    return rows.join(listed, "key", "left")


def covered(ranges: list[dict] | None, n: int, length: int) -> np.ndarray:
    """Which of a text's ``n`` symbols lie in a window that starts in one of the ranges."""
    edges = np.zeros(n + 1, np.int64)
    if ranges:
        np.add.at(edges, [r["first"] for r in ranges], 1)
        np.add.at(edges, [r["last"] + length for r in ranges], -1)
    return np.cumsum(edges)[:n] > 0
