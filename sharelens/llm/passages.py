"""Removal of word passages that occur more than once, found around seeds that documents share.

Seeds are winnowed anchors. Where all that surrounds a seed is equal, its windows
repeat as a whole. Elsewhere each window of ``WINDOW_WORDS`` words around the seed is
hashed and looked up, instead of extending pairs of documents word by word: a seed
that very many documents share would have too many pairs. Repeated windows that
overlap join to maximal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.hashing import Spans, word_hashes
from sharelens.llm.windows import compare_runs, covered, runs_of, text_key, with_ranges
from sharelens.session import stage

WINDOW_WORDS = 35
SEED_WORDS = 8


def _words(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, starts = word_hashes(texts)
    return words, starts[:-1], starts[1:]


def _extensions(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every window of ``length`` words around the seeds of each text."""
    for batch in batches:
        keys, firsts, found = [], [], []
        for key, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words, _ = word_hashes([text])
            starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
            keys.append(np.full(len(starts), key))
            firsts.append(starts)
            found.append(Spans(words).hashes(starts, starts + length).view(np.int64))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(firsts), pa.int32()),
                                              pa.array(np.concatenate(found))], names=["key", "first", "match"])


def _without(length: int, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            words = (text or "").encode().split()
            gone = covered(ranges, len(words), length)
            counts.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.string())], names=names)


def drop_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS, seed: int = SEED_WORDS,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: each text without the words of passages that occur elsewhere too.

    A word goes if it lies in ``length`` consecutive words whose sequence also
    starts anywhere else, in the same document or another; all copies go, and all
    are judged on the input. The kept words are joined by one space. Missing and
    empty texts have no words; repeated rows are copies of each other.
    """
    if not 0 < seed <= length:
        raise ValueError("a seed has at least one word and no more than a passage")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), text_key(doc_id, text).alias("key"))
    settled, mixed = compare_runs(runs_of(rows.select("key", "text"), _words, length, seed))
    seeds = with_ranges(rows.select("key", "text"), mixed.select("key", "first", "last")).where("ranges IS NOT NULL")
    # Equal rows have equal keys, so one of them extends their seeds.
    matches = stage(seeds.mapInArrow(lambda b: _extensions(length, b), "key long, first int, match long"), "matches")
    # Written first, so that the join with it can split a match that very many documents share.
    repeated = stage(matches.groupBy("match").agg(F.count("*").alias("n")).where("n > 1").select("match"), "repeated")
    extended = matches.join(repeated, "match").select("key", "first", F.col("first").alias("last"))
    names = ["doc_id", "n_words", "n_removed", "text"]
    return (with_ranges(rows, settled.union(extended).distinct())
            .mapInArrow(lambda b: _without(length, names, b), "doc_id bigint, n_words long, n_removed long, text string"))
