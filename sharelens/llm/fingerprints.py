"""Document fingerprints by consistent weighted sampling.

A document is a bag of word shingles, each weighted by how often it occurs. For
each of a fingerprint's samples every shingle draws from gamma and uniform
distributions, fixed by the shingle alone, and the least of the resulting values
picks one shingle at one level of its weight. Two documents pick the same with
a probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from sharelens.llm.hashing import Spans, in_parts, mixed, word_hashes

SHINGLE_WORDS = 5
SAMPLES = 64
# Rows of draws. Shingles that share a row draw alike but stay apart in a fingerprint.
DRAWS = 1 << 15


@functools.lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """r and log c, from Gamma(2, 1), b, uniform, and the value of a shingle of weight 1."""
    rng = np.random.default_rng(20)
    r = rng.gamma(2.0, 1.0, (DRAWS, SAMPLES)).astype(np.float32)
    log_c = np.log(rng.gamma(2.0, 1.0, (DRAWS, SAMPLES))).astype(np.float32)
    b = rng.random((DRAWS, SAMPLES), np.float32)
    return r, log_c, b, log_c - r * (1 - b)


def sample(shingles: np.ndarray) -> bytes:
    """The fingerprint of a bag of shingle hashes: 16 bits for each sample; zeros for an empty bag."""
    if not len(shingles):
        return bytes(2 * SAMPLES)
    terms, counts = np.unique(shingles, return_counts=True)
    r, log_c, b, single = _draws()
    best, picked = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for at in range(0, len(terms), 4096):
        part, weight = terms[at:at + 4096], counts[at:at + 4096]
        row = (part >> np.uint64(40)).astype(np.int64) % DRAWS
        value = single[row]
        many = np.flatnonzero(weight > 1)
        level = np.floor(np.log(weight[many, None]) / r[row[many]] + b[row[many]])
        value[many] = log_c[row[many]] - r[row[many]] * (level - b[row[many]] + 1)
        least = value.argmin(axis=0)
        found = part[least]
        if len(many):
            levels = np.zeros(value.shape, np.uint64)
            levels[many] = level
            found = mixed(found + levels[least, np.arange(SAMPLES)])
        else:
            found = mixed(found)
        lower = value[least, np.arange(SAMPLES)]
        picked = np.where(lower < best, found, picked)
        best = np.minimum(best, lower)
    return (picked & np.uint64(0xFFFF)).astype("<u2").tobytes()


def fingerprint_texts(texts: list[str | None]) -> list[bytes]:
    """The fingerprint of each text; one of fewer words than a shingle is a single shingle."""
    found = []
    for part in in_parts(texts):
        words, starts = word_hashes(part)
        spans, bounds = Spans(words), starts.tolist()
        shingles = spans.of_length(SHINGLE_WORDS)
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= SHINGLE_WORDS:
                found.append(sample(shingles[start:end - SHINGLE_WORDS + 1]))
            else:
                found.append(sample(spans.hashes(np.array([start]), np.array([end])) if end > start else words[:0]))
    return found


@F.arrow_udf(BinaryType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of each text. Texts without words, missing ones included, share one of zeros."""
    return pa.array(fingerprint_texts(text.to_pylist()), pa.binary())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The estimated similarity of the documents behind two fingerprints, 0 to 1."""
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([None if x is None or y is None else float((np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2")).mean())
                     for x, y in pairs], pa.float64())
