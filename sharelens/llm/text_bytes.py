"""Arrow text columns as numpy arrays of their UTF-8 bytes, and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of the texts that are worked on together; a longer text is a part of its own.
PART_BYTES = 4_000_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each text starts (one more: the end). Missing texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def arrow_texts(raw: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """``raw`` cut at ``starts`` (the last one is the end) as texts or binary values."""
    return pa.Array.from_buffers(kind, len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(raw)])


def parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts in ``column`` hold about ``PART_BYTES`` bytes together."""
    ends = text_bytes(batch.column(column))[1][1:]
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def places_of(pattern: bytes, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Every place where ``pattern`` stands within one text."""
    found = np.flatnonzero(raw[:max(0, len(raw) - len(pattern) + 1)] == pattern[0])
    for at, byte in enumerate(pattern):
        found = found[raw[found + at] == byte]
    ends = starts[np.searchsorted(starts, found, "right")]
    return found[found + len(pattern) <= ends]
