"""Hashes of all words, or of any spans of a sequence, computed for many texts at once.

A span's hash is a polynomial over its symbols modulo 2^64, taken from running
sums, so that it depends on the span alone and not on its place.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (the finalizer of splitmix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n - 1) at least; kept, as every batch needs them."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table[:n]


class Spans:
    """Hashes of spans of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _power(_BASE, len(symbols)), out=self._sums[1:])
        self._inverse = _power(pow(_BASE, -1, 1 << 64), len(symbols) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        """The hash of the span of ``length`` symbols at each place that has one."""
        n = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:n]) * self._inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


def joined_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes with a space behind each, and where each text starts (one more: the end)."""
    raw = [(text or "").encode() for text in texts]
    starts = np.zeros(len(raw) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in raw], out=starts[1:])
    return np.frombuffer(b" ".join([*raw, b""]), np.uint8), starts


def byte_symbols(raw: np.ndarray) -> np.ndarray:
    return _BYTES[raw]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (run of bytes other than ASCII white space), and each text's first word (one more: the end)."""
    raw, starts = joined_bytes(texts)
    space = SPACES[raw]
    change = np.flatnonzero(np.diff(space.astype(np.int8), prepend=np.int8(1)))
    first, last = change[::2], change[1::2]  # a space ends the last text
    return Spans(byte_symbols(raw)).hashes(first, last), np.searchsorted(first, starts)


def in_parts(texts: list[str | None], part_chars: int = 1_000_000):
    """Yield slices of ``texts`` of about ``part_chars`` characters."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= part_chars or at == len(texts) - 1:
            yield texts[start:at + 1]
            start, size = at + 1, 0
