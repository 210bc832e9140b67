"""Fill-in-the-middle training texts: prefix, suffix and middle of a document in a new order.

A document is cut between lines at two places, drawn from a hash of its id. Its
parts then stand behind markers, the middle last, so that a model learns to fill
a gap from both sides of it.

The bytes of many documents move at once. All bytes between two cuts are displaced
alike, so only the differences from one displacement to the next are written down,
at the cuts; their running sum is the displacement of every single byte. Scattering
the bytes by it builds the outputs. The markers in an output give the same
displacements back, and gathering by them restores the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.llm.text_bytes import arrow_texts, parts, places_of, text_bytes

# What stands before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
# Bytes displaced in one step: bounds the memory that a very long text takes beside itself.
BLOCK_BYTES = 4_000_000
ADDED = (T.StructType().add("n_units", "long").add("form", "string").add("prefix_chars", "long")
         .add("middle_chars", "long"))


def _displaced(starts: np.ndarray, shifts: np.ndarray, n: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The places 0 to ``n`` in blocks, and with each block where its bytes lie on the other side.

    The stretch from ``starts[i]`` to the next start is displaced by ``shifts[i]``.
    """
    change = np.diff(shifts, prepend=0)
    for low in range(0, n, BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, n)
        first, last = np.searchsorted(starts, [low, high])
        steps = np.zeros(high - low, np.int64)
        np.add.at(steps, starts[first:last] - low, change[first:last])  # empty stretches share a place
        steps[0] += shifts[first - 1] if first else 0
        yield slice(low, high), np.cumsum(steps) + np.arange(low, high)


def _line_ends(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place behind every line end, the number of those before each text, and each text's number of lines."""
    ends = np.flatnonzero(raw == 10) + 1
    before = np.searchsorted(ends, starts, "right")
    filled = starts[1:] > starts[:-1]
    open_end = filled & (raw[np.maximum(starts[1:] - 1, 0)] != 10) if len(raw) else filled
    return ends, before[:-1], np.diff(before) + open_end


def _characters(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of characters between each bound and the next."""
    leading = np.append((raw & 0xC0) != 0x80, False)
    return np.where(np.diff(bounds) > 0, np.add.reduceat(leading, bounds[:-1], dtype=np.int64), 0)


def rearrange(raw: np.ndarray, starts: np.ndarray, draws: np.ndarray, percent: int, spm_percent: int,
              markers: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The output bytes, their starts, each text's number of lines, its form, and the characters of its three parts.

    ``draws`` holds four numbers a text: two cuts, whether it is rearranged, and the order.
    Forms: 0 as it was, 1 prefix first, 2 suffix first.
    """
    n, end = len(starts) - 1, starts[1:]
    ends, before, lines = _line_ends(raw, starts)
    plain = (end == starts[:-1]) | (draws[:, 2] % 100 >= percent)
    for marker in markers:
        plain[np.searchsorted(starts, places_of(marker, raw, starts), "right") - 1] = True
    form = np.where(plain, 0, np.where(draws[:, 3] % 100 < spm_percent, 2, 1))
    ends = np.append(ends, len(raw))
    cuts = []
    for units in np.sort(draws[:, :2] % (lines[:, None] + 1), axis=1).T:
        behind = ends[np.minimum(before + np.maximum(units, 1) - 1, len(ends) - 1)]
        cuts.append(np.where(plain | (units == lines), end, np.where(units == 0, starts[:-1], behind)))
    bounds = np.append(np.column_stack([starts[:-1], *cuts]).reshape(-1), len(raw))
    prefix, middle, suffix = np.diff(bounds).reshape(n, 3).T
    p, s, m = (np.where(plain, 0, len(marker)) for marker in markers)
    out_starts = np.concatenate([[0], np.cumsum(end - starts[:-1] + p + s + m)])
    start = out_starts[:-1]
    # Where each part begins in the output.
    to_prefix = start + p + np.where(form == 2, s + suffix, 0)
    to_suffix = start + s + np.where(form == 1, p + prefix, 0)
    to_middle = out_starts[1:] - middle
    to = np.column_stack([to_prefix, to_middle, np.where(plain, 0, to_suffix)])
    out = np.empty(out_starts[-1], np.uint8)
    for block, places in _displaced(bounds[:-1], to.reshape(-1) - bounds[:-1], len(raw)):
        out[places] = raw[block]
    for marker, places in zip(markers, (to_prefix, to_suffix, to_middle), strict=True):
        for at, byte in enumerate(marker):
            out[places[~plain] - len(marker) + at] = byte
    return out, out_starts, lines, form, _characters(raw, bounds).reshape(n, 3)


def restore(raw: np.ndarray, starts: np.ndarray, form: np.ndarray, markers: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and starts of the texts that ``rearrange`` was given."""
    n, moved = len(starts) - 1, form > 0
    begins = []  # of prefix, suffix and middle
    for marker in markers:
        found = places_of(marker, raw, starts)
        texts, first = np.unique(np.searchsorted(starts, found, "right") - 1, return_index=True)
        place = starts[:-1].copy()
        place[texts] = found[first] + len(marker)
        begins.append(np.where(moved, place, starts[:-1]))
    prefix, suffix, middle = begins
    p, s, m = map(len, markers)
    prefix_end = np.where(form == 1, suffix - s, np.where(moved, middle - m, starts[1:]))
    suffix_end = np.where(form == 1, middle - m, np.where(moved, prefix - p, starts[:-1]))
    sizes = np.column_stack([prefix_end - prefix, np.where(moved, starts[1:] - middle, 0), suffix_end - suffix])
    ends = np.cumsum(sizes.reshape(-1))
    bounds = np.concatenate([[0], ends])
    out = np.empty(bounds[-1], np.uint8)
    for block, places in _displaced(bounds[:-1], np.column_stack([prefix, middle, suffix]).reshape(-1) - bounds[:-1], len(out)):
        out[block] = raw[places]
    return out, bounds[::3]


FORMS = ("plain", "psm", "spm")


def _with(batch: pa.RecordBatch, names: Sequence[str], **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns[name] if name in columns else batch.column(name) for name in names], names=names)


def _encoded(markers: Sequence[str]) -> list[bytes]:
    first = [marker[:1] for marker in markers]
    if not all(markers) or any(start in marker[1:] for marker in markers for start in first) or len(set(markers)) < 3:
        raise ValueError(f"markers must differ, and begin with a character that none of them holds further on: {markers}")
    return [marker.encode() for marker in markers]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
                   markers: Sequence[str] = MARKERS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with rearranged texts, and the columns ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` behind.

    ``percent`` of the documents are rearranged: ``spm_percent`` of those begin with
    the suffix (form ``spm``), the others with the prefix (``psm``). The rest stays
    as it is (``plain``), and so do empty texts and those that hold a marker. Missing
    texts become empty. ``n_units`` counts lines, the lengths characters; they are
    null for plain texts. Cuts depend on ``seed`` and document id alone: rows that
    repeat an id are cut alike where their texts are, and rows without an id share one
    draw. Columns named like the added ones are replaced; all others stay.
    """
    marks = _encoded(markers)
    docs = docs.drop("_draws", *ADDED.names)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    names = [*docs.columns, *ADDED.names]

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, names.index(text)):
                draws = text_bytes(batch.column("_draws"))[0].view(">u4").reshape(-1, 8)[:, :4].astype(np.int64)
                out, starts, lines, form, chars = rearrange(*text_bytes(batch.column(text)), draws, percent, spm_percent, marks)
                yield _with(batch, names, **{
                    text: arrow_texts(out, starts, pa.string()), "n_units": pa.array(lines, pa.int64()),
                    "form": pa.array(FORMS).take(pa.array(form)), "prefix_chars": pa.array(chars[:, 0], mask=form == 0),
                    "middle_chars": pa.array(chars[:, 1], mask=form == 0)})

    schema = T.StructType([*docs.schema.fields, *ADDED.fields])
    return docs.withColumn("_draws", F.unhex(digest)).mapInArrow(filled, schema)


def restore_texts(docs: DataFrame, markers: Sequence[str] = MARKERS, text: str = "text", form: str = "form") -> DataFrame:
    """``docs`` with the texts that ``fill_in_middle`` rearranged as they were before, from text and form alone."""
    marks, names = _encoded(markers), docs.columns

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, names.index(text)):
                forms = np.array([FORMS.index(x) for x in batch.column(form).to_pylist()], np.int64)
                out, starts = restore(*text_bytes(batch.column(text)), forms, marks)
                yield _with(batch, names, **{text: arrow_texts(out, starts, pa.string())})

    return docs.mapInArrow(restored, docs.schema)
