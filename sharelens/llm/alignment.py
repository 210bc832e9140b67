"""Which tokens of two vocabularies stand for the same text.

Each text is encoded with both. A dictionary from the end of every token, in bytes,
to the token's number is built for either side; the ends that both dictionaries hold
are the places where both vocabularies agree. In order, they cut the two lists of ids
into groups of tokens that cover the same bytes, and all tokens of a group are linked
across the two sides.

Neither vocabulary joins bytes across the space before a word, so a word is encoded
and aligned alike in every text, and worker processes keep the words they have met.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.text_bytes import parts
from sharelens.llm.tokens import BYTE_CHARACTERS, Kept, split_words, text_encoder, vocabulary_path
from sharelens.session import stage

# Aligned words that a worker process keeps: some 500 bytes each.
KEPT_ALIGNMENTS = 400_000
# Links looked up without a shuffle: the commonest, of which there are fewer than this.
COMMON_LINKS = 1_000_000

ADDED = {**dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "bigint"), "groups": "string",
         "links": "array<bigint>", "times": "array<bigint>"}
NOTHING = (0, 0, 0, 0, b"", b"", b"")


def _counted(ids: list[int]) -> list[tuple[int, int]]:
    """Ids with their numbers; only in long groups, where they may repeat without end, is each listed once."""
    return [*Counter(ids).items()] if len(ids) > 9 else [(i, 1) for i in ids]


class Aligner:
    """Aligns a byte-level vocabulary (a) with one of word pieces (b), which puts a space before every text."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self._a, self._b = text_encoder(path_a, special_tokens=False), SentencePieceProcessor(model_file=path_b)
        byte_of = {character: byte for byte, character in BYTE_CHARACTERS.items()}
        # Tokens that are no text, like those written for a sequence's end, get no bytes.
        self._bytes_a = [bytes(map(byte_of.__getitem__, token)) if all(c in byte_of for c in token) else b""
                         for token in self._a.vocabulary()]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i)
                         else b"" if self._b.is_control(i) or self._b.is_unknown(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(pieces)]
        self._by_words = not any(re.search("[^▁]▁|\n", piece) for piece in pieces)
        # Most marks behind a word are no part of its tokens: then the word is aligned once, with and without them.
        self._letters_end = self._by_words and not any(
            piece[at] in ".," and piece[at - 1].isalpha() for piece in pieces for at in range(1, len(piece)))
        self._words = Kept(self.align_word, KEPT_ALIGNMENTS)

    def _ids_b(self, text: str) -> list[int]:
        # The space that is put before every text stands for the text's own, or goes together with a line end.
        return self._b.encode(text[1:]) if text[0] == " " != text else self._b.encode("\n" + text)[2:]

    def align_word(self, text: str) -> tuple | None:
        """Numbers of tokens, groups and links, the groups as text, and each link with how often it occurs.

        None if the tokens of either side don't give the text back.
        """
        if not text:
            return NOTHING
        if text[-1] in ".," and self._letters_end and text[-2:-1].isalpha():
            word, mark = self._words[text[:-1]], self._words[text[-1]]
            return word and mark and (*map(sum, zip(word[:4], mark[:4], strict=True)),
                                      word[4] + b";" + mark[4], word[5] + mark[5], word[6] + mark[6])
        a, b = memoryview(self._a.word_ids(text)).cast("I").tolist(), self._ids_b(text)
        bytes_a, bytes_b = [*map(self._bytes_a.__getitem__, a)], [*map(self._bytes_b.__getitem__, b)]
        if not b"".join(bytes_a) == b"".join(bytes_b) == text.encode():
            return None
        ends_a = dict(zip(accumulate(map(len, bytes_a)), range(1, len(a) + 1)))
        ends_b = dict(zip(accumulate(map(len, bytes_b)), range(1, len(b) + 1)))
        groups, links, times, from_a, from_b = [], [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            to_a, to_b = ends_a[end], ends_b[end]
            if to_a - from_a == to_b - from_b == 1:
                i, j = a[from_a], b[from_b]
                groups.append(f"{i}|{j}")
                links.append(i << 32 | j)
                times.append(1)
            else:
                group_a, group_b = a[from_a:to_a], b[from_b:to_b]
                groups.append(f"{','.join(map(str, group_a))}|{','.join(map(str, group_b))}")
                others = _counted(group_b)
                for i, n in _counted(group_a):
                    for j, m in others:
                        links.append(i << 32 | j)
                        times.append(n * m)
            from_a, from_b = to_a, to_b
        return (len(a), len(b), len(groups), sum(times), ";".join(groups).encode(), array("q", links).tobytes(), array("q", times).tobytes())

    def align(self, text: str | None) -> tuple:
        """``align_word`` for a whole text with a space before it; nothing for missing, empty and unsuited texts."""
        if not text:
            return NOTHING
        text = " " + text
        words = split_words(text) if self._by_words else None
        found = [x for x in map(self._words.__getitem__, words or [text]) if x is not NOTHING]
        if None in found:
            return NOTHING
        *counts, groups, links, times = zip(*found, strict=True)
        links, at = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
        summed = np.zeros(len(links), np.int64)
        np.add.at(summed, at, np.frombuffer(b"".join(times), np.int64))
        return *map(sum, counts), b";".join(groups), links, summed


@functools.lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One per pair of vocabularies and worker process."""
    return Aligner(path_a, path_b)


def _lists(arrays: list) -> pa.Array:
    arrays = [np.frombuffer(x, np.int64) if isinstance(x, bytes) else x for x in arrays]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate(arrays)))


def align_tokens(docs: DataFrame, vocabulary_a: str | None = None, vocabulary_b: str | None = None,
                 text: str = "text") -> DataFrame:
    """``docs`` with its texts aligned between two vocabularies, by default those in the folder TOKENIZER_DIR names.

    In place of the text: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``; ``groups``, such as ``5,7|9;8|2,4``
    (ids of a, then of b); ``links`` between an id of a (times 2^32) and one of b, each listed once, and ``times``,
    how often each occurs in the text. Missing and empty texts, and those that either vocabulary can't give back
    with a space before them, have no tokens. The strings of special tokens are plain text. Rows are judged each
    by itself; columns named like the added ones are replaced, all others stay.
    """
    paths = vocabulary_a or vocabulary_path(), vocabulary_b or vocabulary_path("piece_bpe_32k.model")
    kept = [name for name in docs.columns if name != text and name not in ADDED]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, len(kept)):
                columns = [*zip(*map(aligner(*paths).align, batch.column(len(kept)).to_pylist()), strict=True)]
                new = [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary()).cast(pa.string()),
                       *map(_lists, columns[5:])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *new], names=[*kept, *ADDED])

    schema = docs.select(*kept, *[F.lit(None).cast(kind).alias(name) for name, kind in ADDED.items()]).schema
    return docs.select(*kept, text).mapInArrow(aligned, schema)


def score_links(aligned: DataFrame, common_links: int = COMMON_LINKS) -> DataFrame:
    """``aligned``, as ``align_tokens`` gives it, with ``n_best`` and ``count_sum`` in place of ``links`` and ``times``.

    A link's count is the number of rows that hold it. ``count_sum`` adds up the counts
    of a row's links, and ``n_best`` is how many of them have the highest count of all
    links of their id of a. Rows without links have zeros.
    """
    rows = stage(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stage(rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
                   .withColumn("a", F.shiftright("link", 32)), "link-counts")
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    scored = stage(counts.join(best, "a").select("link", "n", (F.col("n") == F.col("most")).alias("best")), "scored-links")
    distinct, total = scored.agg(F.count("*"), F.sum("n")).first()
    # Links that each hold more than this part of all occurrences are fewer than ``common_links``, however large the corpus.
    least = total / common_links if distinct >= common_links else 0
    links = rows.select("_row", F.inline(F.arrays_zip("links", "times")).alias("link", "times"))
    found = links.join(F.broadcast(scored.where(F.col("n") > least)), "link", "left")
    if least:
        rare = found.where("n IS NULL").select("_row", "link", "times").join(scored, "link")
        found = found.where("n IS NOT NULL").unionByName(rare)
    sums = found.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                     F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    return (rows.drop("links", "times", "n_best", "count_sum").join(sums, "_row", "left").drop("_row")
            .withColumns({name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}))
