"""Aligned tokens against a plain version that encodes every text whole. All texts are made up for the tests."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sharelens.llm.alignment import align_tokens, score_links
from sharelens.llm.tokens import BYTE_CHARACTERS, vocabulary_path

PARTS = ["word", "Ärger", "it's", "tokenization,", "3.50", "-", "...", "\t", " ", "語", "عربي", "\U0001f600", "é", "<s>", "<0x41>",
         "<|endoftext|>", "</s>", "\0", "▁", "x" * 80, "haha" * 30, "end."]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = ["".join(rng.choice(PARTS) + rng.choice(["", " ", "\n", " ", "  "]) for _ in range(rng.randint(1, 12))) for _ in range(300)]
    return list(enumerate([None, "", " ", "\n", "same text", "same text", " led by a space", "word " * 3000, *texts]))


def _plain(rows):
    """(n_a, n_b, n_groups, n_links, groups, links) of each text."""
    a, b = Tokenizer.from_file(vocabulary_path()), SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    byte_of = {c: byte for byte, c in BYTE_CHARACTERS.items()}
    found = []
    for _, text in rows:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append((0, 0, 0, 0, "", Counter()))
            continue
        group = lambda parts, ends: [sum(end <= sum(map(len, parts[:k])) for end in ends) for k in range(len(parts))]
        ends = [{sum(map(len, parts[:k + 1])) for k in range(len(parts))} for parts in (bytes_a, bytes_b)] if len(text) < 5000 else None
        if ends is None:  # too long for the plain way; every word is alike
            found.append(None)
            continue
        common = sorted(ends[0] & ends[1])
        of_a, of_b = group(bytes_a, common), group(bytes_b, common)
        links = Counter((i, j) for i, g in zip(ids_a, of_a) for j, h in zip(ids_b, of_b) if g == h)
        groups = ";".join(",".join(str(i) for i, h in zip(ids_a, of_a) if h == g) + "|" + ",".join(str(i) for i, h in zip(ids_b, of_b) if h == g)
                          for g in range(len(common)))
        found.append((len(ids_a), len(ids_b), len(common), sum(links.values()), groups, links))
    return found


@pytest.mark.parametrize("common_links", [1_000_000, 20])
def test_groups_and_counts_equal_the_plain_version(spark, rows, common_links):
    wanted = _plain(rows)
    rows = [row for row, w in zip(rows, wanted) if w]
    wanted = [w for w in wanted if w]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id bigint, text string, links string")
    found = sorted(score_links(align_tokens(docs), common_links).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect())
    counts = Counter(link for w in wanted for link in w[5])
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    for row, (doc_id, _), (*numbers, links) in zip(found, rows, wanted, strict=True):
        assert tuple(row)[:6] == (doc_id, *numbers)
        assert row.n_best == sum(n for link, n in links.items() if counts[link] == most[link[0]])
        assert row.count_sum == sum(n * counts[link] for link, n in links.items())


def test_a_long_text_is_aligned_word_by_word(spark):
    short, long = (align_tokens(spark.createDataFrame([("word " * n + "end",)], "text string")).first() for n in (1, 50_000))
    assert (long.n_a - short.n_a, long.n_groups - short.n_groups) == (49_999, 49_999) and sum(long.times) == long.n_links


def test_no_rows_give_no_rows(spark):
    assert score_links(align_tokens(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0
