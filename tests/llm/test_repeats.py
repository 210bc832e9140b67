"""Passage removal against a plain search for repeated windows. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sharelens.llm import suffixes
from sharelens.llm.passages import drop_repeated_passages
from sharelens.llm.suffixes import drop_repeated_bytes, repeated_windows

WORD = re.compile("[^\x20\x09-\x0D]+")


def _left(sequences, length):
    """What no window that starts in two places covers, per sequence."""
    counts = Counter(s[i:i + length] for s in sequences for i in range(len(s) - length + 1))
    left = []
    for s in sequences:
        gone = set()
        for i in range(len(s) - length + 1):
            if counts[s[i:i + length]] > 1:
                gone.update(range(i, i + length))
        left.append([x for i, x in enumerate(s) if i not in gone])
    return left


def _texts(seed):
    rng = random.Random(seed)
    words = ["ab", "é", "of", "the", "日本", "x1", "to"]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randint(4, 30))) for _ in range(6)]
    texts = [" ".join(rng.choice([rng.choice(passages), rng.choice(words), "\t", "\n"]) for _ in range(rng.randint(0, 12)))
             for _ in range(60)]
    return [*texts, texts[0], texts[0], None, "", " ", "a " * 100]


@pytest.fixture(params=[1, 2])
def rows(request):
    return list(enumerate(_texts(request.param))) + [(None, "no id, no id, no id"), (3, "an id that stands twice")]


def test_passages_equal_plain_search(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = drop_repeated_passages(docs, length=7, seed=2)
    expected = _left([tuple(WORD.findall(text or "")) for _, text in rows], 7)
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in found.collect()) == Counter(
        (doc_id, n := len(WORD.findall(text or "")), n - len(left), " ".join(left))
        for (doc_id, text), left in zip(rows, expected, strict=True))


@pytest.mark.parametrize("shard_contexts", [4096, 2])
def test_bytes_equal_plain_search(spark, rows, shard_contexts):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = drop_repeated_bytes(docs, length=20, seed=5, shard_contexts=shard_contexts)
    expected = _left([(text or "").encode() for _, text in rows], 20)
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found.collect()) == Counter(
        (doc_id, n := len((text or "").encode()), n - len(left), bytes(left))
        for (doc_id, text), left in zip(rows, expected, strict=True))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, key int")
    assert drop_repeated_passages(docs).collect() == drop_repeated_bytes(docs).collect() == []


def test_suffix_array_is_sorted():
    raw = np.frombuffer(b"banana bandana banana" * 3, np.uint8)
    order, _ = suffixes.suffix_array(raw)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:].tobytes())


def test_equal_windows_share_a_class():
    stretches = [b"abcdefgh", b"xbcdefgy", b"zz", b"abcdefgh"]
    at, start, kind = repeated_windows(stretches, 6)
    windows = [stretches[a][s:s + 6] for a, s in zip(at, start, strict=True)]
    assert len(windows) == 9 and len(set(zip(windows, kind.tolist()))) == len(set(windows)) == len(set(kind.tolist()))


def test_matches_do_not_depend_on_the_chunk(monkeypatch):
    rng = random.Random(4)
    rows = [{"anchor": a, "shard": 0, "shards": 1, "key": k, "first": 10 * k,
             "bytes": bytes(rng.choice(b"ab") for _ in range(12))} for a in range(5) for k in range(8)]
    batches = pa.Table.from_pylist(rows, suffixes.STRETCHES).to_batches(max_chunksize=7)

    def starts():
        found = pa.Table.from_batches(suffixes._matches(8, iter(batches))).to_pylist()
        return {(r["key"], s) for r in found for s in range(r["first"], r["last"] + 1)}

    # One chunk may also match across anchors; here the anchors' texts are kept apart by their first byte.
    for row in rows:
        row["bytes"] = bytes([65 + row["anchor"]]).join([row["bytes"][:6], row["bytes"][6:]])
    batches = pa.Table.from_pylist(rows, suffixes.STRETCHES).to_batches(max_chunksize=7)
    whole = starts()
    monkeypatch.setattr(suffixes, "CHUNK_BYTES", 50)
    assert starts() == whole
