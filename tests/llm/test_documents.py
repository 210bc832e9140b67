"""Operators on documents against plain versions of themselves. All texts are made up for the tests."""

import functools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sharelens.llm import packing, quality, simhash
from sharelens.llm.fingerprints import fingerprint, fingerprint_texts, likeness
from sharelens.llm.mixing import mix_sources
from sharelens.llm.neighbours import nearest_neighbours, usable_vectors
from sharelens.llm.packing import best_fit, pack, pack_documents
from sharelens.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from sharelens.llm.tokens import TextEncoder, vocabulary_path
from sharelens.session import scratch_path

ODD = [(None, "no id"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "word " * 3000), (6, "it's  two\n\n spaces"),
       (7, "same"), (7, "same"), (8, "a\0b c"), (9, "日本 語 ß\x85 x"), (10, "<|endoftext|> as text")]
SCHEMA = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@functools.cache
def _tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def _ids(text):
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def test_words_are_encoded_as_in_their_text():
    rng = random.Random(5)
    parts = ["word", "Ärger", "it's", "'ll", "3.50", "¿qué?", "-", "...", " ", "\n", "\t", "\u00a0", "語", "عربي", "\U0001f600", "\x1c", "e\u0301",
             "<|endoftext|>", "\0", "\u2028", "x" * 80]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "\n", " "]) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    plain = Tokenizer.from_file(vocabulary_path())
    plain.encode_special_tokens = True
    for encoder, tokenizer in ((TextEncoder(vocabulary_path()), _tokenizer()), (TextEncoder(vocabulary_path(), False), plain)):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_ranks_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        assert decode_ranks(*encode_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_token_files_give_back_all_ids_in_order(spark, odd):
    path = scratch_path(spark, "tokens")
    write_token_files(odd, path)
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted((d for d, _ in ODD), key=lambda d: (d is not None, d))
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == Counter(
        (d, tuple(_ids(text))) for d, text in ODD)
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()


def test_packing_keeps_all_ids_without_gaps(odd):
    rows = pack_documents(odd, capacity=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc_id, text in ODD:
        ids = [i for r in sorted(pieces[doc_id], key=lambda r: r["piece"]) for i in np.frombuffer(r["ids"], "<u4").tolist()]
        assert ids == _ids(text) * (2 if doc_id == 7 else 1)
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_packing_joins_lengths_that_are_clustered_in_the_input(spark):
    long, short = (next(t for n in range(1, 99) if len(_ids(t := "word " * n)) >= least) for least in (60, 38))
    rows = [(i, long if i < 1000 else short) for i in range(2000)]
    capacity = len(_ids(long)) + len(_ids(short))
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), SCHEMA)
    assert pack_documents(docs, capacity=capacity).select("sequence_id").distinct().count() <= 1100


def test_local_search_empties_bins():
    rng = random.Random(1)
    lengths = [rng.randint(260, 420) for _ in range(1000)]
    bins = pack(lengths, 1024)
    assert sorted(i for b in bins for i in b) == list(range(1000))
    assert all(sum(lengths[i] for i in b) <= 1024 for b in bins) and len(bins) < len(best_fit(lengths, 1024))


def _plain_simhash(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_plain_comparison(spark):
    rng = random.Random(2)
    base = [[rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(150)] for _ in range(12)]
    rows = []
    for i in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(150)] = "NEW"
        rows.append((i, " ".join(words)))
    rows += [(100, ""), (101, None), (102, "x"), (103, "X")]
    prints = {i: _plain_simhash(t) for i, t in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == component


@pytest.mark.parametrize("radius", [0, 3, 4, 7])
def test_bit_planes_equal_pairwise_distances(radius):
    rng = np.random.default_rng(3)
    prints = np.repeat(rng.integers(0, 2**64, 60, dtype=np.uint64), 3)
    for _ in range(4):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    planes = simhash.BitPlanes(prints, radius)
    for shift in (1, 2, 63, 64, 65, 130):
        far = np.bitwise_count(prints[:-shift] ^ prints[shift:])
        assert planes.near(shift, len(prints) - shift).tolist() == np.flatnonzero(far <= radius).tolist()


def test_one_of_each_group_stays(odd):
    kept = simhash.keep_one_of_each(odd).collect()
    texts = [r["text"] for r in kept]
    assert texts.count("same") == 1 and sum(not (t or "").split() for t in texts) == 1 and "no id" in texts


def test_near_duplicates_are_never_broadcast(spark):
    docs = spark.createDataFrame([(i, "one and the same text" if i % 2 else f"text {i // 4} of many") for i in range(400)], SCHEMA)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        found = simhash.near_duplicates(docs).where("doc_id % 2 = 1").collect()
        kept = simhash.keep_one_of_each(docs).where("doc_id % 2 = 1").count()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert len(found) == 200 and len({r["component_id"] for r in found}) == 1 and kept == 1


def test_fingerprints_estimate_weighted_similarity(spark):
    a, b = [str(i) for i in range(400)], [str(i) for i in range(200)] + [str(-i) for i in range(200)]
    texts = [" ".join(a), " ".join(b), "x y " * 50, "x y " * 100, "", None]
    prints = fingerprint_texts(texts)
    near = lambda x, y: (np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2")).mean()
    assert abs(near(prints[0], prints[1]) - 1 / 3) < 0.2 and abs(near(prints[2], prints[3]) - 0.5) < 0.2
    assert prints[4] == prints[5] and prints[0] == fingerprint_texts(["  ".join(a)])[0]
    row = spark.createDataFrame([(texts[0], texts[0])], "a string, b string").select(
        likeness(fingerprint("a"), fingerprint("b")).alias("same")).first()
    assert row["same"] == 1


def test_classifier_is_right_on_held_out_texts():
    rng = random.Random(5)
    good = [" ".join(rng.choice(["river", "stone", "of", "the"]) for _ in range(rng.randint(5, 80))) for _ in range(300)]
    bad = [t.replace(" ", " | ", 12) for t in good]
    texts, labels = [t.encode() for t in good + bad], np.array([1.0] * 300 + [0.0] * 300)
    order = np.random.default_rng(0).permutation(600)
    network = quality.train([texts[i] for i in order[:400]], labels[order[:400]])
    scores = network.score([texts[i] for i in order[400:]])
    assert ((scores >= 0.5) == labels[order[400:]]).mean() > 0.95
    assert quality.train([], np.zeros(0)).score([b"", b"x"]).tolist() == [0.5, 0.5]


def test_mixture_keeps_every_document_and_meets_its_weights(spark):
    rows = [(i, "w " * 10, "large", 1) for i in range(900)] + [(i, "w " * 10, None, 2) for i in range(900, 1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix_pass int")
    mixed = mix_sources(docs, max_repeats=3.0)
    counts = {r["source"]: (r["n"], r["ids"], r["w"]) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("doc_id").alias("ids"), F.max("mix_weight").alias("w")).collect()}
    assert counts["large"][:2] == (900, 900) and counts[None][1] == 100 and abs(counts[None][0] - 300) <= 3
    assert abs(counts[None][2] - 0.25) < 1e-3
    half = mix_sources(docs, entropy=0.5, max_repeats=None, budget=5000)
    weights = [r[0] for r in half.select("mix_weight").distinct().collect()]
    assert abs(-sum(w * np.log(w) for w in weights) - 0.5) < 1e-3 and abs(half.count() - 500) <= 10


def test_neighbours_equal_brute_force_and_odd_vectors_take_no_part(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 12)) * rng.uniform(0.5, 2, (300, 1))
    x[40:60] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [None] + [1.0] * 11),
                                                        (903, [float("nan")] * 12), (904, [1.0])]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), tile=64).collect()
    right = 0
    for q in range(0, 300, 20):
        mine = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])]
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        right += len(set(mine) & set(np.lexsort((np.arange(300), -score))[:20].tolist()))
        assert len(mine) == 20 and [(-score[v], v) for v in mine] == sorted((-score[v], v) for v in mine)
    assert right >= 0.9 * 15 * 20


def test_pipeline_over_whole_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001)
    assert set(packed.columns) >= {"doc_id", "ids", "sequence_id"} and 0 < packed.select("doc_id").distinct().count() <= docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(F.col("n") > packing.SEQUENCE_TOKENS).isEmpty()
    assert zlib.crc32(packed.first()["ids"]) >= 0
