"""Mixing and quality scores against plain computations. All rows are made up."""

import math
import random
import tempfile
import zlib
from collections import Counter

import pytest

from sharelens.llm import jobs
from sharelens.llm.mixing import mix_sources

SIZES = {"web": 700, "books": 200, "code": 80, "mail": 20}


def _plain_weights(entropy, max_repeats, budget):
    """Weights at the least exponent that keeps both limits, by trying ever finer steps."""
    total = sum(SIZES.values())

    def weights(exponent):
        powers = {s: (n / total) ** exponent for s, n in SIZES.items()}
        return {s: p / sum(powers.values()) for s, p in powers.items()}

    def within(exponent):
        mixed = weights(exponent)
        spent = budget or max(SIZES[s] / w for s, w in mixed.items())
        return ((entropy is None or -sum(w * math.log(w) for w in mixed.values()) <= entropy)
                and (max_repeats is None or max(w * spent / SIZES[s] for s, w in mixed.items()) <= max_repeats))

    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return weights(high)


@pytest.mark.parametrize("entropy,max_repeats,budget", [(None, 2.0, None), (1.0, None, None), (1.2, 4.0, None), (None, 3.0, 1000)])
def test_mixture_has_the_weights_of_a_plain_search(spark, entropy, max_repeats, budget):
    rows = [(i, "word", source) for i, source in enumerate(s for s, n in SIZES.items() for _ in range(n))]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), entropy, max_repeats, budget).collect()
    expected = _plain_weights(entropy, max_repeats, budget)
    assert {r["source"]: r["mix_weight"] for r in mixed} == pytest.approx(expected, abs=1e-5)
    spent = budget or max(SIZES[s] / w for s, w in expected.items())
    counts = Counter(r["source"] for r in mixed)
    assert all(abs(counts[s] - w * spent) <= 3 for s, w in expected.items())
    repeats = Counter(r["doc_id"] for r in mixed)
    for source in SIZES:  # no document comes again before all of its source have come
        times = [repeats[i] for i, _, s in rows if s == source]
        assert max(times) - min(times) <= 1


def test_held_out_labels_teach_nothing(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices(["calm", "river", "stone"] if i % 2 else ["$$$", "CLICK", "!!"], k=30))) for i in range(120)]
    held_out = {i for i, _ in docs if zlib.crc32(str(i).encode()) % 3 == 1}
    found = []
    for labels in ([(i, i % 2) for i, _ in docs], [(i, 1 - i % 2 if i in held_out else i % 2) for i, _ in docs]):
        folder = tempfile.mkdtemp(prefix="sharelens-test-")
        spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
        found.append({r["doc_id"]: (r["held_out"], r["score"], r["predicted"]) for r in jobs.quality_scores(spark, folder).collect()})
    assert {i for i, r in found[0].items() if r[0]} == held_out
    assert all(r[2] == i % 2 for i, r in found[0].items())
    assert {i: r[1] for i, r in found[0].items()} == pytest.approx({i: r[1] for i, r in found[1].items()}, abs=1e-6)
