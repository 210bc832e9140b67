"""A quality classifier that reads bytes: a small convolutional network in numpy.

Learned filters look at chunks of ``WIDTH`` bytes, each overlapping the next by
half, over the whole document. The strongest response of each filter is kept and
the responses are combined into one probability, so a document's length and the
place of a passage don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 8
STEP = WIDTH // 2
CODE = 8
FILTERS = 24
# Labelled documents that the network is fitted on, at most: a bounded sample that one machine holds.
TRAINING_ROWS = 3000
EPOCHS = 12
BATCH = 32
RATE = 0.004


@dataclass
class Network:
    """Byte codes (256, CODE), filters (WIDTH * CODE, FILTERS) with biases, and the output layer."""

    codes: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        return cls(*(x.astype(np.float32) for x in (
            rng.normal(0, 0.5, (256, CODE)), rng.normal(0, (WIDTH * CODE) ** -0.5, (WIDTH * CODE, FILTERS)),
            np.zeros(FILTERS), rng.normal(0, 0.1, FILTERS), np.zeros(1))))

    def responses(self, cells: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each filter's response to the chunk at each cell; the last cell of a document starts none."""
        coded = self.codes[cells].reshape(len(cells), STEP * CODE)
        half = STEP * CODE
        found = coded @ self.filters[:half]
        found[:-1] += (coded @ self.filters[half:])[1:]
        found[starts[1:] - 1] = -np.inf
        return found

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.maximum(pooled + self.biases, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.out + self.bias, -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        cells, starts = _cells(texts)
        return self.probabilities(np.maximum.reduceat(self.responses(cells, starts), starts[:-1], axis=0))


def _cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in cells of STEP bytes, padded with zeros to two cells at least, and each one's first cell."""
    lengths = [max(2 * STEP, -(-len(text) // STEP) * STEP) for text in texts]
    raw = b"".join(text.ljust(n, b"\0") for text, n in zip(texts, lengths, strict=True))
    return np.frombuffer(raw, np.uint8).reshape(-1, STEP), np.concatenate([[0], np.cumsum(lengths) // STEP])


def train(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> Network:
    """Fit a network by Adam on the logistic loss; without both labels it only learns their share."""
    net, rng = Network.fresh(seed), np.random.default_rng(seed)
    if not len(labels) or labels.min() == labels.max():
        net.out[:] = 0
        net.bias[:] = 0 if not len(labels) else 10 * (2 * labels[0] - 1)
        return net
    weights = [net.codes, net.filters, net.biases, net.out, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            some = order[at:at + BATCH]
            cells, starts = _cells([texts[i] for i in some])
            found = net.responses(cells, starts)
            best = np.stack([s + found[s:e].argmax(axis=0) for s, e in zip(starts, starts[1:])])  # (documents, filters)
            pooled = np.take_along_axis(found, best, axis=0)
            hidden = np.maximum(pooled + net.biases, 0)
            error = ((net.probabilities(pooled) - labels[some]) / len(some)).astype(np.float32)
            back = error[:, None] * net.out * (hidden > 0)
            chunks = np.concatenate([cells[best], cells[best + 1]], axis=2)  # the bytes behind each strongest response
            coded = net.codes[chunks].reshape(*best.shape, -1)
            codes = np.zeros_like(net.codes)
            np.add.at(codes, chunks, (back[:, :, None] * net.filters.T).reshape(*chunks.shape, CODE))
            slopes = [codes, np.einsum("df,dfw->wf", back, coded), back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for w, m, v, g in zip(weights, first, second, slopes, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS,
        doc_id: str = "doc_id", text: str = "text") -> Network:
    """A network fitted on ``max_rows`` of the labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(doc_id, F.col(label).alias("_label"))
              .orderBy(F.xxhash64(doc_id), doc_id).limit(max_rows))
    rows = (docs.select(doc_id, F.encode(F.coalesce(text, F.lit("")), "utf-8").alias("_text"))
            .join(F.broadcast(chosen), doc_id).select(doc_id, "_text", "_label").toPandas().sort_values(doc_id))
    return train([bytes(x) for x in rows["_text"]], rows["_label"].to_numpy(np.float32))


def score_documents(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 (a column of that name is replaced).

    Only the text is looked at. Missing texts count as empty, and empty ones get a
    score as well; repeated rows get equal scores.
    """
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        texts = [(x or "").encode() for x in column.to_pylist()]
        return pa.array(np.concatenate([np.zeros(0), *_scores(network, texts)]), pa.float64())

    return docs.withColumn("score", score(F.col(text)))


def _scores(network: Network, texts: list[bytes], part_bytes: int = 500_000) -> Iterator[np.ndarray]:
    """Scores of runs of texts of about ``part_bytes``."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= part_bytes or at == len(texts) - 1:
            yield network.score(texts[start:at + 1])
            start, size = at + 1, 0
