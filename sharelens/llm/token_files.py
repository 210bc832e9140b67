"""Token files: a corpus as frequency-ranked ids in byte-aligned variable-length code.

Within a block the most frequent id has rank 0, the next rank 1, and so on; a
rank takes one byte below 256, two below 65,536, and so on. The lengths stand
apart in control bytes, four ranks to a byte, so that a decoder reads them with
one table lookup per control byte and gathers all ranks of a block at once.

A block is one row of a Parquet file, so that any Hadoop file system can hold
the files and Spark's commit keeps the output of each task exactly once. Shards
and their blocks follow ascending ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharelens.llm.tokens import END_ID, encode_in_parts, text_encoder, vocabulary_path

# A block closes with the document that takes it to this many ids.
BLOCK_TOKENS = 250_000

BLOCK_SCHEMA = ("shard int, block int, start long, n_tokens long, doc_ids array<bigint>, lengths array<bigint>, "
                "ids_by_rank binary, control binary, data binary")
READ_SCHEMA = "shard int, doc_id bigint, start long, n_tokens long, ids binary"

# Length code 0 to 3 stands for 1 to 4 bytes: the four lengths that each control byte means.
LENGTHS_OF_CONTROL = 1 + (np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``ranks``."""
    ranks = ranks.astype(np.uint32)
    codes = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    for bits in range(8, int(ranks.max(initial=0)).bit_length(), 8):
        codes[:len(ranks)] += ranks >= 1 << bits
    four = codes.view("<u4")  # a code in each byte; their two low bits move together
    control = (four | four >> 6 | four >> 12 | four >> 18).astype(np.uint8)
    codes = codes[:len(ranks)]
    starts = np.cumsum(codes, dtype=np.int64) - codes + np.arange(len(ranks))
    data = np.empty(len(ranks) + int(codes.sum(dtype=np.int64)), np.uint8)
    data[starts] = ranks.astype(np.uint8)
    for byte in range(1, int(codes.max(initial=0)) + 1):
        held = np.flatnonzero(codes >= byte)
        data[starts[held] + byte] = ranks[held] >> 8 * byte & 255
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``encode_ranks`` wrote."""
    lengths = LENGTHS_OF_CONTROL[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    raw = np.frombuffer(data, np.uint8)
    ranks = raw[starts].astype(np.uint32)
    for byte in range(1, int(lengths.max(initial=1))):
        held = np.flatnonzero(lengths > byte)
        ranks[held] |= raw[starts[held] + byte].astype(np.uint32) << 8 * byte
    return ranks


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids in order of frequency (ties: smaller id first), control bytes and data bytes."""
    counts = np.bincount(ids)  # as long as the vocabulary at most
    values = np.flatnonzero(counts)
    values = values[np.argsort(-counts[values], kind="stable")]
    rank = np.zeros(len(counts), np.uint32)
    rank[values] = np.arange(len(values), dtype=np.uint32)
    return values.astype("<u4").tobytes(), *encode_ranks(rank[ids])


def _blocks(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, shard = text_encoder(path), TaskContext.get().partitionId()
    end = np.array([END_ID], "<u4").tobytes()
    doc_ids, ids, held, start, block = [], [], 0, 0, 0

    def close() -> pa.RecordBatch:
        lengths = [len(x) // 4 for x in ids]
        by_rank, control, data = encode_block(np.frombuffer(b"".join(ids), "<u4"))
        row = [shard, block, start, sum(lengths), doc_ids, lengths, by_rank, control, data]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.binary(), pa.binary(), pa.binary()]
        names = ["shard", "block", "start", "n_tokens", "doc_ids", "lengths", "ids_by_rank", "control", "data"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

    for batch in batches:
        keys = batch.column(0).to_pylist()
        for first, part in encode_in_parts(encoder, batch.column(1).to_pylist()):
            for key, text_ids in zip(keys[first:first + len(part)], part, strict=True):
                doc_ids.append(key)
                ids.append(text_ids + end)
                held += len(ids[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield close()
                    doc_ids, ids, held, start, block = [], [], 0, start + held, block + 1
    if ids:
        yield close()


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, each with the end id behind it, to token files below ``path``.

    A missing text counts as empty: it takes the end id alone. Rows without a
    document id come first; repeated rows are written as often as they occur.
    """
    vocabulary = vocabulary or vocabulary_path()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda batches: _blocks(vocabulary, batches), BLOCK_SCHEMA).write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):  # one block at a time stays in memory
            b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ranks = decode_ranks(b["control"], b["data"], b["n_tokens"])
            raw = np.frombuffer(b["ids_by_rank"], "<u4")[ranks].tobytes()
            lengths = np.array(b["lengths"], np.int64)
            starts = np.cumsum(lengths) - lengths
            ids = [raw[4 * s:4 * (s + n)] for s, n in zip(starts.tolist(), b["lengths"], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b["shard"]] * len(ids), pa.int32()), pa.array(b["doc_ids"], pa.int64()),
                 pa.array(starts + b["start"]), pa.array(lengths), pa.array(ids, pa.binary())],
                names=["shard", "doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the token files below ``path``.

    Columns: ``doc_id``; ``start``, the number of ids before the document's own
    in the whole corpus; ``n_tokens`` with the end id; ``ids``, little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))  # one row per file
              .select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start")))
    # A shard is one task of the writing job, so their number is bounded by its partitions.
    return (blocks.mapInArrow(_documents, READ_SCHEMA).join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids"))
