"""Token ids of a corpus as compressed files that decode in parallel.

A token folder holds two Parquet tables. ``frequencies`` has the count of every token id in
the corpus, from which encoder and decoder derive the same table. ``blocks`` has a row for
every block: whole documents in ascending order, their ids encoded with that table. A block
needs no other block to be decoded, and its checkpoints allow starting inside it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarfleet.llm.range_coder import LANES, Block, Table, decode, encode, frequency_table
from solarfleet.llm.storage import write_once
from solarfleet.llm.text import text_slices
from solarfleet.llm.tokens import SLICE_BYTES, encoder

BLOCK_TOKENS = 1 << 18

_TOKENS = "part int, before long, doc_id long, n_tokens long, ids binary, counts binary"
_BLOCKS = ("start long, doc_ids array<long>, lengths array<long>, n_tokens long, words binary, "
           "checkpoints binary, crc32 long")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all documents in ascending order of doc_id into the new folder ``path``.

    Each text's ids are followed by ``end_id``; NULL and empty texts have that id alone. A
    NULL doc_id comes first. Rows with one doc_id follow each other in order of a text hash.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_text"))
    ordered = ordered.repartitionByRange("doc_id", "_text").sortWithinPartitions("doc_id", "_text")
    tokens = write_once(ordered.mapInArrow(lambda batches: _tokenise(batches, tokenizer, end_id), _TOKENS),
                        "token-ids", compression="zstd")
    counts = tokens.select("counts").filter("counts IS NOT NULL").mapInArrow(_list_counts, "token int, n long")
    counts.groupBy("token").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(f"{path}/frequencies")
    tokens = tokens.filter("counts IS NULL")
    # One row per task that tokenised; their running total places each of them in the corpus.
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    table = _read_table(docs.sparkSession, path)
    placed = tokens.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("before"))
    (placed.select("start", "doc_id", "ids").mapInArrow(lambda batches: _encode(batches, table), _BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token folder: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit). Damaged blocks raise an error."""
    table = _read_table(spark, path)
    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        lambda batches: _decode(batches, table), "doc_id long, start long, n_tokens long, ids binary")


def _read_table(spark: SparkSession, path: str) -> np.ndarray:
    """Counts of all token ids; their number is that of the tokenizer's vocabulary at most."""
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    counts[rows["token"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return counts


def _tokenise(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], dtype="<u4").tobytes()
    part, total = TaskContext.get().partitionId(), 0
    counts = np.zeros(1, dtype=np.int64)

    def rows(before, doc_ids, lengths, ids, counts=None) -> pa.RecordBatch:
        return pa.record_batch({
            "part": pa.array(np.full(len(ids), part), pa.int32()), "before": pa.array(before, pa.int64()),
            "doc_id": doc_ids, "n_tokens": pa.array(lengths, pa.int64()), "ids": pa.array(ids, pa.binary()),
            "counts": pa.array([counts] * len(ids), pa.binary())})

    for batch in text_slices(batches, SLICE_BYTES):
        ids = [x + end for x in encoder(tokenizer).encode(batch.column("text"))]
        lengths = np.array([len(x) // 4 for x in ids])
        before = total + np.cumsum(lengths) - lengths
        total += int(lengths.sum())
        found = np.bincount(np.frombuffer(b"".join(ids), dtype="<u4"), minlength=len(counts))
        found[:len(counts)] += counts
        counts = found
        yield rows(before, batch.column("doc_id"), lengths, ids)
    # A row of its own for the token counts, in a column that is read without the ids.
    yield rows([None], pa.array([None], pa.int64()), [0], [None], counts.astype("<i8").tobytes())


def _list_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of all tasks in ``batches``, added up."""
    totals = np.zeros(1, dtype=np.int64)
    for batch in batches:
        for counts in batch.column("counts"):
            counts = np.frombuffer(counts.as_buffer(), dtype="<i8")
            totals, more = (counts.copy(), totals) if len(counts) > len(totals) else (totals, counts)
            totals[:len(more)] += more
    used = np.flatnonzero(totals)
    yield pa.record_batch({"token": pa.array(used, pa.int32()), "n": pa.array(totals[used], pa.int64())})


def _encode(batches: Iterable[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Gather neighbouring documents into blocks; a gap in the order begins a new one."""
    encoder.cache_clear()  # a worker that tokenised before needs its memory for blocks now
    table, docs, size = frequency_table(counts), [], 0
    for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
        for start, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("start", "doc_id", "ids"))):
            if docs and (size >= BLOCK_TOKENS or start != docs[0][0] + size):
                yield _block(docs, table)
                docs, size = [], 0
            docs.append((start, doc_id, ids))
            size += len(ids) // 4
    if docs:
        yield _block(docs, table)


def _block(docs: list[tuple], table: Table) -> pa.RecordBatch:
    starts, doc_ids, ids = zip(*docs)
    joined = b"".join(ids)
    block = encode(np.frombuffer(joined, dtype="<u4").astype(np.int64), table)
    values = (starts[0], doc_ids, [len(x) // 4 for x in ids], len(joined) // 4, block.words.tobytes(),
              block.checkpoints.tobytes(), zlib.crc32(joined))
    types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.int64())
    return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)],
                           names=[f.split()[0] for f in _BLOCKS.split(", ")])


def _decode(batches: Iterable[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = frequency_table(counts)
    for batch in batches:
        for row in range(batch.num_rows):  # one block at a time
            block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            coded = Block(np.frombuffer(block["words"], dtype=np.uint32),
                          np.frombuffer(block["checkpoints"], dtype=np.uint64).reshape(-1, LANES + 1))
            ids = decode(coded, block["n_tokens"], table).astype("<u4").tobytes()
            if zlib.crc32(ids) != block["crc32"]:
                raise ValueError(f"the block at token {block['start']} does not match its checksum")
            lengths = np.array(block["lengths"])
            first = np.cumsum(lengths) - lengths
            yield pa.record_batch({
                "doc_id": pa.array(block["doc_ids"], pa.int64()), "start": pa.array(first + block["start"], pa.int64()),
                "n_tokens": pa.array(lengths, pa.int64()),
                "ids": pa.array([ids[4 * a:4 * (a + n)] for a, n in zip(first, lengths)], pa.binary())})
