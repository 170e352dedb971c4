"""Removal of lines that many documents share (boilerplate, licence lines, menus)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from solarfleet.llm.storage import write_once
from solarfleet.llm.text import WHITE_SPACE, with_row_key

_SPACE = WHITE_SPACE.decode()


def drop_shared_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, keeping one document's copy.

    Lines are compared with white space stripped at both ends and A-Z lower-cased, and only
    if they then have ``min_length`` characters. The document with the largest doc_id that
    holds a shared line keeps all its copies of it; every other document loses them.

    Returns the columns of ``docs`` with the new ``text``, and ``n_lines`` (before) and
    ``n_dropped``; these two replace columns of the same name. A NULL text has one empty
    line and stays NULL. Each row counts as a document, repeated rows included; rows that
    share the largest doc_id all keep the line. A NULL doc_id counts as the smallest.

    Only 128-bit hashes of lines are shuffled to count them. They are aggregated in each
    task first, and a very common line only meets the others in a plain join, which
    adaptive execution splits.
    """
    keyed = with_row_key(docs.drop("_id", "_text", "_dropped", "n_lines", "n_dropped"))
    lines = keyed.select("_id", "_text", "text").mapInArrow(
        lambda batches: _line_hashes(batches, min_length),
        "_id long, _text long, line int, is_first int, h1 long, h2 long")
    shared = (lines.groupBy("h1", "h2")
              .agg(F.sum("is_first").alias("n_documents"), F.max("_id").alias("keeper"))
              .filter(F.col("n_documents") >= min_documents).select("h1", "h2", "keeper"))
    # Stored, so that the join below shuffles both sides and a very common line can be split.
    shared = write_once(shared, "shared-lines")
    dropped = (lines.join(shared, ["h1", "h2"]).filter(F.col("_id") != F.col("keeper"))
               .groupBy("_id", "_text").agg(F.collect_set("line").alias("_dropped")))
    joined = keyed.join(dropped, ["_id", "_text"], "left").drop("_id", "_text")
    schema = StructType([f for f in joined.schema if f.name != "_dropped"])
    schema = schema.add("n_lines", IntegerType()).add("n_dropped", IntegerType())
    return joined.mapInArrow(lambda batches: _reassemble(batches, to_arrow_schema(schema)), schema)


def _line_hashes(batches: Iterable[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = batch.column("_id").to_pylist(), batch.column("_text").to_pylist()
        rows: list[tuple] = []
        for doc, key, text in zip(ids, keys, batch.column("text").to_pylist()):
            seen = set()
            for number, line in enumerate((text or "").split("\n")):
                line = line.strip(_SPACE)
                if len(line) >= min_length:
                    digest = xxhash.xxh3_128_intdigest(line.encode().lower())  # bytes: A-Z only
                    rows.append((doc, key, number, int(digest not in seen), digest))
                    seen.add(digest)
            if len(rows) >= 50_000:
                yield _line_batch(rows)
                rows = []
        yield _line_batch(rows)


def _line_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, keys, numbers, firsts, digests = zip(*rows) if rows else ((),) * 5
    half = 1 << 63
    return pa.record_batch({
        "_id": pa.array(ids, pa.int64()), "_text": pa.array(keys, pa.int64()),
        "line": pa.array(numbers, pa.int32()), "is_first": pa.array(firsts, pa.int32()),
        "h1": pa.array([(d >> 64) - half for d in digests], pa.int64()),
        "h2": pa.array([(d & (2 * half - 1)) - half for d in digests], pa.int64())})


def _reassemble(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Put the lines that stay back together in their order."""
    for batch in batches:
        texts, totals, losses = [], [], []
        for text, dropped in zip(batch.column("text").to_pylist(), batch.column("_dropped").to_pylist()):
            lines = (text or "").split("\n")
            if dropped:
                gone = set(dropped)
                text = "\n".join(line for i, line in enumerate(lines) if i not in gone)
            texts.append(text)
            totals.append(len(lines))
            losses.append(len(dropped or ()))
        new = {"text": texts, "n_lines": totals, "n_dropped": losses}
        yield pa.record_batch([pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name)
                               for f in schema], schema=schema)
