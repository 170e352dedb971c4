"""The corpus pipeline from stored documents to packed sequences, on small and on empty tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("rows", ["all", "odd", "none"])
def test_all_stages(spark, tmp_path, rows):
    source = data_dir("sf0.001")
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    docs = tables["documents"]
    if rows == "odd":  # repeated rows, NULLs in every column, an empty and a very long text
        blank = docs.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
        texts = docs.limit(2).withColumn("text", F.when(F.col("doc_id") % 2 == 0, "").otherwise(F.repeat(F.lit("long text "), 50_000)))
        docs = docs.limit(40).unionByName(docs.limit(20)).unionByName(blank).unionByName(texts)
    if rows == "none":
        tables = {name: table.limit(0) for name, table in tables.items()}
        docs = tables["documents"]
    for name, table in {**tables, "documents": docs}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(pieces) == (rows != "none")
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    lengths, sequences = defaultdict(int), defaultdict(int)
    for piece in pieces:
        assert piece.doc_id in known
        lengths[piece.doc_id, piece.doc_tokens] += piece.length
        sequences[piece.sequence_id] += piece.length
    assert all(total % tokens == 0 for (_, tokens), total in lengths.items())  # whole documents, repeated rows too
    assert max(sequences.values(), default=0) <= 2048
    if rows == "all":
        ids = [doc_id for doc_id, _ in lengths]
        assert len(ids) == len(set(ids)) > len(known) // 2  # clean documents stay
