"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order. Each takes the session, the documents that the stage before
it kept, and the folder of the stored tables; all but the last return the columns of the
documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet.llm import quality_classifier
from solarfleet.llm.decontamination import drop_contaminated
from solarfleet.llm.line_dedup import drop_shared_lines
from solarfleet.llm.packing import pack_documents
from solarfleet.llm.similarity_join import drop_near_copies
from solarfleet.llm.storage import write_once

MIN_QUALITY = 0.3


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose quality score is below 0.3.

    The classifier learns from labelled documents; a fifth of them is left out, so that its
    accuracy can be measured on the result. Empty and NULL texts are scored like any other.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality_classifier.train(docs, spark.read.parquet(f"{root}/labels.parquet").filter(~held_out))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text")
    kept = quality_classifier.score(packed, model).filter(F.col("score") >= MIN_QUALITY)
    return kept.select(*[F.col("_row").getField(c).alias(c) for c in docs.columns])


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that many documents share out of all but one; ``n_chars`` follows the new text.

    Documents that lose all their lines stay, with an empty text.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "text")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return drop_shared_lines(packed).select(
        *[new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies, the one with the smallest doc_id."""
    return drop_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole short item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_lines),
    ("near copies", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
