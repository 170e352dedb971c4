"""Corpus operators applied to the stored tables, each as a function of ``(spark, root)``.

The results carry counts and digests instead of texts, so that two runs can be compared
row by row.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet.llm.decontamination import find_passages
from solarfleet.llm.line_dedup import drop_shared_lines
from solarfleet.llm.packing import pack_documents
from solarfleet.llm import quality_classifier, sharding, url_filter, vector_clusters, vector_codes
from solarfleet.llm.fingerprints import near_fingerprints
from solarfleet.llm.integer_vectors import integer_vectors
from solarfleet.llm.repetition import judge_repetition
from solarfleet.llm.similarity_join import near_copies
from solarfleet.llm.storage import write_once
from solarfleet.llm.substring_dedup import drop_repeated_strings
from solarfleet.llm.token_files import read_tokens, write_tokens
from solarfleet.session import new_run_dir


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many of them go as boilerplate, and a digest of the rest."""
    kept = drop_shared_lines(_documents(spark, root))
    return kept.select("doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = find_passages(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document, and which documents pass the quality rules."""
    return judge_repetition(_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_covered", "longest_repeat")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The number of shingles of every document, and the first document of its group of near copies."""
    return near_copies(_documents(spark, root)).select("doc_id", "n_shingles", "component_id")


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, how many of them repeat other places, and a digest of the rest."""
    cut = drop_repeated_strings(_documents(spark, root))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", (F.length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    pieces = pack_documents(_documents(spark, root), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode the corpus to token files, and read back where every document lies in them."""
    path = new_run_dir(spark, "corpus-tokens")
    write_tokens(_documents(spark, root), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out from training."""
    docs = _documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality_classifier.train(docs, spark.read.parquet(f"{root}/labels.parquet").filter(~held_out))
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in eight shards of nearly equal bytes."""
    slotted = sharding.with_slots(_documents(spark, root))
    path = new_run_dir(spark, "slot-map")
    sharding.rebalance(slotted, path, shards=8)
    version = sharding.rebalance(slotted, path, shards=8)
    placed = sharding.place(slotted.drop("text"), path, version)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


URL_RULES = (url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Block or allow every page by its URL."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    model = url_filter.fit(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label")


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(str(n) for n in numbers.ravel().tolist()).encode()).hexdigest()


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight codes of four bits, and the squared error that this costs."""
    vectors = integer_vectors(_embeddings(spark, root), ["vec_id", "label"], 4096, vector_codes.LARGEST, parts=8)
    codebooks = vector_codes.learn_codebooks(vectors, parts=8, entries=16, rounds=6)
    coded = write_once(vector_codes.encode_vectors(vectors, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(_digest(codebooks)).alias("codebooks_sha256"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster of eight, how far it is from the centroid, and the sums of that."""
    vectors = integer_vectors(_embeddings(spark, root), ["vec_id"], 1024, vector_clusters.LARGEST, length=64)
    centroids = vector_clusters.find_centroids(vectors, clusters=8, rounds=10, seed="3")
    assigned = write_once(vector_clusters.assign_clusters(vectors, centroids), "vector-clusters")
    # One row for each centroid that has vectors.
    sums = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame([(k, sums.get(k), sum(sums.values()), _digest(c)) for k, c in enumerate(centroids)],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and the first document of its group of near fingerprints."""
    found = near_fingerprints(_documents(spark, root))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
