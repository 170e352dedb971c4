"""Near copies by 64-bit fingerprints of their shingles.

Similar texts have similar fingerprints. Fingerprints are cut into seven blocks; where at
most four bits differ, at least three blocks are equal. Fingerprints therefore meet under
every choice of three blocks, and those that meet are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from solarfleet.llm.components import connected_components
from solarfleet.llm.storage import write_once
from solarfleet.llm.text import text_slices, utf8

SHINGLE = 4
SEED = 42
CHUNK = 1 << 18  # shingles of a long text that are counted at once
DISTANCE = 4
BLOCK_BITS = (9, 9, 9, 9, 9, 9, 10)
CROWDED = 64  # fingerprints with the same three blocks; where more meet, they are not compared in pairs


def near_fingerprints(docs: DataFrame) -> DataFrame:
    """Groups of documents linked, directly or through others, by similar fingerprints.

    Words are split at ASCII white space with A-Z lower-cased. A fingerprint has the bits
    that are set in more than half of the 64-bit hashes of a text's runs of four words,
    repeated ones included; a shorter text is one run. Two documents are linked where at
    most four bits differ.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (as a signed number) and
    ``component_id``, the smallest doc_id of the group. NULL texts and texts without words
    have fingerprint 0 and are linked like any other. NULL doc_ids do not count as the
    smallest; a group with no other has a NULL component_id. Other columns play no part.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketch, "doc_id long, fingerprint long")
    rows = write_once(rows, "fingerprints")
    # From here on, copies count once. The hash of a fingerprint is as unique as the
    # fingerprint, and spread evenly, as the search for components wants its nodes.
    different = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    different = write_once(different.withColumn("node", F.xxhash64("fingerprint")), "different-fingerprints")
    labels = connected_components(_links(different.select("fingerprint", "node")))
    grouped = different.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    grouped = write_once(grouped.select("fingerprint", "first", "component"), "fingerprint-components")
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links(different: DataFrame) -> DataFrame:
    """Pairs of nodes ``(a, b)`` that connect all fingerprints with at most four different bits.

    The joins are merge joins: Spark judges exploded rows by the size of what they come from
    and would broadcast all of them.
    """
    starts = [0, *accumulate(BLOCK_BITS)]
    blocks = [((1 << width) - 1) << start for width, start in zip(BLOCK_BITS, starts)]
    chosen = [_signed(sum(choice)) for choice in combinations(blocks, len(blocks) - DISTANCE)]
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in chosen]))
    keyed = different.select("fingerprint", "node", keys.alias("choice", "shared"))
    met = keyed.groupBy("choice", "shared").agg(F.count("*").alias("n")).filter("n > 1")
    meeting = write_once(keyed.join(met.hint("merge"), ["choice", "shared"]), "meeting-fingerprints")

    few = meeting.filter(F.col("n") <= CROWDED).select("choice", "shared", "fingerprint", "node")
    other = few.select("choice", "shared", F.col("fingerprint").alias("other"), F.col("node").alias("b"))
    pairs = few.withColumnRenamed("node", "a").join(other.hint("merge"), ["choice", "shared"])
    pairs = pairs.filter((F.col("a") < F.col("b"))
                         & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= DISTANCE)).select("a", "b")
    crowded = meeting.filter(F.col("n") > CROWDED).select("fingerprint", "node").distinct()
    return write_once(pairs.unionByName(_links_through_middles(crowded)).distinct(), "near-fingerprints")


def _links_through_middles(crowded: DataFrame) -> DataFrame:
    """The same for fingerprints that meet in large groups, without comparing them in pairs.

    Where at most four bits differ, some value differs from both by two bits at most, and all
    fingerprints around such a middle are that near to each other. Each fingerprint has 2,081
    middles, however many it is near to.
    """
    bits = [1 << bit for bit in range(64)]
    changes = [0, *bits, *(a | b for a, b in combinations(bits, 2))]
    change = F.explode(F.lit(np.array([_signed(c) for c in changes], dtype=np.int64))).alias("change")
    around = crowded.select("fingerprint", "node", change).select(
        F.col("node").alias("b"), F.col("fingerprint").bitwiseXOR(F.col("change")).alias("middle"))
    first = around.groupBy("middle").agg(F.min("b").alias("a"), F.count("*").alias("n")).filter("n > 1")
    return around.join(first.hint("merge"), "middle").filter("a != b").select("a", "b").distinct()


def _signed(value: int) -> int:
    """Unsigned 64-bit numbers as Spark's signed ones with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        prints = np.array([fingerprint(text) for text in utf8(batch.column("text"))], dtype=np.uint64)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(prints.view(np.int64))})


def fingerprint(text: bytes) -> int:
    """The bits that more than half of the text's shingle hashes have; 0 without words."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(SHINGLE, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), CHUNK):
        places = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in places], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])
