"""Removal of byte strings of a fixed length that stand more than once in the corpus.

Sorting all suffixes of a corpus is out of reach, but only equal strings have to meet.
Every string of ``length`` bytes is known by its rarest-looking part, the smallest hash of
any 32 bytes in it. Neighbouring strings mostly agree in it, so a text falls into segments
of strings with one such key. Only keys that occur again matter. Equal segments are
counted and represented by one; the different segments of a key meet in a task, whose
suffix array shows which of their strings are repeated.

A passage that very many texts quote gives a key with more segments than a task can sort.
Their strings are divided in the same way once more, by the part that is rarest among them:
strings that reach out of the passage then part by what surrounds it. What is still too
much after two such rounds is divided into single strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from solarfleet.llm.filters import bit_filter, may_occur, unpack
from solarfleet.llm.storage import write_once
from solarfleet.llm.suffix_array import repeated_prefixes
from solarfleet.llm.text import mix, text_slices, utf8, with_row_key

GRAM = 32
BIN_BYTES = 400_000  # a suffix array is built over about this many bytes
SINGLE_STRINGS = 3  # the round in which every string is a segment of its own
_RANGE = 16  # frequencies are counted by the hashes' upper 16 bits


def drop_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that starts elsewhere too.

    Elsewhere is any other place of the corpus, the same text included; occurrences may
    overlap. All occurrences are cut, judged on the texts as they came. Strings do not
    reach over the ends of texts.

    Returns the columns of ``docs`` with ``spans`` (array of (start, end) byte positions
    that were cut, disjoint and ascending) and ``kept`` (the other bytes; a cut may split a
    character, so they need not be valid UTF-8). The two replace columns of the same name.
    NULL and short texts lose nothing; NULL counts as empty.
    """
    docs = docs.drop("spans", "kept", "_id", "_text", "_starts")
    keyed = with_row_key(docs)
    span = F.struct(F.col("first").alias("start"), (F.col("last") + length - 1).alias("end"))
    starts = _repeated_strings(keyed.select("_id", "_text", "text"), length).select("_id", "_text", span.alias("span"))
    starts = starts.groupBy("_id", "_text").agg(F.array_sort(F.collect_set("span")).alias("_starts"))
    joined = keyed.join(starts, ["_id", "_text"], "left").drop("_id", "_text")
    span = StructType().add("start", IntegerType()).add("end", IntegerType())
    schema = StructType([*docs.schema]).add("spans", ArrayType(span)).add("kept", BinaryType())
    return joined.mapInArrow(lambda batches: _cut(batches, to_arrow_schema(schema)), schema)


def _repeated_strings(keyed: DataFrame, length: int, level: int = 0) -> DataFrame:
    """Runs ``(_id, _text, first, last)`` of places where strings start that also start elsewhere.

    ``level`` counts how often the texts were divided before; each has its own keys.
    """
    ranks = _rarity(keyed, level) if 0 < level < SINGLE_STRINGS else None
    segments = write_once(keyed.mapInArrow(
        lambda batches: _segments(batches, length, level, ranks),
        "_id long, _text long, start int, stop int, gram long, digest long, place long, loops boolean"), "segments")
    grams = (segments.groupBy("gram")
             .agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"),
                  F.max("loops").alias("loops"))
             .filter("n > 1 or loops").select("gram", (F.expr("low != high or loops")).alias("differ")))
    grams = write_once(grams, "repeated-grams")
    segments = write_once(segments.drop("loops").join(grams, "gram"), "repeated-segments")

    kinds = write_once(segments.groupBy("gram", "digest")
                       .agg(F.count("*").alias("n"), F.min("place").alias("place"), F.max("differ").alias("differ")),
                       "segment-kinds")
    repeated = kinds.filter("n > 1").select("gram", "digest", F.lit(0).alias("first"), F.lit(2 ** 31 - 1).alias("last"))
    if level < SINGLE_STRINGS:  # segments of one string are equal or have nothing in common
        chosen = kinds.filter("differ").select("gram", "digest", "place")
        repeated = repeated.unionByName(
            _sorted_segments(keyed, segments.join(chosen, ["gram", "digest", "place"]), length, level))
    repeated = write_once(repeated, "repeated-strings")
    last = F.least(F.col("last"), F.col("stop") - F.col("start"))
    return segments.join(repeated, ["gram", "digest"]).select(
        "_id", "_text", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + last).alias("last"))


def _sorted_segments(keyed: DataFrame, chosen: DataFrame, length: int, level: int) -> DataFrame:
    """Runs of repeated strings ``first:last`` in one segment of every kind."""
    # Repeated rows of the corpus have the same segments.
    chosen = write_once(chosen.select("_id", "_text", "start", "stop", "gram", "digest").distinct(), "chosen-segments")
    size = F.sum(F.col("stop") - F.col("start") + length)
    large = write_once(chosen.groupBy("gram").agg(size.alias("size")).filter(F.col("size") > BIN_BYTES), "large-keys")
    small = chosen.join(F.broadcast(large), "gram", "left_anti")
    total = small.agg(F.coalesce(size, F.lit(0))).head()[0]
    bins = F.pmod(F.xxhash64("gram"), F.lit(1 + total // BIN_BYTES))
    runs = _cut_out(keyed, small, length).groupBy(bins.alias("bin")).applyInArrow(
        lambda table: _repeated_runs(table, length), "gram long, digest long, first int, last int")
    if large.isEmpty():
        return runs
    pieces = _cut_out(keyed, chosen.join(F.broadcast(large), "gram", "left_semi"), length).dropDuplicates(["gram", "digest"])
    pieces = write_once(pieces.select(F.col("gram").alias("_id"), F.col("digest").alias("_text"), F.col("piece").alias("text")),
                        "large-key-pieces")
    return runs.unionByName(_repeated_strings(pieces, length, level + 1)
                            .withColumnsRenamed({"_id": "gram", "_text": "digest"}))


def _cut_out(keyed: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """``(gram, digest, piece)`` with the bytes of the chosen segments."""
    per_text = chosen.groupBy("_id", "_text").agg(F.collect_set(F.struct("start", "stop", "gram", "digest")).alias("segments"))
    wanted = bit_filter(chosen, "_text")
    text_type = keyed.schema["text"].dataType.simpleString()
    texts = keyed.mapInArrow(lambda batches: _wanted(batches, wanted), f"_id long, _text long, text {text_type}")
    return texts.join(per_text, ["_id", "_text"]).select("text", "segments").mapInArrow(
        lambda batches: _pieces(batches, length), "gram long, digest long, piece binary")


def _rarity(keyed: DataFrame, level: int) -> np.ndarray:
    """Rank of each range of hash values, from the rarest in the texts to the commonest."""
    counts = (keyed.select("text").mapInArrow(lambda batches: _count_ranges(batches, level), "hash_range int, n long")
              .groupBy("hash_range").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(1 << _RANGE, dtype=np.int64)
    totals[counts["hash_range"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)
    ranks = np.empty(1 << _RANGE, dtype=np.uint32)
    ranks[np.argsort(totals, kind="stable")] = np.arange(1 << _RANGE, dtype=np.uint32)
    return ranks


def _count_ranges(batches: Iterable[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1 << _RANGE, dtype=np.int64)
    for batch in text_slices(batches):
        hashes = mix(_gram_hashes(np.frombuffer(b"".join(utf8(batch.column("text"))), dtype=np.uint8)) + np.uint64(level))
        totals += np.bincount((hashes >> np.uint64(64 - _RANGE)).view(np.int64), minlength=1 << _RANGE)
    used = np.flatnonzero(totals)
    yield pa.record_batch({"hash_range": pa.array(used, pa.int32()), "n": pa.array(totals[used], pa.int64())})


def _segments(batches: Iterable[pa.RecordBatch], length: int, level: int,
              ranks: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    names = ["_id", "_text", "start", "stop", "gram", "digest", "place", "loops"]
    single = level == SINGLE_STRINGS
    width = 1 if single else length - GRAM + 1
    for batch in text_slices(batches):
        texts = utf8(batch.column("text"))
        columns: list[list[np.ndarray]] = [[] for _ in range(7)]
        spots = []
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("_id", "_text")]
        for row, text in enumerate(texts):
            if len(text) < length:
                continue
            hashes = _gram_hashes(np.frombuffer(text, dtype=np.uint8))
            if single:
                hashes = _string_hashes(hashes, length)
            elif ranks is not None:
                hashes = _by_rarity(mix(hashes + np.uint64(level)), ranks)
            smallest = _window_minima(hashes, width)
            start = np.flatnonzero(np.concatenate([[True], (smallest[1:] != smallest[:-1]) | single]))
            stop = np.append(start[1:], len(smallest))
            digest = np.array([xxhash.xxh3_64_intdigest(text[a:b + length - 1]) for a, b in zip(start, stop)], dtype=np.uint64)
            row_key = mix(keys[0][row:row + 1].view(np.uint64)) + keys[1][row:row + 1].view(np.uint64)
            place = mix(mix(row_key) + start.astype(np.uint64))
            for column, values in zip(columns, (np.full(len(start), keys[0][row]), np.full(len(start), keys[1][row]),
                                                start, stop, smallest[start].view(np.int64), digest.view(np.int64),
                                                place.view(np.int64))):
                column.append(values)
            # A key that stands twice in a text may belong to strings that repeat inside one segment.
            at = (hashes[:len(smallest)] == smallest)
            ends = (hashes[width - 1:] == smallest)
            spots.append(hashes[np.union1d(np.flatnonzero(at), np.flatnonzero(ends) + width - 1)])
        if spots:
            values, counts = np.unique(np.concatenate(spots), return_counts=True)
            arrays = [np.concatenate(c) for c in columns]
            loops = np.isin(arrays[4].view(np.uint64), values[counts > 1])
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), *[pa.int64()] * 3]
            yield pa.record_batch([*(pa.array(a, t) for a, t in zip(arrays, types)), pa.array(loops)], names=names)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of 32 bytes."""
    wide = data.astype(np.uint64)
    for size in (1, 2, 4):
        wide = wide[:-size] | (wide[size:] << np.uint64(8 * size))
    total = wide[:-24] * np.uint64(0x9E3779B97F4A7C15)
    for offset, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9), (24, 0x27D4EB2F165667C5)):
        total ^= total >> np.uint64(29)
        total += wide[offset:len(wide) - 24 + offset] * np.uint64(factor)
    return mix(total)


def _by_rarity(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Swap the upper bits of hashes for their rank: still distinct, but ordered from rare to common."""
    low = np.uint64(64 - _RANGE)
    return (ranks[(hashes >> low).view(np.int64)].astype(np.uint64) << low) | (hashes & np.uint64((1 << (64 - _RANGE)) - 1))


def _string_hashes(grams: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes, from those of the runs of 32 bytes that cover them."""
    n = len(grams) - (length - GRAM)
    total = np.zeros(n, dtype=np.uint64)
    for offset in (*range(0, length - GRAM, GRAM), length - GRAM):
        total = mix(total + grams[offset:offset + n]) * np.uint64(0x9E3779B97F4A7C15)
    return total


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, from minima within fixed blocks."""
    n = len(values)
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _wanted(batches: Iterable[pa.RecordBatch], packed: np.ndarray) -> Iterator[pa.RecordBatch]:
    flags = unpack(packed)
    for batch in batches:
        yield batch.take(pa.array(may_occur(batch.column("_text").to_numpy(zero_copy_only=False), flags)))


def _pieces(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = [(s["gram"], s["digest"], text[s["start"]:s["stop"] + length - 1])
                for text, segments in zip(utf8(batch.column("text")), batch.column("segments").to_pylist()) for s in segments]
        grams, digests, pieces = zip(*rows)
        yield pa.record_batch({"gram": pa.array(grams, pa.int64()), "digest": pa.array(digests, pa.int64()),
                               "piece": pa.array(pieces, pa.binary())})


def _repeated_runs(table: pa.Table, length: int) -> pa.Table:
    """Sort the suffixes of all pieces and report runs of repeated strings in each."""
    # Repeated rows of the corpus bring the same piece again, which must not match itself.
    names = list(zip(table.column("gram").to_pylist(), table.column("digest").to_pylist()))
    pieces = dict(zip(names, table.column("piece").to_pylist()))
    # Every byte is raised by one, as UTF-8 has no 255, so that 0 can end a piece.
    data = np.frombuffer(b"".join(piece + b"\xff" for piece in pieces.values()), dtype=np.uint8) + np.uint8(1)
    repeated = repeated_prefixes(data, length)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]])))
    first, last = edges[0::2], edges[1::2]
    begins = np.cumsum([0, *(len(piece) + 1 for piece in pieces.values())])
    owner = np.searchsorted(begins, first, side="right") - 1
    keys = np.array(list(pieces), dtype=np.int64).reshape(-1, 2)[owner]
    return pa.table({"gram": pa.array(keys[:, 0]), "digest": pa.array(keys[:, 1]),
                     "first": pa.array(first - begins[owner], pa.int32()), "last": pa.array(last - begins[owner], pa.int32())})


def _cut(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, starts in zip(utf8(batch.column("text")), batch.column("_starts").to_pylist()):
            merged: list[dict] = []
            for span in starts or ():
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(dict(span))
            edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
            spans.append(merged)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2])))
        new = {"spans": spans, "kept": kept}
        yield pa.record_batch([pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name)
                               for f in schema], schema=schema)
