"""Finding benchmark passages inside documents: a containment join on rare shingles.

A benchmark item is cut into windows of a fixed number of words, and a document is
contaminated where it contains a whole window. Containing a window means containing all
of its shingles (runs of three words), so it is enough to look for one of them: the one
that is rarest in the corpus. Each place where it turns up is then compared word by word
with the window. Corpus text never leaves its task; what is shuffled are the candidate
places with the few words around them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.filters import bit_filter, may_occur, unpack
from solarfleet.llm.storage import write_once
from solarfleet.llm.text import NOT_LETTERS_OR_DIGITS, find_words, shingle_hashes, text_slices, utf8, with_row_key

SHINGLE = 3


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Word spans of ``docs`` that hold ``window`` consecutive words of a benchmark item.

    Words are runs of letters and digits (every non-ASCII character counts as a letter)
    with A-Z lower-cased. An item with fewer words than ``window`` is one window; an item
    without words matches nothing.

    Returns one row per row of ``docs``: ``_id`` and ``_text`` (see
    :func:`~solarfleet.llm.text.with_row_key`), ``doc_id``, ``n_words``, ``spans`` (array
    of (start, end) word positions, disjoint and ascending), ``n_hit`` (words inside them)
    and ``item_ids`` (of the items found). Items that share an item_id count as one; an
    item with a NULL item_id marks words but is not listed. A NULL text has no words.
    """
    windows = write_once(items.select("item_id", "text").mapInArrow(
        lambda batches: _windows(batches, window),
        "item_id long, words array<long>").distinct(), "benchmark-windows")
    shingles = (windows.select("words").distinct()
                .withColumn("size", F.least(F.size("words"), F.lit(SHINGLE)))
                .select("words", "size", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("offset"))
                .withColumn("gram", F.slice("words", F.col("offset") + 1, F.col("size"))))
    shingles = write_once(shingles.mapInArrow(_gram_hashes, "words array<long>, size int, offset int, shingle long"),
                          "benchmark-shingles")

    sizes = [row.size for row in shingles.select("size").distinct().collect()]
    keyed = with_row_key(docs.select("doc_id", "text"))
    wanted = bit_filter(shingles, "shingle")
    frequency = (keyed.select("text").mapInArrow(lambda batches: _count_shingles(batches, sizes, wanted),
                                                 "shingle long, n long")
                 .groupBy("shingle").agg(F.sum("n").alias("n")))
    # A window with a shingle that no document has cannot occur, and needs no look-up.
    rarest = (shingles.join(frequency, "shingle", "left").groupBy("words")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
              .filter("rarest.n > 0").select("words", "rarest.offset", "rarest.shingle"))
    rarest = write_once(rarest, "benchmark-prefixes")

    chosen = bit_filter(rarest, "shingle")
    places = write_once(keyed.mapInArrow(
        lambda batches: _places(batches, sizes, chosen, window),
        "doc_id long, _id long, _text long, n_words long, position int, shingle long, around array<long>"),
        "benchmark-candidates")
    start = F.col("position") - F.col("offset")
    hits = (places.filter("shingle is not null").join(rarest, "shingle")
            .withColumn("start", start).withColumn("end", start + F.size("words"))
            .filter((F.col("start") >= 0) & (F.col("end") <= F.col("n_words")))
            .filter(F.slice("around", F.lit(window) - F.col("offset"), F.size("words")) == F.col("words")))
    spans = hits.groupBy("_id", "_text").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    found = (hits.select("_id", "_text", "words").distinct().join(windows, "words")
             .groupBy("_id", "_text").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    rows = places.filter("shingle is null").select("_id", "_text", "doc_id", "n_words")
    out = rows.join(spans.join(found, ["_id", "_text"], "left"), ["_id", "_text"], "left")
    out = out.withColumn("spans", _merge_spans(F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>"))))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return out.withColumns({"n_hit": n_hit, "item_ids": F.coalesce("item_ids", F.array().cast("array<long>"))})


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no window of a benchmark item, unchanged."""
    hit = find_passages(docs, items, window).filter("n_hit > 0").select("_id", "_text").distinct()
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    keyed = docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    keyed = with_row_key(keyed.select("_row", "doc_id", "text")).select("_row", "_id", "_text")
    kept = keyed.join(hit, ["_id", "_text"], "left_anti")
    return kept.select(F.col("_row").alias("d")).select(*columns)


def _merge_spans(spans):
    """Join overlapping and touching spans of an array sorted by start."""
    def step(merged, span):
        last = F.element_at(merged, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(merged) == 0, F.array(span))
                .when(span["start"] <= last["end"],
                      F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(joined)))
                .otherwise(F.concat(merged, F.array(span))))
    return F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), step)


def _windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = find_words(utf8(batch.column("text")), NOT_LETTERS_OR_DIGITS, lower=True)
        ids, rows = [], []
        for i, item in enumerate(batch.column("item_id").to_pylist()):
            own = words.hashes[words.first[i]:words.first[i + 1]].view(np.int64)
            for start in range(max(1, len(own) - window + 1) if len(own) else 0):
                ids.append(item)
                rows.append(own[start:start + window])
        yield pa.record_batch({"item_id": pa.array(ids, pa.int64()), "words": pa.array(rows, pa.list_(pa.int64()))})


def _gram_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [np.array(gram, dtype=np.int64).view(np.uint64) for gram in batch.column("gram").to_pylist()]
        hashes = [int(shingle_hashes(gram, len(gram)).view(np.int64)[0]) for gram in grams]
        yield pa.record_batch({**{c: batch.column(c) for c in ("words", "size", "offset")},
                               "shingle": pa.array(hashes, pa.int64())})


def _text_shingles(words, i: int, sizes: list[int], flags: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every shingle size: positions in text ``i`` of shingles that may be wanted, and their hashes."""
    own = words.hashes[words.first[i]:words.first[i + 1]]
    for size in sizes:
        hashes = shingle_hashes(own, size)
        at = may_occur(hashes, flags)
        yield at, hashes[at].view(np.int64)


def _count_shingles(batches: Iterable[pa.RecordBatch], sizes: list[int], packed: np.ndarray) -> Iterator[pa.RecordBatch]:
    flags = unpack(packed)
    for batch in text_slices(batches):
        words = find_words(utf8(batch.column("text")), NOT_LETTERS_OR_DIGITS, lower=True)
        found = [h for i in range(batch.num_rows) for _, h in _text_shingles(words, i, sizes, flags)]
        values, counts = np.unique(np.concatenate(found), return_counts=True) if found else ([], [])
        yield pa.record_batch({"shingle": pa.array(values, pa.int64()), "n": pa.array(counts, pa.int64())})


def _places(batches: Iterable[pa.RecordBatch], sizes: list[int], packed: np.ndarray, window: int) -> Iterator[pa.RecordBatch]:
    """A row for every text, and one for every place where a chosen shingle may stand.

    ``around`` has the words from ``window - 1`` before the place to ``window - 1`` after
    it; places beyond the text's ends hold 0 and are ruled out by their position.
    """
    flags = unpack(packed)
    reach = np.arange(1 - window, window)
    for batch in text_slices(batches):
        words = find_words(utf8(batch.column("text")), NOT_LETTERS_OR_DIGITS, lower=True)
        n_words = np.diff(words.first)
        rows, positions, shingles, around = [], [], [], []
        for i in range(batch.num_rows):
            own = np.pad(words.hashes[words.first[i]:words.first[i + 1]].view(np.int64), window)
            for at, hashes in _text_shingles(words, i, sizes, flags):
                rows.append(np.full(len(at), i))
                positions.append(at)
                shingles.append(hashes)
                around.append(own[at[:, None] + window + reach].ravel())
        n = batch.num_rows
        row = np.concatenate([np.arange(n), *rows])
        is_text = np.arange(len(row)) < n
        flat = pa.array(np.concatenate([np.empty(0, dtype=np.int64), *around]), pa.int64())
        offsets = np.maximum(np.arange(len(row) + 1) - n, 0) * len(reach)
        taken = {c: batch.column(c).take(pa.array(row)) for c in ("doc_id", "_id", "_text")}
        yield pa.record_batch({
            **taken, "n_words": pa.array(n_words[row], pa.int64()),
            "position": pa.array(np.concatenate([np.zeros(n, dtype=np.int64), *positions]), pa.int32(), mask=is_text),
            "shingle": pa.array(np.concatenate([np.zeros(n, dtype=np.int64), *shingles]), pa.int64(), mask=is_text),
            "around": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)})
