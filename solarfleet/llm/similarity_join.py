"""Joining near copies: documents whose five-word shingles agree to at least four fifths.

Two sets with a Jaccard similarity of 0.8 share all but a fifth of the larger one's
shingles. Ordered from rare to common, the first fifth of each set therefore has a shingle
in common with every similar set. Prefixes of a quarter have several, which rules out most
sets that share a phrase or a passage only. Prefix shingles found in several sets bring the
rest together in cells of bounded size. Inside a cell, a T-occurrence search finds
for every set those that share enough shingles with it: it merges the short inverted
lists and probes the long ones (DivideSkip).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarfleet.llm.components import connected_components
from solarfleet.llm.filters import bit_filter, may_occur, unpack
from solarfleet.llm.storage import write_once
from solarfleet.llm.text import NO_ID, WHITE_SPACE, find_words, mix, shingle_hashes, text_slices, utf8, with_row_key

SHINGLE = 5
PERCENT = 80
PREFIX_SHARE = 20  # prefixes are a twentieth of the set longer than one common shingle needs
CELL_SHINGLES = 1_000_000  # a task holds about this many shingles of one cell
LONG_LIST_WEIGHT = 0.0085  # the cost of a probe against that of a merge step, as DivideSkip's authors measured it
PROBE_COST = 20  # of a binary search, in list entries read one after the other
_RANGE = 16  # shingle frequencies are counted by the hashes' upper 16 bits
COMMON = 4  # a range with this many times the average count may hold a shingle of very many sets


def near_copies(docs: DataFrame) -> DataFrame:
    """Groups of near copies: documents linked, directly or through others, by similar sets.

    Words are split at ASCII white space with A-Z lower-cased. A document's set has its
    distinct shingles of five words; a shorter text has its whole word sequence as one. Two
    documents are linked where the intersection of their sets has at least 80 % of the
    union's shingles.

    Returns one row per row of ``docs``: ``_id`` and ``_text`` (see
    :func:`~solarfleet.llm.text.with_row_key`), ``doc_id``, ``n_shingles``, and
    ``component_id``, the smallest doc_id of the group. Texts without words and NULL texts
    have no shingles and are alone. NULL doc_ids do not count as the smallest; a group with
    no other has a NULL component_id.

    Shingles and sets are known by 64-bit hashes.
    """
    rows = _grouped(docs)
    first = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    first = write_once(first.filter("component is not null"), "component-firsts")
    # Sets without shingles find no component and keep their own doc_id.
    return rows.join(first, "component", "left").select(
        "_id", "_text", "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of every group of near copies: that of the smallest doc_id, unchanged.

    Of rows that share that doc_id, and in groups whose doc_ids are all NULL, the one with
    the smallest text hash stays; of rows that share the text too, one stays. Documents
    without words are no copies of each other and all stay.
    """
    rows = _grouped(docs).filter("n_shingles > 0").groupBy("component", "_id", "_text").agg(F.count("*").alias("n"))
    rows = write_once(rows, "grouped-rows")
    keeper = F.min(F.struct((F.col("_id") == NO_ID).alias("unnamed"), "_id", "_text"))
    groups = rows.groupBy("component").agg(keeper.alias("keeper"), F.sum("n").alias("size")).filter("size > 1")
    # A row that stays and has no repeats needs no more work than one without copies.
    copies = (rows.join(write_once(groups, "copied-groups"), "component")
              .withColumn("stays", F.expr("_id = keeper._id and _text = keeper._text"))
              .filter("n > 1 or not stays").select("_id", "_text", "stays"))
    copies = write_once(copies, "copies")
    packed = with_row_key(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "text"))
    single = packed.join(copies, ["_id", "_text"], "left_anti").select("_row")
    repeated = (packed.join(copies.filter("stays"), ["_id", "_text"]).groupBy("_id", "_text")
                .agg(F.min_by("_row", F.to_json("_row")).alias("_row")).select("_row"))
    return single.unionByName(repeated).select(*[F.col("_row").getField(c).alias(c) for c in docs.columns])


def _grouped(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` by key, with ``n_shingles`` and the ``component`` of those that have shingles."""
    keyed = with_row_key(docs.select("doc_id", "text"))
    rarity, first_common = _rarity(keyed)
    sets = write_once(keyed.mapInArrow(lambda batches: _sets(batches, rarity),
                                       "doc_id long, _id long, _text long, n_shingles long, set_id long, "
                                       "prefix array<long>"), "shingle-sets")
    edges = write_once(_links(keyed, sets, first_common), "similar-sets")
    labels = connected_components(edges).withColumnRenamed("node", "set_id")
    return (sets.drop("prefix").join(labels, "set_id", "left")
            .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))))


def _rarity(keyed: DataFrame) -> tuple[np.ndarray, int]:
    """Rank of each of 65,536 ranges of hash values, from the rarest in the corpus to the commonest.

    The counts cover every shingle of the corpus; a passage that very many documents share
    lifts its ranges to the end of the order. Also returns the first rank of the common
    ranges. Any shingle of a lower rank occurs in a 16,384th of all places at most.
    """
    counts = (keyed.select("text").mapInArrow(_count_ranges, "hash_range int, n long")
              .groupBy("hash_range").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(1 << _RANGE, dtype=np.int64)
    totals[counts["hash_range"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)
    ranks = np.empty(1 << _RANGE, dtype=np.uint64)
    ranks[np.argsort(totals, kind="stable")] = np.arange(1 << _RANGE, dtype=np.uint64)
    return ranks, int((totals <= COMMON * totals.mean()).sum())


def _shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    words = find_words(utf8(batch.column("text")), WHITE_SPACE, lower=True)
    for a, b in zip(words.first, words.first[1:]):
        yield shingle_hashes(words.hashes[a:b], min(SHINGLE, b - a)) if b > a else words.hashes[:0]


def _count_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1 << _RANGE, dtype=np.int64)
    for batch in text_slices(batches):
        ranges = np.concatenate(list(_shingle_sets(batch))) >> np.uint64(64 - _RANGE)
        totals += np.bincount(ranges.view(np.int64), minlength=1 << _RANGE)
    used = np.flatnonzero(totals)
    yield pa.record_batch({"hash_range": pa.array(used, pa.int32()), "n": pa.array(totals[used], pa.int64())})


def _ordered_sets(batch: pa.RecordBatch, rarity: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, from rare to common.

    Swapping the upper bits of a hash for their rank keeps hashes distinct and makes the
    numeric order the order of rarity.
    """
    low = np.uint64(64 - _RANGE)
    mask = np.uint64((1 << (64 - _RANGE)) - 1)
    for hashes in _shingle_sets(batch):
        yield _distinct((rarity[(hashes >> low).view(np.int64)] << low) | (hashes & mask))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _required(size: int) -> int:
    """Shingles that a set of this size shares with every similar set, at least."""
    return -(-PERCENT * size // 100)


def _sets(batches: Iterable[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sizes, names, prefixes = [], [], []
        for shingles in _ordered_sets(batch, rarity):
            sizes.append(len(shingles))
            names.append(np.add.reduce(mix(shingles + np.uint64(1))).view(np.int64))
            size = len(shingles)
            prefixes.append(shingles[:size - _required(size) + 1 + size // PREFIX_SHARE].view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
        yield pa.record_batch({
            **{c: batch.column(c) for c in ("doc_id", "_id", "_text")},
            "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(names, pa.int64()),
            "prefix": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(prefixes)))})


def _met(sets: DataFrame, first_common: int) -> DataFrame:
    """``(set_id, n_shingles, shingle, hub, places)`` for every prefix shingle that several sets have.

    The hub, the smallest set that has a shingle, is the meeting point of all that have it.
    Most shingles are rare: their sets are shuffled once, side by side. The sets of common
    ones would fill a task, so these are reduced to their hubs before the shuffle and joined.
    """
    postings = sets.select("set_id", "n_shingles", F.explode("prefix").alias("shingle"))
    common = F.shiftrightunsigned("shingle", 64 - _RANGE) >= first_common
    own = Window.partitionBy("shingle")
    rare = postings.filter(~common).withColumns({"hub": F.min("set_id").over(own), "other": F.max("set_id").over(own),
                                                  "places": F.count("*").over(own)})
    hubs = (postings.filter(common).groupBy("shingle")
            .agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other"), F.count("*").alias("places"))
            .filter("hub < other").drop("other"))
    joined = postings.filter(common).join(write_once(hubs, "common-shingles"), "shingle")
    columns = ("set_id", "n_shingles", "shingle", "hub", "places")
    return rare.filter("hub < other").select(*columns).unionByName(joined.select(*columns)).distinct()


def _links(keyed: DataFrame, sets: DataFrame, first_common: int) -> DataFrame:
    """Pairs of similar sets ``(a, b)`` that connect every group; not all pairs of a group."""
    # Each shingle that a prefix is longer adds one to what it shares with a similar set's
    # prefix, as far as that one is longer too; the smaller set has four fifths of the size.
    enough = F.floor(F.col("n_shingles") * PERCENT / (100 * PREFIX_SHARE)) + 1
    # So many are shared that each set can leave out all but one of that number, the ones with
    # most places: the shared shingle with the fewest is still there in both. This drops
    # passages that many texts quote, and sets that share too little.
    by_places = Window.partitionBy("set_id").orderBy(F.desc("places"), "shingle")
    meetings = (_met(sets, first_common).withColumn("rank", F.row_number().over(by_places))
                .filter(F.col("rank") >= enough).select("set_id", "n_shingles", "hub").distinct())
    # Similar sets differ in size by a quarter at most, so they are one class apart or none.
    size_class = F.floor(F.log("n_shingles") / F.log(F.lit(100 / PERCENT)))
    meetings = write_once(meetings.select("set_id", "n_shingles", F.explode(F.array(
        F.xxhash64("hub", size_class), F.xxhash64("hub", size_class + 1))).alias("point")), "meetings")
    meetings = _joined_points(meetings)
    cells = write_once(_cells(meetings), "cells")

    chosen = (sets.join(cells.select("set_id").distinct(), "set_id").groupBy("set_id")
              .agg(F.min("_id").alias("_id"), F.min_by("_text", "_id").alias("_text")))
    places = write_once(chosen.join(cells, "set_id"), "cell-members")
    wanted = bit_filter(places, "_text")
    texts = keyed.select("_id", "_text", "text").mapInArrow(lambda batches: _wanted_texts(batches, wanted),
                                                            "_id long, _text long, text string")
    members = texts.join(places, ["_id", "_text"]).select("cell", "set_id", "text")
    return members.groupBy("cell").applyInArrow(_link_cell, "a long, b long")


def _joined_points(meetings: DataFrame) -> DataFrame:
    """Make meeting points that share sets one, where that fits into a cell, so that most texts go to one."""
    attended = meetings.groupBy("point").count().filter("count > 1").select("point")
    meetings = write_once(meetings.join(attended, "point"), "attended-meetings")
    labels = connected_components(meetings.select(F.col("set_id").alias("a"), F.col("point").alias("b")))
    sets = meetings.select("set_id", "n_shingles").distinct().join(labels.withColumnRenamed("node", "set_id"), "set_id")
    small = (sets.groupBy("component").agg(F.sum("n_shingles").alias("total"))
             .filter(F.col("total") <= CELL_SHINGLES).select("component"))
    joined = write_once(sets.join(small, "component").select("set_id", "n_shingles", F.col("component").alias("point")),
                        "joined-meetings")
    rest = meetings.join(joined.select("set_id"), "set_id", "left_anti").select("set_id", "n_shingles", "point")
    return joined.unionByName(rest)


def _cells(meetings: DataFrame) -> DataFrame:
    """Deal the sets of every meeting point to cells that fit into a task: ``(set_id, cell)``.

    Small meeting points share cells. A large one is split into blocks, and every two
    blocks get a cell of their own, so that any two of its sets meet in one.
    """
    sizes = (meetings.groupBy("point").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("sets"))
             .filter("sets > 1").select("point", "total"))
    sizes = write_once(sizes, "meeting-sizes")
    shared = 1 + sizes.agg(F.coalesce(F.sum("total"), F.lit(0))).head()[0] // CELL_SHINGLES
    blocks = F.when(F.col("total") > CELL_SHINGLES, F.ceil(F.col("total") * 2 / F.lit(CELL_SHINGLES))).otherwise(1)
    placed = (meetings.join(sizes, "point").withColumn("blocks", blocks.cast("long"))
              .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks"))))
    pairs = placed.select("set_id", "point", "blocks", "own",
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    cell = F.when(F.col("blocks") == 1, F.pmod("point", F.lit(shared))).otherwise(
        F.xxhash64("point", F.least("own", "with"), F.greatest("own", "with")))
    return pairs.select("set_id", cell.alias("cell")).distinct()


def _wanted_texts(batches: Iterable[pa.RecordBatch], packed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts that may have been chosen; copies of a row that the task has passed on already stay out."""
    flags, passed = unpack(packed), set()
    for batch in batches:
        ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_id", "_text"))
        rows = []
        for row in may_occur(keys, flags):
            name = (ids[row], keys[row])
            if name not in passed:
                passed.add(name)
                rows.append(row)
        yield batch.take(pa.array(rows, pa.int64()))


def _link_cell(cell: pa.Table) -> pa.Table:
    names, rows = np.unique(cell.column("set_id").to_numpy(), return_index=True)
    texts = cell.select(["text"]).take(pa.array(rows)).combine_chunks().to_batches()
    sets = [_distinct(s) for batch in text_slices(texts) for s in _shingle_sets(batch)]
    groups = similar_groups(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    linked = np.flatnonzero(groups != np.arange(len(groups)))
    return pa.table({"a": names[linked], "b": names[groups[linked]]})


def similar_groups(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every set ``shingles[first[i]:first[i + 1]]``, the number of a set in its group.

    For a set with ``required`` shingles to share, the longest inverted lists are laid
    aside; a similar set must then occur in the others often enough to reach ``required``
    with all the long ones. The short lists are merged and counted, and only what is left is
    looked up in the long lists by binary search, or by one pass over them where that costs
    less. Sets that are in the same group already are not looked up.
    """
    n = len(first) - 1
    sizes = np.diff(first)
    owners = np.repeat(np.arange(n), sizes)
    _, lists = np.unique(shingles, return_inverse=True)
    entries = np.sort(lists * n + owners)  # list by list, owners ascending
    bounds = np.searchsorted(entries, np.arange(lists.max(initial=-1) + 2) * n)
    lengths = np.diff(bounds)
    groups = np.arange(n)
    for x in range(n):
        own = lists[first[x]:first[x + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        longest = int(lengths[own[-1]])
        if longest == 1:
            continue
        required = _required(len(own))
        aside = min(required - 1, int(required / (LONG_LIST_WEIGHT * math.log2(longest) + 1)))
        short, long = own[:len(own) - aside], own[len(own) - aside:]
        short = short[lengths[short] > 1]
        if not len(short):
            continue
        # The lists are sorted runs, which a stable sort merges.
        merged = np.sort(np.concatenate([entries[bounds[k]:bounds[k + 1]] - k * n for k in short]), kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
        found, times = merged[starts], np.diff(np.append(starts, len(merged)))
        left = (found > x) & (times >= required - aside) & (groups[found] != groups[x])
        left &= (100 * sizes[found] >= PERCENT * sizes[x]) & (100 * sizes[x] >= PERCENT * sizes[found])
        found, shared = found[left], times[left]
        if not len(found):
            continue
        if len(found) * len(long) * PROBE_COST <= lengths[long].sum():
            probes = (long[:, None] * n + found).ravel()
            at = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
            shared = shared + (entries[at] == probes).reshape(len(long), len(found)).sum(axis=0)
        else:
            tally = np.bincount(np.concatenate([entries[bounds[k]:bounds[k + 1]] - k * n for k in long]), minlength=n)
            shared = shared + tally[found]
        similar = found[100 * shared >= PERCENT * (sizes[x] + sizes[found] - shared)]
        if len(similar):
            groups[np.isin(groups, groups[similar])] = groups[x]
    return groups
