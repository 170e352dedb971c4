"""Vector codes, clusters and fingerprints against plain one-at-a-time versions, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from solarfleet.llm import fingerprints, queries, vector_clusters, vector_codes
from solarfleet.llm.fingerprints import near_fingerprints
from solarfleet.llm.integer_vectors import integer_vectors

VECTORS = "vec_id long, embedding array<float>, label int, components string, code string, cluster int"


def odd_vectors(r, n):
    """Vectors around a few centres, with repeated ones, wrong lengths, NULLs, NaN and infinity."""
    centres = [[r.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = []
    for i in range(n):
        v = [float(np.float32(c + r.gauss(0, 0.3))) for c in r.choice(centres)]
        if i % 11 == 3:
            v = rows[-1][1] or v
        if i % 29 == 7:
            v = [None, v[:63], [], [*v[:5], None, *v[6:]], [*v[:63], math.nan], [-math.inf, *v[1:]]][i // 29 % 6]
        rows.append((i * 7 % n, v, None if i % 5 == 0 else i % 3))
    return rows


def sound(rows):
    return [(i, v, label) for i, v, label in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(x, centres):
    return min((squared(x, c), k) for k, c in enumerate(centres))


def moved(points, centres, rounds):
    for _ in range(rounds):
        own = [[] for _ in centres]
        for p in points:
            own[nearest(p, centres)[1]].append(p)
        centres = [[sum(x) // len(ps) for x in zip(*ps)] if ps else c for ps, c in zip(own, centres)]
    return centres


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    """Stored tables of made-up vectors: many, fewer than there are centroids, and none."""
    tables = {}
    for n in (230, 6, 0):
        rows = odd_vectors(random.Random(n), n)
        root = str(tmp_path_factory.mktemp("vectors"))
        frame = spark.createDataFrame([(*row, "a", "b", 0) for row in rows], VECTORS)
        frame.repartition(3).write.parquet(f"{root}/embeddings.parquet")
        tables[root] = sound(rows)
    return tables


def test_compressed_vectors(spark, embeddings):
    for root, rows in embeddings.items():
        whole = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows}
        books, codes, errors = [], Counter(), Counter()
        for part in range(8):
            parts = {i: x[8 * part:8 * part + 8] for i, x in sorted(whole.items())}
            books.append(moved(list(parts.values()), list(parts.values())[:16], 6))
            for i, p in parts.items():
                error, entry = nearest(p, books[-1])
                codes[i] = codes[i] * 256 + entry
                errors[i] += error
        by_label = Counter()
        for i, _, label in rows:
            by_label[label] += errors[i]
        sha = digest([x for book in books for entry in book for x in entry])
        expected = sorted((i, f"{codes[i]:016x}", errors[i], by_label[label], sha) for i, _, label in rows)
        assert sorted(map(tuple, queries.compressed_vectors(spark, root).collect())) == expected


def test_vector_groups(spark, embeddings):
    for root, rows in embeddings.items():
        whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows}
        draw = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
        centres = moved(list(whole.values()), [whole[i] for i in draw[:8]], 10)
        found = {i: nearest(x, centres) for i, x in whole.items()}
        inertia = Counter()
        for distance, k in found.values():
            inertia[k] += distance
        expected = sorted((i, k, d, inertia[k], sum(inertia.values()), digest(centres[k])) for i, (d, k) in found.items())
        assert sorted(map(tuple, queries.vector_groups(spark, root).collect())) == expected


def test_equal_distances_go_to_the_first():
    entries = np.array([[4, 0, 0], [0, 4, 0], [0, 4, 0], [-4, 0, 0]])
    points = np.array([[0, 0, 0], [0, 9, 0], [2, 2, 7], [-4, 0, 1]])
    index, distance = vector_codes.nearest_entries(points, entries)
    assert (index.tolist(), distance.tolist()) == ([0, 1, 0, 3], [16, 25, 57, 1])
    assert vector_clusters.win_tournament(points, entries).tolist() == [0, 1, 0, 3]


def test_codes_of_any_width_and_codes_back_to_vectors(spark):
    r = random.Random(4)
    rows = [(i, [r.uniform(-9, 9) for _ in range(10)]) for i in range(40)] + [(None, [1.0] * 10), (3, [99999.0] * 10)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = integer_vectors(table, ["vec_id"], 100, vector_codes.LARGEST, parts=2)
    codebooks = vector_codes.learn_codebooks(vectors, parts=2, entries=7, rounds=2)
    coded = vector_codes.encode_vectors(vectors, codebooks).collect()
    assert len(coded) == 41  # the last row's components are too large
    whole = {row.vec_id: row.components for row in vectors.collect()}
    for row in coded:
        assert squared(vector_codes.decode_vector(row.code, codebooks).tolist(), whole[row.vec_id]) == row.error
        assert row.error == sum(nearest(whole[row.vec_id][5 * p:5 * p + 5], codebooks[p].tolist())[0] for p in (0, 1))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, ids):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min((ids[j] for j in range(len(ids)) if group[j] == g and ids[j] is not None), default=None) for g in group]


@pytest.mark.parametrize("crowded", [fingerprints.CROWDED, 2])
def test_near_fingerprints(spark, monkeypatch, crowded):
    monkeypatch.setattr(fingerprints, "CROWDED", crowded)
    monkeypatch.setattr(fingerprints, "CHUNK", 50)
    r = random.Random(8)
    texts = [(1, None), (2, ""), (3, " \n\t\x0b"), (4, "Über  EIN\nWort"), (5, "über ein wort"), (None, "alone without id"),
             (None, "x y z"), (7, "X\tY z")]
    for i in range(10, 40):
        words = [f"w{r.randrange(500)}" for _ in range(r.choice([3, 60, 400]))]
        for k in range(r.choice([1, 2, 9])):
            texts.append((10 * i + k, " ".join(words)))
            words = [*words]
            words[r.randrange(len(words))] = "other"
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id long, text string, fingerprint int, node int")
    prints = [plain_fingerprint(t) for _, t in texts]
    expected = Counter(zip([i for i, _ in texts], prints, smallest_reachable(prints, [i for i, _ in texts])))
    found = near_fingerprints(docs.repartition(3)).collect()
    assert Counter((x.doc_id, x.fingerprint % (1 << 64), x.component_id) for x in found) == expected
    assert near_fingerprints(docs.limit(0)).count() == 0


def test_links_at_exactly_four_bits(spark, monkeypatch):
    """Crowds around random centres, whose members differ from each other by up to eight bits."""
    r = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        centre = r.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in r.sample(range(64), r.randrange(5))) for _ in range(25)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(fingerprints._signed(p),) for p in prints], "fingerprint long")
    rows = rows.withColumn("node", F.xxhash64("fingerprint"))
    expected = smallest_reachable(prints, list(range(len(prints))))
    names = {x.node: prints.index(x.fingerprint % (1 << 64)) for x in rows.collect()}
    for crowded in (64, 3, 1):
        monkeypatch.setattr(fingerprints, "CROWDED", crowded)
        group = list(range(len(prints)))
        for link in fingerprints._links(rows).collect():
            a, b = names[link.a], names[link.b]
            assert (prints[a] ^ prints[b]).bit_count() <= 4
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
        assert group == expected


def test_exploded_fingerprints_are_not_broadcast(spark, monkeypatch):
    """Few stored fingerprints look small, but stand for 35 keys or 2,081 middles each."""
    plans = {}

    def stored(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return df

    monkeypatch.setattr(fingerprints, "write_once", stored)
    rows = spark.range(100).select(F.xxhash64("id").alias("fingerprint")).withColumn("node", F.xxhash64("fingerprint"))
    fingerprints._links(rows)
    assert set(plans) == {"meeting-fingerprints", "near-fingerprints"}
    for plan in plans.values():
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
