"""Document operators against plain one-at-a-time versions, on small made-up texts.

The texts include NULLs, empty and very long ones, repeated rows, ties, and columns whose
names the operators use themselves.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from solarfleet.llm import substring_dedup
from solarfleet.llm.decontamination import drop_contaminated, find_passages
from solarfleet.llm.line_dedup import drop_shared_lines
from solarfleet.llm.repetition import judge_repetition
from solarfleet.llm.similarity_join import drop_near_copies, near_copies
from solarfleet.llm.substring_dedup import drop_repeated_strings
from solarfleet.llm.suffix_array import sort_suffixes

SCHEMA = "doc_id long, text string, n_lines string, kept string, spans string"


def words(random_, n):
    return [random_.choice("alpha beta gamma delta Öl x1 the of a".split()) + str(random_.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    base = " ".join(words(r, 300))
    shared = " ".join(words(r, 70))
    near = base.split()
    near[17] = "changed"
    rows = [(1, None), (2, ""), (3, " \n\t\n"), (4, base), (5, base), (5, base), (6, " ".join(near)), (None, base + " end"),
            (7, "short text"), (8, "Short TEXT"), (9, "\n".join(" ".join(words(r, 9)) for _ in range(2000))),
            (10, "abc " * 400), (10, "another text with that doc_id")]
    line = "  All rights are reserved here  "
    for i in range(11, 40):
        rows.append((i, "\n".join([" ".join(words(r, r.randrange(1, 90))), line.upper() if i % 2 else line,
                                   shared if i % 3 == 0 else "", " ".join(words(r, 30))])))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_shared_lines(docs, texts, no_docs):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(list)
    for i, text in texts:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-1 if i is None else i)
    expected = Counter()
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == (-1 if i is None else i)]
        expected[i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = drop_shared_lines(docs)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == expected
    assert drop_shared_lines(no_docs).count() == 0


def test_near_copies(docs, texts, no_docs):
    sets = []
    for _, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:  # long enough for every chain of links
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    first = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in set(group)}
    expected = Counter((i, len(s), first[g]) for (i, _), s, g in zip(texts, sets, group))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_copies(docs).collect()) == expected
    kept = Counter(r.doc_id for r in drop_near_copies(docs).collect())
    assert kept[4] == 1 and not {5, 6, 8, None} & kept.keys() and {1, 2, 3, 7, 9, 11} <= kept.keys()
    assert near_copies(no_docs).count() == drop_near_copies(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Also where the kept row was delivered twice, has no doc_id, or shares its doc_id with another group."""
    r = random.Random(8)
    a, b, c, d, e = (" ".join(words(r, 60)) for _ in range(5))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (None, b, "x"), (None, b, "x"), (None, b + " end", "x"),
            (3, c, "x"), (3, d, "x"), (4, d, "x"), (None, e, "x"), (5, e, "x"), (6, "", "x"), (6, "", "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)
    got = Counter((row.doc_id, row.text) for row in drop_near_copies(docs).collect())
    without_id = [key for key in got if key[0] is None and key[1]]
    assert len(without_id) == 1 and without_id[0][1] in (b, b + " end") and got.pop(without_id[0]) == 1
    assert got == {(1, a): 1, (3, c): 1, (3, d): 1, (5, e): 1, (6, ""): 2, (None, None): 1}


def test_benchmark_passages(spark, docs, texts, no_docs):
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    items = [(1, " ".join(texts[3][1].split()[40:65])), (2, "TEXT"), (3, None), (4, ""), (None, "short"), (1, "not anywhere"),
             (5, " ".join(texts[13][1].split()[:12]))]
    windows = defaultdict(set)
    for item, text in items:
        w = find(text)
        for s in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[s:s + 10])].add(item)
    expected = Counter()
    for i, text in texts:
        w, hit, found = find(text), set(), set()
        for size in {len(x) for x in windows}:
            for s in range(len(w) - size + 1):
                if tuple(w[s:s + size]) in windows:
                    hit |= set(range(s, s + size))
                    found |= windows[tuple(w[s:s + size])]
        expected[i, len(w), len(hit), tuple(sorted(found - {None}))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in find_passages(docs, table).collect())
    assert got == expected
    clean = drop_contaminated(docs, table)
    assert clean.count() == sum(n for (_, _, hit, _), n in expected.items() if not hit) and clean.columns == docs.columns
    assert drop_contaminated(docs, table.limit(0)).count() == len(texts)
    assert find_passages(no_docs, table).count() == 0


def test_repeated_strings(docs, texts, no_docs):
    data = [(text or "").encode() for _, text in texts]
    seen = Counter(text[s:s + 400] for text in data for s in range(len(text) - 399))
    expected = Counter()
    for (i, _), text in zip(texts, data):
        cut = np.zeros(len(text), dtype=bool)
        for s in range(len(text) - 399):
            if seen[text[s:s + 400]] > 1:
                cut[s:s + 400] = True
        expected[i, np.frombuffer(text, dtype=np.uint8)[~cut].tobytes(), int(cut.sum())] += 1
    got = drop_repeated_strings(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.spans)) for r in got) == expected
    assert drop_repeated_strings(no_docs).count() == 0


def check_repeated_strings(spark, texts):
    data = [text.encode() for text in texts]
    seen = Counter(text[s:s + 400] for text in data for s in range(len(text) - 399))
    got = drop_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    for row in got.collect():
        text = data[row.doc_id]
        cut = np.zeros(len(text), dtype=bool)
        for s in range(len(text) - 399):
            if seen[text[s:s + 400]] > 1:
                cut[s:s + 400] = True
        assert bytes(row.kept) == np.frombuffer(text, dtype=np.uint8)[~cut].tobytes()


@pytest.mark.parametrize("size", [250, 350, 399])
def test_passage_quoted_in_many_surroundings(spark, monkeypatch, size):
    """No suffix array gets much more than a bin, however many texts quote a passage."""
    monkeypatch.setattr(substring_dedup, "BIN_BYTES", 40_000)
    limit, sort = 4 * substring_dedup.BIN_BYTES, substring_dedup._repeated_runs

    def sort_small(table, length):
        assert table.column("piece").nbytes < limit
        return sort(table, length)

    monkeypatch.setattr(substring_dedup, "_repeated_runs", sort_small)
    r = random.Random(size)
    passage = " ".join(words(r, 90))[:size]
    texts = [" ".join(words(r, 60)) + passage + " ".join(words(r, 60)) for _ in range(400)]
    texts[7] = texts[7][:200] + texts[8][200:]
    check_repeated_strings(spark, texts)


def test_strings_divided_in_rounds(spark, monkeypatch):
    """Tiny bins send nearly every key through all rounds; runs of one letter repeat inside a segment."""
    monkeypatch.setattr(substring_dedup, "BIN_BYTES", 900)
    r = random.Random(5)
    base = words(r, 200)
    texts = ["-" * n for n in (399, 400, 401, 450, 700)] + ["ab" * 300, "Ö" * 333]
    for _ in range(40):
        near = list(base)
        near[r.randrange(200)] = "changed"
        texts.append(" ".join(near[r.randrange(30):]) + "-" * r.randrange(600))
    check_repeated_strings(spark, texts)


def test_suffix_order():
    r = np.random.default_rng(1)
    for letters in (2, 3, 200):
        data = np.append(r.integers(1, letters + 1, 3000), 0).astype(np.uint8)
        data[500:900] = 1
        text = data.tobytes()
        expected = sorted(text[i:i + 50].ljust(50, b"\0") for i in range(len(text)))
        assert [text[i:i + 50].ljust(50, b"\0") for i in sort_suffixes(data, 50)] == expected


def test_repetition(docs, texts, no_docs):
    expected = Counter()
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        repeated = {j + k for j in range(len(w) - 2) if runs[tuple(w[j:j + 3])] > 1 for k in range(3)}
        longest = 0
        while any(n > 1 for n in Counter(tuple(w[j:j + longest + 1]) for j in range(len(w) - longest)).values()):
            longest += 1
        expected[i, len(w), sum(map(len, w)), len(repeated), longest] += 1
    got = judge_repetition(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words, r.longest_repeat) for r in got) == expected
    assert not any(r.kept for r in got if r.doc_id in (1, 2, 3, 7)) and all(r.kept for r in got if r.doc_id == 4)
    assert judge_repetition(no_docs).count() == 0
