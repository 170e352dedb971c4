"""Round trips of token ids, packing, sharding, URL rules and held-out accuracy, on made-up rows."""

import functools
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from solarfleet.llm import quality_classifier, sharding, url_filter
from solarfleet.llm.packing import pack_documents
from solarfleet.llm.range_coder import CHECKPOINT_STEPS, LANES, decode, encode, frequency_table
from solarfleet.llm.token_files import read_tokens, write_tokens
from solarfleet.llm.tokens import Encoder

TEXTS = [(3, None), (1, ""), (2, "It's  a <|endoftext|> test,\n\n with Ünicode　blanks.\nNext Line"), (2, " padded "),
         (None, "no id"), (5, "a long text, " * 3000), (6, "x" * 5000), (7, "tab\there\r\nand, there\n")]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def tokenizer_of(name):
    return Tokenizer.from_file(path(name))


def direct(name, text, end):
    return [*tokenizer_of(name).encode(text or "", add_special_tokens=False).ids, end]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], "doc_id long, text string, score string, shard int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_chunks_are_those_of_whole_texts(name):
    parts = [*"ab .,'sé×\xa0\u3000ßA1|#<>\t\x1c\x85中=\u0338İ", "  ", "\n", "\n\n", " a", "'s", "<|endoftext|>", "É."]
    draw = random.Random(5)
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(20_000))]
    encoder = Encoder(path(name))
    for _ in range(2):  # first met, then known
        found = encoder.encode(pa.array(texts))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [direct(name, t, 0)[:-1] for t in texts]
    assert encoder.encode(pa.array([], pa.string())) == []
    assert encoder.by_chunk


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_plain_letters_need_only_the_model(name):
    letters = [chr(c) for c in [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)] if c not in (0xD7, 0xF7)]
    rng = np.random.default_rng(4)
    texts = [" ".join("".join(rng.choice(letters, rng.integers(1, 15))) for _ in range(50)) for _ in range(40)]
    encoder = Encoder(path(name))
    encoder._encode_separated = None
    for _ in range(2):  # the second time all words are known
        found = encoder.encode(pa.array(texts))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [direct(name, t, 0)[:-1] for t in texts]


def test_special_tokens_in_texts_and_other_tokenizers(tmp_path):
    text = "one<|endoftext|> two words"
    special = tokenizer_of("byte_bpe_50k.json").token_to_id("<|endoftext|>")
    assert special in direct("byte_bpe_50k.json", text, 9)  # not the ids of the marks that spell it
    other = Tokenizer.from_file(path("byte_bpe_50k.json"))
    other.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)  # tokens may span words
    other.save(str(tmp_path / "other.json"))
    encoder = Encoder(str(tmp_path / "other.json"))
    assert not encoder.by_chunk
    texts = [text, "of the of the", ""]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == [
        other.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files(spark, docs, tmp_path):
    write_tokens(docs, str(tmp_path / "t"), path("byte_bpe_50k.json"), 0)
    rows = sorted(read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 2, 3, 5, 6, 7]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    got = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert got == sorted((i or 0, direct("byte_bpe_50k.json", t, 0)) for i, t in TEXTS)
    write_tokens(docs.limit(0), str(tmp_path / "none"), path("byte_bpe_50k.json"), 0)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_blocks_decode_from_any_checkpoint():
    symbols = np.random.default_rng(2).zipf(1.3, 3 * CHECKPOINT_STEPS * LANES + 77) % 1000
    table = frequency_table(np.bincount(symbols))
    block = encode(symbols, table)
    for k in range(4):
        assert (decode(block, len(symbols), table, k) == symbols[k * CHECKPOINT_STEPS * LANES:]).all()


def test_packing(docs):
    pieces, sequences = defaultdict(list), defaultdict(list)
    rows = pack_documents(docs, path("word_bpe_49k.json"), 1, capacity=100).collect()
    for r in rows:
        pieces[r.doc_id, r.doc_tokens].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    got = sorted((i or 0, [t for _, ids in sorted(p) for t in ids]) for (i, _), p in pieces.items())
    assert got == sorted((i or 0, direct("word_bpe_49k.json", t, 1)) for i, t in TEXTS)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert pack_documents(docs.limit(0), path("word_bpe_49k.json"), 1).count() == 0


def test_shards(spark, docs, tmp_path):
    many = spark.range(4000).selectExpr("id as doc_id", "repeat('y', cast(id % 700 as int)) as text", "'x' as score", "1 as shard")
    slotted = sharding.with_slots(docs.unionByName(many))
    folder = str(tmp_path / "map")
    assert [sharding.rebalance(slotted, folder, 8) for _ in range(2)] == [1, 2]
    places = defaultdict(list)
    for r in sharding.place(slotted, folder, 2).collect():
        places[r.shard].append((r.slot, r.size))
    sizes = [sum(size for _, size in p) for p in places.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.2 * max(sizes)  # one text of 39,000 bytes is in one shard
    assert all(sorted(slot for slot, _ in p) == list(range(len(p))) for p in places.values())
    moved = [s for s, shard in sharding.read_map(spark, folder, 2).items() if shard != s % 8]
    assert 0 < len(moved) < sharding.SLOTS // 4


def test_urls(spark):
    urls = [None, "", "no scheme/x", "HTTP://A.Example.NET?x", "http://a.net/en/1", "http://www.example.net/en/3#t",
            "http://badexample.com/de/1", "http://x.example.com/de/1", "http://buy-casino-pills.example.edu/bonus"]
    pages = spark.createDataFrame([(i, u, "h", i) for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, _features long")
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/")]
    model = url_filter.fit(url_filter.labelled_urls(spark))
    rows = sorted(url_filter.judge_urls(pages, rules, model).collect(), key=lambda r: r.page_id)
    assert [r.rule for r in rows] == [None, None, None, None, "net/", "example.net/en/", None, "example.com/de/", None]
    assert [(r.host, r.path) for r in rows[:4]] == [("", "")] * 3 + [("a.example.net", "")]
    assert [rows[k].verdict for k in (0, 1, 2, 4, 5, 7, 8)] == ["allow"] * 3 + ["block", "allow", "block", "block"]
    assert [r._features for r in rows] == list(range(len(urls)))
    assert url_filter.judge_urls(pages.limit(0), rules, model).count() == 0


def test_urls_of_unseen_hosts(spark):
    """Host names that the built-in table does not have, a tenth of them wrong at most."""
    blocked = ["casino-win", "free-bets", "ads-track", "spam-farm", "cheap-pills", "adult-x", "poker-night", "online-casino"]
    allowed = ["best-recipes", "riverside-school", "tionble", "theron", "city-museum", "open-courses", "bird-watching", "mountain-huts"]
    rows = [(f"https://{sub}{name}.example.edu/en/{k}", "block" if name in blocked else "allow")
            for k, name in enumerate(blocked + allowed) for sub in ("", "m.", "www.")]
    known = {r.url.split("/")[2].removesuffix(".example") for r in url_filter.labelled_urls(spark).collect() if r.url}
    assert not known & {*blocked, *allowed}
    model = url_filter.fit(url_filter.labelled_urls(spark))
    found = url_filter.judge_urls(spark.createDataFrame(rows, "url string, expected string"), [], model).collect()
    assert sum(r.verdict != r.expected for r in found) <= len(rows) // 10


def test_quality_on_held_out_texts(spark, docs):
    r = random.Random(5)
    rows = []
    for i in range(400):
        text = [" ".join(r.choice("the river runs past old mills and quiet towns".split()) for _ in range(60)) for _ in range(4)]
        if i % 4 == 0:
            text[r.randrange(4)] = "$$$ BUY!! NOW!! ### " * 15  # made-up junk in one passage
        rows.append((i, "\n".join(text), int(i % 4 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train(table.drop("quality"), table.filter("doc_id < 300").select("doc_id", "quality"))
    scored = quality_classifier.score(table.filter("doc_id >= 300"), model).collect()
    assert sum((x.score >= 0.3) == x.quality for x in scored) >= 95
    assert all(0 <= x.score <= 1 for x in quality_classifier.score(docs, model).collect())
    blank = quality_classifier.train(docs, table.select("doc_id", "quality").limit(0))
    assert {x.score for x in quality_classifier.score(docs, blank).collect()} == {0.5}
