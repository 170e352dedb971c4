"""Token ids of texts, through the tokenizers library."""

from __future__ import annotations

import functools
import json
import os
import re
import threading
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SLICE_BYTES = 4 << 20  # of text to encode at once: the more, the fewer chunks are looked up
KNOWN_WORDS = 300_000  # above which a worker forgets them; the memory for them stays below 80 MB
IDLE_SECONDS = 2  # after which it forgets them as well, as other operators need the memory

# How the tokenizers that never build a token over a chunk's border find words.
_LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LETTER, _MARK, _SPACE, _BEFORE_SPACE_END, _PLAIN = 1, 2, 4, 8, 16


def _kinds() -> bytes:
    """For every byte, flags of what it can be in a UTF-8 text."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] |= _LETTER | _PLAIN
    kinds[list(b".,;:!?#*$%&|\n")] |= _MARK
    kinds[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] |= _SPACE
    # Unicode's further white space has one of these as its last byte but one.
    kinds[[0xC2, 0x80, 0x81, 0x9A]] |= _BEFORE_SPACE_END
    # À to ÿ are 0xC3 and one of the others, but for the two signs among them.
    kinds[[0xC3, *range(0x80, 0xC0)]] |= _PLAIN
    kinds[[0x97, 0xB7]] &= ~np.uint8(_PLAIN)
    return kinds.tobytes()


def _alphabet() -> np.ndarray:
    """The character that stands for each byte in the words of byte-level models."""
    characters = np.arange(256, dtype="<u4")
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    characters[unprintable] = 256 + np.arange(len(unprintable))
    return characters


_KINDS = _kinds()
_ALPHABET = _alphabet()
_LOWER = np.arange(256)  # for the bytes of plain letters
_LOWER[[*range(ord("A"), ord("Z") + 1), *range(0x80, 0x9F)]] += 0x20


class Encoder:
    """Encodes texts as the tokenizer does, without the special tokens it may add around them.

    A chunk is a word with the single space before it, or marks after a word. Common kinds
    of tokenizers never build a token over such a border, so the ids of a text are those of
    its chunks in a row, and equal chunks are encoded once. A chunk of plain letters is a
    single word to these tokenizers and goes straight to their model, unless that word is
    known from earlier texts. Texts that spell out a special token, and all texts with
    tokenizers of another kind, are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        content = json.loads(self.tokenizer.to_str())
        self.by_chunk = _cuts_at_borders(content)
        self.letters = _letters(content) if self.by_chunk else None
        # A task has one core; the library's own threads would mostly wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = "|".join(re.escape(token.content) for token in added.values())
        # A token that stands for itself and leaves what is around it alone.
        plain = (i for i, t in added.items() if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized))
        self.separator = next(plain, None)
        self.known: dict[bytes, bytes] = {}
        self.idle = threading.Timer(0, self.forget)

    def forget(self) -> None:
        self.known = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; NULL is an empty text."""
        self.idle.cancel()
        texts = pc.fill_null(texts, "")
        if not self.by_chunk:
            return self._encode_whole(texts.to_pylist())
        result = self._encode_chunks(texts)
        if self.special:
            spelled = np.flatnonzero(pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False))
            for place, ids in zip(spelled, self._encode_whole(texts.take(pa.array(spelled)).to_pylist())):
                result[place] = ids
        self.idle = threading.Timer(IDLE_SECONDS, self.forget)
        self.idle.daemon = True
        self.idle.start()
        return result

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", encoding.ids).tobytes()
                for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_separated(self, chunks: list[str]) -> list[bytes]:
        """The same for many short texts, as one text with a special token between them."""
        if self.separator is None:
            return self._encode_whole(chunks)
        text = self.tokenizer.id_to_token(self.separator).join(chunks)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        cuts = np.flatnonzero(ids == self.separator)
        if len(cuts) != len(chunks) - 1:  # one of them spells out the special token
            return self._encode_whole(chunks)
        joined = ids.tobytes()
        starts, ends = 4 * np.append(0, cuts + 1), 4 * np.append(cuts, len(ids))
        return [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())]

    def _encode_chunks(self, texts: pa.Array) -> list[bytes]:
        joined, first = _joined(texts)
        begins = np.append(_borders(joined), False)
        begins[first[:-1]] = True
        starts = np.flatnonzero(begins[:-1])
        offsets = np.append(starts, len(joined))
        chunks = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(joined))
        coded = chunks.dictionary_encode()
        ids = pa.array(self._encode_different(coded.dictionary), pa.large_binary()).take(coded.indices)
        result, ends = _joined(ids)
        cuts = ends[np.searchsorted(starts, first)].tolist()
        result = memoryview(result)
        return [bytes(result[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _encode_different(self, chunks: pa.Array) -> list[bytes]:
        found: list[bytes] = [b""] * len(chunks)
        others = np.arange(len(chunks))
        if self.letters is not None and len(chunks):
            joined, first = _joined(chunks)
            spaced = joined[first[:-1]] == 0x20
            data = joined.tobytes()
            plain = np.frombuffer(data.translate(_KINDS), dtype=np.uint8) & _PLAIN == 0
            plain = np.add.reduceat(plain, first[:-1], dtype=np.int64) == spaced
            others = np.flatnonzero(~plain)
            places = np.flatnonzero(plain)
            starts = first[places] + (spaced[places] if self.letters[0x20] == 0 else 0)
            text = self.letters[joined].tobytes().decode("utf-32-le")
            if len(self.known) > KNOWN_WORDS:
                self.forget()
            known, tokenize = self.known, self.model.tokenize
            for place, start, end in zip(places.tolist(), starts.tolist(), first[places + 1].tolist()):
                word = data[start:end]
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = array("I", [token.id for token in tokenize(text[start:end])]).tobytes()
                found[place] = ids
        for at in range(0, len(others), 2_000):
            some = others[at:at + 2_000]
            for place, ids in zip(some.tolist(), self._encode_separated(chunks.take(pa.array(some)).to_pylist())):
                found[place] = ids
        return found


def _cuts_at_borders(tokenizer: dict) -> bool:
    """Whether a tokenizer, given as its file's content, is of a kind that cuts texts at all chunks' borders."""
    steps = tokenizer["pre_tokenizer"] or {"type": None}
    first = steps.get("pretokenizers", [steps])[0]
    normalizers = tokenizer["normalizer"] or {"normalizers": []}
    changes = {(n["type"], n.get("content")) for n in normalizers.get("normalizers", [normalizers])}
    if any(token["normalized"] for token in tokenizer["added_tokens"]):
        return False
    if first["type"] == "ByteLevel":
        return first["use_regex"] and not first["add_prefix_space"] and not changes
    return (first["type"] == "Split" and first["pattern"].get("Regex") == _LETTER_RUNS
            and changes <= {("NFC", None), ("Replace", " "), ("Lowercase", None)})


def _letters(tokenizer: dict) -> np.ndarray | None:
    """What the model of such a tokenizer reads for each byte of a plain word; 0 for a space that it
    never sees. None if more steps than the usual ones lie between text and model."""
    steps = tokenizer["pre_tokenizer"]
    if tokenizer["model"]["type"] != "BPE":
        return None
    if steps["type"] == "ByteLevel":
        return _ALPHABET
    split, *others = steps.get("pretokenizers", [steps])
    if (split["type"], split.get("behavior"), split.get("invert")) != ("Split", "Removed", True) or [
            (s["type"], s.get("use_regex"), s.get("add_prefix_space")) for s in others] != [("ByteLevel", False, False)]:
        return None
    normalizers = tokenizer["normalizer"] or {"normalizers": []}
    lower = any(n["type"] == "Lowercase" for n in normalizers.get("normalizers", [normalizers]))
    letters = _ALPHABET[_LOWER] if lower else _ALPHABET.copy()
    letters[0x20] = 0
    return letters


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or ids) in a row, and where each begins (and the last ends)."""
    texts = texts.cast(pa.large_binary())
    first = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    joined = np.frombuffer(data, dtype=np.uint8)[first[0]:first[-1]] if data else np.empty(0, dtype=np.uint8)
    return joined, first - first[0]


def _borders(joined: np.ndarray) -> np.ndarray:
    """Flags of the bytes that begin a chunk, wherever the texts begin."""
    padded = b"  " + joined.tobytes() + b" "
    second, before, here, _ = (np.frombuffer(padded, dtype=np.uint8)[n:n + len(joined)] for n in range(4))
    kinds = np.frombuffer(padded.translate(_KINDS), dtype=np.uint8)
    second_kind, before_kind, kind, next_kind = (kinds[n:n + len(joined)] for n in range(4))
    latin = (second == 0xC3) & (before >= 0x80) & (before_kind & _PLAIN != 0)
    spaced = (here == 0x20) & ((before_kind | next_kind) & _SPACE == 0) & (
        (before < 0x80) | (second_kind & _BEFORE_SPACE_END == 0))
    marked = (kind & _MARK != 0) & ((before_kind & _LETTER != 0) | latin)
    # One line break alone; several in a row are cut up differently before a word and at an end.
    broken = (before == 0x0A) & (second < 0x80) & (second_kind & _SPACE == 0) & (kind & _LETTER != 0)
    return spaced | marked | broken


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
