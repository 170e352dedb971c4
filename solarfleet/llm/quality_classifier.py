"""Text quality by attention-based multiple-instance learning.

A text is a bag of passages, and only the bag has a label. Every passage is encoded; gated
attention learns which passages decide; and the passages' weighted mean is scored. So one
page of junk inside a long text can count for more than its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from solarfleet.llm.text import WHITE_SPACE, find_words, text_slices, utf8

PASSAGE_WORDS = 64
HASHED = 64
_SIGNS = b"#*$%&|<>!"
_CLASSES = np.full(256, 4, dtype=np.int64)  # other ASCII characters
_CLASSES[0x80:] = 3
_CLASSES[list(range(0x30, 0x3A))] = 2
_CLASSES[list(range(0x61, 0x7B))] = 0
_CLASSES[list(range(0x41, 0x5B))] = 1
_CLASSES[list(_SIGNS)] = np.arange(5, 5 + len(_SIGNS))
_N_CLASSES = 5 + len(_SIGNS)
WIDTH = _N_CLASSES + HASHED + 3


class Model(NamedTuple):
    """Weights: an encoder, the two gates and the scores of attention, and the output."""

    encode: np.ndarray  # (WIDTH + 1, hidden); the last row is added
    tanh_gate: np.ndarray  # (hidden, gates)
    sigmoid_gate: np.ndarray
    attend: np.ndarray  # (gates,)
    output: np.ndarray  # (hidden + 1,)


def train(docs: DataFrame, labels: DataFrame, column: str = "quality", max_documents: int = 4000,
          rounds: int = 300) -> Model:
    """Fit a model to at most ``max_documents`` labelled documents, picked by a hash of the doc_id.

    Only the encoded passages of these documents come to the driver. Labels other than 0 and
    1, NULLs and labels of unknown documents are passed over; of several labels of a
    doc_id the smallest counts. Without any labels the model scores every text 0.5.
    """
    chosen = (labels.filter(F.col(column).isin(0, 1)).groupBy("doc_id").agg(F.min(column).alias("_label"))
              .filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("_label", "text").mapInArrow(
        _encoded, "label int, passages binary").toPandas()
    bags = [np.frombuffer(x, dtype=np.float32).reshape(-1, WIDTH) for x in rows["passages"]]
    return fit(bags, rows["label"].to_numpy(dtype=np.float64), rounds)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher where label 1 is likelier, replacing a column of that name.

    NULL and empty texts count as one empty passage.
    """
    docs = docs.drop("score")
    schema = StructType([*docs.schema]).add("score", DoubleType())
    return docs.mapInArrow(lambda batches: _scored(batches, model, to_arrow_schema(schema)), schema)


def _encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        passages, first = encode_passages(utf8(batch.column("text")))
        bags = [passages[a:b].tobytes() for a, b in zip(first, first[1:])]
        yield pa.record_batch({"label": batch.column("_label").cast(pa.int32()), "passages": pa.array(bags, pa.binary())})


def _scored(batches: Iterable[pa.RecordBatch], model: Model, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        scores = _forward(model, *encode_passages(utf8(batch.column("text"))))[-1]
        yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], schema=schema)


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of 64 words; text ``i`` has the passages ``first[i]:first[i + 1]``.

    These are the shares of character classes, of words in hashed groups, of words equal to
    the word before and of words that stand earlier in the passage, and the word length.
    """
    words = find_words(texts, WHITE_SPACE, lower=False)
    n_words = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-n_words // PASSAGE_WORDS)))])
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], n_words)
    passage = np.repeat(first[:-1], n_words) + place // PASSAGE_WORDS
    n = first[-1]
    size = np.maximum(np.bincount(passage, minlength=n), 1)
    lengths = words.ends - words.starts
    letters = np.maximum(np.bincount(passage, weights=lengths, minlength=n), 1)

    kinds = _CLASSES[words.joined[np.repeat(words.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]]
    classes = np.bincount(np.repeat(passage, lengths) * _N_CLASSES + kinds, minlength=n * _N_CLASSES)
    groups = np.bincount(passage * HASHED + (words.hashes % np.uint64(HASHED)).view(np.int64), minlength=n * HASHED)
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (place[1:] > 0)
    order = np.lexsort((words.hashes, passage))
    known = np.zeros(len(order), dtype=bool)
    known[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    features = np.column_stack([
        classes.reshape(n, -1) / letters[:, None], groups.reshape(n, -1) / size[:, None],
        np.bincount(passage, weights=again, minlength=n) / size,
        np.bincount(passage[order], weights=known, minlength=n) / size, letters / size / 16])
    return features.astype(np.float32), first


def _forward(model: Model, passages: np.ndarray, first: np.ndarray) -> tuple:
    hidden = np.tanh(passages @ model.encode[:-1] + model.encode[-1])
    tanh, sigmoid = np.tanh(hidden @ model.tanh_gate), _sigmoid(hidden @ model.sigmoid_gate)
    logits = (tanh * sigmoid) @ model.attend
    sizes = np.diff(first)
    weights = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first[:-1]), sizes))
    weights /= np.repeat(np.add.reduceat(weights, first[:-1]), sizes)
    bags = np.add.reduceat(weights[:, None] * hidden, first[:-1])
    return hidden, tanh, sigmoid, weights, bags, _sigmoid(bags @ model.output[:-1] + model.output[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(bags: list[np.ndarray], labels: np.ndarray, rounds: int, hidden: int = 16, gates: int = 8) -> Model:
    """Minimise the log loss over all bags with Adam."""
    random = np.random.default_rng(7)
    shapes = ((WIDTH + 1, hidden), (hidden, gates), (hidden, gates), (gates,), (hidden + 1,))
    model = Model(*(random.normal(0, shape[0] ** -0.5, shape) for shape in shapes))
    if not bags:
        return model._replace(output=np.zeros(hidden + 1))
    passages = np.concatenate(bags)
    first = np.concatenate([[0], np.cumsum([len(bag) for bag in bags])])
    means, squares = ([np.zeros(shape) for shape in shapes] for _ in range(2))
    for t in range(1, rounds + 1):
        gradients = _gradients(model, passages, first, labels)
        for i, g in enumerate(gradients):
            g += 1e-4 * model[i]
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.999 * squares[i] + 0.001 * g * g
        model = Model(*(w - 0.02 * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.999 ** t)) + 1e-8)
                        for w, m, s in zip(model, means, squares)))
    return model


def _gradients(model: Model, passages: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    hidden, tanh, sigmoid, weights, bags, scores = _forward(model, passages, first)
    sizes = np.diff(first)
    error = (scores - labels) / len(labels)
    of_bag = np.repeat(error[:, None] * model.output[:-1], sizes, axis=0)
    agreement = (of_bag * hidden).sum(axis=1)
    mean = np.repeat(np.add.reduceat(weights * agreement, first[:-1]), sizes)
    of_logit = (weights * (agreement - mean))[:, None]
    of_tanh = of_logit * model.attend * sigmoid * (1 - tanh ** 2)
    of_sigmoid = of_logit * model.attend * tanh * sigmoid * (1 - sigmoid)
    of_hidden = weights[:, None] * of_bag + of_tanh @ model.tanh_gate.T + of_sigmoid @ model.sigmoid_gate.T
    of_hidden *= 1 - hidden ** 2
    return [np.vstack([passages.T @ of_hidden, of_hidden.sum(axis=0)]), hidden.T @ of_tanh, hidden.T @ of_sigmoid,
            (of_logit * tanh * sigmoid).sum(axis=0), np.append(bags.T @ error, error.sum())]
