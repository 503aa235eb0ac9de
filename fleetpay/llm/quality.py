"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded, a gated attention
``softmax(u . (tanh(V h) * sigmoid(W h)))`` learned from the document labels
weighs the passages, and the weighted sum of their encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpay.llm.words import mix, word_hashes

PASSAGE_WORDS = 50
HIDDEN = 12
_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()?", "!", "#*$%&<>", "|", "\n")
_GROUP = np.full(256, len(_GROUPS), np.int64)
for _k, _chars in enumerate(_GROUPS):
    _GROUP[[ord(c) for c in _chars]] = _k
_GROUP[32] = len(_GROUPS) + 1
_KINDS = len(_GROUPS) + 2
FEATURES = _KINDS + 4


@dataclass(frozen=True)
class AttentionModel:
    """Scaling of the passage features and the weights of the network."""
    mean: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]


def passages(text: str | None) -> np.ndarray:
    """A row of features for each passage of 50 words: shares of character
    kinds, word length, and how far words and word pairs repeat in it.  An
    empty text is one passage of zeros."""
    words = word_hashes(text)
    if not words.size:
        return np.zeros((1, FEATURES))
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    ink = ~np.isin(raw, (9, 10, 11, 12, 13, 32))
    starts = np.flatnonzero(ink & ~np.concatenate(([False], ink[:-1])))
    first = starts[::PASSAGE_WORDS]
    n = first.size
    place = np.zeros(raw.size, np.int64)
    place[first[1:]] = 1
    kinds = np.bincount(np.cumsum(place) * _KINDS + _GROUP[raw], minlength=n * _KINDS).reshape(n, _KINDS)
    passage = np.arange(words.size) // PASSAGE_WORDS
    count = np.bincount(passage, minlength=n)
    size = kinds.sum(axis=1)

    def distinct(values: np.ndarray) -> np.ndarray:
        seen = np.unique(mix(values + passage[:values.size].astype(np.uint64)), return_index=True)[1]
        return np.bincount(passage[seen], minlength=n)

    after = np.concatenate((words[1:], words[:1]))
    return np.column_stack((kinds / size[:, None], size / count / 10, distinct(words) / count,
                            distinct(words * np.uint64(3) + after) / count, np.log1p(count) / 4))


def _forward(x: np.ndarray, bag: np.ndarray, bags: int, w: tuple[np.ndarray, ...]):
    a, v, g, u, c = w
    h = np.tanh(x @ a[:-1] + a[-1])
    t, s = np.tanh(h @ v), 1 / (1 + np.exp(-(h @ g)))
    e = np.exp(np.clip((t * s) @ u, -20, 20))
    weight = e / np.bincount(bag, e, bags)[bag]
    z = np.zeros((bags, h.shape[1]))
    np.add.at(z, bag, h * weight[:, None])
    p = 1 / (1 + np.exp(-np.clip(z @ c[:-1] + c[-1], -30, 30)))
    return h, t, s, weight, z, p


def fit(sample: pd.DataFrame, steps: int = 400, rate: float = 0.02) -> AttentionModel:
    """Fit the network to ``text, y``; both labels weigh the same in total.  A
    sample without both labels gives a model that scores every text 0.5."""
    rng = np.random.default_rng(7)
    shapes = ((FEATURES + 1, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,))
    w = [rng.normal(0, 0.3, s) for s in shapes]
    if sample.empty or sample["y"].nunique() < 2:
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), tuple(np.zeros(s) for s in shapes))
    bags = [passages(t) for t in sample["text"]]
    x, bag = np.concatenate(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x, y = np.clip((x - mean) / spread, -8, 8), sample["y"].to_numpy(float)
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    m, q = [np.zeros_like(k) for k in w], [np.zeros_like(k) for k in w]
    for step in range(1, steps + 1):
        a, v, g, u, c = w
        h, t, s, weight, z, p = _forward(x, bag, len(y), tuple(w))
        out = (p - y) * share
        dz = (out[:, None] * c[:-1])[bag]
        gain = (dz * h).sum(axis=1)
        score = weight * (gain - np.bincount(bag, weight * gain, len(y))[bag])
        dt, ds = score[:, None] * u * s * (1 - t * t), score[:, None] * u * t * s * (1 - s)
        dh = (dz * weight[:, None] + dt @ v.T + ds @ g.T) * (1 - h * h)
        grads = (np.vstack((x.T @ dh, dh.sum(axis=0))), h.T @ dt, h.T @ ds, (t * s).T @ score, np.append(z.T @ out, out.sum()))
        for k, grad in enumerate(grads):
            grad = grad + 1e-4 * w[k]
            m[k], q[k] = 0.9 * m[k] + 0.1 * grad, 0.99 * q[k] + 0.01 * grad * grad
            w[k] = w[k] - rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(q[k] / (1 - 0.99 ** step)) + 1e-8)
    return AttentionModel(mean, spread, tuple(w))


def _judged(model: AttentionModel, text: str | None) -> tuple[float, int, float]:
    """Score of a text, the passage that weighed most, and its attention."""
    x = np.clip((passages(text) - model.mean) / model.spread, -8, 8)
    *_, weight, _, p = _forward(x, np.zeros(len(x), np.int64), 1, model.weights)
    return float(p[0]), int(weight.argmax()), float(weight.max())


def without_poor(docs: DataFrame, model: AttentionModel, at_least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores ``at_least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([_judged(model, t)[0] >= at_least for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score, passage, attention`` for every row of ``docs``: the
    probability of good quality, and the passage (of 50 words, from 0) that
    weighed most with its share of the attention.

    Whole texts are scored; null and empty texts count as one empty passage.
    Repeated rows give repeated results; a null ``doc_id`` stays null; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_judged(model, text) for text in batch["text"]]
            yield pd.DataFrame(rows, columns=["score", "passage", "attention"]).assign(doc_id=batch["doc_id"].to_numpy())[
                ["doc_id", "score", "passage", "attention"]]

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, score double, passage bigint, attention double")
