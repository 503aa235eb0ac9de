"""Toxic documents by multiple-instance learning over their sentences.

Only documents carry labels, so a sentence's probability is learned through
its document: a document is toxic if any sentence is, and the noisy-or
``1 - product(1 - p)`` of its sentences is fitted to the labels.  The fitted
sentence model then also locates the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fleetpay.llm.words import word_beginnings

# Words are known by their first bytes, so that endings and attached
# punctuation do not matter.
BEGINNINGS = (4, 5, 6, 8)
# Rarer features would only let the model learn its sample by heart.
LEAST_SHARE = 1 / 160
_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?\n"]] = True


@dataclass(frozen=True)
class SentenceModel:
    """Sorted feature hashes with their weights, and the bias of a sentence."""
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word's beginnings, the sentence of each word, and the
    byte offsets at which sentences start (and the text ends)."""
    raw, starts, hashes = word_beginnings(text, BEGINNINGS)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    ends = np.flatnonzero(_END[raw]) + 1
    bounds = np.unique(np.concatenate(([0], ends, [raw.size])))
    return hashes, np.searchsorted(bounds, starts, side="right") - 1, bounds


def _sentence_scores(model: SentenceModel, hashes: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    flat = hashes.ravel()
    at = np.minimum(np.searchsorted(model.features, flat), model.features.size - 1)
    hit = np.where(model.features[at] == flat, model.weights[at], 0.0).reshape(hashes.shape).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(np.bincount(sentence, hit, n) + model.bias, -30, 30)))


def fit(sample: pd.DataFrame, steps: int = 300, rate: float = 0.1, ridge: float = 1e-4) -> SentenceModel:
    """Fit the sentence model to ``text, y`` by gradient steps on the noisy-or
    likelihood.  A sample without both labels gives a model that scores low."""
    blank = SentenceModel(np.zeros(1, np.uint32), np.zeros(1), -12.0)
    if sample.empty or sample["y"].nunique() < 2:
        return blank
    hashes, doc, sentence, owner = [], [], [], []
    for k, text in enumerate(sample["text"]):
        h, s, _ = _sentences(text)
        if not s.size:
            continue
        used, s = np.unique(s, return_inverse=True)
        sentence.append(np.repeat((s + len(owner)).astype(np.int32), len(BEGINNINGS)))
        owner.extend([k] * used.size)
        hashes.append(h.ravel())
        doc.append(np.full(h.size, k, np.int32))
    if not hashes:
        return blank
    hashes, doc, sentence, owner = np.concatenate(hashes), np.concatenate(doc), np.concatenate(sentence), np.array(owner)
    y = sample["y"].to_numpy(float)
    # Features that enough documents of the sample hold, and far more often under one label than under the other.
    features, column = np.unique(hashes, return_inverse=True)
    pairs = np.unique(column * len(y) + doc)
    del hashes, doc
    seen, toxic = pairs // len(y), y[pairs % len(y)]
    one, all_ = np.bincount(seen, toxic, features.size), np.bincount(seen, minlength=features.size)
    lean = np.abs(np.log((one + 0.5) / (y.sum() + 1)) - np.log((all_ - one + 0.5) / ((1 - y).sum() + 1)))
    keep = (all_ >= max(3, len(y) * LEAST_SHARE)) & (lean > 1.5)
    if not keep.any():
        return blank
    place = np.cumsum(keep) - 1
    used = keep[column]
    column, sentence = place[column[used]], sentence[used]
    w, bias, m, v = np.zeros(int(keep.sum())), -5.0, 0.0, 0.0
    for step in range(1, steps + 1):
        z = np.clip(np.bincount(sentence, w[column], owner.size) + bias, -30, 30)
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        pull = np.where(y == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)[owner] * p / len(y)
        g = np.append(np.bincount(column, pull[sentence], w.size) + ridge * w / 10, pull.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return SentenceModel(features[keep], w, float(bias))


def score(docs: DataFrame, model: SentenceModel, at_least: float = 0.5) -> DataFrame:
    """``doc_id, score, sentences`` for every row of ``docs``: the noisy-or of
    its sentence scores, and the sentences that score ``at_least`` as
    ``(start, end, score)`` in code points, end exclusive.

    Whole texts are scored.  Null and empty texts have no sentence and score
    0.  Repeated rows give repeated results; a null ``doc_id`` stays null;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, found = [], []
            for text in batch["text"]:
                hashes, sentence, bounds = _sentences(text)
                p = _sentence_scores(model, hashes, sentence, bounds.size) if sentence.size else np.zeros(0)
                p[np.bincount(sentence, minlength=p.size) == 0] = 0
                scores.append(float(1 - np.exp(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())))
                worst = np.flatnonzero(p >= at_least)
                raw = text.encode("utf-8", "surrogatepass") if worst.size else b""
                chars = lambda k: len(raw[:k].decode("utf-8", "surrogatepass"))
                found.append([(chars(bounds[k]), chars(bounds[k + 1]), float(p[k])) for k in worst])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "sentences": found})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, score double, sentences array<struct<start:bigint,end:bigint,score:double>>")
