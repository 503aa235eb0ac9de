"""Secrets in texts: fixed patterns, and a character network for the rest.

Three patterns find assignments, access keys and hexadecimal keys.  Every
further run of key-like characters is a candidate, which a small convolutional
network judges by its characters and those around it.  The network is trained
on labelled findings: those of the corpus and made-up ones of known kinds.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from fleetpay.llm.labelled import SAMPLE_CHARS, spread

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])(?=[A-Za-z+/_=.-]*[0-9])[A-Za-z0-9+/_=.-]{16,}")
# Formats of keys: by their beginning, or a long run of digits and letters of both cases.
_KEY_LIKE = re.compile(
    r"(?:gh[a-z]_|github_pat_|[a-z]{2}_(?:live|test)_|xox[a-z]-|AIza|eyJ)[A-Za-z0-9+/_.=-]{16,}"
    r"|(?:.*[_.=-])?(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{16,}(?:[_.=-].*)?")
KINDS = ("assign", "access", "hex", "learned")
SAMPLE_ROWS = 4_000
BEFORE, AFTER = 20, 8
WIDTH, FILTERS = 5, 24
CHARS = 96
RECALL = 0.98
Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of what the patterns find, kinds by their place in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def candidates(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Runs of 16 or more key-like characters with a digit, clear of ``spans``."""
    starts = [start for start, _, _ in spans]
    # The furthest end of the first spans, for each number of them.
    ends = [0, *accumulate((end for _, _, end in spans), max)]
    runs = (m.span() for m in _CANDIDATE.finditer(text))
    return [(a, b) for a, b in runs if ends[bisect_left(starts, b)] <= a]


def _codes(text: str, start: int, end: int) -> np.ndarray:
    """Numbers for the characters of a candidate and, apart from those, of its surroundings."""
    low, high = max(0, start - BEFORE), end + AFTER
    points = np.frombuffer(text[low:high].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where((points >= 32) & (points < 127), points - 31, 0)
    codes[start - low:end - low] += CHARS
    return np.concatenate((codes, np.zeros(max(0, WIDTH - codes.size), np.int64)))


@dataclass(frozen=True)
class SecretModel:
    """Filters by place and character, output weights, calibration and threshold."""
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: float
    shift: float
    threshold: float

    def probability(self, rows: list[np.ndarray]) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        pooled, *_ = _convolve(rows, self.filters, self.bias)
        logit = pooled @ self.out[:-1] + self.out[-1]
        return 1 / (1 + np.exp(-np.clip(self.scale * logit + self.shift, -30, 30)))


def _convolve(rows: list[np.ndarray], filters: np.ndarray, bias: np.ndarray):
    """Largest response of each filter over each row, and where it is."""
    flat = np.concatenate(rows)
    sizes = np.array([r.size for r in rows])
    ends = np.cumsum(sizes)
    n = flat.size - WIDTH + 1
    response = sum(filters[k, flat[k:k + n]] for k in range(WIDTH)) + bias
    where = np.zeros((len(rows), FILTERS), np.int64)
    for i, (a, b) in enumerate(zip(ends - sizes, ends)):
        where[i] = a + response[a:b - WIDTH + 1].argmax(axis=0)
    best = response[where, np.arange(FILTERS)]
    return np.maximum(best, 0), where, flat


def fit(positive: list[np.ndarray], formats: list[int], negative: list[np.ndarray], steps: int = 400, rate: float = 0.01) -> SecretModel:
    """Train on two thirds of the labelled candidates.  The rest calibrates the
    probability and sets the threshold: the highest that still finds 98 of 100
    secrets of each of the ``formats``, which are given for every positive."""
    rng = np.random.default_rng(11)
    rows = positive + negative
    y = np.repeat([1.0, 0.0], [len(positive), len(negative)])
    order = rng.permutation(len(rows))
    learn, held = order[len(rows) // 3:], order[:len(rows) // 3]
    w = [rng.normal(0, 0.1, (WIDTH, 2 * CHARS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, FILTERS + 1)]
    m, v = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, steps + 1):
        picked = rng.choice(learn, 256)
        pooled, where, flat = _convolve([rows[k] for k in picked], w[0], w[1])
        p = 1 / (1 + np.exp(-np.clip(pooled @ w[2][:-1] + w[2][-1], -30, 30)))
        error = (p - y[picked]) / picked.size
        back = error[:, None] * w[2][:-1] * (pooled > 0)
        filters = np.zeros_like(w[0])
        for k in range(WIDTH):
            np.add.at(filters[k], (flat[where + k], np.arange(FILTERS)), back)
        grads = (filters, back.sum(axis=0), np.append(pooled.T @ error, error.sum()))
        for k, grad in enumerate(grads):
            m[k], v[k] = 0.9 * m[k] + 0.1 * grad, 0.99 * v[k] + 0.01 * grad * grad
            w[k] = w[k] - rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)
    raw = SecretModel(*w, 1.0, 0.0, 0.5)
    pooled, *_ = _convolve([rows[k] for k in held], *w[:2])
    logit, truth = pooled @ w[2][:-1] + w[2][-1], y[held]
    # Platt scaling by gradient steps, with targets drawn in from 0 and 1.
    target = np.where(truth == 1, (truth.sum() + 1) / (truth.sum() + 2), 1 / ((1 - truth).sum() + 2))
    scale, shift = 1.0, 0.0
    for _ in range(500):
        gap = 1 / (1 + np.exp(-np.clip(scale * logit + shift, -30, 30))) - target
        scale, shift = scale - 0.05 * float((gap * logit).mean()), shift - 0.05 * float(gap.mean())
    scores = SecretModel(*w, scale, shift, 0.5).probability([rows[k] for k in held])
    form = np.array(formats + [-1] * len(negative))[held]
    threshold = min((float(np.quantile(scores[form == k], 1 - RECALL, method="lower")) for k in np.unique(form[truth == 1])), default=1.0)
    return SecretModel(raw.filters, raw.bias, raw.out, scale, shift, threshold)


def made_up_findings(texts: list[str], n: int) -> tuple[list[np.ndarray], list[int], list[np.ndarray]]:
    """``n`` made-up keys of common formats, the number of each one's format, and
    as many strings that only look like keys, each set into a text of the corpus."""
    rng = np.random.default_rng(5)
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    some = lambda alphabet, size: "".join(rng.choice(list(alphabet), size))
    word = lambda: some(lower, int(rng.integers(3, 9)))
    keys = [
        lambda: "ghp_" + some(digits + lower + upper, 36),
        lambda: "sk_live_" + some(digits + lower + upper, 24),
        lambda: f"xoxb-{some(digits, 12)}-{some(digits + lower + upper, 24)}",
        lambda: "AIza" + some(digits + lower + upper + "_-", 35),
        lambda: word() + rng.choice(["_", "-"]) + some(digits + lower + upper, int(rng.integers(20, 48))),
        lambda: ".".join(("eyJ" + some(digits + lower + upper, 33), "eyJ" + some(digits + lower + upper, 60), some(digits + lower + upper + "_-", 43))),
        lambda: some(digits + lower + upper + "+/", int(rng.integers(24, 64))) + rng.choice(["", "=", "=="]),
        lambda: some(digits + lower + upper, int(rng.integers(20, 48)))]
    others = [
        lambda: some(digits, int(rng.integers(16, 24))),
        lambda: "-".join(some(digits, 4) for _ in range(4)),
        lambda: f"{word()}{word()}{word()}.{some(digits, 2)}",
        lambda: f"mail{some(digits, 1)}.{word()}{word()}.com",
        lambda: f"/{word()}/{word()}-{word()}/{some(digits, 4)}/",
        lambda: f"20{some(digits, 2)}-{some('01', 2)}-{some('012', 2)}_{word()}_{word()}.txt",
        lambda: f"{word()}-{word()}-{word()}-{some(digits, 3)}",
        lambda: ".".join(some(digits, 3) for _ in range(5)),
        lambda: f"{word().upper()}_{word().upper()}_{some(digits, 2)}_{word().upper()}"]

    def placed(value: str) -> np.ndarray:
        text = texts[rng.integers(len(texts))]
        at = int(rng.integers(len(text) + 1))
        at = text.rfind(" ", 0, at) + 1
        return _codes(text[:at] + value + " " + text[at:at + AFTER], at, at + len(value))

    make = lambda kinds: [placed(str(kinds[k % len(kinds)]())) for k in range(n)]
    return make(keys), [k % len(keys) for k in range(n)], make(others)


def learn(docs: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS, made_up: int = 3_000) -> SecretModel:
    """Fit the network on candidates of at most ``rows`` documents with at most
    ``chars`` characters each, and on ``made_up`` made-up findings of either
    label.  What the patterns find counts as secret, other candidates of the
    sample do not, except that those in the format of a key are left out: they
    may be real ones."""
    short = docs.select("doc_id", "text").where(F.length("text").between(1, chars))
    # Only ids are ranked, so tasks do not send their texts to the driver.
    ids = spread(short.select("doc_id").where("doc_id is not null").distinct(), rows)
    sample = short.join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
    texts = sorted(r["text"] for r in sample.select("text").collect()) or [" "]
    positive, formats, negative = made_up_findings(texts, made_up)
    for text in texts:
        spans = pattern_spans(text)
        positive += [_codes(text, start, end) for start, kind, end in spans if kind]
        negative += [_codes(text, a, b) for a, b in candidates(text, spans) if not _KEY_LIKE.fullmatch(text, a, b)]
    # Access keys and hexadecimal keys of the corpus count as one more format.
    formats += [-2] * (len(positive) - len(formats))
    return fit(positive, formats, negative)


def find(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_learned`` for
    every row of ``docs``.

    ``spans`` lists the findings as ``kind:start:end`` in code points, end
    exclusive, by start and then kind; ``base_sha256`` is the digest of the
    same list with only the findings of the patterns.  Whole texts are
    searched; null and empty texts have no findings.  Repeated rows give
    repeated results; columns other than ``doc_id`` and ``text`` are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                text = text or ""
                base = pattern_spans(text)
                more = candidates(text, base)
                if more:
                    found = model.probability([_codes(text, *c) for c in more]) >= model.threshold
                    more = [(a, 3, b) for (a, b), is_secret in zip(more, found) if is_secret]
                listed = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                out.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(sorted(base + more)), len(more)))
            frame = pd.DataFrame(out, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_learned"])
            frame.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield frame

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_learned bigint")
