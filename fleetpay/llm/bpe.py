"""Byte-pair encoding by speculation and verification.

Merging a word pair by pair is slow.  Here a greedy longest match proposes the
tokens of a word, a vectorised check tests every adjacent pair of proposed
tokens, and only words with a failing pair are merged exactly.

Why pairs suffice: merges run in rank order, and a merged token always ranks
after its parts, so a piece exists at a token's edge from its own rank until
the rank of the piece that absorbs it.  A proposal differs from the exact
result only if some merge would have joined two pieces across the edge between
two neighbours while both existed.
"""

from __future__ import annotations

import functools
import hashlib
import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

KEPT_WORDS = 300_000
LEARNED_TOGETHER = 200_000
_NEVER = 1 << 60


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is printable in Latin-1, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(spare)) for b in range(256)}


class WordTokenizer:
    """A lower-casing word tokenizer read from a ``tokenizers`` file: its
    vocabulary, ranked merges, split pattern and added tokens."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.letters = byte_letters()
        names = {i: t for t, i in {**self.vocab, **self.added}.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.longest = max(map(len, self.vocab))
        size = len(self.names)
        self.rank, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {}
        for k, (a, b) in enumerate(pairs):
            a_id, b_id, whole = self.vocab[a], self.vocab[b], self.vocab[a + b]
            self.merges[a_id, b_id] = (k, whole)
            self.rank[whole], self.left[whole], self.right[whole] = k, a_id, b_id
        codes = np.array([a * size + b for a, b in self.merges], np.int64)
        self.codes = np.sort(codes)
        self.code_rank = np.array([r for r, _ in self.merges.values()], np.int64)[np.argsort(codes)]
        self.sound: dict[int, bool] = {}
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Exact merging: always the pair of least rank, leftmost first.

        Pairs wait in a heap; one whose symbols have changed since is skipped.  A
        merged symbol stays at the place of its left part."""
        symbols, merges, n = list(symbols), self.merges, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [(merges[p][0], k, *p) for k, p in enumerate(zip(symbols, symbols[1:])) if p in merges]
        heapify(waiting)
        while waiting:
            _, k, left, right = heappop(waiting)
            gone = after[k]
            if symbols[k] != left or gone == n or symbols[gone] != right:
                continue
            symbols[k], symbols[gone], after[k] = merges[left, right][1], None, after[gone]
            if after[k] < n:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if 0 <= a and b < n and (symbols[a], symbols[b]) in merges:
                    heappush(waiting, (merges[symbols[a], symbols[b]][0], a, symbols[a], symbols[b]))
        return [x for x in symbols if x is not None]

    def base(self, word: str) -> list[int]:
        """Single-character symbols of a word; the last one carries the word end."""
        return [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]

    def propose(self, word: str) -> list[int]:
        """Greedy longest match from the left."""
        vocab, tokens, at, size = self.vocab, [], 0, len(word)
        while at < size:
            token = vocab.get(word[at:] + self.end) if size - at <= self.longest else None
            if token is not None:
                tokens.append(token)
                break
            stop = min(size - 1, at + self.longest)
            while word[at:stop] not in vocab:
                stop -= 1
            tokens.append(vocab[word[at:stop]])
            at = stop
        return tokens

    def _is_sound(self, token: int) -> bool:
        """Whether exact merging of the token's own characters gives the token."""
        if token not in self.sound:
            parts = [token]
            while any(self.rank[p] >= 0 for p in parts):
                parts = [x for p in parts for x in ((int(self.left[p]), int(self.right[p])) if self.rank[p] >= 0 else (p,))]
            self.sound[token] = self.merge(parts) == [token]
        return self.sound[token]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbouring tokens, whether no merge joins pieces
        across the edge between them.  Walks back in time from the whole
        tokens to their edge characters."""
        a, b = a.astype(np.int64), b.astype(np.int64)
        gone_a, gone_b = np.full(a.size, _NEVER), np.full(a.size, _NEVER)
        good, live = np.ones(a.size, bool), np.arange(a.size)
        while live.size:
            x, y = a[live], b[live]
            code = x * len(self.names) + y
            at = np.minimum(np.searchsorted(self.codes, code), self.codes.size - 1)
            crossing = np.where(self.codes[at] == code, self.code_rank[at], _NEVER)
            # Of equal merges the left one runs first.
            bad = (crossing < gone_a[live]) & (crossing <= gone_b[live]) & (crossing < _NEVER)
            good[live[bad]] = False
            last_a = self.rank[x] > self.rank[y]
            open_ = ~bad & (np.maximum(self.rank[x], self.rank[y]) >= 0)
            i, j = live[open_ & last_a], live[open_ & ~last_a]
            gone_a[i], a[i] = self.rank[a[i]], self.right[a[i]]
            gone_b[j], b[j] = self.rank[b[j]], self.left[b[j]]
            live = live[open_]
        return good

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet."""
        if not words:
            return
        spelled = [w.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters) for w in words]
        proposed = [self.propose(w) for w in spelled]
        sizes = np.array([len(p) for p in proposed])
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inner] * len(self.names) + flat[inner + 1], return_inverse=True)
        fails = np.zeros(len(words), bool)
        fails[owner[inner[~self.compatible(pairs // len(self.names), pairs % len(self.names))[which]]]] = True
        used, which = np.unique(flat, return_inverse=True)
        fails[owner[~np.array([self._is_sound(int(t)) for t in used], bool)[which]]] = True
        packed, ends, names = flat.astype("<u4").tobytes(), np.cumsum(sizes).tolist(), self.names
        start = 0
        for k, (word, stop) in enumerate(zip(words, ends)):
            if fails[k]:
                ids = self.merge(self.base(spelled[k]))
                self.known[word] = (np.array(ids, "<u4").tobytes(), " ".join([names[t] for t in ids]))
            else:
                self.known[word] = (packed[4 * start:4 * stop], " ".join([names[t] for t in proposed[k]]))
            start = stop

    def split(self, text: str) -> list[str]:
        """Words of a text, with added tokens as words of their own."""
        # Each character is lowered by itself: no final form of sigma.
        lower = lambda t: unicodedata.normalize("NFC", t).replace("Σ", "σ").lower()
        if not any(m in text for m in self.added):
            return self.words.findall(lower(text))
        parts = self.marks.split(text)
        return [w for p in parts for w in ([p] if p in self.added else self.words.findall(lower(p)))]

    def encode_batch(self, texts: list[str | None]) -> Iterator[tuple[bytes, str]]:
        """Ids as little-endian unsigned 32-bit integers, and the decoded text:
        the names of the tokens joined by a space."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.split(text or ""))
            size += len(waiting[-1])
            if size >= LEARNED_TOGETHER:
                yield from self._encode_words(waiting)
                waiting, size = [], 0
        yield from self._encode_words(waiting)

    def _encode_words(self, texts: list[list[str]]) -> Iterator[tuple[bytes, str]]:
        seen = dict.fromkeys(w for words in texts for w in words)
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        self.known.update({w: (np.array([i], "<u4").tobytes(), w) for w, i in self.added.items()})
        self.learn([w for w in seen if w not in self.known])
        for words in texts:
            found = [self.known[w] for w in words]
            yield b"".join([f[0] for f in found]), " ".join([f[1] for f in found])


@functools.lru_cache(2)
def _tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(spec)


def read_spec(spark: SparkSession, path: str) -> str:
    """The tokenizer file at ``path``, a local file or one in any store Spark reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode(docs: DataFrame, spec: str, also: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of
    ``docs``; ``also`` may name ``ids`` and ``decoded`` to return them too.

    ``spec`` is the text of the tokenizer file (``read_spec``).  Whole texts
    are encoded; null and empty texts have no tokens.  Repeated rows give
    repeated results; a null ``doc_id`` stays null; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            rows = []
            for ids, decoded in tokenizer.encode_batch(list(batch["text"])):
                row = [len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()]
                rows.append(row + [np.frombuffer(ids, "<i4") if k == "ids" else decoded for k in also])
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", *also])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kinds = {"ids": "array<int>", "decoded": "string"}
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(run, schema + "".join(f", {k} {kinds[k]}" for k in also))
