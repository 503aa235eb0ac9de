"""Training documents that contain benchmark items, whole, edited or paraphrased.

The rarest words of an item, by their count in all documents, seed the search.
A copy that aligns well enough keeps a known share of the item's words, so of one
seed more than it can lose, one must be left, whatever was edited.  Where enough
seeds of an item lie close together in a document, Smith-Waterman alignment of
their words scores the passage: changed, dropped and added words only lower it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetpay.llm.words import word_hashes

# Seeds that a copy must keep at least, where the item has as many words.
KEPT_SEEDS = 3
BLOCK_WORDS = 1_000_000
MATCH, MISMATCH, GAP = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman local alignment of two word sequences: the score as a
    share of a full match of ``item``, and the aligned stretch of ``passage``
    (first word, and last word exclusive)."""
    best, end, row, start = 0, (0, 0), np.zeros(passage.size + 1, np.int64), np.arange(passage.size + 1)
    steps = np.arange(passage.size + 1)
    for word in item:
        straight = np.concatenate(([0], row[:-1] + np.where(passage == word, MATCH, MISMATCH)))
        down = row + GAP
        new = np.maximum(np.maximum(straight, down), 0)
        begun = np.where(new == 0, steps, np.where(straight >= down, np.concatenate(([0], start[:-1])), start))
        # A gap along the passage: the best earlier cell less its distance.
        level = new - GAP * steps
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == top, steps, 0))
        row, start = top + GAP * steps, begun[source]
        k = int(row.argmax())
        if row[k] > best:
            best, end = int(row[k]), (int(start[k]), k)
    return best / (MATCH * max(1, item.size)), *end


@dataclass(frozen=True)
class _Items:
    """Benchmark items with their seeds."""
    words: list[np.ndarray]
    at_least: float
    seeds: np.ndarray      # sorted distinct seed words
    first: np.ndarray      # of each seed in ``item``; one more for the end
    item: np.ndarray
    kept: np.ndarray       # seeds that a copy of each item keeps
    reach: np.ndarray      # words that a copy of each item spans at most

    @staticmethod
    def of(words: list[np.ndarray], at_least: float, counts: dict[int, int]) -> "_Items":
        # An alignment matches at least this share of the words; each change,
        # drop or addition costs half a match, which bounds the length too.
        matched = [max(1, math.ceil(at_least * w.size - 1e-9)) for w in words]
        kept = [min(KEPT_SEEDS, n) for n in matched]
        seeds, item = [], []
        for k, w in enumerate(words):
            rare = np.argsort([counts.get(int(x), 0) for x in w], kind="stable")[:w.size - matched[k] + kept[k]]
            seeds.append(np.unique(w[rare]))
            item.append(np.full(seeds[-1].size, k))
        seeds, item = np.concatenate(seeds), np.concatenate(item)
        order = np.argsort(seeds, kind="stable")
        distinct, first = np.unique(seeds[order], return_index=True)
        reach = [math.ceil(w.size * (3 - 2 * at_least)) for w in words]
        return _Items(words, at_least, distinct, np.append(first, seeds.size), item[order], np.array(kept), np.array(reach))

    def passages(self, own: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(item, first, last)`` stretches of a document's words that hold every
        passage in which the item can align well enough."""
        at = np.minimum(np.searchsorted(self.seeds, own), self.seeds.size - 1)
        place = np.flatnonzero(self.seeds[at] == own)
        first, n = self.first[at[place]], np.diff(self.first)[at[place]]
        item = self.item[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        place = np.repeat(place, n)
        order = np.argsort(item, kind="stable")
        item, place = item[order], place[order]
        last = np.arange(item.size) + self.kept[item] - 1
        near = np.flatnonzero(last < item.size)
        last = last[near]
        near = near[(item[last] == item[near]) & (place[last] - place[near] < self.reach[item[near]])]
        which, low, high = None, 0, 0
        for k, begin in zip(item[near].tolist(), place[near].tolist()):
            reach = int(self.reach[k])
            if which == k and begin - reach < high:
                high = begin + reach
                continue
            if which is not None:
                yield which, low, high
            which, low, high = k, max(0, begin - reach), begin + reach
        if which is not None:
            yield which, low, high

    def best_alignments(self, text: str | None) -> dict[int, tuple[float, int, int]]:
        """For each item that the text holds, the score of its best alignment and
        the aligned words."""
        own = word_hashes(text)
        found: dict[int, tuple] = {}
        for k, low, high in self.passages(own):
            words = self.words[k]
            # The words that both sides have bound the score.
            if np.isin(words, own[low:high]).sum() >= self.at_least * words.size - 1e-9:
                score, first, last = align(words, own[low:high])
                if score >= self.at_least - 1e-9 and score > found.get(k, (0,))[0]:
                    found[k] = (score, low + first, low + last)
        return found


def _counts(docs: DataFrame, words: list[np.ndarray]) -> dict[int, int]:
    """How often each word of the items occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(np.unique(np.concatenate(words)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(known.size, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                own = word_hashes(text)
                at = np.minimum(np.searchsorted(known, own), known.size - 1)
                total += np.bincount(at[known[at] == own], minlength=known.size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": seen, "n": total[seen]})

    summed = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect()
    return {int(shared.value[k]): n for k, n in summed}


def _with_seeds(docs: DataFrame, benchmark: DataFrame, at_least: float) -> Iterator[tuple[list, object]]:
    """Blocks of items as their ids and a broadcast of the items with seeds."""
    for ids, words in _blocks(benchmark):
        yield ids, docs.sparkSession.sparkContext.broadcast(_Items.of(words, at_least, _counts(docs, words)))


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Items in blocks of a bounded number of words, as ids and word hashes."""
    ids, words, size = [], [], 0
    for row in benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        own = word_hashes(row["text"])
        if own.size:
            ids.append(row["item_id"])
            words.append(own)
            size += own.size
        if size >= BLOCK_WORDS:
            yield ids, words
            ids, words, size = [], [], 0
    if ids:
        yield ids, words


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, at_least: float = 0.6) -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word`` for every pair of a
    document and a benchmark item whose best alignment scores ``at_least``:
    1 for a verbatim copy of the item, less for every word changed, dropped or
    added.  The words are places in the document, the last one exclusive.

    The benchmark is read in blocks of a bounded number of words and each block
    is matched with all documents; documents are never sent to other tasks.
    Null and empty texts, on either side, match nothing; an empty table on
    either side gives an empty result.  An item of one or two words is found in
    every text that holds it, so such items are best left out of ``benchmark``.
    Repeated documents give repeated rows; a repeated item counts once; other
    columns are ignored.
    """
    schema = "doc_id bigint, item_id bigint, score double, first_word bigint, last_word bigint"
    result = docs.sparkSession.createDataFrame([], schema)
    for ids, items in _with_seeds(docs, benchmark, at_least):
        result = result.unionByName(docs.select("doc_id", "text").mapInPandas(_pairs(ids, items), schema))
    return result


def _pairs(ids: list, items):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, ids[k], *found) for doc, text in zip(batch["doc_id"], batch["text"])
                    for k, found in sorted(items.value.best_alignments(text).items())]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "first_word", "last_word"]).astype(
                {"doc_id": "Int64", "item_id": "Int64"})
    return run


def without_contaminated(docs: DataFrame, benchmark: DataFrame, at_least: float = 0.6) -> DataFrame:
    """The rows of ``docs``, unchanged, that hold no benchmark item (see
    :func:`contaminated_passages`).  Null and empty texts stay, and repeated rows
    are treated alike."""
    clean = docs
    for _, items in _with_seeds(docs, benchmark, at_least):
        clean = clean.mapInArrow(_clean(items), docs.schema)
    return clean


def _clean(items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [bool(items.value.best_alignments(text)) for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([not x for x in held], pa.bool_()))
    return run
