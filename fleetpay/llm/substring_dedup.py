"""Removal of passages that an earlier document holds, word by word.

Every run of ``WINDOW`` words is a window, and few windows repeat.  A count-min
sketch finds those that may: each chunk of documents counts its windows in the
cells of a sketch, the sketches are added up, and a window in a cell with a total
of one occurs in one document only.  A cell can hold several windows, so a total
may be too high but never too low, and no repeated window is lost.  Only the
others are then grouped, by their whole 128-bit hash.

The sketch is as wide as the corpus is large: its cells are dealt to shards, and
chunks send the cells that they use, as packed arrays.  Nothing is broadcast, and
a window that very many documents share is one entry in each chunk.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fleetpay.llm.arrow_text import utf8
from fleetpay.llm.words import mix

WINDOW = 13
CHUNK_BYTES = 8 << 20    # text of one chunk, on average
SHARD_BYTES = 32 << 20   # text whose windows one shard of the sketch counts
PIECE_BYTES = 1 << 20    # hashed at once

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd ``base`` modulo 2**64, and their inverses."""
    if base not in _powers or _powers[base][0].size < n:
        def table(factor: int) -> np.ndarray:
            values = np.full(max(n, PIECE_BYTES), factor, np.uint64)
            values[0] = 1
            return np.cumprod(values, dtype=np.uint64)
        _powers[base] = table(base), table(pow(base, -1, 1 << 64))
    return _powers[base]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """One hash for each span ``values[start:end]``, whatever its place."""
    power, inverse = _power_tables(base, values.size + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * power[:values.size], dtype=np.uint64)))
    return mix((total[ends] - total[starts]) * inverse[starts])


class _Windows:
    """The windows of the documents of one chunk."""

    def __init__(self, rows: pa.StructArray):
        data, offsets = utf8(rows.field("text"))
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        ink = np.append(~_SPACE[data], False)
        begins, ends = ink.copy(), ink.copy()
        begins[1:] &= ~ink[:-1]
        ends[:-1] &= ~ink[1:]
        begins[offsets] = ink[offsets]                               # words end with their document
        ends[offsets[1:] - 1] = ink[offsets[1:] - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        words = np.empty(starts.size, np.uint64)
        at = 0
        while at < starts.size:
            stop = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, "right")))
            piece = data[starts[at]:ends[stop - 1]].astype(np.uint64) + np.uint64(1)
            words[at:stop] = _span_hashes(piece, starts[at:stop] - starts[at], ends[at:stop] - starts[at], _BASES[0])
            at = stop
        self.first_word = np.searchsorted(starts, offsets)           # of each document, and the number of words
        document = np.repeat(np.arange(len(rows)), np.diff(self.first_word))
        self.at = np.flatnonzero(document[:max(0, words.size - WINDOW + 1)] == document[WINDOW - 1:])
        self.high, self.low = (_span_hashes(words, self.at, self.at + WINDOW, base) for base in _BASES[1:])
        ids = rows.field("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min)
        self.doc = np.asarray(ids)[document[self.at]]

    def keep(self, chosen: np.ndarray) -> None:
        self.at, self.high, self.low, self.doc = (x[chosen] for x in (self.at, self.high, self.low, self.doc))


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in the order of ``keys``, the places in it where a new key starts,
    and the number of each row's group."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(order.size, bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    group = np.empty(order.size, np.int64)
    group[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), group


def _shards(high: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """``(shard, first, last)`` ranges of ascending hashes."""
    shard = ((high >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    edges = np.concatenate(([0], np.flatnonzero(np.diff(shard)) + 1, [shard.size])) if shard.size else [0]
    return [(int(shard[a]), int(a), int(b)) for a, b in zip(edges, edges[1:])]


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)


def _planes(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, so that equal high bytes compress."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _replies(table: pa.Table, flags: np.ndarray, sizes: list[int], **more: pa.Array) -> pa.Table:
    """The rows that answer the rows of ``table``, with their part of ``flags``."""
    parts = np.split(flags, np.cumsum(sizes)[:-1])
    return pa.table({"chunk": table["chunk"], "shard": table["shard"], "size": pa.array(sizes, pa.int64()),
                     "flags": pa.array(map(_bits, parts), pa.binary()), **more})


def _read_replies(table: pa.Table) -> np.ndarray:
    """The flags of a chunk's entries in ascending order."""
    rows = table.sort_by("shard").to_pylist()
    return np.concatenate([np.zeros(0, bool), *(_flags(row["flags"], row["size"]) for row in rows)])


_CELLS = "chunk bigint, shard bigint, cells binary, several binary"
_REPLY = "chunk bigint, shard bigint, size bigint, flags binary"


def _sketch(shards: int):
    """The cells that a chunk uses, with the number of its documents in each:
    one, or more than one."""
    def build(table: pa.Table) -> pa.Table:
        w = _Windows(table["row"].combine_chunks())
        order, new, _ = _groups(w.high)
        if not order.size:
            return pa.Table.from_pylist([], pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), ("cells", pa.binary()), ("several", pa.binary())]))
        doc, high = w.doc[order], w.high[order][new]
        several = np.minimum.reduceat(doc, new) < np.maximum.reduceat(doc, new)
        parts = _shards(high, shards)
        cells = high.astype(np.uint32)
        return pa.table({
            "chunk": pa.array([table["chunk"][0].as_py()] * len(parts), pa.int64()), "shard": pa.array([s for s, _, _ in parts], pa.int64()),
            "cells": pa.array([cells[a:b].tobytes() for _, a, b in parts], pa.binary()),
            "several": pa.array([_bits(several[a:b]) for _, a, b in parts], pa.binary())})
    return build


def _add_sketches(table: pa.Table) -> pa.Table:
    """For each cell that a chunk sent, whether its total is above one."""
    cells = [np.frombuffer(raw, np.uint32) for raw in table["cells"].to_pylist()]
    sizes = [part.size for part in cells]
    several = np.concatenate([_flags(bits, n) for bits, n in zip(table["several"].to_pylist(), sizes)])
    _, _, cell = _groups(np.concatenate(cells))
    return _replies(table, (np.bincount(cell, 1 + several) > 1)[cell], sizes)


_WINDOWS = "chunk bigint, shard bigint, marks binary, windows binary, first binary"


def _candidates(shards: int):
    """The windows of a chunk whose cells repeat, each with the least id of its
    documents here.  The chunk's flags travel along, for the last step."""
    def build(table: pa.Table, replies: pa.Table) -> pa.Table:
        flags = _read_replies(replies)
        rows = []
        if flags.any():
            w = _Windows(table["row"].combine_chunks())
            w.keep(flags[_groups(w.high)[2]])
            order, new, _ = _groups(w.high, w.low)
            first = np.minimum.reduceat(w.doc[order], new)
            both = np.stack((w.high, w.low), axis=1)[order][new]
            marks = _bits(flags)
            for shard, a, b in _shards(both[:, 0], shards):
                rows.append({"chunk": table["chunk"][0].as_py(), "shard": shard, "marks": marks,
                             "windows": both[a:b].tobytes(), "first": _planes(first[a:b])})
                marks = None
        return pa.Table.from_pylist(rows, pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), ("marks", pa.binary()),
                                                     ("windows", pa.binary()), ("first", pa.binary())]))
    return build


def _find_earlier(table: pa.Table) -> pa.Table:
    """For each window that a chunk sent, whether a document of another chunk
    with a smaller id holds it."""
    windows = [np.frombuffer(raw, np.uint64).reshape(-1, 2) for raw in table["windows"].to_pylist()]
    first = np.concatenate([_from_planes(raw) for raw in table["first"].to_pylist()])
    high, low = np.concatenate(windows).T
    order, new, group = _groups(high, low)
    least = np.minimum.reduceat(first[order], new)
    return _replies(table, least[group] < first, [len(part) for part in windows], marks=table["marks"])


def _remove(names: list[str]):
    """The documents of a chunk without the words of repeated windows."""
    def build(table: pa.Table, replies: pa.Table) -> pa.Table:
        rows = table["row"].combine_chunks()
        w = _Windows(rows)
        covered = np.zeros(w.first_word[-1] + 1, np.int64)
        if replies.num_rows:
            earlier = _read_replies(replies)
            group = _groups(w.high)[2]
            marks = next(m for m in replies["marks"].to_pylist() if m is not None)
            w.keep(_flags(marks, int(group.max()) + 1)[group])
            order, new, group = _groups(w.high, w.low)
            first = np.minimum.reduceat(w.doc[order], new)
            again = w.at[earlier[group] | (w.doc > first[group])]
            np.add.at(covered, again, 1)
            np.add.at(covered, again + WINDOW, -1)
        kept = np.cumsum(covered[:-1]) == 0
        words = np.diff(w.first_word)
        removed = words - np.diff(np.concatenate(([0], np.cumsum(kept)))[w.first_word])
        texts = []
        for k, text in enumerate(rows.field("text")):
            parts = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            texts.append(b" ".join(compress(parts, kept[w.first_word[k]:w.first_word[k + 1]].tolist()) if removed[k] else parts))
        done = {name: rows.field(name) for name in names} | {
            "text": pa.array(texts, pa.string()), "n_words": pa.array(words), "n_removed": pa.array(removed)}
        return pa.table({name: done[name] for name in [*names, "n_words", "n_removed"]})
    return build


def without_repeated_words(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` without each word that lies in a run of ``WINDOW`` words which also
    occurs in a document with a smaller ``doc_id``.

    Words are runs of anything but ASCII white space and are compared as they
    are.  ``text`` holds the words that stay, joined by one space; null and empty
    texts become empty, and texts shorter than a window keep all their words.
    All windows are judged on the texts as given.  Repeats within one document,
    or between rows of one id, stay.  Rows without an id come first.  The added
    columns ``n_words`` and ``n_removed`` replace any of these names.
    """
    names = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, shards = 1 + size // chunk_bytes, 1 + size // shard_bytes
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"),
                        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")).groupBy("chunk")
    by_chunk = lambda df: texts.cogroup(df.groupBy("chunk"))
    totals = texts.applyInArrow(_sketch(shards), _CELLS).groupBy("shard").applyInArrow(_add_sketches, _REPLY)
    candidates = by_chunk(totals).applyInArrow(_candidates(shards), _WINDOWS)
    earlier = candidates.groupBy("shard").applyInArrow(_find_earlier, _REPLY + ", marks binary")
    result = T.StructType([*(docs.schema[c] for c in names), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return by_chunk(earlier).applyInArrow(_remove(names), result)
