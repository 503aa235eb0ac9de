"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, with
the middle moved to the end so that a model learns to insert it.

Cuts are drawn in code points, texts are stored as UTF-8.  The offsets of all
code points of a run of texts go into one learned rank index, which gives the
byte where each cut falls.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from fleetpay.llm.arrow_text import slices, utf8
from fleetpay.llm.rank_index import RankIndex

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
SLICE_BYTES = 1 << 20
ADDED = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())])


def _examples(texts: pa.Array, ids: list, seed: int, percent: int, suffix_first: int) -> Iterator[tuple]:
    """``ADDED`` values for each text."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets, SLICE_BYTES):
        ends = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        boundaries = np.append(np.flatnonzero((part & 0xC0) != 0x80), part.size)
        ranks = np.searchsorted(boundaries, ends)
        lengths = np.diff(ranks)
        drawn = np.array([struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16])
                          for i in ids[first:last]], np.int64)
        cuts = np.sort(drawn[:, :2] % (lengths + 1)[:, None], axis=1)
        places = RankIndex(boundaries).offsets(ranks[:-1, None] + cuts)
        raw = part.tobytes()
        for k, (n, (_, _, keep, order)) in enumerate(zip(lengths.tolist(), drawn.tolist())):
            text = raw[ends[k]:ends[k + 1]]
            if not text or keep % 100 >= percent or any(mark in text for mark in _MARKS):
                yield n, "plain", None, None, text
                continue
            prefix, middle, suffix = raw[ends[k]:places[k, 0]], raw[places[k, 0]:places[k, 1]], raw[places[k, 1]:ends[k + 1]]
            p, s, m = _MARKS
            spm = order % 100 < suffix_first
            output = s + suffix + p + prefix + m + middle if spm else p + prefix + s + suffix + m + middle
            yield n, "spm" if spm else "psm", int(cuts[k, 0]), int(cuts[k, 1] - cuts[k, 0]), output


def to_fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` with the added columns ``n`` (code points of ``text``), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are cut, at two places drawn from ``seed`` and
    ``doc_id``: form ``psm`` gives prefix, suffix, middle, and ``suffix_first``
    percent of them have form ``spm``: suffix, prefix, middle.  Each part
    follows its mark.  The others have form ``plain`` and keep their text, as do
    null and empty texts (output: empty) and texts that hold a mark already.
    Equal ids get the same draws; a null id counts as an empty one.  Columns
    that are named like an added one are replaced.
    """
    added = ADDED.fieldNames()
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            rows = _examples(batch.column("text"), batch.column("doc_id").to_pylist(), seed, percent, suffix_first)
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, columns, types)], names=[*batch.schema.names, *added])

    return kept.mapInArrow(build, T.StructType([*kept.schema.fields, *ADDED.fields]))


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that an example was made from."""
    part = F.split(F.col(output), "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))
