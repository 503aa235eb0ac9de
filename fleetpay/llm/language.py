"""Language of a document by rank-order profiles of its character n-grams.

A language's profile lists its most frequent letter n-grams by rank.  A
document is compared by the out-of-place distance: how far each of its own
most frequent n-grams stands from its rank in the profile, with the full
length of the profile for one that is not in it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetpay.llm.labelled import SAMPLE_CHARS, representative

PROFILE = 400
ORDERS = (1, 2, 3)
SAMPLE_ROWS = 2_000
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of a text as numbers, with their counts.  Other
    characters count as one space between words; n-grams of more than one
    character may begin or end with it."""
    points = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, 32).astype(np.int64)
    points = points[letter | np.concatenate(([True], letter[:-1]))]
    grams = [points[points != 32]]
    for n in ORDERS[1:]:
        code = np.zeros(max(0, points.size - n + 1), np.int64)
        for k in range(n):
            code = (code << 21) | points[k:k + code.size]
        grams.append(code)
    if not grams[0].size:
        return grams[0], grams[0]
    return np.unique(np.concatenate(grams), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by the n-gram."""
    if grams.size > length:
        least = np.partition(counts, -length)[-length]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.lexsort((grams, -counts))][:length]


def learn_profiles(docs: DataFrame, learn: Column, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> dict[str, np.ndarray]:
    """Rank profiles of the languages named in ``lang``, from at most ``rows``
    documents of each, those of at most ``chars`` characters first.  Only rows for
    which ``learn`` holds and whose language and text are set are read."""
    known = docs.select("doc_id", "text", "lang", F.length("text").alias("length")).where(
        F.col("lang").isNotNull() & (F.col("length") > 0) & learn)
    ids = representative(known.select("doc_id", "lang", "length"), "lang", rows, chars).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = ngram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    found = known.join(F.broadcast(ids), ["doc_id", "lang", "length"]).select("lang", "text")
    summed = found.mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = summed.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= PROFILE).toPandas()
    return {lang: own.sort_values("rank")["gram"].to_numpy(np.int64) for lang, own in top.groupby("lang")}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    ``score`` is 1 for a document whose n-grams stand at their ranks in the
    profile and 0 where none is in it.  Texts that are null or have no letter
    are ``und`` with score 0, and so are all texts if no language was learned.
    Equal distances go to the first language by name.  Repeated rows give
    repeated results; columns other than ``doc_id`` and ``text`` are ignored.
    """
    names = sorted(profiles)
    sorted_ = [(np.sort(profiles[k]), np.argsort(profiles[k], kind="stable")) for k in names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, scores = [], []
            for text in batch["text"]:
                own = _ranked(*ngram_counts(text))
                if not own.size or not names:
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                away = []
                for grams, rank in sorted_:
                    at = np.minimum(np.searchsorted(grams, own), grams.size - 1)
                    away.append(np.where(grams[at] == own, np.minimum(np.abs(rank[at] - np.arange(own.size)), PROFILE), PROFILE).mean())
                k = int(np.argmin(away))
                best.append(names[k])
                scores.append(float(1 - away[k] / PROFILE))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": best, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, lang_pred string, score double")
