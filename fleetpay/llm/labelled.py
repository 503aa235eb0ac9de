"""Bounded samples of labelled documents, for fitting models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

SAMPLE_ROWS = 3_000
SAMPLE_CHARS = 20_000


def fold(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its ``doc_id`` as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def spread(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, spread evenly by a hash of ``doc_id``."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def representative(rows: DataFrame, group: str, limit: int, chars: int = SAMPLE_CHARS) -> DataFrame:
    """At most ``limit`` rows of each ``group`` (columns ``doc_id`` and ``length``).

    Texts of up to ``chars`` characters come first, in the order of a hash of
    ``doc_id``; longer ones follow by length, so a group never goes without rows
    because its texts are long.  A group's rows end where their texts together
    reach ``limit`` times ``chars``."""
    order = [F.greatest("length", F.lit(chars)), F.xxhash64("doc_id"), F.col("doc_id")]
    # First within parts of each group, so that no task sorts a whole one.
    for part in ([group, F.pmod(F.xxhash64("doc_id"), F.lit(256))], [group]):
        rows = rows.withColumn("place", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).where(F.col("place") <= limit)
    before = F.sum("length").over(Window.partitionBy(group).orderBy("place")) - F.col("length")
    return rows.withColumn("before", before).where(F.col("before") < limit * chars).drop("place", "before")


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
                    rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> pd.DataFrame:
    """``text, y`` of at most ``rows`` labelled documents, half of them of each
    label where it has as many (see :func:`representative`).  Only documents for
    which ``learn`` holds are taken.

    Null labels and ids and null or empty texts are left out.  A document with
    several labels counts with the least, one with several texts with one of the
    shortest.  The bounds make the sample safe to collect.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(
        F.col("doc_id").isNotNull() & F.col("y").isNotNull() & learn).groupBy("doc_id").agg(F.min("y").alias("y"))
    texts = docs.select("doc_id", "text", F.length("text").alias("length")).where("length > 0")
    usable = known.join(texts.groupBy("doc_id").agg(F.min("length").alias("length")), "doc_id")
    ids = representative(usable, "y", rows // 2, chars)
    found = texts.join(F.broadcast(ids), ["doc_id", "length"]).select("doc_id", "text", "y").dropDuplicates(["doc_id"])
    return found.toPandas().sort_values("doc_id", ignore_index=True)[["text", "y"]]
