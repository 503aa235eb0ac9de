"""Preparation of a document table for language-model training.

Poor documents go, passages seen before are cut, one document of each group of
near duplicates stays, documents that hold benchmark items go, and the rest is
encoded.  Every stage is written as Parquet and read again by the next, so a
lost executor costs part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpay.llm import bpe, decontaminate, labelled, line_dedup, ngram_join, quality
from fleetpay.llm.storage import stored, table

# Share of a text that has to stay: a change near its start or end leaves up to
# three lines of a copy.
LEAST_LEFT = 1 / 3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's labels,
    accepts.  Null and empty texts are judged like any other; equal texts are
    treated alike."""
    sample = labelled.sample_labelled(docs, table(spark, folder, "labels"), "quality", F.lit(True))
    return quality.without_poor(docs, quality.fit(sample))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of an earlier one.

    Where less than a third of a text would stay, the document is a near copy and
    goes as a whole: its remains are changed lines out of context, which no later
    stage could tell from a document.  Null and empty texts stay."""
    before = max(docs.columns, key=len) + "_length"     # no column has this name
    cut = line_dedup.without_repeated_passages(docs.withColumn(before, F.length("text")))
    cut = cut.where((F.col("removed_lines") == 0) | (F.length("text") >= LEAST_LEFT * F.col(before)))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return cut.select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, repeated rows included.  Rows
    without text or id belong to no group and stay."""
    return ngram_join.one_of_each_class(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    return decontaminate.without_contaminated(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of their decoding."""
    spec = bpe.read_spec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode(docs, spec, also=("ids",))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
