"""Corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpay.llm import (bpe, decontaminate, fill_in_middle, labelled, language, line_dedup, ngram_join, pages, quality,
                          rules, secrets, substring_dedup, toxicity, whitening)
from fleetpay.llm.storage import table


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the score of
    the alignment and the aligned words."""
    return decontaminate.contaminated_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four of five folds,
    with the offending sentences."""
    docs, held_out = table(spark, folder, "documents"), labelled.fold(5) == 0
    model = toxicity.fit(labelled.sample_labelled(docs, table(spark, folder, "labels"), "toxic", ~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs, held_out = table(spark, folder, "documents"), labelled.fold(4) == 2
    profiles = language.learn_profiles(docs, ~held_out)
    return language.predict(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return line_dedup.without_repeated_passages(table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four of five folds."""
    docs, held_out = table(spark, folder, "documents"), labelled.fold(5) == 0
    model = quality.fit(labelled.sample_labelled(docs, table(spark, folder, "labels"), "quality", ~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "passage", "attention")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text.
    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(table(spark, folder, "documents"), bpe.read_spec(spark, path))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text."""
    return pages.extract(table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, by pattern and by the trained network."""
    docs = table(spark, folder, "documents")
    return secrets.find(docs, secrets.learn(docs))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the learned quality rules for every document."""
    return rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document: sets of four-word
    n-grams with a Jaccard similarity of 0.85 or more."""
    return ngram_join.near_duplicate_classes(table(spark, folder, "documents"), n=4, percent=85)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading principal components, in units of
    their standard deviation: one row for each vector and component."""
    vectors = whitening.fixed_point(table(spark, folder, "embeddings"))
    model = whitening.fit(vectors)
    explained = (model.variances / model.total_variance).tolist() if model.total_variance else [None] * len(model.variances)
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    share = F.array(*[F.lit(x).cast("double") for x in explained])
    return rows.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                       "whitened", F.get(share, "k").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut for fill-in-the-middle training, with digests
    of the example and of the text restored from it."""
    examples = fill_in_middle.to_fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(), 256).alias("restored_sha256"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages that an earlier one
    holds, with a digest of the words that stay."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.without_repeated_words(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
