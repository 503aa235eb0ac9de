"""The corpus pipeline on odd tables.  All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus import sentence


def write(spark, folder, docs, labels=(), benchmark=()):
    spark.createDataFrame(docs, "doc_id bigint, text string, removed_lines string, row int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_near_copies_leave_no_remains(spark, scratch):
    """Ten lines with one changed word are a copy, and so are their remains."""
    rng = random.Random(1)
    texts = [[sentence(rng, 12) for _ in range(10)] for _ in range(6)]
    copies = [[*t[:k], "changed " + t[k], *t[k + 1:]] for k, t in enumerate(texts)]
    longer = [[*texts[0], *(sentence(rng, 12) for _ in range(10))]]
    docs = [(k, "\n".join(t), "x", 1) for k, t in enumerate(texts + copies + longer)]
    docs += [(50, None, "x", 1), (51, "", "x", 1), (None, None, None, None), (0, docs[0][1], "x", 1), (52, "\n".join(texts[1]), "y", 2)]
    write(spark, scratch, docs)
    got = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in got) == [
        *((False, k) for k in [0, 1, 2, 3, 4, 5, 12, 50, 51]), (True, 0)]


@pytest.mark.parametrize("labels, benchmark", [((), ()), ([(1, 1, 0), (None, 0, 0), (1, None, None)], [(None, None), (1, "")])])
def test_empty_tables(spark, scratch, labels, benchmark):
    write(spark, scratch, [], labels, benchmark)
    assert corpus_pipeline.run(spark, scratch).count() == 0
