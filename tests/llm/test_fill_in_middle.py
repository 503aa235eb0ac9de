"""Fill-in-the-middle examples against plain string cuts."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from fleetpay.llm import fill_in_middle, rank_index


def test_rank_index_is_exact():
    rng = np.random.default_rng(1)
    for steps in ([1] * 5000, rng.integers(1, 5, 20000), np.repeat(rng.integers(1, 5, 300), 100), [1], [1, 10**6, 1], [0, 0, 7]):
        offsets = np.cumsum(steps)
        ranks = rng.integers(0, offsets.size, 1000)
        index = rank_index.RankIndex(offsets)
        assert (index.offsets(ranks) == offsets[ranks]).all()
        assert np.abs(index.residuals).max() <= rank_index.ERROR
    assert rank_index.RankIndex(np.arange(10**5)).starts.size == 1


def test_examples_match_plain_cuts(spark):
    rng = random.Random(4)
    alphabet = "ab \n.éжж漢🙂"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)]
    texts += ["漢字" * 3000 + "plain tail " * 9000, "", None, None, "a <P> b", "<S", "<M>", "x"]
    data = [(k, t) for k, t in enumerate(texts)] + [(None, "text without id"), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in data], "doc_id bigint, text string, n int, Form string")
    got = fill_in_middle.to_fill_in_middle(docs).withColumn("back", fill_in_middle.original_text()).collect()
    assert len(got) == len(data)
    forms = set()
    for row in got:
        text = row["text"] or ""
        n = len(text)
        digest = hashlib.sha256(f"1:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        forms.add(want[0])
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == want
        assert row["n"] == n and row["back"] == text
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.to_fill_in_middle(docs.where(F.lit(False))).count() == 0
