"""Removal of repeated words against a plain scan over all windows."""

import random
import re

import pytest

from fleetpay.llm import substring_dedup


def plain(data):
    """``(n_words, n_removed, text)`` for each row of ``(doc_id, text)``."""
    words = [(float("-inf") if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in data]
    runs = [[tuple(w[k:k + 13]) for k in range(len(w) - 12)] for _, w in words]
    first = {}
    for (i, _), windows in zip(words, runs):
        for window in windows:
            first[window] = min(first.get(window, i), i)
    found = []
    for (i, w), windows in zip(words, runs):
        covered = {k + d for k, window in enumerate(windows) if first[window] < i for d in range(13)}
        found.append((len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered)))
    return found


@pytest.mark.parametrize("size", [1 << 23, 4000])
def test_matches_plain_scan(spark, size):
    """Made-up texts from shared passages, in one chunk and in many."""
    rng = random.Random(size)
    passage = lambda n: [rng.choice(["ab", "Ab", "é", "x1", "—", "longer"]) + str(rng.randrange(40)) for _ in range(n)]
    shared = [passage(n) for n in (12, 13, 14, 40, 100)]
    texts = []
    for _ in range(250):
        words = [w for _ in range(rng.randrange(5)) for w in rng.choice([passage(rng.randrange(20)), rng.choice(shared)])]
        texts.append("".join(w + rng.choice([" ", "\n", "\t  ", "\x0b"]) for w in words))
    copies = [texts[3] or "one"] * 130                                        # a third of all rows
    odd = [None, "", " \n", "word", " ".join(["again"] * 60), " ".join(passage(30000)), "nbsp stays one word"]
    data = list(enumerate([*texts, *copies, *odd, *odd]))
    data += [(None, " ".join(shared[4])), (None, " ".join(shared[4])), (5, texts[5]), (5, texts[9]), (-4, texts[8])]
    rng.shuffle(data)
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in data], "doc_id bigint, text string, chunk string, n_words int")
    got = substring_dedup.without_repeated_words(docs, chunk_bytes=size, shard_bytes=size)
    assert got.columns == ["doc_id", "text", "chunk", "n_words", "n_removed"]
    key = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    found = sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in got.collect()), key=key)
    wanted = sorted(((i, *row) for (i, _), row in zip(data, plain(data))), key=key)
    assert found == wanted
    assert sum(row[2] for row in found) > 1000


def test_empty_table(spark):
    assert substring_dedup.without_repeated_words(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    assert substring_dedup.without_repeated_words(spark.createDataFrame([(1, None)], "doc_id bigint, text string")).count() == 1
