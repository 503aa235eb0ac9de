"""Samples for fitting, and steps that must stay fast on very long texts.  All
texts and keys are made up for the tests."""

import os
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from fleetpay.llm import bpe, labelled, language, line_dedup, secrets
from tests.llm.test_corpus import DOCS, rows, sentence


def test_sample_has_both_labels_whatever_the_lengths(spark):
    rng = random.Random(1)
    texts = [(k, sentence(rng, 4000 if k % 2 else 20)) for k in range(40)] + [(40, None), (41, ""), (None, "x"), (3, "second text of an id")]
    labels = spark.createDataFrame([(k, k % 2) for k in range(44)] + [(0, 1), (43, None)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame(texts, DOCS)
    every = F.lit(True)
    sample = labelled.sample_labelled(docs, labels, "toxic", every)
    # Label 1 occurs on texts over the usual length only, but for one id's second text.
    assert Counter(sample["y"]) == {0: 20, 1: 20} and "second text of an id" in set(sample["text"])
    few = labelled.sample_labelled(docs, labels, "toxic", every, rows=10)
    assert Counter(few["y"]) == {0: 5, 1: 5}
    assert labelled.sample_labelled(docs, labels.limit(0), "toxic", every).empty
    bounded = labelled.sample_labelled(docs, labels, "toxic", F.col("doc_id") != 3, rows=10, chars=5000)
    assert Counter(bounded["y"]) == {0: 5, 1: 2}       # the long texts end at 5 times 5,000 characters


def test_language_is_learned_from_long_texts_too(spark):
    """One short text says little about a language that has many long ones."""
    rng = random.Random(2)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randrange(2, 8)))
    text = lambda letters, n: " ".join(word(letters) for _ in range(n))
    data = [(k, text("aeioklmnu", 60), "xa") for k in range(20)] + [(k, text("aeirstdgh", 5000), "xb") for k in range(20, 30)]
    data += [(30, "ooooo", "xb"), (31, None, "xb"), (32, "text", None)]
    frame = spark.createDataFrame(data, "doc_id bigint, text string, lang string")
    profiles = language.learn_profiles(frame, F.lit(True))
    new = [(k, text("aeioklmnu" if k % 2 else "aeirstdgh", 30)) for k in range(40)] + [(50, "123 .,")]
    got = rows(language.predict(spark.createDataFrame(new, DOCS), profiles))
    assert all(got[k]["lang_pred"] == ("xa" if k % 2 else "xb") for k in range(40)) and got[50]["lang_pred"] == "und"
    # The distance by plain lists, for some texts.
    for k, content in new[:5]:
        padded = f" {content} "
        grams = Counter(c for c in content if c != " ")
        grams += Counter(padded[i:i + n] for n in (2, 3) for i in range(len(padded) - n + 1))
        code = lambda gram: sum(ord(c) << 21 * (len(gram) - 1 - i) for i, c in enumerate(gram))
        own = sorted(map(code, grams), key=lambda g: (-{code(x): n for x, n in grams.items()}[g], g))[:language.PROFILE]
        away = {}
        for lang, profile in profiles.items():
            rank = {g: i for i, g in enumerate(profile.tolist())}
            away[lang] = sum(abs(rank[g] - i) if g in rank else language.PROFILE for i, g in enumerate(own)) / len(own)
        assert got[k]["lang_pred"] == min(away, key=away.get)
        assert abs(got[k]["score"] - (1 - min(away.values()) / language.PROFILE)) < 1e-9


def test_merging_matches_plain_merging(spark):
    words = bpe.WordTokenizer(bpe.read_spec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    rng = random.Random(3)
    for _ in range(300):
        symbols = words.base("".join(rng.choices("aaabeinrst", k=rng.randrange(1, 30))))
        plain = list(symbols)
        while found := [(words.merges[p][0], k) for k, p in enumerate(zip(plain, plain[1:])) if p in words.merges]:
            k = min(found)[1]
            plain[k:k + 2] = [words.merges[plain[k], plain[k + 1]][1]]
        assert words.merge(symbols) == plain


def test_very_long_texts_take_time_in_proportion(spark):
    """Each of these took minutes when its time grew with the square of the length."""
    words = bpe.WordTokenizer(bpe.read_spec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    rng = random.Random(4)
    began = time.monotonic()
    assert words.merge(words.base("".join(rng.choices("abcdefgh", k=200_000))))
    keys = " ".join(f"key{k}Abcdefgh{k}xyz token=abcdef{k}" for k in range(40_000))
    assert len(secrets.candidates(keys, secrets.pattern_spans(keys))) == 40_000
    spaces = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b\nc\nd"), (2, "x\nc\nd")], DOCS)
    assert line_dedup.without_repeated_passages(spaces).count() == 2
    assert time.monotonic() - began < 60
