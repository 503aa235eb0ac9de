"""Corpus operators against plain computations on small rows.

All texts, keys and pages here are made up for the tests.
"""

import hashlib
import json
import os
import random
import re

import numpy as np
import pandas as pd
import pytest

from fleetpay.llm import bpe, components, decontaminate, labelled, language, line_dedup, ngram_join, pages, quality, rules, secrets, toxicity

DOCS = "doc_id bigint, text string"
WORD = r"[^\x20\x09-\x0D]+"


def sentence(rng: random.Random, n: int, vocabulary: int = 4000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids, null and empty texts, repeated rows, a very long text, and
    extra columns named like those of the results."""
    rng = random.Random(1)
    long = "\n".join(sentence(rng, 60) for _ in range(2000))
    data = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, long), (None, long), (None, None),
            (7, "a b c d e f\ng h i\nj k"), (7, "a b c d e f\ng h i\nj k"), (7, "another text of the same id")]
    frame = spark.createDataFrame([(i, t, "x", 1.0, "y", 2) for i, t in data],
                                  "doc_id bigint, text string, row string, score double, node string, _id int")
    return data, frame


def test_line_windows_match_plain_scan(spark):
    rng = random.Random(2)
    pool = [sentence(rng, 4) for _ in range(12)]
    texts = [(k, "\n".join(rng.choice(pool) + rng.choice(["", " ", "\n"]) for _ in range(rng.randrange(1, 12)))) for k in range(60)]
    got = rows(line_dedup.without_repeated_passages(spark.createDataFrame(texts, DOCS)))
    seen, changed = set(), 0
    for k, text in texts:
        lines = re.split(r"\n(?=[ \t\x0B\f\r]*[^ \t\n\x0B\f\r])", text)
        covered = set()
        for at in range(len(lines) - 2):
            window = tuple(x.strip() for x in lines[at:at + 3])
            if window in seen:
                covered |= {at, at + 1, at + 2}
            seen.add(window)
        changed += bool(covered)
        assert got[k]["removed_lines"] == len(covered)
        assert got[k]["text"] == ("\n".join(x for at, x in enumerate(lines) if at not in covered) if covered else text)
    assert changed > 5


def test_long_passages_of_few_lines_are_cut(spark):
    rng = random.Random(14)
    long, half, other = sentence(rng, 51), sentence(rng, 26), sentence(rng, 25)
    own = [sentence(rng, 60) for _ in range(6)]
    texts = [long, f"{own[0]}\n{half}\n{other}", f"Hello\n{own[1]}\n  {long} \n{own[2]}", long, f"Hello\n{own[3]}",
             f"{half}\n\n{other}\n{own[4]}", f"{half}\n{own[5]}\n{other}"]
    got = rows(line_dedup.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), DOCS)))
    assert [got[k]["text"] for k in range(7)] == [*texts[:2], f"Hello\n{own[1]}\n{own[2]}", "", texts[4], own[4], texts[6]]
    assert [got[k]["removed_lines"] for k in range(7)] == [0, 0, 1, 1, 0, 2, 0]


def test_line_dedup_keeps_odd_rows(odd):
    data, frame = odd
    out = line_dedup.without_repeated_passages(frame)
    assert out.columns == [*frame.columns, "removed_lines"]
    got = out.collect()
    assert len(got) == len(data)
    long = max((t or "" for _, t in data), key=len)
    # The row without an id comes first, so it keeps the passage.
    assert [r["doc_id"] for r in got if r["text"] == long] == [None]
    assert sorted(r["doc_id"] for r in got if r["text"] == "" and r["removed_lines"]) == [5, 6]


def plain_classes(texts, n, percent):
    low = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    sets = {}
    for k, t in texts:
        w = re.findall(WORD, (t or "").translate(low))
        sets[k] = {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: (len(s), find(k)) for k, s in sets.items()}


@pytest.mark.parametrize("group", [256, 8])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, group):
    """Small groups make large families span several of them."""
    monkeypatch.setattr(ngram_join, "GROUP_DOCS", group)
    monkeypatch.setattr(ngram_join, "PIVOTS", 2)
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = sentence(rng, rng.choice([3, 30, 80])).split()
        for _ in range(rng.choice([1, 2, 40])):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(50)}"
            texts.append((len(texts), " ".join(own).upper() if rng.random() < 0.2 else " ".join(own)))
    texts += [(1000, None), (1001, ""), (1002, " ")]
    got = rows(ngram_join.near_duplicate_classes(spark.createDataFrame(texts, DOCS), n=4, percent=85))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == plain_classes(texts, 4, 85)


def test_one_of_each_class_keeps_odd_rows(odd):
    _, frame = odd
    out = ngram_join.one_of_each_class(frame)
    assert out.columns == frame.columns
    kept = [(r["doc_id"], r["text"]) for r in out.collect()]
    ids = sorted(k for k, _ in kept if k is not None)
    assert ids == [1, 2, 3, 4, 5, 7, 7] and sum(k is None for k, _ in kept) == 2


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 90)] + [(500, 500), (None, 3)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 1 for k in range(1, 90)} | {500: 500}


def test_benchmark_copies_are_found_when_edited(spark):
    rng = random.Random(4)
    items = [(k, sentence(rng, 40)) for k in range(20)]
    docs, planted = [], set()
    for k in range(60):
        words = sentence(rng, 300).split()
        if k % 3 == 0:
            item = items[k % 20][1].split()
            if k % 2:
                item[10:12] = ["changed", "and", "longer"]
                del item[25]
            words[100:100] = item
            planted.add((k, k % 20))
        docs.append((k, " ".join(words)))
    docs += [(100, None), (101, ""), (None, items[3][1])]
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items + [(50, None), (51, "")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated_passages(frame, benchmark).collect()}
    assert got == planted | {(None, 3)}
    clean = sorted(r["doc_id"] for r in decontaminate.without_contaminated(frame, benchmark).collect())
    assert clean == sorted({k for k, _ in docs if k is not None} - {k for k, _ in planted})
    assert decontaminate.contaminated_passages(frame, benchmark.limit(0)).isEmpty()


@pytest.mark.parametrize("verbatim", [0, 1])
def test_benchmark_copies_are_found_when_all_or_most_are_edited(spark, verbatim):
    """One edited copy of each item, alone and beside a verbatim one."""
    rng = random.Random(13)
    items = [(k, sentence(rng, 20)) for k in range(150)]
    edited = [" ".join(f"x{rng.randrange(4000)}" if rng.random() < 0.25 else w for w in t.split()) for _, t in items]
    docs = [(k, f"{sentence(rng, 30)} {t} {sentence(rng, 30)}") for k, t in enumerate(edited + [t for _, t in items] * verbatim)]
    hashes = decontaminate.word_hashes
    expected = {(k, k % 150) for k, t in docs if decontaminate.align(hashes(items[k % 150][1]), hashes(t))[0] >= 0.6}
    assert len(expected) > 75 + 150 * verbatim
    found = decontaminate.contaminated_passages(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_every_item_is_aligned_with_every_document_in_effect(spark):
    """Items of any length, with words changed, dropped and added at random, against
    the alignment of all pairs.  A small vocabulary gives chance matches too."""
    rng = random.Random(17)
    items = [(k, sentence(rng, n, 60 if k % 2 else 4000)) for k, n in enumerate([1, 2, 3, 4, 5, 5, 8, 8, 13, 20, 40, 40] * 3)]
    docs = []
    for k in range(300):
        words = []
        for word in rng.choice(items)[1].split():
            edit, share = rng.random(), rng.choice([0.1, 0.3, 0.6])
            words += [] if edit < share / 4 else [f"x{k}"] if edit < share / 2 else [word, *sentence(rng, 1, 60).split()] if edit < share else [word]
        docs.append((k, f"{sentence(rng, rng.randrange(40), 60)} {' '.join(words)} {sentence(rng, rng.randrange(40))}"))
    long = items[10][1].split()
    docs.append((300, " ".join([*long[:20], *["new"] * 26, *long[20:]])))
    hashes = {t: decontaminate.word_hashes(t) for _, t in items + docs}
    scores = {(d, i): decontaminate.align(hashes[item], hashes[text])[0] for d, text in docs for i, item in items}
    found = decontaminate.contaminated_passages(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string"))
    expected = {pair: score for pair, score in scores.items() if score >= 0.6 - 1e-9}
    assert {(r["doc_id"], r["item_id"]): r["score"] for r in found.collect()} == pytest.approx(expected)
    assert len(expected) > 200 and (300, 10) in expected


def test_alignment_scores_like_the_full_matrix():
    rng = np.random.default_rng(5)
    for _ in range(40):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 15))
        table = np.zeros((a.size + 1, b.size + 1), int)
        for i in range(1, a.size + 1):
            for j in range(1, b.size + 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert decontaminate.align(a, b)[0] == pytest.approx(table.max() / (2 * a.size))


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.no_truncation()
    plain.no_padding()
    texts = [None, "", "Hello, World!! it's 12345 o'clock", "ÉCOLE ΑΣ ΟΔΟΣ ß İstanbul", "<|endoftext|> x<|startoftext|>", "日本語 \U0001F600‍",
             "a" * 500, "thereinafter unbelievablywrongword " * 50, "x́y\r\n\tz", "naïve café's WE'LL", "\u0000�  end"]
    got = rows(bpe.encode(spark.createDataFrame(list(enumerate(texts)), DOCS), bpe.read_spec(spark, path), also=("ids", "decoded")))
    for k, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert got[k]["ids"] == ids and got[k]["n_tokens"] == len(ids), text
        assert got[k]["decoded"] == plain.decode(ids, skip_special_tokens=False), text
        assert got[k]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>no</article>";</script></head>
<body><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div><!-- <p>gone</p> -->
<article><h1>Head &amp; tail</h1><p><b>Bold</b>er <i>text</i><br>here<p>Second&nbsp;block &lt;b&gt;</p><aside>Aside</aside>
<form><input value=">">Search</form><div id="comments"><p>Me too</p></div></article><footer>&copy; x</footer></body></html>"""


def test_page_text():
    assert pages.main_text(PAGE) == "Head & tail Bolder text here Second block <b>"
    assert pages.main_text("<body><p>One<div class='cookie notice'>No</div><p>Two") == "One Two"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>Menu</nav>") == ""


def test_page_rows(spark):
    frame = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (None, "u", "", None)], "page_id bigint, url string, html string, text string")
    got = rows(pages.extract(frame), "page_id")
    assert got[1]["n_chars"] == len(got[1]["text"]) > 0 and got[2]["text"] == got[None]["text"] == ""


@pytest.fixture(scope="module")
def secret_model(spark):
    rng = random.Random(6)
    return secrets.learn(spark.createDataFrame([(k, sentence(rng, 80)) for k in range(50)], DOCS))


def test_secret_patterns_and_network(spark, secret_model):
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made_up = ["ghp_" + "".join(rng.choices(letters, k=36)) for _ in range(30)]  # not real keys
    texts = [f"{sentence(rng, 5)} {k} {sentence(rng, 5)}" for k in made_up]
    fixed = [None, "", 'é Token = "abcdef12" x', "token: token: abcdef1", "AKIA" + "A1" * 8, "0123456789abcdef" * 2, "card 4444333322221111 and 2024-01-01"]
    got = rows(secrets.find(spark.createDataFrame(list(enumerate(fixed + texts)), DOCS), secret_model))
    assert [got[k]["spans"] for k in range(7)] == ["", "", "assign:2:19", "", "access:0:20", "hex:0:32", ""]
    assert got[2]["base_sha256"] == hashlib.sha256(b"assign:2:19").hexdigest()
    assert sum(got[k + 7]["n_learned"] for k in range(30)) >= 27


@pytest.mark.parametrize("prefix", ["sk_live_", "svc-"])
def test_keys_that_are_common_in_the_corpus_are_found(spark, prefix):
    rng = random.Random(15)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made_up = [prefix + "".join(rng.choices(letters, k=24)) for _ in range(2000)]  # not real keys
    frame = spark.createDataFrame([(k, f"{sentence(rng, 8)} {key} {sentence(rng, 8)}") for k, key in enumerate(made_up)], DOCS)
    found = secrets.find(frame, secrets.learn(frame)).where("n_learned > 0").count()
    assert found >= 1900


def test_text_counts_match_plain_counts(spark, odd):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("ab*$cd|") for _ in range(rng.randrange(60))) + "\n" + "\n".join(rng.choice(["x", "y z", " ", ""]) for _ in range(9)) for _ in range(80)]
    texts += [t for _, t in odd[0]]
    got = rows(rules.text_counts(spark.createDataFrame(list(enumerate(texts)), DOCS)))
    for k, text in enumerate(texts):
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        at = {}
        for i in range(len(words) - 4):
            at.setdefault(tuple(words[i:i + 5]), []).append(i)
        again = {i + j for places in at.values() if len(places) > 1 for i in places for j in range(5)}
        assert tuple(got[k])[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                     len(lines) - len(set(lines)), len(again)), text


def test_rules_learn_a_threshold():
    rng = random.Random(9)
    data = []
    for _ in range(600):
        row = {k: rng.random() for k in rules.measures()}
        data.append(row | {"y": int(not (row["symbols_per_word"] > 0.7 and row["n_words"] > 0.4))})
    learned = rules.learn_rules(data)
    assert {c.measure for rule in learned for c in rule} >= {"symbols_per_word"}
    meets = lambda r, c: r[c.measure] > c.bound if c.above else r[c.measure] <= c.bound
    wrong = sum(any(all(meets(r, c) for c in rule) for rule in learned) == bool(r["y"]) for r in data)
    assert wrong <= 30
    assert rules.learn_rules([]) == []


def test_rule_verdicts_without_labels(spark, odd):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = rules.judge(odd[1], labels).collect()
    assert len(got) == len(odd[0]) and {r["kept"] for r in got if r["n_words"] < 10} == {False}


def test_quality_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(10)
    make = lambda n: pd.DataFrame([
        (sentence(rng, 120, 300) + (". utterly vile words . " if bad else ". ") + sentence(rng, 60, 300), int(bad)) for bad in (k % 2 == 0 for k in range(n))],
        columns=["text", "y"])
    model, held = toxicity.fit(make(400)), make(100)
    frame = spark.createDataFrame(list(enumerate([*held["text"], None, ""])), DOCS)
    got = rows(toxicity.score(frame, model))
    assert np.mean([(got[k]["score"] >= 0.5) == held["y"][k] for k in range(100)]) >= 0.95
    assert got[100]["score"] == got[101]["score"] == 0
    hit = next(k for k in range(100) if held["y"][k] and got[k]["score"] >= 0.5)
    assert any("vile" in held["text"][hit][s["start"]:s["end"]] for s in got[hit]["sentences"])

    junk = lambda: " ".join(f"{w}$$$" for w in sentence(rng, 90).split())
    make = lambda n: pd.DataFrame([(junk() if k % 2 else sentence(rng, 90), (k + 1) % 2) for k in range(n)], columns=["text", "y"])
    model, held = quality.fit(make(200)), make(60)
    frame = spark.createDataFrame(list(enumerate([*held["text"], None, ""])), DOCS)
    got = rows(quality.score(frame, model))
    assert np.mean([(got[k]["score"] >= 0.3) == held["y"][k] for k in range(60)]) >= 0.95
    kept = {r["doc_id"] for r in quality.without_poor(frame, model).collect()}
    assert kept == {k for k, r in got.items() if r["score"] >= 0.3}


def test_languages(spark):
    rng = random.Random(11)
    alphabets = {"aa": "abcdefgh", "bb": "defghijk", "cc": "éèàçabc"}
    data = [(k, " ".join("".join(rng.choices(letters, k=5)) for _ in range(40)), lang)
            for k, (lang, letters) in enumerate(list(alphabets.items()) * 40)]
    data += [(500, None, "aa"), (501, "123 !", "bb"), (502, "abc", None)]
    frame = spark.createDataFrame(data, "doc_id bigint, text string, lang string")
    profiles = language.learn_profiles(frame, labelled.fold(4) != 2)
    got = rows(language.predict(frame, profiles))
    assert [k for k, _, lang in data[:-3] if got[k]["lang_pred"] != lang] == []
    assert got[500]["lang_pred"] == got[501]["lang_pred"] == "und" and all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in language.predict(frame, {}).collect()} == {"und"}


def test_language_with_only_long_texts_is_learned(spark):
    rng = random.Random(16)
    make = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    data = [(k, make("abcdefgh", 40), "aa") for k in range(20)] + [(k, make("mnopqrst", 400), "bb") for k in range(20, 40)]
    frame = spark.createDataFrame(data + [(50, "1 " * 600, "cc")], "doc_id bigint, text string, lang string")
    profiles = language.learn_profiles(frame, labelled.fold(1) == 0, chars=1000)
    assert sorted(profiles) == ["aa", "bb"]
    got = rows(language.predict(frame, profiles))
    assert [k for k, _, lang in data if got[k]["lang_pred"] != lang] == []


def test_row_by_row_operators_take_odd_rows(spark, odd, secret_model):
    data, frame = odd
    none = pd.DataFrame({"text": [], "y": []})
    spec = bpe.read_spec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for apply in (lambda d: toxicity.score(d, toxicity.fit(none)), lambda d: quality.score(d, quality.fit(none)),
                  lambda d: language.predict(d, {}), lambda d: bpe.encode(d, spec), lambda d: secrets.find(d, secret_model),
                  lambda d: ngram_join.near_duplicate_classes(d), lambda d: line_dedup.without_repeated_passages(d)):
        assert sorted(str(r["doc_id"]) for r in apply(frame).collect()) == sorted(str(k) for k, _ in data)
        assert apply(frame.limit(0)).isEmpty()


def test_pipeline_over_a_folder(spark, scratch):
    import corpus_pipeline

    rng = random.Random(12)
    good = [sentence(rng, 80) for _ in range(40)]
    texts = good + good[:5] + [" ".join(f"{w}$$$" for w in sentence(rng, 60).split()) for _ in range(20)] + [good[0] + " " + good[39]]
    docs = [(k, t, "en", "s", len(t)) for k, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int("$$$" not in t), 0) for k, t in enumerate(texts)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, good[39])], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = sorted(r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect())
    assert got == list(range(39))
