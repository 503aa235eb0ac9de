"""Groups of similar documents are opened only where their n-gram union allows a link.

All texts are made up for the tests.
"""

import random

import pytest

from fleetpay.llm import ngram_join
from tests.llm.test_corpus import DOCS, plain_classes, rows, sentence


def test_reach_covers_every_link_between_groups(spark):
    rng = random.Random(21)
    sets, unions = {}, {}
    for node in range(120):
        family, group = node % 2, rng.randrange(6)
        base = range(0, 30) if node % 3 else range(1000 * (node % 5), 1000 * (node % 5) + 30)
        sets[node] = (family, group, {g if rng.random() < 0.93 else rng.randrange(10**6) for g in base})
        unions.setdefault((family, group), set()).update(sets[node][2])
    least = {place: min(len(s) for f, g, s in sets.values() if (f, g) == place) for place in unions}
    table = [(f, g, k, len(s), sorted(s)) for k, (f, g, s) in sets.items()]
    table += [(*place, None, least[place], sorted(union)) for place, union in unions.items()]
    frame = spark.createDataFrame(table, "family bigint, group bigint, node bigint, least bigint, grams array<bigint>")
    asking = spark.createDataFrame([(k,) for k in range(0, 120, 4)], "node bigint")
    got = {(r["family"], r["group"], r["node"]) for r in ngram_join.groups_in_reach(frame, asking, 80).collect()}

    needed, bound = set(), set()
    for k in range(0, 120, 4):
        family, own, mine = sets[k]
        for (f, g), union in unions.items():
            if f == family and g != own and 100 * len(mine & union) >= 80 * len(mine):
                bound.add((f, g, k))
        for f, g, other in sets.values():
            if f == family and g != own and 100 * len(mine & other) >= 80 * len(mine | other):
                needed.add((f, g, k))
    assert needed and needed <= got <= bound
    assert len(got) < 30 * 5        # not every group is opened


def test_edits_spread_over_a_group_do_not_open_it(spark):
    """Each edit of a document is in the other group, but no document there has two of them."""
    rng, side = random.Random(8), 15
    sets = {}
    for k in range(side):
        for group, edits in enumerate(([1000 + side * k + i for i in range(side)], [1000 + side * i + k for i in range(side)])):
            sets[2 * k + group] = (group, set(rng.sample(range(147), 147 - side)) | set(edits))
    unions = {g: set().union(*(s for group, s in sets.values() if group == g)) for g in (0, 1)}
    assert all(100 * len(s & unions[1 - g]) == 100 * len(s) for g, s in sets.values())
    table = [(0, g, k, len(s), sorted(s)) for k, (g, s) in sets.items()]
    table += [(0, g, None, 147, sorted(union)) for g, union in unions.items()]
    frame = spark.createDataFrame(table, "family bigint, group bigint, node bigint, least bigint, grams array<bigint>")
    assert ngram_join.groups_in_reach(frame, frame.select("node").dropna(), 85).collect() == []


@pytest.mark.parametrize("own_words", [12, 30])
def test_large_family_without_a_main_part(spark, monkeypatch, own_words):
    """One template holds many small classes; their links are found across groups."""
    monkeypatch.setattr(ngram_join, "GROUP_DOCS", 8)
    monkeypatch.setattr(ngram_join, "PIVOTS", 2)
    rng = random.Random(own_words)
    template, texts = sentence(rng, 80), []
    for _ in range(25):
        own = sentence(rng, own_words).split()
        for _ in range(rng.choice([1, 3, 9])):
            copy = list(own)
            copy[rng.randrange(own_words)] = f"x{rng.randrange(10**6)}"
            texts.append((len(texts), template + " " + " ".join(copy)))
    rng.shuffle(texts)
    got = rows(ngram_join.near_duplicate_classes(spark.createDataFrame(texts, DOCS), n=4, percent=85))
    want = plain_classes(texts, 4, 85)
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == want
    assert len({c for _, c in want.values()}) > 1
