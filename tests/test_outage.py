"""Outage context range join against a brute-force pair scan."""

import random

from fleetpay.operators import outage
from tests.fixtures import at, card, mirror, pay

WINDOW_MIN = 10


def test_context_equals_pair_scan(spark):
    rnd = random.Random(7)
    payments, cards = [], []
    t = 0
    for pid in range(1, 160):
        t += rnd.choice([0, 5, 60, 599, 600, 601, 1200, 3000])
        vend = rnd.choice([1, 2])
        if rnd.random() < 0.3:
            payments.append(pay(pid, vend, False, t))
            cards.append(card(pid, code="CE", rrn=str(pid)))
        else:
            ok = rnd.random() < 0.8
            payments.append(pay(pid, vend, ok, t))
            cards.append(card(pid, code="00" if ok else "05", rrn=str(pid)))
    day = str(at(t).date())
    m = mirror(spark, payments, cards)
    got = sorted((r.ce_id, r.id, r.is_event) for r in outage.ce_context(m, day=day, window_min=WINDOW_MIN).collect())

    sn_of = {1: "SN-B", 2: "SN-A"}  # vend 1 -> unit 2, vend 2 -> unit 1 in the fixture
    code = {c[0]: c[1] for c in cards}
    want = []
    for e in payments:
        if e[3] is None or e[3].date() != at(t).date() or e[2] is not False or code[e[0]] != "CE":
            continue
        for r in payments:
            if sn_of[r[1]] == sn_of[e[1]] and abs((r[3] - e[3]).total_seconds()) <= WINDOW_MIN * 60:
                want.append((e[0], r[0], r[3] == e[3]))
    assert got == sorted(want) and len(got) > 0
