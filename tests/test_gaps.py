"""Time-gap operators against brute-force pair scans on hand-built rows."""

import random
from collections import defaultdict

import pytest

from fleetpay.operators import mistap
from tests.fixtures import T0, card, mirror, mistap_card, pay

GAP = 180


def _rows(seed: int):
    """Taps and approvals on two terminals with gaps at and around the limit."""
    rnd = random.Random(seed)
    payments, cards = [], []
    pid = 0
    for vend in (1, 2):  # vend 1 -> terminal SN-B, vend 2 -> SN-A
        t = rnd.randint(0, 50)
        for _ in range(60):
            t += rnd.choice([0, 1, 60, GAP - 1e-6, GAP + 1e-6, GAP - 1, GAP, GAP + 1, 2 * GAP, 400, 86_400 * 20])
            pid += 1
            kind = rnd.random()
            if kind < 0.55:
                payments.append(pay(pid, vend, False, t))
                cards.append(mistap_card(pid, rrn=str(pid)))
            elif kind < 0.85:
                payments.append(pay(pid, vend, True, t))
                cards.append(card(pid, code="00", rrn=str(pid)))
            else:
                payments.append(pay(pid, vend, False, t))
                cards.append(card(pid, code="05", rrn=str(pid)))
    payments.append(pay(pid + 1, 1, False, None))
    cards.append(mistap_card(pid + 1))
    return payments, cards


def _month(ts):
    return ts.strftime("%Y-%m")


def _brute(payments, cards):
    mis = {c[0] for c in cards if c[3] == "CONTACTLESS" and not c[4] and not c[5]}
    by_sn = defaultdict(list)
    for p in payments:
        if p[3] is not None:
            by_sn[p[1]].append(p)
    recovered, taps, guests = defaultdict(int), defaultdict(int), defaultdict(int)
    for rows in by_sn.values():
        oks = [p[3] for p in rows if p[2] is True]
        tap_rows = sorted([p for p in rows if p[0] in mis], key=lambda p: (p[3], p[0]))
        prev = None
        for p in tap_rows:
            t = p[3]
            taps[_month(t)] += 1
            nxt = min((o for o in oks if o > t), default=None)
            if nxt is not None and (nxt - t).total_seconds() <= GAP:
                recovered[_month(t)] += 1
            if prev is None or (t - prev).total_seconds() > GAP:
                guests[_month(t)] += 1
            prev = t
    return taps, recovered, guests


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_paid_after_mistap_matches_pair_scan(spark, seed):
    payments, cards = _rows(seed)
    taps, recovered, _ = _brute(payments, cards)
    got = {r.month: (r.taps, r.recovered) for r in mistap.paid_after_mistap(mirror(spark, payments, cards)).collect()}
    assert got == {k: (taps[k], recovered[k]) for k in taps}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_guest_sessions_match_sequential_scan(spark, seed):
    payments, cards = _rows(seed)
    taps, _, guests = _brute(payments, cards)
    got = {r.month: (r.taps, r.guests) for r in mistap.guest_tries(mirror(spark, payments, cards)).collect()}
    assert got == {k: (taps[k], guests[k]) for k in taps}


def test_exact_gap_continues_session_and_recovers(spark):
    payments = [pay(1, 1, False, 0), pay(2, 1, False, GAP), pay(3, 1, True, 2 * GAP),
                pay(4, 1, False, 3 * GAP + 1), pay(5, 1, False, 3 * GAP + 1)]
    cards = [mistap_card(1, "1"), mistap_card(2, "2"), card(3, code="00", rrn="3"), mistap_card(4, "4"),
             mistap_card(5, "5")]
    m = mirror(spark, payments, cards)
    g = mistap.guest_tries(m).collect()[0]
    assert (g.taps, g.guests) == (4, 2)
    r = mistap.paid_after_mistap(m).collect()[0]
    assert (r.taps, r.recovered) == (4, 1)
    assert T0.month == 3
