"""Hot keys: one terminal and one group of copies holding a large share of rows.

The rows are made up for the test.  Results are compared with values computed
here in plain Python, once with broadcast joins allowed and once with them
switched off so the shuffle (sort-merge) path runs as it would at scale.
"""

from collections import defaultdict
from decimal import Decimal

import pytest

from fleetpay.operators import kpi
from tests.fixtures import card, mirror, pay

N = 300
COPIES = 150


def _rows():
    payments, cards, vends = [], [], []
    for i in range(1, N + 1):
        ok = i % 3 != 0
        payments.append(pay(i, i, ok, i * 60, cash=None, cashless=f"{1 + i % 7}.50"))
        cards.append(card(i, code="00" if ok else "05", rrn=str(1000 + i), amount=f"{1 + i % 7}.50"))
        # Two thirds of the payments sell on the first terminal.
        vends.append((i, 1 if i <= 2 * N // 3 else 2, "lumen-playland", "P1", "Water", True, False, "AED"))
    # Copies of payment 1 and extra card rows for it: a third of all rows.
    payments += [pay(1, 1, True, 60, cash=None, cashless="2.50")] * COPIES
    cards += [card(1, code="CE", rrn=str(5000 + k)) for k in range(COPIES)]
    return payments, cards, vends


def _expected():
    attempts, approved, revenue = 0, 0, Decimal(0)
    per_sn = defaultdict(lambda: [0, Decimal(0)])
    for i in range(1, N + 1):
        attempts += 1
        if i % 3 != 0:
            amount = Decimal(f"{1 + i % 7}.50")
            approved += 1
            revenue += amount
            sn = "SN-A" if i <= 2 * N // 3 else "SN-B"
            per_sn[sn][0] += 1
            per_sn[sn][1] += amount
    return attempts, approved, revenue, {k: tuple(v) for k, v in per_sn.items()}


@pytest.fixture(params=["broadcast", "shuffle"])
def hot_mirror(spark, request):
    key = "spark.sql.autoBroadcastJoinThreshold"
    keep = spark.conf.get(key)
    if request.param == "shuffle":
        spark.conf.set(key, "-1")
    payments, cards, vends = _rows()
    yield mirror(spark, payments, cards, vends=vends)
    spark.conf.set(key, keep)


def test_hot_copies_count_once(hot_mirror):
    attempts, approved, revenue, _ = _expected()
    r = kpi.kpi_summary(hot_mirror).collect()[0]
    assert (r.attempts, r.approved, r.revenue) == (attempts, approved, revenue)


def test_hot_terminal_totals(hot_mirror):
    *_, per_sn = _expected()
    got = {r.sn: (r.payments, r.revenue) for r in kpi.terminal_top(hot_mirror).collect()}
    assert got == per_sn


def test_hot_card_rows_pick_lowest_rrn(hot_mirror):
    codes = {r.code: r.cnt for r in kpi.decline_codes(hot_mirror).collect()}
    # Payment 1's lowest rrn carries "00"; its "CE" copies never count.
    assert "CE" not in codes and codes.get("05") == N // 3
