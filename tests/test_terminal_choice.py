"""Organization and venue reports over made-up payments, worked out by hand."""

import pytest

from fleetpay.operators import mistap, org
from fleetpay.plans.reports import pin_inputs
from tests.fixtures import mirror, mistap_card, pay

DAY = 86_400


def vend(vid, unit, label):
    return vid, unit, label, "P1", "Water", True, False, "AED"


def unit(uid, sn):
    return uid, sn, "T", "label", "Hall", "City", "R", "Addr", "AE", "UTC", 1_700_000_000


def rows(df, *columns):
    return sorted(tuple(float(v) if hasattr(v, "quantize") else v for v in r) for r in df.select(*columns).collect())


@pytest.fixture(params=["live", "pinned"])
def opened(request):
    """Reports must agree on the live tables and on a pinned star."""
    return (lambda m: m) if request.param == "live" else pin_inputs


def test_a_terminal_belongs_to_the_label_of_its_latest_payment(spark, opened):
    m = opened(mirror(
        spark, [pay(1, 1, True, 0, cashless="2.00"), pay(2, 2, True, DAY, cashless="3.00"), pay(3, 3, True, 0, cashless="5.00"),
                pay(4, 2, False, 10), pay(5, 3, True, -200 * DAY)],
        [mistap_card(4)], vends=[vend(1, 1, "old"), vend(2, 1, "new"), vend(3, 2, "old")]))
    columns = "month", "terminals", "attempts", "approved", "revenue"
    assert rows(org.org_monthly(m, "new"), *columns) == [("2025-03", 1, 2, 2, 5.0)]
    assert rows(org.org_monthly(m, "old"), *columns) == [("2025-03", 1, 1, 1, 5.0)]
    assert rows(org.org_monthly(m, "none"), *columns) == []


def test_share_of_the_best_terminals(spark, opened):
    revenue = [10] * 5 + [8] * 5 + [5] * 2
    m = opened(mirror(
        spark, [pay(k, k, True, k, cashless=f"{r}.00") for k, r in enumerate(revenue)],
        vends=[vend(k, k, "mine") for k in range(12)], units=[unit(k, f"SN-{k}") for k in range(12)]))
    got = rows(org.revenue_concentration(m, "mine"), "terminals", "top5_pct", "top10_pct", "median_rev")
    assert got == [(12, 50.0, 90.0, 8.0)]


def test_venue_by_dominant_label(spark, opened):
    taps, paid = {1: 0, 2: 60, 4: 1000}, {3: 100, 5: 1300}
    m = opened(mirror(
        spark, [pay(k, 2, False, s) for k, s in taps.items()] + [pay(k, 2, True, s) for k, s in paid.items()]
        + [pay(6, 3, True, 5000), pay(7, 1, True, 0)], [mistap_card(k) for k in taps],
        vends=[vend(1, 2, "other"), vend(2, 1, "Lumen-PLAYLAND"), vend(3, 1, "other")]))
    assert rows(mistap.venue_perimeter(m), "terminals", "attempts", "taps", "approved", "revenue") == [(1, 6, 3, 3, 3.0)]
    # The tap at 1000 s is followed by a payment only after five minutes.
    assert rows(mistap.paid_after_mistap(m), "month", "taps", "recovered", "walked_away") == [("2025-03", 3, 2, 1)]
    assert rows(mistap.guest_tries(m), "month", "taps", "guests", "taps_per_guest") == [("2025-03", 3, 2, 1.5)]
    assert rows(mistap.taps_by_hour(m), "hour", "attempts", "taps") == [(12, 5, 3), (13, 1, 0)]
