"""Key figures over seven made-up payments, with results worked out by hand."""

import pytest

from fleetpay.operators import growth, kpi, published
from tests.fixtures import card, mirror, mistap_card, pay
from tests.test_worked_reports import DAY, rows

FEB, MAR = "2025-02", "2025-03"
EXPECTED = [
    # Payment 1 is delivered twice and counts once.
    (kpi.kpi_summary, ("attempts", "approved", "revenue", "median_check"), [(7, 3, 16.0, 4.0)]),
    (kpi.kpi_monthly, ("month", "attempts", "ok", "revenue", "cash", "cashless", "declined"),
     [(FEB, 2, 1, 10.0, 0.0, 10.0, 0), (MAR, 5, 2, 6.0, 2.0, 4.0, 3)]),
    (kpi.pay_type_mix, ("kind", "payments", "revenue"), [("cash", 1, 2.0), ("cashless", 2, 14.0)]),
    (kpi.declines_monthly, ("month", "declined", "attempts", "decline_pct"), [(FEB, 0, 2, 0.0), (MAR, 3, 5, 60.0)]),
    (kpi.decline_codes, ("code", "cnt"), [("(empty)", 1), ("116", 1), ("CE", 1)]),
    (kpi.org_revenue, ("org", "payments", "revenue"), [("lumen-playland", 3, 16.0)]),
    (kpi.terminal_top, ("sn", "payments", "revenue"), [("SN-A", 2, 12.0), ("SN-B", 1, 4.0)]),
    (kpi.entry_mode_mix, ("mode", "cnt", "share_pct"), [("EMV CONTACTLESS", 1, 50.0), ("QR CODE READ", 1, 50.0)]),
    (kpi.hour_profile, ("hour", "payments", "revenue"), [(12, 2, 14.0), (13, 1, 2.0)]),
    # All three approved payments fall on Saturdays.
    (kpi.dow_profile, ("dow", "payments", "revenue"), [(6, 3, 16.0)]),
    (growth.cash_share_monthly, ("month", "cash", "cashless"), [(FEB, 0.0, 10.0), (MAR, 2.0, 4.0)]),
    # The mis-tap is no decline here.
    (published.issuer_vs_technical, ("month", "declined", "technical", "issuer"), [(FEB, 0, 0, 0), (MAR, 2, 1, 1)]),
    (published.mean_median_ratio, ("month", "mean_rev", "median_rev", "ratio"), [(FEB, 10.0, 10.0, 1.0), (MAR, 3.0, 3.0, 1.0)]),
    (published.approx_median_check_monthly, ("month", "n", "p50", "p90"), [(FEB, 1, 10.0, 10.0), (MAR, 2, 2.0, 4.0)]),
]


@pytest.fixture(scope="module")
def attempts(spark):
    payments = [pay(1, 1, True, 0, cashless="4.00"), pay(1, 1, True, 0, cashless="4.00"), pay(2, 1, False, 60, cashless="9.00"),
                pay(3, 2, True, 3600, cash="2.00", cashless=None), pay(4, 2, False, 2 * DAY), pay(5, 1, False, 2 * DAY + 60, cashless="0.00"),
                pay(6, 2, True, -28 * DAY, cashless="10.00"), pay(7, 1, None, -28 * DAY)]
    return mirror(spark, payments, [card(1, code="00"), card(2, code="CE"), card(4, code="116"), mistap_card(5),
                                    card(6, code="00", entry="QR CODE READ")])


@pytest.mark.parametrize("report, columns, expected", EXPECTED, ids=[e[0].__name__ for e in EXPECTED])
def test_key_figures(attempts, report, columns, expected):
    assert rows(report(attempts), *columns) == expected
