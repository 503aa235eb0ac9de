"""Restocking forecasts over made-up sales."""

import datetime as dt
import random

from fleetpay.operators import restock
from tests.fixtures import at, mirror, pay

END = 400 * 86400
WEEK = 7 * 86400


def sales(spark, last_week: int):
    """Twenty products whose sales rise or fall; ``last_week`` changes only the latest."""
    payments, vends = [pay(0, 0, True, END)], [(0, 1, "o", "P0", "W", True, False, "AED")]
    for product in range(20):
        for week in range(30):
            rng = random.Random(100 * product + week)
            usual = max(0, 12 - week if product % 2 else week // 3)
            for _ in range(usual + rng.randrange(3) if week else last_week * product):
                k = len(payments)
                payments.append(pay(k, k, True, END - week * WEEK - rng.randrange(1, WEEK)))
                vends.append((k, 1 + product % 2, "o", f"P{product}", "W", True, False, "AED"))
    # The start of the last week belongs to the week before.
    payments.append(pay(len(payments), len(payments), True, END - WEEK))
    vends.append((len(vends), 1, "o", "P0", "W", True, False, "AED"))
    return mirror(spark, payments, vends=vends), payments, vends


def test_forecasts(spark):
    m, payments, vends = sales(spark, 1)
    got = {(r["sn"], r["product_id"]): r for r in restock.restock_forecast(m).collect()}
    counts = {}
    for (_, _, _, time, *_), vend in zip(payments, vends):
        age = (at(END) - time) // dt.timedelta(seconds=WEEK)
        counts.setdefault(("SN-A" if vend[1] == 1 else "SN-B", vend[3]), []).append(age)
    assert got.keys() == counts.keys()
    for pair, ages in counts.items():
        assert got[pair]["sold"] == ages.count(0) and got[pair]["mean8"] == sum(1 <= a <= 8 for a in ages) / 8
        assert got[pair]["backtest"] >= 0 and got[pair]["next_week"] >= 0
    # Another last week changes the forecast for the next, but no backtest.
    other = {(r["sn"], r["product_id"]): r for r in restock.restock_forecast(sales(spark, 3)[0]).collect()}
    assert all(abs(other[pair]["backtest"] - row["backtest"]) < 1e-9 for pair, row in got.items())
    assert any(other[pair]["next_week"] != row["next_week"] for pair, row in got.items())
