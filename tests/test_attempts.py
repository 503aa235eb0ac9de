"""Jobs that compare attempts with each other, against plain loops over the same
rows.  All payments, terminals and labels are made up for the tests."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import groupby

import pytest

from fleetpay.operators import fleet, org, outage, purchases, reconcile
from tests.attempts import UTC, Rows, by, check
from tests.fixtures import mirror

@pytest.fixture(scope="module", params=[1, 2])
def rows(spark, request):
    return Rows(spark, request.param)


def test_lost_sales(rows):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for tries in by(rows.joined(), lambda r: r["vend"]).values():
        failed = [r for r in tries if r["tech"]]
        if failed:
            first = min((r["at"] for r in failed if r["at"]), default=None)
            saved = any(r["ok"] for r in tries)
            g = want[first and f"{first:%Y-%m}", tries[0]["org"]]
            for k, add in enumerate((len(failed), 1, saved, not saved, 0 if saved else max(r["amount"] for r in failed))):
                g[k] += add
    check(purchases.lost_sales(rows.mirror), ((*k, *g, 100 * g[2] / g[1]) for k, g in want.items()))


def test_refund_claims(rows):
    want = []
    paid = [r for r in rows.joined(mistaps=True) if r["ok"] and r["amount"] > 0]
    for vend, tries in by(paid, lambda r: r["vend"]).items():
        r, total = tries[0], sum(t["amount"] for t in tries)
        reason = "cancelled" if r["cancelled"] else "not completed" if r["done"] is False else "paid twice" if len(tries) > 1 else None
        if reason:
            due = total - max(t["amount"] for t in tries) if reason == "paid twice" else total
            want.append((vend, r["sn"], r["org"], "Water", reason, max((t["at"] for t in tries if t["at"]), default=None),
                         len(tries), total, sum(t["cashless"] for t in tries), due))
    got = purchases.refund_claims(rows.mirror).filter("sn is not null")
    check(got, want)


@pytest.mark.parametrize("minutes", [0, 10, 45])
def test_shared_errors(rows, minutes):
    errors = [r for r in rows.joined() if r["ok"] is False and r["code"] == "CE" and r["at"]]
    want = []
    for sn, own in by(errors, lambda r: r["sn"]).items():
        shared = sum(any(o["sn"] != sn and abs(o["at"] - r["at"]) <= dt.timedelta(minutes=minutes) for o in errors) for r in own)
        days = by(own, lambda r: r["at"].date())
        want.append((sn, len(own), shared, len(own) - shared, 100 * shared / len(own), len(days), max(map(len, days.values()))))
    check(outage.ce_shared_or_local(rows.mirror, minutes), want)


def test_terminal_outages(rows):
    want = []
    counted = [r for r in rows.joined() if r["at"] and r["ok"] is not None and (not r["ok"] or r["cashless"])]
    for sn, own in by(counted, lambda r: r["sn"]).items():
        own.sort(key=lambda r: (r["at"], r["id"]))
        runs = [(failed, list(run)) for failed, run in groupby(own, lambda r: r["tech"])]
        for k, (failed, run) in enumerate(runs):
            vends = len({r["vend"] for r in run})
            if failed and vends >= 2:
                end = runs[k + 1][1][0]["at"] if k + 1 < len(runs) else None
                want.append((sn, run[0]["id"], run[0]["at"], run[-1]["at"], len(run), vends, end,
                             end and (end - run[0]["at"]).total_seconds() / 60))
    check(outage.terminal_outages(rows.mirror), want)


def clean(text):
    return (text or "").strip().lower() or None


def test_owner_history(rows):
    want = []
    labelled = [r for r in rows.joined(mistaps=True) if r["at"] and clean(r["org"])]
    for sn, own in by(labelled, lambda r: r["sn"]).items():
        own.sort(key=lambda r: (r["at"], r["id"]))
        labels = [clean(r["org"]) for r in own]
        fixed = [labels[k - 1] if 0 < k < len(own) - 1 and labels[k - 1] == labels[k + 1] else x for k, x in enumerate(labels)]
        runs = [list(run) for _, run in groupby(zip(fixed, own), lambda x: x[0])]
        for k, run in enumerate(runs):
            want.append((sn, k + 1, run[0][0], run[0][1]["at"], runs[k + 1][0][1]["at"] if k + 1 < len(runs) else None, len(run)))
    check(fleet.owner_history(rows.mirror), want)


@pytest.mark.parametrize("gap", [0, 31, 60])
def test_replaced_terminals(rows, gap):
    dated = [r for r in rows.joined(mistaps=True) if r["at"]]
    anchor = max(r["at"] for r in dated).date()
    spans = {sn: (min(r["at"] for r in own).date(), max(own, key=lambda r: (r["at"], r["id"])))
             for sn, own in by(dated, lambda r: r["sn"]).items()}
    want = []
    for sn, (_, last) in spans.items():
        stopped = last["at"].date()
        new = [(start, other) for other, (start, end) in spans.items() if other != sn and clean(end["address"])
               and clean(end["address"]) == clean(last["address"]) and 0 <= (start - stopped).days <= gap]
        if new and (anchor - stopped).days >= 0:
            want.append((sn, min(new)[1], last["address"], stopped, min(new)[0], (min(new)[0] - stopped).days))
    got = fleet.replaced_terminals(rows.mirror, max_gap=gap, silent_days=0)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_replacement_ties(spark):
    """Two old terminals share the one new terminal that started first; of two
    that started on a day, the smaller serial counts, and never the old one itself."""
    day = lambda d: dt.datetime(2025, 3, d, 12)
    place = {1: "OLD-1", 2: "OLD-2", 3: "NEW-2", 4: "NEW-1", 5: "LATE"}
    starts = {1: (1, 10), 2: (10, 10), 3: (12, 30), 4: (12, 30), 5: (13, 30)}
    payments = [(10 * u + k, u, True, day(d), Decimal(1), None, day(31).replace(tzinfo=UTC)) for u, days in starts.items() for k, d in enumerate(days)]
    m = mirror(spark, payments, vends=[(u, u, "o", "P", "W", True, False, "AED") for u in place],
               units=[(u, sn, "T", "o", "L", "C", "R", "Pier 5" if u % 2 else " PIER 5 ", "AE", "UTC", 1) for u, sn in place.items()])
    got = {r["old_sn"]: (r["new_sn"], r["gap_days"]) for r in fleet.replaced_terminals(m).collect()}
    assert got == {"OLD-1": ("OLD-2", 0), "OLD-2": ("NEW-1", 2)}


def test_active_terminals_rolling(rows):
    sold = {(r["at"].date(), r["sn"]) for r in rows.joined(mistaps=True) if r["ok"] and r["at"]}
    want = []
    for day in {d for d, _ in sold}:
        within = lambda lo, hi: {sn for d, sn in sold if lo <= (day - d).days <= hi}
        want.append((day, len(within(0, 0)), len(within(0, 6)), len(within(0, 27)), len(within(28, 55) - within(0, 27))))
    check(fleet.active_terminals_rolling(rows.mirror), want)


def test_field_service_list(rows):
    base = list(rows.joined())
    anchor = max(r["at"] for r in base if r["at"]).date()
    want = []
    for sn, own in by(base, lambda r: r["sn"]).items():
        now = [r for r in own if r["at"] and r["at"].date() >= anchor.replace(day=1)]
        ce = sum(r["ok"] is False and r["code"] == "CE" for r in now)
        sold = sum(bool(r["ok"]) for r in own)
        last = max(own, key=lambda r: (r["at"] or dt.datetime.min, r["id"]))
        pct = 100 * ce / len(now) if now else None
        idle = (anchor - last["at"].date()).days
        priority = 1 if now and not sold else 2 if len(now) >= 30 and pct > 5 else 3 if sold and idle > 30 else None
        if priority:
            want.append((priority, sn, "Hall", last["org"] or "—", len(now), ce, pct, last["at"].date(), idle, sold))
    got = [tuple(r) for r in fleet.field_service_list(rows.mirror).collect()]
    assert got == sorted(want, key=lambda r: (r[0], -r[5], -r[9], r[1]))


def test_owner_restatement(rows):
    latest = max(p[3] for p in rows.payments.values() if p[3])
    start = dt.datetime(latest.year, latest.month - 1, 1)
    window = [r for r in rows.joined(mistaps=True) if r["at"] and r["at"] >= start]
    owner = {sn: max(own, key=lambda r: (r["at"], r["id"]))["org"] for sn, own in by(window, lambda r: r["sn"]).items()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in window:
        if not r["mistap"]:
            for k, label in ((0, r["org"]), (2, owner[r["sn"]])):
                g = want[f"{r['at']:%Y-%m}", label]
                g[k] += 1
                g[k + 1] += r["amount"] if r["ok"] else 0
    got = org.owner_restatement(rows.mirror, months=2)
    check(got, ((*k, *g, g[3] - g[1]) for k, g in want.items()))
    assert all(r["moved"] == 0 for r in got.groupBy("month").agg({"moved": "sum"}).withColumnRenamed("sum(moved)", "moved").collect())


def test_late_revenue(rows):
    want = defaultdict(lambda: [0, 0, 0, 0, dt.datetime.min.replace(tzinfo=UTC)])
    for _, _, good, at, cash, cashless, synced, _ in rows.payments.values():
        if good and at:
            g, amount = want[f"{at:%Y-%m}"], (cash or 0) + (cashless or 0)
            late = synced >= dt.datetime(at.year, at.month + 1, 1, tzinfo=UTC)
            g[:] = g[0] + 1, g[1] + amount, g[2] + late, g[3] + amount * late, max(g[4], synced)
    got = reconcile.late_revenue_monthly(rows.mirror).drop("last_sync")
    check(got, ((month, *g[:4], 100 * float(g[3]) / float(g[1]) if g[1] else None) for month, g in want.items()))
