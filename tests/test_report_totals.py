"""Totals of the reports against plain sums over the same made-up attempts."""

import datetime as dt

import pytest

from fleetpay.operators import export, growth, kpi, loss, published
from tests.attempts import Rows, by, check


@pytest.fixture(scope="module")
def rows(spark):
    return Rows(spark, 7)


class Sums:
    def __init__(self, attempts):
        paid = [r["amount"] for r in attempts if r["ok"]]
        real = [x for x in paid if x > 0]
        count = lambda test: sum(bool(test(r)) for r in attempts)
        self.n, self.ok, self.declined = len(attempts), len(paid), count(lambda r: r["ok"] is False)
        self.tech, self.units = count(lambda r: r["tech"]), len({r["unit"] for r in attempts})
        self.code = {c: count(lambda r: r["ok"] is False and r["code"] == c) for c in ("", "CE", "TO", "05")}
        self.revenue = sum(paid) if paid else None
        self.mean = float(sum(real)) / len(real) if real else None
        self.days = {r["at"].date() for r in attempts if r["at"]}

    def lost(self, times):
        return None if self.mean is None else times * self.mean


def pct(part, whole):
    return 100 * float(part) / float(whole) if whole else None


def sums(attempts, key):
    return {k: Sums(own) for k, own in by(attempts, key).items()}


def month(r):
    return r["at"] and f"{r['at']:%Y-%m}"


def since(attempts, day, end="9999-12-31"):
    lo, hi = dt.datetime.fromisoformat(day), dt.datetime.fromisoformat(end)
    return [r for r in attempts if r["at"] and lo <= r["at"] < hi]


MAR, APR, MAY = "2025-03-01", "2025-04-01", "2025-05-01"


def test_losses_by_terminal(rows):
    g = {sn: t for sn, t in sums(rows.joined(mistaps=True), lambda r: r["sn"]).items() if t.n >= 20}
    check(loss.loss_by_terminal(rows.mirror, min_attempts=20), (
        (sn, "Hall", t.n, t.declined, pct(t.declined, t.n), t.tech, t.mean, t.lost(t.declined)) for sn, t in g.items()))
    check(loss.tech_by_terminal(rows.mirror, min_attempts=20), (
        (sn, "Hall", t.n, t.tech, pct(t.tech, t.n), t.lost(t.tech)) for sn, t in g.items()))
    zones = by(g.values(), lambda t: next(z for z, least in (("a", 30), ("b", 15), ("c", 5), ("d", 1), ("e", 0)) if pct(t.tech, t.n) >= least))
    check(loss.tech_zones(rows.mirror, min_attempts=20), (
        (z, len(own), sum(t.n for t in own), sum(t.lost(t.tech) for t in own)) for z, own in zones.items()))
    top = loss.loss_by_terminal(rows.mirror, min_attempts=20, top=2).collect()
    assert [r["sn"] for r in top] == sorted(g, key=lambda sn: (-g[sn].lost(g[sn].declined), sn))[:2]


def test_incident(rows):
    base = list(rows.joined(mistaps=True))
    parts = [sums(since(base, *span), lambda r: r["org"]) for span in ((MAR, APR), (APR, MAY), (MAY,))]
    none = Sums([])
    want = []
    for org, during in parts[1].items():
        before, after = parts[0].get(org, none), parts[2].get(org, none)
        want.append((org, before.n, pct(before.declined, before.n), during.n, pct(during.declined, during.n), pct(after.declined, after.n)))
    check(loss.incident_by_org(rows.mirror, (MAR, APR), (APR, MAY), MAY, min_during=1), want)
    busy = [t for t in sums(since(base, MAR, APR), lambda r: r["sn"]).values() if t.n >= 10]
    check(loss.incident_unit_reach(rows.mirror, (MAR, APR), min_attempts=10), [
        (sum(pct(t.declined, t.n) >= 20 for t in busy), sum(pct(t.declined, t.n) >= 50 for t in busy), len(busy))])


def test_declines_by_code(rows):
    base = list(rows.joined(mistaps=True))
    late = since(base, APR)
    check(loss.codes_monthly(rows.mirror, since=APR), (
        (k, t.code[""], t.code["CE"], t.code["TO"], 0, t.declined - t.tech) for k, t in sums(late, month).items()))
    check(loss.tech_by_org(rows.mirror, since=APR, min_attempts=5), (
        (k, t.n, t.code["CE"], t.code[""], t.code["TO"], t.tech, pct(t.tech, t.n), t.lost(t.tech))
        for k, t in sums(late, lambda r: r["org"]).items() if t.n >= 5))
    check(loss.ce_by_terminal(rows.mirror, since=APR, min_attempts=5, top=100), (
        (sn, "Hall", org, t.n, t.code["CE"], t.code[""], pct(t.tech, t.n), t.lost(t.tech))
        for (sn, org), t in sums(late, lambda r: (r["sn"], r["org"])).items() if t.n >= 5))
    check(loss.ce_org_pivot(rows.mirror, (("x", MAR, APR), ("y", APR, None))), (
        (org, Sums(since(own, MAR, APR)).code["CE"], Sums(since(own, APR)).code["CE"])
        for org, own in by(since(base, MAR), lambda r: r["org"]).items()))


def test_shares_of_one_label(rows):
    base = list(rows.joined(mistaps=True))
    split = {k: (Sums([r for r in own if r["org"] == "a-co"]), Sums([r for r in own if r["org"] != "a-co"]), Sums(own))
             for k, own in by(base, month).items()}
    check(loss.decline_excl_org(rows.mirror, "a-co", APR), (
        (k, o.n, o.declined, pct(o.declined, o.n), pct(t.declined, t.n)) for k, (_, o, t) in split.items() if k and k >= "2025-04"))
    mine, every = sum(a.code[""] for a, _, _ in split.values()), sum(t.code[""] for _, _, t in split.values())
    check(loss.empty_code_share(rows.mirror, "a-co", APR), (
        (k, a.code[""], o.code[""], t.code["CE"], pct(mine, every)) for k, (a, o, t) in split.items() if k and k >= "2025-04"))
    check(loss.empty_code_all_time(rows.mirror, "a-co"), [(mine, every, pct(mine, every))])
    check(loss.empty_code_by_org(rows.mirror, "a-co", (APR, MAY)), (
        (k, t.n, t.code[""], pct(t.code[""], t.n)) for k, t in sums(since(base, APR, MAY), lambda r: r["org"]).items()
        if k != "a-co" and t.code[""]))


def test_stopped_terminals(rows):
    base = list(rows.joined(mistaps=True))
    end = max(r["at"] for r in base if r["at"])
    want = []
    for sn, own in by(base, lambda r: r["sn"]).items():
        t, last = Sums(own), max(r["at"] for r in own if r["at"])
        if last < end:
            want += [(sn, unit, last.date(), (end.date() - last.date()).days, t.ok, t.revenue, address or "(none)")
                     for unit, (serial, address) in rows.units.items() if serial == sn]
    check(loss.stopped_terminals(rows.mirror, days=0).drop("last_seen"), want)


def test_never_approved(rows):
    """Without its approved attempts, every terminal is listed."""
    refused = rows.mirror.with_payments(rows.mirror.payments.filter("not approved or approved is null"))
    g = sums([r for r in rows.joined(mistaps=True) if not r["ok"]], lambda r: r["sn"])
    check(published.never_approved(refused), ((sn, t.n, t.declined, min(t.days), max(t.days)) for sn, t in g.items()))


def test_error_rates(rows):
    every, clean = by(rows.joined(mistaps=True), month), by(rows.joined(), month)
    want = []
    for k, own in every.items():
        t, c = Sums(own), Sums(clean.get(k, []))
        want.append((k, t.n, t.n - c.n, pct(t.declined, t.n), pct(t.code["CE"], t.n), pct(c.declined, c.n), pct(c.code["CE"], c.n)))
    check(published.decline_with_without_mistaps(rows.mirror), want)
    sn = "SN-1"
    want = []
    for k, own in every.items():
        t, o = Sums(own), Sums([r for r in own if r["sn"] != sn])
        want.append((k, t.n, pct(t.declined, t.n), pct(t.code["CE"], t.n), o.n, pct(o.declined, o.n), pct(o.code["CE"], o.n)))
    check(published.rate_excluding_terminal(rows.mirror, sn), want)
    fleet = Sums(list(rows.joined()))
    fleet = pct(fleet.code["CE"], fleet.n)
    check(published.elevated_terminals(rows.mirror, pct=fleet / 2, min_attempts=10), (
        (k, t.n, t.code["CE"], pct(t.code["CE"], t.n), fleet, pct(t.code["CE"], t.n) / fleet)
        for k, t in sums(rows.joined(), lambda r: r["sn"]).items() if t.n >= 10 and pct(t.code["CE"], t.n) > fleet / 2))


def test_errors_in_a_period(rows):
    base = since(rows.joined(), MAR, APR)
    g, total = sums(base, lambda r: r["org"]), Sums(base)
    line = lambda org, last, t: (org, last, t.n, t.code["CE"], pct(t.code["CE"], t.n), pct(t.code["CE"], total.code["CE"]))
    check(published.ce_share_of_total(rows.mirror, (MAR, APR)), [*(line(k, False, t) for k, t in g.items()), line(None, True, total)])
    terminals = sorted(sums(base, lambda r: r["sn"]).items(), key=lambda x: (-x[1].code["CE"], x[0]))
    top = sum(t.code["CE"] for _, t in terminals[:2])
    check(published.error_concentration(rows.mirror, (MAR, APR), n=2), [
        (sum(t.code["CE"] > 0 for _, t in terminals), total.code["CE"], top, pct(top, total.code["CE"]),
         pct(total.code["CE"] - top, sum(t.n for _, t in terminals[2:])))])


def test_exports(rows):
    base = list(rows.joined(mistaps=True))
    check(export.export_unit_month(rows.mirror), (
        (*k, t.n, t.ok, t.tech, t.revenue, t.mean) for k, t in sums(base, lambda r: (r["sn"], month(r))).items()))
    check(export.export_org_month(rows.mirror), (
        (*k, t.n, t.ok, t.declined, t.tech, t.revenue, t.mean, t.units) for k, t in sums(base, lambda r: (r["org"], month(r))).items()))
    refused = [r for r in base if r["ok"] is False]
    check(export.export_declines(rows.mirror), (
        (*k, t.n) for k, t in sums(refused, lambda r: (month(r), r["org"], r["code"] or "(no answer)", int(r["tech"]))).items()))
    hour = lambda r: (r["at"].hour, r["at"].isoweekday()) if r["at"] else (None, None)
    check(export.export_hourly(rows.mirror), ((*k, t.ok, t.revenue) for k, t in sums(base, hour).items()))
    total = Sums(base)
    check(export.export_products(rows.mirror), [("P", "Water", total.ok, total.revenue, total.mean, total.units)])
    tender = lambda r: "mixed" if r["cash"] > 0 and r["cashless"] > 0 else "cash" if r["cash"] > 0 else "cashless"
    check(export.export_raw(rows.mirror), (
        (r["at"] and f"{r['at']:%Y-%m-%d %H:%M:%S}", r["sn"], r["org"], None if r["ok"] is None else int(r["ok"]), r["amount"], r["cash"],
         r["cashless"], tender(r), r["code"], int(r["code"] in ("", "CE", "TO"))) for r in base))


def test_export_units(rows):
    g = sums(rows.joined(mistaps=True), lambda r: r["unit"])
    got = {r["id"]: r for r in export.export_units(rows.mirror).collect()}
    assert got.keys() == rows.units.keys()
    for unit, row in got.items():
        t = g.get(unit, Sums([]))
        assert (row["attempts"], row["approved"], row["declined"], row["tech_declined"], row["revenue"]) == (
            t.n, t.ok, t.declined, t.tech, t.revenue or 0)
        assert (row["first_sale"], row["last_sale"]) == (min(t.days, default=None), max(t.days, default=None))
        assert row["status"] == ("selling" if t.n else "no sales") and row["address"] == (rows.units[unit][1] or None)


def test_growth_totals(rows):
    """Growth counts payments without a vend or unit too, under a dash."""
    base = list(rows.joined(unknown=True))
    total = Sums(base)
    check(growth.daily_bounds(rows.mirror), [
        (total.n, min(total.days), max(total.days), max(r["at"] for r in base if r["at"]), total.revenue)])
    end, want, before = max(total.days), [], None
    for k, own in sorted(by(since(base, MAR), month).items()):
        t, sellers = Sums(own), len({r["sn"] for r in own if r["ok"]})
        want.append((k, len(t.days), t.n, t.ok, t.revenue, float(t.revenue) / len(t.days), sellers, float(t.revenue) / sellers,
                     before and pct(t.revenue - before, before)))
        before = t.revenue
    check(growth.monthly_growth(rows.mirror, MAR), want)
    spans = sums([r for r in since(base, MAR) if r["at"].day <= end.day], month)
    check(growth.mom_equal_span(rows.mirror, MAR).drop("terms"), (
        (k, end.day, t.n, t.ok, t.revenue, float(t.revenue) / end.day, float(t.revenue) / t.ok) for k, t in spans.items()))
    latest = by([r for r in base if r["at"] and r["at"].date() >= end.replace(day=1)], lambda r: r["at"].date())
    want = []
    for day, own in latest.items():
        t, sold = Sums(own), [r for r in own if r["ok"]]
        split = [sum(r[kind] for r in sold) if sold else None for kind in ("cash", "cashless")]
        want.append((day, t.n, t.ok, pct(t.declined, t.n), t.tech, t.code["CE"], t.revenue, *split, t.ok and float(t.revenue) / t.ok or None,
                     len({r["sn"] for r in sold}), len({r["org"] or "—" if r["org"] is None else r["org"] for r in sold})))
    check(growth.month_daily_detail(rows.mirror), want)


def test_top_lists(rows):
    sold = [r for r in rows.joined(mistaps=True) if r["ok"]]
    total = Sums(sold)
    check(kpi.city_revenue(rows.mirror), [("C", "R", total.units, total.ok, total.revenue)])
    known = Sums([r for r in rows.joined(mistaps=True, unknown=True) if r["ok"] and r["vend"] in rows.vends])
    check(kpi.product_top(rows.mirror), [("Water", "P", known.ok, known.revenue, known.mean)])
    check(kpi.durations(rows.mirror), [(3, 3, 5, 5)])
