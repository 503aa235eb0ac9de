"""Random made-up attempts, as a mirror and as plain rows to check reports with."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from tests.compare import same_rows
from tests.fixtures import card, mirror, mistap_card

UTC = dt.timezone.utc
TECH = ("", "CE", "TO", "907", "909", "911")


class Rows:
    """Random attempts on a few terminals, one of them with half of all."""

    def __init__(self, spark, seed: int):
        rng = random.Random(seed)
        day = lambda: dt.datetime(2025, 3, 1) + dt.timedelta(days=rng.choice([0, 1, 2, 9, 40, 41, 70]))
        self.units = {k: (f"SN-{k % 9}", rng.choice(["Main St 1", " main st 1", "MAIN ST 1\n", "Pier", None, "  "])) for k in range(1, 12)}
        self.vends = {v: (rng.choice([1, 1, 1, *range(1, 13)]), rng.choice(["a-co", "a-co", "a-co ", "b-co", None, ""]),
                          rng.choice([True, False, None]), rng.choice([False, False, True, None])) for v in range(1, 260)}
        self.payments, cards = {}, []
        for k in range(700):
            # Times on a grid of five minutes give ties and gaps of exactly ten.
            at = rng.choice([None, *[day() + dt.timedelta(minutes=5 * rng.randrange(60), microseconds=rng.choice([0, 0, 1]))] * 30])
            good = rng.choice([True, False, False, None]) if rng.random() < 0.6 else False
            money = [rng.choice([None, Decimal(0), Decimal("1.50"), Decimal("2.00")]) for _ in range(2)]
            synced = dt.datetime(2025, rng.choice([3, 4, 5]), 1, tzinfo=UTC) + dt.timedelta(seconds=rng.choice([0, -1, 86400]))
            self.payments[k] = (k, rng.randrange(1, 270), good, at, *money, synced)
            kind = rng.randrange(8)
            if kind == 7:
                cards.append(mistap_card(k))
            elif kind:
                code = rng.choice(["CE", "CE", "TO", "05", None, "00"])
                cards += [card(k, code=code, rrn="2"), card(k, code="05", rrn=None)] + [card(k, code="TO", rrn="2")] * (code is None)
                self.payments[k] += ({None: "TO"}.get(code, code),)
            if kind in (0, 7):
                self.payments[k] += ("" if kind == 0 else None,)
        self.mirror = mirror(
            spark, [p[:7] for p in self.payments.values()] + [p[:7] for p in list(self.payments.values())[:200]], cards,
            [(v, u, o, "P", "Water", done, cancelled, "AED") for v, (u, o, done, cancelled) in self.vends.items()],
            [(u, sn, "T", "x", "Hall", "C", "R", a, "AE", "UTC", 1) for u, (sn, a) in self.units.items()])

    def joined(self, mistaps=False, unknown=False):
        """Attempts as dictionaries; with ``unknown`` also those without vend or unit."""
        for k, vend, good, at, cash, cashless, synced, code in self.payments.values():
            unit, label, done, cancelled = self.vends.get(vend, (None,) * 4)
            if (unknown or unit in self.units) and (mistaps or code is not None):
                sn, address = self.units.get(unit, ("—", None))
                yield {"id": k, "vend": vend, "unit": unit, "ok": good, "at": at, "amount": (cash or Decimal(0)) + (cashless or Decimal(0)),
                       "cash": cash or Decimal(0), "cashless": cashless or Decimal(0), "code": code or "", "mistap": code is None, "sn": sn,
                       "address": address, "org": label, "done": done, "cancelled": cancelled, "synced": synced,
                       "tech": good is False and (code or "") in TECH}


def by(items, key):
    found = defaultdict(list)
    for item in items:
        found[key(item)].append(item)
    return found


def check(got, want):
    got, want = [tuple(r) for r in got.collect()], list(want)
    assert want
    ok, why = same_rows(got, want)
    assert ok, why
