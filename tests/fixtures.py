"""Small hand-built mirror tables for semantic tests.

All values are made up for the tests: terminals, labels, card data and times
are invented and carry no meaning outside them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from fleetpay.sources import schema as S
from fleetpay.sources.mirror import Mirror

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def mirror(spark: SparkSession, payments, cards=(), vends=None, units=None, snapshots=()) -> Mirror:
    """A mirror over the given rows; vends and units default to one vend per
    payment on one of two terminals chosen by ``vend_id``."""
    payments = list(payments)
    if vends is None:
        ids = sorted({p[1] for p in payments})
        vends = [(v, 1 + (v % 2), "lumen-playland", "P1", "Water", True, False, "AED") for v in ids]
    if units is None:
        units = [(1, "SN-A", "T1", "lumen-playland", "Hall", "City", "R", "Addr 1", "AE", "UTC", 1_700_000_000),
                 (2, "SN-B", "T2", "lumen-playland", "Gate", "City", "R", "Addr 2", "AE", "UTC", 1_700_000_000_000)]
    tables = {
        "payments": spark.createDataFrame(payments, S.PAYMENTS),
        "payment_cashless": spark.createDataFrame(list(cards), S.PAYMENT_CASHLESS),
        "vends": spark.createDataFrame(vends, S.VENDS),
        "units": spark.createDataFrame(units, S.UNITS),
        "orgs": spark.createDataFrame([], S.ORGS),
        "modules": spark.createDataFrame([], S.MODULES),
        "module_details": spark.createDataFrame([], S.MODULE_DETAILS),
        "ce_snapshots": spark.createDataFrame(list(snapshots), S.CE_SNAPSHOTS),
        "ce_org_snapshots": spark.createDataFrame([], S.CE_ORG_SNAPSHOTS),
    }
    return Mirror(spark, tables)


def pay(pid: int, vend: int, approved, seconds, cash="0.00", cashless="1.00", synced=None):
    ts = None if seconds is None else at(seconds)
    return (pid, vend, approved, ts, None if cash is None else Decimal(cash),
            None if cashless is None else Decimal(cashless), synced or dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc))


def card(pid: int, code=None, entry="EMV CONTACTLESS", aid="A0000001", pan="4111****1111", rrn=None,
         label="VISA", amount="1.00", txn=3, vend_s=5):
    return (pid, code, label, entry, aid, pan, "BANK", rrn, "AUTH", Decimal(amount), txn, vend_s)


def mistap_card(pid: int, rrn=None):
    """A tap of a non-payment card: contactless entry, no AID, no PAN."""
    return card(pid, code="", entry="CONTACTLESS", aid="", pan=None, rrn=rrn, label=None, amount="0.00")
