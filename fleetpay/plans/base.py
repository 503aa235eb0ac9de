"""Fact builders: the payment star and the report populations built on it.

Every report starts from one of a few populations of payment attempts:

* ``star``        distinct payments with their card row, vend and unit;
* ``daily_base``  all payments (left joins, missing terminal shown as '—'),
                  mis-taps and the test rig removed - the growth population;
* ``inner_base``  payments whose vend and unit exist - the loss and export
                  population, optionally without mis-taps;
* ``org_base``    one organization's terminals over its last N months, the
                  owner taken from the latest row of each terminal;
* ``venue_base``  terminals whose dominant label names a venue operator.

Plan shape: payments are de-duplicated by ``id`` and joined to the card rows
(also keyed by payment id) without a further shuffle.  Units are joined to the
narrow vends first (by ``unit_id``) and the result is joined to the payments by
``vend_id``, so the wide payment rows are shuffled only twice (by ``id`` and by
``vend_id``).  Spark broadcasts a dimension side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by
AQE); otherwise it falls back to a sort-merge join whose hot test-rig key is
split by AQE skew handling.  Anchors such as "the last data day" are scalar
subqueries, evaluated once per query, never a cross join over raw rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.sources.mirror import CARD_BASIC, CARD_COLUMNS, Mirror


def star(m: Mirror, vend: str = "inner", unit: str = "inner",
         card: Iterable[str] | None = CARD_BASIC) -> DataFrame:
    """Distinct payments joined to card row (left), vend and unit.

    Output columns (pruned by Catalyst to what the caller uses): payment
    ``id, vend_id, approved, ts, cash_amount, cashless_amount, cash, cashless,
    amount, synced_at``; vend ``unit_id, org, product_id, product_name,
    completed, cancelled, currency``; unit ``sn, loc_raw, city, region, address,
    unit_org, tid, country, tz, last_seen_at``; card ``code`` plus the
    requested card columns and ``is_mistap``; flags ``is_tech, is_test``.
    """
    if m.fact is not None:
        return _from_fact(m.fact, vend, unit, card)
    p = m.distinct_payments().select(
        "id", "vend_id", "approved",
        F.col("pos_localtime_at").alias("ts"),
        "cash_amount", "cashless_amount", "synced_at",
    )
    p = p.withColumns({
        "cash": F.coalesce("cash_amount", F.lit(0).cast("decimal(18,2)")),
        "cashless": F.coalesce("cashless_amount", F.lit(0).cast("decimal(18,2)")),
        "amount": C.amount(),
    })
    if card is not None:
        cards = m.cards(card).withColumnsRenamed({"payment_id": "id", "amount": "card_amount"})
        p = p.join(cards, "id", "left")
        p = p.withColumn("code", C.code_of("response_code"))
        p = p.withColumn("has_card", F.coalesce("has_card", F.lit(False)))
        if {"pos_entry_mode", "aid", "pan"} <= set(card):
            p = p.withColumn("is_mistap", C.is_mistap())
        p = p.withColumn("is_tech", C.is_tech("approved", "code"))
    p = p.join(vend_dimension(m, unit), "vend_id", vend)
    return p.withColumns({
        "is_test": F.coalesce(F.col("sn") == C.TEST_SN, F.lit(False)),
        "has_vend": F.coalesce("has_vend", F.lit(False)),
        "has_unit": F.coalesce("has_unit", F.lit(False)),
    })


def vend_dimension(m: Mirror, unit: str = "inner") -> DataFrame:
    """Vends with their unit's columns, keyed by ``vend_id``.

    The unit side is joined to the (narrow) vends first, so the wide payment
    rows are shuffled once, by ``vend_id``, instead of once per dimension."""
    v = m.vends.select(
        F.col("id").alias("vend_id"), "unit_id",
        F.col("organization_name").alias("org"),
        "product_id", "product_name", "completed", "cancelled", "currency",
        F.lit(True).alias("has_vend"),
    )
    u = m.units.select(
        F.col("id").alias("unit_id"), "sn",
        F.col("location_name").alias("loc_raw"),
        "city", "region", "address", F.col("org_name").alias("unit_org"),
        "tid", "country", "tz", "last_seen_at", F.lit(True).alias("has_unit"),
    )
    return v.join(u, "unit_id", unit)


def _from_fact(fact: DataFrame, vend: str, unit: str, card) -> DataFrame:
    """The star derived from a pinned full fact (see :func:`full_star`)."""
    f = fact
    if vend == "inner":
        f = f.filter(F.col("has_vend"))
    if unit == "inner":
        f = f.filter(F.col("has_unit"))
    if card is not None and {"pos_entry_mode", "aid", "pan"} <= set(card):
        f = f.withColumn("is_mistap", C.is_mistap())
    return f


def full_star(m: Mirror) -> DataFrame:
    """Every payment with all card, vend and unit columns and ``has_vend`` /
    ``has_unit`` flags: the one join a report run materializes and shares."""
    return star(m, vend="left", unit="left", card=CARD_COLUMNS).drop("is_mistap")


def loc(col: str = "loc_raw") -> Column:
    """Location name, '—' when NULL or empty."""
    return C.shown(col, C.DASH)


def daily_base(m: Mirror, drop_no_unit: bool = False,
               card: Iterable[str] = CARD_BASIC) -> DataFrame:
    """The growth population: every payment (vend, unit and card left-joined),
    ``sn`` = unit serial or '—', mis-taps and the test rig removed.  With
    ``drop_no_unit`` payments whose unit is unknown are dropped as well."""
    s = star(m, vend="left", unit="left", card=tuple(dict.fromkeys((*CARD_BASIC, *card))))
    if drop_no_unit:
        s = s.filter(F.col("sn").isNotNull())
    s = s.withColumn("sn", F.coalesce("sn", F.lit(C.DASH)))
    return s.filter(~F.col("is_mistap") & (F.col("sn") != C.TEST_SN))


def inner_base(m: Mirror, drop_mistaps: bool = False,
               card: Iterable[str] | None = CARD_BASIC) -> DataFrame:
    """Payments whose vend and unit exist; card row left-joined."""
    if drop_mistaps:
        card = tuple(dict.fromkeys((*CARD_BASIC, *(card or ()))))
    s = star(m, vend="inner", unit="inner", card=card)
    if drop_mistaps:
        s = s.filter(~F.col("is_mistap"))
    return s


def max_ts(df: DataFrame, col: str = "ts") -> Column:
    """Latest event time of ``df`` as a scalar subquery column."""
    return df.select(F.max(col)).scalar()


def anchor_day(df: DataFrame, col: str = "ts") -> Column:
    """Date of the latest event time of ``df`` ("today" of the data)."""
    return df.select(F.to_date(F.max(col))).scalar()


def latest_payment_ts(m: Mirror) -> Column:
    """Latest event time over all payments."""
    return m.payments.select(F.max("pos_localtime_at")).scalar()


def last_day(m: Mirror, drop_no_unit: bool = False) -> datetime.date | None:
    """Last day of the growth population, looked for among the payments of the
    latest month first, and in the whole history only if none of them counts.
    The mirror remembers it, so the sections of a report look once."""
    if drop_no_unit not in m.last_days:
        month_ago = latest_payment_ts(m) - F.expr("interval 31 days")
        found = (daily_base(part, drop_no_unit).select(F.max(F.to_date("ts"))).first()[0] for part in (m.between(month_ago), m))
        m.last_days[drop_no_unit] = next((day for day in found if day is not None), None)
    return m.last_days[drop_no_unit]


def up_to_last_day(m: Mirror, start: Callable[[Column], Column], drop_no_unit: bool = False) -> Mirror:
    """``m`` from the day that ``start`` gives for the last day of the growth population."""
    return m.between(start(F.lit(last_day(m, drop_no_unit)).cast("date")))


def latest_by_sn(df: DataFrame, value: str | Column, name: str,
                 order: tuple[str, ...] = ("ts", "id")) -> DataFrame:
    """``value`` of the latest row of each terminal (ties: highest id).

    A combining aggregate (``max_by``) rather than a window, so a terminal
    holding a large share of the rows never lands in one sorted partition.
    NULL times rank lowest."""
    return df.groupBy("sn").agg(F.max_by(C.c(value), F.struct(*order)).alias(name))


def window_of(m: Mirror, months: int = 3) -> Mirror:
    """``m`` from the first day of the last ``months`` calendar months of data."""
    hi = latest_payment_ts(m)
    return m.between(F.add_months(F.trunc(F.to_date(hi), "month"), -(months - 1)))


def _chosen(m: Mirror, serials: DataFrame, card: Iterable[str]) -> DataFrame:
    """Inner star of the terminals in ``serials``.  Where the star is not pinned
    yet, the serials are written first: choosing them reads many payments, and
    every table is then cut by them."""
    if m.fact is None:
        serials = m.pin(serials, "terminals")
    return inner_base(m.of_terminals(serials), card=tuple(dict.fromkeys((*CARD_BASIC, *card))))


def org_base(m: Mirror, org: str = "sahra-snacks", months: int = 3,
             card: Iterable[str] = CARD_BASIC) -> DataFrame:
    """One organization's terminals over its last ``months`` months.

    The owner of a terminal is the label of its latest row inside the window
    (ties: highest id); rows of terminals owned by ``org`` are kept, mis-taps
    removed.  Owners are found without card data; only the rows of the chosen
    terminals are then joined in full."""
    w = window_of(m, months)
    owners = latest_by_sn(inner_base(w, card=None), "org", "owner").filter(F.col("owner") == org)
    return _chosen(w, owners.select("sn"), card).filter(~F.col("is_mistap"))


def dominant_label(df: DataFrame) -> DataFrame:
    """Per terminal, the label on most of its payments (ties: smallest label)."""
    counts = df.groupBy("sn", "org").count()
    key = F.struct((-F.col("count")).alias("n"), F.col("org").isNull().alias("z"), F.col("org").alias("o"))
    return counts.groupBy("sn").agg(F.min_by("org", key).alias("dominant"))


def venue_base(m: Mirror, venue: str = "playland",
               card: Iterable[str] = CARD_BASIC) -> DataFrame:
    """Terminals whose dominant label contains ``venue`` (case-insensitive);
    mis-taps stay in, flagged by ``is_mistap``.  As for an organization, the
    terminals are chosen before card data is joined."""
    dom = dominant_label(inner_base(m, card=None)).filter(F.lower("dominant").contains(venue.lower()))
    return _chosen(m, dom.select("sn"), card)
