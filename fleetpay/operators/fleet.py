"""Fleet state from the unit dimension: launched and unlaunched units,
last contact, addresses.

A unit is *unlaunched* when no vend names it.  Its last contact comes from the
device epoch ``last_seen_at`` whose unit (seconds or milliseconds) is decided
by magnitude; 0 and NULL mean unknown and never count as recent.  "Now" is the
latest payment time read as UTC, compared in epoch seconds so the session time
zone does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror


def _sold(m: Mirror) -> DataFrame:
    """Each unit id that a vend names, once: vends grow much faster than units."""
    return m.vends.select(F.col("unit_id").alias("id")).filter(F.col("id").isNotNull()).distinct()


def unlaunched(m: Mirror) -> DataFrame:
    """Units rows whose id appears in no vend (anti join, no collection)."""
    return m.units.join(_sold(m), "id", "left_anti")


def working(m: Mirror) -> DataFrame:
    """Units rows named by at least one vend."""
    return m.units.join(_sold(m), "id", "left_semi")


def _as_of_seconds(m: Mirror, as_of: str | None) -> Column:
    if as_of is not None:
        return C.ntz_seconds(F.lit(as_of).cast("timestamp_ntz"))
    return C.ntz_seconds(B.latest_payment_ts(m))


def _seen_within(m: Mirror, days: int, as_of: str | None) -> Column:
    secs = C.epoch_seconds("last_seen_at")
    return F.coalesce(secs > _as_of_seconds(m, as_of) - F.lit(days * 86400), F.lit(False))


def unlaunched_by_org(m: Mirror, top: int = 25) -> DataFrame:
    """Unlaunched units per current owner label."""
    u = unlaunched(m).withColumn("org", C.shown("org_name", "(empty)"))
    g = u.groupBy("org").agg(
        F.count(F.lit(1)).alias("silent_units"),
        C.count_when(F.col("last_seen_at") > 0).alias("have_last_seen"),
        C.count_when(C.filled("address")).alias("have_address"))
    return g.orderBy(F.desc("silent_units"), F.asc("org")).limit(top)


def unlaunched_last_seen(m: Mirror) -> DataFrame:
    """Unlaunched units by UTC month of their last contact ('(none)' if unknown)."""
    month = F.coalesce(F.date_format(C.epoch_utc_date("last_seen_at"), "yyyy-MM"), F.lit("(none)"))
    return unlaunched(m).groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("units"))


def unlaunched_sample(m: Mirror, rows: int = 25) -> DataFrame:
    """A short list of unlaunched units, most recent contact first."""
    u = unlaunched(m).select("id", "sn", F.col("org_name").alias("org"), F.col("location_name").alias("location"),
                             "address", C.epoch_ts("last_seen_at").alias("last_seen"))
    return u.orderBy(F.desc_nulls_last("last_seen"), F.asc("id")).limit(rows)


def online_unsold(m: Mirror, as_of: str | None = None) -> DataFrame:
    """Unlaunched units that made contact in the last 7 or 30 days."""
    u = unlaunched(m)
    return u.agg(C.count_when(_seen_within(m, 7, as_of)).alias("seen_7d"),
                 C.count_when(_seen_within(m, 30, as_of)).alias("seen_30d"),
                 F.count(F.lit(1)).alias("total"))


def unlaunched_link_x_addr(m: Mirror, days: int = 7, as_of: str | None = None) -> DataFrame:
    """Unlaunched units by recent contact (online / silent) and address fill."""
    u = unlaunched(m).withColumns({
        "link": F.when(_seen_within(m, days, as_of), "online").otherwise("silent"),
        "has_address": C.filled("address"),
    })
    return u.groupBy("link", "has_address").agg(F.count(F.lit(1)).alias("units"))


def launch_candidates(m: Mirror, days: int = 7, as_of: str | None = None, rows: int = 40) -> DataFrame:
    """Unlaunched units online in the last week and with an address."""
    u = unlaunched(m).filter(_seen_within(m, days, as_of) & C.filled("address"))
    u = u.select("id", "sn", F.col("org_name").alias("org"), F.col("location_name").alias("location"),
                 "city", "address", C.epoch_ts("last_seen_at").alias("last_seen"))
    return u.orderBy(F.desc("last_seen"), F.asc("id")).limit(rows)


def unsold_by_address(m: Mirror, days: int = 30, as_of: str | None = None, top: int = 25) -> DataFrame:
    """Addresses with online units that never sold."""
    u = unlaunched(m).filter(_seen_within(m, days, as_of))
    g = u.groupBy(C.shown("address", "(none)").alias("address")).agg(
        F.count(F.lit(1)).alias("units"), F.max(C.epoch_ts("last_seen_at")).alias("last_seen"))
    return g.orderBy(F.desc("units"), F.asc("address")).limit(top)


def units_per_address(m: Mirror) -> DataFrame:
    """Working units grouped by how many share one address: a single spot,
    b 2-3, c 4-10, d 11 or more."""
    w = working(m).filter(C.filled("address"))
    per = w.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    kind = F.when(n == 1, "a").when(n <= 3, "b").when(n <= 10, "c").otherwise("d")
    return per.withColumn("kind", kind).groupBy("kind").agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("n").alias("units"))


def bulk_stop_dates(m: Mirror) -> DataFrame:
    """Units by UTC date of their last contact, to spot many devices going dark at once."""
    return m.units.groupBy(C.epoch_utc_date("last_seen_at").alias("day")).agg(
        F.count(F.lit(1)).alias("units"), F.count_distinct("sn").alias("distinct_sn"))


# Event times before this day come from reset device clocks.
FIRST_REAL_DAY = "2001-01-01"


def replaced_terminals(m: Mirror, max_gap: int = 7, silent_days: int = 7) -> DataFrame:
    """Terminals silent for ``silent_days`` or more whose address went on selling
    through a terminal that started within ``max_gap`` days of their last row.

    Each old terminal looks up the ``max_gap + 1`` days on which a replacement can
    have started.  For each address and day only the two smallest serials are
    kept: one of them is not the old terminal itself.  So a depot with very many
    terminals gives no pairs."""
    b = B.inner_base(m.between(FIRST_REAL_DAY), card=None)
    t = b.groupBy("sn").agg(F.min(F.to_date("ts")).alias("started"), F.max(F.to_date("ts")).alias("stopped"),
                            F.max_by("address", F.struct("ts", "id")).alias("address"))
    t = t.withColumns({"site": C.trimmed_lower("address"), "anchor": B.anchor_day(b)}).filter(F.col("site").isNotNull())
    in_order = Window.partitionBy("site", "started").orderBy("sn")
    new = t.withColumn("k", F.row_number().over(in_order)).filter(F.col("k") <= 2).select(
        "site", F.col("started").alias("day"), F.struct("started", F.col("sn").alias("new_sn")).alias("new"))
    old = t.filter(F.datediff("anchor", "stopped") >= silent_days).select(
        F.col("sn").alias("old_sn"), "address", "site", "stopped",
        F.explode(F.sequence("stopped", F.date_add("stopped", max_gap))).alias("day"))
    found = old.join(new, ["site", "day"]).filter(F.col("new.new_sn") != F.col("old_sn"))
    nearest = found.groupBy("old_sn").agg(F.min("new").alias("new"), F.any_value("address").alias("address"),
                                          F.any_value("stopped").alias("stopped"))
    return nearest.select("old_sn", "new.new_sn", "address", "stopped", "new.started",
                          F.datediff("new.started", "stopped").alias("gap_days"))


def field_service_list(m: Mirror) -> DataFrame:
    """Terminals that need a visit, most urgent first, with the evidence.

    1: attempts this month but never an approved payment; 2: over 5 % connection
    errors among 30 or more attempts this month; 3: sold before, but silent for
    over 30 days."""
    b = B.inner_base(m, drop_mistaps=True)
    anchor = B.anchor_day(b)
    now = F.to_date("ts") >= F.trunc(anchor, "month")
    latest = F.struct("ts", "id")
    t = b.withColumns({"loc": B.loc(), "org": C.shown("org", C.DASH)}).groupBy("sn").agg(
        F.max_by("loc", latest).alias("loc"), F.max_by("org", latest).alias("org"),
        C.count_when(now).alias("attempts"), C.count_when(now & C.declined() & (F.col("code") == "CE")).alias("ce"),
        F.max(F.to_date("ts")).alias("last_sale"), C.count_when(C.ok()).alias("lifetime_payments"))
    t = t.withColumns({"ce_pct": C.pct(F.col("ce"), F.col("attempts")), "days_idle": F.datediff(anchor, F.col("last_sale"))})
    sold = F.col("lifetime_payments") > 0
    priority = (F.when((F.col("attempts") > 0) & ~sold, 1).when((F.col("attempts") >= 30) & (F.col("ce_pct") > 5), 2)
                .when(sold & (F.col("days_idle") > 30), 3))
    t = t.withColumn("priority", priority).filter(F.col("priority").isNotNull())
    return t.select("priority", "sn", "loc", "org", "attempts", "ce", "ce_pct", "last_sale", "days_idle",
                    "lifetime_payments").orderBy("priority", F.desc("ce"), F.desc("lifetime_payments"), "sn")


def active_terminals_rolling(m: Mirror) -> DataFrame:
    """Terminals that sold on each day, within 7 and 28 days, and those that sold
    in the 28 days before but not since.

    The terminals of a day are a set of bits, numbered by the least unit id of
    their serial.  Each day's set is offered to the 56 days it counts for and
    merged there, so counts are exact and no payment is repeated."""
    number = m.units.groupBy("sn").agg(F.min("id").alias("number"))
    b = B.inner_base(m, card=None).filter(C.ok() & F.col("ts").isNotNull() & ~F.col("is_test"))
    sold = b.select(F.to_date("ts").alias("sold_on"), "sn").distinct().join(number, "sn")
    sets = sold.groupBy("sold_on", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    offered = sets.select(F.explode(F.sequence(F.lit(0), F.lit(55))).alias("age"), "sold_on", "bucket", "bits")
    offered = offered.withColumn("day", F.date_add("sold_on", F.col("age")))
    within = lambda days: F.coalesce(F.bitmap_count(F.bitmap_or_agg(F.when(F.col("age") < days, F.col("bits")))), F.lit(0))
    merged = offered.groupBy("day", "bucket").agg(
        *[within(n).alias(f"within_{n}") for n in (1, 7, 28, 56)])
    g = merged.groupBy("day").agg(*[F.sum(f"within_{n}").alias(name) for n, name in (
        (1, "active_1d"), (7, "active_7d"), (28, "active_28d"), (56, "active_56d"))])
    return g.filter(F.col("active_1d") > 0).select(
        "day", "active_1d", "active_7d", "active_28d", (F.col("active_56d") - F.col("active_28d")).alias("lapsed"))


def owner_history(m: Mirror) -> DataFrame:
    """Which organization held each terminal from when to when.

    A single attempt with another label between two attempts that agree is
    mislabelled and counts for theirs.  Attempts are first folded into runs of one
    label within a day; only these runs are then sorted by terminal."""
    b = B.inner_base(m.between(FIRST_REAL_DAY), card=None).select("sn", "id", "ts", C.trimmed_lower("org").alias("org"))
    b = b.filter(F.col("org").isNotNull()).withColumn("day", F.to_date("ts"))
    order = F.struct("ts", "id").alias("at")
    of_day = Window.partitionBy("sn", "day").orderBy("ts", "id")
    changed = (F.col("org") != F.lag("org", 1, "").over(of_day)).cast("int")
    b = b.withColumn("changed", changed).withColumn("run", F.sum("changed").over(of_day))
    runs = b.groupBy("sn", "day", "run", "org").agg(F.min(order).alias("at"), F.count(F.lit(1)).alias("attempts"))
    before, after = Window.partitionBy("sn").orderBy("at"), Window.partitionBy("sn").orderBy(F.desc("at"))
    same = lambda run: run.groupBy("sn", "period", "org").agg(F.min("at").alias("at"), F.sum("attempts").alias("attempts"))
    number = lambda runs: same(runs.withColumn("new", (F.col("org") != F.lag("org", 1, "").over(before)).cast("int"))
                               .withColumn("period", F.sum("new").over(before)))
    left, right = F.lag("org").over(before), F.lag("org").over(after)
    fixed = number(runs).withColumns({"left": left, "right": right}).withColumn(
        "org", F.when((F.col("attempts") == 1) & (F.col("left") == F.col("right")), F.col("left")).otherwise(F.col("org")))
    periods = number(fixed.drop("period"))
    return periods.select("sn", F.col("period").cast("int").alias("period"), "org", F.col("at.ts").alias("valid_from"),
                          F.lead("at.ts").over(before).alias("valid_to"), "attempts")
