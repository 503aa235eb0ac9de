"""Loss and error drill-down on the inner population.

Attempts whose vend and unit exist, mis-taps and the test rig included unless
a function says otherwise.  Estimated loss = declined (or technical) attempts
times the group's mean approved check; it is NULL for a group that never had
a positive approval.  Fixed periods are filtered aggregates (a static pivot),
so each report is one scan and one aggregation per grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.plans.medians import medians
from fleetpay.sources.mirror import Mirror


def _d() -> Column:
    return C.declined()


def _ts_from(since: str) -> Column:
    return F.col("ts") >= F.lit(since).cast("timestamp_ntz")


def _in(lo: str, hi: str | None) -> Column:
    cond = _ts_from(lo)
    if hi is not None:
        cond = cond & (F.col("ts") < F.lit(hi).cast("timestamp_ntz"))
    return cond


def loss_by_terminal(m: Mirror, min_attempts: int = 200, top: int = 30) -> DataFrame:
    """Terminals with the largest estimated lost revenue (all declines x mean check)."""
    b = B.inner_base(m).withColumn("loc", B.loc())
    g = b.groupBy("sn", "loc").agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(_d()).alias("declined"),
        C.count_when(F.col("is_tech")).alias("tech_declined"), C.avg_check().alias("avg_check"))
    g = g.filter(F.col("attempts") >= min_attempts).withColumns({
        "decline_pct": C.pct(F.col("declined"), F.col("attempts")),
        "lost": F.col("declined") * F.col("avg_check"),
    })
    g = g.orderBy(F.desc_nulls_last("lost"), F.asc("sn"), F.asc("loc")).limit(top)
    return g.select("sn", "loc", "attempts", "declined", "decline_pct", "tech_declined", "avg_check", "lost")


def tech_by_terminal(m: Mirror, min_attempts: int = 200, top: int = 30) -> DataFrame:
    """Terminals with the highest technical decline share, with estimated loss."""
    b = B.inner_base(m).withColumn("loc", B.loc())
    g = b.groupBy("sn", "loc").agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(F.col("is_tech")).alias("tech_declined"),
        C.avg_check().alias("avg_check"))
    g = g.filter(F.col("attempts") >= min_attempts).withColumns({
        "tech_pct": C.pct(F.col("tech_declined"), F.col("attempts")),
        "lost": F.col("tech_declined") * F.col("avg_check"),
    })
    g = g.orderBy(F.desc("tech_pct"), F.asc("sn"), F.asc("loc")).limit(top)
    return g.select("sn", "loc", "attempts", "tech_declined", "tech_pct", "lost")


def _per_sn_tech(m: Mirror, min_attempts: int) -> DataFrame:
    b = B.inner_base(m, card=("response_code", "pos_entry_mode", "aid", "pan", "vend_duration_s"))
    g = b.groupBy("sn").agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(F.col("is_tech")).alias("tech"),
        C.avg_check().alias("avg_check"), F.avg("vend_duration_s").cast("double").alias("avg_vend"))
    return g.filter(F.col("attempts") >= min_attempts).withColumns({
        "tech_pct": C.pct(F.col("tech"), F.col("attempts")),
        "lost": F.col("tech") * F.col("avg_check"),
    })


def tech_zones(m: Mirror, min_attempts: int = 100) -> DataFrame:
    """Terminals, attempts and estimated loss per zone of technical decline share
    (a >= 30 %, b >= 15 %, c >= 5 %, d >= 1 %, e below)."""
    t = _per_sn_tech(m, min_attempts)
    p = F.col("tech_pct")
    zone = F.when(p >= 30, "a").when(p >= 15, "b").when(p >= 5, "c").when(p >= 1, "d").otherwise("e")
    return t.withColumn("zone", zone).groupBy("zone").agg(
        F.count(F.lit(1)).alias("units"), F.sum("attempts").alias("attempts"), F.sum("lost").alias("lost"))


def vend_time_by_zone(m: Mirror, min_attempts: int = 100, problem_pct: float = 15) -> DataFrame:
    """Mean dispense time of terminals with many technical declines against the rest."""
    t = _per_sn_tech(m, min_attempts)
    grp = F.when(F.col("tech_pct") >= problem_pct, "problem").otherwise("rest")
    return t.withColumn("grp", grp).groupBy("grp").agg(
        F.count(F.lit(1)).alias("units"), F.avg("avg_vend").cast("double").alias("avg_vend_s"))


def incident_by_org(m: Mirror, before: tuple[str, str] = ("2025-05-01", "2025-06-01"),
                    during: tuple[str, str] = ("2025-06-01", "2025-08-01"),
                    after: str = "2025-08-01", min_during: int = 500) -> DataFrame:
    """Decline rate per owner label before, during and after an incident."""
    b = B.inner_base(m.between(before[0]), card=None)
    in_b, in_d, in_a = _in(*before), _in(*during), _in(after, None)
    g = b.groupBy("org").agg(
        C.count_when(in_b).alias("before_all"), C.count_when(in_b & _d()).alias("before_dec"),
        C.count_when(in_d).alias("during_all"), C.count_when(in_d & _d()).alias("during_dec"),
        C.count_when(in_a).alias("after_all"), C.count_when(in_a & _d()).alias("after_dec"))
    g = g.filter(F.col("during_all") >= min_during)
    return g.select(
        "org", "before_all", C.pct(F.col("before_dec"), F.col("before_all")).alias("before_pct"),
        "during_all", C.pct(F.col("during_dec"), F.col("during_all")).alias("during_pct"),
        C.pct(F.col("after_dec"), F.col("after_all")).alias("after_pct"))


def incident_unit_reach(m: Mirror, period: tuple[str, str] = ("2025-06-01", "2025-08-01"),
                        min_attempts: int = 100) -> DataFrame:
    """Busy terminals with decline rates of 20 % and 50 % or more during an incident."""
    b = B.inner_base(m.between(*period), card=None)
    t = b.groupBy("sn").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(_d()).alias("dec"))
    t = t.filter(F.col("attempts") >= min_attempts).withColumn("pct", C.pct(F.col("dec"), F.col("attempts")))
    return t.agg(C.count_when(F.col("pct") >= 20).alias("units_over_20"),
                 C.count_when(F.col("pct") >= 50).alias("units_over_50"),
                 F.count(F.lit(1)).alias("units_active"))


def _code_classes() -> list[Column]:
    d, code = _d(), F.col("code")
    return [
        C.count_when(d & (code == "")).alias("no_answer"),
        C.count_when(d & (code == "CE")).alias("ce"),
        C.count_when(d & (code == "TO")).alias("timeout"),
        C.count_when(d & (code == C.NO_FUNDS_CODE)).alias("no_funds"),
        C.count_when(d & ~code.isin(*C.TECH_CODES, C.NO_FUNDS_CODE)).alias("other_bank"),
    ]


def codes_monthly(m: Mirror, since: str = "2025-10-01") -> DataFrame:
    """Declines per month by class: no answer, CE, timeout, no funds, other bank."""
    b = B.inner_base(m.between(since)).withColumn("month", C.month_str("ts"))
    return b.groupBy("month").agg(*_code_classes())


def tech_by_org(m: Mirror, since: str = "2026-01-01", min_attempts: int = 50) -> DataFrame:
    """Technical declines per owner label since a date, with estimated loss."""
    b = B.inner_base(m.between(since))
    d, code = _d(), F.col("code")
    g = b.groupBy("org").agg(
        F.count(F.lit(1)).alias("attempts"),
        C.count_when(d & (code == "CE")).alias("ce"),
        C.count_when(d & (code == "")).alias("no_answer"),
        C.count_when(d & (code == "TO")).alias("timeout"),
        C.count_when(F.col("is_tech")).alias("tech_total"),
        C.avg_check().alias("avg_check"))
    g = g.filter(F.col("attempts") >= min_attempts)
    return g.select("org", "attempts", "ce", "no_answer", "timeout", "tech_total",
                    C.pct(F.col("tech_total"), F.col("attempts")).alias("tech_pct"),
                    (F.col("tech_total") * F.col("avg_check")).alias("lost"))


def ce_by_terminal(m: Mirror, since: str = "2026-01-01", min_attempts: int = 50, top: int = 25) -> DataFrame:
    """Terminals with the most connection errors since a date."""
    b = B.inner_base(m.between(since)).withColumn("loc", B.loc())
    d, code = _d(), F.col("code")
    g = b.groupBy("sn", "loc", "org").agg(
        F.count(F.lit(1)).alias("attempts"),
        C.count_when(d & (code == "CE")).alias("ce"),
        C.count_when(d & (code == "")).alias("no_answer"),
        C.count_when(F.col("is_tech")).alias("tech"),
        C.avg_check().alias("avg_check"))
    g = g.filter(F.col("attempts") >= min_attempts)
    g = g.orderBy(F.desc("ce"), F.asc("sn"), F.asc("loc"), F.asc("org")).limit(top)
    return g.select("sn", "loc", "org", "attempts", "ce", "no_answer",
                    C.pct(F.col("tech"), F.col("attempts")).alias("tech_pct"),
                    (F.col("tech") * F.col("avg_check")).alias("lost"))


# Consecutive periods of the connection-error pivot: (name, start, end).
CE_PERIODS = (
    ("ce_p1", "2025-04-01", "2025-06-01"),
    ("ce_p2", "2025-06-01", "2025-07-01"),
    ("ce_p3", "2025-07-01", "2025-08-01"),
    ("ce_p4", "2025-08-01", "2025-09-01"),
    ("ce_p5", "2025-09-01", None),
)


def ce_org_pivot(m: Mirror, periods=CE_PERIODS) -> DataFrame:
    """Connection errors per owner label, one column per fixed period."""
    start = min(p[1] for p in periods)
    b = B.inner_base(m.between(start))
    ce = _d() & (F.col("code") == "CE")
    return b.groupBy("org").agg(*[C.count_when(ce & _in(lo, hi)).alias(name) for name, lo, hi in periods])


def tech_weekly(m: Mirror, since: str = "2025-05-01") -> DataFrame:
    """Weekly attempts, connection errors, no-answer declines and technical share."""
    b = B.inner_base(m.between(since)).withColumn("week", C.week_start("ts"))
    d, code = _d(), F.col("code")
    g = b.groupBy("week").agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(d & (code == "CE")).alias("ce"),
        C.count_when(d & (code == "")).alias("no_answer"), C.count_when(F.col("is_tech")).alias("tech"))
    return g.select("week", "attempts", "ce", "no_answer", C.pct(F.col("tech"), F.col("attempts")).alias("tech_pct"))


def empty_code_signature(m: Mirror, org: str = "lumen-playland", top: int = 20) -> DataFrame:
    """Card label, entry mode, AID and PAN behind one label's no-answer declines."""
    cols = ("response_code", "pos_entry_mode", "aid", "pan", "application_label")
    b = B.inner_base(m, card=cols).filter(F.col("has_card") & (F.col("org") == org))
    b = b.filter(_d() & C.blank("response_code"))
    b = b.select(*[C.shown(c, "(empty)").alias(n) for c, n in
                   (("application_label", "card"), ("pos_entry_mode", "entry"), ("aid", "aid"), ("pan", "pan"))])
    g = b.groupBy("card", "entry", "aid", "pan").agg(F.count(F.lit(1)).alias("cnt"))
    return g.orderBy(F.desc("cnt"), "card", "entry", "aid", "pan").limit(top)


def decline_excl_org(m: Mirror, org: str = "lumen-playland", since: str = "2025-10-01") -> DataFrame:
    """Monthly decline rate of the fleet with and without one owner label."""
    b = B.inner_base(m.between(since), card=None).withColumn("month", C.month_str("ts"))
    other = ~F.coalesce(F.col("org") == org, F.lit(False))
    g = b.groupBy("month").agg(
        C.count_when(other).alias("attempts_excl"), C.count_when(other & _d()).alias("declined_excl"),
        F.count(F.lit(1)).alias("attempts"), C.count_when(_d()).alias("declined"))
    return g.select("month", "attempts_excl", "declined_excl",
                    C.pct(F.col("declined_excl"), F.col("attempts_excl")).alias("pct_excl"),
                    C.pct(F.col("declined"), F.col("attempts")).alias("pct_all"))


def empty_code_share(m: Mirror, org: str = "lumen-playland", since: str = "2025-10-01") -> DataFrame:
    """Monthly no-answer declines inside one label against all others, with the
    label's all-time share of them."""
    b = B.inner_base(m).withColumn("month", C.month_str("ts"))
    e = _d() & (F.col("code") == "")
    mine = F.coalesce(F.col("org") == org, F.lit(False))
    g = b.groupBy("month").agg(
        C.count_when(e & mine).alias("empty_org"), C.count_when(e & ~mine).alias("empty_others"),
        C.count_when(_d() & (F.col("code") == "CE")).alias("ce"))
    whole = Window.partitionBy()
    g = g.withColumn("share_all_time", C.pct(F.sum("empty_org").over(whole),
                                             F.sum(F.col("empty_org") + F.col("empty_others")).over(whole)))
    return g.filter(F.col("month") >= since[:7]).select("month", "empty_org", "empty_others", "ce", "share_all_time")


def empty_code_total(m: Mirror, org: str = "lumen-playland") -> DataFrame:
    """All-time number of no-answer declines of one label."""
    b = B.inner_base(m).filter(_d() & (F.col("code") == "") & (F.col("org") == org))
    return b.agg(F.count(F.lit(1)).alias("empty")).select(F.lit(org).alias("org"), "empty")


def empty_code_all_time(m: Mirror, org: str = "lumen-playland") -> DataFrame:
    """All-time no-answer declines of one label, of all labels, and its share."""
    e = _d() & (F.col("code") == "")
    g = B.inner_base(m).agg(C.count_when(e & (F.col("org") == org)).alias("org_empty"), C.count_when(e).alias("all_empty"))
    return g.withColumn("share_pct", C.pct(F.col("org_empty"), F.col("all_empty")))


def empty_code_by_org(m: Mirror, exclude: str = "lumen-playland",
                      period: tuple[str, str] = ("2025-11-01", "2025-12-01"), min_attempts: int = 1) -> DataFrame:
    """No-answer declines per owner label in a period, one label left out."""
    b = B.inner_base(m.between(*period))
    b = b.filter(~F.coalesce(F.col("org") == exclude, F.lit(False)))
    e = _d() & (F.col("code") == "")
    g = b.groupBy("org").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(e).alias("empty"))
    g = g.filter((F.col("attempts") >= min_attempts) & (F.col("empty") > 0))
    return g.withColumn("empty_pct", C.pct(F.col("empty"), F.col("attempts")))


def launch_cohort_any(m: Mirror) -> DataFrame:
    """Terminals by month of their first attempt of any outcome, cumulative."""
    b = B.inner_base(m, card=None).filter(F.col("ts").isNotNull())
    first = b.groupBy("sn").agg(F.min("ts").alias("first_ts"))
    g = first.groupBy(C.month_str("first_ts").alias("month")).agg(F.count(F.lit(1)).alias("launched"))
    return g.withColumn("cumulative", F.sum("launched").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)))


def revenue_per_unit_monthly(m: Mirror) -> DataFrame:
    """Per month: active terminals and mean and median approved revenue per terminal."""
    b = B.inner_base(m, card=None).filter(F.col("ts").isNotNull()).withColumn("month", C.month_str("ts"))
    t = b.groupBy("sn", "month").agg(C.revenue().alias("unit_rev"))
    g = t.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_units"), F.sum("unit_rev").cast("decimal(29,2)").alias("revenue"),
        F.avg("unit_rev").cast("double").alias("per_unit_avg"))
    return g.join(medians(t, "unit_rev", "month").withColumnRenamed("median", "per_unit_median"), "month", "left")


def _window_30(b: DataFrame, days: int = 30) -> Column:
    t = B.max_ts(b)
    return F.col("ts") > t - F.make_dt_interval(F.lit(days))


def _sn_address(m: Mirror) -> DataFrame:
    """Per serial: whether some unit row has an address, and the greatest address."""
    return m.units.groupBy("sn").agg(
        F.bool_or(C.filled("address")).alias("has_addr"), F.max("address").alias("address"))


def deployment_activity(m: Mirror, days: int = 30) -> DataFrame:
    """Terminals classed by attempts per day over the last ``days`` days."""
    b = B.inner_base(m, card=None)
    recent = _window_30(b, days)
    t = b.groupBy("sn").agg(
        (C.count_when(recent) / F.lit(float(days))).alias("per_day"),
        C.sum_when(recent & C.ok(), F.col("amount")).alias("revenue"))
    t = t.join(_sn_address(m), "sn", "left")
    p = F.col("per_day")
    kind = F.when(p >= 20, "a").when(p >= 5, "b").when(p >= 1, "c").when(p > 0, "d").otherwise("e")
    g = t.withColumn("kind", kind).groupBy("kind").agg(
        F.count(F.lit(1)).alias("units"),
        C.count_when(F.coalesce("has_addr", F.lit(False))).alias("with_address"),
        F.sum("revenue").cast("decimal(29,2)").alias("revenue_30d"))
    return g.select("kind", "units", "with_address",
                    C.pct(F.col("with_address"), F.col("units")).alias("addr_pct"), "revenue_30d")


def daily_no_address(m: Mirror, days: int = 30, top: int = 20) -> DataFrame:
    """Terminals selling at least once a day that still have no address."""
    b = B.inner_base(m, card=None)
    recent = _window_30(b, days)
    t = b.groupBy("sn").agg(
        (C.count_when(recent) / F.lit(float(days))).alias("per_day_30"),
        C.sum_when(recent & C.ok(), F.col("amount")).alias("revenue_30"))
    t = t.join(_sn_address(m), "sn", "left")
    t = t.filter((F.col("per_day_30") >= 1) & C.blank("address"))
    return t.orderBy(F.desc_nulls_last("revenue_30"), F.asc("sn")).limit(top).select(
        "sn", "per_day_30", "revenue_30")


def address_completeness(m: Mirror) -> DataFrame:
    """Units with payments by address and city fill, with lifetime revenue."""
    b = B.inner_base(m, card=None)
    t = b.groupBy("unit_id").agg(C.revenue().alias("revenue"))
    u = m.units.select(F.col("id").alias("unit_id"),
                       F.when(C.filled("address"), "yes").otherwise("no").alias("addr"),
                       F.when(C.filled("city"), "yes").otherwise("no").alias("city"))
    j = t.join(u, "unit_id")
    return j.groupBy("addr", "city").agg(
        F.count(F.lit(1)).alias("units"), F.sum("revenue").cast("decimal(29,2)").alias("revenue"))


def stopped_terminals(m: Mirror, days: int = 30, top: int = 30) -> DataFrame:
    """Terminals with no attempt in the last ``days`` days, by lifetime revenue."""
    b = B.inner_base(m, card=None)
    t_max = B.max_ts(b)
    t = b.groupBy("sn").agg(
        F.max("ts").alias("last_ts"), C.count_when(C.ok()).alias("payments"), C.revenue().alias("revenue"))
    t = t.filter(F.col("last_ts") < t_max - F.make_dt_interval(F.lit(days)))
    u = m.units.select("sn", F.col("id").alias("unit_id"), C.epoch_ts("last_seen_at").alias("last_seen"),
                       C.shown("address", "(none)").alias("address"))
    j = t.join(u, "sn")
    j = j.withColumns({"last_sale": F.to_date("last_ts"),
                       "days_silent": F.datediff(F.to_date(t_max), F.to_date("last_ts"))})
    j = j.orderBy(F.desc_nulls_last("revenue"), F.asc("sn"), F.asc("unit_id")).limit(top)
    return j.select("sn", "unit_id", "last_sale", "days_silent", "payments", "revenue", "last_seen", "address")
