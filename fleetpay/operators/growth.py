"""Growth dynamics on the daily population.

The daily population keeps every payment (missing terminal shown as '—') and
removes mis-taps and the test rig.  "Today" is the last data day, not the
clock.  Month-over-month comparisons use equal spans: both months are cut to
the first n days, n being the day of month of the last data day.

Day-level series aggregate first and apply windows only to the aggregated
rows (one row per day), so no window ever sorts raw payments.  Per-terminal
values such as "label of the latest row" are combining aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.operators.rollup import day_rollup
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror


def _day_number(col: str = "day") -> Column:
    return F.datediff(F.col(col), C.epoch_date())


def _by_anchor(df: DataFrame, day: str = "day") -> DataFrame:
    """Attach the last listed day as ``anchor`` (window over aggregated days)."""
    return df.withColumn("anchor", F.max(day).over(Window.partitionBy()))


def daily_bounds(m: Mirror) -> DataFrame:
    """Size and freshness of the daily population."""
    b = B.daily_base(m)
    return b.agg(
        F.count(F.lit(1)).alias("payments"),
        F.min(F.to_date("ts")).alias("first_day"),
        F.max(F.to_date("ts")).alias("last_day"),
        F.max("ts").alias("last_at"),
        C.revenue().alias("revenue"),
    )


def daily_trend(m: Mirror, days: int = 45) -> DataFrame:
    """Per day of the last ``days`` days with a 7-row moving average of revenue
    and the change against the same weekday a week earlier."""
    b = B.daily_base(B.up_to_last_day(m, lambda day: F.date_sub(day, days - 1))).withColumn("day", F.to_date("ts")).filter(F.col("day").isNotNull())
    g = b.groupBy("day").agg(
        F.count(F.lit(1)).alias("pays"),
        C.count_when(C.ok()).alias("ok"),
        C.revenue().alias("revenue"),
        F.count_distinct(F.when(C.ok(), F.col("sn"))).alias("terms"),
        C.count_when(F.col("is_tech")).alias("tech_fail"),
    )
    g = _by_anchor(g).filter(F.col("day") > F.date_sub("anchor", days))
    order = Window.orderBy("day")
    week_ago = Window.orderBy(_day_number()).rangeBetween(-7, -7)
    g = g.withColumns({
        "avg_check": C.ratio(F.col("revenue"), F.col("ok")),
        "ma7_rev": F.avg(F.col("revenue").cast("double")).over(order.rowsBetween(-6, 0)),
        "rev7": F.max("revenue").over(week_ago),
    })
    wow = F.when(F.col("rev7") > 0, C.pct(F.col("revenue") - F.col("rev7"), F.col("rev7")))
    return g.select("day", "pays", "ok", "revenue", "avg_check", "terms", "tech_fail",
                    "ma7_rev", wow.alias("wow_pct"))


def month_daily_detail(m: Mirror) -> DataFrame:
    """Each day of the latest month: declines, technical and connection errors,
    revenue split, active terminals and owner labels."""
    b = B.daily_base(B.up_to_last_day(m, lambda day: F.trunc(day, "month"))).withColumns({
        "day": F.to_date("ts"), "org": F.coalesce("org", F.lit(C.DASH))})
    b = b.filter(F.col("day").isNotNull())
    okc = C.ok()
    # Added up per terminal and label first: two distinct counts in one
    # aggregate repeat each of its rows, and these are few.
    t = b.groupBy("day", "sn", "org").agg(
        F.count(F.lit(1)).alias("pays"),
        C.count_when(okc).alias("ok"),
        C.count_when(C.declined()).alias("declined"),
        C.count_when(F.col("is_tech")).alias("tech_fail"),
        C.count_when(C.declined() & (F.col("code") == "CE")).alias("ce"),
        *[C.sum_when(okc, F.col(of)).alias(name) for name, of in (("revenue", "amount"), ("cash", "cash"), ("cashless", "cashless"))])
    sold = F.col("ok") > 0
    g = t.groupBy("day").agg(
        *[F.sum(name).alias(name) for name in ("pays", "ok", "declined", "tech_fail", "ce")],
        *[F.sum(name).cast(kind).alias(name) for name, kind in (
            ("revenue", "decimal(29,2)"), ("cash", "decimal(28,2)"), ("cashless", "decimal(28,2)"))],
        F.count_distinct(F.when(sold, F.col("sn"))).alias("terms"),
        F.count_distinct(F.when(sold, F.col("org"))).alias("orgs"))
    g = _by_anchor(g).filter(F.col("day") >= F.trunc("anchor", "month"))
    return g.select(
        "day", "pays", "ok", C.pct(F.col("declined"), F.col("pays")).alias("decline_pct"),
        "tech_fail", "ce", "revenue", "cash", "cashless",
        C.ratio(F.col("revenue"), F.col("ok")).alias("avg_check"), "terms", "orgs")


def _cut(b: DataFrame) -> tuple[Column, Column, Column]:
    """(n, current month start, previous month start) from the last data day."""
    anchor = B.anchor_day(b)
    n = F.dayofmonth(anchor)
    cur = F.trunc(anchor, "month")
    prev = F.add_months(cur, -1)
    return n, cur, prev


def mom_equal_span(m: Mirror, since: str = "2025-10-01") -> DataFrame:
    """Every month from ``since`` cut to its first n days."""
    b = B.daily_base(m.between(since))
    n, _, _ = _cut(b)
    b = b.filter(F.dayofmonth("ts") <= n)
    b = b.withColumn("month", C.month_str("ts"))
    okc = C.ok()
    g = b.groupBy("month").agg(
        F.count(F.lit(1)).alias("pays"), C.count_when(okc).alias("ok"),
        C.sum_when(okc, F.col("amount")).alias("revenue"),
        F.count_distinct(F.when(okc, F.col("sn"))).alias("terms"))
    return g.select(
        "month", n.cast("int").alias("days"), "pays", "ok", "revenue",
        C.ratio(F.col("revenue"), n).alias("rev_per_day"),
        C.ratio(F.col("revenue"), F.col("ok")).alias("avg_check"), "terms")


def monthly_growth(m: Mirror, since: str = "2025-06-01") -> DataFrame:
    """Months from ``since``: active days, revenue per day and per terminal, MoM change."""
    b = B.daily_base(m.between(since)).filter(F.col("ts") >= F.lit(since).cast("timestamp_ntz"))
    b = b.withColumns({"month": C.month_str("ts"), "day": F.to_date("ts")})
    okc = C.ok()
    g = b.groupBy("month").agg(
        F.count_distinct("day").alias("days"), F.count(F.lit(1)).alias("pays"),
        C.count_when(okc).alias("ok"), C.sum_when(okc, F.col("amount")).alias("revenue"),
        F.count_distinct(F.when(okc, F.col("sn"))).alias("terms"))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    g = g.withColumn("prev", prev)
    return g.select(
        "month", "days", "pays", "ok", "revenue",
        C.ratio(F.col("revenue"), F.col("days")).alias("rev_per_day"), "terms",
        C.ratio(F.col("revenue"), F.col("terms")).alias("rev_per_term"),
        F.when(F.col("prev") > 0, C.pct(F.col("revenue") - F.col("prev"), F.col("prev"))).alias("mom_pct"))


def weekly_growth(m: Mirror, days: int = 98) -> DataFrame:
    """ISO weeks over the last ``days`` days: revenue per active day and its WoW change."""
    b = B.daily_base(B.up_to_last_day(m, lambda day: F.date_sub(day, days - 1))).withColumn("day", F.to_date("ts")).filter(F.col("day").isNotNull())
    okc = C.ok()
    # Pre-aggregate to (day, sn) so the anchor window runs over a bounded set.
    d = b.groupBy("day", "sn").agg(
        F.count(F.lit(1)).alias("pays"), C.count_when(okc).alias("ok"),
        C.sum_when(okc, F.col("amount")).alias("revenue"))
    anchor = B.anchor_day(b)
    d = d.filter(F.col("day") > F.date_sub(anchor, days)).withColumn("week", C.week_start("day"))
    g = d.groupBy("week").agg(
        F.count_distinct("day").alias("days"), F.sum("pays").alias("pays"),
        F.sum("revenue").cast("decimal(29,2)").alias("revenue"),
        F.count_distinct(F.when(F.col("ok") > 0, F.col("sn"))).alias("terms"))
    g = g.withColumn("rev_per_day", C.ratio(F.col("revenue"), F.col("days")))
    g = g.withColumn("prev", F.lag("rev_per_day").over(Window.orderBy("week")))
    wow = F.when(F.col("prev") > 0, C.pct(F.col("rev_per_day") - F.col("prev"), F.col("prev")))
    return g.select("week", "days", "pays", "revenue", "rev_per_day", "terms", wow.alias("wow_pct"))


def weekday_profile(m: Mirror, weeks: int = 8) -> DataFrame:
    """Last ``weeks`` weeks by ISO weekday: revenue per occurrence and mean check."""
    b = B.daily_base(B.up_to_last_day(m, lambda day: F.date_sub(day, 7 * weeks - 1))).withColumn("day", F.to_date("ts")).filter(F.col("day").isNotNull())
    okc = C.ok()
    g = b.groupBy("day").agg(
        F.count(F.lit(1)).alias("pays"), C.count_when(okc).alias("ok"),
        C.sum_when(okc, F.col("amount")).alias("revenue"))
    g = _by_anchor(g).filter(F.col("day") > F.date_sub("anchor", 7 * weeks))
    g = g.withColumn("dow", C.iso_dow("day")).groupBy("dow").agg(
        F.count(F.lit(1)).alias("days"), F.sum("pays").alias("pays"),
        F.sum("revenue").cast("decimal(29,2)").alias("revenue"), F.sum("ok").alias("ok"))
    return g.select("dow", "days", "pays", "revenue",
                    C.ratio(F.col("revenue"), F.col("days")).alias("rev_per_day"),
                    C.ratio(F.col("revenue"), F.col("ok")).alias("avg_check"))


def _previous_month(day: Column) -> Column:
    """First day of the month before that of ``day``."""
    return F.add_months(F.trunc(day, "month"), -1)


def _periods(b: DataFrame) -> DataFrame:
    """Rows of the current and previous month cut to the first n days, tagged ``is_cur``."""
    n, cur, prev = _cut(b)
    day = F.to_date("ts")
    b = b.filter((day >= prev) & (F.dayofmonth("ts") <= n))
    return b.withColumn("is_cur", day >= cur)


def growth_new_vs_retained(m: Mirror) -> DataFrame:
    """This month's change against the same days of last month, split into
    new, gone and retained terminals."""
    b = _periods(B.daily_base(B.up_to_last_day(m, _previous_month, drop_no_unit=True), drop_no_unit=True))
    okc = C.ok()
    t = b.groupBy("sn").agg(
        F.bool_or("is_cur").alias("in_cur"), F.bool_or(~F.col("is_cur")).alias("in_prev"),
        C.sum_when(okc & ~F.col("is_cur"), F.col("amount")).alias("rev_prev"),
        C.sum_when(okc & F.col("is_cur"), F.col("amount")).alias("rev_cur"))
    grp = F.when(~F.col("in_prev"), "new").when(~F.col("in_cur"), "gone").otherwise("both")
    g = t.withColumn("grp", grp).groupBy("grp").agg(
        F.count(F.lit(1)).alias("terminals"),
        F.coalesce(F.sum("rev_prev"), C.dec0()).cast("decimal(29,2)").alias("rev_prev"),
        F.coalesce(F.sum("rev_cur"), C.dec0()).cast("decimal(29,2)").alias("rev_cur"))
    return g.withColumn("delta", (F.col("rev_cur") - F.col("rev_prev")).cast("decimal(30,2)"))


def _spans(rollup: DataFrame) -> tuple[Column, Column, Column]:
    """The last day of ``rollup``, and whether a row belongs to its month or to the
    same days of the month before."""
    anchor = rollup.select(F.max("day")).scalar()
    cur = F.trunc(anchor, "month")
    in_span = F.dayofmonth("day") <= F.dayofmonth(anchor)
    return anchor, (F.col("day") >= cur) & in_span, (F.col("day") >= F.add_months(cur, -1)) & (F.col("day") < cur) & in_span


def org_growth_delta(m: Mirror, rollup: DataFrame | None = None) -> DataFrame:
    """Per current owner: revenue and selling terminals this month against the
    same days of last month.  A terminal counts wholly for its current owner.
    A stored ``rollup`` saves reading all payments."""
    rollup = rollup if rollup is not None else day_rollup(m)
    owner = F.max_by("org", F.struct("last_ts", "last_id"))
    owners = rollup.filter(F.col("sn") != C.DASH).groupBy("sn").agg(owner.alias("owner"))
    _, is_cur, is_prev = _spans(rollup)
    t = rollup.withColumns({"is_cur": is_cur, "is_prev": is_prev}).filter(F.col("is_cur") | F.col("is_prev"))
    t = t.join(owners, "sn", "left").groupBy(F.coalesce("owner", "org").alias("org"), "sn").agg(*[
        x for name in ("prev", "cur") for x in (
            C.sum_when(F.col(f"is_{name}"), F.col("revenue")).alias(f"rev_{name}"),
            C.sum_when(F.col(f"is_{name}"), F.col("approved")).alias(f"ok_{name}"))])
    g = t.groupBy("org").agg(
        *[F.coalesce(F.sum(f"rev_{name}"), C.dec0()).cast("decimal(29,2)").alias(f"rev_{name}") for name in ("prev", "cur")],
        *[C.count_when(F.col(f"ok_{name}") > 0).alias(f"terms_{name}") for name in ("prev", "cur")])
    return g.select("org", "rev_prev", "rev_cur",
                    (F.col("rev_cur") - F.col("rev_prev")).cast("decimal(30,2)").alias("delta"),
                    "terms_prev", "terms_cur")


def terminal_growth_contrib(m: Mirror, top: int = 15) -> DataFrame:
    """The terminals that grew most and fell most on equal spans."""
    b = _periods(B.daily_base(B.up_to_last_day(m, _previous_month, drop_no_unit=True), drop_no_unit=True))
    b = b.withColumns({"loc": B.loc(), "org": F.coalesce("org", F.lit(C.DASH))})
    okc = C.ok()
    latest = F.struct("ts", "id")
    t = b.groupBy("sn").agg(
        F.max_by("loc", latest).alias("loc"), F.max_by("org", latest).alias("org"),
        F.coalesce(C.sum_when(okc & ~F.col("is_cur"), F.col("amount")), C.dec0()).alias("rev_prev"),
        F.coalesce(C.sum_when(okc & F.col("is_cur"), F.col("amount")), C.dec0()).alias("rev_cur"))
    t = t.withColumn("delta", (F.col("rev_cur") - F.col("rev_prev")).cast("decimal(30,2)"))
    up = t.orderBy(F.desc("delta"), F.asc("sn")).limit(top).withColumn("side", F.lit("up"))
    down = t.orderBy(F.asc("delta"), F.asc("sn")).limit(top).withColumn("side", F.lit("down"))
    cols = ["side", "sn", "loc", "org", "rev_prev", "rev_cur", "delta"]
    return up.select(cols).unionByName(down.select(cols))


def launch_cohort(m: Mirror, since: str = "2025-06-01", rollup: DataFrame | None = None) -> DataFrame:
    """Terminals by month of their first approved sale, with a running total.
    A stored ``rollup`` saves reading all payments."""
    sold = (rollup if rollup is not None else day_rollup(m)).filter((F.col("approved") > 0) & (F.col("sn") != C.DASH))
    first = sold.groupBy("sn").agg(F.min("day").alias("first_day"))
    first = first.filter(F.col("first_day") >= F.lit(since).cast("date"))
    g = first.groupBy(C.month_str("first_day").alias("month")).agg(F.count(F.lit(1)).alias("started"))
    total = F.sum("started").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return g.withColumn("total", total)


def cash_share_monthly(m: Mirror) -> DataFrame:
    """Approved cash and cashless revenue per month of the daily population."""
    b = B.daily_base(m).filter(C.ok()).withColumn("month", C.month_str("ts"))
    g = b.groupBy("month").agg(F.sum("cash").alias("cash"), F.sum("cashless").alias("cashless"))
    return g.withColumn("cash_pct", C.pct(F.col("cash"), F.col("cash") + F.col("cashless")))


def hour_profile_week(m: Mirror, days: int = 7) -> DataFrame:
    """Attempts and approved revenue by hour over the last ``days`` days."""
    b = B.daily_base(B.up_to_last_day(m, lambda day: F.date_sub(day, days - 1))).withColumn("day", F.to_date("ts")).filter(F.col("day").isNotNull())
    okc = C.ok()
    g = b.groupBy("day", F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("pays"), C.count_when(okc).alias("ok"),
        C.sum_when(okc, F.col("amount")).alias("revenue"))
    g = _by_anchor(g).filter(F.col("day") > F.date_sub("anchor", days))
    h = g.groupBy("hour").agg(F.sum("pays").alias("pays"),
                              F.sum("revenue").cast("decimal(29,2)").alias("revenue"),
                              F.sum("ok").alias("ok"))
    return h.select("hour", "pays", "revenue", C.ratio(F.col("revenue"), F.col("ok")).alias("avg_check"))


def fallen_terminals(m: Mirror, top: int = 20, rollup: DataFrame | None = None) -> DataFrame:
    """Terminals with the largest revenue drop on equal spans, with days silent.
    A stored ``rollup`` saves reading all payments."""
    rollup = (rollup if rollup is not None else day_rollup(m)).filter(F.col("sn") != C.DASH)
    anchor, is_cur, is_prev = _spans(rollup)
    total = lambda span, value, kind: F.coalesce(C.sum_when(span, F.col(value)), F.lit(0)).cast(kind)
    t = rollup.groupBy("sn").agg(
        F.max_by(F.struct("org", "last_unit"), F.struct("last_ts", "last_id")).alias("latest"), F.max("day").alias("last_sale"),
        total(is_prev, "attempts", "bigint").alias("pays_prev"), total(is_cur, "attempts", "bigint").alias("pays_cur"),
        total(is_prev, "revenue", "decimal(29,2)").alias("rev_prev"), total(is_cur, "revenue", "decimal(29,2)").alias("rev_cur"))
    t = t.filter(F.col("rev_prev") > 0).withColumns({
        "delta": (F.col("rev_cur") - F.col("rev_prev")).cast("decimal(30,2)"),
        "days_silent": F.datediff(anchor, F.col("last_sale")),
    })
    t = t.orderBy(F.asc("delta"), F.asc("sn")).limit(top)
    places = m.units.select(F.col("id").alias("last_unit"), C.shown("location_name", C.DASH).alias("loc"))
    t = t.withColumn("last_unit", F.col("latest.last_unit")).join(places, "last_unit", "left")
    return t.select("sn", "loc", F.col("latest.org").alias("org"), "pays_prev", "pays_cur", "rev_prev", "rev_cur", "delta",
                    "last_sale", "days_silent").orderBy(F.asc("delta"), F.asc("sn"))


NEIGHBOURS = (-14, -7, 7, 14)


def outlier_days(m: Mirror, days: int = 90, terms_floor: float = 0.90,
                 rev_floor: float = 0.75, rev_ceiling: float = 1.30) -> DataFrame:
    """Days whose active terminals or revenue deviate from the median of the
    same weekday one and two weeks before and after (at least 3 of them listed).
    The last data day is left out as incomplete."""
    b = B.daily_base(B.up_to_last_day(m, lambda day: F.date_sub(day, days - 1))).withColumn("day", F.to_date("ts")).filter(F.col("day").isNotNull())
    okc = C.ok()
    d = b.groupBy("day").agg(
        F.count(F.lit(1)).alias("pays"),
        F.coalesce(C.sum_when(okc, F.col("amount")), C.dec0()).alias("revenue"),
        F.count_distinct(F.when(F.col("sn") != C.DASH, F.col("sn"))).alias("terms"))
    d = _by_anchor(d)
    d = d.filter((F.col("day") > F.date_sub("anchor", days)) & (F.col("day") < F.col("anchor")))
    d = d.drop("anchor")
    # Each listed day offers itself as neighbour to the days 7 and 14 away.
    offers = d.select(
        F.explode(F.array(*[F.lit(k) for k in NEIGHBOURS])).alias("k"),
        F.col("day").alias("nday"), F.col("terms").alias("nterms"), F.col("revenue").alias("nrev"))
    offers = offers.withColumn("day", F.date_sub("nday", F.col("k")))
    ref = offers.groupBy("day").agg(
        F.count(F.lit(1)).alias("neighbours"),
        F.percentile(F.col("nterms"), F.lit(0.5)).alias("terms_ref"),
        F.percentile(F.col("nrev"), F.lit(0.5)).alias("rev_ref"))
    j = d.join(ref.filter(F.col("neighbours") >= 3), "day", "inner")
    rev = F.col("revenue").cast("double")
    j = j.filter((F.col("terms") < terms_floor * F.col("terms_ref"))
                 | (rev < rev_floor * F.col("rev_ref")) | (rev > rev_ceiling * F.col("rev_ref")))
    return j.select(
        "day", "pays", "revenue", "terms", "terms_ref", "rev_ref",
        (C.ratio(F.col("terms"), F.col("terms_ref")) * 100 - 100).alias("terms_pct"),
        (C.ratio(F.col("revenue"), F.col("rev_ref")) * 100 - 100).alias("rev_pct"))


def stuck_on_head(m: Mirror, head_org: str = "central-fleet") -> DataFrame:
    """Terminals whose latest label is still the head account."""
    b = B.daily_base(m, drop_no_unit=True).withColumns({
        "org": F.coalesce("org", F.lit(C.DASH)), "day": F.to_date("ts")})
    anchor = B.anchor_day(b)
    okc = C.ok()
    t = b.groupBy("sn").agg(
        F.max_by("org", F.struct("ts", "id")).alias("owner"),
        # A real name goes before the placeholder, which sorts above Latin letters.
        F.coalesce(F.max(C.nullif_blank("loc_raw")), F.lit(C.DASH)).alias("loc"), F.min("day").alias("first_sale"), F.max("day").alias("last_sale"),
        C.count_when(okc).alias("payments"),
        F.coalesce(C.sum_when(okc, F.col("amount")), C.dec0()).alias("revenue"))
    t = t.filter(F.col("owner") == head_org)
    return t.select("sn", "loc", "first_sale", "last_sale",
                    F.datediff(anchor, F.col("first_sale")).alias("days_on_head"), "payments", "revenue")


def net_errors_daily(m: Mirror) -> DataFrame:
    """Each day of the latest month: technical declines by code class."""
    b = B.daily_base(B.up_to_last_day(m, lambda day: F.trunc(day, "month"))).withColumn("day", F.to_date("ts")).filter(F.col("day").isNotNull())
    d = C.declined()
    code = F.col("code")
    g = b.groupBy("day").agg(
        F.count(F.lit(1)).alias("pays"), C.count_when(d).alias("declined"),
        C.count_when(F.col("is_tech")).alias("tech"),
        C.count_when(d & (code == "CE")).alias("ce"),
        C.count_when(d & (code == "TO")).alias("timeout"),
        C.count_when(d & code.isin(*C.HOST_DOWN_CODES)).alias("host_down"),
        C.count_when(d & (code == "")).alias("no_answer"),
        F.count_distinct(F.when(F.col("is_tech") & (F.col("sn") != C.DASH), F.col("sn"))).alias("terms_hit"))
    g = _by_anchor(g).filter(F.col("day") >= F.trunc("anchor", "month"))
    return g.select("day", "pays", "declined", "tech", "ce", "timeout", "host_down", "no_answer",
                    (C.ratio(F.col("tech"), F.col("pays")) * 10000).alias("per_10k"), "terms_hit")


def net_errors_terminal(m: Mirror, top: int = 20) -> DataFrame:
    """Terminals with the highest share of technical declines in the latest month."""
    b = B.daily_base(B.up_to_last_day(m, lambda day: F.trunc(day, "month"), drop_no_unit=True), drop_no_unit=True)
    b = b.withColumns({"loc": B.loc(), "org": F.coalesce("org", F.lit(C.DASH))})
    latest = F.struct("ts", "id")
    t = b.groupBy("sn").agg(
        F.max_by("loc", latest).alias("loc"), F.max_by("org", latest).alias("org"),
        F.count(F.lit(1)).alias("attempts"), C.count_when(F.col("is_tech")).alias("tech"),
        C.count_when(C.declined() & (F.col("code") == "CE")).alias("ce"))
    t = t.filter(F.col("tech") > 0).withColumn("tech_pct", C.pct(F.col("tech"), F.col("attempts")))
    return t.orderBy(F.desc("tech_pct"), F.desc("tech"), F.asc("sn")).limit(top).select(
        "sn", "loc", "org", "attempts", "tech", "ce", "tech_pct")
