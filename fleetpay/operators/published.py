"""Figures used in published fleet reports: error shares and concentration,
terminals never approved or with elevated error rates, decline splits,
month projection, like-for-like cohorts, downtime loss and peak shares.
Approximate dashboards (quantiles, distinct terminals) are here too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.plans.medians import medians
from fleetpay.sources.mirror import Mirror


def _is_ce() -> Column:
    return C.declined() & (F.col("code") == "CE")


def _in(period: tuple[str, str]) -> Column:
    lo, hi = period
    return (F.col("ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("ts") < F.lit(hi).cast("timestamp_ntz"))


def _clean(m: Mirror) -> DataFrame:
    return B.inner_base(m, drop_mistaps=True)


def ce_share_of_total(m: Mirror, period: tuple[str, str] = ("2025-08-01", "2025-09-01")) -> DataFrame:
    """Per owner label in a period: CE, CE rate and share of all CE, plus a total row."""
    b = _clean(m.between(*period)).filter(_in(period))
    by_org = b.groupBy("org").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(_is_ce()).alias("ce"))
    # A global aggregate has its row even for a period without attempts.
    total = by_org.agg(F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"), F.coalesce(F.sum("ce"), F.lit(0)).alias("ce"))
    g = by_org.withColumn("is_total", F.lit(False)).unionByName(
        total.withColumns({"org": F.lit(None).cast("string"), "is_total": F.lit(True)}))
    g = g.withColumn("share_pct", C.pct(F.col("ce"), F.max(F.when(F.col("is_total"), F.col("ce"))).over(Window.partitionBy())))
    return g.select("org", "is_total", "attempts", "ce", C.pct(F.col("ce"), F.col("attempts")).alias("ce_pct"),
                    "share_pct")


def zero_error_orgs(m: Mirror, period: tuple[str, str] = ("2025-08-01", "2025-09-01")) -> DataFrame:
    """Owner labels with traffic in the period and no connection error."""
    b = _clean(m.between(*period)).filter(_in(period) & F.col("org").isNotNull())
    g = b.groupBy("org").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(C.ok()).alias("approved"),
                             C.count_when(_is_ce()).alias("ce"))
    return g.filter(F.col("ce") == 0).select("org", "attempts", "approved")


def error_concentration(m: Mirror, period: tuple[str, str] = ("2025-06-01", "2025-08-01"), n: int = 25) -> DataFrame:
    """Share of the period's CE coming from the n terminals with the most of them."""
    b = _clean(m.between(*period)).filter(_in(period))
    t = b.groupBy("sn").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(_is_ce()).alias("ce"))
    top = t.filter(F.col("ce") > 0).orderBy(F.desc("ce"), F.asc("sn")).limit(n).select("sn", F.lit(True).alias("top"))
    j = t.join(top, "sn", "left").withColumn("top", F.coalesce("top", F.lit(False)))
    g = j.agg(C.count_when(F.col("ce") > 0).alias("terminals_with_ce"), F.sum("ce").alias("ce_total"),
              F.coalesce(C.sum_when(F.col("top"), F.col("ce")), F.lit(0)).alias("top_n_ce"),
              F.coalesce(C.sum_when(~F.col("top"), F.col("attempts")), F.lit(0)).alias("rest_attempts"))
    return g.select("terminals_with_ce", F.coalesce("ce_total", F.lit(0)).cast("long").alias("ce_total"),
                    F.col("top_n_ce").cast("long").alias("top_n_ce"),
                    C.pct(F.col("top_n_ce"), F.col("ce_total")).alias("top_n_pct"),
                    C.pct(F.col("ce_total") - F.col("top_n_ce"), F.col("rest_attempts")).alias("rate_without_top"))


def rate_excluding_terminal(m: Mirror, sn: str = C.TEST_SN) -> DataFrame:
    """Monthly decline and CE rates with and without one terminal."""
    b = B.inner_base(m).withColumn("month", C.month_str("ts"))
    other = ~F.coalesce(F.col("sn") == sn, F.lit(False))
    g = b.groupBy("month").agg(
        F.count(F.lit(1)).alias("attempts_all"), C.count_when(C.declined()).alias("dec_all"),
        C.count_when(_is_ce()).alias("ce_all"), C.count_when(other).alias("attempts_excl"),
        C.count_when(other & C.declined()).alias("dec_excl"), C.count_when(other & _is_ce()).alias("ce_excl"))
    return g.select(
        "month", "attempts_all", C.pct(F.col("dec_all"), F.col("attempts_all")).alias("decline_pct_all"),
        C.pct(F.col("ce_all"), F.col("attempts_all")).alias("ce_pct_all"), "attempts_excl",
        C.pct(F.col("dec_excl"), F.col("attempts_excl")).alias("decline_pct_excl"),
        C.pct(F.col("ce_excl"), F.col("attempts_excl")).alias("ce_pct_excl"))


def never_approved(m: Mirror) -> DataFrame:
    """Terminals with attempts but never an approved payment."""
    b = B.inner_base(m, card=None).withColumn("day", F.to_date("ts"))
    g = b.groupBy("sn").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(C.ok()).alias("approved"),
                            C.count_when(C.declined()).alias("declined"), F.min("day").alias("first_day"),
                            F.max("day").alias("last_day"))
    return g.filter((F.col("attempts") > 0) & (F.col("approved") == 0)).select(
        "sn", "attempts", "declined", "first_day", "last_day")


def elevated_terminals(m: Mirror, pct: float = 5, min_attempts: int = 30) -> DataFrame:
    """Terminals whose CE rate exceeds ``pct``, against the fleet rate."""
    b = _clean(m)
    fleet = b.select(C.pct(C.count_when(_is_ce()), F.count(F.lit(1)))).scalar()
    t = b.groupBy("sn").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(_is_ce()).alias("ce"))
    t = t.withColumn("ce_pct", C.pct(F.col("ce"), F.col("attempts")))
    t = t.filter((F.col("attempts") >= min_attempts) & (F.col("ce_pct") > pct))
    return t.select("sn", "attempts", "ce", "ce_pct", fleet.alias("fleet_pct"),
                    F.try_divide(F.col("ce_pct"), fleet).alias("ratio"))


def decline_with_without_mistaps(m: Mirror) -> DataFrame:
    """Monthly decline and CE rates with mis-taps counted and with them removed."""
    b = B.inner_base(m).withColumn("month", C.month_str("ts"))
    clean = ~F.col("is_mistap")
    g = b.groupBy("month").agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(F.col("is_mistap")).alias("mistaps"),
        C.count_when(C.declined()).alias("dec"), C.count_when(_is_ce()).alias("ce"),
        C.count_when(clean).alias("n_clean"), C.count_when(clean & C.declined()).alias("dec_clean"),
        C.count_when(clean & _is_ce()).alias("ce_clean"))
    return g.select(
        "month", "attempts", "mistaps", C.pct(F.col("dec"), F.col("attempts")).alias("decline_pct"),
        C.pct(F.col("ce"), F.col("attempts")).alias("ce_pct"),
        C.pct(F.col("dec_clean"), F.col("n_clean")).alias("decline_pct_clean"),
        C.pct(F.col("ce_clean"), F.col("n_clean")).alias("ce_pct_clean"))


def issuer_vs_technical(m: Mirror) -> DataFrame:
    """Declines per month split into technical failures and issuer refusals."""
    b = _clean(m).withColumn("month", C.month_str("ts"))
    g = b.groupBy("month").agg(C.count_when(C.declined()).alias("declined"),
                               C.count_when(F.col("is_tech")).alias("technical"))
    g = g.withColumn("issuer", F.col("declined") - F.col("technical"))
    return g.select("month", "declined", "technical", "issuer",
                    C.pct(F.col("technical"), F.col("declined")).alias("technical_pct"),
                    C.pct(F.col("issuer"), F.col("declined")).alias("issuer_pct"))


def month_projection(m: Mirror) -> DataFrame:
    """Projected full-month revenue of the latest (partial) month."""
    anchor = B.latest_payment_ts(m)
    start = F.trunc(F.to_date(anchor), "month").cast("timestamp_ntz")
    cur = m.between(start).distinct_payments().filter((F.col("pos_localtime_at") >= start) & (F.col("pos_localtime_at") <= anchor))
    g = cur.agg(F.coalesce(C.sum_when(C.ok(), C.amount()), C.dec0()).alias("revenue"))
    observed = F.dayofmonth(anchor)
    dim = F.dayofmonth(F.last_day(F.to_date(anchor)))
    return g.select(C.month_str(anchor).alias("month"), observed.cast("int").alias("observed_days"),
                    dim.cast("int").alias("days_in_month"), "revenue",
                    F.try_divide(F.col("revenue").cast("double") * dim, observed.cast("double")).alias("projected"))


def _months(from_month: str, to_month: str) -> list[str]:
    y, mo = map(int, from_month.split("-"))
    ty, tm = map(int, to_month.split("-"))
    out = []
    while (y, mo) <= (ty, tm):
        out.append(f"{y:04d}-{mo:02d}")
        y, mo = (y + 1, 1) if mo == 12 else (y, mo + 1)
    return out


def constant_cohort(m: Mirror, from_month: str = "2025-10", to_month: str = "2026-02") -> DataFrame:
    """Revenue per terminal per day for terminals approved in every month of a range."""
    months = _months(from_month, to_month)
    b = B.inner_base(m.between(f"{from_month}-01"), card=None).withColumn("month", C.month_str("ts")).filter(F.col("month").isin(*months))
    active = b.filter(C.ok()).groupBy("sn").agg(F.count_distinct("month").alias("n"))
    cohort = active.filter(F.col("n") == len(months)).select("sn")
    size = cohort.select(F.count(F.lit(1))).scalar()
    g = b.join(cohort, "sn", "left_semi").groupBy("month").agg(
        C.revenue().alias("revenue"), F.count_distinct(F.to_date("ts")).alias("active_days"))
    g = m.spark.createDataFrame([(x,) for x in months], "month string").join(g, "month", "left")
    mdays = F.dayofmonth(F.last_day(F.to_date(F.concat(F.col("month"), F.lit("-01")))))
    return g.select("month", size.alias("cohort_size"), F.coalesce("revenue", C.dec0()).alias("revenue"),
                    F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
                    F.try_divide(F.col("revenue").cast("double"), (size * mdays).cast("double")).alias("per_terminal_day"))


def new_terminal_contribution(m: Mirror) -> DataFrame:
    """Per month, the share of approved revenue from terminals whose first approved sale fell in it."""
    b = B.inner_base(m, card=None).filter(C.ok() & F.col("ts").isNotNull()).withColumn("month", C.month_str("ts"))
    sm = b.groupBy("sn", "month").agg(F.sum("amount").alias("rev"))
    first = sm.groupBy("sn").agg(F.min("month").alias("first_month"))
    j = sm.join(first, "sn")
    is_new = F.col("month") == F.col("first_month")
    g = j.groupBy("month").agg(F.sum("rev").cast("decimal(29,2)").alias("revenue"),
                               C.count_when(is_new).alias("new_terminals"),
                               F.coalesce(C.sum_when(is_new, F.col("rev")), C.dec0()).cast("decimal(29,2)").alias("new_revenue"))
    return g.withColumn("new_pct", C.pct(F.col("new_revenue"), F.col("revenue")))


def downtime_loss(m: Mirror, min_silent: int = 7, prior_days: int = 30) -> DataFrame:
    """Estimated revenue lost by stopped terminals: prior daily revenue x days silent."""
    b = B.inner_base(m, card=None).withColumn("day", F.to_date("ts"))
    anchor = B.anchor_day(b)
    daily = b.groupBy("sn", "day").agg(F.coalesce(C.revenue(), C.dec0()).alias("rev"))
    last = daily.groupBy("sn").agg(F.max("day").alias("last_sale"))
    last = last.withColumn("days_silent", F.datediff(anchor, F.col("last_sale"))).filter(F.col("days_silent") >= min_silent)
    j = daily.join(last, "sn")
    j = j.filter((F.col("day") > F.date_sub("last_sale", prior_days)) & (F.col("day") <= F.col("last_sale")))
    g = j.groupBy("sn", "last_sale", "days_silent").agg(F.sum("rev").alias("rev"))
    g = last.join(g.select("sn", "rev"), "sn", "left")
    prior = F.coalesce(F.col("rev"), C.dec0()).cast("double") / prior_days
    return g.select("sn", "last_sale", "days_silent", prior.alias("prior_daily"),
                    (prior * F.col("days_silent")).alias("loss"))


def peak_window_share(m: Mirror, peak: tuple[int, int] = (11, 14)) -> DataFrame:
    """Revenue share of the midday peak, of weekends, and Friday against Monday-Thursday."""
    p = m.distinct_payments().filter(C.ok() & F.col("pos_localtime_at").isNotNull())
    p = p.select(C.amount().alias("amount"), F.hour("pos_localtime_at").alias("h"),
                 C.iso_dow("pos_localtime_at").alias("dow"), F.to_date("pos_localtime_at").alias("day"))
    fri = F.col("dow") == 5
    wk = F.col("dow") <= 4
    g = p.agg(F.sum("amount").alias("revenue"),
              C.sum_when(F.col("h").between(*peak), F.col("amount")).alias("peak"),
              C.sum_when(F.col("dow") >= 6, F.col("amount")).alias("weekend"),
              C.sum_when(fri, F.col("amount")).alias("fri"), F.count_distinct(F.when(fri, F.col("day"))).alias("fri_days"),
              C.sum_when(wk, F.col("amount")).alias("wk"), F.count_distinct(F.when(wk, F.col("day"))).alias("wk_days"))
    return g.select("revenue", C.pct(F.coalesce("peak", C.dec0()), F.col("revenue")).alias("peak_pct"),
                    C.pct(F.coalesce("weekend", C.dec0()), F.col("revenue")).alias("weekend_pct"),
                    F.try_divide(C.ratio(F.coalesce("fri", C.dec0()), F.col("fri_days")),
                                 C.ratio(F.coalesce("wk", C.dec0()), F.col("wk_days"))).alias("friday_vs_weekday"))


def mean_median_ratio(m: Mirror) -> DataFrame:
    """Balance of the network per month: mean over median approved revenue per terminal."""
    b = B.inner_base(m, card=None).filter(C.ok() & F.col("ts").isNotNull()).withColumn("month", C.month_str("ts"))
    t = b.groupBy("month", "sn").agg(F.sum("amount").alias("rev"))
    g = t.groupBy("month").agg(F.avg("rev").cast("double").alias("mean_rev"))
    g = g.join(medians(t, "rev", "month").withColumnRenamed("median", "median_rev"), "month", "left")
    return g.withColumn("ratio", F.try_divide(F.col("mean_rev"), F.col("median_rev")))


def approx_median_check_monthly(m: Mirror, accuracy: int = 10000) -> DataFrame:
    """Per month, approximate median and 90th percentile of the approved check."""
    p = m.distinct_payments().filter(C.ok()).select(C.month_str("pos_localtime_at").alias("month"),
                                                    C.amount().alias("amount"))
    p = p.filter(F.col("amount") > 0)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    g = p.groupBy("month").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_active_terminals_daily(m: Mirror, rsd: float = 0.01) -> DataFrame:
    """Per day, approximate distinct terminals with an attempt and with an approval."""
    b = B.inner_base(m, card=None).withColumn("day", F.to_date("ts")).filter(F.col("day").isNotNull())
    return b.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"), F.approx_count_distinct("sn", rsd).alias("terms_any"),
        F.approx_count_distinct(F.when(C.ok(), F.col("sn")), rsd).alias("terms_ok"))
