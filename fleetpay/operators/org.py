"""Per-organization report over the organization's last N months.

The population is :func:`fleetpay.plans.base.org_base`: terminals whose label
on their latest row inside the window is the organization.  Mis-taps are
removed.  Per-terminal rankings run on per-terminal aggregates of one
organization, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.operators.kpi import check_bucket
from fleetpay.plans import base as B
from fleetpay.plans.medians import medians
from fleetpay.sources.mirror import CARD_BASIC, Mirror

ORG = "sahra-snacks"
MONTHS = 3


def base(m: Mirror, org: str = ORG, months: int = MONTHS, card=CARD_BASIC) -> DataFrame:
    """The organization's rows with ``month`` and ``day`` columns."""
    return B.org_base(m, org, months, card).withColumns({"month": C.month_str("ts"), "day": F.to_date("ts")})


def org_monthly(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Terminals, attempts, approval rate, revenue, mean and median check per month."""
    b = base(m, org, months)
    good = C.ok() & (F.col("amount") > 0)
    g = b.groupBy("month").agg(
        F.count_distinct("sn").alias("terminals"), F.count(F.lit(1)).alias("attempts"),
        C.count_when(C.ok()).alias("approved"), C.count_when(C.declined()).alias("declined"),
        C.revenue().alias("revenue"), C.avg_check().alias("avg_check"))
    g = g.join(medians(b.filter(good), "amount", "month").withColumnRenamed("median", "median_check"), "month", "left")
    return g.select("month", "terminals", "attempts", "approved", "declined",
                    C.pct(F.col("approved"), F.col("attempts")).alias("approve_pct"),
                    "revenue", "avg_check", "median_check")


def org_error_types(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Declines per month by class: CE, timeout, host down, no answer, no funds, other bank."""
    b = base(m, org, months)
    d, code = C.declined(), F.col("code")
    return b.groupBy("month").agg(
        C.count_when(d).alias("declined"),
        C.count_when(d & (code == "CE")).alias("ce"),
        C.count_when(d & (code == "TO")).alias("timeout"),
        C.count_when(d & code.isin(*C.HOST_DOWN_CODES)).alias("host_down"),
        C.count_when(d & (code == "")).alias("no_answer"),
        C.count_when(d & (code == C.NO_FUNDS_CODE)).alias("no_funds"),
        C.count_when(d & ~code.isin(*C.TECH_CODES, C.NO_FUNDS_CODE)).alias("other_bank"))


def org_error_trend(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Decline share, technical share and technical declines per 1000 attempts by month."""
    b = base(m, org, months)
    g = b.groupBy("month").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(C.declined()).alias("declined"),
                               C.count_when(F.col("is_tech")).alias("tech"))
    return g.select("month", "attempts", C.pct(F.col("declined"), F.col("attempts")).alias("decline_pct"),
                    C.pct(F.col("tech"), F.col("attempts")).alias("tech_pct"),
                    (C.ratio(F.col("tech"), F.col("attempts")) * 1000).alias("tech_per_1000"))


def _terminals(b: DataFrame) -> DataFrame:
    latest = F.struct("ts", "id")
    return b.groupBy("sn").agg(
        F.max_by(B.loc(), latest).alias("loc"), F.count(F.lit(1)).alias("attempts"),
        C.count_when(C.ok()).alias("payments"), F.coalesce(C.revenue(), C.dec0()).alias("revenue"),
        F.count_distinct("day").alias("active_days"), F.max("day").alias("last_day"))


def org_terminals(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Every terminal of the organization with its window totals."""
    return _terminals(base(m, org, months)).orderBy(F.desc("revenue"), F.asc("sn"))


def org_top5(m: Mirror, org: str = ORG, months: int = MONTHS, top: int = 5) -> DataFrame:
    """Top terminals by approved revenue with payments per active day."""
    t = _terminals(base(m, org, months))
    t = t.withColumn("pays_per_day", C.ratio(F.col("payments"), F.col("active_days")))
    return t.orderBy(F.desc("revenue"), F.asc("sn")).limit(top)


def org_top5_monthly(m: Mirror, org: str = ORG, months: int = MONTHS, top: int = 5) -> DataFrame:
    """The top terminals by approved revenue in each month of the window."""
    b = base(m, org, months).filter(C.ok())
    g = b.groupBy("month", "sn").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("sn")))
    g = g.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
    return g.select("month", "rank", "sn", "payments", "revenue")


def revenue_concentration(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Share of revenue from the top five and top ten terminals, mean and median per terminal."""
    b = base(m, org, months)
    t = b.groupBy("sn").agg(F.coalesce(C.revenue(), C.dec0()).alias("rev"))
    best = lambda n: t.orderBy(F.desc("rev")).limit(n).agg(F.sum("rev")).scalar()
    g = t.agg(
        F.count(F.lit(1)).alias("terminals"), F.sum("rev").alias("total"),
        best(5).alias("top5"), best(10).alias("top10"),
        F.avg("rev").cast("double").alias("mean_rev"),
        medians(t, "rev").scalar().alias("median_rev"))
    return g.select("terminals", C.pct(F.col("top5"), F.col("total")).alias("top5_pct"),
                    C.pct(F.col("top10"), F.col("total")).alias("top10_pct"), "mean_rev", "median_rev")


def org_pay_mix(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Approved cash and cashless revenue per month with the cash share."""
    b = base(m, org, months).filter(C.ok())
    g = b.groupBy("month").agg(
        F.sum("cash").alias("cash"), F.sum("cashless").alias("cashless"),
        C.count_when((F.col("cash") > 0) & (F.col("cashless") > 0)).alias("mixed"))
    return g.select("month", "cash", "cashless",
                    C.pct(F.col("cash"), F.col("cash") + F.col("cashless")).alias("cash_pct"), "mixed")


def fleet_lifecycle(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Active terminals per month, those in their first month and those in their
    last month of the window (the window's last month never counts as last)."""
    b = base(m, org, months)
    last_month = C.month_str(B.latest_payment_ts(m))
    sm = b.select("sn", "month").distinct()
    span = sm.groupBy("sn").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    j = sm.join(span, "sn")
    return j.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        C.count_when(F.col("month") == F.col("first")).alias("first_month"),
        C.count_when((F.col("month") == F.col("last")) & (F.col("month") != last_month)).alias("went_silent"))


def org_hours(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Approved payments and revenue by hour with the share of each hour."""
    b = base(m, org, months).filter(C.ok()).withColumn("hour", F.hour("ts").cast("int"))
    g = b.groupBy("hour").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    return g.withColumn("share_pct", C.pct(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())))


def org_weekdays(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Approved payments and revenue by ISO weekday."""
    b = base(m, org, months).filter(C.ok()).withColumn("dow", C.iso_dow("ts"))
    return b.groupBy("dow").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"),
                                F.count_distinct("day").alias("days"))


def org_check_buckets(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Approved amounts over the fixed check buckets with shares."""
    b = base(m, org, months).filter(C.ok()).withColumn("bucket", check_bucket())
    g = b.groupBy("bucket").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    return g.withColumn("share_pct", C.pct(F.col("payments"), F.sum("payments").over(Window.partitionBy())))


def org_cards(m: Mirror, org: str = ORG, months: int = MONTHS, top: int = 12) -> DataFrame:
    """Approved card payments by card label, top ``top``."""
    b = base(m, org, months, card=(*CARD_BASIC, "application_label"))
    b = b.filter(C.ok() & F.col("has_card")).withColumn("card", C.shown("application_label", "(empty)"))
    g = b.groupBy("card").agg(F.count(F.lit(1)).alias("cnt"), F.sum("amount").alias("revenue"))
    g = g.withColumn("share_pct", C.pct(F.col("cnt"), F.sum("cnt").over(Window.partitionBy())))
    return g.orderBy(F.desc("cnt"), F.asc("card")).limit(top)


def org_products(m: Mirror, org: str = ORG, months: int = MONTHS, top: int = 10) -> DataFrame:
    """Top products by approved revenue."""
    b = base(m, org, months).filter(C.ok()).withColumn("product", C.shown("product_name", "(unnamed)"))
    g = b.groupBy("product").agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))
    return g.orderBy(F.desc("revenue"), F.asc("product")).limit(top)


def best_worst_days(m: Mirror, org: str = ORG, months: int = MONTHS, top: int = 5) -> DataFrame:
    """The best and worst days by approved revenue (days without approvals rank last)."""
    b = base(m, org, months).filter(F.col("day").isNotNull())
    d = b.groupBy("day").agg(F.count(F.lit(1)).alias("attempts"), C.revenue().alias("revenue"))
    best = d.orderBy(F.desc_nulls_last("revenue"), F.asc("day")).limit(top).withColumn("side", F.lit("best"))
    worst = d.orderBy(F.asc_nulls_last("revenue"), F.asc("day")).limit(top).withColumn("side", F.lit("worst"))
    cols = ["side", "day", "attempts", "revenue"]
    return best.select(cols).unionByName(worst.select(cols))


def service_speed(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Card transaction and dispense durations and cancelled vends per month."""
    b = base(m, org, months, card=(*CARD_BASIC, "transaction_duration_s", "vend_duration_s"))
    return b.groupBy("month").agg(
        F.count(F.lit(1)).alias("attempts"),
        C.avg_when(C.ok(), F.col("transaction_duration_s")).alias("avg_txn_s"),
        C.avg_when(C.ok(), F.col("vend_duration_s")).alias("avg_vend_s"),
        C.count_when(F.col("cancelled")).alias("cancelled"))


def per_terminal_day(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Revenue and payments per terminal per active day, by month."""
    b = base(m, org, months)
    g = b.groupBy("month").agg(
        F.count_distinct("sn").alias("terminals"), F.count_distinct("sn", "day").alias("terminal_days"),
        C.count_when(C.ok()).alias("payments"), F.coalesce(C.revenue(), C.dec0()).alias("revenue"))
    return g.select("month", "terminals", "terminal_days", "payments", "revenue",
                    C.ratio(F.col("revenue"), F.col("terminal_days")).alias("rev_per_terminal_day"),
                    C.ratio(F.col("payments"), F.col("terminal_days")).alias("pays_per_terminal_day"))


def terminal_health(m: Mirror, org: str = ORG, months: int = MONTHS, silent_days: int = 7,
                    tech_min: int = 30, tech_pct: float = 5, drop_min: int = 30, drop_ratio: float = 0.6) -> DataFrame:
    """Classify each terminal as silent, tech, drop or normal, comparing the last
    30 days with the 30 before, over the organization's own last day."""
    b = base(m, org, months)
    d = B.max_ts(b).cast("date")
    day = F.col("day")
    last30 = day > F.date_sub(d, 30)
    prev30 = (day > F.date_sub(d, 60)) & (day <= F.date_sub(d, 30))
    okc = C.ok()
    t = b.groupBy("sn").agg(
        F.max_by(B.loc(), F.struct("ts", "id")).alias("loc"), F.max("day").alias("last_sale"),
        C.count_when(last30).alias("att_30"), C.count_when(last30 & okc).alias("pays_30"),
        C.count_when(prev30 & okc).alias("pays_prev30"), C.count_when(last30 & F.col("is_tech")).alias("tech_30"),
        F.coalesce(C.sum_when(last30 & okc, F.col("amount")), C.dec0()).alias("rev_30"),
        F.coalesce(C.sum_when(prev30 & okc, F.col("amount")), C.dec0()).alias("rev_prev30"))
    t = t.withColumns({"days_silent": F.datediff(d, F.col("last_sale")),
                       "tech_pct": C.pct(F.col("tech_30"), F.col("att_30"))})
    problem = (F.when(F.col("days_silent") >= silent_days, "silent")
               .when((F.col("att_30") >= tech_min) & (F.col("tech_pct") >= tech_pct), "tech")
               .when((F.col("pays_prev30") >= drop_min) & (F.col("pays_30") < drop_ratio * F.col("pays_prev30")), "drop")
               .otherwise("normal"))
    return t.withColumn("problem", problem).select(
        "sn", "loc", "last_sale", "days_silent", "att_30", "pays_30", "pays_prev30", "tech_30",
        "rev_30", "rev_prev30", "tech_pct", "problem")


def terminal_health_summary(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Terminals and 30-day revenue per health class."""
    h = terminal_health(m, org, months)
    return h.groupBy("problem").agg(
        F.count(F.lit(1)).alias("terminals"), F.sum("rev_30").cast("decimal(29,2)").alias("rev_30"),
        F.sum("rev_prev30").cast("decimal(29,2)").alias("rev_prev30"))


# Display order of the health classes, most urgent first.
PROBLEM_ORDER = ("silent", "tech", "drop")


def terminal_health_list(m: Mirror, org: str = ORG, months: int = MONTHS) -> DataFrame:
    """Terminals needing attention, most urgent class first."""
    h = terminal_health(m, org, months).filter(F.col("problem") != "normal")
    prio = F.when(F.col("problem") == "silent", 0).when(F.col("problem") == "tech", 1).otherwise(2)
    return h.orderBy(prio, F.desc("rev_prev30"), F.asc("sn"))


def owner_restatement(m: Mirror, months: int = MONTHS) -> DataFrame:
    """Monthly attempts and revenue of every organization under two rules: by the
    label of each sale, and by the current owner of its terminal.

    Both come from one pass: totals per month, terminal and label count once for
    their own label and once for the owner."""
    counted = ~F.col("is_mistap")
    t = B.inner_base(B.window_of(m, months)).groupBy(C.month_str("ts").alias("month"), "sn", "org").agg(
        C.count_when(counted).alias("attempts"), C.sum_when(counted & C.ok(), F.col("amount")).alias("revenue"),
        F.max(F.struct("ts", "id")).alias("latest"))
    owners = t.groupBy("sn").agg(F.max_by("org", "latest").alias("owner"))
    rules = F.array(F.struct(F.lit("sale").alias("rule"), F.col("org").alias("label")),
                    F.struct(F.lit("owner").alias("rule"), F.col("owner").alias("label")))
    each = t.filter(F.col("attempts") > 0).join(owners, "sn").select("month", "attempts", "revenue", F.explode(rules).alias("as"))
    total = lambda rule, value, kind: F.coalesce(C.sum_when(F.col("as.rule") == rule, F.col(value)), F.lit(0)).cast(kind)
    g = each.groupBy("month", F.col("as.label").alias("org")).agg(*[
        total(rule, value, kind).alias(f"{value}_{rule}") for rule in ("sale", "owner")
        for value, kind in (("attempts", "bigint"), ("revenue", "decimal(29,2)"))])
    return g.withColumn("moved", (F.col("revenue_owner") - F.col("revenue_sale")).cast("decimal(30,2)"))
