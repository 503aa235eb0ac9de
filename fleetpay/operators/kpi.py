"""General fleet and payment KPIs.

Headline figures, monthly series, tender and card mixes, top lists of owners,
cities, terminals and products, and simple profiles by hour and weekday.
Every function takes a :class:`~fleetpay.sources.mirror.Mirror` and returns a
DataFrame; all aggregation is hash aggregation with map-side combining, shares
are computed over the (small) aggregated output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.plans.medians import medians
from fleetpay.sources.mirror import Mirror


def _payments(m: Mirror) -> DataFrame:
    """Distinct payments with normalized amounts."""
    return m.distinct_payments().select(
        "id", "vend_id", "approved", F.col("pos_localtime_at").alias("ts"),
        F.coalesce("cash_amount", F.lit(0).cast("decimal(18,2)")).alias("cash"),
        F.coalesce("cashless_amount", F.lit(0).cast("decimal(18,2)")).alias("cashless"),
        C.amount().alias("amount"),
    )


def _approved(m: Mirror) -> DataFrame:
    return _payments(m).filter(C.ok())


def _share(df: DataFrame, count_col: str, name: str = "share_pct") -> DataFrame:
    """Share of each row in the total of ``count_col`` (over aggregated rows)."""
    return df.withColumn(name, C.pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy())))


def kpi_summary(m: Mirror) -> DataFrame:
    """Fleet-wide headline figures over all distinct payments."""
    p = _payments(m)
    good = C.ok() & (F.col("amount") > 0)
    return p.agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.to_date("ts")).alias("first_day"),
        F.max(F.to_date("ts")).alias("last_day"),
        C.count_when(C.ok()).alias("approved"),
        C.revenue().alias("revenue"),
        C.avg_check().alias("avg_check"),
    ).select(
        "attempts", "first_day", "last_day", "approved",
        C.pct(F.col("approved"), F.col("attempts")).alias("approved_pct"),
        "revenue", "avg_check", medians(p.filter(good), "amount").scalar().alias("median_check"),
    )


def data_bounds(m: Mirror) -> DataFrame:
    """First and last event day and time of the payments."""
    p = m.payments
    return p.agg(F.min(F.to_date("pos_localtime_at")).alias("first_day"),
                 F.max(F.to_date("pos_localtime_at")).alias("last_day"),
                 F.min("pos_localtime_at").alias("first_at"), F.max("pos_localtime_at").alias("last_at"))


def kpi_monthly(m: Mirror) -> DataFrame:
    """Per calendar month of device-local time: attempts, approvals, revenue split."""
    p = _payments(m).withColumn("month", C.month_str("ts"))
    g = p.groupBy("month").agg(
        F.count(F.lit(1)).alias("attempts"),
        C.count_when(C.ok()).alias("ok"),
        C.sum_when(C.ok(), F.col("amount")).alias("revenue"),
        C.sum_when(C.ok(), F.col("cash")).alias("cash"),
        C.sum_when(C.ok(), F.col("cashless")).alias("cashless"),
        C.count_when(C.declined()).alias("declined"),
        C.avg_check().alias("avg_check"),
    )
    return g.select(
        "month", "attempts", "ok", C.pct(F.col("ok"), F.col("attempts")).alias("ok_pct"),
        "revenue", "cash", "cashless", "declined",
        C.pct(F.col("declined"), F.col("attempts")).alias("decline_pct"),
        "avg_check",
        C.pct(F.col("cash"), F.col("cash") + F.col("cashless")).alias("cash_pct"),
    )


def pay_type_mix(m: Mirror) -> DataFrame:
    """Approved payments by tender type with share, revenue and mean check."""
    p = _approved(m).withColumn("kind", C.pay_type())
    g = p.groupBy("kind").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("revenue"),
        F.avg("amount").cast("double").alias("avg_check"),
    )
    return _share(g, "payments").select("kind", "payments", "share_pct", "revenue", "avg_check")


def declines_monthly(m: Mirror) -> DataFrame:
    """Declined attempts per month with their share of all attempts."""
    p = _payments(m).withColumn("month", C.month_str("ts"))
    g = p.groupBy("month").agg(
        C.count_when(C.declined()).alias("declined"), F.count(F.lit(1)).alias("attempts"))
    return g.withColumn("decline_pct", C.pct(F.col("declined"), F.col("attempts")))


def decline_codes(m: Mirror, top: int = 15) -> DataFrame:
    """Most frequent response codes among declined card attempts."""
    p = m.distinct_payments().filter(C.declined()).select("id")
    cards = m.cards(["response_code"]).withColumnRenamed("payment_id", "id")
    j = p.join(cards, "id", "inner").withColumn("code", C.shown("response_code", "(empty)"))
    g = j.groupBy("code").agg(F.count(F.lit(1)).alias("cnt"))
    return g.orderBy(F.desc("cnt"), F.asc("code")).limit(top)


def org_revenue(m: Mirror, top: int = 20) -> DataFrame:
    """Owner labels by approved revenue, as stored on the vend."""
    p = _approved(m).join(m.vends.select(F.col("id").alias("vend_id"), "organization_name"), "vend_id")
    p = p.withColumn("org", C.shown("organization_name", "(empty)"))
    g = p.groupBy("org").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"),
        C.avg_when(F.col("amount") > 0, F.col("amount")).alias("avg_check"))
    return g.orderBy(F.desc("revenue"), F.asc("org")).limit(top)


def _approved_star(m: Mirror) -> DataFrame:
    return B.inner_base(m, card=None).filter(C.ok())


def city_revenue(m: Mirror, top: int = 25) -> DataFrame:
    """City and region pairs by approved revenue with the number of selling units."""
    p = _approved_star(m).withColumns({
        "city": C.shown("city", "(none)"),
        "region": F.coalesce("region", F.lit("")),
    })
    g = p.groupBy("city", "region").agg(
        F.count_distinct("unit_id").alias("units"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("revenue"))
    return g.orderBy(F.desc("revenue"), F.asc("city"), F.asc("region")).limit(top)


def terminal_top(m: Mirror, top: int = 25) -> DataFrame:
    """Terminals by approved revenue with location and city."""
    p = _approved_star(m).withColumns({
        "location": C.shown("loc_raw", "(unnamed)"),
        "city": C.shown("city", ""),
    })
    g = p.groupBy("sn", "location", "city").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"),
        C.avg_when(F.col("amount") > 0, F.col("amount")).alias("avg_check"))
    return g.orderBy(F.desc("revenue"), F.asc("sn"), F.asc("location"), F.asc("city")).limit(top)


def silent_units_30d(m: Mirror, days: int = 30) -> DataFrame:
    """Registered units with no attempt of any outcome in the last ``days`` days."""
    anchor = B.latest_payment_ts(m)
    recent = m.payments.filter(
        F.col("pos_localtime_at") > anchor - F.make_dt_interval(F.lit(days))
    ).select("vend_id")
    active = recent.join(m.vends.select(F.col("id").alias("vend_id"), F.col("unit_id").alias("id")), "vend_id")
    units = m.units.select("id").filter(F.col("id").isNotNull()).dropDuplicates(["id"])
    silent = units.join(active.select("id"), "id", "left_anti")
    return silent.agg(F.count(F.lit(1)).alias("silent_units")).select(
        "silent_units", units.select(F.count(F.lit(1))).scalar().alias("units_total"))


def product_top(m: Mirror, top: int = 25) -> DataFrame:
    """Products by approved revenue, names grouped exactly as stored."""
    v = m.vends.select(F.col("id").alias("vend_id"), "product_id", "product_name")
    p = _approved(m).join(v, "vend_id").withColumn("product", C.shown("product_name", "(unnamed)"))
    g = p.groupBy("product", "product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"),
        C.avg_when(F.col("amount") > 0, F.col("amount")).alias("avg_price"))
    return g.orderBy(F.desc("revenue"), F.asc("product"), F.asc_nulls_last("product_id")).limit(top)


def _approved_cards(m: Mirror, cols: list[str]) -> DataFrame:
    p = m.distinct_payments().filter(C.ok()).select("id")
    return p.join(m.cards(cols).withColumnRenamed("payment_id", "id"), "id", "inner")


def card_mix(m: Mirror, top: int = 15) -> DataFrame:
    """Approved card payments by application label."""
    p = _approved_cards(m, ["application_label", "amount"]).withColumn(
        "card", C.shown("application_label", "(empty)"))
    g = p.groupBy("card").agg(F.count(F.lit(1)).alias("cnt"), F.sum("amount").alias("revenue"))
    g = _share(g, "cnt")
    return g.orderBy(F.desc("cnt"), F.asc("card")).limit(top).select("card", "cnt", "share_pct", "revenue")


def entry_mode_mix(m: Mirror, top: int = 10) -> DataFrame:
    """Approved card payments by entry mode."""
    p = _approved_cards(m, ["pos_entry_mode"]).withColumn("mode", C.shown("pos_entry_mode", "(empty)"))
    g = _share(p.groupBy("mode").agg(F.count(F.lit(1)).alias("cnt")), "cnt")
    return g.orderBy(F.desc("cnt"), F.asc("mode")).limit(top)


def check_bucket(amount: str = "amount"):
    a = F.col(amount)
    return (F.when(a == 0, "a").when(a < 0.10, "b").when(a < 1, "c").when(a < 5, "d")
            .when(a < 10, "e").when(a < 20, "f").when(a < 50, "g").otherwise("h"))


def check_buckets(m: Mirror) -> DataFrame:
    """Approved amounts over eight fixed buckets (0, <0.10, <1, <5, <10, <20, <50, 50+)."""
    p = _approved(m).withColumn("bucket", check_bucket())
    g = p.groupBy("bucket").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    return _share(g, "payments").select("bucket", "payments", "share_pct", "revenue")


def hour_profile(m: Mirror) -> DataFrame:
    """Approved payments and revenue by hour of the device-local time."""
    p = _approved(m).withColumn("hour", F.hour("ts").cast("int"))
    return p.groupBy("hour").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))


def dow_profile(m: Mirror) -> DataFrame:
    """Approved payments and revenue by ISO weekday."""
    p = _approved(m).withColumn("dow", C.iso_dow("ts"))
    return p.groupBy("dow").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))


def vend_outcomes(m: Mirror) -> DataFrame:
    """Completed, cancelled and hanging vends (a NULL flag is not hanging)."""
    v = m.vends
    g = v.agg(
        F.count(F.lit(1)).alias("vends"),
        C.count_when(F.col("completed")).alias("completed"),
        C.count_when(F.col("cancelled")).alias("cancelled"),
        C.count_when((F.col("completed") == F.lit(False)) & (F.col("cancelled") == F.lit(False))).alias("hanging"),
    )
    return g.select("vends", "completed", "cancelled",
                    C.pct(F.col("cancelled"), F.col("vends")).alias("cancelled_pct"), "hanging")


def durations(m: Mirror) -> DataFrame:
    """Card transaction and dispense durations over approved card payments."""
    p = _approved_cards(m, ["transaction_duration_s", "vend_duration_s"])
    return p.agg(
        F.avg("transaction_duration_s").cast("double").alias("avg_txn_s"),
        F.max("transaction_duration_s").alias("max_txn_s"),
        F.avg("vend_duration_s").cast("double").alias("avg_vend_s"),
        F.max("vend_duration_s").alias("max_vend_s"),
    )


def fleet_counts(m: Mirror) -> DataFrame:
    """Units registered, units with vends, organizations and currencies seen."""
    with_sales = m.vends.select(F.count_distinct("unit_id")).scalar()
    orgs = m.orgs.select(F.count(F.lit(1))).scalar()
    currencies = (m.vends.filter(F.col("currency").isNotNull()).select("currency").distinct()
                  .select(F.collect_list("currency").alias("c"))
                  .select(F.when(F.size("c") > 0, F.array_join(F.sort_array("c"), ", "))).scalar())
    return m.units.agg(F.count(F.lit(1)).alias("units_total")).select(
        "units_total", with_sales.alias("units_with_sales"), orgs.alias("orgs"),
        currencies.alias("currencies"))
