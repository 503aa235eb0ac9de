"""Connection-error snapshots and their reconciliation with current data.

A snapshot stores CE counts per month, org label, terminal and totals at a
date (``ce_snapshots`` layout).  ``capture`` writes today's counts into a
snapshot table partitioned by ``snapshot_date`` (a rerun replaces that date
only); the ``reconcile_*`` functions compare a stored snapshot with the counts
now, as a full outer join on the key - never in driver memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror
from fleetpay.sources.schema import CE_SNAPSHOTS


def _base(m: Mirror) -> DataFrame:
    return B.inner_base(m, drop_mistaps=True)


def _is_ce() -> Column:
    return C.declined() & (F.col("code") == "CE")


def _ce_rows(m: Mirror) -> DataFrame:
    return _base(m).filter(_is_ce())


def snapshot_date(m: Mirror, snapshot: str | None = None) -> Column:
    """The chosen snapshot date, by default the latest stored one."""
    if snapshot is not None:
        return F.lit(snapshot).cast("date")
    return m.ce_snapshots.select(F.max("snapshot_date")).scalar()


def _was(m: Mirror, grain: str, snapshot: str | None) -> DataFrame:
    s = m.ce_snapshots.filter((F.col("snapshot_date") == snapshot_date(m, snapshot)) & (F.col("grain") == grain))
    return s.groupBy(F.col("key")).agg(F.sum("ce").alias("was"))


def _delta(was: DataFrame, now: DataFrame, key: str) -> DataFrame:
    j = was.join(now, "key", "full").withColumns({
        "was": F.coalesce("was", F.lit(0)).cast("long"), "now": F.coalesce("now", F.lit(0)).cast("long")})
    j = j.withColumn("delta", F.col("now") - F.col("was"))
    return j.withColumn("pct", C.pct(F.col("delta"), F.col("was"))).withColumnRenamed("key", key)


def snapshot_rows(m: Mirror, snapshot: str | None = None) -> DataFrame:
    """Today's CE counts in the snapshot layout (month, org, terminal, totals)."""
    d = (F.lit(snapshot).cast("date") if snapshot is not None
         else F.to_date(B.latest_payment_ts(m)))
    b = _base(m)
    ce = b.filter(_is_ce())
    month = ce.filter(F.col("ts").isNotNull()).groupBy(C.month_str("ts").alias("key")).agg(
        F.count(F.lit(1)).alias("ce")).withColumn("grain", F.lit("month"))
    org = ce.filter(F.col("org").isNotNull()).groupBy(F.col("org").alias("key")).agg(
        F.count(F.lit(1)).alias("ce")).withColumn("grain", F.lit("org"))
    term = ce.groupBy(F.col("sn").alias("key")).agg(F.count(F.lit(1)).alias("ce")).withColumn("grain", F.lit("terminal"))
    totals = b.agg(F.count(F.lit(1)).alias("payments"), C.count_when(_is_ce()).alias("ce")).select(
        F.lit("total").alias("grain"),
        F.explode(F.array(
            F.struct(F.lit("payments").alias("key"), F.col("payments").alias("ce")),
            F.struct(F.lit("ce").alias("key"), F.col("ce").alias("ce")))).alias("t")
    ).select("grain", "t.key", "t.ce")
    rows = month.unionByName(org).unionByName(term).unionByName(totals)
    return rows.select(d.alias("snapshot_date"), "grain", "key", F.col("ce").cast("long").alias("ce"))


def capture(m: Mirror, store: str, snapshot: str | None = None) -> DataFrame:
    """Write today's snapshot into ``store`` (Parquet, partitioned by
    ``snapshot_date``), replacing only that date, and return the stored rows."""
    spark = m.spark
    if snapshot is None:
        snapshot = m.payments.select(F.to_date(F.max("pos_localtime_at")).cast("string")).first()[0]
    rows = snapshot_rows(m, snapshot)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy("snapshot_date").parquet(store)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return read_store(spark, store).filter(F.col("snapshot_date").eqNullSafe(F.lit(snapshot).cast("date")))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Read a snapshot table written by ``capture`` in the declared layout."""
    df = spark.read.parquet(store)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in CE_SNAPSHOTS.fields])


def reconcile_monthly(m: Mirror, snapshot: str | None = None) -> DataFrame:
    """CE per month: snapshot value against now, with a total row."""
    now = _ce_rows(m).filter(F.col("ts").isNotNull()).groupBy(C.month_str("ts").alias("key")).agg(
        F.count(F.lit(1)).alias("now"))
    d = _delta(_was(m, "month", snapshot), now, "month")
    total = d.agg(F.sum("was").alias("was"), F.sum("now").alias("now")).select(
        F.lit("total").alias("month"), F.col("was").cast("long").alias("was"), F.col("now").cast("long").alias("now"))
    total = total.withColumn("delta", F.col("now") - F.col("was"))
    total = total.withColumn("pct", C.pct(F.col("delta"), F.col("was")))
    cols = ["month", "was", "now", "delta", "pct"]
    return d.select(cols).unionByName(total.select(cols))


def reconcile_org(m: Mirror, snapshot: str | None = None) -> DataFrame:
    """CE per owner label: snapshot against now, sorted by the current count."""
    now = _ce_rows(m).filter(F.col("org").isNotNull()).groupBy(F.col("org").alias("key")).agg(
        F.count(F.lit(1)).alias("now"))
    d = _delta(_was(m, "org", snapshot), now, "org")
    return d.select("org", "was", "now", "delta", "pct").orderBy(F.desc("now"), F.asc("org"))


def reconcile_terminal(m: Mirror, snapshot: str | None = None) -> DataFrame:
    """CE per terminal: snapshot against now, with terminals new since the snapshot."""
    now = _ce_rows(m).groupBy(F.col("sn").alias("key")).agg(F.count(F.lit(1)).alias("now"))
    was = _was(m, "terminal", snapshot).withColumn("in_snapshot", F.lit(True))
    d = _delta(was, now, "sn").filter((F.col("was") > 0) | (F.col("now") > 0))
    return d.select("sn", "was", "now", "delta", "pct",
                    F.col("in_snapshot").isNull().alias("is_new"))


def snapshot_freshness(m: Mirror, snapshot: str | None = None) -> DataFrame:
    """Row delta against the snapshot, last event day, last sync, late arrivals."""
    d = snapshot_date(m, snapshot)
    was = m.ce_snapshots.filter((F.col("snapshot_date") == d) & (F.col("grain") == "total")
                                & (F.col("key") == "payments")).select(F.sum("ce")).scalar()
    p = m.distinct_payments()
    synced_day = F.date_add(C.epoch_date(), F.floor(F.unix_seconds("synced_at") / 86400).cast("int"))
    late = (synced_day > d) & (F.to_date("pos_localtime_at") <= d)
    g = p.agg(F.count(F.lit(1)).alias("now_rows"), F.max(F.to_date("pos_localtime_at")).alias("last_day"),
              F.max("synced_at").alias("last_sync"), C.count_when(late).alias("late_rows"))
    return g.select(d.alias("snapshot_date"), was.cast("long").alias("was_rows"), "now_rows",
                    (F.col("now_rows") - was).cast("long").alias("delta"), "last_day", "last_sync", "late_rows")


def _after(m: Mirror, snapshot: str | None) -> DataFrame:
    return _base(m.between(F.date_add(snapshot_date(m, snapshot), 1)))


def after_snapshot_weekly(m: Mirror, snapshot: str | None = None) -> DataFrame:
    """Weekly attempts and CE after the snapshot date."""
    b = _after(m, snapshot).withColumn("week", C.week_start("ts"))
    g = b.groupBy("week").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(_is_ce()).alias("ce"))
    return g.withColumn("ce_pct", C.pct(F.col("ce"), F.col("attempts")))


def after_snapshot_org(m: Mirror, snapshot: str | None = None) -> DataFrame:
    """CE and CE share per owner label after the snapshot date."""
    b = _after(m, snapshot)
    g = b.groupBy("org").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(_is_ce()).alias("ce"))
    g = g.filter(F.col("ce") > 0).withColumn("ce_pct", C.pct(F.col("ce"), F.col("attempts")))
    return g.orderBy(F.desc("ce"), F.asc("org"))


def after_snapshot_terminal(m: Mirror, snapshot: str | None = None, top: int = 25) -> DataFrame:
    """Terminals with the most CE since the snapshot date."""
    b = _after(m, snapshot).withColumn("loc", B.loc())
    g = b.groupBy("sn", "loc", "org").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(_is_ce()).alias("ce"))
    g = g.filter(F.col("ce") > 0)
    return g.orderBy(F.desc("ce"), "sn", "loc", "org").limit(top).select("sn", "loc", "org", "attempts", "ce")


def reconcile_one_org(m: Mirror, org: str = "sahra-snacks", snapshot: str | None = None) -> DataFrame:
    """One owner label by month: CE in the snapshot against now."""
    stored = m.ce_org_snapshots
    taken = F.lit(snapshot).cast("date") if snapshot is not None else stored.select(F.max("snapshot_date")).scalar()
    was = stored.filter((F.col("snapshot_date") == taken) & (F.col("org") == org)).groupBy(
        F.col("month").alias("key")).agg(F.sum("ce").alias("was"))
    now = _ce_rows(m).filter((F.col("org") == org) & F.col("ts").isNotNull()).groupBy(
        C.month_str("ts").alias("key")).agg(F.count(F.lit(1)).alias("now"))
    return _delta(was, now, "month").select("month", "was", "now", "delta", "pct").orderBy("month")


def late_revenue_monthly(m: Mirror) -> DataFrame:
    """Approved revenue of each event month, and how much of it reached the mirror
    only after the month had ended (in UTC)."""
    p = m.distinct_payments().filter(C.ok() & F.col("pos_localtime_at").isNotNull())
    following = F.add_months(F.trunc(F.to_date("pos_localtime_at"), "month"), 1)
    late = F.unix_seconds("synced_at") >= F.datediff(following, C.epoch_date()).cast("long") * 86400
    g = p.withColumn("amount", C.amount()).groupBy(C.month_str("pos_localtime_at").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(29,2)").alias("revenue"),
        C.count_when(late).alias("late_payments"),
        F.coalesce(C.sum_when(late, F.col("amount")), C.dec0()).cast("decimal(29,2)").alias("late_revenue"),
        F.max("synced_at").alias("last_sync"))
    return g.select("month", "payments", "revenue", "late_payments", "late_revenue",
                    C.pct(F.col("late_revenue"), F.col("revenue")).alias("late_pct"), "last_sync")


# Monthly periods of the per-terminal pivot for one label: (name, start, end).
ORG_PERIODS = (
    ("ce_p1", "2025-06-01", "2025-07-01"),
    ("ce_p2", "2025-07-01", "2025-08-01"),
    ("ce_p3", "2025-08-01", "2025-09-01"),
    ("ce_p4", "2025-09-01", None),
)


def org_terminal_ce_pivot(m: Mirror, org: str = "sahra-snacks", periods=ORG_PERIODS) -> DataFrame:
    """CE per terminal of one label across fixed periods, for terminals with errors."""
    start = min(p[1] for p in periods)
    b = _base(m).filter((F.col("org") == org) & (F.col("ts") >= F.lit(start).cast("timestamp_ntz")))
    ce = _is_ce()

    def within(lo: str, hi: str | None) -> Column:
        cond = F.col("ts") >= F.lit(lo).cast("timestamp_ntz")
        return cond if hi is None else cond & (F.col("ts") < F.lit(hi).cast("timestamp_ntz"))

    g = b.groupBy("sn").agg(*[C.count_when(ce & within(lo, hi)).alias(n) for n, lo, hi in periods],
                            F.count(F.lit(1)).alias("attempts"), C.count_when(ce).alias("_ce"))
    return g.filter(F.col("_ce") > 0).drop("_ce")
