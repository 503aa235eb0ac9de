"""Data profiling of the mirror tables.

Exact row counts, time ranges, most frequent values and broken logical links,
all computed by Spark over the raw rows (repeated rows counted each time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.sources.mirror import Mirror

MIRROR_TABLES = ("payments", "payment_cashless", "vends", "units", "orgs", "modules", "module_details")


def profile_rowcount(m: Mirror, tables=MIRROR_TABLES) -> DataFrame:
    """Exact row count of each table."""
    parts = [m.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# (table, column, kind): kind 'ntz' wall clock, 'ltz' instant, 'epoch' s/ms number.
TIME_COLUMNS = (
    ("payments", "pos_localtime_at", "ntz"),
    ("payments", "synced_at", "ltz"),
    ("orgs", "created_at", "ltz"),
    ("units", "last_seen_at", "epoch"),
    ("modules", "status_changed_at", "epoch"),
)


def profile_time_range(m: Mirror, columns=TIME_COLUMNS) -> DataFrame:
    """Row count, unknown times, and min and max of every time column (UTC wall clock)."""
    parts = []
    for table, col, kind in columns:
        if kind == "ntz":
            t = F.col(col)
        elif kind == "ltz":
            t = C.instant_utc_ntz(col)
        else:
            t = C.epoch_utc_ntz(col)
        p = m.table(table).select(t.alias("t")).agg(
            F.count(F.lit(1)).alias("rows"), C.count_when(F.col("t").isNull()).alias("nulls"),
            F.min("t").alias("min_ts"), F.max("t").alias("max_ts"))
        parts.append(p.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VALUE_COLUMNS = (
    ("payments", ("approved",)),
    ("payment_cashless", ("response_code", "application_label", "pos_entry_mode")),
    ("vends", ("organization_name", "currency", "completed", "cancelled")),
    ("units", ("city", "region", "country", "tz")),
    ("modules", ("status", "module_key", "visibility", "source")),
)


def profile_value_counts(m: Mirror, columns=VALUE_COLUMNS, top: int = 15) -> DataFrame:
    """The most frequent values of each profiled column (NULL is a value)."""
    parts = []
    for table, cols in columns:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in cols]))
        p = m.table(table).select(pairs.alias("p")).select("p.*")
        g = p.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
        parts.append(g.withColumn("table_name", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("cnt"), F.asc_nulls_first("value"))
    out = out.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return out.select("table_name", "column_name", "rank", "value", "cnt")


def profile_monthly_sum(m: Mirror, months: int = 18) -> DataFrame:
    """Payments per month with total and mean amount, the latest ``months`` months."""
    p = m.payments.filter(F.col("pos_localtime_at").isNotNull())
    g = p.groupBy(C.month_str("pos_localtime_at").alias("month")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(C.amount()).alias("total"),
        F.avg(C.amount()).cast("double").alias("avg"))
    return g.orderBy(F.desc("month")).limit(months)


def profile_sample(m: Mirror, table: str = "payments", rows: int = 3) -> DataFrame:
    """A few example rows of a table."""
    return m.table(table).limit(rows)


# Logical links child.column -> parent.column.
LINKS = (
    ("payments", "vend_id", "vends", "id"),
    ("payment_cashless", "payment_id", "payments", "id"),
    ("vends", "unit_id", "units", "id"),
    ("modules", "unit_id", "units", "id"),
    ("module_details", "module_id", "modules", "id"),
)


def orphan_check(m: Mirror, links=LINKS) -> DataFrame:
    """Per logical link: child rows, rows whose parent is missing, distinct missing keys."""
    parts = []
    for child, ccol, parent, pcol in links:
        keys = m.table(parent).select(F.col(pcol).alias("k")).filter(F.col("k").isNotNull()).distinct()
        c = m.table(child).select(F.col(ccol).alias("k"))
        orphans = c.join(keys, "k", "left_anti")
        total = c.select(F.count(F.lit(1))).scalar()
        p = orphans.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("k").alias("orphan_keys"))
        parts.append(p.select(F.lit(f"{child}.{ccol} -> {parent}.{pcol}").alias("link"),
                              total.alias("child_rows"), "orphan_rows", "orphan_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
