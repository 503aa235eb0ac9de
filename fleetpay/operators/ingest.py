"""Loading the raw mirror into clean tables, building the payment fact, and
merging newly synced payments by id.

* ``mirror_ingest`` reads every raw table with its declared schema (a missing
  table or a changed type stops the run), drops delivered copies, writes the
  clean tables and returns a per-table load report (rows in/out, copies,
  orphans, NULL keys) computed on the written tables.
* ``payment_fact_build`` writes the enriched fact partitioned by event month;
  every later reader sees that one written version.
* ``payments_upsert_sync`` applies synced batches in ``synced_at`` order to a
  target keyed by id.  The target is a versioned table of id blocks, so a batch
  rewrites only the blocks it touches and a stop at any point loses no row.  Each
  commit records the highest ``synced_at`` applied, so a rerun resumes there and
  replaying a batch changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror
from fleetpay.sources.schema import PAYMENTS
from fleetpay.sources.versioned import VersionedTable

CLEAN_TABLES = ("orgs", "units", "vends", "payments", "payment_cashless", "modules", "module_details")

# child table -> (link column, parent table, parent key)
TABLE_LINKS = {
    "payments": ("vend_id", "vends", "id"),
    "payment_cashless": ("payment_id", "payments", "id"),
    "vends": ("unit_id", "units", "id"),
    "modules": ("unit_id", "units", "id"),
    "module_details": ("module_id", "modules", "id"),
}

REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()), T.StructField("copies_dropped", T.LongType()),
    T.StructField("orphans", T.LongType()), T.StructField("null_keys", T.LongType()),
])


def clean(m: Mirror, name: str) -> DataFrame:
    """The clean form of a raw table: payments one row per id, detail tables
    without repeated rows, the others unchanged.  Text is kept as stored."""
    df = m.table(name)
    if name == "payments":
        return m.distinct_payments()
    if name in ("payment_cashless", "module_details"):
        return df.distinct()
    return df


def mirror_ingest(m: Mirror, out: str, tables=CLEAN_TABLES) -> DataFrame:
    """Write the clean tables under ``out`` and return the load report."""
    spark = m.spark
    for name in tables:
        clean(m, name).write.mode("error").parquet(os.path.join(out, name))
    written = {name: spark.read.parquet(os.path.join(out, name)) for name in tables}
    parts = []
    for name in tables:
        raw_rows = m.table(name).select(F.count(F.lit(1))).scalar()
        df = written[name]
        first = df.columns[0]
        if name in TABLE_LINKS:
            col, parent, key = TABLE_LINKS[name]
            keys = written[parent].select(F.col(key).alias(col)).filter(F.col(col).isNotNull()).distinct()
            orphans = df.select(col).join(keys, col, "left_anti").select(F.count(F.lit(1))).scalar()
        else:
            orphans = F.lit(0).cast("long")
        g = df.agg(F.count(F.lit(1)).alias("rows_out"), C.count_when(F.col(first).isNull()).alias("null_keys"))
        parts.append(g.select(F.lit(name).alias("table_name"), raw_rows.alias("rows_in"), "rows_out",
                              (raw_rows - F.col("rows_out")).alias("copies_dropped"),
                              orphans.alias("orphans"), "null_keys"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report.write.mode("error").parquet(os.path.join(out, "_load_report"))
    return spark.read.parquet(os.path.join(out, "_load_report"))


def payment_fact(m: Mirror) -> DataFrame:
    """One row per payment whose vend exists, with unit, card detail and flags."""
    s = B.star(m, vend="inner", unit="left")
    kind = (F.when((F.col("cash") > 0) & (F.col("cashless") > 0), "mixed")
            .when(F.col("cash") > 0, "cash").when(F.col("cashless") > 0, "cashless").otherwise("zero"))
    return s.select(
        "id", "ts", "sn", "org", "approved", "amount", "cash_amount", "cashless_amount", "code",
        "is_mistap", "is_tech", kind.alias("pay_type"), "is_test", "product_name",
        C.month_str("ts").alias("month"))


def payment_fact_build(m: Mirror, out: str) -> DataFrame:
    """Write the payment fact partitioned by event month and read it back.

    The rows arrive hash-partitioned by vend id, so every task would hold
    every month and write one small file per month.  The rebalance hint
    shuffles by month and lets adaptive execution split a large month into
    tasks of the advisory size: each task writes one month, and file sizes
    stay even however the rows spread over the months."""
    payment_fact(m).hint("rebalance", "month").write.mode("error").partitionBy("month").parquet(out)
    return m.spark.read.parquet(out).drop("month")


# ------------------------------------------------------------- upsert sync

ID_BLOCK = 1_000_000


def clean_payments(spark: SparkSession, target: str) -> VersionedTable:
    """The merged payments at ``target``.  Ids grow with time, so a batch
    touches few blocks of them."""
    return VersionedTable(spark, target, PAYMENTS, F.floor(F.col("id") / ID_BLOCK))


def upsert_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge one batch into ``target`` by id: a new id is inserted, an existing
    id is replaced when the incoming row has a later ``synced_at``.  Only the
    id blocks that the batch touches are read and rewritten."""
    table = clean_payments(spark, target)
    newest = batch.agg(F.max(F.unix_micros("synced_at"))).first()[0]
    if newest is None:
        return
    merged = batch.unionByName(table.read(table.touched(batch)))
    latest = F.max_by(F.struct(*[c for c in merged.columns if c != "id"]), F.col("synced_at"))
    table.replace(merged.groupBy("id").agg(latest.alias("r")).select("id", "r.*"),
                  str(max(newest, int(table.last_commit()[1] or newest))))


def sync_batches(m: Mirror, mark: str | None, unit: str) -> Iterator[Mirror]:
    """The payments from ``mark`` on (microseconds of ``synced_at``), as one part of
    the mirror for each ``unit`` of time (day, week, month or year), in order.

    Rows that carry the mark's own time come again, as more of them may have
    arrived since."""
    p = m.payments if mark is None else m.payments.filter(F.col("synced_at") >= F.timestamp_micros(F.lit(int(mark))))
    starts = p.select(F.date_trunc(unit, "synced_at").alias("b")).filter("b is not null").distinct().orderBy("b").collect()
    for (start,) in starts:
        end = F.lit(start) + F.expr(f"interval 1 {unit}")
        yield m.with_payments(p.filter((F.col("synced_at") >= F.lit(start)) & (F.col("synced_at") < end)))


def payments_upsert_sync(m: Mirror, target: str, unit: str = "month") -> DataFrame:
    """Apply the payments in ``synced_at`` batches to ``target`` and return the
    merged table.  A later run resumes at the recorded mark."""
    table = clean_payments(m.spark, target)
    for part in sync_batches(m, table.last_commit()[1], unit):
        upsert_batch(m.spark, part.payments, target)
    return table.read()
