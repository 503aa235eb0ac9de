"""CSV exports of the payment data for downstream tools.

Datasets are DataFrames; ``write_csv`` writes one with a header in parallel
part files (no single-task coalesce), counting rows through
``DataFrame.observe`` while writing and measuring bytes with Spark's
``binaryFile`` listing of the output.  ``export_bundle`` writes the raw
archive (gzip), one folder per calendar quarter, the dataset files and a
manifest; a dataset that fails is listed as failed and skipped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.sources.files import data_bytes
from fleetpay.sources.mirror import Mirror


def _base(m: Mirror) -> DataFrame:
    return B.inner_base(m)


def export_raw(m: Mirror) -> DataFrame:
    """Slim payment rows: time, terminal, label, outcome, amounts, tender, code."""
    b = _base(m)
    return b.select(
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("ts"), "sn", "org",
        F.col("approved").cast("int").alias("approved"), "amount", "cash", "cashless",
        C.pay_type_export().alias("pay_type"), "code", C.tech_code().cast("int").alias("is_tech"))


def export_daily(m: Mirror) -> DataFrame:
    """Daily attempts, approvals, declines, technical declines, revenue and units."""
    b = _base(m).withColumn("day", F.to_date("ts"))
    okc = C.ok()
    return b.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(okc).alias("approved"),
        C.count_when(C.declined()).alias("declined"), C.count_when(F.col("is_tech")).alias("tech_declined"),
        C.sum_when(okc, F.col("amount")).alias("revenue"), C.sum_when(okc, F.col("cash")).alias("cash"),
        C.sum_when(okc, F.col("cashless")).alias("cashless"), C.avg_check().alias("avg_check"),
        F.count_distinct("unit_id").alias("active_units"))


def export_units(m: Mirror) -> DataFrame:
    """Every registered unit with its state and lifetime payment metrics."""
    p = B.star(m, vend="inner", unit="left").withColumn("day", F.to_date("ts"))
    okc = C.ok()
    per = p.groupBy(F.col("unit_id").alias("id")).agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(okc).alias("approved"),
        C.count_when(C.declined()).alias("declined"), C.count_when(F.col("is_tech")).alias("tech_declined"),
        C.revenue().alias("revenue"), C.avg_check().alias("avg_check"),
        F.min("day").alias("first_sale"), F.max("day").alias("last_sale"))
    u = m.units.join(per, "id", "left")
    zero = F.lit(0).cast("long")
    return u.select(
        "id", "sn", "tid", C.nullif_blank("org_name").alias("org"), C.nullif_blank("location_name").alias("location"),
        C.nullif_blank("city").alias("city"), C.nullif_blank("region").alias("region"),
        C.nullif_blank("address").alias("address"), "country", "tz", C.epoch_ts("last_seen_at").alias("last_seen"),
        F.coalesce("attempts", zero).alias("attempts"), F.coalesce("approved", zero).alias("approved"),
        F.coalesce("declined", zero).alias("declined"), F.coalesce("tech_declined", zero).alias("tech_declined"),
        F.coalesce("revenue", C.dec0()).alias("revenue"), "avg_check", "first_sale", "last_sale",
        F.when(F.coalesce("attempts", zero) == 0, "no sales").otherwise("selling").alias("status"))


def export_unit_month(m: Mirror) -> DataFrame:
    """Terminal by month: attempts, approvals, technical declines, revenue, mean check."""
    b = _base(m).withColumn("month", C.month_str("ts"))
    return b.groupBy("sn", "month").agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(C.ok()).alias("approved"),
        C.count_when(F.col("is_tech")).alias("tech_declined"), C.revenue().alias("revenue"),
        C.avg_check().alias("avg_check"))


def export_org_month(m: Mirror) -> DataFrame:
    """Owner label by month: attempts, approvals, declines, revenue and units."""
    b = _base(m).withColumn("month", C.month_str("ts"))
    return b.groupBy("org", "month").agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(C.ok()).alias("approved"),
        C.count_when(C.declined()).alias("declined"), C.count_when(F.col("is_tech")).alias("tech_declined"),
        C.revenue().alias("revenue"), C.avg_check().alias("avg_check"),
        F.count_distinct("unit_id").alias("units"))


def export_declines(m: Mirror) -> DataFrame:
    """Declines by month, owner label, response code and technical flag."""
    b = _base(m).filter(C.declined())
    b = b.select(C.month_str("ts").alias("month"), "org",
                 F.when(F.col("code") == "", "(no answer)").otherwise(F.col("code")).alias("code"),
                 C.tech_code().cast("int").alias("is_tech"))
    return b.groupBy("month", "org", "code", "is_tech").agg(F.count(F.lit(1)).alias("cnt"))


def export_hourly(m: Mirror) -> DataFrame:
    """Approved payments and revenue by hour of day and ISO weekday."""
    b = B.inner_base(m, card=None)
    g = b.groupBy(F.hour("ts").cast("int").alias("hour"), C.iso_dow("ts").alias("dow"))
    return g.agg(C.count_when(C.ok()).alias("payments"), C.revenue().alias("revenue"))


def export_products(m: Mirror) -> DataFrame:
    """Products: sales, revenue, mean price and number of selling units."""
    b = B.inner_base(m, card=None).withColumn("product", C.nullif_blank("product_name"))
    return b.groupBy("product_id", "product").agg(
        C.count_when(C.ok()).alias("sales"), C.revenue().alias("revenue"),
        C.avg_check().alias("avg_price"), F.count_distinct("unit_id").alias("units"))


def export_modules(m: Mirror) -> DataFrame:
    """Telemetry module states with their unit, including modules of unknown units."""
    u = m.units.select(F.col("id").alias("unit_id"), "sn", C.nullif_blank("org_name").alias("org"),
                       C.nullif_blank("location_name").alias("location"))
    j = m.modules.join(u, "unit_id", "left")
    out = j.select(
        "id", "sn", "org", "location", "module_key", "name", C.nullif_blank("full_name").alias("full_name"),
        "status", C.nullif_blank("source").alias("source"), C.nullif_blank("text").alias("text"),
        "visibility", "external", C.epoch_ts("status_changed_at").alias("status_at"))
    return out.orderBy(F.asc_nulls_last("sn"), F.asc("name"), F.asc("id"))


def export_module_details(m: Mirror) -> DataFrame:
    """Module key-value readings with module name and unit serial."""
    mods = m.modules.select(F.col("id").alias("module_id"), "unit_id", F.col("name").alias("module"))
    u = m.units.select(F.col("id").alias("unit_id"), "sn")
    j = m.module_details.join(mods, "module_id").join(u, "unit_id", "left")
    out = j.select("sn", "module", F.col("name").alias("param"), "value")
    return out.orderBy(F.asc_nulls_last("sn"), F.asc("module"), F.asc("param"))


# ---------------------------------------------------------------- writing


def write_csv(df: DataFrame, path: str, compression: str | None = None,
              partition_by: str | None = None) -> int:
    """Write ``df`` as CSV with a header; returns the number of rows written."""
    obs = Observation()
    if partition_by:
        # Each task writes files of one partition value only.
        df = df.hint("rebalance", partition_by)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    w = observed.write.mode("error").option("header", True)
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)
    return int(obs.get["rows"])


def sql_to_csv(m: Mirror, query: str, path: str, args: dict | None = None) -> int:
    """Run an ad-hoc SQL query over the mirror tables (registered as views) and
    write its result as CSV with a header; named parameters are bound, never
    pasted into the text."""
    m.register_views()
    return write_csv(m.spark.sql(query, args=args or {}), path)


Entry = tuple[str, int | None, int | None, str]


def write_entry(m: Mirror, name: str, build: Callable[[], DataFrame], path: str, compression: str | None = None) -> Entry:
    """Write one output and return its manifest entry; a failure becomes its status."""
    try:
        rows = write_csv(build(), path, compression)
        return name, rows, data_bytes(m.spark, path), "ok"
    except Exception as e:  # listed as failed; the other outputs still run
        return name, None, None, f"failed: {type(e).__name__}"


def write_quarters(m: Mirror, raw: DataFrame, out: str) -> list[Entry]:
    """A folder ``quarter=yyyyqN`` under ``out`` for each calendar quarter of
    ``raw``, all from one pass, which also counts the rows of each.

    If that pass fails, the quarters are written one by one, so that a quarter
    that cannot be written keeps none of the others back."""
    label = F.concat(F.year("ts"), F.lit("q"), F.quarter("ts"))
    dated = raw.filter(F.col("ts").isNotNull()).withColumn("quarter", label)
    quarters = sorted(r[0] for r in dated.select("quarter").distinct().collect())
    if not quarters:
        return []
    folders = {q: os.path.join(out, f"quarter={q}") for q in quarters}
    counts = Observation()
    observed = dated.hint("rebalance", "quarter").observe(counts, *[C.count_when(F.col("quarter") == q).alias(q) for q in quarters])
    try:
        observed.write.mode("error").option("header", True).partitionBy("quarter").csv(out)
    except Exception:  # reported below for the quarters it concerns
        return [write_entry(m, q, lambda q=q: dated.filter(F.col("quarter") == q).drop("quarter"), folders[q]) for q in quarters]
    rows = counts.get
    return [(q, int(rows[q]), data_bytes(m.spark, folders[q]), "ok") for q in quarters]


def write_raw_quarterly(m: Mirror, raw: DataFrame, out: str) -> list[Entry]:
    """The archive of ``raw`` (gzip, whole period) and its calendar quarters."""
    return [write_entry(m, "raw_all", lambda: raw, os.path.join(out, "raw_all"), "gzip"),
            *write_quarters(m, raw, os.path.join(out, "raw_quarters"))]


def raw_export_manifest(m: Mirror, out: str) -> DataFrame:
    """Export the raw payments under ``out``; one row for the archive (``all``) and
    for each quarter with its rows, bytes and whether it was written."""
    raw = m.pin(export_raw(m), "raw-export")
    manifest = write_manifest(m, write_raw_quarterly(m, raw, out), out)
    return manifest.select(
        F.when(F.col("dataset") == "raw_all", "all").otherwise(F.col("dataset")).alias("period"), "rows", "bytes",
        F.split("status", ":")[0].alias("status"))


DATASETS: dict[str, Callable[[Mirror], DataFrame]] = {
    "daily": export_daily,
    "units": export_units,
    "unit_month": export_unit_month,
    "org_month": export_org_month,
    "declines": export_declines,
    "hourly": export_hourly,
    "products": export_products,
    "modules": export_modules,
    "module_details": export_module_details,
}

MANIFEST = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("bytes", T.LongType()), T.StructField("status", T.StringType()),
])


def write_manifest(m: Mirror, entries: list[Entry], out: str) -> DataFrame:
    """Write the manifest of the outputs under ``out`` and return it."""
    manifest = m.spark.createDataFrame(entries, MANIFEST)
    manifest.coalesce(1).write.mode("error").option("header", True).csv(os.path.join(out, "manifest"))
    return manifest


def export_bundle(m: Mirror, out: str, datasets: dict[str, Callable[[Mirror], DataFrame]] | None = None) -> DataFrame:
    """Write the raw archive, the quarters and every dataset under ``out`` from
    one join of the payments; return the manifest of rows, bytes and status."""
    if m.fact is None:
        m.fact = m.pin(B.full_star(m), "star")
    entries = write_raw_quarterly(m, export_raw(m), out)
    entries += [write_entry(m, name, lambda build=build: build(m), os.path.join(out, name))
                for name, build in (datasets or DATASETS).items()]
    return write_manifest(m, entries, out)
