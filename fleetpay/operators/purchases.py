"""Purchases: all payment attempts at one vend folded into one outcome.

A visitor whose card fails often tries again at the same vend, so counting
failed attempts overstates what was lost.  The attempts of a vend arrive
together already (they are joined to it), so folding them needs no further
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror


def purchases(m: Mirror) -> DataFrame:
    """One row per vend with a payment attempt, mis-taps removed.

    ``tries``, ``approvals`` and technical ``failures`` are counts;
    ``first_failure`` is the earliest failure (NULL if none has a time) and
    ``failed_amount`` the largest amount that failed."""
    failed = F.col("is_tech")
    return B.inner_base(m, drop_mistaps=True).groupBy("vend_id").agg(
        F.any_value("org").alias("org"), F.any_value("sn").alias("sn"),
        F.count(F.lit(1)).alias("tries"), C.count_when(C.ok()).alias("approvals"), C.count_when(failed).alias("failures"),
        F.min(F.when(failed, F.col("ts"))).alias("first_failure"), F.max(F.when(failed, F.col("amount"))).alias("failed_amount"))


def lost_sales(m: Mirror) -> DataFrame:
    """Purchases with a technical failure per month and owner label: saved by a
    later or earlier approved attempt, or lost, with the amount lost."""
    failed = purchases(m).filter(F.col("failures") > 0)
    saved = F.col("approvals") > 0
    g = failed.groupBy(C.month_str("first_failure").alias("month"), "org").agg(
        F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("purchases"),
        C.count_when(saved).alias("saved"), C.count_when(~saved).alias("lost"),
        F.coalesce(C.sum_when(~saved, F.col("failed_amount")), C.dec0()).cast("decimal(29,2)").alias("lost_amount"))
    return g.withColumn("saved_pct", C.pct(F.col("saved"), F.col("purchases")))


def refund_claims(m: Mirror) -> DataFrame:
    """Paid vends to check for a refund, with the first reason that holds and
    the amount due: cancelled, never completed, or paid more than once."""
    b = B.star(m, vend="inner", unit="left", card=None).filter(C.ok() & (F.col("amount") > 0) & ~F.col("is_test"))
    g = b.groupBy("vend_id").agg(
        *[F.any_value(c).alias(c) for c in ("sn", "org", "product_name", "cancelled", "completed")],
        F.max("ts").alias("paid_at"), F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("paid"), F.sum("cashless").alias("paid_cashless"), F.max("amount").alias("largest"))
    reason = (F.when(F.col("cancelled"), "cancelled").when(~F.col("completed"), "not completed")
              .when(F.col("payments") > 1, "paid twice"))
    due = F.when(F.col("reason") == "paid twice", F.col("paid") - F.col("largest")).otherwise(F.col("paid"))
    return g.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "vend_id", "sn", "org", "product_name", "reason", "paid_at", "payments", "paid", "paid_cashless",
        due.cast("decimal(30,2)").alias("due"))
