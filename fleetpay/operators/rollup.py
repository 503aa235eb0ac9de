"""Daily totals of every terminal: computed from the payments, or kept in a
stored table that each sync brings up to date.

Reports over all time read this rollup instead of every payment.  It has one
row per day, terminal and owner label of the daily population (mis-taps and the
test rig removed, a missing terminal or label shown as '—').
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.functions import columns as C
from fleetpay.operators.ingest import sync_batches
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror
from fleetpay.sources.versioned import VersionedTable

_KEYS = [T.StructField("day", T.DateType()), T.StructField("sn", T.StringType()), T.StructField("org", T.StringType())]
FACTS = T.StructType([
    *_KEYS, T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("unit_id", T.LongType()),
    T.StructField("approved", T.BooleanType()), T.StructField("is_tech", T.BooleanType()), T.StructField("amount", T.DecimalType(20, 2))])
ROLLUP = T.StructType([
    *_KEYS, T.StructField("attempts", T.LongType()), T.StructField("approved", T.LongType()), T.StructField("tech", T.LongType()),
    T.StructField("revenue", T.DecimalType(29, 2)), T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("last_id", T.LongType()), T.StructField("last_unit", T.LongType())])


def day_facts(m: Mirror) -> DataFrame:
    """What the rollup needs of each payment that has a time."""
    b = B.daily_base(m).filter(F.col("ts").isNotNull()).withColumns({
        "day": F.to_date("ts"), "org": F.coalesce("org", F.lit(C.DASH))})
    return b.select(*[F.col(f.name).cast(f.dataType) for f in FACTS])


def add_up(facts: DataFrame) -> DataFrame:
    """The rollup of ``facts``.  ``last_unit`` is the unit of the latest payment."""
    latest = F.max_by(F.struct("ts", "id", "unit_id"), F.struct("ts", "id"))
    g = facts.groupBy("day", "sn", "org").agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(C.ok()).alias("approved"), C.count_when(F.col("is_tech")).alias("tech"),
        C.revenue0().cast("decimal(29,2)").alias("revenue"), latest.alias("latest"))
    return g.select("day", "sn", "org", "attempts", "approved", "tech", "revenue", F.col("latest.ts").alias("last_ts"),
                    F.col("latest.id").alias("last_id"), F.col("latest.unit_id").alias("last_unit"))


def day_rollup(m: Mirror) -> DataFrame:
    """The rollup computed from the payments of ``m``."""
    return add_up(day_facts(m))


def stored_rollup(m: Mirror, store: str) -> VersionedTable:
    """The rollup that :func:`sync` keeps under ``store``."""
    return VersionedTable(m.spark, os.path.join(store, "rollup"), ROLLUP, F.date_format("day", "yyyy-MM"))


def sync(m: Mirror, store: str, unit: str = "month") -> DataFrame:
    """Bring the rollup under ``store`` up to date and return it.

    New payments are taken in batches of ``synced_at``.  Each batch is merged by
    id into stored facts, one block a day, and the days that it touches are added
    up again from there.  So a repeated delivery changes nothing, a late payment
    changes only its own day, and neither older payments nor other days are read.
    The mark of progress is part of the rollup's commit: a run that stops before
    it takes the batch again, and merging the facts twice gives the same facts."""
    facts = VersionedTable(m.spark, os.path.join(store, "facts"), FACTS, F.col("day"))
    rollup = stored_rollup(m, store)
    for part in sync_batches(m, rollup.last_commit()[1], unit):
        mark = part.payments.agg(F.max(F.unix_micros("synced_at"))).first()[0]
        new = m.pin(day_facts(part), "new-facts")
        facts.upsert(new, ["day", "id"])
        rollup.upsert(m.pin(add_up(facts.read(facts.touched(new))), "new-totals"), ["day"], str(mark))
    return rollup.read()
