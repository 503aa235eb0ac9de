"""Semantic traps of the payment model on hand-built rows."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.operators import kpi
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror
from fleetpay.sources.schema import MIRROR_SCHEMAS, SchemaMismatch
from tests.fixtures import card, mirror, pay


def test_amounts_and_tender(spark):
    rows = [(None, None), ("1.50", None), (None, "2.00"), ("0.00", "0.00"), ("1.00", "2.00")]
    df = spark.createDataFrame([(None if a is None else Decimal(a), None if b is None else Decimal(b)) for a, b in rows],
                               "cash_amount decimal(18,2), cashless_amount decimal(18,2)")
    df = df.select(C.amount().alias("amount"),
                   F.coalesce("cash_amount", F.lit(0)).alias("cash"), F.coalesce("cashless_amount", F.lit(0)).alias("cashless"))
    out = df.select("amount", C.pay_type().alias("a"), C.pay_type_export().alias("b")).collect()
    assert [float(r.amount) for r in out] == [0.0, 1.5, 2.0, 0.0, 3.0]
    assert [r.a for r in out] == ["zero", "cash", "cashless", "zero", "mixed"]
    assert [r.b for r in out] == ["cashless", "cash", "cashless", "cashless", "mixed"]


def test_approval_is_three_valued(spark):
    m = mirror(spark, [pay(1, 1, True, 0), pay(2, 1, False, 10), pay(3, 1, None, 20)])
    r = kpi.kpi_monthly(m).collect()[0]
    assert (r.attempts, r.ok, r.declined) == (3, 1, 1)


def test_copies_count_once_and_card_row_lowest_rrn(spark):
    payments = [pay(1, 1, False, 0), pay(1, 1, False, 0), pay(2, 1, False, 5)]
    cards = [card(1, code="CE", rrn="200"), card(1, code="05", rrn="100"), card(2, code="TO", rrn=None),
             card(2, code="116", rrn="300")]
    m = mirror(spark, payments, cards)
    got = {r.code: r.cnt for r in kpi.decline_codes(m).collect()}
    assert got == {"05": 1, "116": 1}


def test_code_classes_and_missing_card_row(spark):
    payments = [pay(i, 1, False, i) for i in range(1, 9)] + [pay(9, 1, True, 9)]
    codes = ["", "CE", "TO", "907", "909", "911", "116"]
    cards = [card(i + 1, code=c, rrn=str(i)) for i, c in enumerate(codes)]
    m = mirror(spark, payments, cards)
    b = B.inner_base(m).select("id", "code", "is_tech").collect()
    tech = {r.id: r.is_tech for r in b}
    assert [tech[i] for i in range(1, 10)] == [True, True, True, True, True, True, False, True, False]
    assert {r.id: r.code for r in b}[8] == ""


def test_mistap_is_detected_and_removed_from_daily_population(spark):
    payments = [pay(1, 1, False, 0), pay(2, 1, True, 10)]
    cards = [card(1, code="", entry="CONTACTLESS", aid=None, pan="", rrn="1")]
    m = mirror(spark, payments, cards)
    ids = [r.id for r in B.daily_base(m).collect()]
    assert ids == [2]


def test_epoch_units(spark):
    df = spark.createDataFrame([(1_700_000_000,), (1_700_000_000_000,), (0,), (None,)], "x bigint")
    out = df.select(C.epoch_seconds("x").alias("s"), C.epoch_utc_date("x").alias("d")).collect()
    assert [r.s for r in out] == [1_700_000_000, 1_700_000_000, None, None]
    assert str(out[0].d) == "2023-11-14" and out[1].d == out[0].d and out[2].d is None


def test_latest_owner_ties_break_by_highest_id(spark):
    df = spark.createDataFrame(
        [("S", 1, "a", 5), ("S", 2, "b", 5), ("S", 3, None, 1), ("T", 4, "x", None), ("T", 5, "y", 2)],
        "sn string, id long, org string, ts long")
    got = {r.sn: r.owner for r in B.latest_by_sn(df, "org", "owner").collect()}
    assert got == {"S": "b", "T": "y"}


def test_dominant_label_ties_take_smallest_label(spark):
    df = spark.createDataFrame([("S", "b"), ("S", "a"), ("S", "b"), ("S", "a"), ("S", None), ("S", None)],
                               "sn string, org string")
    assert B.dominant_label(df).collect()[0].dominant == "a"


def test_code_class(spark):
    df = spark.createDataFrame([(c,) for c in ["CE", "TO", "907", "909", "911", "", "116", "05", "51"]], "code string")
    got = [r[0] for r in df.select(C.code_class()).collect()]
    assert got == ["connection_error", "timeout", "host_down", "host_down", "host_down", "no_answer", "no_funds",
                   "other_bank", "other_bank"]


def test_schema_change_is_reported_once_opened(spark, scratch):
    """A table whose stored type differs from the declared one raises on open;
    a matching table opens and later opens skip the footer check."""
    good = spark.createDataFrame([], MIRROR_SCHEMAS["orgs"])
    good.write.parquet(os.path.join(scratch, "orgs.parquet"))
    bad = good.withColumn("id", F.col("id").cast("string"))
    bad.write.parquet(os.path.join(scratch, "vends.parquet"))
    assert Mirror.read(spark, scratch).table("orgs").count() == 0
    assert Mirror.read(spark, scratch).table("orgs").schema == MIRROR_SCHEMAS["orgs"]
    with pytest.raises(SchemaMismatch):
        Mirror.read(spark, scratch).table("vends")
