"""Arithmetic invariants across reports on the sample tables."""

import pytest
from pyspark.sql import functions as F

from fleetpay.operators import growth, kpi, loss, org, published, reconcile
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror


@pytest.fixture(scope="module")
def m(spark, sample_dir):
    return Mirror.read(spark, sample_dir)


def test_shares_add_to_100(m):
    for df in (kpi.pay_type_mix(m), kpi.check_buckets(m)):
        assert abs(df.agg(F.sum("share_pct")).first()[0] - 100.0) < 1e-6


def test_decline_classes_add_up(m):
    rows = org.org_error_types(m).collect()
    for r in rows:
        assert r.declined == r.ce + r.timeout + r.host_down + r.no_answer + r.no_funds + r.other_bank
    for r in published.issuer_vs_technical(m).collect():
        assert r.declined == r.technical + r.issuer


def test_reconcile_was_plus_delta_is_now_and_total(m):
    rows = reconcile.reconcile_monthly(m).collect()
    body = [r for r in rows if r.month != "total"]
    total = [r for r in rows if r.month == "total"][0]
    assert all(r.was + r.delta == r.now for r in rows)
    assert total.was == sum(r.was for r in body) and total.now == sum(r.now for r in body)


def test_new_gone_both_partition_the_terminals(m):
    g = {r.grp: r for r in growth.growth_new_vs_retained(m).collect()}
    assert set(g) <= {"new", "gone", "both"}
    assert sum(r.delta for r in g.values()) == sum(r.rev_cur for r in g.values()) - sum(r.rev_prev for r in g.values())


def test_health_classes_partition_the_organization(m):
    total = org.terminal_health(m).count()
    assert org.terminal_health_summary(m).agg(F.sum("terminals")).first()[0] == total


def test_weekly_sum_equals_period_sum(m):
    weeks = loss.tech_weekly(m).agg(F.sum("attempts")).first()[0]
    rows = B.inner_base(m).filter(F.col("ts") >= F.lit("2025-05-01").cast("timestamp_ntz")).count()
    assert weeks == rows


def test_ce_share_total_row(m):
    rows = published.ce_share_of_total(m).collect()
    total = [r for r in rows if r.is_total]
    assert len(total) == 1 and total[0].org is None
    assert total[0].ce == sum(r.ce for r in rows if not r.is_total)
