"""Reports over a few made-up payments, with results worked out by hand."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetpay.operators import export, growth, ingest, loss, org, outage, published
from fleetpay.sources.files import read_if_exists
from fleetpay.sources.mirror import Mirror
from fleetpay.streaming import ingest as streaming
from tests.fixtures import card, mirror, pay

DAY = 86_400
FIRST = dt.date(2025, 3, 1)


def rows(df, *columns):
    return sorted(tuple(float(v) if hasattr(v, "quantize") else v for v in r) for r in df.select(*columns).collect())


def test_daily_trend(spark):
    m = mirror(spark, [pay(1, 1, True, 0), pay(2, 1, False, 5), pay(3, 2, True, 7 * DAY, cashless="3.00"),
                       pay(4, 2, True, -60 * DAY), pay(5, 2, True, None)], [card(2, code="CE")])
    got = rows(growth.daily_trend(m), "day", "pays", "ok", "revenue", "terms", "tech_fail", "ma7_rev", "wow_pct")
    assert got == [(FIRST, 2, 1, 1.0, 1, 1, 1.0, None), (FIRST + dt.timedelta(7), 1, 1, 3.0, 1, 0, 2.0, 200.0)]


def test_net_errors_daily_lists_the_latest_month(spark):
    codes = ["CE", "TO", "907", "", "116"]
    m = mirror(spark, [pay(k, 1, False, k) for k in range(5)] + [pay(9, 1, True, 9), pay(10, 1, False, -2 * DAY)],
               [card(k, code=c) for k, c in enumerate(codes)])
    got = rows(growth.net_errors_daily(m), "day", "pays", "declined", "tech", "ce", "timeout", "host_down", "no_answer", "terms_hit")
    assert got == [(FIRST, 6, 5, 4, 1, 1, 1, 1, 1)]


def test_outlier_day_against_its_neighbours(spark):
    amounts = {0: "1.00", 7: "1.00", 14: "10.00", 21: "1.00", 28: "1.00", 29: "1.00"}
    m = mirror(spark, [pay(d, 1, True, d * DAY, cashless=a) for d, a in amounts.items()])
    assert rows(growth.outlier_days(m), "day", "revenue", "rev_ref", "rev_pct") == [(FIRST + dt.timedelta(14), 10.0, 1.0, 900.0)]


def test_tech_zones(spark):
    m = mirror(spark, [pay(1, 2, True, 0, cashless="4.00"), pay(2, 2, False, 1), pay(3, 1, True, 2), pay(4, 1, False, 3)],
               [card(2, code="TO"), card(4, code="116")])
    assert rows(loss.tech_zones(m, min_attempts=2), "zone", "units", "attempts", "lost") == [("a", 1, 2, 4.0), ("e", 1, 2, 0.0)]


def test_org_error_types(spark):
    codes = ["CE", "CE", "909", "", "51"]
    m = mirror(spark, [pay(k, 1, False, k) for k in range(5)] + [pay(8, 1, False, -200 * DAY)], [card(k, code=c) for k, c in enumerate(codes)])
    got = rows(org.org_error_types(m, "lumen-playland"), "month", "declined", "ce", "timeout", "host_down", "no_answer")
    assert got == [("2025-03", 5, 2, 0, 1, 1)]


def test_error_share_has_a_total_without_attempts(spark):
    m = mirror(spark, [pay(1, 1, True, 0)])
    got = published.ce_share_of_total(m, ("2024-01-01", "2024-02-01")).collect()
    assert [(r.org, r.is_total, r.attempts, r.ce) for r in got] == [(None, True, 0, 0)]


def test_a_fixed_period_reaches_the_scan(spark, sample_dir, capsys):
    m = Mirror.read(spark, sample_dir)
    for report in (outage.ce_day_summary(m, "2026-03-01"), loss.tech_by_org(m)):
        report.explain("formatted")
        assert "GreaterThanOrEqual(pos_localtime_at," in capsys.readouterr().out


def test_card_tie_is_the_same_for_every_choice_of_columns(spark):
    m = mirror(spark, [pay(1, 1, False, 0)], [card(1, code="CE", rrn="1", label="B"), card(1, code="05", rrn="1", label="Z")])
    assert {m.cards(c).first()["response_code"] for c in (("response_code",), ("application_label",), ("amount", "issuer"))} == {"05"}


def test_rows_with_the_marks_own_time_are_merged_later(spark, scratch):
    target = os.path.join(scratch, "clean")
    first = [pay(1, 1, True, 0), pay(2, 1, True, 1)]
    assert ingest.payments_upsert_sync(mirror(spark, first), target).count() == 2
    later = first + [pay(3, 1, True, 2), pay(2_000_000, 1, True, 3)]
    assert ingest.payments_upsert_sync(mirror(spark, later), target).count() == 4


def test_streams_read_a_file_and_a_folder_alike(spark, scratch):
    m = mirror(spark, [pay(1, 1, False, 0), pay(1, 1, False, 0), pay(2, 1, True, 60), pay(3, 1, True, 3600), pay(4, 2, True, 0)], [card(1, code="CE")])
    folder = os.path.join(scratch, "payments.parquet")
    m.payments.coalesce(1).write.parquet(folder)
    part = next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    for k, source in enumerate((folder, part)):
        table, hourly = os.path.join(scratch, f"table{k}"), os.path.join(scratch, f"hourly{k}")
        streaming.payments_stream(spark, source, table, table + "-state").awaitTermination()
        assert spark.read.parquet(table).count() == 4
        streaming.ce_hourly_stream(m, source, hourly, hourly + "-state").awaitTermination()
        noon = dt.datetime(2025, 3, 1, 12)
        assert rows(streaming.hourly_table(spark, hourly).read(), "sn", "hour", "attempts", "ce") == [
            ("SN-A", noon, 1, 0), ("SN-B", noon, 2, 1), ("SN-B", noon.replace(hour=13), 1, 0)]


def test_only_a_missing_table_counts_as_empty(spark, scratch):
    assert read_if_exists(spark, os.path.join(scratch, "nothing"), "id bigint") is None
    spark.range(3).write.parquet(os.path.join(scratch, "some"))
    assert read_if_exists(spark, os.path.join(scratch, "some"), "id bigint").count() == 3


def test_a_failed_dataset_leaves_the_others_in_the_manifest(spark, scratch):
    m = mirror(spark, [pay(1, 1, True, 0), pay(2, 1, True, -70 * DAY)])

    def broken(_):
        raise ValueError("no such column")
    m.pin = lambda df, name: df
    got = export.export_bundle(m, scratch, {"broken": broken, "daily": export.export_daily})
    assert [(r.dataset, r.rows, r.status) for r in got.collect()] == [
        ("raw_all", 2, "ok"), ("2024q4", 1, "ok"), ("2025q1", 1, "ok"), ("broken", None, "failed: ValueError"), ("daily", 2, "ok")]
