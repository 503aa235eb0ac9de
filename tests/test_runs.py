"""Report runs, streaming restarts, upsert replays and the load report."""

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpay.operators import growth, ingest, kpi, reconcile
from fleetpay.plans import reports
from fleetpay.sources.mirror import Mirror
from fleetpay.sources.schema import SchemaMismatch
from fleetpay.streaming import ingest as streaming
from tests.compare import same_rows


def test_report_run_on_pinned_input_matches_direct_sections(spark, sample_dir, scratch):
    suite = {"daily_trend": growth.daily_trend, "kpi_monthly": kpi.kpi_monthly,
             "fallen_terminals": growth.fallen_terminals}
    manifest = reports.run_report(Mirror.read(spark, sample_dir), suite, os.path.join(scratch, "run"))
    rows = manifest.collect()
    # Sections run concurrently, but the manifest keeps the suite's order.
    assert [r.section for r in rows] == list(suite)
    assert {r.section: r.status for r in rows} == {k: "ok" for k in suite}
    counted = {r.section: r.rows for r in rows}
    for name, fn in suite.items():
        got = spark.read.parquet(os.path.join(scratch, "run", name)).collect()
        want = fn(Mirror.read(spark, sample_dir)).collect()
        assert counted[name] == len(want)
        ok, why = same_rows([tuple(r) for r in got], [tuple(r) for r in want])
        assert ok, f"{name}: {why}"


def test_failed_section_is_reported_and_run_goes_on(spark, sample_dir, scratch):
    def broken(m):
        return m.payments.select(F.col("no_such_column"))

    suite = {"broken": broken, "kpi_summary": kpi.kpi_summary}
    manifest = {r.section: r.status for r in reports.run_report(
        Mirror.read(spark, sample_dir), suite, os.path.join(scratch, "run"), pin=False).collect()}
    assert manifest["kpi_summary"] == "ok" and manifest["broken"].startswith("failed")


def _split_feed(spark, sample_dir, folder, parts=4):
    """Write the payments as several files in sync order into ``folder/all``,
    as a feed would deliver them."""
    p = spark.read.parquet(os.path.join(sample_dir, "payments.parquet"))
    ordered = p.withColumn("part", F.ntile(parts).over(Window.orderBy("synced_at", "id")))
    os.makedirs(os.path.join(folder, "all"))
    for i in range(1, parts + 1):
        ordered.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(folder, f"tmp{i}", src), os.path.join(folder, "all", f"part-{i:03d}.parquet"))


def _stage_feed(spark, sample_dir, scratch, parts=4):
    """Deliver the first half of the feed files; the rest is delivered later."""
    _split_feed(spark, sample_dir, scratch, parts)
    feed, every = os.path.join(scratch, "feed"), os.path.join(scratch, "all")
    os.makedirs(feed)
    for f in sorted(os.listdir(every))[: parts // 2]:
        shutil.copy(os.path.join(every, f), os.path.join(feed, f))
    return feed, every


def _deliver(every, feed):
    for f in sorted(os.listdir(every)):
        if not os.path.exists(os.path.join(feed, f)):
            shutil.copy(os.path.join(every, f), os.path.join(feed, f))


def test_stream_restart_gives_same_clean_table(spark, sample_dir, scratch):
    feed, held = _stage_feed(spark, sample_dir, scratch)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    streaming.payments_stream(spark, feed, sink, ck, files_per_trigger=1).awaitTermination()
    _deliver(held, feed)  # the stream was stopped; the rest of the feed arrives
    streaming.payments_stream(spark, feed, sink, ck, files_per_trigger=1).awaitTermination()
    streaming.payments_stream(spark, feed, sink, ck, files_per_trigger=1).awaitTermination()
    table = spark.read.parquet(sink)
    distinct = spark.read.parquet(os.path.join(sample_dir, "payments.parquet")).select("id").distinct().count()
    assert table.count() == table.select("id").distinct().count() == distinct


def test_hourly_stream_restart_equals_batch_counts(spark, sample_dir, scratch):
    feed, held = _stage_feed(spark, sample_dir, scratch)
    m = Mirror.read(spark, sample_dir)
    sink, ck = os.path.join(scratch, "hourly"), os.path.join(scratch, "ck")
    streaming.ce_hourly_stream(m, feed, sink, ck, files_per_trigger=1).awaitTermination()
    _deliver(held, feed)
    streaming.ce_hourly_stream(m, feed, sink, ck, files_per_trigger=1).awaitTermination()
    got = [tuple(r) for r in streaming.hourly_table(spark, sink).read().collect()]
    batch = streaming.hourly_counts(m.payments, streaming.attempt_details(m))
    ok, why = same_rows(got, [tuple(r) for r in batch.collect()])
    assert ok, why


def test_upsert_replay_leaves_one_row_per_id(spark, sample_dir, scratch):
    m = Mirror.read(spark, sample_dir)
    target = os.path.join(scratch, "clean")
    first = ingest.payments_upsert_sync(m, target, unit="month").count()
    # replaying an already applied batch changes nothing
    batch = m.payments.filter(F.date_trunc("month", "synced_at") == m.payments.select(
        F.max(F.date_trunc("month", "synced_at"))).scalar())
    ingest.upsert_batch(spark, batch, target)
    again = ingest.clean_payments(spark, target).read()
    n = m.payments.select("id").distinct().count()
    assert first == n and again.count() == n and again.select("id").distinct().count() == n


def test_mirror_rejects_changed_schema(spark, scratch):
    bad = os.path.join(scratch, "mirror")
    spark.createDataFrame([(1, "x")], "id string, vend_id string").write.parquet(os.path.join(bad, "payments.parquet"))
    try:
        Mirror.read(spark, bad).payments
    except SchemaMismatch as e:
        assert "id" in str(e)
    else:
        raise AssertionError("schema change not detected")


def test_snapshot_capture_replaces_only_its_date(spark, sample_dir, scratch):
    m = Mirror.read(spark, sample_dir)
    store = os.path.join(scratch, "snapshots")
    reconcile.capture(m, store, "2026-01-01")
    reconcile.capture(m, store, "2026-02-01")
    again = reconcile.capture(m, store, "2026-02-01").count()
    stored = reconcile.read_store(spark, store)
    per_date = {str(r.snapshot_date): r["count"] for r in stored.groupBy("snapshot_date").count().collect()}
    assert per_date == {"2026-01-01": again, "2026-02-01": again}


def test_adhoc_sql_to_csv_binds_parameters(spark, sample_dir, scratch):
    from fleetpay.operators import export
    m = Mirror.read(spark, sample_dir)
    rows = export.sql_to_csv(m, "select id from payments where approved = :ok", os.path.join(scratch, "q"),
                             {"ok": False})
    want = m.payments.filter(F.col("approved") == F.lit(False)).count()
    assert rows == want
    back = spark.read.option("header", True).csv(os.path.join(scratch, "q"))
    assert back.columns == ["id"] and back.count() == want


def test_payment_fact_build_keeps_every_row_one_month_per_file(spark, sample_dir, scratch):
    m = Mirror.read(spark, sample_dir)
    out = os.path.join(scratch, "fact")
    got = ingest.payment_fact_build(m, out)
    want = ingest.payment_fact(m).drop("month")
    ok, why = same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])
    assert ok, why
    months = [d for d in os.listdir(out) if d.startswith("month=")]
    assert months and all(os.listdir(os.path.join(out, d)) for d in months)
