"""Stored tables that survive a stop at any point, and the jobs that keep them.

A stop is played by letting the job fail just before it writes new content, just
before its commit, or just after.  All rows are made up for the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.operators import export, growth, ingest, rollup
from fleetpay.sources.versioned import VersionedTable
from fleetpay.streaming import ingest as streaming
from tests.compare import same_rows
from tests.fixtures import card, mirror, mistap_card

PLAIN = T.StructType([T.StructField("id", T.LongType()), T.StructField("part", T.StringType())])


class Stopped(Exception):
    pass


def stop_at(monkeypatch, step: str, after: bool, nth: int = 1):
    """Let the ``nth`` call of a step of ``VersionedTable`` fail, before or after its work."""
    original, calls = getattr(VersionedTable, step), []

    def failing(self, *args):
        calls.append(1)
        if len(calls) == nth and not after:
            raise Stopped
        result = original(self, *args)
        if len(calls) == nth:
            raise Stopped
        return result

    monkeypatch.setattr(VersionedTable, step, failing)


STOPS = [("_write", False), ("_write", True), ("_commit", False), ("_commit", True)]


@pytest.mark.parametrize("step, after", STOPS)
def test_readers_see_all_of_a_commit_or_nothing(spark, scratch, monkeypatch, step, after):
    table = VersionedTable(spark, os.path.join(scratch, "t"), PLAIN, F.col("part"))
    rows = lambda *r: spark.createDataFrame(r, PLAIN)
    seen = lambda: sorted((r["id"], r["part"]) for r in table.read().collect())
    assert seen() == [] and table.last_commit() == (0, None)
    table.replace(rows((1, "a"), (2, "b"), (3, None)), "one")
    with monkeypatch.context() as patch:
        stop_at(patch, step, after)
        with pytest.raises(Stopped):
            table.upsert(rows((1, "a"), (4, "a"), (5, "c")), ["id"], "two")
    before, both = [(1, "a"), (2, "b"), (3, None)], [(1, "a"), (2, "b"), (3, None), (4, "a"), (5, "c")]
    committed = (step, after) == ("_commit", True)
    order = lambda rows: sorted(rows, key=lambda r: r[0])
    assert order([(r["id"], r["part"]) for r in table.read().collect()]) == (both if committed else before)
    assert table.last_commit() == ((2, "two") if committed else (1, "one"))
    table.upsert(rows((1, "a"), (4, "a"), (5, "c")), ["id"], "two")
    assert order([(r["id"], r["part"]) for r in table.read().collect()]) == both
    table.replace(rows(), "three")
    assert table.last_commit()[1] == "three" and table.read().count() == 5


class Feed:
    """Made-up payments of three months in several files, with copies, late rows,
    mis-taps and a terminal without any approval."""

    def __init__(self, spark, folder: str, seed: int = 3, files: int = 3):
        rng = random.Random(seed)
        utc = dt.timezone.utc
        payments, cards = [], []
        for k in range(240):
            at = rng.choice([None, *[dt.datetime(2025, rng.choice([1, 2, 3]), rng.randrange(1, 28), rng.randrange(24), rng.randrange(60))] * 20])
            vend = rng.randrange(1, 30)
            good = False if vend % 5 == 0 else rng.choice([True, False, False, None])
            synced = (at or dt.datetime(2025, 2, 1)).replace(tzinfo=utc) + dt.timedelta(days=rng.choice([0, 0, 0, 35]))
            payments.append((k, vend, good, at, None, Decimal(rng.randrange(5)), synced))
            cards.append(mistap_card(k) if rng.random() < 0.1 else card(k, code=rng.choice(["CE", "", "05", None])))
        payments += rng.sample(payments, 60)
        self.mirror = mirror(spark, payments, cards, [(v, v % 5, "o" if v % 2 else None, "P", "W", True, False, "AED") for v in range(1, 28)],
                             [(u, f"SN-{u}", "T", "o", f"Hall {u}", "C", "R", "A", "AE", "UTC", 1) for u in range(5)])
        self.path = os.path.join(folder, "feed")
        rng.shuffle(payments)
        for k in range(files):
            spark.createDataFrame(payments[k::files], ingest.PAYMENTS).coalesce(1).write.mode("append").parquet(self.path)

    def status(self):
        """The status of each terminal by a loop over all attempts."""
        terminals, cards = streaming.attempt_details(self.mirror)
        rows = self.mirror.distinct_payments().join(terminals, "vend_id").join(cards, "id", "left").filter("not is_mistap").collect()
        found = []
        for sn in {r["sn"] for r in rows}:
            own = [r for r in rows if r["sn"] == sn and r["pos_localtime_at"]]
            approved = max((r["pos_localtime_at"] for r in own if r["approved"]), default=None)
            fails = [r["pos_localtime_at"] for r in own if r["approved"] is False and (r["response_code"] or "") in ("", "CE")
                     and (approved is None or r["pos_localtime_at"] > approved)]
            found.append((sn, max(r["pos_localtime_at"] for r in own), approved, len(fails), min(fails, default=None)))
        return found


def agree(got, want):
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want])
    assert ok, why


@pytest.mark.parametrize("seed, files", [(3, 1), (4, 3)])
def test_terminal_status_in_any_order_and_batch_size(spark, scratch, seed, files):
    feed = Feed(spark, scratch, seed, files)
    sink, progress = os.path.join(scratch, "status"), os.path.join(scratch, "progress")
    for _ in range(2):
        streaming.terminal_status_stream(feed.mirror, feed.path, sink, progress, files_per_trigger=1).awaitTermination()
        agree(streaming.status_table(spark, sink).read(), feed.status())


@pytest.mark.parametrize("step, after", STOPS[1::2])
def test_streams_stopped_while_writing(spark, scratch, monkeypatch, step, after):
    feed = Feed(spark, scratch)
    hourly = streaming.hourly_counts(feed.mirror.payments, streaming.attempt_details(feed.mirror)).collect()
    for start, table, want in ((streaming.ce_hourly_stream, streaming.hourly_table, hourly),
                               (streaming.terminal_status_stream, streaming.status_table, feed.status())):
        sink, progress = os.path.join(scratch, start.__name__), os.path.join(scratch, start.__name__ + "-progress")
        with monkeypatch.context() as patch:
            stop_at(patch, step, after, nth=2)
            with pytest.raises(Exception, match="Stopped"):
                start(feed.mirror, feed.path, sink, progress, files_per_trigger=1).awaitTermination()
        start(feed.mirror, feed.path, sink, progress, files_per_trigger=1).awaitTermination()
        agree(table(spark, sink).read(), want)


@pytest.mark.parametrize("step, after", STOPS[1::2])
def test_syncs_stopped_while_writing(spark, scratch, monkeypatch, step, after):
    m = Feed(spark, scratch).mirror
    clean, days = os.path.join(scratch, "clean"), os.path.join(scratch, "days")
    for run, nth in ((lambda: ingest.payments_upsert_sync(m, clean), 2), (lambda: rollup.sync(m, days, "year"), 2)):
        with monkeypatch.context() as patch:
            stop_at(patch, step, after, nth)
            with pytest.raises(Stopped):
                run()
        run()
    agree(ingest.clean_payments(spark, clean).read(), m.distinct_payments().select(*ingest.PAYMENTS.fieldNames()).collect())
    agree(rollup.stored_rollup(m, days).read(), rollup.day_rollup(m).collect())


def test_reports_from_the_stored_rollup_after_late_arrivals(spark, scratch):
    m, store = Feed(spark, scratch).mirror, os.path.join(scratch, "days")
    rollup.sync(m.with_payments(m.payments.filter("synced_at < timestamp'2025-03-10 00:00:00Z'")), store, "year")
    stored = rollup.sync(m, store, "year")
    for report in (growth.org_growth_delta, growth.fallen_terminals, lambda m, **given: growth.launch_cohort(m, "2025-01-01", **given)):
        want = report(m).collect()
        assert want
        agree(report(m, rollup=stored), want)


def test_quarters_are_written_together_or_one_by_one(spark, scratch, monkeypatch):
    m = Feed(spark, scratch).mirror
    raw = spark.createDataFrame([("2024-12-31 23:59:59", 1), ("2025-01-01 00:00:00", 2), ("2025-02-01 00:00:00", 3), (None, 4)], "ts string, n int")
    rows = lambda entries: [(name, n, status) for name, n, _, status in entries]
    whole = export.write_quarters(m, raw, os.path.join(scratch, "a"))
    assert rows(whole) == [("2024q4", 1, "ok"), ("2025q1", 2, "ok")] and all(size > 0 for _, _, size, _ in whole)
    back = spark.read.option("header", True).csv(os.path.join(scratch, "a", "quarter=2025q1"))
    assert back.columns == ["ts", "n"] and back.count() == 2
    # A value that cannot be computed stops one quarter only.
    broken = raw.withColumn("n", F.when(F.col("ts") < "2025", F.raise_error(F.lit("no value"))).otherwise(F.col("n")).cast("int"))
    parts = export.write_quarters(m, broken, os.path.join(scratch, "b"))
    assert parts[0][:3] == ("2024q4", None, None) and parts[0][3].startswith("failed") and parts[1][:2] == ("2025q1", 2)


def test_manifest_adds_up(spark, scratch):
    m = Feed(spark, scratch).mirror
    rows = {r["period"]: r["rows"] for r in export.raw_export_manifest(m, os.path.join(scratch, "out")).collect()}
    undated = export.export_raw(m).filter("ts is null").count()
    assert undated and rows["all"] == rows["2025q1"] + undated


def test_each_block_is_one_file_without_adaptive_execution(spark, scratch):
    """Streams write their tables in sessions that plan without it."""
    plain = spark.newSession()
    plain.conf.set("spark.sql.adaptive.enabled", "false")
    rows = plain.range(0, 600, 1, 6).select("id", (F.col("id") % 20).cast("string").alias("part"))
    table = VersionedTable(plain, os.path.join(scratch, "t"), PLAIN, F.col("part"))
    table.replace(rows)
    files = [f for _, _, names in os.walk(os.path.join(scratch, "t", "data")) for f in names if f.endswith(".parquet")]
    assert table.read().count() == 600 and len(files) == 20
