"""Structured Streaming jobs over the payments feed.

* ``payments_stream`` keeps a clean payments table continuously updated:
  the feed is read with the declared schema in file (sync) order, repeated
  deliveries of an id are dropped by the streaming de-duplication state
  (keyed by id, no event-time cut-off, so copies months apart still meet),
  and new rows are appended to a Parquet table by the exactly-once file sink.
* ``ce_hourly_stream`` counts attempts and connection errors per terminal and
  event hour.
* ``terminal_status_stream`` keeps the status of every terminal: last attempt,
  last approval and the technical failures since then.

The last two keep their totals in the state store, and every micro-batch
replaces the changed keys in a versioned table, which loses nothing if the job
stops while writing.  Card rows, vends and units are static: the columns that the
stream joins are chosen once for each run and stored.

All use a checkpoint location, so a stopped query restarted on the same
folders resumes where it stopped: no row is lost or doubled.  For a very large
id space use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror
from fleetpay.sources.schema import PAYMENTS
from fleetpay.sources.versioned import VersionedTable


def payments_feed(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The payments feed as a stream with the declared schema: the Parquet
    table ``source``, one file or a folder of part files, taken in arrival order."""
    r = spark.readStream.schema(PAYMENTS)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    # Given as a pattern, the path may name a single file as well as a folder.
    source = source.rstrip("/")
    return r.parquet(f"{source[:-1]}[{source[-1]}]")


def payments_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the de-duplicating ingest of ``source`` into the Parquet table ``sink``."""
    feed = payments_feed(spark, source, files_per_trigger).dropDuplicates(["id"])
    w = (feed.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def attempt_details(m: Mirror) -> tuple[DataFrame, DataFrame]:
    """What a payment stream joins: the terminal of each vend, and the card row of
    each payment with its response code and mis-tap flag."""
    terminals = B.vend_dimension(m).select("vend_id", "sn")
    cards = m.cards().select(F.col("payment_id").alias("id"), "response_code", C.is_mistap().alias("is_mistap"))
    return terminals, cards


def _stored_details(m: Mirror) -> tuple[DataFrame, DataFrame]:
    return tuple(m.pin(df, "stream-details") for df in attempt_details(m))


def _attempts(feed: DataFrame, details: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Distinct payments of ``feed`` that have a time, a vend and a unit, with code and flags."""
    terminals, cards = details
    p = feed.dropDuplicates(["id"]).filter(F.col("pos_localtime_at").isNotNull())
    j = p.join(terminals, "vend_id").join(cards, "id", "left")
    return j.withColumns({"code": C.code_of(), "is_mistap": F.coalesce("is_mistap", F.lit(False))})


def hourly_counts(feed: DataFrame, details: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Attempts and CE per (terminal, event hour) of a payments stream or table."""
    hour = F.date_trunc("hour", "pos_localtime_at").cast("timestamp_ntz")
    return _attempts(feed, details).groupBy("sn", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(C.declined() & (F.col("code") == "CE")).alias("ce"))


def _start(rows: DataFrame, table: VersionedTable, keys: list[str], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that puts its changed ``keys`` into ``table``.  A micro-batch
    that is repeated after a stop gives the same rows again."""
    def put(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            table.upsert(batch, keys, str(batch_id))
        batch.unpersist()

    w = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(put)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


HOURLY = T.StructType([T.StructField("sn", T.StringType()), T.StructField("hour", T.TimestampNTZType()),
                       T.StructField("attempts", T.LongType()), T.StructField("ce", T.LongType())])


def hourly_table(spark: SparkSession, sink: str) -> VersionedTable:
    return VersionedTable(spark, sink, HOURLY, F.to_date("hour"))


def ce_hourly_stream(m: Mirror, source: str, sink: str, checkpoint: str,
                     files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the hourly CE counter; results are kept in :func:`hourly_table`."""
    counts = hourly_counts(payments_feed(m.spark, source, files_per_trigger), _stored_details(m))
    return _start(counts, hourly_table(m.spark, sink), ["sn", "hour"], checkpoint, available_now)


# ------------------------------------------------------------ terminal status

STATUS = T.StructType([
    T.StructField("sn", T.StringType()), T.StructField("last_attempt", T.TimestampNTZType()),
    T.StructField("last_approved", T.TimestampNTZType()), T.StructField("fails_since", T.LongType()),
    T.StructField("failing_from", T.TimestampNTZType())])
_MICROS = "last_attempt", "last_approved", "failing_from"
_NEVER = -2 ** 63
STATUS_BLOCKS = 16


def _next_status(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold new attempts into a terminal's state: its last attempt, its last
    approval, and the times of all failures after that.

    A failure can arrive before an older approval does, so the times are kept
    one by one: whatever the order of arrival, a late approval drops exactly
    the failures that it follows."""
    attempt, approval, failures = state.get if state.exists else (_NEVER, _NEVER, [])
    for part in parts:
        at = part["at"]
        attempt = max(attempt, int(at.max()))
        approval = max([approval, *at[part["approved"]].tolist()])
        failures = [t for t in [*failures, *at[part["is_tech"]].tolist()] if t > approval]
    state.update((attempt, approval, failures))
    yield pd.DataFrame({"sn": [key[0]], "last_attempt": [attempt], "last_approved": [approval],
                        "fails_since": [len(failures)], "failing_from": [min(failures, default=_NEVER)]})


def status_table(spark: SparkSession, sink: str) -> VersionedTable:
    return VersionedTable(spark, sink, STATUS, F.pmod(F.hash("sn"), F.lit(STATUS_BLOCKS)))


def terminal_status_stream(m: Mirror, source: str, sink: str, checkpoint: str,
                           files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the terminal status; results are kept in :func:`status_table`.

    The state of a terminal grows with its failures since the last approval."""
    attempts = _attempts(payments_feed(m.spark, source, files_per_trigger), _stored_details(m)).filter(~F.col("is_mistap"))
    rows = attempts.select("sn", C.ntz_micros("pos_localtime_at").alias("at"), C.ok().alias("approved"), C.is_tech().alias("is_tech"))
    micros = T.StructType([T.StructField(f.name, T.LongType() if f.name in _MICROS else f.dataType) for f in STATUS])
    status = rows.groupBy("sn").applyInPandasWithState(
        _next_status, micros, "attempt bigint, approval bigint, failures array<bigint>", "update", GroupStateTimeout.NoTimeout)
    status = status.withColumns({
        c: F.timestamp_add("MICROSECOND", F.nullif(c, F.lit(_NEVER)), C.epoch_ntz()) for c in _MICROS})
    return _start(status, status_table(m.spark, sink), ["sn"], checkpoint, available_now)
