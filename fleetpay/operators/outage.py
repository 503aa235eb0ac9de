"""One-day outage forensics around connection errors (CE).

The population is the inner star without mis-taps.  The chosen day defaults
to the date of the latest payment.  ``ce_context`` is a range self-join
("every attempt within +-W minutes of each error on the same terminal")
written as an equi-join on (terminal, W-minute bucket): each error is offered
to its own bucket and the two neighbours, so the join never compares rows that
are more than one bucket apart and a busy terminal is spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.sources.mirror import CARD_BASIC, Mirror


def _day(m: Mirror, day: str | None) -> Column:
    if day is not None:
        return F.lit(day).cast("date")
    return F.to_date(B.latest_payment_ts(m))


def _base(m: Mirror, card=CARD_BASIC) -> DataFrame:
    return B.inner_base(m, drop_mistaps=True, card=card)


def _is_ce() -> Column:
    return C.declined() & (F.col("code") == "CE")


def _on(d: Column) -> Column:
    """Rows of the calendar day ``d`` (a half-open range on event time)."""
    start = d.cast("timestamp_ntz")
    return (F.col("ts") >= start) & (F.col("ts") < F.date_add(d, 1).cast("timestamp_ntz"))


def ce_day_summary(m: Mirror, day: str | None = None) -> DataFrame:
    """Errors, attempts, affected terminals and labels, and the error time span."""
    d = _day(m, day)
    b = _base(m.between(d, F.date_add(d, 1))).filter(_on(d))
    ce = _is_ce()
    return b.agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(C.ok()).alias("approved"),
        C.count_when(ce).alias("ce"), F.count_distinct(F.when(ce, F.col("sn"))).alias("ce_terminals"),
        F.count_distinct(F.when(ce, F.col("org"))).alias("ce_orgs"),
        F.date_format(F.min(F.when(ce, F.col("ts"))), "HH:mm:ss").alias("first_ce"),
        F.date_format(F.max(F.when(ce, F.col("ts"))), "HH:mm:ss").alias("last_ce"))


def _mask(col: str) -> Column:
    """Keep the last four characters of an identifier."""
    x = F.col(col)
    return F.when(F.length(x) > 4, F.concat(F.lit("****"), F.substring(x, -4, 4))).otherwise(x)


def ce_events(m: Mirror, day: str | None = None) -> DataFrame:
    """Each connection error of the day with its terminal, label and vend outcome."""
    d = _day(m, day)
    b = _base(m.between(d, F.date_add(d, 1))).filter(_on(d) & _is_ce())
    return b.select("id", "ts", "sn", B.loc().alias("loc"), "org", "amount",
                    "completed", "cancelled").orderBy("ts", "id")


def ce_technical(m: Mirror, day: str | None = None, masked: bool = True) -> DataFrame:
    """Identifiers of each error for the acquirer: payment id, RRN, auth id, issuer."""
    d = _day(m, day)
    b = _base(m.between(d, F.date_add(d, 1)), card=(*CARD_BASIC, "rrn", "auth_id", "issuer")).filter(_on(d) & _is_ce())
    cols = ["rrn", "auth_id", "pan"]
    shown = [(_mask(c) if masked else F.col(c)).alias(c) for c in cols]
    return b.select(F.col("id").cast("string").alias("payment_id"), "ts", "sn", "issuer", *shown).orderBy("ts", "payment_id")


def ce_context(m: Mirror, day: str | None = None, window_min: int = 10) -> DataFrame:
    """Every attempt on the same terminal within +-``window_min`` minutes of each
    connection error of the day; a row near two errors appears twice."""
    d = _day(m, day)
    rows = _base(m.between(F.date_sub(d, 7), F.date_add(d, 2)))
    width = window_min * 60_000_000
    micros = C.ntz_micros("ts")
    rows = rows.select("id", "sn", "ts", "approved", "code", "amount", micros.alias("s"),
                       F.floor(micros / width).alias("bucket"), _on(d).alias("on_day"),
                       _is_ce().alias("is_ce"))
    events = rows.filter(F.col("on_day") & F.col("is_ce")).select(
        F.col("id").alias("ce_id"), "sn", F.col("ts").alias("ce_ts"), F.col("s").alias("ce_s"),
        F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("bucket"))
    j = events.join(rows, ["sn", "bucket"]).filter(F.abs(F.col("s") - F.col("ce_s")) <= width)
    return j.select("ce_id", "id", "sn", "ts", "approved", "code", "amount",
                    (F.col("ts") == F.col("ce_ts")).alias("is_event"))


def ce_terminal_day(m: Mirror, day: str | None = None) -> DataFrame:
    """Terminals hit by errors on the day: attempts, error rate and revenue."""
    d = _day(m, day)
    b = _base(m.between(d, F.date_add(d, 1))).filter(_on(d))
    g = b.groupBy("sn").agg(
        F.max_by("org", F.struct("ts", "id")).alias("org"), F.count(F.lit(1)).alias("attempts"),
        C.count_when(C.ok()).alias("approved"), C.count_when(_is_ce()).alias("ce"),
        F.coalesce(C.revenue(), F.lit(0).cast("decimal(29,2)")).alias("revenue"))
    g = g.filter(F.col("ce") > 0)
    return g.select("sn", "org", "attempts", "approved", "ce",
                    C.pct(F.col("ce"), F.col("attempts")).alias("ce_pct"), "revenue")


def ce_chronic_week(m: Mirror, day: str | None = None) -> DataFrame:
    """Attempts and errors of the affected terminals on each day of the week before."""
    d = _day(m, day)
    week = b = _base(m.between(F.date_sub(d, 7), F.date_add(d, 1)))
    hit = b.filter(_on(d) & _is_ce()).select("sn")
    week = week.join(hit, "sn", "left_semi").withColumn("day", F.to_date("ts"))
    return week.groupBy("sn", "day").agg(
        F.count(F.lit(1)).alias("attempts"), C.count_when(_is_ce()).alias("ce"),
        C.count_when(C.ok()).alias("approved"))


def _near_errors(errors: DataFrame, micros: int) -> DataFrame:
    """For each time bucket of ``micros``, the errors that an error inside it has
    to be compared with (column ``near``: at most six).

    What matters is whether *any other* terminal failed within ``micros``.  In
    the bucket before, the latest errors of two different terminals decide: one
    of them is another terminal, and no third one is closer.  In the bucket
    after, the earliest two do, and inside the bucket any two."""
    per_terminal = errors.groupBy("bucket", "sn").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_bucket = Window.partitionBy("bucket")
    ends = []
    for at, order, reach in (("first", F.asc("first"), (-1, 0)), ("last", F.desc("last"), (1,))):
        two = per_terminal.withColumn("k", F.row_number().over(in_bucket.orderBy(order, "sn"))).filter(F.col("k") <= 2)
        ends.append(two.select(F.explode(F.array(*[F.col("bucket") + k for k in reach])).alias("bucket"),
                               F.struct("sn", F.col(at).alias("at")).alias("error")))
    return ends[0].unionByName(ends[1]).groupBy("bucket").agg(F.collect_list("error").alias("near"))


def ce_shared_or_local(m: Mirror, window_min: int = 10) -> DataFrame:
    """Connection errors of each terminal, split into those with an error of
    another terminal at most ``window_min`` minutes away (a shared outage) and
    local ones (a bad link)."""
    micros = window_min * 60_000_000
    errors = _base(m).filter(_is_ce() & F.col("ts").isNotNull()).select("sn", "ts", C.ntz_micros("ts").alias("at"))
    errors = errors.groupBy("sn", "ts", "at").count().withColumn("bucket", F.floor(F.col("at") / max(micros, 1)))
    # Sorted out by bucket; a busy terminal is spread over its buckets.
    shared = F.exists("near", lambda e: (e["sn"] != F.col("sn")) & (F.abs(e["at"] - F.col("at")) <= micros))
    marked = errors.join(_near_errors(errors, micros), "bucket").withColumn("shared", F.when(shared, F.col("count")).otherwise(0))
    daily = marked.groupBy("sn", F.to_date("ts").alias("day")).agg(F.sum("count").alias("ce"), F.sum("shared").alias("shared"))
    g = daily.groupBy("sn").agg(F.sum("ce").alias("ce"), F.sum("shared").alias("shared"),
                                F.count(F.lit(1)).alias("error_days"), F.max("ce").alias("peak_day_ce"))
    return g.select("sn", "ce", "shared", (F.col("ce") - F.col("shared")).alias("local"),
                    C.pct(F.col("shared"), F.col("ce")).alias("shared_pct"), "error_days", "peak_day_ce")


def _answers_before(b: DataFrame) -> DataFrame:
    """``b`` with the column ``run``: how many answers (rows that do not fail) its
    terminal got before the row, by time and id.

    Rows are numbered within each day and the days are then added up, so no
    task has to sort all rows of a busy terminal."""
    of_day = Window.partitionBy("sn", "day").orderBy("ts", "id")
    answered = (~F.col("is_tech")).cast("long")
    numbered = b.withColumn("day", F.to_date("ts")).withColumns({
        "in_day": F.sum(answered).over(of_day) - answered, "after_failure": F.lag("is_tech", 1, True).over(of_day)})
    daily = b.groupBy("sn", F.to_date("ts").alias("day")).agg(F.sum(answered).alias("answers"))
    earlier = F.sum("answers").over(Window.partitionBy("sn").orderBy("day")) - F.col("answers")
    return numbered.join(daily.select("sn", "day", earlier.alias("earlier")), ["sn", "day"]).withColumn(
        "run", F.col("earlier") + F.col("in_day"))


def terminal_outages(m: Mirror, min_purchases: int = 2) -> DataFrame:
    """Every unbroken run of technical failures of a terminal that stopped at least
    ``min_purchases`` purchases, with the time of the next answer.

    Bank refusals are answers too.  Approved cash needs no connection and is left
    out, as are rows without a time or an outcome."""
    b = _base(m).filter(F.col("ts").isNotNull() & F.col("approved").isNotNull() & (~F.col("approved") | (F.col("cashless") != 0)))
    runs = _answers_before(b.select("sn", "id", "ts", "vend_id", "is_tech"))
    # An answer ends the run before it; those that follow another answer end none.
    failed = F.col("is_tech")
    g = runs.filter(failed | F.col("after_failure")).groupBy("sn", "run").agg(
        F.min(F.when(failed, F.struct("ts", "id"))).alias("first"), F.max(F.when(failed, F.col("ts"))).alias("last_fail"),
        C.count_when(failed).alias("fails"), F.count_distinct(F.when(failed, F.col("vend_id"))).alias("purchases"),
        F.min(F.when(~failed, F.col("ts"))).alias("recovered"))
    micros = C.ntz_micros("recovered") - C.ntz_micros("started")
    return g.filter(F.col("purchases") >= min_purchases).select(
        "sn", F.col("first.id").alias("first_id"), F.col("first.ts").alias("started"), "last_fail", "fails", "purchases",
        "recovered").withColumn("minutes", micros / 60_000_000)
