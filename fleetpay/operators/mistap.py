"""Mis-tap behaviour at one venue operator.

A mis-tap is a visitor tapping a non-payment card (contactless entry without
AID and PAN).  The venue population keeps the terminals whose dominant label
contains the venue name, mis-taps included and flagged.

Two time-gap questions are answered without windows over a terminal's whole
history (one terminal can hold a large share of all rows) and without
emitting pairs of rows.  Time is cut into buckets as wide as the gap:

* ``paid_after_mistap`` - the first approval after a tap at t lies within the
  gap iff the latest approval of t's bucket is after t, or the earliest
  approval of the next bucket is at most t + gap;
* ``guest_tries`` - a tap starts a session iff no earlier tap lies in
  [t - gap, t): i.e. t is the first tap of its bucket and the latest tap of
  the previous bucket is before t - gap (ties at the same second keep the
  first by id).

Both are per-bucket aggregates joined back on (terminal, bucket): one row per
tap and bucket, no matter how busy a terminal is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpay.functions import columns as C
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror

VENUE = "playland"


def base(m: Mirror, venue: str = VENUE) -> DataFrame:
    return B.venue_base(m, venue).withColumns({"day": F.to_date("ts"), "month": C.month_str("ts")})


def _last_days(b: DataFrame, days: int) -> DataFrame:
    anchor = B.anchor_day(b)
    return b.filter(F.col("day") > F.date_sub(anchor, days))


def venue_perimeter(m: Mirror, venue: str = VENUE) -> DataFrame:
    """Terminals, time span, attempts, mis-taps and revenue of the venue."""
    b = base(m, venue)
    return b.agg(F.count_distinct("sn").alias("terminals"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"), F.count(F.lit(1)).alias("attempts"),
                 C.count_when(F.col("is_mistap")).alias("taps"), C.count_when(C.ok()).alias("approved"),
                 C.revenue().alias("revenue"))


def venue_terminals(m: Mirror, venue: str = VENUE) -> DataFrame:
    """Per venue terminal: span, attempts, mis-taps, approvals and revenue."""
    b = base(m, venue)
    return b.groupBy("sn").agg(
        F.max_by("loc_raw", F.struct("ts", "id")).alias("loc"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("attempts"),
        C.count_when(F.col("is_mistap")).alias("taps"), C.count_when(C.ok()).alias("approved"),
        C.revenue().alias("revenue"))


def tap_signature(m: Mirror, venue: str = VENUE, top: int = 20) -> DataFrame:
    """Declined attempts by entry mode, presence of AID and PAN, and code."""
    b = base(m, venue).filter(C.declined())
    g = b.groupBy(C.shown("pos_entry_mode", "(none)").alias("entry"), C.filled("aid").alias("has_aid"),
                  C.filled("pan").alias("has_pan"), F.col("code")).agg(F.count(F.lit(1)).alias("cnt"))
    return g.orderBy(F.desc("cnt"), "entry", "has_aid", "has_pan", "code").limit(top)


def taps_monthly(m: Mirror, venue: str = VENUE, months: int = 6) -> DataFrame:
    """Mis-taps per month: taps, days with taps, taps per day and share of attempts."""
    b = base(m, venue)
    lo = F.add_months(F.trunc(B.anchor_day(b), "month"), -(months - 1))
    b = b.filter(F.col("ts") >= lo.cast("timestamp_ntz"))
    g = b.groupBy("month").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(F.col("is_mistap")).alias("taps"),
                               F.count_distinct(F.when(F.col("is_mistap"), F.col("day"))).alias("days"))
    return g.select("month", "attempts", "taps", "days", C.ratio(F.col("taps"), F.col("days")).alias("taps_per_day"),
                    C.pct(F.col("taps"), F.col("attempts")).alias("tap_pct"))


def _bucket(micros: Column, gap: int) -> Column:
    return F.floor(micros / gap)


def paid_after_mistap(m: Mirror, venue: str = VENUE, gap_minutes: float = 3) -> DataFrame:
    """Per month, mis-taps followed within the gap by an approval on the same
    terminal (recovered) and those that were not (walked away)."""
    gap = int(gap_minutes * 60_000_000)
    b = base(m, venue).filter(F.col("ts").isNotNull())
    b = b.withColumn("s", C.ntz_micros("ts")).withColumn("k", _bucket(F.col("s"), gap))
    taps = b.filter(F.col("is_mistap")).select("sn", "k", "s", "month")
    oks = b.filter(C.ok()).groupBy("sn", "k").agg(F.min("s").alias("first_ok"), F.max("s").alias("last_ok"))
    same = oks.select("sn", "k", "last_ok")
    nxt = oks.select("sn", (F.col("k") - 1).alias("k"), "first_ok")
    t = taps.join(same, ["sn", "k"], "left").join(nxt, ["sn", "k"], "left")
    rec = F.coalesce(F.col("last_ok") > F.col("s"), F.lit(False)) | \
        F.coalesce(F.col("first_ok") - F.col("s") <= gap, F.lit(False))
    g = t.groupBy("month").agg(F.count(F.lit(1)).alias("taps"), C.count_when(rec).alias("recovered"))
    return g.select("month", "taps", "recovered", (F.col("taps") - F.col("recovered")).alias("walked_away"),
                    C.pct(F.col("recovered"), F.col("taps")).alias("recovered_pct"))


def guest_tries(m: Mirror, venue: str = VENUE, gap_minutes: float = 3) -> DataFrame:
    """Mis-taps grouped into guest sessions (a new session after more than the
    gap without a tap on the terminal): sessions and taps per guest by month."""
    gap = int(gap_minutes * 60_000_000)
    b = base(m, venue).filter(F.col("is_mistap") & F.col("ts").isNotNull())
    b = b.withColumn("s", C.ntz_micros("ts")).withColumn("k", _bucket(F.col("s"), gap))
    # Taps at the same time form one candidate start (the first by id).
    per_time = b.groupBy("sn", "k", "s", "month").agg(F.count(F.lit(1)).alias("taps"))
    span = per_time.groupBy("sn", "k").agg(F.min("s").alias("first_s"), F.max("s").alias("last_s"))
    prev = span.select("sn", (F.col("k") + 1).alias("k"), F.col("last_s").alias("prev_last"))
    j = per_time.join(span.select("sn", "k", "first_s"), ["sn", "k"]).join(prev, ["sn", "k"], "left")
    start = (F.col("s") == F.col("first_s")) & \
        (F.col("prev_last").isNull() | (F.col("s") - F.col("prev_last") > gap))
    g = j.groupBy("month").agg(F.sum("taps").alias("taps"), C.count_when(start).alias("guests"))
    return g.select("month", "taps", "guests", C.ratio(F.col("taps"), F.col("guests")).alias("taps_per_guest"))


def taps_by_terminal(m: Mirror, venue: str = VENUE, days: int = 90) -> DataFrame:
    """Attempts and mis-taps per terminal over the last ``days`` days."""
    b = _last_days(base(m, venue), days)
    g = b.groupBy("sn").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(F.col("is_mistap")).alias("taps"),
                            F.count_distinct("day").alias("days"))
    return g.withColumn("tap_pct", C.pct(F.col("taps"), F.col("attempts"))).orderBy(F.desc("taps"), "sn")


def taps_by_hour(m: Mirror, venue: str = VENUE, days: int = 90) -> DataFrame:
    """Attempts and mis-taps by hour of day over the last ``days`` days."""
    b = _last_days(base(m, venue), days).withColumn("hour", F.hour("ts").cast("int"))
    g = b.groupBy("hour").agg(F.count(F.lit(1)).alias("attempts"), C.count_when(F.col("is_mistap")).alias("taps"))
    return g.withColumn("tap_pct", C.pct(F.col("taps"), F.col("attempts")))


def taps_by_weekday(m: Mirror, venue: str = VENUE, days: int = 90) -> DataFrame:
    """Mis-taps by ISO weekday over the last ``days`` days, per occurrence of the weekday."""
    b = _last_days(base(m, venue), days).withColumn("dow", C.iso_dow("ts"))
    g = b.groupBy("dow").agg(C.count_when(F.col("is_mistap")).alias("taps"), F.count_distinct("day").alias("days"))
    return g.withColumn("taps_per_day", C.ratio(F.col("taps"), F.col("days")))


def tap_peak_days(m: Mirror, venue: str = VENUE, top: int = 15) -> DataFrame:
    """The days with the most mis-taps."""
    b = base(m, venue).filter(F.col("day").isNotNull())
    g = b.groupBy("day").agg(C.count_when(F.col("is_mistap")).alias("taps"), F.count(F.lit(1)).alias("attempts"),
                             F.count_distinct(F.when(F.col("is_mistap"), F.col("sn"))).alias("terminals"))
    return g.orderBy(F.desc("taps"), F.asc("day")).limit(top)


def taps_per_terminal_day(m: Mirror, venue: str = VENUE, days: int = 90) -> DataFrame:
    """Terminal-days of the last ``days`` days by number of mis-taps
    (buckets 0, 1, 2-3, 4-10, 11+)."""
    b = _last_days(base(m, venue), days)
    td = b.groupBy("sn", "day").agg(C.count_when(F.col("is_mistap")).alias("taps"))
    t = F.col("taps")
    bucket = F.when(t == 0, "0").when(t == 1, "1").when(t <= 3, "2-3").when(t <= 10, "4-10").otherwise("11+")
    return td.withColumn("bucket", bucket).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("terminal_days"), F.sum("taps").alias("taps"), F.min("taps").alias("min_taps"))
