"""Column expressions of the payment semantic layer.

Each metric definition is written once here and reused by every report, so a
revenue or a technical decline means the same thing everywhere.  All of them
are built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Serial of the test rig that is excluded from the daily growth population.
TEST_SN = "990000000001"

# Placeholder shown for a missing terminal, location or label.
DASH = "—"

# Response codes of technical failures: no answer, connection error, timeout,
# and the three host-down codes.
TECH_CODES = ("", "CE", "TO", "907", "909", "911")
HOST_DOWN_CODES = ("907", "909", "911")
NO_FUNDS_CODE = "116"

# Epoch values above this are milliseconds, smaller positive values seconds.
MILLIS_FROM = 100_000_000_000


def epoch_ntz() -> Column:
    """1970-01-01 00:00 as timestamp_ntz."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_date() -> Column:
    return F.expr("DATE'1970-01-01'")


def dec0() -> Column:
    """Zero as a revenue-sized decimal."""
    return F.lit(0).cast("decimal(29,2)")


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def amount(cash: str = "cash_amount", cashless: str = "cashless_amount") -> Column:
    """Payment amount: cash plus cashless, each NULL taken as 0 (decimal(19,2))."""
    return F.coalesce(c(cash), F.lit(0)) + F.coalesce(c(cashless), F.lit(0))


def code_of(response_code: str | Column = "response_code") -> Column:
    """Response code with NULL (or no card row at all) read as ''."""
    return F.coalesce(c(response_code), F.lit(""))


def blank(col: str | Column) -> Column:
    """True when a text is NULL or empty."""
    x = c(col)
    return x.isNull() | (x == "")


def filled(col: str | Column) -> Column:
    x = c(col)
    return x.isNotNull() & (x != "")


def shown(col: str | Column, placeholder: str) -> Column:
    """The text, or ``placeholder`` when it is NULL or empty."""
    x = c(col)
    return F.when(blank(x), F.lit(placeholder)).otherwise(x)


def nullif_blank(col: str | Column) -> Column:
    x = c(col)
    return F.when(x == "", F.lit(None).cast("string")).otherwise(x)


def is_mistap(entry: str = "pos_entry_mode", aid: str = "aid", pan: str = "pan") -> Column:
    """A visitor tapped a non-payment card: contactless entry with no AID and
    no PAN.  Stored as a declined attempt but neither a payment nor a decline."""
    return F.coalesce((c(entry) == "CONTACTLESS") & blank(aid) & blank(pan), F.lit(False))


def declined(approved: str = "approved") -> Column:
    """Three-valued: NULL approval is neither approved nor declined."""
    return F.coalesce(c(approved) == F.lit(False), F.lit(False))


def ok(approved: str = "approved") -> Column:
    return F.coalesce(c(approved), F.lit(False))


def is_tech(approved: str = "approved", code: str = "code") -> Column:
    """Declined with a technical code (no answer, CE, TO, host down)."""
    return declined(approved) & c(code).isin(*TECH_CODES)


def tech_code(code: str = "code") -> Column:
    return c(code).isin(*TECH_CODES)


def code_class(code: str = "code") -> Column:
    """Class of a declined attempt's response code: connection error, timeout,
    host down, no answer, no funds or other bank refusal."""
    x = c(code)
    return (F.when(x == "CE", "connection_error").when(x == "TO", "timeout")
            .when(x.isin(*HOST_DOWN_CODES), "host_down").when(x == "", "no_answer")
            .when(x == NO_FUNDS_CODE, "no_funds").otherwise("other_bank"))


def pay_type(cash: str = "cash", cashless: str = "cashless") -> Column:
    """Tender: mixed, cashless, cash, or zero for free vends."""
    return (
        F.when((c(cash) > 0) & (c(cashless) > 0), "mixed")
        .when(c(cashless) > 0, "cashless")
        .when(c(cash) > 0, "cash")
        .otherwise("zero")
    )


def pay_type_export(cash: str = "cash", cashless: str = "cashless") -> Column:
    """Export tender: zero amounts are written as cashless."""
    return (
        F.when((c(cash) > 0) & (c(cashless) > 0), "mixed")
        .when(c(cash) > 0, "cash")
        .otherwise("cashless")
    )


def epoch_seconds(col: str | Column) -> Column:
    """Epoch of unknown unit to seconds: milliseconds above 1e11, seconds for
    other positive values, NULL for 0, negatives and NULL."""
    x = c(col)
    return F.when(x > MILLIS_FROM, F.floor(x / 1000)).when(x > 0, x).cast("long")


def epoch_ts(col: str | Column) -> Column:
    """Epoch of unknown unit as a timestamp instant (NULL when unknown)."""
    x = c(col)
    return F.when(x > MILLIS_FROM, F.timestamp_millis(x)).when(x > 0, F.timestamp_seconds(x))


def epoch_utc_date(col: str | Column) -> Column:
    """UTC calendar date of an epoch of unknown unit, independent of the session zone."""
    secs = epoch_seconds(col)
    return F.date_add(epoch_date(), F.floor(secs / 86400).cast("int"))


def epoch_utc_ntz(col: str | Column) -> Column:
    """UTC wall clock of an epoch of unknown unit as timestamp_ntz."""
    x = c(col)
    micros = F.when(x > MILLIS_FROM, x * 1000).when(x > 0, x * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def instant_utc_ntz(col: str | Column) -> Column:
    """UTC wall clock of a timestamp instant, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c(col)), epoch_ntz())


def ntz_seconds(col: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp read as UTC,
    computed from its calendar parts so no session time zone is involved."""
    x = c(col)
    days = F.datediff(F.to_date(x), epoch_date()).cast("long")
    return days * 86400 + F.hour(x) * 3600 + F.minute(x) * 60 + F.floor(F.second(x)).cast("long")


def ntz_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp read as UTC."""
    x = c(col)
    return ntz_seconds(x) * 1_000_000 + F.date_format(x, "SSSSSS").cast("long")


def trimmed_lower(col: str | Column) -> Column:
    """Lower-case text without surrounding white space; NULL when nothing is left."""
    return nullif_blank(F.lower(F.btrim(c(col), F.lit(" \t\n\x0b\f\r"))))


def month_str(col: str | Column = "ts") -> Column:
    return F.date_format(c(col), "yyyy-MM")


def iso_dow(col: str | Column = "ts") -> Column:
    """ISO weekday number, 1 = Monday .. 7 = Sunday."""
    return (F.weekday(c(col)) + 1).cast("int")


def week_start(col: str | Column = "ts") -> Column:
    """Monday of the ISO week."""
    return F.to_date(F.date_trunc("week", c(col)))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as double, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def count_when(cond: Column) -> Column:
    """Count of rows where cond is true (bigint)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_when(cond: Column, value: Column) -> Column:
    """Sum of value over rows where cond is true; NULL when there are none."""
    return F.sum(F.when(cond, value))


def avg_when(cond: Column, value: Column) -> Column:
    """Mean of value over rows where cond is true, as double."""
    return F.avg(F.when(cond, value)).cast("double")


def revenue(approved: str = "approved", amt: str = "amount") -> Column:
    """Approved revenue, NULL when the group has no approval."""
    return sum_when(ok(approved), c(amt))


def revenue0(approved: str = "approved", amt: str = "amount") -> Column:
    """Approved revenue, 0 when the group has no approval."""
    return F.coalesce(sum_when(ok(approved), c(amt)), F.lit(0).cast("decimal(29,2)"))


def avg_check(approved: str = "approved", amt: str = "amount") -> Column:
    """Mean approved amount over approvals with a positive amount."""
    return avg_when(ok(approved) & (c(amt) > 0), c(amt))
