"""Declared schemas of the raw mirror tables.

The mirror is a copy of an operational database: links between tables are
logical only and every column is nullable.  Reading with a declared schema
keeps types stable across deliveries; ``check_schema`` refuses a file whose
columns or types differ from what the jobs expect.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()

PAYMENTS = _s(
    ("id", LONG),
    ("vend_id", LONG),
    ("approved", BOOL),
    ("pos_localtime_at", T.TimestampNTZType()),
    ("cash_amount", MONEY),
    ("cashless_amount", MONEY),
    ("synced_at", T.TimestampType()),
)

PAYMENT_CASHLESS = _s(
    ("payment_id", LONG),
    ("response_code", STR),
    ("application_label", STR),
    ("pos_entry_mode", STR),
    ("aid", STR),
    ("pan", STR),
    ("issuer", STR),
    ("rrn", STR),
    ("auth_id", STR),
    ("amount", MONEY),
    ("transaction_duration_s", INT),
    ("vend_duration_s", INT),
)

VENDS = _s(
    ("id", LONG),
    ("unit_id", LONG),
    ("organization_name", STR),
    ("product_id", STR),
    ("product_name", STR),
    ("completed", BOOL),
    ("cancelled", BOOL),
    ("currency", STR),
)

UNITS = _s(
    ("id", LONG),
    ("sn", STR),
    ("tid", STR),
    ("org_name", STR),
    ("location_name", STR),
    ("city", STR),
    ("region", STR),
    ("address", STR),
    ("country", STR),
    ("tz", STR),
    ("last_seen_at", LONG),
)

ORGS = _s(
    ("id", LONG),
    ("name", STR),
    ("title", STR),
    ("country", STR),
    ("created_at", T.TimestampType()),
)

MODULES = _s(
    ("id", LONG),
    ("unit_id", LONG),
    ("module_key", STR),
    ("name", STR),
    ("full_name", STR),
    ("status", STR),
    ("source", STR),
    ("text", STR),
    ("visibility", STR),
    ("external", STR),
    ("status_changed_at", LONG),
)

MODULE_DETAILS = _s(
    ("module_id", LONG),
    ("name", STR),
    ("value", STR),
)

CE_SNAPSHOTS = _s(
    ("snapshot_date", T.DateType()),
    ("grain", STR),
    ("key", STR),
    ("ce", LONG),
)

CE_ORG_SNAPSHOTS = _s(
    ("snapshot_date", T.DateType()),
    ("org", STR),
    ("month", STR),
    ("ce", LONG),
)

# Table name -> declared schema, in load order (parents before children).
MIRROR_SCHEMAS: dict[str, T.StructType] = {
    "orgs": ORGS,
    "units": UNITS,
    "vends": VENDS,
    "payments": PAYMENTS,
    "payment_cashless": PAYMENT_CASHLESS,
    "modules": MODULES,
    "module_details": MODULE_DETAILS,
    "ce_snapshots": CE_SNAPSHOTS,
    "ce_org_snapshots": CE_ORG_SNAPSHOTS,
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name}: {have[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
