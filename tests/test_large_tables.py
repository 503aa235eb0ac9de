"""Reports on tables of a million rows, which take little room as files but much
more in memory: no such table may be broadcast, as that passes through the driver.

All rows are made up for the test: numbered ids, units with an address and every
other column NULL.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from fleetpay import jobs
from fleetpay.sources.mirror import Mirror
from fleetpay.sources.schema import MIRROR_SCHEMAS
from fleetpay.streaming import ingest as streaming

IDS = {"payments": ("id", "vend_id"), "payment_cashless": ("payment_id",), "vends": ("id", "unit_id"), "units": ("id",)}

REPORTS = [
    "empty_code_total",
    "fallen_terminals",
    "field_service_list",
    "issuer_vs_technical",
    "product_top",
    "silent_units_30d",
    "stuck_on_head",
    "org_revenue",
    "terminal_outages",
    "unlaunched_by_org",
    "launch_candidates",
    "units_per_address",
    "unlaunched_last_seen",
    "unlaunched_link_x_addr",
    "unlaunched_sample",
    "unsold_by_address",
]


@pytest.fixture(scope="module")
def large(spark):
    folder = tempfile.mkdtemp(prefix="fleetpay-test-")
    for name, ids in IDS.items():
        values = dict.fromkeys(ids, F.col("id")) | {"address": F.md5(F.col("id").cast("string"))}
        rows = spark.range(1_000_000).select(*[
            values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MIRROR_SCHEMAS[name]])
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_broadcasts_no_large_table(spark, large, capsys, name):
    getattr(jobs, name)(spark, large).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "BroadcastExchange" not in plan


def test_stream_broadcasts_no_large_table(spark, large, capsys):
    m = Mirror.read(spark, large)
    streaming.hourly_counts(m.payments, streaming.attempt_details(m)).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
