"""Each report with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from fleetpay import jobs
from fleetpay.operators.sql import oracle_queries
from tests.compare import same_rows
from tests.conftest import data_root

TABLES = ("payments", "payment_cashless", "vends", "units", "orgs", "modules", "module_details", "ce_snapshots")
QUERIES = oracle_queries()


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _check(name, spark, folder):
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want = _duck(folder).execute(QUERIES[name]).fetchall()
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(name, spark, sample_dir):
    _check(name, spark, sample_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_on_dirty_rows(name, spark):
    """The small copy with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty sample")
    _check(name, spark, folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_on_larger_sample(name, spark, sample_dir):
    """Reports with no rows on the small sample are compared on the larger one,
    so that no comparison passes only because both sides are empty."""
    if _duck(sample_dir).execute(QUERIES[name]).fetchall():
        pytest.skip("compared on the small sample")
    _check(name, spark, os.path.join(data_root(), "sf0.1"))
