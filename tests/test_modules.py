"""Exports of telemetry modules over a few made-up rows."""

from fleetpay.operators import export
from fleetpay.sources import schema as S
from fleetpay.sources.mirror import Mirror
from tests.fixtures import mirror, pay


def test_module_exports(spark):
    m = mirror(spark, [pay(1, 1, True, 0)])
    rows = lambda schema, *values: spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema)
    modules = rows(S.MODULES, {"id": 1, "unit_id": 1, "module_key": "k1", "name": "modem", "status": "on", "full_name": "", "status_changed_at": 86_400},
                   {"id": 2, "unit_id": 99, "module_key": "k2", "name": "reader", "status_changed_at": 86_400_000_000_000},
                   {"id": 3, "unit_id": 1, "module_key": "k3", "name": "board", "status_changed_at": 0})
    details = rows(S.MODULE_DETAILS, {"module_id": 1, "name": "signal", "value": "-70"}, {"module_id": 1, "name": "signal", "value": None},
                   {"module_id": 2, "name": "firmware", "value": "1.2"}, {"module_id": 77, "name": "lost", "value": "x"})
    m = Mirror(spark, {"units": m.units, "modules": modules, "module_details": details})
    got = [(r["id"], r["sn"], r["name"], r["full_name"], r["status_at"] and r["status_at"].timestamp()) for r in export.export_modules(m).collect()]
    # By serial, then name; a module of an unknown unit comes last.
    assert got == [(3, "SN-A", "board", None, None), (1, "SN-A", "modem", None, 86_400.0), (2, None, "reader", None, 86_400_000_000.0)]
    got = [tuple(r) for r in export.export_module_details(m).collect()]
    assert sorted(got[:2], key=str) == [("SN-A", "modem", "signal", "-70"), ("SN-A", "modem", "signal", None)]
    assert got[2:] == [(None, "reader", "firmware", "1.2")]
