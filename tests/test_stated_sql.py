"""Queries whose result plain SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from sensorlake import queries as q
from sensorlake.operators.quality import DELIVERY_RECONCILIATION_SQL
from sensorlake.operators.registry import REGISTRY_CURRENT_SQL


def _duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("sensor_lines", "deliveries", "devices", "rooms"):
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                    if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple(("" if v is None else str(v)) for v in t))


@pytest.mark.parametrize("name,sql", [
    ("registry_current", REGISTRY_CURRENT_SQL),
    ("delivery_reconciliation", DELIVERY_RECONCILIATION_SQL),
])
def test_query_equals_its_sql(spark, data_dir, name, sql):
    got = _sorted(tuple(r) for r in getattr(q, name)(spark, data_dir).collect())
    assert got == _sorted(_duck(data_dir, sql))
