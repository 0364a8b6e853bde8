"""Each query with DuckDB SQL beside it returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from marketspark.plans import bars, catalogue, factors, news, payloads
from marketspark.plans.sql import oracle_queries
from marketspark.schemas import ALL_TABLES
from tests.compare import canonical, duckdb_result

MODULES = [bars, catalogue, factors, news, payloads]


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sample):
    root = str(data_dir / sample)
    got = _query(name)(spark, root).toPandas()
    want = duckdb_result(oracle_queries()[name], root, [t for t in ALL_TABLES if t in oracle_queries()[name]])
    assert list(got.columns) == list(want.columns)
    assert canonical(got, list(got.columns)) == canonical(want, list(want.columns))
