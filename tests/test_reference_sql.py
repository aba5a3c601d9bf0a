"""Each job with a reference SQL statement gives the same rows as that SQL
run by DuckDB over the same stored tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from roomflow.plans import batch
from roomflow.plans.reference_sql import REFERENCE_SQL
from roomflow.schemas import TABLES

from conftest import assert_same_rows

JOBS = {name: getattr(batch, name) for name in REFERENCE_SQL if name != "stays"}
JOBS["stays"] = batch.stays_job


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} is not present")
    result = JOBS[name](spark, data_dir)
    expected = duck(data_dir).execute(REFERENCE_SQL[name])
    expected_cols = [d[0] for d in expected.description]
    assert result.columns == expected_cols
    assert_same_rows(result.collect(), expected.fetchall())
