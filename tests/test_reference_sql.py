"""Spark jobs against their DuckDB reference SQL over the stored sf0.001 tables."""

import duckdb
import pytest

from paceline.operators.reference_sql import REFERENCE_SQL
from paceline.plans import jobs


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    for t in ["raw_activities", "api_batches", "export_csvs"]:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return c


def _rows(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, con, data_dir, name):
    expected = _rows(con.sql(REFERENCE_SQL[name]).fetchall())
    got = _rows(tuple(r) for r in getattr(jobs, name)(spark, data_dir).collect())
    assert got == expected
