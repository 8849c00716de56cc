"""Each query with a DuckDB statement returns exactly the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from triageflow.plans import queries as Q
from triageflow.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    df = getattr(Q, name)(spark, d)
    cols, expected = rows_of_duck(duck(d), ORACLE_SQL[name])
    got = rows_of_spark(df)
    assert df.columns == cols
    assert got == expected, diff(got, expected)
