"""The jobs with reference SQL agree with it on the small copy of the inputs that holds
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import assert_same_rows
from tests.test_reference_sql import AUDITS, CASES, MORE
from tributary import queries
from tributary.sources.tables import INPUT_TABLES, table_path


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def duck_odd(odd):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(odd, name)}')")
    yield con
    con.close()


ALL = CASES + MORE + AUDITS


@pytest.mark.parametrize("name,sql", ALL, ids=[c[0] for c in ALL])
def test_odd_inputs_match_reference_sql(spark, odd, duck_odd, name, sql):
    assert_same_rows(getattr(queries, name)(spark, odd), duck_odd, sql)
