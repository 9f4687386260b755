"""Views and analyses against their DuckDB statements over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from chainring.plans.oracles import ORACLE_SQL
from chainring.sources.tables import SOURCE_TABLES
from tests.helpers import assert_same_rows

from chainring.operators import charts, entities, hr, inventory, production, purchasing, sales, sessions
from chainring.plans import registry
from chainring.sources import export

QUERIES = {
    name: getattr(mod, name)
    for mod in (registry, sales, inventory, production, purchasing, hr, charts, entities, sessions, export)
    for name in ORACLE_SQL if hasattr(mod, name)
}


FOLDERS = ["sf0.01", "odd"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module")
def ducks(data_dir):
    return {f: _duck(os.path.join(data_dir, f)) for f in FOLDERS
            if os.path.isdir(os.path.join(data_dir, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_dir, ducks, folder, name):
    if folder not in ducks:
        pytest.skip(f"no {folder} folder")
    df = QUERIES[name](spark, os.path.join(data_dir, folder))
    expected = ducks[folder].execute(ORACLE_SQL[name])
    cols = [d[0] for d in expected.description]
    assert cols == df.columns
    assert_same_rows(df.collect(), expected.fetchall())


def test_every_sql_has_a_query():
    assert ORACLE_SQL
    assert set(ORACLE_SQL) == set(QUERIES)
