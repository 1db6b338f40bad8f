"""Every analysis agrees with its reference SQL, run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from paddock.plans import reference_sql, warehouse
from tests.helpers import rows_of

TABLES = ["runners", "result_lines", "tally_lines", "result_feed"]


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.01")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=_folders(), ids=os.path.basename)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql.BY_NAME))
def test_matches_reference_sql(spark, folder, duck, name):
    got = rows_of(getattr(warehouse, name)(spark, folder).collect())
    want = rows_of(duck.execute(reference_sql.BY_NAME[name]).fetchall())
    assert got == want
