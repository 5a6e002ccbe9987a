"""Every report with reference SQL equals that SQL run by DuckDB on the same files."""

import os

import duckdb
import pytest

from shelfwise.plans import reports
from shelfwise.plans.compare import diff_rows
from shelfwise.plans.reference_sql import RAW_TABLES, reference_sql, reports_with_sql

# Reports checked on the smallest scale and on the copy with nulls, repeated
# rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_reference_sql(spark, folder, duck, name):
    expected = duck.execute(reference_sql(name)).fetchall()
    ours = [tuple(r) for r in getattr(reports, name)(spark, folder).collect()]
    problems = diff_rows(ours, expected)
    assert not problems, "\n".join(problems[:5])
