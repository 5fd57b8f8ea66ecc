"""Every query with an SQL statement of its expected result returns the same rows
as that SQL run in DuckDB.

Runs on the regular test tables and on the small table set with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from qualivault import jobs
from tests.frames import assert_same_rows, duckdb_rows

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_expected_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    expected = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), folder)
    actual = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(actual, expected, f"{name}@{which}")
