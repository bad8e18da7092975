"""Each report against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from touchcredit.plans import reference_sql, reports
from tests.frames import duckdb_rows, multiset_diff, spark_rows

REPORTS_WITH_SQL = sorted(n.lower() for n in dir(reference_sql)
                          if n.isupper() and not n.startswith("_") and hasattr(reports, n.lower()))
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} data")
    cols, expected = duckdb_rows(getattr(reference_sql, name.upper()), data_dir)
    got = getattr(reports, name)(spark, data_dir)
    assert sorted(got.columns) == sorted(cols)
    assert multiset_diff(spark_rows(got.select(*cols)), expected) == ""
