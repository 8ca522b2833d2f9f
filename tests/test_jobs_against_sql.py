"""Every library job with reference SQL returns the SQL's rows, on the small and the odd tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from conftest import data_dir
from oracle import assert_matches_sql
from siteward import jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


def test_every_sql_file_names_a_job():
    assert SQL_FILES
    for path in SQL_FILES:
        assert hasattr(jobs, path.stem), path.stem


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("path", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_sql(spark, folder, path):
    root = data_dir(folder)
    assert_matches_sql(getattr(jobs, path.stem)(spark, root), root, path.read_text())
