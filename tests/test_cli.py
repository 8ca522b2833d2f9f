"""The command-line job runner."""

from __future__ import annotations

import pytest

from siteward.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "site_inventory" in names and "validate_source_tables" in names
    assert set(names) == set(available_jobs())


def test_runs_a_job_and_writes_its_result(spark, small_dir, work_dir):
    out = f"{work_dir}/single"
    assert main(["single_tool_sites", small_dir, out, "--master", "local[2]"]) == 0
    assert sorted(r.site_id for r in spark.read.parquet(out).collect()) == sorted(
        r.site_id for r in available_jobs()["single_tool_sites"](spark, small_dir).collect()
    )


def test_rejects_an_unknown_job(small_dir, work_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", small_dir, f"{work_dir}/x"])
