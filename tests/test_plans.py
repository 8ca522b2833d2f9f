"""Physical plans: no nested loop or Cartesian product between inputs, no Python in the hot path,
filters and column pruning pushed to the Parquet scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siteward import jobs
from siteward.functions.realm_match import match_realms
from siteward.operators.permissions import freeze_selection
from siteward.operators.scope import freeze_targets
from siteward.policy import FreezePolicy
from siteward.sources.tables import SourceTables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("mode", ["exact", "prefix", "segment", "contains"])
def test_realm_matching_is_an_equi_join(spark, small_dir, capsys, mode):
    db = SourceTables(spark, small_dir)
    ids = db.site.filter(F.col("type") == "project").select("site_id")
    text = plan_text(match_realms(db.realm, ids, mode), capsys)
    assert not any(word in text for word in FORBIDDEN)
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_freeze_selection_plan(spark, small_dir, capsys):
    db = SourceTables(spark, small_dir)
    targets = freeze_targets(db.site, FreezePolicy().site_types, db.site.filter(F.col("title").contains("Archive")))
    sel = freeze_selection(db.realm_rl_fn, db.realm, db.realm_role, db.realm_function, targets, FreezePolicy(), "contains")
    text = plan_text(sel, capsys)
    assert not any(word in text for word in FORBIDDEN)
    assert "BroadcastHashJoin LeftSemi" in text
    assert "PushedFilters: [In(role_name" in text
    assert "ReadSchema: struct<realm_key:bigint,role_key:bigint,function_key:bigint>" in text


@pytest.mark.parametrize("name", [
    "site_user_grant_drift", "workspace_sites", "users_without_workspace", "migration_tool_audit",
    "site_inventory", "classify_probes", "latest_probe_per_site", "dangling_grants", "bump_second_pages",
])
def test_job_plans_avoid_nested_loops_and_python(spark, small_dir, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir), capsys)
    assert not any(word in text for word in FORBIDDEN), name


def test_scan_prunes_columns(spark, small_dir, capsys):
    text = plan_text(jobs.single_tool_sites(spark, small_dir), capsys)
    assert "ReadSchema: struct<site_id:string,registration:string>" in text
    text = plan_text(jobs.policy_role_keys(spark, small_dir), capsys)
    assert "PushedFilters: [In(role_name" in text


def test_first_k_uses_a_partial_group_limit(spark, small_dir, capsys):
    from siteward.operators.cleanup import first_k_memberships

    db = SourceTables(spark, small_dir)
    users = db.user_id_map.select("user_id")
    text = plan_text(first_k_memberships(db.site, db.realm, db.realm_rl_gr, users), capsys)
    assert "WindowGroupLimit" in text


def test_revoke_joins_only_the_in_policy_slice(spark, small_dir, capsys):
    from siteward.operators.permissions import policy_keys, revoke_grants
    from siteward.operators.scope import function_keys, role_keys

    db = SourceTables(spark, small_dir)
    policy = FreezePolicy()
    targets = freeze_targets(db.site, policy.site_types, None)
    sel = freeze_selection(db.realm_rl_fn, db.realm, db.realm_role, db.realm_function, targets, policy, "contains")
    keys = policy_keys(role_keys(db.realm_role, policy.roles), function_keys(db.realm_function, policy.functions))
    nxt = revoke_grants(db.realm_rl_fn, sel, keys)
    text = plan_text(nxt, capsys)
    assert "Union" in text
    assert "PushedFilters: [Or(Or(Or(Not(In(role_key" in text
    assert "PushedFilters: [In(role_key" in text
    assert not any(word in text for word in FORBIDDEN)
