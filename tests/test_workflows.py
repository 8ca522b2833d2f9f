"""Workflow laws and hand-worked edge cases for freeze, offboarding, rollout and clean-up."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siteward.operators import cleanup, members, rollout
from siteward.operators.permissions import grant_scope
from siteward.operators.rollout import cohort_tool_audit
from siteward.operators.scope import action_log_rows
from siteward.plans import freeze, offboard
from siteward.plans import rollout as rollout_plans
from siteward.plans.offboard import retire_migrated_sites
from siteward.policy import FreezePolicy, ToolSpec
from siteward.session import parse_run_time
from siteward.sources.sinks import MissingSnapshot, append_rows
from siteward.sources.tables import SourceTables

TS = "2017-01-01 00:00:00"
SPEC = ToolSpec(url="https://tool.example/", title="T")


def counts(result):
    return {r.output: r.n for r in result.counts.collect()}


def project_ids(db):
    return db.site.filter(F.col("type") == "project").select("site_id")


def test_freeze_by_type_laws_then_thaw_restores(spark, small_dir, work_dir):
    db = SourceTables(spark, small_dir)
    exempt = db.site.filter(F.col("title").contains("Archive")).select("site_id")
    frozen = freeze.freeze_by_type(db, exempt, TS, f"{work_dir}/f1")
    c = counts(frozen)
    assert c["before"] == c["snapshot_rows"] == c["after"] + c["removed_rows"]
    assert c["log_rows"] == c["targets"] and c["staged"] > 0

    after = spark.read.parquet(frozen.paths["realm_rl_fn"])
    again = counts(freeze.freeze_by_type(db.replace(realm_rl_fn=after), exempt, TS, f"{work_dir}/f2"))
    assert again["removed_rows"] == 0 and again["staged"] == 0

    diff = freeze.freeze_thaw_roundtrip(db, exempt, TS, f"{work_dir}/rt")
    assert diff.count() == 0


def test_freeze_by_list_then_thaw(spark, small_dir, work_dir):
    db = SourceTables(spark, small_dir)
    ids = project_ids(db)
    frozen = freeze.freeze_by_list(db, ids, TS, f"{work_dir}/f")
    c = counts(frozen)
    assert c["before"] == c["snapshot_rows"] == c["after"] + c["removed_rows"]
    after = db.replace(realm_rl_fn=spark.read.parquet(frozen.paths["realm_rl_fn"]))
    with pytest.raises(MissingSnapshot):
        freeze.thaw_sites(after, None, ids, TS, f"{work_dir}/never")
    thawed = counts(freeze.thaw_sites(after, frozen.paths["snapshot"], ids, TS, f"{work_dir}/t1"))
    assert thawed["restored"] == c["staged"] and thawed["after"] == thawed["before"] + thawed["restored"]
    again_db = db.replace(realm_rl_fn=spark.read.parquet(f"{work_dir}/t1/realm_rl_fn_next"))
    assert counts(freeze.thaw_sites(again_db, frozen.paths["snapshot"], ids, TS, f"{work_dir}/t2"))["restored"] == 0


def test_exempt_short_id_still_loses_grants_through_a_longer_target(spark, work_dir):
    sites = spark.createDataFrame([("s1", "project", "A"), ("s10", "project", "Archive")], "site_id string, type string, title string")
    realms = spark.createDataFrame([(1, "/site/s1"), (2, "/site/s10")], "realm_key bigint, realm_id string")
    roles = spark.createDataFrame([(1, "maintain")], "role_key bigint, role_name string")
    functions = spark.createDataFrame([(1, "site.upd")], "function_key bigint, function_name string")
    grants = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (2, 1, 1)], "realm_key bigint, role_key bigint, function_key bigint")
    from siteward.operators.permissions import freeze_selection
    from siteward.operators.scope import freeze_targets

    targets = freeze_targets(sites, FreezePolicy().site_types, sites.filter(F.col("title") == "Archive"))
    default = freeze_selection(grants, realms, roles, functions, targets, FreezePolicy(), "contains")
    assert sorted(r.realm_key for r in default.collect()) == [1, 2]
    segment = freeze_selection(grants, realms, roles, functions, targets, FreezePolicy(), "contains", True)
    assert sorted(r.realm_key for r in segment.collect()) == [1]


def test_offboard_verify_and_undo(spark, small_dir, work_dir):
    db = SourceTables(spark, small_dir)
    ids = project_ids(db).unionByName(spark.createDataFrame([("campus-commons",), ("no-such-site",)], "site_id string"))
    before = members.verification_report(db.site_user, db.realm_rl_gr, db.site, db.realm, ids)
    assert before.count() > 0
    done = offboard.offboard_sites(db, ids, TS, f"{work_dir}/off")
    c = counts(done)
    assert c["site_user_archived"] == c["site_user_removed"] and c["grants_archived"] == c["grants_removed"]
    after = db.replace(
        site_user=spark.read.parquet(done.paths["site_user"]),
        realm_rl_gr=spark.read.parquet(done.paths["realm_rl_gr"]),
        site=spark.read.parquet(done.paths["site"]),
    )
    report = members.verification_report(after.site_user, after.realm_rl_gr, after.site, after.realm, ids)
    assert report.filter(F.col("check").isin("site_user", "published")).count() == 0
    assert report.count() == 0

    undone = offboard.undo_offboarding(after, done.paths["state"], ids, TS, f"{work_dir}/undo1")
    u = counts(undone)
    assert u["sites_republished"] == 0 and u["site_user_restored"] > 0
    restored = after.replace(
        site_user=spark.read.parquet(undone.paths["site_user"]),
        realm_rl_gr=spark.read.parquet(undone.paths["realm_rl_gr"]),
    )
    original = db.site_user.distinct().exceptAll(restored.site_user.distinct())
    assert original.count() == 0
    second = counts(offboard.undo_offboarding(restored, done.paths["state"], ids, TS, f"{work_dir}/undo2"))
    assert second["site_user_restored"] == 0 and second["grants_restored"] == 0 and second["log_rows"] == u["log_rows"]


def test_offboard_resume_equals_one_pass(spark, small_dir, work_dir):
    db = SourceTables(spark, small_dir)
    ids = db.site.filter(F.col("type").isin("project", "course")).select("site_id")
    one = counts(offboard.offboard_sites(db, ids, TS, f"{work_dir}/one"))
    partial = offboard.offboard_sites(db, ids, TS, f"{work_dir}/two", batch_size=7, max_batches=2)
    assert "site_user_removed" not in counts(partial)
    resumed = counts(offboard.offboard_sites(db, ids, TS, f"{work_dir}/two", batch_size=7))
    assert resumed == one


def test_grant_in_realm_of_two_batches_is_archived_once(spark, work_dir):
    db = SourceTables(spark, "unused").replace(
        site=spark.createDataFrame([("p1", "x", 1), ("p12", "y", 1)], "site_id string, title string, published int"),
        realm=spark.createDataFrame([(1, "/site/p1"), (2, "/site/p12")], "realm_key bigint, realm_id string"),
        realm_rl_gr=spark.createDataFrame(
            [(2, "u", 1, "1", "0"), (2, "u", 1, "1", "0")],
            "realm_key bigint, user_id string, role_key bigint, active string, provided string"),
        site_user=spark.createDataFrame([("p12", "u", 1)], "site_id string, user_id string, permission bigint"),
        realm_role=spark.createDataFrame([(1, "access")], "role_key bigint, role_name string"),
        user_id_map=spark.createDataFrame([("v", "e")], "user_id string, eid string"),
    )
    ids = spark.createDataFrame([("p1",), ("p12",)], "site_id string")
    c = counts(offboard.offboard_sites(db, ids, TS, f"{work_dir}/b", batch_size=1))
    assert c["grants_archived"] == 2 and c["grants_removed"] == 2 and c["roster_rows"] == 0


def test_rollout_is_idempotent_and_rollback_keeps_login_workspaces(spark, work_dir):
    users = spark.createDataFrame([("u1", "e1"), ("u2", "e2")], "user_id string, eid string")
    sites = spark.createDataFrame([("~e1", "myworkspace"), ("~u2", "myworkspace")], "site_id string, type string")
    pages = spark.createDataFrame([("p0", "~u2", None, 0, 1, 0)],
                                  "page_id string, site_id string, title string, layout int, site_order int, popup int")
    tools = spark.createDataFrame([], "tool_id string, page_id string, site_id string, registration string, "
                                      "page_order int, title string, layout_hints string")
    props = spark.createDataFrame([("~u2", "x", "source", "https://tool.example")],
                                  "site_id string, tool_id string, name string, value string")
    db = SourceTables(spark, "unused").replace(site=sites, user_id_map=users, site_page=pages, site_tool=tools,
                                                 site_tool_property=props)
    first = rollout_plans.roll_out_tool(db, SPEC, f"{work_dir}/r1")
    assert counts(first) == {"already_present": 0, "pages_added": 2, "tools_added": 2, "properties_added": 2}
    nxt = db.replace(**{t: spark.read.parquet(p) for t, p in first.paths.items()})
    new_tools = nxt.site_tool.collect()
    page_ids = {r.page_id for r in nxt.site_page.collect()}
    assert all(t.page_id in page_ids for t in new_tools)
    second = counts(rollout_plans.roll_out_tool(nxt, SPEC, f"{work_dir}/r2"))
    assert second == {"already_present": 2, "pages_added": 0, "tools_added": 0, "properties_added": 0}

    cohort = spark.createDataFrame([("e1",), ("e2",)], "eid string")
    back = rollout_plans.roll_back_tool(nxt, SPEC, cohort, f"{work_dir}/b1")
    assert counts(back) == {"properties_removed": 1, "tools_removed": 1, "pages_removed": 1}
    after = nxt.replace(**{t: spark.read.parquet(p) for t, p in back.paths.items()})
    assert {r.site_id for r in after.site_tool.collect()} == {"~e1"}
    assert after.site_page.filter(F.col("title").isNull()).count() == 1
    again = counts(rollout_plans.roll_back_tool(after, SPEC, cohort, f"{work_dir}/b2"))
    assert again == {"properties_removed": 0, "tools_removed": 0, "pages_removed": 0}


def test_new_ids_are_stable(spark):
    sites = spark.createDataFrame([("~a",), ("~b",)], "site_id string")
    pages = spark.createDataFrame([], "page_id string, site_id string, title string, layout int, site_order int, popup int")
    first = sorted(r.page_id for r in rollout.new_pages(pages, sites, SPEC).collect())
    second = sorted(r.page_id for r in rollout.new_pages(pages, sites, SPEC).collect())
    assert first == second and len(set(first)) == 2 and all(len(p) == 32 for p in first)


def test_reposition_does_not_cascade(spark, work_dir):
    pages = spark.createDataFrame(
        [("t", "s", "T", 0, 5, 0), ("a", "s", "A", 0, 2, 0), ("b", "s", "B", 0, 3, 0), ("n", "s", None, 0, 2, 0)],
        "page_id string, site_id string, title string, layout int, site_order int, popup int",
    )
    res = rollout_plans.reposition_tool(pages, "T", f"{work_dir}/p1")
    assert counts(res) == {"pinned": 1, "bumped": 1}
    nxt = spark.read.parquet(res.paths["site_page"])
    assert {r.page_id: r.site_order for r in nxt.collect()} == {"t": 2, "a": 3, "b": 3, "n": 2}
    assert counts(rollout_plans.reposition_tool(nxt, "T", f"{work_dir}/p2"))["bumped"] == 0


def test_cap_keeps_twelve_lowest_project_realms(spark):
    sites = spark.createDataFrame([(f"p{i}", "project") for i in range(14)] + [("c", "course")], "site_id string, type string")
    realms = spark.createDataFrame([(i, f"/site/p{i}") for i in range(14)] + [(99, "/site/c")], "realm_key bigint, realm_id string")
    grants = spark.createDataFrame(
        [(i, "u", 1, "1", "0") for i in range(14)] + [(99, "u", 1, "1", "0"), (3, "u", 1, "1", "0"), (5, "w", 1, "1", "0")],
        "realm_key bigint, user_id string, role_key bigint, active string, provided string",
    )
    users = spark.createDataFrame([("u",), ("nobody",)], "user_id string")
    kept = cleanup.first_k_memberships(sites, realms, grants, users)
    assert sorted(r.realm_key for r in kept.collect()) == list(range(12))
    deleted, nxt = cleanup.split_capped(grants, users, kept)
    assert sorted(r.realm_key for r in deleted.collect()) == [12, 13, 99]
    assert nxt.count() == 14


def test_single_tool_sites_and_reclassify(spark):
    tools = spark.createDataFrame(
        [("1", "a", "ev", "sakai.rsf.evaluation"), ("2", "b", "ev2", "sakai.rsf.evaluation"),
         ("3", "b", "ev2", "sakai.rsf.evaluation"), ("4", "c", "x", "sakai.iframe")],
        "tool_id string, page_id string, site_id string, registration string",
    )
    sites = spark.createDataFrame([("ev", "project"), ("ev2", "project"), ("x", "project")], "site_id string, type string")
    changes = cleanup.reclassify_changes(sites, tools)
    assert [(r.site_id, r.new_type) for r in changes.collect()] == [("ev", "evaluation")]
    nxt = cleanup.apply_reclassify(sites, changes)
    assert cleanup.reclassify_changes(nxt, tools).count() == 0


def test_list_freeze_in_chunks_equals_one_pass(spark, small_dir):
    from siteward.operators.permissions import freeze_selection

    db = SourceTables(spark, small_dir)
    ids = db.site.filter(F.col("type").isin("project", "course")).select("site_id")
    policy = FreezePolicy()
    one = freeze_selection(db.realm_rl_fn, db.realm, db.realm_role, db.realm_function, ids, policy, "segment")
    chunks = [ids.filter(F.abs(F.xxhash64("site_id")) % 4 == c) for c in range(4)]
    parts = [freeze_selection(db.realm_rl_fn, db.realm, db.realm_role, db.realm_function, c, policy, "segment")
             for c in chunks]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert sorted(map(tuple, union.distinct().collect())) == sorted(map(tuple, one.collect()))


def test_rollback_with_both_ids_reaches_login_workspaces(spark, work_dir):
    users = spark.createDataFrame([("u1", "e1")], "user_id string, eid string")
    cohort = spark.createDataFrame([("e1",)], "eid string")
    assert sorted(r.site_id for r in rollout.revert_workspaces(users, cohort).collect()) == ["~u1"]
    assert sorted(r.site_id for r in rollout.revert_workspaces(users, cohort, both_ids=True).collect()) == ["~e1", "~u1"]


def test_residual_grants_in_a_group_realm_only(spark):
    realms = spark.createDataFrame([(1, "/site/s1"), (2, "/site/s1/group/g")], "realm_key bigint, realm_id string")
    grants = spark.createDataFrame([(2, "u", 1, "1", "0")],
                                   "realm_key bigint, user_id string, role_key bigint, active string, provided string")
    ids = spark.createDataFrame([("s1",)], "site_id string")
    assert members.residual_grants(grants, realms, ids).count() == 0
    rows = members.residual_grants(grants, realms, ids, include_subrealms=True).collect()
    assert [(r.site_id, r.realm_key, r.n) for r in rows] == [("s1", 2, 1)]


def test_exempt_site_hit_through_a_longer_target(spark):
    from siteward.operators.permissions import exempt_sites_hit

    realms = spark.createDataFrame([(1, "/site/p1"), (2, "/site/p12"), (3, "/site/q9")], "realm_key bigint, realm_id string")
    exempt = spark.createDataFrame([("p12",), ("q9",)], "site_id string")
    selected = spark.createDataFrame([(2, 1, 1), (2, 1, 2), (1, 1, 1)], "realm_key bigint, role_key bigint, function_key bigint")
    rows = exempt_sites_hit(realms, exempt, selected).collect()
    assert [(r.site_id, r.realm_key, r.grants) for r in rows] == [("p12", 2, 2)]


def test_revoke_with_an_empty_policy_keeps_every_row(spark):
    from siteward.operators.permissions import PolicyKeys, revoke_grants

    grants = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (2, 1, 2)], "realm_key bigint, role_key bigint, function_key bigint")
    nothing = spark.createDataFrame([], "realm_key bigint, role_key bigint, function_key bigint")
    for keys in (PolicyKeys((), (1,)), PolicyKeys((1,), ()), PolicyKeys((1, 2), (1, 2))):
        assert revoke_grants(grants, nothing, keys).count() == 3


@pytest.mark.parametrize("stopped", ["archive", "log", "next"])
def test_offboarding_restarts_after_a_stop(spark, small_dir, work_dir, stopped):
    """Leftovers of an interrupted run, made up for the test, change nothing about the result."""
    db = SourceTables(spark, small_dir)
    ids = project_ids(db)
    one = counts(offboard.offboard_sites(db, ids, TS, f"{work_dir}/one", batch_size=3))
    state = f"{work_dir}/state"
    offboard.offboard_sites(db, ids, TS, state, batch_size=3, max_batches=1)
    if stopped == "log":
        logged = offboard.logged_ids(spark, f"{state}/action_log", "DELETE_MEMBERS", offboard.parse_run_time(TS))
        later = ids.join(logged, "site_id", "left_anti").orderBy("site_id").limit(4)
        append_rows(action_log_rows(later, "DELETE_MEMBERS", offboard.parse_run_time(TS)), f"{state}/action_log")
    else:
        folder = "archive/site_user/batches-1-99-x" if stopped == "archive" else "next/site_user/attempt-x"
        spark.createDataFrame([("x", "u", 1)], "site_id string, user_id string, permission bigint").write.parquet(
            f"{state}/{folder}")
        (Path(state) / folder / "_SUCCESS").unlink()
    assert counts(offboard.offboard_sites(db, ids, TS, state, batch_size=3)) == one
    assert counts(offboard.offboard_sites(db, ids, TS, state, batch_size=3)) == one
    assert one["log_rows"] == ids.distinct().count()


def test_cohort_audit(spark):
    tools = spark.createDataFrame(
        [("t1", "~ann", "sakai.iframe", "Project Site Migration (beta)"), ("t2", "~u2", "sakai.iframe", None),
         ("t3", "~u2", "sakai.iframe", "Project Site Migration"), ("t4", "~u3", "sakai.iframe", "Project Site Migration"),
         ("t5", "~ann", "sakai.iframe ", "Project Site Migration")],
        "tool_id string, site_id string, registration string, title string")
    users = spark.createDataFrame([("u1", "ann"), ("u2", "bob"), ("u3", "cy")], "user_id string, eid string")
    cohort = spark.createDataFrame([("ann",), ("bob",), ("bob",), ("nobody",), (None,)], "eid string")
    rows = cohort_tool_audit(tools, users, cohort, ToolSpec(url="", title="Project Site Migration", registration="sakai.iframe"))
    assert sorted((r.tool_id, r.eid, r.user_id) for r in rows.collect()) == [("t1", "ann", "u1"), ("t3", "bob", "u2")]


def test_grant_scope_has_no_size_limit(spark):
    keys = [(i,) for i in range(200)]
    roles, functions = spark.createDataFrame(keys, "role_key bigint"), spark.createDataFrame(keys, "function_key bigint")
    grants = spark.createDataFrame([(1, 5, 6), (1, 5, 6), (2, 5, 6)], "realm_key bigint, role_key bigint, function_key bigint")
    scope = grant_scope(spark.createDataFrame([(1,)], "realm_key bigint"), roles, functions, grants)
    assert scope.count() == 40_000 and scope.filter("granted").count() == 1


def test_template_drift_against_typed_and_generic_templates(spark):
    from siteward.operators.permissions import template_drift

    sites = spark.createDataFrame([("a", "project"), ("b", "course"), ("w", "myworkspace")], "site_id string, type string")
    realms = spark.createDataFrame(
        [(1, "!site.template"), (2, "!site.template.project"), (10, "/site/a"), (11, "/site/b"), (12, "/site/w")],
        "realm_key bigint, realm_id string")
    grants = spark.createDataFrame(
        [(1, 1, 1), (1, 1, 2), (2, 1, 1), (2, 2, 1),   # templates
         (10, 1, 1), (10, 1, 1), (10, 3, 3),            # a: lacks (2, 1), has extra (3, 3)
         (11, 1, 1), (11, 1, 2), (12, 9, 9)],           # b matches the generic template; w is not compared
        "realm_key bigint, role_key bigint, function_key bigint")
    rows = sorted(tuple(r) for r in template_drift(sites, realms, grants, ("project", "course")).collect())
    assert rows == [("a", 10, 2, 1, "missing"), ("a", 10, 3, 3, "extra")]


def alike_sites(spark):
    """Two sites whose ids begin alike, with a group realm, their members and a grant of a write permission each."""
    rows = {
        "site": ([("s1", "A", "project", 1, None, None), ("s10", "B", "project", 1, None, None)],
                 "site_id string, title string, type string, published int, createdon timestamp_ntz, modifiedon timestamp_ntz"),
        "realm": ([(1, "/site/s1"), (2, "/site/s1/group/g"), (3, "/site/s10")], "realm_key bigint, realm_id string"),
        "realm_role": ([(1, "maintain")], "role_key bigint, role_name string"),
        "realm_function": ([(1, "site.upd")], "function_key bigint, function_name string"),
        "realm_rl_fn": ([(k, 1, 1) for k in (1, 2, 3)], "realm_key bigint, role_key bigint, function_key bigint"),
        "realm_rl_gr": ([(k, "u", 1, "1", None) for k in (1, 2, 3, 3)],
                        "realm_key bigint, user_id string, role_key bigint, active string, provided string"),
        "site_user": ([("s1", "u", 1), ("s10", "u", 1)], "site_id string, user_id string, permission bigint"),
        "user_id_map": ([("u", "login")], "user_id string, eid string"),
    }
    ids = spark.createDataFrame([("s1",)], "site_id string")
    return SourceTables(spark, "").replace(**{k: spark.createDataFrame(*v) for k, v in rows.items()}), ids


@pytest.mark.parametrize("whole, touched", [(False, {1, 2, 3}), (True, {1, 2})])
def test_offboarding_and_thaw_keep_to_their_rule(spark, work_dir, whole, touched):
    db, ids = alike_sites(spark)
    done = offboard.offboard_sites(db, ids, TS, f"{work_dir}/off", whole_segment=whole)
    after = db.with_paths(**{t: done.paths[t] for t in ("site_user", "realm_rl_gr", "site")})
    assert {r.realm_key for r in after.realm_rl_gr.collect()} == {1, 2, 3} - touched
    undone = offboard.undo_offboarding(after, done.paths["state"], ids, TS, f"{work_dir}/undo", whole_segment=whole)
    assert counts(undone)["grants_restored"] == len(touched)
    assert {r.realm_key for r in spark.read.parquet(undone.paths["realm_rl_gr"]).collect()} == {1, 2, 3}

    frozen = freeze.freeze_by_list(db, ids, TS, f"{work_dir}/freeze")
    frozen_db = db.with_paths(realm_rl_fn=frozen.paths["realm_rl_fn"])
    assert frozen_db.realm_rl_fn.isEmpty()
    thawed = freeze.thaw_sites(frozen_db, frozen.paths["snapshot"], ids, TS, f"{work_dir}/thaw", whole_segment=whole)
    assert {r.realm_key for r in spark.read.parquet(thawed.paths["realm_rl_fn"]).collect()} == touched
    assert counts(thawed).get("left_frozen") == (1 if whole else None)
