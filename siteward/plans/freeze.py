"""Freeze and thaw: make sites read-only by revoking write grants, and restore them.

A freeze, in order:

1. fixes the target set (written once, so every later step sees the same sites);
2. writes a dated snapshot of the whole permission table, refusing to overwrite one;
3. appends one action-log row per target, before anything changes;
4. stages the selected grants (each triple once) and re-reads them, so the delete works
   on a fixed set;
5. writes the next permission table -- every row whose triple is not staged -- to a new
   location.

Inputs are never changed, so a run stopped at any point is repeated into a new folder.  Instead of a folder,
the output can be a store in an instance's catalog namespace (``CatalogTables.store``).
A thaw re-inserts the in-scope snapshot grants that the live table lacks, so thawing twice
inserts nothing the second time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteward.functions.realm_match import clean_ids, match_realms, matched_realm_keys
from siteward.operators.permissions import (
    KEYS,
    freeze_selection,
    grant_set_diff,
    policy_keys,
    removed_grants,
    restore_grants,
    revoke_grants,
)
from siteward.operators.scope import action_log_rows, freeze_targets, function_keys, role_keys
from siteward.plans.common import WorkflowResult, count_row, stack_counts
from siteward.policy import PERMISSION_TABLE, READ_ONLY_RESTORE, READ_ONLY_UPDATE, FreezePolicy
from siteward.session import parse_run_time
from siteward.sources.schemas import REALM_RL_FN
from siteward.sources.stores import TableStore, store_at

FREEZE_TABLES = ("realm", "realm_role", "realm_function", "realm_rl_fn")


def _freeze(db, ids: DataFrame, ts: datetime | str, store: TableStore, policy: FreezePolicy, mode: str,
            snapshot_mode: str, log_path: str | None, whole_segment: bool,
            extra_counts: list | None = None) -> WorkflowResult:
    """Steps 2-5 for an id set already fixed by step 1 (stored as ``targets``)."""
    when = parse_run_time(ts)
    log_path = log_path or store.log_place("action_log")
    grants = db.realm_rl_fn

    snapshot_path, snapshot = store.snapshot(grants, PERMISSION_TABLE, when, snapshot_mode)
    logged = action_log_rows(ids, READ_ONLY_UPDATE, when)
    store.append(logged, log_path)
    selection = freeze_selection(grants, db.realm, db.realm_role, db.realm_function, ids, policy, mode, whole_segment)
    staged = store.create(selection, "staged_selection")
    keys = policy_keys(role_keys(db.realm_role, policy.roles), function_keys(db.realm_function, policy.functions))
    after = store.create(revoke_grants(grants, staged, keys), f"{PERMISSION_TABLE}_next")

    rows = list(extra_counts or []) + [
        count_row("log_rows", logged),
        count_row("snapshot_rows", snapshot),
        count_row("staged", staged),
        count_row("removed_rows", removed_grants(grants, staged, keys)),
        count_row("before", grants),
        count_row("after", after),
    ]
    counts = stack_counts(rows)
    paths = {
        "targets": store.place("targets"), "action_log": log_path, "snapshot": snapshot_path,
        "staged": store.place("staged_selection"), PERMISSION_TABLE: store.place(f"{PERMISSION_TABLE}_next"),
    }
    return WorkflowResult(counts, paths)


def freeze_by_type(db, exempt: DataFrame | None, ts: datetime | str, out_root: str | TableStore,
                   policy: FreezePolicy = FreezePolicy(), log_path: str | None = None,
                   whole_segment: bool = False) -> WorkflowResult:
    """Batch freeze of every non-exempt site of the policy's types.

    Realms are matched by plain substring: a realm whose id contains a target id anywhere
    loses its policy grants, so a short id also catches longer ids' realms, and an exempt
    site can still be hit through such a realm.  ``whole_segment=True`` asks for whole path
    segments instead.  Counts: targets, log_rows, snapshot_rows, staged, removed_rows,
    before, after.
    """
    db.check("site", *FREEZE_TABLES)
    store = store_at(db.spark, out_root)
    targets = store.create(freeze_targets(db.site, policy.site_types, exempt), "targets")
    return _freeze(db, targets, ts, store, policy, "contains", "batch", log_path, whole_segment,
                   extra_counts=[count_row("targets", targets)])


def freeze_by_list(db, ids: DataFrame, ts: datetime | str, out_root: str | TableStore,
                   policy: FreezePolicy = FreezePolicy(), log_path: str | None = None,
                   whole_segment: bool = False) -> WorkflowResult:
    """List-mode freeze of explicitly listed ids (no exemptions).

    Realms are matched by ``/`` followed by a listed id; the id need not be a known site.
    The selection is a union over ids, so processing the list in chunks gives the same
    result as one pass.  Counts: log_rows, snapshot_rows, staged, removed_rows, before, after.
    """
    db.check(*FREEZE_TABLES)
    store = store_at(db.spark, out_root)
    listed = store.create(clean_ids(ids), "targets")
    return _freeze(db, listed, ts, store, policy, "segment", "list", log_path, whole_segment)


def thaw_preview(db, snapshot: DataFrame, ids: DataFrame, policy: FreezePolicy = FreezePolicy(),
                 mode: str = "segment", whole_segment: bool = False) -> DataFrame:
    """Distinct snapshot triples a thaw of ``ids`` would bring back (the restore dry-run list)."""
    return freeze_selection(snapshot, db.realm, db.realm_role, db.realm_function, ids, policy, mode, whole_segment)


def restore_from_snapshot(db, snapshot: DataFrame, ids: DataFrame, policy: FreezePolicy = FreezePolicy(),
                          mode: str = "segment", whole_segment: bool = False) -> DataFrame:
    """Rows a thaw inserts: the preview's triples that the live table lacks."""
    realm_keys = matched_realm_keys(match_realms(db.realm, ids, mode, whole_segment))
    return restore_grants(
        db.realm_rl_fn, snapshot,
        role_keys(db.realm_role, policy.roles), function_keys(db.realm_function, policy.functions),
        realm_keys,
    )


def compare_snapshots(db, snapshots: dict[str, DataFrame], ids: DataFrame, policy: FreezePolicy = FreezePolicy(),
                      mode: str = "segment") -> DataFrame:
    """``(snapshot, site_id, grants)``: the grants each named snapshot could bring back to each listed id.

    A grant in a realm that matches several ids counts for each; ids without any have 0.
    """
    listed = clean_ids(ids)
    pairs = match_realms(db.realm, listed, mode).select("site_id", "realm_key")
    out = None
    for name, snapshot in snapshots.items():
        lost = restore_from_snapshot(db, snapshot, listed, policy, mode)
        per_realm = lost.groupBy("realm_key").agg(F.count(F.lit(1)).alias("n"))
        per_site = pairs.join(per_realm, "realm_key").groupBy("site_id").agg(F.sum("n").alias("n"))
        rows = listed.join(per_site, "site_id", "left").select(
            F.lit(name).alias("snapshot"), "site_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("grants")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def thaw_sites(db, snapshot_path: str | None, ids: DataFrame, ts: datetime | str, out_root: str | TableStore,
               policy: FreezePolicy = FreezePolicy(), mode: str = "segment",
               log_path: str | None = None, whole_segment: bool = False) -> WorkflowResult:
    """Restore listed sites' policy grants from a named snapshot, log it, report counts.

    ``whole_segment=True`` restores only realms where a listed id fills a whole path segment, so sites whose
    ids merely begin alike stay frozen.  A missing snapshot name or path raises before anything is written.

    Counts: restored, log_rows, before (live rows), after (before + restored); under ``whole_segment`` also
    left_frozen, the grants that the default rule would have restored too.
    """
    store = store_at(db.spark, out_root)
    snapshot = store.read_snapshot(snapshot_path, REALM_RL_FN)
    when = parse_run_time(ts)
    log_path = log_path or store.log_place("action_log")
    live = db.realm_rl_fn

    restored = store.create(restore_from_snapshot(db, snapshot, ids, policy, mode, whole_segment), "restored")
    logged = action_log_rows(ids, READ_ONLY_RESTORE, when)
    store.append(logged, log_path)
    after = store.create(live.select(*KEYS).unionByName(restored), f"{PERMISSION_TABLE}_next")
    rows = [
        count_row("restored", restored),
        count_row("log_rows", logged),
        count_row("before", live),
        count_row("after", after),
    ]
    if whole_segment:
        thawed = db.replace(realm_rl_fn=after)
        rows.append(count_row("left_frozen", restore_from_snapshot(thawed, snapshot, ids, policy, mode)))
    return WorkflowResult(stack_counts(rows), {
        "restored": store.place("restored"), "action_log": log_path,
        PERMISSION_TABLE: store.place(f"{PERMISSION_TABLE}_next"),
    })


def freeze_thaw_roundtrip(db, exempt: DataFrame | None, ts: datetime | str, out_root: str,
                          policy: FreezePolicy = FreezePolicy()) -> DataFrame:
    """Freeze by type, thaw every target from that freeze's snapshot, and diff the grant sets.

    Returns the triples present in only one of the original and the final table (``lost`` or
    ``gained``), compared as sets; a correct round trip returns no rows.
    """
    out = out_root.rstrip("/")
    frozen = freeze_by_type(db, exempt, ts, f"{out}/freeze", policy)
    spark = db.site.sparkSession
    targets = spark.read.parquet(frozen.paths["targets"])
    thawed = thaw_sites(db.with_paths(realm_rl_fn=frozen.paths[PERMISSION_TABLE]), frozen.paths["snapshot"],
                        targets, ts, f"{out}/thaw", policy, mode="contains")
    final = spark.read.parquet(thawed.paths[PERMISSION_TABLE])
    return grant_set_diff(db.realm_rl_fn, final)


def freeze_outcome(db, frozen: WorkflowResult | None = None) -> DataFrame:
    """``(before, snapshot_rows, removed_rows, after)`` of an instance's permission table, frozen or left alone."""
    before = db.realm_rl_fn
    after = before if frozen is None else db.read(frozen.paths[PERMISSION_TABLE])
    snapshot = before.limit(0) if frozen is None else db.read(frozen.paths["snapshot"])
    tables = {"before": before, "snapshot_rows": snapshot, "after": after}
    counts = stack_counts([count_row(name, df) for name, df in tables.items()])
    one = counts.agg(*(F.sum(F.when(F.col("output") == name, F.col("n"))).alias(name) for name in tables))
    return one.select("before", "snapshot_rows", (F.col("before") - F.col("after")).alias("removed_rows"), "after")
