"""Clean-up workflows that write a next table state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siteward.operators.cleanup import apply_reclassify, first_k_memberships, reclassify_changes, split_capped
from siteward.plans.common import WorkflowResult, count_row, stack_counts
from siteward.policy import EVALUATION_REGISTRATION, EVALUATION_TYPE, LOAD_TEST_KEEP, PROJECT_TYPE
from siteward.sources.sinks import write_new


def reclassify_sites(db, out_root: str, registration: str = EVALUATION_REGISTRATION,
                     old: str = PROJECT_TYPE, new: str = EVALUATION_TYPE) -> WorkflowResult:
    """Change ``old``-type sites whose only tool is ``registration`` to ``new``; write the next site table.

    Returns the changes as ``counts``-like rows ``(site_id, old_type, new_type)``.
    """
    out = out_root.rstrip("/")
    changes = write_new(reclassify_changes(db.site, db.site_tool, registration, old, new), f"{out}/changes")
    write_new(apply_reclassify(db.site, changes), f"{out}/next/site")
    return WorkflowResult(changes, {"changes": f"{out}/changes", "site": f"{out}/next/site"})


def cap_memberships(db, users: DataFrame, out_root: str, k: int = LOAD_TEST_KEEP) -> WorkflowResult:
    """Trim listed users to their first ``k`` project memberships; write deleted rows and next table.

    ``counts`` holds the deleted grant rows (repeats kept).
    """
    out = out_root.rstrip("/")
    kept = write_new(first_k_memberships(db.site, db.realm, db.realm_rl_gr, users, k), f"{out}/kept")
    deleted, nxt = split_capped(db.realm_rl_gr, users, kept)
    deleted = write_new(deleted, f"{out}/deleted")
    after = write_new(nxt, f"{out}/next/realm_rl_gr")
    summary = stack_counts([count_row("kept", kept), count_row("deleted", deleted), count_row("after", after)])
    return WorkflowResult(deleted, {"summary": summary, "realm_rl_gr": f"{out}/next/realm_rl_gr"})
