"""Ready-made jobs over one platform instance's tables: ``job(spark, root) -> DataFrame``.

Each job reads the source tables under ``root`` (``<root>/<table>.parquet``) with their
declared schemas and runs one report, check or change with the library's default policy.
Jobs that change a table write its next state to a fresh folder under the cluster's
``spark.checkpoint.dir`` and return what they changed.  Jobs that need caller input (site-id
lists, cohorts, run times, tool URLs) are functions of the modules in ``siteward.plans`` and
``siteward.operators`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteward.operators import cleanup, logins, members, permissions, quality, reports, rollout, scope, triage
from siteward.plans import cleanup as cleanup_plans
from siteward.plans import rollout as rollout_plans
from siteward.plans import triage as triage_plans
from siteward.policy import MIGRATION_REGISTRATION, MIGRATION_TITLE, FreezePolicy, ToolSpec
from siteward.session import new_run_dir
from siteward.sources import tables as source_tables
from siteward.sources.sinks import write_new
from siteward.sources.tables import SourceTables

POLICY = FreezePolicy()
# Title and registration identify the migration tool; the URL plays no part in these jobs.
MIGRATION_TOOL = ToolSpec(url="", title=MIGRATION_TITLE, registration=MIGRATION_REGISTRATION)


def validate_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count per source table, after checking every table's declared schema."""
    return source_tables.validate_source_tables(spark, root)


def dangling_grants(spark: SparkSession, root: str) -> DataFrame:
    db = SourceTables(spark, root)
    return permissions.dangling_grants(db.realm_rl_fn, db.realm, db.realm_role, db.realm_function)


def repeated_grant_rows(spark: SparkSession, root: str) -> DataFrame:
    return permissions.repeated_grant_rows(SourceTables(spark, root).realm_rl_fn)


def site_user_grant_drift(spark: SparkSession, root: str) -> DataFrame:
    db = SourceTables(spark, root)
    return quality.site_user_grant_drift(db.site, db.realm, db.realm_rl_gr, db.site_user)


def orphan_site_realms(spark: SparkSession, root: str) -> DataFrame:
    db = SourceTables(spark, root)
    return quality.orphan_site_realms(db.realm, db.site)


def approx_realm_member_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_realm_member_counts(SourceTables(spark, root).realm_rl_gr)


def template_drift(spark: SparkSession, root: str) -> DataFrame:
    """Grants of frozen-type sites' own realms that differ from their type's template realm."""
    db = SourceTables(spark, root)
    return permissions.template_drift(db.site, db.realm, db.realm_rl_fn, POLICY.site_types)


def template_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sites per (type, role, permission, side) whose own realm drifts from the template."""
    db = SourceTables(spark, root)
    drift = permissions.template_drift(db.site, db.realm, db.realm_rl_fn, POLICY.site_types)
    return permissions.template_drift_summary(db.site, drift)


def largest_realms(spark: SparkSession, root: str) -> DataFrame:
    """The 20 realms holding the most membership grants (sizing and skew report)."""
    db = SourceTables(spark, root)
    return quality.largest_realms(db.realm_rl_gr, db.realm)


def approx_member_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    db = SourceTables(spark, root)
    return quality.approx_member_count_quantiles(db.site, db.site_user)


def policy_role_keys(spark: SparkSession, root: str) -> DataFrame:
    return scope.role_keys(SourceTables(spark, root).realm_role, POLICY.roles)


def policy_function_keys(spark: SparkSession, root: str) -> DataFrame:
    return scope.function_keys(SourceTables(spark, root).realm_function, POLICY.functions)


def candidate_sites_by_type(spark: SparkSession, root: str) -> DataFrame:
    return scope.sites_by_type(SourceTables(spark, root).site, POLICY.site_types)


def check_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    return members.check_archive_rows(SourceTables(spark, root).realm_rl_gr)


def single_tool_sites(spark: SparkSession, root: str) -> DataFrame:
    return cleanup.single_tool_sites(SourceTables(spark, root).site_tool)


def reclassify_evaluation_sites(spark: SparkSession, root: str) -> DataFrame:
    """Project sites whose only tool is the teaching evaluation become evaluation sites."""
    db = SourceTables(spark, root)
    return cleanup_plans.reclassify_sites(db, new_run_dir(spark, "reclassify")).counts


def site_member_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.site_member_count(SourceTables(spark, root).site_user)


def site_tool_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.site_tool_matrix(SourceTables(spark, root).site_tool)


def site_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The inventory report from the platform tables alone (alias and mail figures NULL)."""
    db = SourceTables(spark, root)
    return reports.site_inventory(db.site, db.site_user, db.site_tool)


def parse_probe_responses(spark: SparkSession, root: str) -> DataFrame:
    return triage.parse_probe_responses(SourceTables(spark, root).probe_response)


def extract_unknown_users(spark: SparkSession, root: str) -> DataFrame:
    return triage.extract_unknown_users(SourceTables(spark, root).probe_response)


def classify_probes(spark: SparkSession, root: str) -> DataFrame:
    return triage.classify_probes(SourceTables(spark, root).probe_response)


def sites_to_repair(spark: SparkSession, root: str) -> DataFrame:
    return triage.sites_to_repair(classify_probes(spark, root))


def users_to_repair(spark: SparkSession, root: str) -> DataFrame:
    return triage.users_to_repair(classify_probes(spark, root))


def latest_probe_per_site(spark: SparkSession, root: str) -> DataFrame:
    classified = triage.classify_probes(SourceTables(spark, root).probe_response, keep=("captured_at",))
    return triage.latest_probe_per_site(classified)


def purge_unknown_users(spark: SparkSession, root: str) -> DataFrame:
    """Grant rows deleted for users whose login failed a membership listing; next table written."""
    db = SourceTables(spark, root)
    out = new_run_dir(spark, "purge")
    deleted, kept = triage.purge_users(db.realm_rl_gr, db.user_id_map, users_to_repair(spark, root))
    deleted = write_new(deleted, f"{out}/purged")
    write_new(kept, f"{out}/next/realm_rl_gr")
    return deleted


def write_triage_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the tab-separated triage report and repair lists; return the report read back."""
    db = SourceTables(spark, root)
    out = new_run_dir(spark, "triage-report")
    # Stored once, so that the report and both lists don't parse the responses again.
    classified = write_new(triage.classify_probes(db.probe_response, keep=("response",)), f"{out}/classified")
    return triage_plans.write_triage_report(classified, out)


def triage_memberships(spark: SparkSession, root: str) -> DataFrame:
    db = SourceTables(spark, root)
    return triage_plans.triage_memberships(db, new_run_dir(spark, "triage")).counts


def workspace_sites(spark: SparkSession, root: str) -> DataFrame:
    db = SourceTables(spark, root)
    return rollout.workspace_sites(db.site, db.user_id_map)


def users_without_workspace(spark: SparkSession, root: str) -> DataFrame:
    db = SourceTables(spark, root)
    return rollout.users_without_workspace(db.site, db.user_id_map)


def migration_tool_audit(spark: SparkSession, root: str) -> DataFrame:
    db = SourceTables(spark, root)
    return rollout.tool_audit(db.site_tool, db.user_id_map, MIGRATION_TOOL)


def pin_migration_page(spark: SparkSession, root: str) -> DataFrame:
    return rollout.pin_page(SourceTables(spark, root).site_page, MIGRATION_TITLE, MIGRATION_TOOL.position)


def bump_second_pages(spark: SparkSession, root: str) -> DataFrame:
    return rollout.bump_pages(SourceTables(spark, root).site_page, MIGRATION_TITLE, MIGRATION_TOOL.position)


def reposition_migration_tool(spark: SparkSession, root: str) -> DataFrame:
    pages = SourceTables(spark, root).site_page
    return rollout_plans.reposition_tool(pages, MIGRATION_TITLE, new_run_dir(spark, "reposition"),
                                         MIGRATION_TOOL.position).counts


def site_inventory_with_sources(spark: SparkSession, root: str) -> DataFrame:
    """The site inventory with mail alias, stored size and mail-message count filled in."""
    db = SourceTables(spark, root)
    return reports.site_inventory(db.site, db.site_user, db.site_tool, db.table("site_alias"),
                                  db.table("site_resource"), db.table("site_message"))


def site_mail_alias(spark: SparkSession, root: str) -> DataFrame:
    return reports.site_mail_alias(SourceTables(spark, root).table("site_alias"))


def site_resource_size(spark: SparkSession, root: str) -> DataFrame:
    return reports.site_resource_size(SourceTables(spark, root).table("site_resource"))


def site_message_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.site_message_count(SourceTables(spark, root).table("site_message"))


def deletion_requests(spark: SparkSession, root: str) -> DataFrame:
    return reports.deletion_requests(SourceTables(spark, root).table("site_delete_choice"))


def deletion_request_review(spark: SparkSession, root: str) -> DataFrame:
    """Sites flagged for deletion, with what to check before offboarding them."""
    db = SourceTables(spark, root)
    return reports.deletion_request_review(db.table("site_delete_choice"), db.site, db.site_user)


def inventory_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sites, members and storage by type, creation year and published state, with subtotals."""
    db = SourceTables(spark, root)
    return reports.inventory_totals(db.site, db.site_user, db.table("site_resource"))


def suggest_login_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Known logins that the unknown ones found by the triage are probably misspellings of."""
    return logins.suggest_corrections(users_to_repair(spark, root), SourceTables(spark, root).user_id_map)
