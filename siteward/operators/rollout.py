"""Rolling a web-content tool out to personal workspaces, rolling it back, and placing its page.

A personal workspace is a ``myworkspace`` site named ``~`` plus the owner's user_id or
login (eid).  Matching a site to a user on either id is an ``OR`` join, which Spark can only
plan as a nested loop; here each user is exploded into its (one or two) workspace ids and
the sites are equi-joined to those.

Each step returns the rows it adds or deletes; the caller unions or subtracts them to get
the next table state.  New page and tool ids are hashes of (kind, parent id, title), so a
recomputed plan gives the same ids and every new tool points at its new page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteward.functions.ids import stable_id
from siteward.policy import WORKSPACE_TYPE, ToolSpec

PAGE_COLUMNS = ["page_id", "site_id", "title", "layout", "site_order", "popup"]
TOOL_COLUMNS = ["tool_id", "page_id", "site_id", "registration", "page_order", "title", "layout_hints"]
PROPERTY_COLUMNS = ["site_id", "tool_id", "name", "value"]


def workspace_keys(users: DataFrame) -> DataFrame:
    """``(user_id, eid, site_id)``: each user's possible workspace ids, ``~user_id`` and ``~eid``."""
    return users.select(
        "user_id", "eid",
        F.explode(F.array_distinct(F.array(
            F.concat(F.lit("~"), F.col("user_id")), F.concat(F.lit("~"), F.col("eid"))
        ))).alias("site_id"),
    ).filter(F.col("site_id").isNotNull())


def workspace_sites(sites: DataFrame, users: DataFrame) -> DataFrame:
    """``myworkspace`` sites named ``~user_id`` or ``~eid`` of some known user."""
    keys = workspace_keys(users).select("site_id")
    return sites.filter(F.col("type") == WORKSPACE_TYPE).select("site_id").join(keys, "site_id", "left_semi")


def cohort_workspace_sites(sites: DataFrame, users: DataFrame, cohort: DataFrame) -> DataFrame:
    """Workspace sites of users whose login is in the cohort (``eid`` column)."""
    members = users.join(cohort.select("eid").distinct(), "eid", "left_semi")
    return workspace_sites(sites, members)


def revert_workspaces(users: DataFrame, cohort: DataFrame, both_ids: bool = False) -> DataFrame:
    """Workspace ids a rollback covers, for users whose eid or user_id equals a cohort value.

    By default only ``~user_id`` is produced, so workspaces named after the login keep the
    tool (as a rollout made them, they are left alone); ``both_ids=True`` adds ``~eid``.
    """
    values = cohort.select(F.col("eid").alias("key")).filter(F.col("key").isNotNull()).distinct()
    keyed = users.select("user_id", "eid", F.explode(F.array_distinct(F.array("eid", "user_id"))).alias("key"))
    matched = keyed.join(values, "key", "left_semi")
    names = [F.col("user_id")] + ([F.col("eid")] if both_ids else [])
    return (
        matched.select(F.explode(F.array(*[F.concat(F.lit("~"), n) for n in names])).alias("site_id"))
        .distinct()
    )


def users_without_workspace(sites: DataFrame, users: DataFrame) -> DataFrame:
    """Known users with no ``myworkspace`` site under either id: a rollout cannot reach them."""
    ws = sites.filter(F.col("type") == WORKSPACE_TYPE).select("site_id")
    reached = workspace_keys(users).join(ws, "site_id", "left_semi").select("user_id").distinct()
    return users.select("user_id", "eid").join(reached, "user_id", "left_anti")


def cohort_tool_audit(tools: DataFrame, users: DataFrame, cohort: DataFrame, spec: ToolSpec) -> DataFrame:
    """:func:`tool_audit` for the workspaces of a cohort's logins, with every tool column and the owner's ids."""
    members = users.join(cohort.select("eid"), "eid", "left_semi")
    matching = tools.filter((F.col("registration") == spec.registration) & F.col("title").contains(spec.title))
    return matching.join(workspace_keys(members), "site_id").select(*tools.columns, "eid", "user_id")


def tool_audit(tools: DataFrame, users: DataFrame, spec: ToolSpec) -> DataFrame:
    """Workspace tools that already are the rollout's tool: one row per (tool, owning user).

    Same registration exactly, and a title containing the spec title (case-sensitive).
    """
    matching = tools.filter(
        (F.col("registration") == spec.registration) & F.col("title").contains(spec.title)
    ).select("site_id", "tool_id", "page_id")
    return matching.join(workspace_keys(users).select("site_id", "user_id"), "site_id").select(
        "site_id", "tool_id", "page_id", "user_id"
    )


def _title_is(title: str) -> Column:
    return F.coalesce(F.col("title") == F.lit(title), F.lit(False))


def new_pages(pages: DataFrame, workspace_ids: DataFrame, spec: ToolSpec) -> DataFrame:
    """One new page per workspace that has no page titled exactly the spec title."""
    holders = pages.filter(_title_is(spec.title)).select("site_id")
    return (
        workspace_ids.select("site_id").distinct()
        .join(holders, "site_id", "left_anti")
        .select(
            stable_id("page", F.col("site_id"), F.lit(spec.title)).alias("page_id"),
            "site_id",
            F.lit(spec.title).alias("title"),
            F.lit(spec.page_layout).cast("int").alias("layout"),
            F.lit(spec.position).cast("int").alias("site_order"),
            F.lit(spec.page_popup).cast("int").alias("popup"),
        )
    )


def new_tools(tools: DataFrame, pages: DataFrame, spec: ToolSpec) -> DataFrame:
    """One new tool per page titled like the tool whose page holds no tool with that title."""
    holders = tools.filter(_title_is(spec.title)).select("page_id")
    return (
        pages.filter(_title_is(spec.title)).select("page_id", "site_id")
        .join(holders, "page_id", "left_anti")
        .select(
            stable_id("tool", F.col("page_id"), F.lit(spec.title)).alias("tool_id"),
            "page_id",
            "site_id",
            F.lit(spec.registration).alias("registration"),
            F.lit(spec.tool_order).cast("int").alias("page_order"),
            F.lit(spec.title).alias("title"),
            F.lit(spec.tool_layout_hints).alias("layout_hints"),
        )
    )


def _source_match(spec: ToolSpec) -> Column:
    return F.coalesce(
        (F.col("name") == F.lit(spec.property_name)) & F.col("value").startswith(spec.url), F.lit(False)
    )


def new_tool_properties(properties: DataFrame, tools: DataFrame, spec: ToolSpec) -> DataFrame:
    """A ``source = url`` property for each such tool whose site has no source starting with the url."""
    served = properties.filter(_source_match(spec)).select("site_id")
    return (
        tools.filter(_title_is(spec.title) & (F.col("registration") == spec.registration))
        .select("site_id", "tool_id")
        .join(served, "site_id", "left_anti")
        .select("site_id", "tool_id", F.lit(spec.property_name).alias("name"), F.lit(spec.url).alias("value"))
    )


def split_by_workspace(rows: DataFrame, match: Column, workspace_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(deleted, kept)``: rows matching ``match`` inside the workspaces, and all others.

    A NULL ``match`` keeps the row.
    """
    hit = F.coalesce(match, F.lit(False))
    ws = workspace_ids.select("site_id").distinct()
    candidates = rows.filter(hit)
    deleted = candidates.join(ws, "site_id", "left_semi")
    kept = rows.filter(~hit).unionByName(candidates.join(ws, "site_id", "left_anti"))
    return deleted, kept


def remove_tool_properties(properties: DataFrame, workspace_ids: DataFrame, spec: ToolSpec):
    """Source properties starting with the url (trailing slash included) in the workspaces."""
    return split_by_workspace(properties, _source_match(spec), workspace_ids)


def remove_tools(tools: DataFrame, workspace_ids: DataFrame, spec: ToolSpec):
    """Tools with the registration and exactly the title in the workspaces."""
    match = (F.col("registration") == spec.registration) & (F.col("title") == spec.title)
    return split_by_workspace(tools, match, workspace_ids)


def remove_pages(pages: DataFrame, workspace_ids: DataFrame, spec: ToolSpec):
    """Pages titled exactly the spec title in the workspaces; NULL titles are kept."""
    return split_by_workspace(pages, F.col("title") == spec.title, workspace_ids)


def pin_page(pages: DataFrame, title: str, position: int = 2) -> DataFrame:
    """Pages titled exactly ``title`` with their new position: ``(page_id, site_id, site_order)``."""
    return pages.filter(_title_is(title)).select("page_id", "site_id", F.lit(position).cast("int").alias("site_order"))


def bump_pages(pages: DataFrame, title: str, position: int = 2) -> DataFrame:
    """Other pages at ``position`` in sites holding the titled page, moved one place down.

    It does not cascade: a page already at ``position + 1`` stays, so two pages can share it.
    NULL-titled pages are not moved.
    """
    holders = pages.filter(_title_is(title)).select("site_id").distinct()
    return (
        pages.filter((F.col("site_order") == position) & F.col("title").isNotNull() & (F.col("title") != title))
        .join(holders, "site_id", "left_semi")
        .select("page_id", "site_id", F.lit(position + 1).cast("int").alias("site_order"))
    )


def apply_positions(pages: DataFrame, moves: DataFrame) -> DataFrame:
    """Next page table with ``moves`` (page_id, site_order) applied; page ids are unique."""
    moved = moves.select("page_id", F.col("site_order").alias("_new_order"))
    return pages.join(moved, "page_id", "left").withColumn(
        "site_order", F.coalesce(F.col("_new_order"), F.col("site_order")).cast("int")
    ).select(*pages.columns)
