"""Tool rollout, rollback and page placement workflows.

Rollout adds a page, then a tool on it, then the tool's ``source`` property; each step sees
the rows the previous step added, and each only adds what is missing, so a second run on
the result adds nothing.  Rollback removes property, tool and page, in that order.
Every next table is written to a new location; inputs stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from siteward.operators.rollout import (
    PAGE_COLUMNS,
    PROPERTY_COLUMNS,
    TOOL_COLUMNS,
    apply_positions,
    bump_pages,
    cohort_workspace_sites,
    new_pages,
    new_tool_properties,
    new_tools,
    pin_page,
    remove_pages,
    remove_tool_properties,
    remove_tools,
    revert_workspaces,
    tool_audit,
    workspace_sites,
)
from siteward.plans.common import WorkflowResult, count_row, stack_counts
from siteward.policy import ToolSpec
from siteward.sources.sinks import write_new


def roll_out_tool(db, spec: ToolSpec, out_root: str, cohort: DataFrame | None = None) -> WorkflowResult:
    """Add the tool's page, tool and property to personal workspaces.

    Without a cohort every known user's workspace is covered and the existing copies are
    audited first (``already_present``).  With a cohort (an ``eid`` column) only the page
    step is limited to the cohort's workspaces; the tool and property steps cover every page
    and tool titled like the spec, as the platform's own scripts do.
    Counts: [already_present,] pages_added, tools_added, properties_added.
    """
    out = out_root.rstrip("/")
    rows = []
    if cohort is None:
        audit = write_new(tool_audit(db.site_tool, db.user_id_map, spec), f"{out}/audit")
        rows.append(count_row("already_present", audit))
        workspaces = workspace_sites(db.site, db.user_id_map)
    else:
        workspaces = cohort_workspace_sites(db.site, db.user_id_map, cohort)

    pages_added = write_new(new_pages(db.site_page, workspaces, spec), f"{out}/added/site_page")
    pages = write_new(db.site_page.select(*PAGE_COLUMNS).unionByName(pages_added), f"{out}/next/site_page")
    tools_added = write_new(new_tools(db.site_tool, pages, spec), f"{out}/added/site_tool")
    tools = write_new(db.site_tool.select(*TOOL_COLUMNS).unionByName(tools_added), f"{out}/next/site_tool")
    props_added = write_new(
        new_tool_properties(db.site_tool_property, tools, spec), f"{out}/added/site_tool_property"
    )
    write_new(db.site_tool_property.select(*PROPERTY_COLUMNS).unionByName(props_added),
              f"{out}/next/site_tool_property")
    rows += [
        count_row("pages_added", pages_added),
        count_row("tools_added", tools_added),
        count_row("properties_added", props_added),
    ]
    paths = {t: f"{out}/next/{t}" for t in ("site_page", "site_tool", "site_tool_property")}
    return WorkflowResult(stack_counts(rows), paths)


def roll_back_tool(db, spec: ToolSpec, cohort: DataFrame, out_root: str, both_ids: bool = False) -> WorkflowResult:
    """Remove the tool's property, tool and page from the cohort's ``~user_id`` workspaces.

    Workspaces named after the login keep their tool unless ``both_ids`` is set.  Counts:
    properties_removed, tools_removed, pages_removed; a second run removes nothing.
    """
    out = out_root.rstrip("/")
    workspaces = write_new(revert_workspaces(db.user_id_map, cohort, both_ids), f"{out}/workspaces")
    removed_props, kept_props = remove_tool_properties(db.site_tool_property, workspaces, spec)
    removed_props = write_new(removed_props, f"{out}/removed/site_tool_property")
    write_new(kept_props, f"{out}/next/site_tool_property")
    removed_tools, kept_tools = remove_tools(db.site_tool, workspaces, spec)
    removed_tools = write_new(removed_tools, f"{out}/removed/site_tool")
    write_new(kept_tools, f"{out}/next/site_tool")
    removed_pages, kept_pages = remove_pages(db.site_page, workspaces, spec)
    removed_pages = write_new(removed_pages, f"{out}/removed/site_page")
    write_new(kept_pages, f"{out}/next/site_page")
    counts = stack_counts([
        count_row("properties_removed", removed_props),
        count_row("tools_removed", removed_tools),
        count_row("pages_removed", removed_pages),
    ])
    paths = {t: f"{out}/next/{t}" for t in ("site_page", "site_tool", "site_tool_property")}
    return WorkflowResult(counts, paths)


def reposition_tool(pages: DataFrame, title: str, out_root: str, position: int = 2) -> WorkflowResult:
    """Pin the titled page at ``position`` and move the pages it displaces one place down.

    Counts: pinned, bumped.  Running it again on the result bumps nothing.
    """
    out = out_root.rstrip("/")
    pinned = write_new(pin_page(pages, title, position), f"{out}/pinned")
    bumped = write_new(bump_pages(pages, title, position), f"{out}/bumped")
    write_new(apply_positions(pages, pinned.unionByName(bumped)), f"{out}/next/site_page")
    counts = stack_counts([count_row("pinned", pinned), count_row("bumped", bumped)])
    return WorkflowResult(counts, {"site_page": f"{out}/next/site_page"})
