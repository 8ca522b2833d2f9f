"""Choosing what a freeze covers: candidate sites, exemptions, role and permission keys.

Policy names are plain Python values and compare exactly (case, blanks and Unicode matter);
names with no dictionary row are ignored.  The role and permission dictionaries are fixed
in size, so their key sets are broadcast wherever they filter a grant table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteward.functions.realm_match import clean_ids
from siteward.policy import READ_ONLY_UPDATE
from siteward.session import run_time


def sites_by_type(sites: DataFrame, types: Iterable[str]) -> DataFrame:
    """Sites whose type is one of ``types`` exactly (a miscased or NULL type is not a candidate)."""
    return sites.filter(F.col("type").isin(list(types))).select("site_id", "type")


def freeze_targets(sites: DataFrame, types: Iterable[str], exempt: DataFrame | None = None) -> DataFrame:
    """Candidate sites minus exempt ids, compared as whole ids (the batch dry-run list)."""
    candidates = sites_by_type(sites, types).select("site_id")
    if exempt is None:
        return candidates
    return candidates.join(clean_ids(exempt), "site_id", "left_anti")


def target_count(targets: DataFrame) -> DataFrame:
    """One row: the number of target sites (not log rows)."""
    return targets.agg(F.count(F.lit(1)).alias("n"))


def role_keys(roles: DataFrame, names: Iterable[str]) -> DataFrame:
    """Dictionary rows whose role_name is one of ``names`` exactly."""
    return roles.filter(F.col("role_name").isin(list(names))).select("role_key", "role_name")


def function_keys(functions: DataFrame, names: Iterable[str]) -> DataFrame:
    """Dictionary rows whose function_name is one of ``names`` exactly."""
    return functions.filter(F.col("function_name").isin(list(names))).select("function_key", "function_name")


def listed_sites(sites: DataFrame, *id_lists: DataFrame) -> DataFrame:
    """The distinct ids of all lists that are existing sites."""
    if not id_lists:
        raise ValueError("listed_sites needs at least one id list")
    union = clean_ids(id_lists[0])
    for ids in id_lists[1:]:
        union = union.unionByName(clean_ids(ids))
    return union.distinct().join(sites.select("site_id"), "site_id", "left_semi")


def action_log_rows(ids: DataFrame, action: str, ts: datetime | str) -> DataFrame:
    """One action-log row per distinct non-blank id: action_time, site_id, action_taken."""
    return clean_ids(ids).select(
        run_time(ts).alias("action_time"), F.col("site_id"), F.lit(action).alias("action_taken")
    )


def action_log_preview(targets: DataFrame, ts: datetime | str, action: str = READ_ONLY_UPDATE) -> DataFrame:
    """The log rows a freeze would write, without reading or writing the log."""
    return action_log_rows(targets, action, ts)
