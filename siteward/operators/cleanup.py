"""Clean-up jobs: reclassifying single-tool sites and trimming load-test users' memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteward.functions.realm_match import match_realms
from siteward.policy import EVALUATION_REGISTRATION, EVALUATION_TYPE, LOAD_TEST_KEEP, PROJECT_TYPE


def single_tool_sites(tools: DataFrame, registration: str = EVALUATION_REGISTRATION) -> DataFrame:
    """Sites with exactly one tool row in total, of that registration (two copies do not qualify)."""
    return (
        tools.groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.col("registration") == registration).alias("_is"))
        .filter((F.col("_n") == 1) & F.col("_is"))
        .select("site_id")
    )


def reclassify_changes(sites: DataFrame, tools: DataFrame, registration: str = EVALUATION_REGISTRATION,
                       old: str = PROJECT_TYPE, new: str = EVALUATION_TYPE) -> DataFrame:
    """``(site_id, old_type, new_type)`` for sites of type ``old`` whose only tool is ``registration``.

    Tool rows are narrowed to sites of type ``old`` before they are counted; every row of such
    a site is kept, so "exactly one tool row" is decided on the site's whole tool list.
    """
    candidates = sites.filter(F.col("type") == old).select("site_id")
    own_tools = tools.join(candidates, "site_id", "left_semi")
    return (
        candidates.join(single_tool_sites(own_tools, registration), "site_id", "left_semi")
        .select("site_id", F.lit(old).alias("old_type"), F.lit(new).alias("new_type"))
    )


def apply_reclassify(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Next site table with the changed types applied; other sites unchanged."""
    moved = changes.select("site_id", F.col("new_type").alias("_new_type"))
    return sites.join(moved, "site_id", "left").withColumn(
        "type", F.coalesce(F.col("_new_type"), F.col("type"))
    ).select(*sites.columns)


def first_k_memberships(sites: DataFrame, realms: DataFrame, memberships: DataFrame, users: DataFrame,
                        k: int = LOAD_TEST_KEEP, site_type: str = PROJECT_TYPE) -> DataFrame:
    """Per listed user, the ``k`` lowest distinct realm keys among its grants in project-site realms.

    A realm qualifies when its id is exactly ``/site/<id>`` of a site of ``site_type``.
    ``row_number() <= k`` lets Spark insert a partial per-group limit before the shuffle, so
    a user with a huge number of grants sends at most ``k`` rows per task.
    """
    typed = sites.filter(F.col("type") == site_type).select("site_id")
    qualifying = match_realms(realms, typed, "exact").select("realm_key")
    pairs = (
        memberships.select("user_id", "realm_key")
        .join(users.select("user_id").distinct(), "user_id", "left_semi")
        .join(qualifying, "realm_key", "left_semi")
        .distinct()
    )
    order = Window.partitionBy("user_id").orderBy(F.col("realm_key").asc())
    return pairs.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k).select(
        "user_id", "realm_key"
    )


def split_capped(memberships: DataFrame, users: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(deleted, next)``: every listed user's grant outside ``kept`` goes, others stay.

    Non-project and group grants of listed users go too; a listed user with no kept
    membership loses all.  Unlisted users lose nothing.  Repeats are kept.
    """
    listed = users.select("user_id").distinct()
    of_listed = memberships.join(listed, "user_id", "left_semi")
    keep_pairs = kept.select("user_id", "realm_key")
    deleted = of_listed.join(keep_pairs, ["user_id", "realm_key"], "left_anti")
    nxt = memberships.join(listed, "user_id", "left_anti").unionByName(
        of_listed.join(keep_pairs, ["user_id", "realm_key"], "left_semi")
    )
    return deleted.select(*memberships.columns), nxt.select(*memberships.columns)
