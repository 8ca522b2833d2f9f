"""Site memberships: rosters, removal with archives, undo and post-removal checks.

Two tables hold membership: ``site_user`` (denormalised, keyed by site_id) and
``realm_rl_gr`` (grants keyed by realm).  Offboarding archives and deletes rows in both;
each next state and its archive derive from the same unchanged input, as a semi join and
an anti join on the same key, so a row is archived exactly when it is removed.

Keys are skewed (one campus-wide realm holds about a tenth of all grants).  Counts are
aggregated before any join where possible, and semi/anti joins on a hot key are either
broadcast by AQE (small id sets) or split by AQE's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteward.functions.realm_match import clean_ids, listed_ids, match_realms

MEMBERSHIP_COLUMNS = ["realm_key", "user_id", "role_key", "active", "provided"]
SITE_USER_COLUMNS = ["site_id", "user_id", "permission"]
ARCHIVE_MAX_LENGTH = 99


def existing_ids(sites: DataFrame, ids: DataFrame) -> DataFrame:
    """Listed ids that are sites."""
    return clean_ids(ids).join(sites.select("site_id"), "site_id", "left_semi")


def member_roster(sites: DataFrame, realms: DataFrame, memberships: DataFrame, roles: DataFrame,
                  users: DataFrame, ids: DataFrame) -> DataFrame:
    """``(site_id, eid, role_name)`` for every grant in a listed site's own realm.

    Inner joins throughout: unmapped users and unknown roles drop out, and group realms are
    not used.  Repeated grant rows repeat.
    """
    site_realms = match_realms(realms, existing_ids(sites, ids), "exact").select("site_id", "realm_key")
    return (
        memberships.select("realm_key", "user_id", "role_key")
        .join(site_realms, "realm_key")
        .join(users.select("user_id", "eid"), "user_id")
        .join(F.broadcast(roles.select("role_key", "role_name")), "role_key")
        .select("site_id", "eid", "role_name")
    )


def roster_archive_rows(roster: DataFrame) -> DataFrame:
    """Roster rows as the roster archive stores them: the login goes in ``user_id``."""
    return roster.select("site_id", F.col("eid").alias("user_id"), "role_name")


def breaks_archive_rules(columns: list[str], max_length: int = ARCHIVE_MAX_LENGTH) -> Column:
    """Whether one of ``columns`` is NULL or too long for the roster archive."""
    bad = F.lit(False)
    for c in columns:
        bad = bad | F.col(c).isNull() | (F.length(c) > max_length)
    return bad


def check_archive_rows(memberships: DataFrame) -> DataFrame:
    """Grant rows that the grant archive's declared rules would reject, with the reason flags.

    Rules: keys and user_id not NULL, user_id at most 99 characters, ``active`` and
    ``provided`` NULL or exactly '0' or '1'.  A NULL key sets no flag but still qualifies.
    """
    def bad_flag(c: str):
        return F.col(c).isNotNull() & ~F.col(c).isin("0", "1")

    flagged = memberships.select(
        *MEMBERSHIP_COLUMNS,
        (F.col("user_id").isNull() | (F.length("user_id") > ARCHIVE_MAX_LENGTH)).alias("bad_user_id"),
        bad_flag("active").alias("bad_active"),
        bad_flag("provided").alias("bad_provided"),
    )
    return flagged.filter(
        F.col("bad_user_id") | F.col("bad_active") | F.col("bad_provided")
        | F.col("realm_key").isNull() | F.col("role_key").isNull()
    )


def split_site_users(site_users: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(removed, kept)`` site_user rows: rows of listed sites, and all others; repeats kept."""
    listed = listed_ids(ids)
    return (
        site_users.join(listed, "site_id", "left_semi"),
        site_users.join(listed, "site_id", "left_anti"),
    )


def offboard_realm_keys(realms: DataFrame, ids: DataFrame, whole_segment: bool = False) -> DataFrame:
    """Keys of the realms an offboarding clears: ``/site/<id>`` and all that begin so; once for each id that matches.

    With ``whole_segment``, a slash or the end must follow the id.
    """
    return match_realms(realms, ids, "prefix", whole_segment).select("realm_key")


def split_memberships(memberships: DataFrame, realm_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(removed, kept)`` grant rows by realm; a row in a realm matched by two ids goes once."""
    return (
        memberships.join(realm_keys, "realm_key", "left_semi"),
        memberships.join(realm_keys, "realm_key", "left_anti"),
    )


def unpublish_sites(sites: DataFrame, ids: DataFrame) -> DataFrame:
    """Next site table: ``published = 0`` for listed sites (NULL included), others unchanged."""
    listed = clean_ids(ids).withColumn("_listed", F.lit(True))
    out = sites.join(listed, "site_id", "left").withColumn(
        "published", F.when(F.col("_listed"), F.lit(0)).otherwise(F.col("published")).cast("int")
    )
    return out.select(*sites.columns)


def null_safe_anti(rows: DataFrame, live: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``rows`` with no equal row in ``live``, comparing every column with NULL = NULL."""
    other = live.select(*[F.col(c).alias(f"_live_{c}") for c in columns])
    cond = None
    for c in columns:
        eq = F.col(c).eqNullSafe(F.col(f"_live_{c}"))
        cond = eq if cond is None else (cond & eq)
    return rows.join(other, cond, "left_anti")


def restore_rows(archive: DataFrame, live: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct archived rows that are not live (the rows an undo inserts)."""
    return null_safe_anti(archive.select(*columns).distinct(), live.select(*columns), columns)


def restore_site_users(live: DataFrame, archive: DataFrame, ids: DataFrame) -> DataFrame:
    """Archived member rows of listed sites that are missing from the live site_user table."""
    archived = archive.select(*SITE_USER_COLUMNS).join(listed_ids(ids), "site_id", "left_semi")
    return restore_rows(archived, live, SITE_USER_COLUMNS)


def restore_realm_members(live: DataFrame, archive: DataFrame, realms: DataFrame, ids: DataFrame,
                          whole_segment: bool = False) -> DataFrame:
    """Archived grants in the listed sites' realms (and sub-realms) that are missing from the live table."""
    keys = offboard_realm_keys(realms, ids, whole_segment)
    archived = archive.select(*MEMBERSHIP_COLUMNS).join(keys, "realm_key", "left_semi")
    return restore_rows(archived, live, MEMBERSHIP_COLUMNS)


def residual_members(site_users: DataFrame, ids: DataFrame) -> DataFrame:
    """Remaining site_user rows per listed site (repeats counted); clean sites give no row."""
    counts = site_users.groupBy("site_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(listed_ids(ids), "site_id", "left_semi")


def residual_grants(memberships: DataFrame, realms: DataFrame, ids: DataFrame,
                    include_subrealms: bool = False) -> DataFrame:
    """Remaining grants per realm whose id, less its first six characters, is a listed id.

    The six characters are not checked to be ``/site/`` and group realms do not match,
    unless ``include_subrealms`` is set, which counts every realm of the prefix rule.
    """
    listed = clean_ids(ids)
    if include_subrealms:
        scoped = match_realms(realms, listed, "prefix").select("site_id", "realm_key")
    else:
        scoped = (
            realms.select("realm_key", F.expr("substring(realm_id, 7)").alias("site_id"))
            .join(listed, "site_id")
        )
    counts = memberships.groupBy("realm_key").agg(F.count(F.lit(1)).alias("n"))
    return scoped.join(counts, "realm_key").select("site_id", "realm_key", "n")


def still_published(sites: DataFrame, ids: DataFrame) -> DataFrame:
    """Listed ids that are sites with ``published = 1`` (NULL is not 1)."""
    return sites.filter(F.col("published") == 1).join(clean_ids(ids), "site_id", "left_semi").select("site_id")


def verification_report(site_users: DataFrame, memberships: DataFrame, sites: DataFrame,
                        realms: DataFrame, ids: DataFrame, include_subrealms: bool = False) -> DataFrame:
    """The three post-offboarding checks as one ``(check, site_id, n)`` result; empty means success."""
    members = residual_members(site_users, ids).select(F.lit("site_user").alias("check"), "site_id", "n")
    grants = residual_grants(memberships, realms, ids, include_subrealms).select(
        F.lit("realm_grants").alias("check"), "site_id", "n"
    )
    published = still_published(sites, ids).select(
        F.lit("published").alias("check"), "site_id", F.lit(1).cast("bigint").alias("n")
    )
    return members.unionByName(grants).unionByName(published)


def offboard_preview_by_site(sites: DataFrame, realms: DataFrame, memberships: DataFrame, roles: DataFrame,
                             users: DataFrame, site_users: DataFrame, ids: DataFrame) -> DataFrame:
    """Per listed site: site_user rows, grants in its prefix realms and roster rows it would archive.

    A grant in a realm matched by two ids counts for both.  Every count is aggregated to one
    row per key before it is joined, so a hot site or realm never crosses the shuffle whole.
    """
    present = existing_ids(sites, ids)
    per_site_users = site_users.groupBy("site_id").agg(F.count(F.lit(1)).alias("site_users"))
    pairs = match_realms(realms, present, "prefix").select("site_id", "realm_key")
    per_realm = memberships.groupBy("realm_key").agg(F.count(F.lit(1)).alias("g"))
    per_site_grants = pairs.join(per_realm, "realm_key").groupBy("site_id").agg(F.sum("g").alias("grants"))
    per_site_roster = (
        member_roster(sites, realms, memberships, roles, users, present)
        .groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("roster"))
    )
    return (
        present.join(per_site_users, "site_id", "left")
        .join(per_site_grants, "site_id", "left")
        .join(per_site_roster, "site_id", "left")
        .select(
            "site_id",
            F.coalesce("site_users", F.lit(0)).cast("bigint").alias("site_users"),
            F.coalesce("grants", F.lit(0)).cast("bigint").alias("grants"),
            F.coalesce("roster", F.lit(0)).cast("bigint").alias("roster"),
        )
    )


def offboard_preview_whole_segment(sites: DataFrame, realms: DataFrame, memberships: DataFrame,
                                   ids: DataFrame) -> DataFrame:
    """Per listed site: the grants in its prefix realms, and in those where its id is a whole path segment.

    Grants are counted per realm before they are joined, so a hot realm crosses the shuffle as partial counts.
    """
    present = existing_ids(sites, ids)
    per_realm = memberships.groupBy("realm_key").agg(F.count(F.lit(1)).alias("n"))
    out = present
    for name, whole in (("grants", False), ("grants_whole", True)):
        pairs = match_realms(realms, present, "prefix", whole_segment=whole).select("site_id", "realm_key")
        counted = pairs.join(per_realm, "realm_key").groupBy("site_id").agg(F.sum("n").alias(name))
        out = out.join(counted, "site_id", "left")
    return out.select("site_id", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("grants", "grants_whole")))
