"""Data-quality and sizing checks over the access-control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteward.functions.realm_match import SITE_REALM_PREFIX, match_realms
from siteward.operators.reports import site_member_count

# Relative standard deviation of the distinct-count sketch (HyperLogLog++): about 1.6%
# error per estimate, with 4096 registers per realm in the aggregation buffer.
MEMBER_SKETCH_BITS = 12
# percentile_approx accuracy: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def site_user_grant_drift(sites: DataFrame, realms: DataFrame, memberships: DataFrame,
                          site_users: DataFrame) -> DataFrame:
    """(site_id, user_id) pairs present in only one of site_user and the site-realm grants.

    ``side`` is ``no_site_user`` for a grant without a site_user row and ``no_grant`` for
    the reverse.  Both sides are reduced to distinct pairs before the one full outer join.
    """
    site_realms = match_realms(realms, sites.select("site_id"), "exact").select("realm_key", "site_id")
    grant_pairs = (
        memberships.select("realm_key", "user_id").distinct()
        .join(site_realms, "realm_key")
        .select("site_id", "user_id")
        .distinct()
        .withColumn("_grant", F.lit(True))
    )
    member_pairs = site_users.select("site_id", "user_id").distinct().withColumn("_member", F.lit(True))
    return (
        grant_pairs.join(member_pairs, ["site_id", "user_id"], "full_outer")
        .filter(F.col("_grant").isNull() | F.col("_member").isNull())
        .select(
            "site_id", "user_id",
            F.when(F.col("_member").isNull(), F.lit("no_site_user")).otherwise(F.lit("no_grant")).alias("side"),
        )
    )


def orphan_site_realms(realms: DataFrame, sites: DataFrame) -> DataFrame:
    """Realms ``/site/<part>...`` whose site part (up to the next ``/``) is no site id."""
    part = F.substring_index(F.expr(f"substring(realm_id, {len(SITE_REALM_PREFIX) + 1})"), "/", 1)
    return (
        realms.filter(F.col("realm_id").startswith(SITE_REALM_PREFIX))
        .select("realm_key", "realm_id", part.alias("site_part"))
        .join(sites.select(F.col("site_id").alias("site_part")), "site_part", "left_anti")
        .select("realm_key", "realm_id", "site_part")
    )


def approx_realm_member_counts(memberships: DataFrame, sketch_bits: int = MEMBER_SKETCH_BITS) -> DataFrame:
    """Estimated distinct members per realm, from a mergeable HyperLogLog sketch.

    Small sets are counted exactly; the error for large ones stays within some 2%.

    The sketch is aggregated map-side, so the hot campus-wide realm costs one sketch per
    task rather than its rows crossing the shuffle.
    """
    return memberships.groupBy("realm_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).cast("double").alias("members")
    )


def approx_member_count_quantiles(sites: DataFrame, site_users: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of member counts per site type.

    Sites without site_user rows count 0.  ``percentile_approx`` returns values that occur in
    the data, within ``1/accuracy`` of the exact rank.
    """
    counts = (
        sites.filter(F.col("type").isNotNull()).select("site_id", "type")
        .join(site_member_count(site_users), "site_id", "left")
        .select("type", F.coalesce(F.col("member_count"), F.lit(0)).alias("member_count"))
    )
    q = F.percentile_approx("member_count", [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy("type").agg(q.alias("_q")).select(
        "type",
        F.col("_q")[0].cast("double").alias("q50"),
        F.col("_q")[1].cast("double").alias("q90"),
        F.col("_q")[2].cast("double").alias("q99"),
    )


def largest_realms(memberships: DataFrame, realms: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` realms holding the most membership-grant rows, for sizing and skew reports.

    Per realm: grant rows (repeats counted), distinct members, and the realm's share of all
    grant rows.  Ties go to the lower realm key.  The per-realm counts are partial aggregates,
    the top ``k`` is taken per task before the final merge, and the table's total row count
    is one scalar computed up front.
    """
    total = memberships.count()
    per_realm = memberships.groupBy("realm_key").agg(
        F.count(F.lit(1)).alias("grant_rows"), F.count_distinct("user_id").alias("members")
    )
    top = per_realm.orderBy(F.desc("grant_rows"), F.asc("realm_key")).limit(k)
    return (
        top.join(realms.select("realm_key", "realm_id"), "realm_key", "left")
        .select(
            "realm_key", "realm_id", "grant_rows", "members",
            F.round(F.col("grant_rows") / F.lit(max(total, 1)), 6).alias("share"),
        )
        .orderBy(F.desc("grant_rows"), F.asc("realm_key"))
    )
