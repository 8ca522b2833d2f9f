"""Membership triage over captured membership-API responses.

Parsing is one narrow projection of regular-expression columns (JVM-side, inside
whole-stage codegen).  The repair lists are distinct sets, and the purge is an anti join on
user_id, so no response or user group ever travels whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteward.functions.probe_text import (
    UNKNOWN_ERROR,
    UNKNOWN_SITE,
    UNKNOWN_USER,
    OK,
    probe_outcome,
    probe_site_id,
    probe_status,
    unknown_login,
)
from siteward.operators.as_of import latest_event


def parse_probe_responses(responses: DataFrame) -> DataFrame:
    """``(probe_id, status, site_id)`` read from each response's trailer line."""
    r = F.col("response")
    return responses.select("probe_id", probe_status(r).alias("status"), probe_site_id(r).alias("site_id"))


def extract_unknown_users(responses: DataFrame) -> DataFrame:
    """``(probe_id, login)``: the unknown login named in the response, NULL when none."""
    return responses.select("probe_id", unknown_login(F.col("response")).alias("login"))


def classify_probes(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(probe_id, site_id, status, outcome, login)``; login only for 'unknown user'.

    ``keep`` names extra input columns to carry along (such as captured_at or response).
    """
    r = F.col("response")
    parsed = responses.select(
        "probe_id", *keep,
        probe_site_id(r).alias("site_id"),
        probe_status(r).alias("status"),
        unknown_login(r).alias("_login"),
    )
    outcome = probe_outcome(F.col("status"), F.col("_login"))
    return parsed.select(
        "probe_id", "site_id", "status",
        outcome.alias("outcome"),
        F.when(outcome == F.lit(UNKNOWN_USER), F.col("_login")).alias("login"),
        *keep,
    )


def sites_to_repair(classified: DataFrame) -> DataFrame:
    """Distinct sites whose listing failed on an unknown user, in binary order; probes that name no site give none."""
    return (
        classified.filter((F.col("outcome") == UNKNOWN_USER) & (F.col("site_id") != ""))
        .select("site_id")
        .distinct()
        .orderBy("site_id")
    )


def users_to_repair(classified: DataFrame) -> DataFrame:
    """Distinct unknown logins to purge, in binary order; case and blanks matter."""
    return (
        classified.filter(F.col("outcome") == UNKNOWN_USER)
        .select("login")
        .distinct()
        .orderBy(F.asc_nulls_last("login"))
    )


def purge_users(memberships: DataFrame, users: DataFrame, logins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(deleted, kept)`` grant rows of users whose eid equals a listed login, in every realm.

    Logins absent from the user map delete nothing.
    """
    ids = users.join(logins.select(F.col("login").alias("eid")).distinct(), "eid", "left_semi").select(
        "user_id"
    ).distinct()
    cols = memberships.columns
    return (
        memberships.join(ids, "user_id", "left_semi").select(*cols),
        memberships.join(ids, "user_id", "left_anti").select(*cols),
    )


def report_rows(classified: DataFrame, responses: DataFrame | None = None) -> DataFrame:
    """``(site_id, status, message)`` per probe, as written to the triage report.

    ``classified`` must carry the ``response`` column (``classify_probes(keep=('response',))``)
    unless ``responses`` is given to join it back on probe_id.
    """
    rows = classified
    if "response" not in classified.columns:
        if responses is None:
            raise ValueError("report_rows needs the response text")
        rows = classified.join(responses.select("probe_id", "response"), "probe_id")
    message = (
        F.when(F.col("outcome") == OK, F.lit(OK))
        .when(F.col("outcome") == UNKNOWN_SITE, F.lit(UNKNOWN_SITE))
        .when(F.col("outcome") == UNKNOWN_USER, F.concat(F.lit(UNKNOWN_USER + ": "), F.col("login")))
        .otherwise(F.concat(F.lit(UNKNOWN_ERROR + ":\t"), F.col("response")))
    )
    return rows.select("site_id", "status", message.alias("message"))


def outcome_counts(classified: DataFrame) -> DataFrame:
    """``(output, n)`` counts of probes in total and per outcome, zero rows included."""
    agg = classified.agg(
        F.count(F.lit(1)).alias("probes"),
        F.count(F.when(F.col("outcome") == OK, 1)).alias("ok"),
        F.count(F.when(F.col("outcome") == UNKNOWN_SITE, 1)).alias("unknown_site"),
        F.count(F.when(F.col("outcome") == UNKNOWN_USER, 1)).alias("unknown_user"),
        F.count(F.when(F.col("outcome") == UNKNOWN_ERROR, 1)).alias("unknown_error"),
    )
    names = ["probes", "ok", "unknown_site", "unknown_user", "unknown_error"]
    stacked = ", ".join(f"'{n}', {n}" for n in names)
    return agg.selectExpr(f"stack({len(names)}, {stacked}) as (output, n)")


def latest_probe_per_site(classified: DataFrame) -> DataFrame:
    """The latest capture per parsed site: greatest captured_at, ties to the greater probe_id.

    ``classified`` must carry ``captured_at``.  The maximum of a struct is a partial
    aggregate, so a site probed very often still costs one row per task in the shuffle.
    """
    latest = (
        classified.filter(F.col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(F.max(F.struct("captured_at", "probe_id", "status", "outcome")).alias("_m"))
    )
    return latest.select(
        "site_id",
        F.col("_m.probe_id").alias("probe_id"),
        F.col("_m.captured_at").alias("captured_at"),
        F.col("_m.status").alias("status"),
        F.col("_m.outcome").alias("outcome"),
    )


def failure_periods(classified: DataFrame) -> DataFrame:
    """Per site, each longest run of failed probes without an ok one between them.

    ``classified`` must carry ``captured_at``.  Probes are ordered by it, then by probe_id; those that name no site are
    left out.  Failures belong together if they follow the same ok probe, and the next ok probe ends their period:
    ``recovered_at`` is NULL until there is one.
    """
    order = ["captured_at", "probe_id"]
    probes = classified.where(F.col("site_id") != "").select("site_id", *order, "outcome")
    passed = probes.where(F.col("outcome") == OK).select("site_id", *order)
    failed = probes.where(F.col("outcome") != OK).select("site_id", *order)
    periods = latest_event(failed, passed, "site_id", *order).groupBy("site_id", "event").agg(
        F.min(F.struct(*order)).alias("first"), F.max("captured_at").alias("last_failed_at"), F.count(F.lit(1)).alias("failures")
    )
    # The ok probe that ends a period is the one whose own predecessor began it.
    ends = latest_event(passed, passed, "site_id", *order, equal=False).select(
        F.col("site_id").alias("_site"), F.col("event").alias("_event"), F.col("captured_at").alias("recovered_at")
    )
    same = (F.col("site_id") == F.col("_site")) & F.col("event").eqNullSafe(F.col("_event"))
    return periods.join(ends, same, "left").select(
        "site_id", F.col("first.probe_id").alias("first_probe_id"), F.col("first.captured_at").alias("started_at"),
        "last_failed_at", "failures", "recovered_at",
    )


def explain_failures(failures: DataFrame, classified: DataFrame) -> DataFrame:
    """For each (site_id, started_at) of ``failures``, what the site's latest probe up to then had shown.

    ``classified`` must carry ``captured_at``.  Without such a probe, its columns are NULL.
    """
    probes = classified.select("site_id", F.col("captured_at").alias("started_at"), "probe_id", "outcome", "login")
    found = latest_event(failures.select("site_id", "started_at"), probes, "site_id", "started_at", "probe_id")
    return found.select("site_id", "started_at", "event.probe_id", F.col("event.started_at").alias("captured_at"),
                        "event.outcome", "event.login")
