"""Permission grants: selecting, revoking, restoring and checking ``(realm, role, function)`` triples.

A permission grant lets role ``role_key`` use permission ``function_key`` in realm
``realm_key``.  A freeze selects the grants whose three keys are all in scope -- policy role,
policy permission, matched realm -- and deletes every copy of them; a thaw re-inserts the
in-scope grants of a snapshot that the live table lacks.

Plans: the role and permission key sets come from fixed-size dictionaries and are broadcast,
so those two semi joins never shuffle the grant table.  The realm key set grows with the
data; it is left to AQE, which broadcasts it when its measured size is small and otherwise
runs a sort-merge semi join, splitting a hot realm's partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteward.functions.realm_match import match_realms, matched_realm_keys
from siteward.operators.scope import function_keys, role_keys
from siteward.policy import FreezePolicy

KEYS = ["realm_key", "role_key", "function_key"]


def matching_grants(grants: DataFrame, roles: DataFrame, functions: DataFrame, realm_keys: DataFrame) -> DataFrame:
    """Distinct grant triples whose role, permission and realm keys are all in scope.

    Repeated grant rows give one triple; grants with unknown keys never match.
    """
    role_set = F.broadcast(roles.select("role_key").distinct())
    function_set = F.broadcast(functions.select("function_key").distinct())
    return (
        grants.select(*KEYS)
        .join(role_set, "role_key", "left_semi")
        .join(function_set, "function_key", "left_semi")
        .join(realm_keys.select("realm_key"), "realm_key", "left_semi")
        .distinct()
        .select(*KEYS)
    )


def freeze_selection(
    grants: DataFrame,
    realms: DataFrame,
    roles: DataFrame,
    functions: DataFrame,
    ids: DataFrame,
    policy: FreezePolicy,
    mode: str,
    whole_segment: bool = False,
) -> DataFrame:
    """The grants a freeze of ``ids`` removes: policy roles and permissions in matched realms.

    Batch freezes match realms containing a target id (``contains``); list-mode freezes
    match ``/`` followed by a listed id (``segment``).  A realm matching several ids counts once.
    """
    pairs = match_realms(realms, ids, mode, whole_segment)
    return matching_grants(
        grants,
        role_keys(roles, policy.roles),
        function_keys(functions, policy.functions),
        matched_realm_keys(pairs),
    )


def _bigint_array(values) -> Column:
    """A literal ``array<bigint>`` built from one SQL expression (one call, whatever its length)."""
    return F.expr("array(" + ", ".join(f"{int(v)}L" for v in values) + ")") if values else F.array().cast("array<bigint>")


def grant_scope(realm_keys: DataFrame, roles: DataFrame, functions: DataFrame, grants: DataFrame) -> DataFrame:
    """Every in-scope (realm, role, permission) combination, with ``granted`` telling whether it exists.

    The role and permission keys come from the fixed dictionaries and are attached to each
    realm as two literal arrays, exploded one after the other, so no join between the realm
    set and the pairs is needed.
    """
    keys = policy_keys(roles, functions)
    realms = realm_keys.select("realm_key").distinct()
    scope = (
        realms.select("realm_key", F.explode(_bigint_array(keys.roles)).alias("role_key"))
        .select("realm_key", "role_key", F.explode(_bigint_array(keys.functions)).alias("function_key"))
    )
    present = matching_grants(grants, roles, functions, realms).withColumn("_granted", F.lit(True))
    return scope.join(present, KEYS, "left").select(
        *KEYS, F.coalesce(F.col("_granted"), F.lit(False)).alias("granted")
    )


@dataclass(frozen=True)
class PolicyKeys:
    """The role and permission keys a policy covers, read once from the fixed dictionaries."""

    roles: tuple[int, ...]
    functions: tuple[int, ...]

    def condition(self) -> Column:
        """The row's role and permission keys are both policy keys (NULL when a key is NULL).

        Written as one SQL expression, so a long key list costs one call to build.  An empty
        list means no row is in the policy.
        """
        if not self.roles or not self.functions:
            return F.lit(False)
        return F.expr(
            f"role_key IN ({', '.join(f'{int(k)}L' for k in self.roles)}) "
            f"AND function_key IN ({', '.join(f'{int(k)}L' for k in self.functions)})"
        )


def policy_keys(roles: DataFrame, functions: DataFrame) -> PolicyKeys:
    """Both key lists in one small job (two result rows).

    The inputs are what a caller's name lists select from the dictionaries, so those bound both.
    """
    tagged = roles.select(F.lit("r").alias("_kind"), F.col("role_key").alias("_key")).unionByName(
        functions.select(F.lit("f").alias("_kind"), F.col("function_key").alias("_key"))
    )
    rows = {r["_kind"]: r["_keys"] for r in tagged.groupBy("_kind").agg(F.collect_set("_key").alias("_keys")).collect()}
    role_list = sorted(k for k in rows.get("r", []) if k is not None)
    function_list = sorted(k for k in rows.get("f", []) if k is not None)
    return PolicyKeys(tuple(role_list), tuple(function_list))


def _policy_split(grants: DataFrame, keys: PolicyKeys) -> tuple[DataFrame, DataFrame]:
    """``(inside, outside)``: rows whose role and permission are both in the policy, and the rest.

    Plain ``IN`` filters over the dictionaries' key lists: they run map-side, reach the Parquet
    scan as pushed filters, and keep a later join on the inside slice from being moved below them.
    """
    inside = keys.condition()
    outside = ~inside | F.col("role_key").isNull() | F.col("function_key").isNull()
    return grants.filter(inside), grants.filter(outside)


def revoke_grants(grants: DataFrame, selected: DataFrame, keys: PolicyKeys | None = None) -> DataFrame:
    """Next state of the grant table: every row whose triple is not selected, repeats kept.

    When the policy's keys are given (every selected triple carries a policy role and
    permission), rows outside the policy pass through without a join, and only the in-policy
    slice is anti-joined with the selection, so most of the table never crosses a shuffle.
    """
    chosen = selected.select(*KEYS)
    if keys is None:
        return grants.join(chosen, KEYS, "left_anti")
    inside, outside = _policy_split(grants, keys)
    return outside.unionByName(inside.join(chosen, KEYS, "left_anti"))


def removed_grants(grants: DataFrame, selected: DataFrame, keys: PolicyKeys | None = None) -> DataFrame:
    """The rows a revoke deletes: all copies of each selected triple (in-policy rows only, if given)."""
    chosen = selected.select(*KEYS)
    if keys is None:
        return grants.join(chosen, KEYS, "left_semi")
    inside, _ = _policy_split(grants, keys)
    return inside.join(chosen, KEYS, "left_semi")


def restore_grants(live: DataFrame, snapshot: DataFrame, roles: DataFrame, functions: DataFrame,
                   realm_keys: DataFrame) -> DataFrame:
    """Rows a thaw inserts: distinct in-scope snapshot triples that the live table lacks.

    Restoring twice inserts nothing the second time.  Only the live rows that are in scope
    themselves can equal a preview triple, so the live table is narrowed by the same broadcast
    and realm semi joins before the anti join.
    """
    preview = matching_grants(snapshot, roles, functions, realm_keys)
    live_in_scope = matching_grants(live, roles, functions, realm_keys)
    return preview.join(live_in_scope, KEYS, "left_anti")


def permission_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts of the grant table before and after a change, as ``(stage, n)``."""
    return count_rows("before", before).unionByName(count_rows("after", after)).withColumnRenamed("output", "stage")


def count_rows(name: str, df: DataFrame, column: str = "output") -> DataFrame:
    """One ``(name, n)`` row holding the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias(column), "n")


def freeze_preview_by_site(targets: DataFrame, pairs: DataFrame, selected: DataFrame) -> DataFrame:
    """Per target site: matched realms and selected grants in them (0 and 0 when none).

    A realm or grant matching several targets counts for each.  Grants are counted per realm
    before the join, so the shuffle carries one row per realm, not one per grant.
    """
    per_realm = selected.groupBy("realm_key").agg(F.count(F.lit(1)).alias("grants"))
    per_site = (
        pairs.select("site_id", "realm_key")
        .join(per_realm, "realm_key", "left")
        .groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("realms"), F.sum("grants").alias("grants"))
    )
    return targets.select("site_id").join(per_site, "site_id", "left").select(
        "site_id",
        F.coalesce(F.col("realms"), F.lit(0)).cast("bigint").alias("realms"),
        F.coalesce(F.col("grants"), F.lit(0)).cast("bigint").alias("grants"),
    )


def grant_set_diff(original: DataFrame, final: DataFrame) -> DataFrame:
    """Distinct triples present in exactly one table: ``lost`` (only original) or ``gained``."""
    before = original.select(*KEYS).distinct().withColumn("_before", F.lit(True))
    after = final.select(*KEYS).distinct().withColumn("_after", F.lit(True))
    return (
        before.join(after, KEYS, "full_outer")
        .filter(F.col("_before").isNull() | F.col("_after").isNull())
        .select(*KEYS, F.when(F.col("_after").isNull(), F.lit("lost")).otherwise(F.lit("gained")).alias("side"))
    )


def repeated_grant_rows(grants: DataFrame) -> DataFrame:
    """Triples stored more than once, with their number of copies."""
    return (
        grants.groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def dangling_grants(grants: DataFrame, realms: DataFrame, roles: DataFrame, functions: DataFrame) -> DataFrame:
    """Grant rows (repeats kept) whose realm, role or permission key has no dictionary row."""
    realm_set = realms.select("realm_key", F.lit(True).alias("_realm"))
    role_set = F.broadcast(roles.select("role_key", F.lit(True).alias("_role")))
    function_set = F.broadcast(functions.select("function_key", F.lit(True).alias("_function")))
    flagged = (
        grants.select(*KEYS)
        .join(role_set, "role_key", "left")
        .join(function_set, "function_key", "left")
        .join(realm_set, "realm_key", "left")
        .select(
            *KEYS,
            F.col("_realm").isNull().alias("no_realm"),
            F.col("_role").isNull().alias("no_role"),
            F.col("_function").isNull().alias("no_function"),
        )
    )
    return flagged.filter(F.col("no_realm") | F.col("no_role") | F.col("no_function"))


def exempt_sites_hit(realms: DataFrame, exempt: DataFrame, selected: DataFrame) -> DataFrame:
    """Exempt sites whose realms still lose grants in a freeze, with the grants each realm loses.

    A realm id contains an exempt id and is in the freeze scope because it also contains a
    target id (matching has no end boundary).  ``selected`` is the freeze selection.
    """
    per_realm = selected.groupBy("realm_key").agg(F.count(F.lit(1)).alias("grants"))
    return (
        match_realms(realms, exempt, "contains")
        .join(per_realm, "realm_key")
        .select("site_id", "realm_key", "realm_id", F.col("grants").cast("bigint").alias("grants"))
    )


SITE_TEMPLATE = "!site.template"


def template_drift(sites: DataFrame, realms: DataFrame, grants: DataFrame, types) -> DataFrame:
    """Grants of each site's own realm that differ from its type's template realm.

    A site of type T is compared with ``!site.template.T`` when that realm exists, else with
    ``!site.template``.  One row per differing (site, role, permission): ``side`` is
    ``missing`` (the template grants it, the site realm does not) or ``extra`` (the reverse).
    Compared as sets, so repeated grant rows do not count.

    Only the templates of the given types and the generic one are used.  Their distinct grants are
    at most one for each of these templates, roles and permissions, so they are broadcast.  Each site realm's expected set is then as large as its template, and the
    comparison is one full outer join on the grant triple.
    """
    types = list(types)
    typed = sites.filter(F.col("type").isin(types)).select("site_id", "type")
    own = match_realms(realms, typed, "exact").select("site_id", "realm_key").join(typed, "site_id")
    names = [SITE_TEMPLATE, *(f"{SITE_TEMPLATE}.{t}" for t in types)]
    templates = realms.filter(F.col("realm_id").isin(names)).select(
        F.col("realm_key").alias("_template_key"), F.col("realm_id").alias("_template_id")
    )
    # The generic template is one realm (realm ids are unique): read its key as a scalar.
    generic = [r["_template_key"] for r in templates.filter(F.col("_template_id") == SITE_TEMPLATE).limit(2).collect()]
    fallback = F.lit(generic[0]).cast("bigint") if generic else F.lit(None).cast("bigint")
    chosen = (
        own.withColumn("_typed", F.concat(F.lit(SITE_TEMPLATE + "."), F.col("type")))
        .join(F.broadcast(templates.withColumnRenamed("_template_id", "_typed")), "_typed", "left")
        .select("site_id", "realm_key", F.coalesce("_template_key", fallback).alias("_template_key"))
        .filter(F.col("_template_key").isNotNull())
    )
    template_grants = (
        grants.select(F.col("realm_key").alias("_template_key"), "role_key", "function_key")
        .join(F.broadcast(templates.select("_template_key")), "_template_key", "left_semi")
        .distinct()
    )
    expected = chosen.join(F.broadcast(template_grants), "_template_key").select(
        "site_id", "realm_key", "role_key", "function_key", F.lit(True).alias("_expected")
    )
    actual = (
        grants.select(*KEYS)
        .join(chosen.select("realm_key", "site_id"), "realm_key")
        .distinct()
        .withColumn("_actual", F.lit(True))
    )
    return (
        expected.join(actual, ["site_id", *KEYS], "full_outer")
        .filter(F.col("_expected").isNull() | F.col("_actual").isNull())
        .select(
            "site_id", *KEYS,
            F.when(F.col("_actual").isNull(), F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        )
    )


def template_drift_summary(sites: DataFrame, drift: DataFrame) -> DataFrame:
    """Per site type, role, permission and side, how many sites drift from their template.

    Each site has one own realm, so a drift row stands for one site; the count is a partial
    aggregate over the (small) drift rows.
    """
    return (
        drift.join(sites.select("site_id", "type"), "site_id")
        .groupBy("type", "role_key", "function_key", "side")
        .agg(F.count(F.lit(1)).alias("sites"))
    )
