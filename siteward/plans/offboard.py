"""Offboarding: archive and remove the members of listed sites, unpublish them, verify, undo.

Layout of one offboarding job's state folder::

    batches/                 (site_id, batch): the listed ids, numbered in site_id order
    realm_batches/           (realm_key, batch): each matched realm, owned by its first batch
    archive/<table>/         archived rows (site_user, realm_rl_gr, roster), a folder for each
                             range of batches, partitioned by batch
    action_log/              DELETE_MEMBERS rows; a batch is done once all its ids are logged
    next/<table>             next site_user, realm_rl_gr and site tables

Every write goes to a folder of its own.  Only folders with Spark's ``_SUCCESS`` marker count, so
what a stopped run left unfinished is ignored and written anew.  A restart skips the ranges that
are archived already and logs only ids that the log lacks, so no archive or log row is
duplicated.  Because every realm belongs to exactly one batch, a grant in a realm matched by
ids of two batches is archived once, as it would be by a single pass.

Roster rows break the archive's rules when a value is NULL or longer than 99 characters;
they are archived with ``rejected`` set rather than dropped.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteward.functions.realm_match import clean_ids, match_realms
from siteward.operators.members import (
    MEMBERSHIP_COLUMNS,
    SITE_USER_COLUMNS,
    breaks_archive_rules,
    member_roster,
    offboard_preview_by_site,
    restore_realm_members,
    restore_site_users,
    roster_archive_rows,
    split_memberships,
    split_site_users,
    unpublish_sites,
    verification_report,
)
from siteward.operators.scope import action_log_rows
from siteward.plans.common import WorkflowResult, count_row, difference_row, stack_counts
from siteward.policy import DELETE_MEMBERS, UNDELETE_MEMBERS
from siteward.session import parse_run_time, run_time
from siteward.sources.schemas import ACTION_LOG, ARCHIVE_REALM_RL_GR, ARCHIVE_ROSTER, ARCHIVE_SITE_USER
from siteward.sources.sinks import append_rows, empty_frame, finished_writes, read_or_empty, write_new

ROSTER_COLUMNS = ["site_id", "user_id", "role_name"]
ARCHIVE_SCHEMAS = {
    "site_user": ARCHIVE_SITE_USER,
    "realm_rl_gr": ARCHIVE_REALM_RL_GR,
    "roster": ARCHIVE_ROSTER,
}


@dataclass(frozen=True)
class OffboardState:
    root: str

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def realm_batches(self) -> str:
        return f"{self.root}/realm_batches"

    @property
    def log(self) -> str:
        return f"{self.root}/action_log"

    def archive(self, table: str) -> str:
        return f"{self.root}/archive/{table}"

    def next(self, table: str) -> str:
        return f"{self.root}/next/{table}"


def _write_once(df: DataFrame, path: str) -> tuple[DataFrame, str]:
    """Write ``df`` under ``path`` unless a finished write is there; also returns that write's folder."""
    spark = df.sparkSession
    finished = finished_writes(spark, f"{path}/attempt-*")
    if not finished:
        finished = [f"{path}/attempt-{uuid.uuid4().hex}"]
        df.write.mode("errorifexists").parquet(finished[0])
    return spark.read.schema(df.schema).parquet(finished[0]), finished[0]


def rank_in_order(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``_rank``: the 0-based position of each row in ``column`` order.

    Rows are range-partitioned (into the session's shuffle partition count unless given) and
    numbered within their partition; partition offsets come from one count per partition.
    No step gathers the rows into a single task.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(partitions, column).withColumn("_pid", F.spark_partition_id())
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(column)) - 1)
    sizes = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return local.join(F.broadcast(offsets), "_pid").withColumn("_rank", F.col("_offset") + F.col("_local")).drop(
        "_pid", "_local", "_offset"
    )


def assign_batches(ids: DataFrame, batch_size: int | None) -> DataFrame:
    """``(site_id, batch)``: distinct non-blank ids, numbered in batches of ``batch_size`` in id order."""
    listed = clean_ids(ids)
    if batch_size is None:
        return listed.withColumn("batch", F.lit(0))
    return rank_in_order(listed, "site_id").select(
        "site_id", F.floor(F.col("_rank") / F.lit(batch_size)).cast("int").alias("batch")
    )


def assign_realm_batches(realms: DataFrame, batches: DataFrame, whole_segment: bool = False) -> DataFrame:
    """``(realm_key, batch)``: each realm of the prefix rule, owned by the first batch matching it."""
    pairs = match_realms(realms, batches.select("site_id"), "prefix", whole_segment).select("site_id", "realm_key")
    return pairs.join(batches, "site_id").groupBy("realm_key").agg(F.min("batch").alias("batch"))


def logged_ids(spark: SparkSession, log_path: str, action: str, ts: datetime) -> DataFrame:
    """The ids in the log for this run's action and run time, one row for each log row."""
    log = read_or_empty(spark, log_path, ACTION_LOG)
    return log.filter((F.col("action_taken") == action) & (F.col("action_time") == run_time(ts))).select("site_id")


def read_archive(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All finished batches of one archive table (declared columns only)."""
    schema = ARCHIVE_SCHEMAS[table]
    finished = finished_writes(spark, f"{path}/batches-*")
    rows = empty_frame(spark, schema)
    for folder in finished:
        rows = rows.unionByName(spark.read.schema(schema).parquet(folder).select(*schema.fieldNames()))
    return rows


def _archive(rows: DataFrame, path: str, last: int) -> None:
    """Write the rows of all batches up to ``last`` that no finished write holds yet."""
    ranges = [re.search(r"/batches-(\d+)-(\d+)-", p) for p in finished_writes(rows.sparkSession, f"{path}/batches-*")]
    first = max([0, *(int(r[2]) + 1 for r in ranges if r)])
    if first <= last:
        chosen = rows.filter(F.col("batch").between(first, last))
        chosen.write.partitionBy("batch").parquet(f"{path}/batches-{first}-{last}-{uuid.uuid4().hex}")


def _offboard_batches(db, state: OffboardState, batches: DataFrame, realm_batches: DataFrame, last: int,
                      when: datetime) -> None:
    """Archive and log what is open of the batches up to ``last``, with one write for each table."""
    chosen = batches.filter(F.col("batch") <= last)
    _archive(db.site_user.select(*SITE_USER_COLUMNS).join(batches, "site_id"), state.archive("site_user"), last)
    _archive(db.realm_rl_gr.select(*MEMBERSHIP_COLUMNS).join(realm_batches, "realm_key"),
             state.archive("realm_rl_gr"), last)
    roster = roster_archive_rows(member_roster(
        db.site, db.realm, db.realm_rl_gr, db.realm_role, db.user_id_map, chosen.select("site_id")
    )).select(*ROSTER_COLUMNS)
    roster = roster.withColumn("rejected", breaks_archive_rules(ROSTER_COLUMNS)).join(batches, "site_id")
    _archive(roster, state.archive("roster"), last)

    logged = logged_ids(batches.sparkSession, state.log, DELETE_MEMBERS, when)
    missing = chosen.select("site_id").join(logged, "site_id", "left_anti")
    append_rows(action_log_rows(missing, DELETE_MEMBERS, when), state.log)


def offboard_sites(db, ids: DataFrame, ts: datetime | str, state_root: str, batch_size: int | None = None,
                   max_batches: int | None = None, whole_segment: bool = False) -> WorkflowResult:
    """Log, archive and remove listed sites' members and membership grants, then unpublish them.

    ``ids`` is any DataFrame with a ``site_id`` column (a table or :func:`read_id_list`).
    Removed site_user rows are those of listed ids; removed grants are those in realms
    ``/site/<id>...`` (the prefix rule, sub-realms included).  The roster (exact site realm,
    known users and roles only) is archived for people to read; sub-realm and unmapped
    members have no roster row but are archived and removed.

    The prefix rule has no end boundary: ``s1`` also clears ``/site/s10``.  ``whole_segment=True`` asks for a slash or the
    end after the id, as the whole-segment preview counts.  A resumed job keeps the rule that it began with, and an
    undo must be given the same one.

    With ``batch_size`` the ids are numbered in site_id order in batches of that size;
    ``max_batches`` stops after that many batches.  A later call with the same state folder
    and run time resumes, also after a call that was interrupted.  Counts: log_rows, roster_rows,
    site_user_archived, site_user_removed, grants_archived, grants_removed, sites_unpublished.
    Until every batch is done, the counts cover the finished batches and the removal counts are
    left out.
    """
    spark = db.site.sparkSession
    when = parse_run_time(ts)
    state = OffboardState(state_root.rstrip("/"))

    batches, _ = _write_once(assign_batches(ids, batch_size), state.batches)
    realm_batches, _ = _write_once(assign_realm_batches(db.realm, batches, whole_segment), state.realm_batches)

    pending = batches.join(logged_ids(spark, state.log, DELETE_MEMBERS, when), "site_id", "left_anti").agg(
        F.min("batch").alias("first"), F.max("batch").alias("last")
    ).first()
    finished = True
    if pending["first"] is not None:
        last = pending["last"] if max_batches is None else min(pending["last"], pending["first"] + max_batches - 1)
        finished = last == pending["last"]
        _offboard_batches(db, state, batches, realm_batches, last, when)

    paths = {"state": state.root, "action_log": state.log}
    rows = [
        count_row("log_rows", logged_ids(spark, state.log, DELETE_MEMBERS, when)),
        count_row("roster_rows", read_archive(spark, state.archive("roster"), "roster")),
        count_row("site_user_archived", read_archive(spark, state.archive("site_user"), "site_user")),
        count_row("grants_archived", read_archive(spark, state.archive("realm_rl_gr"), "realm_rl_gr")),
    ]
    if finished:
        all_ids = batches.select("site_id")
        _, kept_users = split_site_users(db.site_user, all_ids)
        _, kept_grants = split_memberships(db.realm_rl_gr, realm_batches.select("realm_key"))
        next_users, paths["site_user"] = _write_once(kept_users, state.next("site_user"))
        next_grants, paths["realm_rl_gr"] = _write_once(kept_grants, state.next("realm_rl_gr"))
        _, paths["site"] = _write_once(unpublish_sites(db.site, all_ids), state.next("site"))
        rows += [
            difference_row("site_user_removed", db.site_user, next_users),
            difference_row("grants_removed", db.realm_rl_gr, next_grants),
            count_row("sites_unpublished", db.site.join(batches.select("site_id"), "site_id", "left_semi")),
        ]
    return WorkflowResult(stack_counts(rows), paths)


def undo_offboarding(db, archive_root: str, ids: DataFrame, ts: datetime | str, out_root: str,
                     log_path: str | None = None, whole_segment: bool = False) -> WorkflowResult:
    """Log and restore the archived members and grants of listed sites.

    ``db`` holds the live tables (after offboarding); ``archive_root`` is the offboarding's
    state folder.  Only rows missing from the live tables are inserted, compared on all
    columns with NULL equal to NULL, so a second undo restores nothing and only logs again.
    ``whole_segment`` is the rule that the offboarding used.
    Sites stay unpublished and the archives are left as they are.  Counts: log_rows,
    site_user_restored, grants_restored, sites_republished (always 0).
    """
    spark = db.site.sparkSession
    when = parse_run_time(ts)
    out = out_root.rstrip("/")
    archives = OffboardState(archive_root.rstrip("/"))
    log_path = log_path or f"{out}/action_log"

    user_archive = read_archive(spark, archives.archive("site_user"), "site_user")
    grant_archive = read_archive(spark, archives.archive("realm_rl_gr"), "realm_rl_gr")
    restored_users = write_new(restore_site_users(db.site_user, user_archive, ids), f"{out}/restored_site_user")
    restored_grants = write_new(
        restore_realm_members(db.realm_rl_gr, grant_archive, db.realm, ids, whole_segment), f"{out}/restored_realm_rl_gr"
    )
    logged = action_log_rows(ids, UNDELETE_MEMBERS, when)
    append_rows(logged, log_path)
    write_new(db.site_user.select(*SITE_USER_COLUMNS).unionByName(restored_users), f"{out}/next/site_user")
    write_new(db.realm_rl_gr.select(*MEMBERSHIP_COLUMNS).unionByName(restored_grants), f"{out}/next/realm_rl_gr")
    counts = stack_counts([
        count_row("log_rows", logged),
        count_row("site_user_restored", restored_users),
        count_row("grants_restored", restored_grants),
        count_row("sites_republished", db.site.filter(F.lit(False))),
    ])
    return WorkflowResult(counts, {
        "action_log": log_path, "site_user": f"{out}/next/site_user", "realm_rl_gr": f"{out}/next/realm_rl_gr",
    })


class NotRetired(RuntimeError):
    """Members, grants or a published flag were left after sites were retired."""


def retired_sites(sites: DataFrame, requests: DataFrame, migrations: DataFrame) -> DataFrame:
    """``(site_id, migration_id)``: existing sites flagged for deletion whose latest migration completed.

    ``migrations`` has the columns site_id, migrated_at, migration_id and completed, a row for each attempt.
    """
    latest = migrations.groupBy("site_id").agg(F.max(F.struct("migrated_at", "migration_id", "completed")).alias("last"))
    flagged = sites.select("site_id").join(requests.select("site_id"), "site_id", "left_semi")
    return flagged.join(latest.where("last.completed"), "site_id").select("site_id", "last.migration_id")


def retire_migrated_sites(db, requests: DataFrame, migrations: DataFrame, ts: datetime | str,
                          out_root: str) -> WorkflowResult:
    """Offboard every flagged site whose latest migration completed, and check that nothing is left.

    ``counts`` has a row for each retired site: migration_id and what it had before: site_users, grants in realms
    that begin with its path, and roster rows.  A second run lists the same sites with 0 everywhere.
    """
    out = out_root.rstrip("/")
    retired = write_new(retired_sites(db.site, requests, migrations), f"{out}/retired")
    preview = offboard_preview_by_site(db.site, db.realm, db.realm_rl_gr, db.realm_role, db.user_id_map, db.site_user, retired)
    report = write_new(retired.join(preview, "site_id"), f"{out}/report")
    done = offboard_sites(db, retired, ts, f"{out}/offboard")
    after = db.with_paths(**{name: done.paths[name] for name in ("site_user", "realm_rl_gr", "site")})
    left = verification_report(after.site_user, after.realm_rl_gr, after.site, after.realm, retired, include_subrealms=True)
    if not left.isEmpty():
        raise NotRetired(f"retired sites still have members, grants or a published flag; see {out}/offboard")
    return WorkflowResult(report, done.paths)
