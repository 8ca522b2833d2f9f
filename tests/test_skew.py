"""Hot keys: one realm and one site hold a third of all rows, broadcasts are off and AQE splits
skewed partitions; results must equal a brute-force computation."""

from __future__ import annotations

import pytest

from siteward.functions import realm_match
from siteward.operators import members, quality, triage
from siteward.plans import offboard
from siteward.sources.tables import SourceTables

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skewed(spark, monkeypatch):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    monkeypatch.setattr(realm_match, "BROADCAST_MAX_IDS", 0)
    # Made-up platform: site "hot" and its realm hold a third of all membership rows.
    sites = [("hot", "Campus", "project", 1)] + [(f"s{i:03d}", f"Site {i}", "project", 1) for i in range(60)]
    realms = [(1000, "/site/hot")] + [(2000 + i, f"/site/s{i:03d}") for i in range(60)] + [
        (3000 + i, f"/site/s{i:03d}/group/g") for i in range(0, 60, 3)
    ]
    users = [(f"u{i}", f"e{i}") for i in range(0, 400, 2)]
    grants = [(1000, f"u{i}", 1, "1", "0") for i in range(1500)]
    grants += [(2000 + (i % 60), f"u{i % 400}", 1, "1", "0") for i in range(2400)]
    grants += [(3000 + 3 * (i % 20), f"u{i % 97}", 1, None, "0") for i in range(600)]
    site_users = [("hot", f"u{i}", 1) for i in range(1500)] + [(f"s{i % 60:03d}", f"u{i % 400}", 1) for i in range(3000)]
    db = SourceTables(spark, "unused").replace(
        site=spark.createDataFrame(sites, "site_id string, title string, type string, published int"),
        realm=spark.createDataFrame(realms, "realm_key bigint, realm_id string"),
        realm_rl_gr=spark.createDataFrame(
            grants, "realm_key bigint, user_id string, role_key bigint, active string, provided string"),
        site_user=spark.createDataFrame(site_users, "site_id string, user_id string, permission bigint"),
        user_id_map=spark.createDataFrame(users, "user_id string, eid string"),
        realm_role=spark.createDataFrame([(1, "access")], "role_key bigint, role_name string"),
    )
    yield db, dict(sites=sites, realms=realms, users=users, grants=grants, site_users=site_users)
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_offboarding_the_hot_site(spark, skewed, work_dir):
    db, raw = skewed
    listed = ["hot", "s001", "s00"]
    ids = spark.createDataFrame([(x,) for x in listed], "site_id string")
    counts = {r.output: r.n for r in offboard.offboard_sites(db, ids, "2017-01-01 00:00:00", work_dir).counts.collect()}
    realm_ids = dict((k, r) for k, r in raw["realms"])
    hit = {k for k, r in realm_ids.items() if any(r.startswith("/site/" + x) for x in listed)}
    assert counts["grants_archived"] == counts["grants_removed"] == sum(1 for g in raw["grants"] if g[0] in hit)
    assert counts["site_user_removed"] == sum(1 for s in raw["site_users"] if s[0] in listed)
    mapped = {u for u, _ in raw["users"]}
    exact = {k for k, r in realm_ids.items() if r in {"/site/" + x for x in listed}}
    assert counts["roster_rows"] == sum(1 for g in raw["grants"] if g[0] in exact and g[1] in mapped)


def test_drift_and_purge_under_skew(spark, skewed):
    db, raw = skewed
    drift = {(r.site_id, r.user_id, r.side) for r in
             quality.site_user_grant_drift(db.site, db.realm, db.realm_rl_gr, db.site_user).collect()}
    site_of = {k: r[len("/site/"):] for k, r in raw["realms"] if r.count("/") == 2}
    grant_pairs = {(site_of[g[0]], g[1]) for g in raw["grants"] if g[0] in site_of}
    member_pairs = {(s, u) for s, u, _ in raw["site_users"]}
    expected = {(s, u, "no_site_user") for s, u in grant_pairs - member_pairs}
    expected |= {(s, u, "no_grant") for s, u in member_pairs - grant_pairs}
    assert drift == expected

    logins = spark.createDataFrame([("e0",), ("e2",), ("nobody",)], "login string")
    deleted, kept = triage.purge_users(db.realm_rl_gr, db.user_id_map, logins)
    assert deleted.count() == sum(1 for g in raw["grants"] if g[1] in {"u0", "u2"})
    assert deleted.count() + kept.count() == len(raw["grants"])


def test_hot_realm_tops_the_sizing_report(spark, skewed):
    db, raw = skewed
    top = quality.largest_realms(db.realm_rl_gr, db.realm, k=3).collect()
    assert top[0].realm_key == 1000 and top[0].grant_rows == 1500
    assert abs(top[0].share - 1500 / len(raw["grants"])) < 1e-6
    est = {r.realm_key: r.members for r in quality.approx_realm_member_counts(db.realm_rl_gr).collect()}
    assert abs(est[1000] - 1500) / 1500 <= 0.05


def test_residual_counts_under_skew(spark, skewed):
    db, raw = skewed
    ids = spark.createDataFrame([("hot",), ("s003",)], "site_id string")
    got = {r.site_id: r.n for r in members.residual_members(db.site_user, ids).collect()}
    assert got == {"hot": 1500, "s003": sum(1 for s in raw["site_users"] if s[0] == "s003")}
