"""Similar sites against all pairs of sites."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from siteward.operators.shared_members import similar_sites

SCHEMA = "site_id string, user_id string"


def _expected(rows, percent=80, least=5):
    sets = defaultdict(set)
    for site, user in rows:
        if site is not None and user is not None:
            sets[site].add(user)
    firsts = {}
    for site in sorted(sets):
        if len(sets[site]) >= least:
            firsts.setdefault(frozenset(sets[site]), []).append(site)
    found = {(same[0], site, len(users), len(users), len(users)) for users, same in firsts.items() for site in same[1:]}
    for (a, in_a), (b, in_b) in combinations(sorted((same[0], users) for users, same in firsts.items()), 2):
        if len(in_a & in_b) * 100 >= percent * len(in_a | in_b):
            found.add((a, b, len(in_a), len(in_b), len(in_a & in_b)))
    return found


def test_finds_nearly_all_pairs_and_no_others(spark, work_dir):
    rng = random.Random(5)
    users = [f"u{i}" for i in range(3000)]
    rows = []
    for i in range(150):
        members = rng.sample(users, rng.randrange(3, 60))
        rows += [(f"s{i}", u) for u in members]
        rows += [(f"t{i}", u) for u in members if rng.random() < 0.9]
        rows += [(f"v{i}", u) for u in members[:-1] + rng.sample(users, 2)]
    found = {tuple(r) for r in similar_sites(spark.createDataFrame(rows, SCHEMA), f"{work_dir}/new").collect()}
    expected = _expected(rows)
    assert len(expected) > 150 and found <= expected
    assert len(found) >= 0.99 * len(expected)


def test_equal_sites_link_with_the_first(spark, work_dir):
    rows = [(site, f"u{i}") for site in ("c", "a", "b") for i in range(6)] * 2
    rows += [("a", None), (None, "u1"), ("small", "u1")] + [(None, f"u{i}") for i in range(6)]
    found = [tuple(r) for r in similar_sites(spark.createDataFrame(rows, SCHEMA), f"{work_dir}/new").collect()]
    assert sorted(found) == [("a", "b", 6, 6, 6), ("a", "c", 6, 6, 6)]


def test_empty_table(spark, work_dir):
    assert similar_sites(spark.createDataFrame([], SCHEMA), f"{work_dir}/new").isEmpty()
