"""Realm matching: the equi-join rewrite gives exactly the pairs of the direct string rules."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from siteward.functions.realm_match import match_realms

REALMS = [
    (1, "/site/s1"),
    (2, "/site/s1/group/g"),
    (3, "/site/s10"),
    (4, "/content/s1"),
    (5, "/site/xs1"),
]


def _pairs(spark, realms, ids, mode, whole_segment=False, **options):
    r = spark.createDataFrame(realms, "realm_key bigint, realm_id string")
    i = spark.createDataFrame([(x,) for x in ids], "site_id string")
    found = match_realms(r, i, mode, whole_segment, **options).collect()
    return sorted((row.site_id, row.realm_key) for row in found)


def _keys(pairs):
    return sorted(k for _, k in pairs)


def test_rules_on_a_short_id(spark):
    assert _keys(_pairs(spark, REALMS, ["s1"], "exact")) == [1]
    assert _keys(_pairs(spark, REALMS, ["s1"], "prefix")) == [1, 2, 3]
    assert _keys(_pairs(spark, REALMS, ["s1"], "segment")) == [1, 2, 3, 4]
    assert _keys(_pairs(spark, REALMS, ["s1"], "contains")) == [1, 2, 3, 4, 5]


def test_whole_segment_rules(spark):
    assert _keys(_pairs(spark, REALMS, ["s1"], "contains", whole_segment=True)) == [1, 2, 4]
    assert _keys(_pairs(spark, REALMS, ["s1"], "segment", whole_segment=True)) == [1, 2, 4]
    assert _keys(_pairs(spark, REALMS, ["s1"], "prefix", whole_segment=True)) == [1, 2]


def test_wildcard_characters_are_literal(spark):
    realms = [(1, "/site/a_b"), (2, "/site/axb"), (3, "/site/a%b"), (4, "/site/aZZb")]
    assert _keys(_pairs(spark, realms, ["a_b"], "contains")) == [1]
    assert _keys(_pairs(spark, realms, ["a%b"], "prefix")) == [3]


def test_blank_null_and_repeated_ids_are_ignored(spark):
    ids = ["s1", "s1", "", "   ", None]
    assert _pairs(spark, REALMS, ids, "exact") == [("s1", 1)]


def test_a_realm_repeats_per_matching_id(spark):
    got = _pairs(spark, REALMS, ["s1", "s10"], "contains")
    assert ("s1", 3) in got and ("s10", 3) in got
    assert len(got) == len(set(got))


def test_no_ids_gives_no_pairs(spark):
    assert _pairs(spark, REALMS, [], "contains") == []


ALPHABET = "ab/_%" + string.digits[:2]
ids_st = st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=4), min_size=1, max_size=6)
realms_st = st.lists(st.text(alphabet=ALPHABET, min_size=0, max_size=12), min_size=1, max_size=8)


def _direct(realm_id: str, site_id: str, mode: str) -> bool:
    if mode == "exact":
        return realm_id == "/site/" + site_id
    if mode == "prefix":
        return realm_id.startswith("/site/" + site_id)
    if mode == "segment":
        return ("/" + site_id) in realm_id
    return site_id in realm_id


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=ids_st, tails=realms_st, data=st.data())
def test_rewrite_equals_direct_rule(spark, ids, tails, data):
    mode = data.draw(st.sampled_from(["exact", "prefix", "segment", "contains"]))
    prefixes = data.draw(st.lists(st.sampled_from(["/site/", "/", "", "/x/"]), min_size=len(tails), max_size=len(tails)))
    realms = [(k, p + t) for k, (p, t) in enumerate(zip(prefixes, tails))]
    clean = sorted({i for i in ids if i.strip()})
    expected = sorted((i, k) for k, r in realms for i in clean if _direct(r, i, mode))
    assert _pairs(spark, realms, ids, mode) == expected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=ids_st, tails=realms_st, gram=st.integers(min_value=1, max_value=3))
def test_contains_prefilter_is_exact(spark, ids, tails, gram):
    realms = [(k, t) for k, t in enumerate(tails)]
    clean = sorted({i for i in ids if i.strip()})
    expected = sorted((i, k) for k, r in realms for i in clean if i in r)
    assert _pairs(spark, realms, ids, "contains", gram=gram) == expected
