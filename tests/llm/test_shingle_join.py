"""The similarity join against all pairs, on near copies made for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from llm.plain_scans import SPACED, lowered

from siteward.llm import shingle_join
from siteward.llm.common import map_slices, settled
from siteward.llm.components import connected_components


def all_pairs(texts: dict, percent: int, words_each: int):
    """{doc: (set size, component, links)} by comparing every pair."""
    sets = {}
    for doc, text in texts.items():
        words = SPACED.findall(lowered(text or ""))
        n = min(words_each, len(words))
        sets[doc] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    label, links = {d: d for d in texts}, dict.fromkeys(texts, 0)

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    docs = sorted(texts)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {d: (len(sets[d]), root(d), links[d]) for d in texts}


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    linked = 0
    for _ in range(600):
        size = int(rng.integers(1, 600)) if rng.random() < 0.7 else int(rng.integers(1, 30))
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        keep = int(np.ceil(size * rng.uniform(percent / 100, 1)))
        added = int(max(0, (keep * 100 - percent * size) // percent) * rng.uniform(0.5, 1))
        b = np.concatenate([a[:keep], rng.integers(0, 1 << 63, added, dtype=np.uint64)])
        a, b = np.unique(a), np.unique(b)
        both = len(np.intersect1d(a, b))
        if 100 * both >= percent * (len(a) + len(b) - both):
            linked += 1
            assert len(np.intersect1d(shingle_join.signatures(a, percent), shingle_join.signatures(b, percent)))
    assert linked > 400


def test_other_sets_rarely_share_a_signature():
    # Sets that have a seventh in common, as texts with the same passage do.
    rng = np.random.default_rng(4)
    common = rng.integers(0, 1 << 63, 40, dtype=np.uint64) * np.uint64(2)
    sets = [np.unique(np.r_[common, rng.integers(0, 1 << 63, 240, dtype=np.uint64) * np.uint64(2)]) for _ in range(200)]
    signed = np.concatenate([np.unique(shingle_join.signatures(s, 80)) for s in sets])
    assert len(signed) - len(np.unique(signed)) < len(signed) // 50


def test_passages_in_common_gather_no_cluster(spark, monkeypatch):
    # Each text repeats seven eighths of the one before, which is not enough for a link.
    stored = {}

    def keep(frame, label):
        stored[label] = settled(frame, label)
        return stored[label]

    monkeypatch.setattr(shingle_join, "settled", keep)
    words = [f"w{i}" for i in range(4000)]
    texts = {i: " ".join(words[50 * i : 50 * i + 400]) for i in range(70)}
    texts[99] = texts[40] + " more"
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(frame).collect()}
    assert got == {i: i for i in range(70)} | {99: 40}
    assert stored["cluster-members"].count() < 10


def test_packed_prints_come_back():
    rng = np.random.default_rng(1)
    signed = rng.integers(0, 1 << 48, 5000, dtype=np.uint64)
    signed[:9] = signed[9]
    packed = list(shingle_join.packed_prints(signed, 7))
    assert [r for r, _, _ in packed] == list(range(7))
    got = np.concatenate([shingle_join.unpacked_prints(n, data) for _, n, data in packed])
    assert sorted(got) == sorted([*(signed[9:] & np.uint64((1 << 26) - 1)), signed[0] & np.uint64((1 << 26) - 1)])


@pytest.mark.parametrize("range_elements", [500, 1_000_000])
def test_only_repeated_signatures_are_shuffled_with_their_sets(spark, monkeypatch, range_elements):
    monkeypatch.setattr(shingle_join, "RANGE_ELEMENTS", range_elements)
    texts = [" ".join(f"w{i}x{j}" for j in range(200)) for i in range(60)]
    texts.append(texts[7] + " more")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").select(
        "doc_id", shingle_join.text_bytes().alias("text")).repartition(3)
    repeated = shingle_join._repeated_signatures(frame, 60 * 197, 85, 4)

    def signed(bits):
        rows = map_slices(frame, lambda b: shingle_join._sign(b, 85, 4, bits), "node bigint, signature bigint").collect()
        return Counter(r.signature for r in rows)

    every, kept = signed(np.full_like(repeated, 255)), signed(repeated)
    common = {s for s, n in every.items() if n > 1}
    assert common and all(kept[s] == every[s] for s in common)
    assert len(kept) - len(common) < len(every) // 50


def test_sketches_keep_linked_sets_together():
    rng = np.random.default_rng(7)
    for size in (1, 5, 30, 85, 200, 1400):
        base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        # Linked sets at the limit: a part of the first one, and a larger one that holds it.
        small, large = base[: -(-85 * size // 100)], np.r_[base, rng.integers(0, 1 << 63, size * 15 // 85, dtype=np.uint64)]
        for other in (small, large):
            both = [base, other]
            sizes = np.array([len(s) for s in both])
            assert len(set(shingle_join.near_groups([shingle_join.sketch(s) for s in both], sizes, 85))) == 1


def test_components(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 200), (300, 200), (7, 7), (None, 5), (500, 400), (500, 400)]
    got = {r.node: r.hub for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 200: 100, 300: 100, 500: 400}


def test_no_documents(spark, no_documents):
    assert shingle_join.similar_documents(no_documents).collect() == []
