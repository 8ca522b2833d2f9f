"""Vector codes and clusters against plain versions of themselves."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from llm.conftest import save_documents

from siteward.llm import vector_clusters, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, cluster int, part int, n int"


def table(spark, rows):
    """Rows of (vec_id, embedding, label), with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", 3, 4, 5) for row in rows], SCHEMA).repartition(3)


def some_vectors(dimensions: int, n: int, seed: int = 1) -> list[tuple]:
    """Vectors around a few centres, with odd rows: unusable vectors, copies, ties, and rows without a label."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.choice([0, 1, 1, 1, None])) for i in range(n)]
    rows += [(n, None, 1), (n + 1, [], 1), (n + 2, [None] + [0.0] * (dimensions - 1), 1), (n + 3, [1.0] * (dimensions + 1), 1)]
    rows += [(n + 4 + i, [bad] + [0.0] * (dimensions - 1), 1) for i, bad in enumerate((math.nan, math.inf, -math.inf))]
    rows += [rows[3], rows[3], (n + 9, [0.0] * dimensions, None), (n + 10, [0.5] * dimensions, 1), (n + 11, [-0.5] * dimensions, 1)]
    return rows


def usable(rows: list[tuple], dimensions: int, scale: int) -> list[tuple]:
    kept = []
    for vec_id, vector, label in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, tuple(math.floor(float(np.float32(x)) * scale) for x in vector), label))
    return sorted(kept, key=lambda row: row[:2])


def squares(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(vector, centres) -> int:
    return min(range(len(centres)), key=lambda i: (squares(vector, centres[i]), i))


def moved(centres, members):
    return [
        tuple(sum(column) // len(members[i]) for column in zip(*members[i])) if members[i] else centre
        for i, centre in enumerate(centres)
    ]


def plain_codes(kept, parts, entries, rounds, width):
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for v in cut:
                members[nearest(v[p], books[p])].append(v[p])
            books[p] = moved(books[p], members)
    codes = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(squares(v[p], books[p][c]) for p, c in enumerate(code)) for v, code in zip(cut, codes)]
    return books, sorted((row[0], bytes(code), error) for row, code, error in zip(kept, codes, errors))


@pytest.mark.parametrize("entries, rounds", [(1, 2), (7, 4), (256, 2)])
def test_codes_equal_a_plain_version(spark, entries, rounds):
    rows = some_vectors(6, 120)
    kept = usable(rows, 6, 1024)
    books, expected = plain_codes(kept, 3, entries, rounds, 2)
    codes, found = vector_codes.compress_vectors(table(spark, rows), 3, entries, rounds, dimensions=6)
    assert found.tolist() == [[list(entry) for entry in book] for book in books]
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == expected


def test_far_values_stay_exact():
    vectors = np.array([[2**26, -(2**26)], [-(2**26), 2**26 - 1]], np.int32)
    chosen, errors = vector_codes.nearest_entries(vectors, np.array([[[2**26 - 3, 5], [0, 0]]]))
    assert chosen.tolist() == [[0], [1]]
    assert errors.tolist() == [[9 + (2**26 + 5) ** 2], [2**52 + (2**26 - 1) ** 2]]


def test_code_table(spark, tmp_path):
    rows = some_vectors(64, 40)
    got = vector_codes.compressed_embeddings(spark, save_documents(table(spark, rows), tmp_path, "embeddings")).collect()
    kept = usable(rows, 64, 1024)
    books, expected = plain_codes(kept, 4, 256, 4, 16)
    assert sorted((r.vec_id, bytes.fromhex(r.code), r.error) for r in got) == expected
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(numbers.encode()).hexdigest()}
    labels = {vec_id: label for vec_id, _, label in kept}
    for label in (0, 1, None):
        some = [r for r in got if labels[r.vec_id] == label]
        assert {r.label_error for r in some} == {sum(r.error for r in some)}


def plain_clusters(kept, clusters, rounds, seed=1):
    order = sorted(kept, key=lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]))
    centres = [v for _, v, _ in order[:clusters]]
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v, _ in kept:
            members[nearest(v, centres)].append(v)
        centres = moved(centres, members)
    return centres, sorted((i, nearest(v, centres), squares(v, centres[nearest(v, centres)])) for i, v, _ in kept)


@pytest.mark.parametrize("clusters, rounds, dimensions", [(1, 2, 3), (5, 8, 3), (16, 3, 2), (500, 1, 2)])
def test_clusters_equal_a_plain_version(spark, clusters, rounds, dimensions):
    rows = some_vectors(dimensions, 150, seed=clusters)
    centres, expected = plain_clusters(usable(rows, dimensions, 64), clusters, rounds)
    found, centroids = vector_clusters.cluster_vectors(table(spark, rows), clusters, rounds, dimensions=dimensions)
    assert centroids.tolist() == [list(c) for c in centres]
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found.collect()) == expected


def test_cluster_table(spark, tmp_path):
    rows = some_vectors(64, 60)
    got = vector_clusters.clustered_embeddings(spark, save_documents(table(spark, rows), tmp_path, "embeddings")).collect()
    centres, expected = plain_clusters(usable(rows, 64, 64), 16, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    for r in got:
        assert r.cluster_inertia == sum(s.distance for s in got if s.cluster == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_bounds_hold_and_fall_less_than_the_way():
    rng = np.random.default_rng(5)
    tighter = 0
    for _ in range(200):
        dimensions = rng.integers(1, 6)
        vectors = rng.integers(-60, 60, (80, dimensions))
        old = rng.integers(-60, 60, (4, dimensions))
        new = old + rng.integers(-20, 20, (4, dimensions)) * (rng.random((4, 1)) < 0.8)
        before, after = (np.sqrt(vector_clusters.squared_distances(vectors, c)) for c in (old, new))
        cluster = before.argmin(1)
        radii = np.array([before[cluster == i, i].max(initial=0) for i in range(4)])
        falls = vector_clusters.loosening(old, new, radii)
        ways = np.sqrt(((new - old) ** 2).sum(1))
        for i in range(4):
            others = np.arange(4) != i
            assert falls[i] <= ways[others].max() + 1e-9
            tighter += falls[i] < ways[others].max() - 1e-9
            fallen = (before - after)[cluster == i][:, others]
            assert (fallen <= falls[i] + 1e-9).all()
    assert tighter > 200


def test_settled_vectors_are_not_scanned(spark):
    # Vectors close around distant centres keep theirs, so most of them need no second look.
    rng = random.Random(2)
    rows = [(i, [100.0 * (i % 4) + rng.random(), rng.random()], 1) for i in range(400)]
    found, _ = vector_clusters.cluster_vectors(table(spark, rows), 4, 8, dimensions=2)
    assert found.where("scanned").count() < 200


def test_no_vectors(spark, tmp_path):
    for rows in ([], [(1, None, 1)]):
        root = save_documents(table(spark, rows), tmp_path, "embeddings")
        codes, clusters = vector_codes.compressed_embeddings(spark, root), vector_clusters.clustered_embeddings(spark, root)
        assert codes.collect() == clusters.collect() == []
        assert dict(codes.dtypes) == {
            "vec_id": "bigint", "code": "string", "error": "bigint", "label_error": "bigint", "codebooks_sha256": "string"}
        assert dict(clusters.dtypes) == {
            "vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint",
            "centroid_sha256": "string"}
