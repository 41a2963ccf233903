"""Clusters and hard negatives of made-up vectors, against all distances and all products."""

import numpy as np
import pyarrow as pa
import pytest

from unlockstats.llm import clusters, negatives
from unlockstats.llm.vectors import matrix

VECTORS = "vec_id bigint, vector array<bigint>, label int, cluster string, score int"


def table(spark, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    return spark.createDataFrame([(k, v if v is None else list(map(int, v)), l, "x", 1) for k, (v, l) in enumerate(zip(vectors, labels))], VECTORS)


def plain_clusters(vectors, centroids, rounds):
    centroids = centroids.copy()
    for turn in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        for k in range(len(centroids)):
            if turn < rounds and (own == k).any():
                centroids[k] = vectors[own == k].sum(axis=0) // (own == k).sum()
    return own, distances.min(axis=1), centroids


def test_lists_become_rows():
    column = pa.array([[9], [1, 2], [], [3, 4, 5]])[1:]
    assert matrix(column).tolist() == [[1, 2, 0], [0, 0, 0], [3, 4, 5]]
    assert matrix(pa.chunked_array([column[:1], column[:1]])).tolist() == [[1, 2], [1, 2]]


@pytest.mark.parametrize("spread", [3, 4000])
def test_clusters_match_all_distances(spark, spread):
    pick = np.random.default_rng(1)
    vectors = pick.integers(-spread, spread, (400, 7))
    vectors[50:90] = vectors[3]  # repeated rows and ties
    first = np.vstack([vectors[:5], vectors[3], [10**6] * 7])  # two equal centroids, and one that stays without vectors
    found, final = clusters.cluster_vectors(table(spark, [*vectors, None]), first)
    own, distances, centroids = plain_clusters(vectors, first, 3)
    assert sorted(map(tuple, found.collect())) == list(zip(range(400), own.tolist(), distances.tolist()))
    assert (final == centroids).all()


def test_only_vectors_with_overlapping_intervals_are_fetched(tmp_path):
    pick = np.random.default_rng(2)
    middles = np.array([[0] * 8, [900] * 8, [-900] * 8])
    vectors = np.vstack([middles[k % 3] + pick.integers(-90, 90, 8) for k in range(300)] + [[450] * 8])
    batch = pa.record_batch({"vec_id": pa.array(range(301)), "vector": pa.array(vectors.tolist())})
    row = list(clusters._store(str(tmp_path), 8)(iter([batch])))[0].to_pylist()[0]
    own = ((vectors[:, None] - middles) ** 2).sum(axis=2).argmin(axis=1).astype("<i4")
    cluster, fetched, _ = clusters._visit(row | {"cluster": own.tobytes()}, middles, last=False)
    assert fetched.tolist() == [300] and (cluster == own).all()


def test_no_vectors_or_centroids(spark):
    some = table(spark, np.ones((3, 2)))
    assert clusters.cluster_vectors(some, np.zeros((0, 2)))[0].count() == 0
    assert clusters.cluster_vectors(some.limit(0), np.ones((1, 2)))[0].count() == 0


def plain_negatives(vectors, labels, anchors, positives, most, window):
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [k for k in np.lexsort((np.arange(len(vectors)), -scores)).tolist() if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:positives]:
            inside = [k for k in order if labels[k] != labels[a] and window[0] * scores[p] <= 100 * scores[k] <= window[1] * scores[p]]
            yield from ((a, p, n + 1, k, scores[p], scores[k]) for n, k in enumerate(inside[:most]))


def test_negatives_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 9)
    monkeypatch.setattr(negatives, "ROWS", 60)  # several blocks each way
    pick = np.random.default_rng(3)
    vectors, labels = pick.integers(-4, 9, (300, 5)), pick.integers(0, 4, 300)
    vectors[100:180] = vectors[7]  # ties over blocks
    vectors[20] = 0  # scores of nothing but zeros
    labels[299] = 9  # an anchor without positives
    rows = table(spark, [*vectors, None, vectors[0]], [*labels.tolist(), 1, None])
    found = negatives.mine_negatives(rows, rows.where("vec_id % 20 = 0 OR vec_id = 299"), positives=3, negatives=4)
    expected = set(plain_negatives(vectors, labels, [*range(0, 300, 20), 299], 3, 4, (30, 90)))
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
    assert negatives.mine_negatives(rows.limit(0), rows.limit(0)).count() == 0
