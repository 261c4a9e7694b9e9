import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.llm import queries, queries_sql
from hazecast.llm.embedding_dedup import (
    CollisionSettings,
    count_collisions,
    find_near_duplicate_vectors,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import fetch_sql_rows, table, write_tables


def make_vector_at_cosine(rng, unit_vector, cosine):
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write pairs just above and below the threshold, a chain, a dense cluster, duplicates and invalid vectors."""
    rng = np.random.default_rng(0)
    unit_vectors = [
        vector / np.linalg.norm(vector) for vector in rng.standard_normal((200, 24))
    ]
    vectors = unit_vectors + [
        3 * make_vector_at_cosine(rng, unit, (0.9801, 0.9799)[i % 2])
        for i, unit in enumerate(unit_vectors)
    ]
    vectors += [
        make_vector_at_cosine(rng, unit_vectors[0], 0.99) for _ in range(150)
    ] + [unit_vectors[1]] * 5
    for _ in range(12):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.985))
    labelled = [(vector.tolist(), 0) for vector in vectors] + [
        (unit_vectors[0].tolist(), label) for label in (1, None, None)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1e-30, 0.0],
        [1e30, -0.0],
        [1.0],
    ]
    labelled += [(vector, 0) for vector in edge_cases * 2]
    rows = [(1_000 - i, *pair) for i, pair in enumerate(labelled)]
    return write_tables(
        tmp_path_factory.mktemp("vectors"),
        {"embeddings": [*rows, rows[2], (None, *labelled[4])]},
    )


def test_embedding_groups_matches_all_pairs_sql(spark, folder):
    assert_same_rows(
        queries.embedding_groups(spark, folder),
        fetch_sql_rows(folder, queries_sql.EMBEDDING_GROUPS_SQL),
    )


def brute_force_link_counts(vectors):
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.98).sum(axis=1) - 1
            for chunk in np.array_split(unit_vectors, 30)
        ]
    )


def compute_link_counts(spark, vectors, **settings):
    embeddings_df = table(
        spark, "embeddings", [(i, vector, 0) for i, vector in enumerate(vectors)]
    )
    embeddings_df = embeddings_df.withColumns({"node": F.lit(1), "kept": F.lit("no")})
    result_df = find_near_duplicate_vectors(
        embeddings_df, settings=CollisionSettings(**settings)
    )
    return result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()


def test_links_are_counted_once_across_overlapping_ranges_and_dense_cluster_blocks(
    spark,
):
    rng = np.random.default_rng(3)
    centroids = np.repeat(rng.standard_normal((150, 24)), [300] + [3] * 149, axis=0)
    vectors = (centroids + 0.03 * rng.standard_normal(centroids.shape)).astype(
        np.float32
    )
    assert (
        compute_link_counts(spark, vectors, block_rows=32)
        == brute_force_link_counts(vectors)
    ).all()


def test_recall_just_above_threshold_with_30k_vectors_in_one_label(spark):
    rng = np.random.default_rng(4)
    unit_vectors = [
        vector / np.linalg.norm(vector) for vector in rng.standard_normal((27_000, 64))
    ]
    vectors = np.float32(
        unit_vectors
        + [make_vector_at_cosine(rng, unit, 0.9801) for unit in unit_vectors[:3_000]]
    )
    actual = compute_link_counts(spark, vectors)
    expected = brute_force_link_counts(vectors)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 5_000


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0, 0, 0], 0),
        (2, [49.0, 9, 3, 3], 0),
        (3, [49.0, -9.001, -3, -3], 0),
    ]
    result_df = find_near_duplicate_vectors(table(spark, "embeddings", rows))
    assert_same_rows(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_compares_all_vectors_without_label_column(spark):
    embeddings_df = table(
        spark,
        "embeddings",
        [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], None), (3, [0.0, 1.0], 1)],
    )
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, label=None),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_collisions_are_counted_in_query_centred_windows():
    query_points, points = (
        np.random.default_rng(1).integers(-9, 9, (2, 40, 16)).astype(float)
    )
    assert (
        count_collisions(query_points, points, 2.0)
        == (np.abs(query_points[:, None] - points) <= 2).sum(axis=2)
    ).all()


def test_collision_threshold_meets_miss_rate_and_rejects_unrelated_pairs():
    settings = CollisionSettings(miss_rate=0.02)
    rng = np.random.default_rng(2)

    def estimate_pass_rate(distance):
        differences = distance * rng.standard_normal((100_000, settings.projections))
        return (
            (np.abs(differences) <= settings.half_window).sum(axis=1)
            >= settings.min_collisions
        ).mean()

    assert 0.99 <= estimate_pass_rate(0.2) < 1 and estimate_pass_rate(1.0) < 1e-4
