"""Test lattice decoding against its definition, and near-duplicate links and recall against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import embedding_dedup
from cohortlens.llm.embedding_dedup import find_near_duplicate_vectors
from cohortlens.llm.lattice import LatticeHash, nearest_points, e8_root_vectors
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_tuples


def table(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return vectors.withColumns(
        {
            name: F.lit("extra")
            for name in ("node", "weight", "content", "n_links", "kept")
        }
    )


def random_unit_vectors(rng, count, dim=64):
    vectors = rng.normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 2, (500, 8))
    roots = e8_root_vectors()
    nearest = nearest_points(points)
    assert (
        len(np.unique(roots, axis=0)) == 240
        and (np.square(roots).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    residuals = points - nearest
    assert (
        np.square(residuals[:, None] - roots).sum(axis=2).min(axis=1)
        >= np.square(residuals).sum(axis=1)
    ).all()


@pytest.mark.parametrize(
    "n_vectors, threshold", [(10**3, 0.95), (10**8, 0.95), (10**11, 0.95), (10**5, 0.8)]
)
def test_tuning_reaches_target_recall_across_dataset_sizes(n_vectors, threshold):
    rng = np.random.default_rng(1)
    lsh = LatticeHash.tuned(n_vectors, threshold, 0.97)
    vectors = random_unit_vectors(rng, 600)
    cells = lsh.cells(vectors)
    rotated_cells = lsh.cells(rotate_to_cosine(rng, vectors, threshold))
    assert (
        (cells[:, :, :1] == rotated_cells) | (rotated_cells[:, :, :1] == cells)
    ).any(axis=(1, 2)).mean() > 0.93
    assert (lsh.cells(vectors[7:8]) == cells[7]).all()


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = random_unit_vectors(rng, 1500)
    vectors = [
        *base_vectors,
        *rotate_to_cosine(rng, base_vectors[:1000], 0.9501),
        *rotate_to_cosine(rng, base_vectors[1000:], 0.9499),
    ]
    rows = [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    actual = sorted(collect_tuples(find_near_duplicate_vectors(table(spark, rows))))
    expected = brute_force.vector_groups(rows)
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.93 * sum(row[1] for row in expected)


def test_anisotropic_vectors_get_finer_cells_and_few_candidates():
    rng = np.random.default_rng(4)
    vectors = rotate_to_cosine(
        rng, random_unit_vectors(rng, 1)[[0] * 1000], math.sqrt(0.7)
    )
    lsh = LatticeHash.tuned(
        100_000, 0.95, 0.97, (vectors[1:] * vectors[:-1]).sum(axis=1)
    )
    cells = lsh.cells(vectors)
    rotated_cells = lsh.cells(rotate_to_cosine(rng, vectors, 0.95))
    assert (
        (cells[:, :, :1] == rotated_cells) | (rotated_cells[:, :, :1] == cells)
    ).any(axis=(1, 2)).mean() > 0.93
    cell_sizes = np.unique(cells[:, :, 0], return_counts=True)[1]
    assert (cell_sizes * (cell_sizes - 1)).sum() / 1000**2 * 100_000 < lsh.n_tables


def test_many_dense_clusters_avoid_redundant_candidate_pairs(spark, monkeypatch):
    n_candidate_pairs = spark.sparkContext.accumulator(0)
    is_first_collision = embedding_dedup._is_first_meeting

    def count_and_check_pairs(cells, a, b, current_cell):
        n_candidate_pairs.add(len(a))
        return is_first_collision(cells, a, b, current_cell)

    monkeypatch.setattr(embedding_dedup, "_is_first_meeting", count_and_check_pairs)
    rng = np.random.default_rng(5)
    sizes = [3000] + [24] * 1200
    centres = random_unit_vectors(rng, len(sizes)).repeat(sizes, axis=0)
    vectors = np.vstack(
        [
            rotate_to_cosine(rng, centres[:3000], 0.987),
            rotate_to_cosine(rng, centres[3000:], 0.9995),
        ]
    )
    actual = sorted(
        collect_tuples(
            find_near_duplicate_vectors(table(spark, list(enumerate(vectors.tolist()))))
        )
    )
    assert [row[2] for row in actual] == np.cumsum([0, *sizes[:-1]]).repeat(
        sizes
    ).tolist()
    assert (
        sum(row[1] for row in actual)
        >= 0.999 * sum(size * (size - 1) for size in sizes)
        > 20 * n_candidate_pairs.value
    )


@pytest.mark.parametrize("min_crowd", [16, 150])
def test_tiled_clusters_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, request, min_crowd
):
    if min_crowd == 150:
        request.getfixturevalue("nothing_fits")
    monkeypatch.setattr(embedding_dedup, "MIN_CROWD", min_crowd)
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 25)
    rng = np.random.default_rng(3)
    base_vectors = random_unit_vectors(rng, 200)
    chain = [base_vectors[:1]]
    for _ in range(15):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.97))
    cluster_specs = [(1, 200, 0.999), (1, 40, 0.96), (2, 90, 0.995)]
    clusters = [
        rotate_to_cosine(rng, base_vectors[[centre] * size], cosine)
        for centre, size, cosine in cluster_specs
    ]
    vectors = [
        vector.tolist()
        for vector in np.vstack(
            [
                base_vectors,
                *chain,
                *clusters,
                base_vectors[[3] * 50],
                1e30 * base_vectors[4:5],
            ]
        )
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(
            [
                *vectors,
                *invalid_vectors,
                *invalid_vectors,
                [1.0, 2.0],
                [2.0, 4.1],
                [1.0, 2.0, 0.0],
            ],
            -5,
        )
    ]
    rows += [rows[10], (None, vectors[11]), (None, None)]
    actual = find_near_duplicate_vectors(table(spark, rows), recall=0.9999999)
    assert_same_rows(collect_tuples(actual), brute_force.vector_groups(rows))


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []
