"""Test SimHash grouping, pivot search and connected components against brute-force references."""

import numpy as np
import pytest

from cohortlens.llm import pivot_table
from cohortlens.llm.components import connected_components
from cohortlens.llm.simhash import drop_near_duplicates, find_near_duplicates
from cohortlens.sources.records import from_records
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, collect_tuples

CONFLICTING_COLUMN_NAMES = "node fingerprint component_id identity row wins"


def make_near_duplicate_rows():
    original = generate_text(99, 900)
    edited = [
        (1000 + i, f"{original.upper()} {generate_text(i, i % 7)}") for i in range(60)
    ]
    return [
        *make_edge_case_rows(),
        *edited,
        *((5000 + i, "the same few words") for i in range(50)),
        edited[0],
    ]


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    groups = find_near_duplicates(corpus(spark, rows, CONFLICTING_COLUMN_NAMES))
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in collect_tuples(groups)
    ]
    expected = brute_force.simhash_groups(rows)
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 1000})
        > 5
    )
    assert_same_rows(actual, expected)


def test_deduplication_keeps_one_row_per_group(spark, nothing_fits):
    rows = make_near_duplicate_rows()
    docs = corpus(spark, rows, CONFLICTING_COLUMN_NAMES)
    deduplicated_df = drop_near_duplicates(docs)
    expected = {
        row
        for row, (doc_id, _, group_id) in zip(rows, brute_force.simhash_groups(rows))
        if doc_id == group_id
    }
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text", "wins"),
        [(*row, "extra") for row in expected],
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_repartitioning_oversized_cells_preserves_connectivity(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(pivot_table, "USUAL_CELL_ROWS", 32)
    monkeypatch.setattr(pivot_table, "MAX_CELL_ROWS", 300)
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**64, 500, np.uint64)

    def flip_random_bits(values, n_flips, n_bits):
        masks = np.uint64(1) << rng.integers(
            64 - n_bits, 64, (n_flips, len(values))
        ).astype(np.uint64)
        return values ^ np.bitwise_xor.reduce(masks)

    dense_cluster = flip_random_bits(centres[[0] * 900], 6, 24)
    fingerprints = np.unique(
        [
            *centres,
            *flip_random_bits(centres, 2, 64),
            *flip_random_bits(centres, 3, 64),
            *dense_cluster,
        ]
    )
    nodes = fingerprints.view(np.int64).tolist()
    edges = collect_tuples(
        pivot_table.find_hamming_edges(
            from_records(spark, {"node": nodes}, "node bigint"), max_distance
        )
    )
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    node_index = {node: i for i, node in enumerate(nodes)}
    for a, b in edges:
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = True
    within_distance = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    assert brute_force.smallest_reachable(
        nodes, adjacency
    ) == brute_force.smallest_reachable(nodes, within_distance)


def test_pivot_filter_prunes_almost_all_distant_pairs():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64)
    fingerprints[1] = fingerprints[0] ^ np.uint64(0b101)
    batches = pivot_table.iter_candidate_pairs(
        pivot_table.pivot_distances(fingerprints), np.zeros(len(fingerprints), int), 2
    )
    candidates = {
        frozenset(pair) for a, b in batches for pair in zip(a.tolist(), b.tolist())
    }
    assert frozenset((0, 1)) in candidates and len(candidates) < 10


def test_connected_components_of_long_path_large_star_and_pairs(
    spark, few_edges_per_task
):
    path = [(n, n + 1) for n in range(1200)]
    star = [(-1, -n) for n in range(1, 900)]
    pairs = [(n, n + 1) for n in range(5000, 5400, 2)]
    groups = {}
    for node, component_id in collect_tuples(
        connected_components(from_records(spark, path + star + pairs, "a long, b long"))
    ):
        groups.setdefault(component_id, []).append(node)
    expected = [list(range(-899, 0)), list(range(1201)), *map(list, pairs)]
    assert sorted(map(sorted, groups.values())) == expected
    assert all(component_id in members for component_id, members in groups.items())


def test_empty_input(spark):
    assert find_near_duplicates(corpus(spark, [])).isEmpty()
