"""Brute-force reference implementations of the segmentation methods, for tables that fit in memory."""

import numpy as np
import pandas as pd

from cohortlens.sources.tables import SHOPPER_FEATURES


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            np.square(a_coords[:, None] - b_coords)
            for a_coords, b_coords in zip(a.T, b.T)
        )
    )


class PcaProjection:
    """SVD-based PCA of the shoppers in a data directory that have finite features, ordered by id."""

    def __init__(self, data_dir: str):
        shoppers = pd.read_parquet(f"{data_dir}/shoppers.parquet").sort_values(
            "shopper_id"
        )
        valid_shoppers = shoppers[np.isfinite(shoppers[SHOPPER_FEATURES]).all(axis=1)]
        features = valid_shoppers[SHOPPER_FEATURES].to_numpy()
        self.ids = valid_shoppers.shopper_id.to_numpy()
        self.mean = features.mean(axis=0)
        self.deviation = np.where(
            np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
        )
        _, singular_values, vectors = np.linalg.svd(
            (features - self.mean) / self.deviation, full_matrices=False
        )
        self.ratios = singular_values**2 / (singular_values**2).sum()
        self.components = np.array(
            [
                vector * np.sign(vector[np.abs(vector).argmax()])
                for vector in vectors[:2]
            ]
        )
        self.xy, self.z_scores = (
            self.place(features),
            (features - self.mean) / self.deviation,
        )
        self.labels = (
            pd.read_parquet(f"{data_dir}/shopper_labels.parquet")
            .set_index("shopper_id")
            .reindex(self.ids)
        )

    def place(self, features: np.ndarray) -> np.ndarray:
        return (
            ((features - self.mean) / self.deviation)[:, None, :] * self.components
        ).sum(axis=2)

    def scheme(self, name: str) -> np.ndarray:
        """Return the labels of the named scheme, filling missing labels with the noise label -1."""
        return self.labels[name].fillna(-1).to_numpy(int)


def numbered(labels: np.ndarray) -> np.ndarray:
    """Renumber labels in order of first appearance."""
    return pd.factorize(labels)[0]


def is_scorable(labels: np.ndarray) -> bool:
    non_noise_labels = labels[labels != -1]
    return 2 <= len(set(non_noise_labels)) < len(non_noise_labels)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the silhouette coefficient of each non-noise point."""
    points = points[labels != -1]
    labels = numbered(labels[labels != -1])
    membership = labels[:, None] == np.arange(labels.max() + 1)
    distance_sums = pairwise_distances(points, points) @ membership
    sizes = membership.sum(axis=0)
    a = distance_sums[membership] / np.maximum(sizes[labels] - 1, 1)
    b = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[labels] > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        np.square(points[labels == c] - points[labels == c].mean(axis=0)).sum()
        for c in set(labels) - {-1}
    )


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == c] for c in set(labels) - {-1}]
    centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    scatter = np.array(
        [
            pairwise_distances(cluster, centre[None]).mean()
            for cluster, centre in zip(clusters, centres)
        ]
    )
    centre_distances = pairwise_distances(centres, centres)
    return (
        (
            (scatter[:, None] + scatter)
            / np.where(centre_distances > 0, centre_distances, np.inf)
        )
        .max(axis=1)
        .mean()
    )


def calinski_harabasz(points: np.ndarray, labels: np.ndarray) -> float:
    n = (labels != -1).sum()
    k = len(set(labels) - {-1})
    within_ss = inertia(points, labels)
    between_ss = inertia(points, np.where(labels == -1, -1, 0)) - within_ss
    return between_ss / (k - 1) / (within_ss / (n - k)) if within_ss else 1.0


def kmeans_inertia(points: np.ndarray, k: int, n_init: int = 20) -> float:
    """Return the lowest inertia over `n_init` runs of Lloyd's algorithm with standard k-means++ initialisation."""
    rng = np.random.default_rng(1)
    best_inertia = np.inf
    for _ in range(n_init):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            weights = pairwise_distances(points, centres).min(axis=1) ** 2
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        labels = None
        while not np.array_equal(
            labels, labels := pairwise_distances(centres, points).argmin(axis=0)
        ):
            sizes, *sums = (np.bincount(labels, values) for values in (None, *points.T))
            centres = np.column_stack(sums)[sizes > 0] / sizes[sizes > 0, None]
        best_inertia = min(best_inertia, inertia(points, labels))
    return best_inertia


def ward_merges(points: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Run greedy Ward linkage and return (left row, right row, left size, right size, height) in merge order."""
    centres = points.astype(float)
    sizes = np.ones(len(points))
    merges = []
    heights = pairwise_distances(centres, centres)
    np.fill_diagonal(heights, np.inf)
    for _ in range(len(points) - 1):
        left, right = divmod(
            int((heights <= heights.min() * (1 + 1e-13)).argmax()), len(points)
        )
        merges.append(
            (
                left,
                right,
                int(sizes[left]),
                int(sizes[right]),
                float(heights[left, right]),
            )
        )
        sizes[left] += sizes[right]
        centres[left] += (centres[right] - centres[left]) * (sizes[right] / sizes[left])
        heights[right] = heights[:, right] = np.inf
        sq_heights = (
            2
            * sizes
            * sizes[left]
            / (sizes + sizes[left])
            * np.square(centres - centres[left]).sum(axis=1)
        )
        heights[left] = heights[:, left] = np.where(
            np.isfinite(heights[left]), np.sqrt(sq_heights), np.inf
        )
    return merges


def ward_labels(merges: list[tuple], k: int) -> np.ndarray:
    labels = np.arange(len(merges) + 1)
    for left, right, *_ in merges[: max(len(labels) - k, 0)]:
        labels[labels == right] = left
    return numbered(labels)


def dbscan_labels(
    points: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return DBSCAN labels and core-point flags, expanding one cluster at a time in row order."""
    adjacency = pairwise_distances(points, points) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] == -1:
            cluster = labels.max() + 1
            frontier = np.arange(len(points)) == seed
            while frontier.any():
                labels[frontier] = cluster
                frontier = adjacency[frontier & is_core].any(axis=0) & (labels == -1)
    return labels, is_core
