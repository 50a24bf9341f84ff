"""End-to-end tests of the segmentation queries against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.queries import clustering, segments, streams
from cohortlens.segmentation.tuning import (
    CLUSTER_COUNTS,
    EPS_VALUES,
    MIN_SAMPLES_VALUES,
)
from cohortlens.sources.tables import SHOPPER_FEATURES
from tests import brute_force


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def plane(data_dir):
    return brute_force.PcaProjection(data_dir)


@pytest.fixture(scope="module")
def merges(plane):
    return brute_force.ward_merges(plane.xy)


@pytest.fixture(scope="module")
def dbscan_trials(plane):
    """Return the reference labels and mean silhouette for each default (eps, min_samples) pair."""
    labels_by_params = {
        (e, m): brute_force.dbscan_labels(plane.xy, e, m)[0]
        for e in EPS_VALUES
        for m in MIN_SAMPLES_VALUES
    }
    return {
        params: (labels, mean_silhouette(plane, labels))
        for params, labels in labels_by_params.items()
    }


def mean_silhouette(plane, labels):
    return (
        brute_force.silhouettes(plane.xy, labels).mean()
        if brute_force.is_scorable(labels)
        else None
    )


def best_dbscan_silhouette(trials):
    return max(
        score
        for labels, score in trials.values()
        if score is not None and (labels == -1).mean() < 0.3
    )


def to_pandas_by_shopper_id(df):
    return df.toPandas().sort_values("shopper_id")


def test_pca_queries_match_reference(spark, data_dir, plane):
    scores = to_pandas_by_shopper_id(segments.pca_project(spark, data_dir))
    assert scores.shopper_id.tolist() == plane.ids.tolist()
    assert scores[["pc1", "pc2"]].to_numpy() == pytest.approx(plane.xy, abs=1e-9)

    variance = (
        segments.pca_variance(spark, data_dir).toPandas().sort_values("component")
    )
    assert variance.variance_ratio.to_numpy() == pytest.approx(plane.ratios, abs=1e-12)
    assert (
        variance.reaches_threshold.tolist() == (plane.ratios.cumsum() >= 0.8).tolist()
    )

    biplot = (
        segments.pca_loadings_biplot(spark, data_dir)
        .toPandas()
        .set_index("feature")
        .loc[SHOPPER_FEATURES]
    )
    assert biplot[["pc1_loading", "pc2_loading"]].to_numpy() == pytest.approx(
        plane.components.T.round(3)
    )
    expected_arrows = 0.9 * plane.components.T * np.abs(plane.xy).max(axis=0)
    assert biplot[["arrow_x", "arrow_y"]].to_numpy() == pytest.approx(expected_arrows)
    assert biplot.sort_values("place").pc1_loading.is_monotonic_decreasing


def test_label_scheme_scores_match_reference(spark, data_dir, plane):
    scores = segments.cluster_scores(spark, data_dir).collect()
    silhouettes = {
        row.scheme: row for row in segments.silhouette_score(spark, data_dir).collect()
    }
    assert len(scores) == len(silhouettes) == 3
    for row in scores:
        labels = plane.scheme(row.scheme)
        raw_labels = plane.labels[row.scheme]
        assert (row.n_labelled, row.n_noise) == (
            raw_labels.notna().sum(),
            (raw_labels == -1).sum(),
        )
        assert (
            row.n_clusters
            == silhouettes[row.scheme].n_clusters
            == len(set(labels) - {-1})
        )
        for metric in ("inertia", "davies_bouldin", "calinski_harabasz"):
            expected = (
                getattr(brute_force, metric)(plane.xy, labels)
                if brute_force.is_scorable(labels)
                else None
            )
            assert row[metric] == pytest.approx(expected)
        assert silhouettes[row.scheme].silhouette == pytest.approx(
            mean_silhouette(plane, labels), abs=5e-4
        )


def test_silhouette_profile_and_centroids(spark, data_dir, plane):
    labels = plane.scheme("crm_segment")
    expected = brute_force.silhouettes(plane.xy, labels)
    profile = to_pandas_by_shopper_id(segments.silhouette_profile(spark, data_dir))
    assert profile.silhouette.to_numpy() == pytest.approx(expected, abs=1e-11)
    assert profile.mean_silhouette.unique() == pytest.approx([expected.mean()])
    expected_ranks = (
        pd.Series(expected.round(9)).groupby(labels[labels != -1]).rank(method="first")
    )
    assert profile.place.tolist() == expected_ranks.tolist()

    centroids = segments.segment_centroids(spark, data_dir).collect()
    assert {row.cluster for row in centroids} == set(labels) - {-1}
    for row in centroids:
        members = plane.xy[labels == row.cluster]
        assert row[1:] == pytest.approx((len(members), *members.mean(axis=0)))


def test_kmeans(spark, data_dir, plane):
    result = to_pandas_by_shopper_id(clustering.kmeans(spark, data_dir))
    centroids = (
        result.groupby("cluster")[["centre_pc1", "centre_pc2"]].first().to_numpy()
    )
    labels = result.cluster.to_numpy()
    assert (
        labels == brute_force.pairwise_distances(plane.xy, centroids).argmin(axis=1)
    ).all()
    assert (labels == brute_force.numbered(labels)).all()
    assert (
        np.linalg.norm(
            result.groupby("cluster")[["pc1", "pc2"]].mean() - centroids, axis=1
        ).max()
        < 0.02
    )
    assert np.square(
        plane.xy - centroids[labels]
    ).sum() <= 1.01 * brute_force.kmeans_inertia(plane.xy, 3)


def test_kmeans_sweep(spark, data_dir, plane):
    trials = sorted(clustering.kmeans_sweep(spark, data_dir).collect())
    assert [row.k for row in trials] == list(CLUSTER_COUNTS)
    assert [row for row in trials if row.is_best] == [
        max(trials, key=lambda row: row.silhouette)
    ]
    for row in trials:
        centroid_distances = brute_force.pairwise_distances(
            plane.xy, np.array(row.centres)
        )
        labels = centroid_distances.argmin(axis=1)
        assert (row.n_points, row.total_ss) == pytest.approx(
            (len(labels), np.square(plane.xy).sum())
        )
        assert row.inertia == pytest.approx(
            np.square(centroid_distances.min(axis=1)).sum(), rel=1e-9
        )
        assert row.inertia <= 1.05 * brute_force.kmeans_inertia(plane.xy, row.k)
        assert row.davies_bouldin == pytest.approx(
            brute_force.davies_bouldin(plane.xy, labels)
        )
        assert row.calinski_harabasz == pytest.approx(
            brute_force.calinski_harabasz(plane.xy, labels)
        )
        assert row.silhouette == pytest.approx(mean_silhouette(plane, labels), abs=0.06)


def test_ward_linkage_and_cuts_match_reference(spark, data_dir, plane, merges):
    linkage = (
        clustering.ward_linkage(spark, data_dir).toPandas().sort_values("merge_no")
    )
    assert linkage.height.to_numpy() == pytest.approx(
        [merge[-1] for merge in merges], abs=1e-9
    )
    assert np.square(linkage.height).sum() / 2 == pytest.approx(
        np.square(plane.xy).sum()
    )

    top_merges = sorted(
        clustering.dendrogram_table(spark, data_dir).collect(), reverse=True
    )
    assert [row[1:-1] for row in top_merges] == [
        (plane.ids[a], plane.ids[b], *sizes) for a, b, *sizes, _ in merges[-29:]
    ]

    assert (
        to_pandas_by_shopper_id(clustering.ward_clusters(spark, data_dir)).cluster
        == brute_force.ward_labels(merges, 3)
    ).all()
    approx_clusters = to_pandas_by_shopper_id(
        clustering.ward_clusters_approx(spark, data_dir)
    )
    for labels, k in (
        (approx_clusters.coarse_cluster.to_numpy(), 3),
        (approx_clusters.fine_cluster.to_numpy(), 12),
    ):
        exact_inertia = brute_force.inertia(
            plane.xy, brute_force.ward_labels(merges, k)
        )
        assert brute_force.inertia(plane.xy, labels) <= 1.1 * exact_inertia


def test_ward_sweep(spark, data_dir, plane, merges):
    trials = sorted(clustering.ward_sweep(spark, data_dir).collect())
    assert [row.k for row in trials] == list(CLUSTER_COUNTS)
    assert [row for row in trials if row.is_best] == [
        max(trials, key=lambda row: row.silhouette)
    ]
    for row in trials:
        labels = brute_force.ward_labels(merges, row.k)
        assert (row.smallest_size, row.largest_size) == (
            np.bincount(labels).min(),
            np.bincount(labels).max(),
        )
        assert row.inertia == pytest.approx(brute_force.inertia(plane.xy, labels))
        assert row.silhouette == pytest.approx(mean_silhouette(plane, labels), abs=5e-4)


def test_dbscan(spark, data_dir, plane):
    result = to_pandas_by_shopper_id(clustering.dbscan(spark, data_dir))
    labels, is_core = brute_force.dbscan_labels(plane.xy, 0.2, 5)
    assert (result.cluster == labels).all() and (result.is_core == is_core).all()


def test_dbscan_grid(spark, data_dir, dbscan_trials):
    trials = clustering.dbscan_grid(spark, data_dir).collect()
    assert len(trials) == len(dbscan_trials)
    for row in trials:
        labels, silhouette = dbscan_trials[row.eps_tenths / 10, row.min_samples]
        assert (row.n_clusters, row.n_noise) == (labels.max() + 1, (labels == -1).sum())
        assert row.noise_pct == round(100 * (labels == -1).mean(), 1)
        assert row.silhouette == pytest.approx(silhouette, abs=1e-3)


def test_dbscan_best(spark, data_dir, dbscan_trials):
    result = to_pandas_by_shopper_id(clustering.dbscan_best(spark, data_dir))
    (best_params,) = set(zip(result.eps, result.min_samples))
    labels, silhouette = dbscan_trials[best_params]
    assert (result.cluster == labels).all()
    assert silhouette == pytest.approx(best_dbscan_silhouette(dbscan_trials), abs=1e-3)


def test_segment_customers_uses_best_tuned_model(
    spark, data_dir, plane, merges, dbscan_trials
):
    comparison = {
        row.model: row
        for row in clustering.compare_models(spark, data_dir).orderBy("place").collect()
    }
    best_ward_silhouette = max(
        mean_silhouette(plane, brute_force.ward_labels(merges, k))
        for k in CLUSTER_COUNTS
    )
    assert comparison["ward"].silhouette == pytest.approx(
        best_ward_silhouette, abs=1e-3
    )
    assert comparison["dbscan"].silhouette == pytest.approx(
        best_dbscan_silhouette(dbscan_trials), abs=1e-3
    )
    assert (
        comparison["kmeans"].eps,
        comparison["kmeans"].min_samples,
        comparison["kmeans"].n_noise,
    ) == (None, None, 0)
    best_trial = next(iter(comparison.values()))
    assert best_trial.silhouette == max(row.silhouette for row in comparison.values())

    customers = to_pandas_by_shopper_id(clustering.segment_customers(spark, data_dir))
    assert len(customers) == len(pd.read_parquet(f"{data_dir}/shoppers.parquet"))
    assert (customers.is_point == customers.cluster.notna()).all()
    assert set(zip(customers.model, customers.n_clusters)) == {
        (best_trial.model, best_trial.n_clusters)
    }
    labels = customers.cluster.dropna().to_numpy(int)
    assert set(labels) - {-1} == set(range(best_trial.n_clusters))
    assert customers.silhouette.unique() == pytest.approx(
        [mean_silhouette(plane, labels)], abs=1e-3
    )


def test_tuned_model_labels_and_silhouette_profiles(spark, awkward_dir):
    projection = brute_force.PcaProjection(awkward_dir)
    model_labels = to_pandas_by_shopper_id(clustering.model_labels(spark, awkward_dir))
    assert model_labels[["pc1", "pc2"]].to_numpy() == pytest.approx(projection.xy)
    expected_ward_labels = brute_force.ward_labels(
        brute_force.ward_merges(projection.xy), model_labels.ward_cluster.nunique()
    )
    assert (
        model_labels.ward_cluster == expected_ward_labels
    ).all() and model_labels.kmeans_cluster.nunique() > 1

    profile_queries = {
        "ward": clustering.ward_silhouette_profile,
        "dbscan": clustering.dbscan_silhouette_profile,
    }
    for model, query in profile_queries.items():
        expected = brute_force.silhouettes(
            projection.xy, model_labels[f"{model}_cluster"].to_numpy()
        )
        assert to_pandas_by_shopper_id(
            query(spark, awkward_dir)
        ).silhouette.to_numpy() == pytest.approx(expected, abs=1e-11)


def test_stream_scoring_assigns_updates_to_nearest_centroid(spark, data_dir, plane):
    updates = pd.read_parquet(f"{data_dir}/shopper_updates.parquet").drop_duplicates(
        "update_id"
    )
    features = updates.sort_values("update_id")[SHOPPER_FEATURES].to_numpy()
    labels = plane.scheme("crm_segment")
    is_valid = np.isfinite(features).all(axis=1)
    cluster_ids = np.unique(labels[labels != -1])
    centroids = np.array(
        [plane.xy[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    centroid_distances = brute_force.pairwise_distances(
        plane.place(features[is_valid]), centroids
    )

    result = (
        streams.stream_segment_scoring(spark, data_dir)
        .toPandas()
        .sort_values("update_id")
    )
    assert result.update_id.tolist() == sorted(updates.update_id)
    assert result[~is_valid][["cluster", "distance"]].isna().all(axis=None)
    assert (
        result.cluster[is_valid] == cluster_ids[centroid_distances.argmin(axis=1)]
    ).all()
    assert result.distance[is_valid].to_numpy() == pytest.approx(
        centroid_distances.min(axis=1)
    )


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (segments.pca_variance, 0),
        (segments.cluster_scores, 3),
        (segments.silhouette_score, 3),
        (segments.silhouette_profile, 0),
        (clustering.ward_linkage, 0),
        (clustering.dbscan_grid, 80),
        (clustering.dbscan_best, 0),
        (clustering.segment_customers, 0),
        (streams.stream_segment_scoring, 0),
    ],
)
def test_queries_handle_empty_input(spark, empty_dir, query, n_rows):
    assert query(spark, empty_dir).count() == n_rows
