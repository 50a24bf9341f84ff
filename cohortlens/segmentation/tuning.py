"""Hyperparameter tuning and model selection by silhouette score.

The result DataFrames have one row per trial, so they stay small regardless of the input size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from cohortlens.operators.ordering import sample_n
from cohortlens.runtime import run_concurrently
from cohortlens.segmentation.dbscan import DbscanFits
from cohortlens.segmentation.kmeans import fit_kmeans
from cohortlens.segmentation.points import (
    PointSet,
    stack_labellings,
    with_nearest_centre,
    with_nearest_centres,
)
from cohortlens.segmentation.scores import Labellings, cluster_scores
from cohortlens.segmentation.silhouette import mean_silhouettes
from cohortlens.segmentation.ward import WardTree
from cohortlens.sources.records import from_records

# Defaults for the hyperparameter grids, the sample size for comparing k-means fits, and the DBSCAN noise limit.
CLUSTER_COUNTS = range(2, 13)
EPS_VALUES = tuple(tenths / 10 for tenths in range(1, 21))
MIN_SAMPLES_VALUES = (3, 5, 7, 10)
SILHOUETTE_SAMPLE_SIZE = 500
MAX_NOISE_PCT = 30

_KMEANS_TRIALS_SCHEMA = """k int, n_points bigint, total_ss double, centres array<array<double>>, inertia double,
                    silhouette double, davies_bouldin double, calinski_harabasz double, is_best boolean"""
_WARD_TRIALS_SCHEMA = "k int, smallest_size bigint, largest_size bigint, inertia double, silhouette double, is_best boolean"
_DBSCAN_TRIALS_SCHEMA = "eps double, min_samples int, n_clusters int, n_noise bigint, noise_pct double, silhouette double"
_COMPARISON_SCHEMA = """model string, eps double, min_samples int, n_clusters int, n_noise bigint, silhouette double,
                 davies_bouldin double, calinski_harabasz double, place int"""
_REPORTED_DECIMALS = {"silhouette": 4, "davies_bouldin": 4, "calinski_harabasz": 1}


@dataclass(frozen=True)
class TuningResult:
    """A model's tuning `trials` and, if any qualifies, the `best` trial and a function to label the sites with it.

    `measured` is the best trial's labelling as evaluated in the sweep, and `tree` is the Ward tree if one was fitted.
    """

    trials: DataFrame
    best: Mapping | None = None
    label_sites: Callable[[], DataFrame] | None = None
    measured: Labellings | None = None
    silhouette_is_sampled: bool = False
    tree: WardTree | None = None


def kmeans_sweep(
    points: PointSet,
    ks: Sequence[int] = CLUSTER_COUNTS,
    sample_size: int = SILHOUETTE_SAMPLE_SIZE,
    seed: int = 42,
) -> TuningResult:
    """Fit k-means for each k below the number of sites and select the highest silhouette on a shared sample."""
    spark, ks = points.sites.sparkSession, _get_valid_cluster_counts(ks, points)
    if not ks:
        return TuningResult(from_records(spark, [], _KMEANS_TRIALS_SCHEMA))
    centres = {k: fit.centres for k, fit in fit_kmeans(points, ks, seed=seed).items()}

    def score_sample() -> dict[int, dict]:
        sample_df = sample_n(
            points.points, sample_size, "id", seed, n_rows=points.n_points
        )
        return _index_by_labelling(
            mean_silhouettes(
                Labellings.of_points(with_nearest_centres(sample_df, centres), sum(ks))
            )
        )

    def score_all_sites() -> tuple[Labellings, dict[int, dict]]:
        site_labellings = Labellings.of(
            with_nearest_centres(points.sites, centres), sum(ks)
        )
        return site_labellings, _index_by_labelling(cluster_scores(site_labellings))

    silhouettes, (labellings, scores) = run_concurrently(
        spark, {"silhouettes": score_sample, "indices": score_all_sites}
    ).values()
    # The sample may contain only one cluster. In that case, fall back to scoring the fit on all points.
    for k in ks:
        if silhouettes[k]["silhouette"] is None:
            silhouettes |= _index_by_labelling(mean_silhouettes(labellings.only(k)))
    trials = [
        silhouettes[k]
        | scores[k]
        | {"k": k, "n_points": points.n_points, "centres": centres[k]}
        for k in ks
    ]
    best = _mark_best_trial(trials)
    trials_df = from_records(spark, trials, _KMEANS_TRIALS_SCHEMA)
    label_sites = partial(with_nearest_centre, points.sites, best["centres"])
    return TuningResult(
        trials_df,
        best,
        label_sites,
        labellings.only(best["k"]),
        silhouette_is_sampled=True,
    )


def ward_sweep(points: PointSet, ks: Sequence[int] = CLUSTER_COUNTS) -> TuningResult:
    """Fit one Ward tree, cut it at each k below the number of sites, and select the highest silhouette."""
    spark, ks, tree = (
        points.sites.sparkSession,
        _get_valid_cluster_counts(ks, points),
        WardTree.fit(points),
    )
    if not ks:
        return TuningResult(from_records(spark, [], _WARD_TRIALS_SCHEMA), tree=tree)
    cuts = tree.cuts(ks)
    labellings = Labellings.of(
        stack_labellings(tree.leaves, {k: cut.cluster for k, cut in cuts.items()}),
        sum(ks),
    )
    silhouettes = _index_by_labelling(mean_silhouettes(labellings))
    inertias = labellings.shapes.select("labelling", "inertia").collect()
    trials = [
        {
            "k": k,
            "smallest_size": min(cuts[k].sizes),
            "largest_size": max(cuts[k].sizes),
            "inertia": math.fsum(
                inertia for labelling, inertia in inertias if labelling == k
            ),
            "silhouette": silhouettes[k]["silhouette"],
        }
        for k in ks
    ]
    best = _mark_best_trial(trials)
    label_sites = partial(tree.leaves.withColumn, "cluster", cuts[best["k"]].cluster)
    return TuningResult(
        from_records(spark, trials, _WARD_TRIALS_SCHEMA),
        best,
        label_sites,
        labellings.only(best["k"]),
        tree=tree,
    )


def dbscan_grid(
    points: PointSet,
    eps_values: Sequence[float] = EPS_VALUES,
    min_samples_values: Sequence[int] = MIN_SAMPLES_VALUES,
    max_noise_pct: float = MAX_NOISE_PCT,
) -> TuningResult:
    """Run a DBSCAN grid search, excluding noise from the scores. `select_best_dbscan_trial` picks the best trial."""
    spark = points.sites.sparkSession
    fits = DbscanFits.fit(points, eps_values, min_samples_values)
    trials = [row.asDict() for row in sorted(fits.summary().collect())]
    valid_trials = [
        trial
        for trial in trials
        if 2 <= trial["n_clusters"] < points.n_points - trial["n_noise"]
    ]
    if not valid_trials:
        return TuningResult(from_records(spark, trials, _DBSCAN_TRIALS_SCHEMA))
    labelling_by_fingerprint = {
        trial["fingerprint"]: trial["labelling"] for trial in valid_trials
    }
    n_clusters = sum(trial["n_clusters"] for trial in valid_trials)
    labellings = Labellings.of(
        fits.clustered_sites(list(labelling_by_fingerprint.values())), n_clusters
    )
    scores = _index_by_labelling(mean_silhouettes(labellings))
    for trial in valid_trials:
        trial["silhouette"] = _round_score(
            "silhouette", scores[labelling_by_fingerprint[trial["fingerprint"]]]
        )
    trials_df = from_records(spark, trials, _DBSCAN_TRIALS_SCHEMA)
    best = select_best_dbscan_trial(trials, max_noise_pct)
    label_sites = partial(fits.site_labels, best["labelling"])
    return TuningResult(
        trials_df,
        best,
        label_sites,
        labellings.only(labelling_by_fingerprint[best["fingerprint"]]),
    )


def select_best_dbscan_trial(
    trials: Sequence[Mapping], max_noise_pct: float = MAX_NOISE_PCT
) -> Mapping | None:
    """Return the first trial with the highest silhouette under the noise limit, falling back to all scored trials."""
    scored_trials = [trial for trial in trials if trial.get("silhouette") is not None]
    return max(
        scored_trials,
        key=lambda trial: (trial["noise_pct"] < max_noise_pct, trial["silhouette"]),
        default=None,
    )


def compare_models(points: PointSet) -> tuple[TuningResult, dict[str, TuningResult]]:
    """Tune 'kmeans', 'ward' and 'dbscan' concurrently, and rank their best trials by silhouette.

    Returns the comparison and each model's tuning result. `place` 1 is the best, and ties go to the earlier model.
    Scores cover all points except noise. This can favour DBSCAN, so the noise count is reported alongside them.
    """
    spark = points.sites.sparkSession
    sweeps = {"kmeans": kmeans_sweep, "ward": ward_sweep, "dbscan": dbscan_grid}
    results = run_concurrently(
        spark,
        {
            model: partial(_score_best_trial, sweep, points)
            for model, sweep in sweeps.items()
        },
    )
    candidates = [
        {**result.best, "model": model}
        for model, result in results.items()
        if result.best
    ]
    ranked = sorted(candidates, key=lambda candidate: -candidate["silhouette"])
    comparison_df = from_records(
        spark,
        [{**trial, "place": rank} for rank, trial in enumerate(ranked, 1)],
        _COMPARISON_SCHEMA,
    )
    if not ranked:
        return TuningResult(comparison_df), results
    return (
        TuningResult(comparison_df, ranked[0], results[ranked[0]["model"]].label_sites),
        results,
    )


def _score_best_trial(
    sweep: Callable[[PointSet], TuningResult], points: PointSet
) -> TuningResult:
    """Run `sweep` and return its result, with the best trial's scores computed on the full dataset and rounded."""
    result = sweep(points)
    if result.best is None:
        return result
    scores = dict(result.best)
    if "davies_bouldin" not in scores:
        scores |= cluster_scores(result.measured).collect()[0].asDict()
    if result.silhouette_is_sampled:
        scores["silhouette"] = mean_silhouettes(result.measured).collect()[0].silhouette
    return replace(
        result,
        best=scores
        | {metric: _round_score(metric, scores) for metric in _REPORTED_DECIMALS},
    )


def _round_score(metric: str, scores: Mapping) -> float:
    return round(scores[metric], _REPORTED_DECIMALS[metric])


def _get_valid_cluster_counts(ks: Sequence[int], points: PointSet) -> list[int]:
    return sorted(k for k in set(ks) if 2 <= k < points.n_sites)


def _index_by_labelling(scores_df: DataFrame) -> dict[int, dict]:
    """Collect a DataFrame with one row per labelling into a dict keyed by labelling."""
    return {row.labelling: row.asDict() for row in scores_df.collect()}


def _mark_best_trial(trials: list[dict]) -> dict:
    """Set `is_best` on the first trial with the highest silhouette, and return that trial."""
    best = max(trials, key=lambda trial: trial["silhouette"])
    for trial in trials:
        trial["is_best"] = trial is best
    return best
