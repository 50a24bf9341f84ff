"""Compare the pruned MaxScore search for the most likely class with exhaustive scoring."""

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.models.max_score import InvertedLists


def model(n_classes, cardinalities, strengths, max_class_size):
    """Return random samples whose first feature correlates with the class, their postings and per-code rates."""
    rng = np.random.default_rng(0)
    class_sizes = rng.integers(8, max_class_size + 1, n_classes)
    labels = np.repeat(np.arange(n_classes), class_sizes)
    values = rng.integers(0, [*cardinalities, 1], (len(labels), len(cardinalities) + 1))
    values[:, 0] = np.where(
        rng.random(len(labels)) < 0.8, labels % cardinalities[0], values[:, 0]
    )
    samples = values + np.cumsum([0, *cardinalities])
    code_strengths = np.repeat([*strengths, 0], [*cardinalities, 1])
    rates = code_strengths * np.bincount(samples.ravel()) / len(labels)
    pairs, counts = np.unique(samples * n_classes + labels[:, None], return_counts=True)
    codes, labels = divmod(pairs, n_classes)
    columns = [
        codes,
        labels,
        class_sizes[labels],
        np.log1p(code_strengths[codes] * counts),
        rates[codes],
    ]
    return (
        samples,
        pa.table(columns, ["code", "job", "job_rows", "support", "rate"]),
        rates,
    )


@pytest.mark.parametrize(
    "strengths", [(40, 0.3, 0.01), (0.5, 2, 1), (3, 0, 0), (0, 0, 0)]
)
@pytest.mark.parametrize("largest_job", [8, 200])
def test_pruned_search_matches_exhaustive_scoring_including_ties(
    strengths, largest_job
):
    samples, postings, rates = model(150, (50, 30, 2), strengths, largest_job)
    codes, labels, posting_class_sizes, support, _ = (
        column.to_numpy() for column in postings.columns
    )
    class_sizes = posting_class_sizes[np.unique(labels, return_index=True)[1]]
    weights = -np.log1p(np.outer(rates, class_sizes))
    weights[codes, labels] += support
    scores = np.log(class_sizes) + sum(
        weights[feature_codes] for feature_codes in samples.T
    )
    max_scores = scores.max(axis=1)

    index = InvertedLists(postings)
    for thresholds in (np.full(len(samples), -np.inf), max_scores):
        predictions, actual_scores = index.likeliest(
            samples, rates[samples], thresholds
        )
        assert (
            predictions.tolist() == scores.argmax(axis=1).tolist()
            and actual_scores.tolist() == max_scores.tolist()
        )
    assert np.isneginf(
        index.likeliest(samples, rates[samples], max_scores + 0.001)[1]
    ).all()


def test_candidates_scored_per_sample_stay_bounded_as_class_count_grows(monkeypatch):
    score_fn, n_scored = InvertedLists._scored, []
    monkeypatch.setattr(
        InvertedLists,
        "_scored",
        lambda *args: n_scored.append(len(args[1])) or score_fn(*args),
    )
    for n_classes in (500, 4000):
        samples, postings, rates = model(
            n_classes, (n_classes, 30, 2), (0.6 * n_classes, 0.05, 0.01), 30
        )
        n_scored.clear()
        InvertedLists(postings).likeliest(
            samples, rates[samples], np.full(len(samples), -np.inf)
        )
        assert sum(n_scored) < 10 * len(samples)
