"""Find the most likely class of a sparse naive Bayes model with MaxScore pruning (Turtle and Flood 1995).

Each feature value (`code`) has a posting list of the classes (`job`) it was observed with. A job with `job_rows` rows
scores log(job_rows) plus, for each feature, its `support` in that list minus log(1 + `rate` * job_rows).

The top-scoring job of each list sets a score threshold. The longest, lowest-impact lists, whose combined upper bounds
can't reach the threshold, are not scanned. Only jobs in the remaining (essential) lists are scored, and each is pruned
as soon as it can no longer reach the threshold.
"""

import numpy as np
import pyarrow as pa

from cohortlens.spatial.tasks import to_numpy_arrays

# Floating-point tolerance for comparing bounds, so that a tied job is never pruned.
PRUNING_TOLERANCE = 1e-9

_CANDIDATES_PER_BATCH = 2**18


class InvertedLists:
    """An inverted index for one shard of jobs, built from rows of `code`, `job`, `job_rows`, `support` and `rate`.

    One of the posting lists must contain every job.
    """

    def __init__(self, postings: pa.Table):
        code, job, job_rows, support, rate = to_numpy_arrays(
            postings, "code", "job", "job_rows", "support", "rate"
        )
        self._jobs, first_idx, job = np.unique(
            job, return_index=True, return_inverse=True
        )
        self._codes, code = np.unique(code, return_inverse=True)
        self._sizes = job_rows[first_idx]
        order = np.lexsort((job, code))
        self._keys = (code * len(self._jobs) + job)[order]
        self._support = support[order]
        # Append an empty sentinel list for codes that are missing from this shard.
        self._lengths = np.bincount(code, minlength=len(self._codes) + 1)
        self._starts = np.cumsum(self._lengths) - self._lengths
        weight = support - np.log1p(rate * job_rows)
        self._ceilings = np.append(
            np.maximum.reduceat(weight[order], self._starts[:-1]), -np.inf
        )
        self._heads = np.append(
            job[np.lexsort((-weight - np.log(job_rows), code))][self._starts[:-1]], 0
        )

    def likeliest(
        self, codes: np.ndarray, rates: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-scoring job and its score for each row of feature codes. Ties go to the smallest job.

        The score is negative infinity if no job reaches the row's threshold.
        """
        # Zero-weight values don't affect the score, so rows that differ only in those are deduplicated before searching.
        list_ids = np.searchsorted(self._codes, codes).clip(max=len(self._codes) - 1)
        list_ids = np.where(
            (self._codes[list_ids] == codes) & (rates > 0), list_ids, len(self._codes)
        )
        queries = np.column_stack([list_ids, rates, thresholds])
        _, indices, inverse = np.unique(
            queries.view(f"V{queries.strides[0]}"),
            return_index=True,
            return_inverse=True,
        )
        best_jobs, scores = self._search(
            list_ids[indices], rates[indices], thresholds[indices]
        )
        return self._jobs[best_jobs][inverse.ravel()], scores[inverse.ravel()]

    def _search(
        self, list_ids: np.ndarray, rates: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_jobs = len(self._jobs)
        all_rows = np.arange(len(list_ids))
        baseline = -np.log1p(rates * self._sizes.min())
        bounds = np.maximum(self._ceilings[list_ids], baseline)
        seed_candidates = np.unique(all_rows[:, None] * n_jobs + self._heads[list_ids])
        rows, _, scores = self._scored(
            seed_candidates, list_ids, rates, bounds, thresholds
        )
        np.maximum.at(thresholds, rows, scores)

        gains = bounds - baseline
        gain_order = np.argsort(gains / self._lengths[list_ids].clip(min=1))
        cum_gains = np.cumsum(np.take_along_axis(gains, gain_order, axis=1), axis=1)
        required_gain = (
            thresholds
            - PRUNING_TOLERANCE
            - np.log(self._sizes.max())
            - baseline.sum(axis=1)
        )
        essential = np.where(
            cum_gains >= required_gain[:, None],
            np.take_along_axis(list_ids, gain_order, axis=1),
            -1,
        )
        # Fall back to scanning all jobs if the essential lists overlap too much, or if a job in none of them could win.
        needs_full_scan = (self._lengths[essential].sum(axis=1) > n_jobs) | (
            required_gain <= 0
        )
        essential[needs_full_scan, 0], essential[needs_full_scan, 1:] = (
            self._lengths.argmax(),
            -1,
        )

        best_jobs = np.zeros(len(list_ids), np.intp)
        best_scores = np.full(len(list_ids), -np.inf)
        batch_ids = (
            np.cumsum(self._lengths[essential].sum(axis=1)) // _CANDIDATES_PER_BATCH
        )
        for batch in np.split(all_rows, np.flatnonzero(np.diff(batch_ids)) + 1):
            rows, jobs, scores = self._scored(
                self._listed(batch, essential[batch]),
                list_ids,
                rates,
                bounds,
                thresholds,
            )
            order = np.lexsort((jobs, -scores, rows))
            best_idx = order[np.flatnonzero(np.diff(rows, prepend=-1))]
            best_jobs[rows[best_idx]], best_scores[rows[best_idx]] = (
                jobs[best_idx],
                scores[best_idx],
            )
        return best_jobs, best_scores

    def _listed(self, rows: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Pair each row with every job in its posting lists, encoded as sorted, unique keys `row * n_jobs + job`."""
        lengths = self._lengths[list_ids].ravel()
        starts = self._starts[list_ids].ravel()
        posting_idx = np.arange(lengths.sum()) + np.repeat(
            starts - np.cumsum(lengths) + lengths, lengths
        )
        posting_rows = np.repeat(rows.repeat(list_ids.shape[1]), lengths)
        return np.unique(
            posting_rows * len(self._jobs) + self._keys[posting_idx] % len(self._jobs)
        )

    def _scored(
        self,
        candidates: np.ndarray,
        list_ids: np.ndarray,
        rates: np.ndarray,
        bounds: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, job and score of each candidate that reaches its threshold, pruning the others early."""
        rows, jobs = divmod(candidates, len(self._jobs))
        log_priors = np.log(self._sizes)
        partial_scores = np.zeros(len(rows))
        min_scores = (thresholds - PRUNING_TOLERANCE - bounds.sum(axis=1)) + np.cumsum(
            bounds.T, axis=0
        )
        for feature_list_ids, feature_rates, feature_min_scores in zip(
            list_ids.T, rates.T, min_scores
        ):
            keys = feature_list_ids[rows] * len(self._jobs) + jobs
            posting_idx = np.searchsorted(self._keys, keys).clip(
                max=len(self._keys) - 1
            )
            support = np.where(
                self._keys[posting_idx] == keys, self._support[posting_idx], 0
            )
            partial_scores += support - np.log1p(
                feature_rates[rows] * self._sizes[jobs]
            )
            is_competitive = (
                log_priors[jobs] + partial_scores >= feature_min_scores[rows]
            )
            rows = rows[is_competitive]
            jobs = jobs[is_competitive]
            partial_scores = partial_scores[is_competitive]
        return rows, jobs, log_priors[jobs] + partial_scores
