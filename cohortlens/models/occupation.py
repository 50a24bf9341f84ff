"""Occupation prediction from the other census features, so rows with a missing occupation need not be dropped."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.models.features import answer_value, is_holdout, hash_feature_value
from cohortlens.models.max_score import PRUNING_TOLERANCE, InvertedLists
from cohortlens.operators import joins
from cohortlens.operators.census import UNKNOWN
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize, ensure_parallelism
from cohortlens.sources.tables import CENSUS_COLUMNS
from cohortlens.spatial.meetings import broadcast_or_cogroup_lookup
from cohortlens.spatial.tasks import (
    to_numpy_arrays,
    to_numpy_matrix,
    schema_to_ddl,
    with_arrays,
)

PREDICTORS = [name for name in CENSUS_COLUMNS if name != "occupation"]

# Each model shard holds about PAIRS_PER_SHARD (feature value, occupation) pairs, for occupations whose row counts
# differ by less than SIZE_FACTOR times, which keeps its score bounds tight. Neither setting affects the results.
SIZE_FACTOR = 4
PAIRS_PER_SHARD = 2**18

_BYTES_PER_PAIR = 56


@dataclass(frozen=True)
class OccupationModel:
    """A naive Bayes classifier stored as sparse tables covering every occupation and feature value.

    A feature value with observed count c in an occupation, and expected count e under independence, multiplies the
    occupation's odds by (1 + s c) / (1 + s e). The feature's strength s is estimated from the overdispersion of its
    counts, so an uninformative feature adds no noise, even for rare occupations.
    """

    occupations: DataFrame
    values: DataFrame
    pairs: DataFrame
    n_jobs: int
    n_pairs: int

    def predict(self, people: DataFrame) -> DataFrame:
        """Add `predicted_occupation`, which is null only if the training set was empty.

        Predicts the most likely occupation given all features. Each distinct feature pattern is scored once.
        """
        if not self.n_jobs:
            return people.withColumn("predicted_occupation", F.lit(None).cast("string"))
        encoded = people.withColumn("_codes", _codes())
        patterns = (
            encoded.select("_codes")
            .distinct()
            .select(F.xxhash64("_codes").alias("id"), F.expr("_codes AS codes"))
        )
        postings = join_lookup(
            self._sharded(), self.values, ["code"], ["job"], at_most=self.n_pairs
        )
        can_broadcast = _BYTES_PER_PAIR * self.n_pairs <= joins.BROADCAST_BYTES
        predictions = materialize(
            (
                _search_broadcast_model
                if can_broadcast
                else self._search_promising_shards
            )(patterns, postings)
        )

        keyed = encoded.withColumn("pattern", F.xxhash64("_codes"))
        with_predictions = join_lookup(
            keyed, predictions, ["pattern"], spread_by=["row_id"], how="left"
        )
        names = self.occupations.selectExpr("job", "occupation AS predicted_occupation")
        with_names = join_lookup(
            with_predictions, names, ["job"], spread_by=["row_id"], how="left"
        )
        return with_names.select(*people.columns, "predicted_occupation")

    def _search_promising_shards(
        self, patterns: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Search each pattern's highest-bound shard first, then only the shards whose bounds reach that score."""
        postings = materialize(postings)
        queries = _with_shard_bounds(patterns, postings).withColumn(
            "log_odds", F.lit(float("-inf"))
        )

        def search_shards(shard_queries: DataFrame) -> DataFrame:
            schema = f"{schema_to_ddl(shard_queries)}, job bigint"
            return broadcast_or_cogroup_lookup(
                shard_queries,
                postings,
                _BYTES_PER_PAIR * self.n_pairs,
                ["shard"],
                _predict_most_likely,
                schema,
            )

        first_pass = materialize(
            search_shards(
                queries.withColumn("shard", F.expr("array_max(bounds).shard"))
            )
        )
        candidate_shards = f"explode(filter(bounds, other -> other.shard != shard AND other.bound >= log_odds - {PRUNING_TOLERANCE}).shard)"
        second_pass = search_shards(
            first_pass.withColumn("shard", F.expr(candidate_shards)).drop(
                "job", "bounds"
            )
        )
        best_job = F.min_by("job", F.struct(-F.col("log_odds"), "job"))
        return (
            first_pass.drop("bounds")
            .union(second_pass)
            .groupBy("id")
            .agg(best_job)
            .toDF("pattern", "job")
        )

    def _sharded(self) -> DataFrame:
        """Return the pairs with their occupation's `shard`. There are at most 32 size tiers."""
        tier = F.floor(F.log(float(SIZE_FACTOR), "job_rows"))
        shards_per_tier = dict(
            self.pairs.groupBy(tier)
            .agg(F.ceil(F.count("*") / PAIRS_PER_SHARD))
            .collect()
        )
        n_shards = F.get(
            F.lit(
                [
                    shards_per_tier.get(i, 1)
                    for i in range(max(shards_per_tier, default=0) + 1)
                ]
            ),
            tier.cast("int"),
        )
        return self.pairs.withColumn(
            "shard", F.shiftleft(tier, 32) + F.pmod("job", n_shards)
        )


def row_role() -> Column:
    """Return 'missing' for rows without an occupation, otherwise 'holdout' or 'training'."""
    is_missing = F.isnull("occupation") | (F.col("occupation") == UNKNOWN)
    return (
        F.when(is_missing, "missing")
        .when(is_holdout(), "holdout")
        .otherwise("training")
    )


def fit_occupation_model(people: DataFrame) -> OccupationModel:
    """Fit the model on all training rows. Naive Bayes needs only counts, so this takes two scans at any size."""
    training = people.filter(row_role() == "training").withColumn(
        "job", F.xxhash64("occupation")
    )
    occupations = materialize(
        training.groupBy("job", "occupation").agg(F.count("*").alias("job_rows"))
    )
    n_jobs, n_rows = occupations.agg(
        F.count("*"), F.coalesce(F.sum("job_rows"), F.lit(1))
    ).first()
    features = training.select("job", F.posexplode(_codes()).alias("answer", "code"))
    counts = materialize(
        features.groupBy("answer", "code", "job").agg(F.count("*").alias("n_rows"))
    )
    n_pairs = counts.count()

    with_job_rows = join_lookup(
        counts,
        occupations.drop("occupation"),
        ["job"],
        spread_by=["code"],
        at_most=n_jobs,
    )
    coincidences = (
        F.expr("sum(n_rows / job_rows * (n_rows - 1)) / sum(n_rows)") * n_rows
    )
    totals = with_job_rows.groupBy("answer", "code").agg(
        F.sum("n_rows").alias("value_rows"), coincidences.alias("found")
    )
    # A pseudocount of one keeps the estimate defined when every value or occupation occurs only once.
    expected = (n_rows - F.count("*")) * ((n_rows - n_jobs) / max(n_rows - 1, 1))
    strength = F.greatest(
        (F.sum("found") + F.count("*")) / (expected + 1) - 1, F.lit(0.0)
    )
    strengths = totals.groupBy("answer").agg(strength.alias("strength"))

    # Safe to broadcast: `strengths` has one row per feature.
    values = materialize(totals.join(F.broadcast(strengths), "answer"))
    weighted = join_lookup(
        with_job_rows,
        values["code", "strength"],
        ["code"],
        spread_by=["job"],
        at_most=n_pairs,
    )
    return OccupationModel(
        occupations,
        values.select(
            "code", (F.col("strength") * F.col("value_rows") / n_rows).alias("rate")
        ),
        weighted.selectExpr(
            "code", "job", "job_rows", "log1p(strength * n_rows) AS support"
        ),
        n_jobs,
        n_pairs,
    )


def _search_broadcast_model(patterns: DataFrame, postings: DataFrame) -> DataFrame:
    """Predict the `job` for each `pattern` with a broadcast model, searching shards of frequent occupations first."""
    model = postings.toArrow()

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids, model_rates = to_numpy_arrays(model, "shard", "rate")
        shards = [
            InvertedLists(model.filter(shard_ids == shard_id))
            for shard_id in np.unique(shard_ids)[::-1]
        ]
        for batch in batches:
            codes = to_numpy_matrix(batch, "codes")
            code_indices = (
                pc.index_in(codes.ravel(), model["code"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            rates = np.append(model_rates, 0)[code_indices].reshape(codes.shape)
            best_jobs = np.zeros(len(batch), np.int64)
            best_log_odds = np.full(len(batch), -np.inf)
            for shard in shards:
                jobs, log_odds = shard.likeliest(codes, rates, best_log_odds)
                is_better = (log_odds > best_log_odds) | (
                    (log_odds == best_log_odds) & (jobs < best_jobs)
                )
                best_jobs[is_better], best_log_odds[is_better] = (
                    jobs[is_better],
                    log_odds[is_better],
                )
            yield pa.record_batch({"pattern": batch["id"], "job": best_jobs})

    return ensure_parallelism(materialize(patterns)).mapInArrow(
        predict_batches, "pattern bigint, job bigint"
    )


def _with_shard_bounds(patterns: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each pattern's `id`, `codes` and `rates`, with per-shard upper `bounds` on the log-odds."""
    size_ranges = (
        postings.groupBy("shard")
        .agg(F.expr("min(job_rows) least"), F.expr("max(job_rows) most"))
        .collect()
    )
    shards = constant(
        [row.asDict() for row in size_ranges],
        "array<struct<shard: bigint, least: double, most: double>>",
    )
    max_scores = postings.groupBy("code", "rate", "shard").agg(
        F.expr("max(support - log1p(rate * job_rows)) AS top")
    )
    scores_by_code = materialize(
        max_scores.groupBy("code", "rate").agg(
            F.expr("collect_list(struct(shard, top)) AS tops")
        )
    )

    features = patterns.select("id", F.posexplode("codes").alias("answer", "code"))
    with_scores = join_lookup(
        features, scores_by_code, ["code"], spread_by=["id"], how="left"
    ).fillna(0.0, "rate")
    per_pattern = with_scores.groupBy("id").agg(
        F.expr("sort_array(collect_list(struct(answer, code, rate, tops))) AS given")
    )
    feature_bound = (
        "greatest(map_from_entries(one.tops)[own.shard], -log1p(one.rate * own.least))"
    )
    shard_bound = f"struct(aggregate(given, log(own.most), (total, one) -> total + {feature_bound}) AS bound, own.shard AS shard)"
    return per_pattern.withColumn("shards", shards).selectExpr(
        "id",
        "given.code AS codes",
        "given.rate AS rates",
        f"transform(shards, own -> {shard_bound}) AS bounds",
    )


def _predict_most_likely(asked: pa.Table, postings: pa.Table) -> pa.Table:
    features = to_numpy_matrix(asked, "codes"), to_numpy_matrix(asked, "rates")
    jobs, log_odds = InvertedLists(postings).likeliest(
        *features, *to_numpy_arrays(asked, "log_odds")
    )
    return with_arrays(asked, log_odds=log_odds, job=jobs)


def _codes() -> Column:
    """Return a row's hashed feature values, plus a constant code that co-occurs with every occupation."""
    return F.array(
        *(hash_feature_value(F.lit(name), answer_value(name)) for name in PREDICTORS),
        F.lit(0),
    )
