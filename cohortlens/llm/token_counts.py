"""Corpus token counts and truncation statistics for any context limit."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.llm.batches import map_text_batches
from cohortlens.llm.byte_pairs import TEXT_BYTES_PER_SLICE, broadcast_encoder
from cohortlens.operators.ranges import descending
from cohortlens.operators.running import RunningSum, with_running_sums
from cohortlens.runtime import materialize


@dataclass(frozen=True)
class LengthHistogram:
    """Exact histogram of document lengths in tokens. All statistics are derived from its suffix sums.

    `table` has one row per distinct length, with `n_tokens`, `n_docs`, `docs_from` (the number of documents of at
    least that length) and `tokens_from` (their total tokens). A corpus of T tokens has at most sqrt(2T) + 1 rows.
    """

    table: DataFrame
    total_docs: int
    total_tokens: int

    @classmethod
    def of_texts(cls, docs: DataFrame, tokenizer_file: str) -> "LengthHistogram":
        """Build the histogram by tokenizing each full text without special tokens.

        Scans the input once and shuffles only counts. Null and empty texts have length 0, duplicate rows are all
        counted, and only the `text` column is read. Empty input produces an empty histogram with totals of 0.
        """
        encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(np.diff(encoder().encode(texts)[1]))

        length = map_text_batches("text", count_tokens, "bigint", TEXT_BYTES_PER_SLICE)
        return cls.of_lengths(docs.select(length.alias("n_tokens")))

    @classmethod
    def of_lengths(cls, docs: DataFrame) -> "LengthHistogram":
        """Build the histogram from an `n_tokens` column, such as token file metadata. Nulls count as 0."""
        length = F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens")
        counts = materialize(docs.groupBy(length).agg(F.count("*").alias("n_docs")))
        sum_exprs = {
            "docs_from": F.col("n_docs"),
            "tokens_from": F.col("n_docs") * F.col("n_tokens"),
        }
        suffix_sums = [
            RunningSum(name, value, [descending("n_tokens")])
            for name, value in sum_exprs.items()
        ]
        totals = counts.agg(
            *(F.coalesce(F.sum(value), F.lit(0)) for value in sum_exprs.values())
        ).first()
        return cls(materialize(with_running_sums(counts, *suffix_sums)), *totals)

    def report(self) -> DataFrame:
        """Return `table` with totals, the cumulative distribution, and the effect of truncating to each length.

        `share_up_to` is the fraction of documents of at most that length. Down to the next observed length, each
        one-token decrease in the limit drops `docs_from` more tokens, so the rows describe every possible limit.
        """
        docs_truncated = F.col("docs_from") - F.col("n_docs")
        tokens_kept = self._tokens_kept(
            F.col("n_tokens"), F.col("docs_from"), F.col("tokens_from")
        )
        return self.table.withColumns(
            {
                "total_docs": F.lit(self.total_docs).cast("bigint"),
                "total_tokens": F.lit(self.total_tokens).cast("bigint"),
                "share_up_to": (self.total_docs - docs_truncated)
                / max(self.total_docs, 1),
                "docs_truncated": docs_truncated,
                "tokens_kept": tokens_kept,
                "tokens_lost": self.total_tokens - tokens_kept,
            }
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """For each `probability`, return the smallest `n_tokens` whose cumulative fraction of documents reaches it."""
        if not all(0 <= probability <= 1 for probability in probabilities):
            raise ValueError("probabilities must lie between 0 and 1")
        target_ranks = [
            {
                "probability": probability,
                "rank": max(1, math.ceil(Fraction(str(probability)) * self.total_docs)),
            }
            for probability in probabilities
        ]
        n_shorter_docs = self.total_docs - F.col("docs_from")
        matching_quantiles = F.filter(
            constant(target_ranks, "array<struct<probability: double, rank: bigint>>"),
            lambda quantile: quantile["rank"].between(
                n_shorter_docs + 1, n_shorter_docs + F.col("n_docs")
            ),
        )
        return self.table.select(F.inline(matching_quantiles), "n_tokens").drop("rank")

    def truncated(self, limits: Sequence[int]) -> DataFrame:
        """Return `docs_truncated`, `tokens_kept` and `tokens_lost` when truncating to each `context_limit`."""
        if not limits or min(limits) < 0:
            raise ValueError("give at least one limit, and none below 0")

        def build_truncation_stats(limit: int) -> Column:
            tail_docs, tail_tokens = (
                F.coalesce(
                    F.max(F.when(F.col("n_tokens") > limit, F.col(sum_col))), F.lit(0)
                )
                for sum_col in ("docs_from", "tokens_from")
            )
            tokens_kept = self._tokens_kept(F.lit(limit), tail_docs, tail_tokens)
            return F.struct(
                F.lit(limit).cast("bigint").alias("context_limit"),
                tail_docs.alias("docs_truncated"),
                tokens_kept.alias("tokens_kept"),
                (self.total_tokens - tokens_kept).alias("tokens_lost"),
            )

        return self.table.agg(
            F.array(*map(build_truncation_stats, limits)).alias("effects")
        ).select(F.inline("effects"))

    def _tokens_kept(
        self, limit: Column, tail_docs: Column, tail_tokens: Column
    ) -> Column:
        return self.total_tokens - tail_tokens + limit * tail_docs
