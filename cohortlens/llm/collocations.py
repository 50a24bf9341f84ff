"""Collocation mining: find strongly associated word sequences, such as names and terms for a tokenizer vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.ngram_counts import frequent_ngrams
from cohortlens.operators.joins import join_lookup, salted_join
from cohortlens.operators.ranges import descending
from cohortlens.operators.running import rank_within_groups
from cohortlens.runtime import materialize

SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_pct: int = 80,
    top: int | None = None,
) -> DataFrame:
    """Rank each language's phrases of 2 to `max_words` words that occur at least `min_count` times.

    ASCII letters are lowercased. Texts are split into segments at `.,;:!?` and line breaks, then into words at spaces
    and tabs. `count` is the number of occurrences within segments, including overlaps, and `lang_words` is the total
    word count for the `lang`. `score` is the minimum Dice coefficient over all two-way splits of the phrase, in integer
    millionths. `left_count` and `right_count` are the counts of that split's parts, with ties going to the first split.
    `rank` starts at 1 and orders by score descending, count descending, then the UTF-8 bytes of `phrase`. If given,
    `top` limits the number of phrases per language.

    `n_left` and `n_right` count a phrase's frequent one-word extensions. A phrase is dropped as subsumed if a longer
    phrase accounts for at least `subsumption_pct` percent of its occurrences.

    A null language becomes 'und', and null and empty texts have no words. Rows are not deduplicated, and ids and other
    columns are not read. Empty input gives an empty result. A very long text is indexed whole in its own shard, using
    about 20 times its size in memory.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase has at least two words and one occurrence")
    ngrams, totals = frequent_ngrams(docs, max_words, min_count)
    scored = _with_weakest_split(
        materialize(_drop_subsumed_phrases(ngrams, subsumption_pct)), ngrams
    )
    scored = materialize(join_lookup(scored, totals, ["lang"], spread_by=["phrase"]))
    ranked = rank_within_groups(
        scored, ["lang"], [descending("score"), descending("count"), "phrase"], top
    )
    return ranked.withColumn("rank", F.col("place").cast("bigint")).drop("place")


def _drop_subsumed_phrases(ngrams: DataFrame, subsumption_pct: int) -> DataFrame:
    """Drop phrases subsumed by a longer one. Checking one-word extensions suffices: no longer one is more frequent."""
    subphrases = ngrams.filter("n_words > 2").selectExpr(
        "lang", "count", _prefix_suffix_sql("n_words - 1", "n_words - 1", "phrase")
    )
    agg_exprs = [
        "count_if(NOT is_head) AS n_left",
        "count_if(is_head) AS n_right",
        "max(count) AS strongest",
    ]
    extensions = subphrases.groupBy("lang", "phrase").agg(*map(F.expr, agg_exprs))
    candidates = (
        ngrams.filter("n_words > 1")
        .join(extensions.hint("merge"), ["lang", "phrase"], "left")
        .fillna(0)
    )
    not_subsumed = f"100 * CAST(strongest AS DECIMAL(19)) < {subsumption_pct:d} * CAST(count AS DECIMAL(19))"
    return candidates.filter(not_subsumed).drop("strongest")


def _with_weakest_split(phrases: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split. The join is salted because one word may be in most phrases."""
    splits = phrases.selectExpr("*", "explode(sequence(1, n_words - 1)) AS k")
    parts = splits.selectExpr("*", _prefix_suffix_sql("k", "n_words - k", "part"))
    counts = ngrams.selectExpr("lang", "phrase AS part", "count AS part_count")
    joined = salted_join(
        parts, counts, ["lang", "part"], ["phrase"], "inner"
    ).repartition("lang", "phrase")
    count_exprs = [
        "sum(if(is_head, part_count, 0)) AS left_count",
        "sum(if(is_head, 0, part_count)) AS right_count",
    ]
    dice = f"{2 * SCORE_SCALE} * CAST(count AS DECIMAL(19)) div (left_count + right_count) AS score"
    weakest_split = F.expr(f"min(struct({dice}, k, left_count, right_count)) AS cut")
    split_counts = joined.groupBy(splits.columns).agg(*map(F.expr, count_exprs))
    return (
        split_counts.groupBy(phrases.columns)
        .agg(weakest_split)
        .select(*phrases.columns, "cut.*")
        .drop("k")
    )


def _prefix_suffix_sql(prefix_words: str, suffix_words: str, alias: str) -> str:
    """Build a SQL expression that emits two rows per phrase: its prefix (`is_head` is true) and its suffix."""
    prefix, suffix = (
        f"substring_index(phrase, ' ', {n_words})"
        for n_words in (prefix_words, f"-({suffix_words})")
    )
    return f"stack(2, {prefix}, true, {suffix}, false) AS ({alias}, is_head)"
