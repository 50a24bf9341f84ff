"""Compare DataFrame operators with pandas and NumPy on skewed data with special characters in column names."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import (
    bias,
    frequencies,
    groups,
    imputation,
    joins,
    ordering,
    quality,
    quantiles,
    ranges,
    rescaling,
    running,
    sets,
    summary,
)
from cohortlens.operators.ranges import RANGE, KeyRanges, descending
from cohortlens.queries.inspection import approx_distinct_counts
from cohortlens.queries.ordering import sample_n
from cohortlens.queries.statistics import approx_quantiles
from cohortlens.sources.records import from_records, range_table
from tests.comparing import assert_same_rows

ID = "row no"
STORE = "tienda-año"
AMOUNT = "net.amount"
KIND = "k`ind"
N_ROWS = 12_000


@pytest.fixture(scope="module")
def frame():
    """Return a pandas DataFrame skewed towards one store, one amount and missing amounts."""
    rng = np.random.default_rng(3)
    stores = np.where(
        rng.random(N_ROWS) < 0.4,
        "hot",
        rng.choice([None, *map(str, range(300))], N_ROWS),
    )
    amounts = np.where(
        rng.random(N_ROWS) < 0.5,
        rng.choice([np.nan, 5, 5], N_ROWS),
        rng.normal(5, 3, N_ROWS),
    )
    kinds = rng.choice([None, "", "a", "A", "é"], N_ROWS)
    return pd.DataFrame(
        {ID: 3 * np.arange(N_ROWS), STORE: stores, AMOUNT: amounts, KIND: kinds}
    )


@pytest.fixture(scope="module")
def table(spark, frame):
    schema = (
        "`row no` bigint, `tienda-año` string, `net.amount` double, `k``ind` string"
    )
    return (
        from_records(spark, frame.to_dict("list"), schema).repartition(5).checkpoint()
    )


@pytest.fixture(autouse=True)
def some_groups_count_as_large(monkeypatch):
    monkeypatch.setattr(groups, "SMALL_GROUP_ROWS", 24)


def to_pandas_by_id(df):
    return df.toArrow().to_pandas().sort_values(ID).reset_index(drop=True)


def test_ranges_are_balanced_with_skewed_key(table):
    assigned_df = KeyRanges.fit(table, [STORE, descending(AMOUNT), ID], N_ROWS).assign(
        table
    )
    sizes = [size for _, size in assigned_df.groupBy(RANGE).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1.5 * N_ROWS / 8


@pytest.mark.parametrize("falling", [False, True])
@pytest.mark.parametrize(
    "key",
    [
        "repeat('é', 1000)",
        "concat(repeat('😀/', 500), md5(string(id)), repeat('z', 1000))",
        "if(id % 50 = 0, NULL, concat(repeat('a', 300), id % 3, repeat('b', 700), left(md5(string(id)), id % 3)))",
    ],
    ids=["hot", "shared_prefix", "nested_prefixes"],
)
def test_long_keys_produce_balanced_ranges_and_correct_row_indexes(
    spark, monkeypatch, key, falling
):
    monkeypatch.setattr(ranges, "shuffle_width", lambda spark: 32)
    monkeypatch.setattr(ranges, "MIN_RANGE_ROWS", 1)
    df = spark.range(6400).selectExpr("id", f"{key} AS key")
    sort_keys = [ranges.SortKey("key", falling), "id"]
    key_ranges = KeyRanges.fit(df, sort_keys, 6400)
    sizes = [size for _, size in key_ranges.assign(df).groupBy(RANGE).count().collect()]
    assert len(sizes) == 32 and max(sizes) < 1.5 * 6400 / 32
    assert sum(len(str(step)) for step in key_ranges.cuts.steps) < 0.6 * 31 * 1000
    actual = running.with_row_index(df, sort_keys).select("row_position", "id")
    assert_same_rows(
        actual,
        enumerate(
            row.id for row in df.orderBy(ranges.to_sort_columns(sort_keys)).collect()
        ),
    )


def test_ranges_balance_bytes_and_row_counts(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 100, 10000, 1) AS size")
    assigned_df = KeyRanges.fit(df, ["id"], 1000, n_ranges=8, size_col="size").assign(
        df
    )
    n_rows, n_bytes = zip(
        *assigned_df.groupBy(RANGE)
        .agg(F.count("*"), F.sum("size"))
        .drop(RANGE)
        .collect()
    )
    assert (
        max(n_rows) <= 2.1 * sum(n_rows) / 8 and max(n_bytes) <= 2.1 * sum(n_bytes) / 8
    )


def test_row_index_follows_mixed_sort_directions_with_nulls_last(table, frame):
    actual = to_pandas_by_id(
        running.with_row_index(table, [descending(KIND), AMOUNT, descending(ID)])
    )
    sorted_pdf = frame.sort_values([KIND, AMOUNT, ID], ascending=[False, True, False])
    assert actual.row_position[sorted_pdf.index].tolist() == list(range(N_ROWS))


def test_running_sums_within_groups(table, frame):
    actual = to_pandas_by_id(running.running_sum(table, AMOUNT, [ID], by=[STORE]))
    np.testing.assert_allclose(
        actual.running_total, frame.groupby(STORE)[AMOUNT].cumsum(), rtol=1e-10
    )


@pytest.mark.parametrize("top", [3, 2000, None])
def test_ranks_within_groups(table, frame, top):
    ranks = frame.groupby(STORE, dropna=False).cumcount() + 1
    actual = to_pandas_by_id(running.rank_within_groups(table, [STORE], [ID], top))
    assert actual.place.tolist() == ranks[ranks <= (top or N_ROWS)].tolist()


@pytest.mark.parametrize(
    "start, stop",
    [(2, 7), (4000, 9000), (-3, None), (-900, -10), (9, 2), (20_000, 20_005)],
)
def test_slices_by_position(table, frame, start, stop):
    actual = ordering.slice_rows(table, [ID], start, stop, col_range=(0, 1))
    assert_same_rows(actual, list(frame[ID][start:stop].items()))


def test_slice_rows_handles_cluster_scale_range_count(monkeypatch, table, frame):
    monkeypatch.setattr(ranges, "shuffle_width", lambda spark: 4096)
    monkeypatch.setattr(ranges, "MIN_RANGE_ROWS", 1)
    actual = ordering.slice_rows(table, [KIND, ID], 5000, 5100, col_range=(0, 1))
    assert_same_rows(
        actual,
        enumerate(frame.sort_values([KIND, ID])[ID].tolist()[5000:5100], start=5000),
    )


def test_sort_by_puts_nulls_last_in_both_directions(table, frame):
    for ascending in (True, False):
        actual = [
            row[ID]
            for row in ordering.sort_by(
                table, AMOUNT, ascending, tie_break=[ID]
            ).collect()
        ]
        assert (
            actual
            == frame.sort_values([AMOUNT, ID], ascending=[ascending, True])[ID].tolist()
        )


def test_exact_quantiles_overall_and_within_groups(table, frame):
    probs = [0, 0.001, 1 / 3, 0.5, 0.999, 1]
    expected = [
        (AMOUNT, float(prob), float(frame[AMOUNT].quantile(prob))) for prob in probs
    ]
    assert_same_rows(quantiles.quantiles(table, [AMOUNT], probs), expected)

    actual = {
        row[STORE]: row
        for row in quantiles.iqr_outliers(table, [AMOUNT], k=1, by=[STORE]).collect()
    }
    for store, values in frame.dropna(subset=AMOUNT).groupby(STORE)[AMOUNT]:
        q1, q3 = values.quantile([0.25, 0.75])
        n_outliers = (~values.between(2 * q1 - q3, 2 * q3 - q1)).sum()
        assert (
            actual[store].q1,
            actual[store].q3,
            actual.pop(store).n_outliers,
        ) == pytest.approx((q1, q3, n_outliers))
    assert not actual


def test_describe_and_histogram_on_float_column(table, frame):
    stats = summary.describe(table).where(F.col("col_name") == AMOUNT).first()
    assert stats[1:] == pytest.approx((*frame[AMOUNT].describe(), frame[AMOUNT].skew()))
    bins = summary.histogram(table, [AMOUNT], bins=17).orderBy("bin_no").collect()
    assert [row.n_values for row in bins] == np.histogram(frame[AMOUNT].dropna(), 17)[
        0
    ].tolist()


def test_statistics_of_constant_sparse_and_all_null_columns(spark):
    data = [
        (0.1, 1, None, -(2**63)),
        (0.1, 2, None, 0),
        (0.1, None, None, 0),
        (0.1, None, None, 2**63 - 1),
    ]
    df = from_records(
        spark, data, "constant double, short bigint, absent bigint, wide bigint"
    )
    skews = dict(summary.skewness(df, ["constant", "short", "absent"]).collect())
    assert skews == {"constant": 0, "short": None, "absent": None}
    assert {
        row.r
        for row in summary.correlation_matrix(df, ["constant", "absent"]).collect()
    } == {None}
    bins = (
        summary.histogram(df, df.columns, bins=2)
        .select("col_name", "bin_no", "n_values")
        .where("n_values > 0")
    )
    assert_same_rows(
        bins,
        [
            ("constant", 1, 4),
            ("short", 0, 1),
            ("short", 1, 1),
            ("wide", 0, 1),
            ("wide", 1, 3),
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_group_aggregates_join_back_with_or_without_broadcast(
    monkeypatch, table, frame, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    by_store = frame.groupby(STORE)[AMOUNT]

    shares = to_pandas_by_id(rescaling.share_within_group(table, [STORE], AMOUNT, ID))
    np.testing.assert_allclose(
        shares.pct,
        (100 * frame[AMOUNT] / by_store.transform("sum"))[frame[STORE].notna()],
    )

    imputed = to_pandas_by_id(
        imputation.impute(table, {AMOUNT: "median", KIND: "mode"}, ID, by=[STORE])
    )
    expected = (
        frame[AMOUNT]
        .fillna(by_store.transform("median"))
        .fillna(frame[AMOUNT].median())
    )
    np.testing.assert_allclose(imputed[AMOUNT], expected)
    assert (
        imputed.n_imputed.tolist() == frame[[AMOUNT, KIND]].isna().sum(axis=1).tolist()
    )


def test_size_estimate_includes_strings_and_nested_types(spark):
    row = "x" * 1000, [[1.0] * 500], {"k": "y" * 2000}
    df = from_records(
        spark, [row], "a string, b array<array<double>>, c map<string, string>"
    )
    assert 7000 < joins.measured_bytes(df) < 7500


def test_reports_handle_special_characters_in_column_names(table, frame):
    assert {
        row.col_name: row.n_missing for row in quality.missing_report(table).collect()
    } == dict(frame.isna().sum())
    assert quality.drop_sparse_columns(table, max_missing_pct=1).columns == [ID, STORE]
    assert (
        quality.duplicate_count(table, [STORE, KIND]).first().n_duplicates
        == frame.duplicated([STORE, KIND]).sum()
    )
    counts = (
        frequencies.value_counts(table, [KIND])
        .orderBy("place")
        .select("category", "n_rows")
        .collect()
    )
    assert list(map(tuple, counts)) == list(frame[KIND].value_counts().items())
    assert bias.cleaning_distribution_shift(table, [KIND]).agg(
        F.sum("n_after")
    ).first()[0] == len(frame.dropna())
    correlations = summary.correlation_matrix(table, [ID, AMOUNT])
    assert correlations.agg(F.min("r")).first()[0] == pytest.approx(
        frame[ID].corr(frame[AMOUNT])
    )


def test_set_operations_treat_nulls_as_equal(spark):
    a, b = (
        from_records(spark, {"v": values}, "v int")
        for values in ([1, 1, 2, None], [2, 3, None])
    )
    assert_same_rows(sets.set_intersect(a, b), [(2,), (None,)])
    assert_same_rows(sets.set_difference(a, b), [(1,)])


def test_range_table_with_negative_step(spark):
    assert_same_rows(range_table(spark, 4, -5, -3), [(4, 0), (1, 1), (-2, 2)])


def test_sample_depends_on_seed_but_not_partitioning(table):
    def sample_ids(df, n, seed):
        return {row[ID] for row in ordering.sample_n(df, n, ID, seed).collect()}

    assert len(sample_ids(table, 100, 1)) == 100
    assert (
        sample_ids(table, 100, 1)
        == sample_ids(table.repartition(3), 100, 1)
        != sample_ids(table, 100, 2)
    )
    assert len(sample_ids(table, 2 * N_ROWS, 1)) == N_ROWS


def test_census_sample_is_uniform(spark, small_dir):
    people = (
        pd.read_parquet(f"{small_dir}/census_people.parquet")
        .set_index("row_id")
        .sort_index()
    )
    sample = sample_n(spark, small_dir).toPandas().set_index("row_id")
    assert len(sample) == sample.index.nunique() == 3000
    assert (sample.capital_gain == people.capital_gain[sample.index].fillna(0)).all()
    deciles = people.index.get_indexer(sample.index) * 10 // len(people)
    assert np.bincount(deciles) / 3000 == pytest.approx([0.1] * 10, abs=0.03)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_approximate_aggregates_stay_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    people = pd.read_parquet(f"{data_dir}/census_people.parquet")
    distinct_rows = approx_distinct_counts(spark, data_dir).collect()
    quantile_rows = approx_quantiles(spark, data_dir).collect()
    assert (len(distinct_rows), len(quantile_rows)) == (16, 20)
    for row in distinct_rows:
        assert row.n_values == people[row.col_name].count()
        assert row.n_distinct == pytest.approx(people[row.col_name].nunique(), rel=0.03)
    for row in quantile_rows:
        values = people[row.col_name].dropna()
        assert (row.n_values, row.estimate is None) == (len(values), values.empty)
        if len(values):
            error = 0.001 + 1 / len(values)
            assert (
                (values < row.estimate).mean() - error
                <= row.pct / 100
                <= (values <= row.estimate).mean() + error
            )


def test_approx_distinct_count_is_invariant_to_duplicates_and_partitioning(spark):
    unique_df = spark.range(0, 100_000, numPartitions=1)
    duplicated_df = unique_df.union(unique_df).repartition(7)
    estimates = [
        quality.approx_distinct_counts(df).first().n_distinct
        for df in (unique_df, duplicated_df)
    ]
    assert estimates[0] == estimates[1]
