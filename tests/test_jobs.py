"""End-to-end job tests covering entry points, saved outputs and idempotency."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens import cli, runtime
from cohortlens.plans import census, code_books, ingest, sales, shoppers
from cohortlens.queries import fairness, loading, statistics
from cohortlens.segmentation.projection import Projection
from cohortlens.sources.inputs import CsvFiles
from cohortlens.sources.records import from_records
from cohortlens.sources.sinks import read_table
from cohortlens.sources.tables import CENSUS_COLUMNS, load_table, table_path
from tests import brute_force, shapes
from tests.comparing import assert_same_rows, run_sql


def test_quality_audit_row_counts_reconcile_after_rerun(spark, tmp_path, awkward_dir):
    lines = load_table(spark, awkward_dir, "census_csv_lines")
    census.quality_audit(spark, lines, str(tmp_path))
    outputs = census.quality_audit(spark, lines, str(tmp_path))
    n_records = outputs["records"].count()
    data_lines = lines.distinct().where("line_no > 1 AND raw_line != ''")
    assert n_records + outputs["rejected_lines"].count() == data_lines.count()
    assert (
        outputs["cleaned"].count() == outputs["table_info"].first().n_rows == n_records
    )
    assert_same_rows(outputs["complete_records"], outputs["cleaned"].dropna())
    assert {folder.name for folder in tmp_path.iterdir()} == {*outputs, "_versions"}


def test_csv_and_parquet_exports_match_source_after_rerun(spark, tmp_path, awkward_dir):
    people = load_table(spark, awkward_dir, "census_people")
    ingest.export_census(spark, people, str(tmp_path))
    exports = ingest.export_census(spark, people, str(tmp_path))
    assert_same_rows(exports["csv"], people)
    assert_same_rows(exports["parquet"], people)
    assert_same_rows(spark.read.parquet(str(tmp_path / "parquet")), people)
    csv_df = spark.read.csv(
        str(tmp_path / "csv"), header=True, multiLine=True, escape='"'
    )
    assert (
        len(pd.read_parquet(tmp_path / "parquet")) == csv_df.count() == people.count()
    )


def test_schema_inference_preserves_column_names(spark, tmp_path, tiny_dir):
    outputs = ingest.infer_csv_schema(
        spark, table_path(tiny_dir, "census_csv_lines"), str(tmp_path)
    )
    columns = outputs["columns"].orderBy("col_position").collect()
    assert outputs["records"].dtypes == [
        (row.col_name, row.data_type) for row in columns
    ]
    assert outputs["records"].toPandas().count().tolist() == [
        row.n_present for row in columns
    ]


def test_income_gaps_cli_accepts_csv_input(spark, tmp_path, tiny_dir):
    people = pd.read_parquet(table_path(tiny_dir, "census_people"))[
        CENSUS_COLUMNS
    ].convert_dtypes()
    people.rename(columns=lambda name: name.replace("_", "-")).to_csv(
        tmp_path / "census.csv", index=False
    )
    source = str(tmp_path / "census.csv")
    output = str(tmp_path / "out")
    cli.main(
        ["income-gaps", "--people", source, "--csv", "people", "--output", output],
        spark,
    )
    assert_same_rows(
        read_table(spark, f"{output}/rates"),
        run_sql(fairness.CENSUS_INCOME_GAP_REPORT_SQL, tiny_dir),
    )
    expected_counts = {"histograms": 60, "sample": 3000, "rejected_csv_people": 0}
    assert {
        name: read_table(spark, f"{output}/{name}").count() for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize("job", cli.JOBS)
def test_cli_command_requires_input(capsys, job):
    with pytest.raises(SystemExit):
        cli.main([job, "--output", "unused"])
    assert "the following arguments are required: --" in capsys.readouterr().err


def test_profile_report_accepts_csv_input(spark, tmp_path, tiny_dir):
    customers = pd.read_parquet(table_path(tiny_dir, "shoppers"))
    customers.to_csv(tmp_path / "shoppers.csv")
    outputs = shoppers.profile_report(
        spark, CsvFiles(str(tmp_path / "shoppers.csv")), str(tmp_path / "out")
    )
    assert_same_rows(
        outputs["profile"], run_sql(statistics.SHOPPER_PROFILE_REPORT_SQL, tiny_dir)
    )
    assert_same_rows(
        outputs["overview"], [(*customers.shape, int(customers.isna().sum().sum()))]
    )


def test_sales_review_accepts_in_memory_records(spark, tmp_path):
    records = [
        (0, "A", "2025-01", 119.5, 3.0, "Hogar"),
        (1, "B", "2025-02", 120.0, None, "Hogar"),
        (2, "C", "2025-02", None, 1.0, None),
        (3, None, None, 110.0, 2.0, "Bazar"),
    ]
    outputs = sales.sales_review(spark, records, str(tmp_path))
    extracts = ("store_a", "store_b_in_month", "store_c", "high_amounts")
    assert [[row.row_id for row in outputs[name].collect()] for name in extracts] == [
        [0],
        [1],
        [2],
        [1],
    ]
    assert_same_rows(
        outputs["month_amounts"], [("B", "2025-02", 120.0), ("C", "2025-02", None)]
    )
    assert [row.ventas_esperadas for row in sorted(outputs["enriched"].collect())] == [
        True,
        True,
        False,
        True,
    ]


def test_dropping_sparse_columns_preserves_rows_at_each_threshold(
    spark, tmp_path, tiny_dir
):
    people = load_table(spark, tiny_dir, "census_people")
    outputs = census.drop_sparse_answers(spark, people, str(tmp_path))
    retained_cols = {
        row.col_name
        for row in outputs["report"].where("kept AND max_missing_pct = 5").collect()
    }
    assert (
        set(outputs["within_5_pct"].columns) == {"row_id", *retained_cols}
        and "occupation" not in retained_cols
    )
    assert (
        outputs["within_0_pct"].count()
        == outputs["within_5_pct"].count()
        == people.count()
    )


def test_pivot_includes_all_columns_and_overwrites_previous_output(
    spark, tmp_path, awkward_dir
):
    wide = sales.monthly_means(
        spark, table_path(awkward_dir, "store_sales"), str(tmp_path)
    )["wide"]
    assert wide.columns == ["tienda", "2025-01", "2025-02", "2025-2"]
    records = [
        (n, "AB"[n % 2], f"month {n:04d}", float(n), 1.0, None) for n in range(2001)
    ]
    sales.monthly_means(spark, records, str(tmp_path))
    wide = pd.read_parquet(tmp_path / "wide").set_index("tienda")
    assert wide.shape == (2, 2001)
    assert wide.stack().to_dict() == {
        (store, month): amount for _, store, month, amount, *_ in records
    }


def test_merge_code_changes_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_dir
):
    books_path = table_path(awkward_dir, "code_books")
    changes = load_table(spark, awkward_dir, "code_changes")
    is_recent = F.dayofmonth("changed_at") > 2
    code_books.merge_code_changes(
        spark, books_path, changes.where(is_recent), str(tmp_path)
    )
    for batch in (changes.where(~is_recent), changes):
        outputs = code_books.merge_code_changes(spark, books_path, batch, str(tmp_path))
        assert_same_rows(
            outputs["entries"], run_sql(loading.CODE_BOOK_UPSERT_SQL, awkward_dir)
        )
    valid_changes = (
        changes.distinct()
        .where("op IN ('put', 'delete')")
        .dropna(subset=["book_id", "user_name"])
    )
    assert (
        outputs["rejected_changes"].count()
        == changes.distinct().count() - valid_changes.count()
    )
    paths_before = set(tmp_path.rglob("*"))
    code_books.merge_code_changes(spark, books_path, changes, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before


def test_segmentation_recovers_ground_truth_clusters(spark, tmp_path):
    true_labels = np.arange(300) % 3
    xy = shapes.lattice(300) / 17 + [
        [[0, 0], [30, 0], [15, 26]][label] for label in true_labels
    ]
    rows = [
        (n, x, y, x + y, f"kind {label}")
        for n, ((x, y), label) in enumerate(zip(xy, true_labels))
    ]
    rows.append((300, None, 0, 0, None))
    customers = from_records(
        spark, rows, "n bigint, a double, b double, c double, kind string"
    )
    outputs = shoppers.segment_customers(
        customers, "n", ["a", "b", "c"], ["kind"], str(tmp_path)
    )

    clusters = [row.cluster for row in outputs["segmented"].orderBy("n").collect()]
    assert clusters == [*brute_force.numbered(true_labels), None]
    assert [row.n for row in outputs["set_aside"].collect()] == [300]
    assert {row.pct for row in outputs["segment_composition"].collect()} == {0, 100}
    counts = {
        "kmeans_trials": 11,
        "ward_trials": 11,
        "dbscan_trials": 80,
        "model_comparison": 3,
        "segment_profile": 9,
    }
    assert {name: outputs[name].count() for name in counts} == counts
    assert Projection.load(spark, str(tmp_path / "projection")).means[
        :2
    ] == pytest.approx(xy.mean(axis=0))


def test_explore_dbscan_saves_top_trials_and_heat_map(spark, tmp_path, tiny_dir):
    outputs = shoppers.explore_dbscan(
        spark, table_path(tiny_dir, "shoppers"), str(tmp_path)
    )
    trials = outputs["trials"].toPandas()
    assert outputs["top_ten"].toPandas().sort_values(
        "place"
    ).silhouette.tolist() == list(trials.silhouette.nlargest(10))
    heat_map = outputs["heat_map"].toPandas().set_index("min_samples").sort_index()
    np.testing.assert_array_equal(
        heat_map, trials.pivot(index="min_samples", columns="eps", values="silhouette")
    )


def test_too_few_distinct_customers_form_one_segment(spark, tmp_path):
    customers = from_records(
        spark,
        [(n, 1.0, 2.0, "x") for n in range(4)],
        "n bigint, a double, b double, kind string",
    )
    segmented = shoppers.segment_customers(
        customers, "n", ["a", "b"], ["kind"], str(tmp_path)
    )["segmented"]
    assert_same_rows(segmented.select("cluster", "model").distinct(), [(0, None)])


def test_checkpoints_and_outputs_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(5))
    assert (
        set(shared_dir.glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 5
    )
    assert Path(runtime.new_run_dir(spark, "job")).parent == shared_dir


def test_cluster_session_requires_shared_dir_config():
    class FakeClusterSession:
        master, conf = "yarn", {}
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(FakeClusterSession())
