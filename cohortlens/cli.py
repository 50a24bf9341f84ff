"""Command-line interface with one subcommand per job, each taking input paths and an output path."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import (
    census,
    code_books,
    feature_space,
    gradebooks,
    ingest,
    learning,
    sales,
    shoppers,
    two_way,
)
from cohortlens.session import build_session
from cohortlens.sources.inputs import CsvFiles, Source
from cohortlens.streaming.census import ingest_census_stream, monitor_bias
from cohortlens.streaming.feed import FileStreamSource
from cohortlens.streaming.shoppers import score_updates, upsert_shoppers

Job = Callable[..., dict[str, DataFrame]]

JOBS: dict[str, Job] = {
    "income-rates": census.income_rates,
    "ingest-census": ingest.ingest_census,
    "infer-csv-schema": ingest.infer_csv_schema,
    "ingest-shoppers": ingest.ingest_shoppers,
    "ingest-sales": ingest.ingest_sales,
    "infer-file-schema": ingest.infer_file_schema,
    "export-census": ingest.export_census,
    "audit-census": census.quality_audit,
    "clean-census": census.clean_census,
    "drop-sparse-answers": census.drop_sparse_answers,
    "reweight-census": census.reweight_complete_cases,
    "income-gaps": census.income_gap_report,
    "education-by-district": census.education_by_district,
    "percent-tables": two_way.percent_tables,
    "classify-incomes": learning.classify_incomes,
    "audit-income-model": learning.audit_income_model,
    "impute-occupations": learning.impute_occupations,
    "profile-shoppers": shoppers.profile_report,
    "segment-shoppers": shoppers.segment_shoppers,
    "explore-dbscan": shoppers.explore_dbscan,
    "segment-on-all-features": feature_space.segment_shoppers,
    "find-dense-groups": feature_space.find_dense_groups,
    "build-hierarchy": feature_space.build_hierarchy,
    "compare-on-all-features": feature_space.compare_models,
    "find-look-alikes": feature_space.find_look_alikes,
    "review-sales": sales.sales_review,
    "monthly-sales": sales.monthly_means,
    "close-gradebooks": gradebooks.gradebook_report,
    "merge-code-changes": code_books.merge_code_changes,
    "stream-census": ingest_census_stream,
    "monitor-bias": monitor_bias,
    "upsert-shoppers": upsert_shoppers,
    "score-updates": score_updates,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job selected on the command line and print the names of its output tables."""
    args = _build_parser().parse_args(argv)
    job, inputs = JOBS[args.job], {}
    for name in _get_params_of_type(job, Source):
        inputs[name] = getattr(args, name)
        if name in args.csv:
            quarantine_path = f"{args.output}/rejected_csv_{name}"
            inputs[name] = CsvFiles(
                inputs[name],
                quarantine_path,
                args.na_values,
                args.multi_line,
                args.pad_short_records,
            )
    for name in _get_params_of_type(job, FileStreamSource):
        inputs[name] = FileStreamSource(
            getattr(args, name), args.files_per_batch, args.interval
        )
    spark = spark or build_session(f"cohortlens {args.job}", settings=dict(args.conf))
    tables = job(spark, output=args.output, **inputs)
    print(f"Tables in {args.output}: {', '.join(tables)}")


def _get_params_of_type(job: Job, param_type: object) -> list[str]:
    """Return the names of the job's parameters annotated with `param_type`. Each becomes a subcommand option."""
    return [
        name
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.annotation == param_type
    ]


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortlens", description="Profile, audit and segment tables with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(csv=[])
        for table in _get_params_of_type(job, Source):
            command.add_argument(
                f"--{table}", required=True, help="location of this table"
            )
        for stream in _get_params_of_type(job, FileStreamSource):
            command.add_argument(
                f"--{stream}",
                required=True,
                help="folder in which Parquet files arrive",
            )
            command.add_argument(
                "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
            )
            command.add_argument(
                "--interval",
                help="keep running and look for files this often, e.g. '1 minute'",
            )
        command.add_argument(
            "--output", required=True, help="folder to save the results in"
        )
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        if tables := _get_params_of_type(job, Source):
            command.add_argument(
                "--csv",
                nargs="+",
                choices=tables,
                help="tables that are CSV rather than Parquet",
            )
            command.add_argument(
                "--na-values",
                nargs="+",
                default=CsvFiles.na_values,
                help="CSV marks for no value",
            )
            command.add_argument(
                "--pad-short-records",
                action="store_true",
                help="accept CSV records that end early",
            )
            command.add_argument(
                "--multi-line",
                action=argparse.BooleanOptionalAction,
                default=CsvFiles.multi_line,
                help="whether quoted CSV fields may hold line breaks; if not, large files are read in parallel",
            )
    return parser
