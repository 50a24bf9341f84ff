"""Input tables and tokenizer files for corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.folders import get_file_size, is_file
from cohortlens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"

N_FOLDS = 5

_REPARTITION_BYTES_RANGE = range(4 * 2**20, 128 * 2**20)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`. The table is expected to have at least the columns in `SCHEMAS`."""
    return spark.read.parquet(table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table for expensive per-row processing.

    A single small file often has only one row group, so it is repartitioned to use all cores.
    """
    docs = load_table(spark, data_dir, "documents")
    path = table_path(data_dir, "documents")
    needs_repartition = (
        is_file(spark, path) and get_file_size(spark, path) in _REPARTITION_BYTES_RANGE
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if needs_repartition
        else docs
    )


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def in_fold(fold: int) -> Column:
    """Return whether a row is in `fold`, by CRC-32 of `doc_id` as a string modulo `N_FOLDS`. Null ids never match."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    ).eqNullSafe(fold)


def hashable_columns(docs: DataFrame) -> list[str]:
    """Return the columns that can be hashed to spread duplicate texts across partitions. Spark cannot hash maps."""
    return [name for name, data_type in docs.dtypes if "map<" not in data_type]
