"""Turn raw documents into training tokens: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory with the labels and the benchmark. The
filtering stages return rows of `docs` with all columns unchanged, regardless of their names. Null text is treated as
empty, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.batches import small_batches
from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.queries import fit_quality_classifier
from cohortlens.llm.sentence_pieces import encode_pieces
from cohortlens.llm.simhash import drop_near_duplicates
from cohortlens.llm.tables import (
    SENTENCE_PIECE_MODEL,
    load_documents,
    load_table,
    tokenizer_path,
)
from cohortlens.runtime import new_run_dir
from cohortlens.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on their labels. Without labels, all are kept.

    Duplicate rows are either all kept or all dropped.
    """
    return fit_quality_classifier(docs, sf_dir).keep_accepted(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each group of repeated rows, exact duplicates and near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, the SentencePiece `ids` and their `byte_offsets` in the text."""
    encoded_df = encode_pieces(
        docs.select("doc_id", "text"), tokenizer_path(SENTENCE_PIECE_MODEL)
    )
    return encoded_df.selectExpr(
        "doc_id", "CAST(size(ids) AS BIGINT) AS n_tokens", "ids", "byte_offsets"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each result is written as Parquet to `<output>/<stage name>` and read back by the next stage. `output` is a new
    directory, created under the shared directory by default. All stages read their texts in small batches.
    """
    output = output or new_run_dir(spark, "corpus")
    docs = load_documents(spark, sf_dir)
    with small_batches(spark):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
            docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    encoded_df = run(build_session("corpus pipeline"), args.data_dir, args.output)
    print(
        f"{encoded_df.count()} documents are encoded in {args.output}/{STAGES[-1][0]}"
    )


if __name__ == "__main__":
    main()
