"""Parquet storage for a tokenized corpus, with selective reads of tokens and metadata."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.llm.batches import (
    to_list_array,
    iter_slices,
    small_batches,
    unpack_binary,
    to_utf8,
)
from cohortlens.llm.byte_pairs import (
    TEXT_BYTES_PER_SLICE,
    BytePairEncoder,
    broadcast_encoder,
)
from cohortlens.operators.ranges import RANGE, KeyRanges
from cohortlens.runtime import materialize, shuffle_width

LEAST_BYTES_PER_TASK = 2**20

_FILE_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, shard_stop bigint, ids array<int>"
)


@dataclass(frozen=True)
class FileLayout:
    """Parquet layout settings. `encoding` ('dictionary' or 'delta') applies to token ids; metadata always uses delta.

    Every page is listed in the column and offset indexes, so a reader can narrow a scan to at most `page_documents`
    rows. Each file holds the tokens for up to about `text_bytes_per_file` of text, or less if tasks would otherwise
    be idle.
    """

    encoding: str = "dictionary"
    text_bytes_per_file: int = 512 * 2**20
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 2**19
    page_documents: int = 256

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        """Return the Spark Parquet writer options. Version 2 pages delta-encode non-dictionary integer columns."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A stream of token ids, stored as one array per document in files range-partitioned by `doc_id`.

    Each row stores its token offsets within its file. A small manifest of per-file totals converts these to global
    offsets, so the corpus is tokenized and written only once.
    """

    spark: SparkSession
    path: str
    shard_offsets: list[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        layout: FileLayout = FileLayout(),
    ) -> "TokenFiles":
        """Tokenize each text, append `end_id`, and write the tokens by ascending `doc_id` to the new directory `path`.

        Null and empty texts produce only `end_id`. Null ids sort last, and ties on id are ordered by text. Other
        columns are not stored. Empty input produces an empty stream. Very long texts are encoded whole and stored as
        a single row. The manifest is written last, so any corpus that can be opened is complete.
        """
        spark = docs.sparkSession
        texts = docs.select(
            F.col("doc_id").cast("bigint"), to_utf8("text").alias("text")
        )
        ranges = _plan_key_ranges(texts, layout)
        sorted_texts = (
            ranges.assign(texts)
            .repartitionById(ranges.count, RANGE)
            .sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
        )
        encoded = sorted_texts.mapInArrow(
            partial(_encode_shard, broadcast_encoder(spark, tokenizer_file), end_id),
            _FILE_SCHEMA,
        )
        with small_batches(spark, TEXT_BYTES_PER_SLICE):
            encoded.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

        manifest = (
            _read_token_rows(spark, path)
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("n_docs"),
                F.max("shard_stop").alias("n_tokens"),
            )
        )
        manifest.write.parquet(f"{path}/manifest")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenFiles":
        """Open a corpus created by `write`. Collects its manifest, which has at most `MAX_RANGES` rows."""
        totals = dict(
            spark.read.schema("shard int, n_tokens bigint")
            .parquet(f"{path}/manifest")
            .collect()
        )
        sizes = (totals.get(shard, 0) for shard in range(max(totals, default=0) + 1))
        return cls(spark, path, list(accumulate(sizes, initial=0)))

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the stream."""
        return self.shard_offsets[-1]

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` (the global token offset), `n_tokens` and `ids` for each document.

        `ids` is read only if selected, and filters on `doc_id` are pushed down to skip row groups and pages.
        Read `ids` inside `small_batches` if executor memory is limited.
        """
        return self._placed(_read_token_rows(self.spark, self.path))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return `documents` clipped to the token range [`start`, `stop`), reading only the overlapping pages."""
        spans = pairwise(self.shard_offsets)
        overlapping_shards = [
            shard
            for shard, (low, high) in enumerate(spans)
            if max(low, start) < min(high, stop)
        ]
        if not overlapping_shards:
            return self.documents().limit(0)
        shard = F.col("shard")
        first = overlapping_shards[0]
        last = overlapping_shards[-1]
        ends_after_start = (shard > first) | (shard == first) & (
            F.col("shard_stop") > start - self.shard_offsets[first]
        )
        starts_before_stop = (shard < last) | (shard == last) & (
            F.col("shard_start") < stop - self.shard_offsets[last]
        )
        docs = self._placed(
            _read_token_rows(self.spark, self.path).filter(
                ends_after_start & starts_before_stop
            )
        )
        low = F.greatest("start", F.lit(start))
        high = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        ids = F.slice(
            "ids", (low - F.col("start") + 1).cast("int"), (high - low).cast("int")
        )
        return docs.select(
            "doc_id",
            low.alias("start"),
            (high - low).alias("n_tokens"),
            ids.alias("ids"),
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        start = F.get(constant(self.shard_offsets, "array<bigint>"), "shard") + F.col(
            "shard_start"
        )
        n_tokens = F.col("shard_stop") - F.col("shard_start")
        return rows.select(
            "doc_id", start.alias("start"), n_tokens.alias("n_tokens"), "ids"
        )


def _plan_key_ranges(texts: DataFrame, layout: FileLayout) -> KeyRanges:
    """Plan one `doc_id` range per file. Files exceed the target size only if more than `MAX_RANGES` are needed."""
    with small_batches(texts.sparkSession):
        sizes = materialize(texts.select("doc_id", F.length("text").alias("size")))
    n_docs, n_bytes = sizes.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    n_tasks = min(shuffle_width(texts.sparkSession), n_bytes // LEAST_BYTES_PER_TASK)
    n_files = max(math.ceil(n_bytes / layout.text_bytes_per_file), n_tasks, 1)
    return KeyRanges.fit(sizes, ["doc_id"], n_docs, n_files, size_col="size")


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FILE_SCHEMA).parquet(f"{path}/tokens")


def _encode_shard(
    encoder: Callable[[], BytePairEncoder],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_written = 0
    for batch in batches:
        for row_slice in iter_slices(
            unpack_binary(batch["text"])[1], TEXT_BYTES_PER_SLICE
        ):
            rows = batch[row_slice]
            ids, offsets = encoder().encode(rows["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            shard_cols = {
                "shard": rows[RANGE],
                "shard_start": n_written + offsets[:-1],
                "shard_stop": n_written + offsets[1:],
            }
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    **shard_cols,
                    "ids": to_list_array(ids, offsets),
                }
            )
            n_written += len(ids)
