"""Utilities for running NumPy and Arrow code on size-bounded slices of a column."""

import pickle
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, wraps
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.runtime import materialize

T = TypeVar("T")

SLICE_BYTES = 2**21

_DOCUMENTS_PER_BATCH = 128
_BATCH_SETTINGS = (
    "spark.sql.parquet.columnarReaderBatchSize",
    "spark.sql.execution.arrow.maxBytesPerBatch",
)

# Maps each session inside `small_batches` to its original settings and the byte limit of each active context.
_active_sessions: dict[SparkSession, tuple[list[str], list[int]]] = {}
_sessions_lock = threading.Lock()


@contextmanager
def small_batches(
    spark: SparkSession, batch_bytes: int = SLICE_BYTES
) -> Iterator[None]:
    """Temporarily reduce the session's Parquet reader batch size and cap Arrow batches at about `batch_bytes`.

    Spark's default of thousands of rows per batch is meant for short rows. With whole documents, a batch takes hundreds
    of megabytes on-heap, off-heap and again in Python. When contexts overlap, the lowest limit applies and the last
    one to exit restores the original settings. Batch size does not affect results.
    """

    def apply_settings() -> None:
        for name, value in zip(
            _BATCH_SETTINGS, (_DOCUMENTS_PER_BATCH, min(limits)) if limits else original
        ):
            spark.conf.set(name, value)

    with _sessions_lock:
        original, limits = _active_sessions.setdefault(
            spark, ([spark.conf.get(name) for name in _BATCH_SETTINGS], [])
        )
        limits.append(batch_bytes)
        apply_settings()
    try:
        yield
    finally:
        with _sessions_lock:
            limits.remove(batch_bytes)
            apply_settings()
            if not limits:
                del _active_sessions[spark]


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run under `small_batches`. The job's first argument must be the SparkSession.

    The result is materialized inside the context, because a lazy DataFrame would read its texts later with the original
    batch size. Intended for results that are much smaller than the input texts.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with small_batches(spark):
            return materialize(job(spark, *args, **kwargs))

    return wrapper


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast `args`, which must be of bounded size, and return a getter for `factory(*args)` to call in tasks.

    Each Python worker builds the object once and caches it for as long as its tasks use it.
    """
    broadcast = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(partial(factory, *args))}
    )

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def total_bytes(text: Column | str) -> Column:
    """Return an aggregate expression for the total size of a text column in UTF-8 bytes."""
    return F.coalesce(F.sum(F.octet_length(text)), F.lit(0))


def map_text_batches(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text with an Arrow UDF, passing `func` about `slice_bytes` of whole UTF-8 texts per call."""

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(unpack_binary(texts)[1], slice_bytes):
                yield func(texts[row_slice])

    return F.arrow_udf(compute_slices, result_type)(to_utf8(text))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    return df.withColumns(
        {
            name: struct_col[name]
            for name in df.select(struct_col).schema[0].dataType.names
        }
    )


def iter_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed `limit` by less than one row. Row i spans `offsets[i:i + 2]`."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(offsets) - 1]))


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the first row that brings the binary `column` to at least `limit` bytes."""
    pending, pending_bytes = [], 0
    for batch in batches:
        # Add a fixed per-row overhead so that empty values cannot accumulate without bound.
        ends = (
            pending_bytes
            + unpack_binary(batch[column])[1][1:]
            + 8 * np.arange(1, len(batch) + 1)
        )
        while len(ends) and ends[-1] >= limit:
            n_rows = np.searchsorted(ends, limit) + 1
            yield pa.concat_batches([*pending, batch[:n_rows]])
            pending = []
            batch = batch[n_rows:]
            ends = ends[n_rows:] - ends[n_rows - 1]
            pending_bytes = 0
        if len(ends):
            pending = [*pending, batch]
            pending_bytes = ends[-1]
    if pending:
        yield pa.concat_batches(pending)


def unpack_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data buffer and offsets (the start of each value, then the end of the last)."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. Inverse of `unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def record(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_words(
    texts: pa.Array, byte_classes: bytes, translation: bytes | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning a flat array of words and each text's offsets into it.

    `byte_classes` maps every byte value to a class, with 0 for separators. A word is a run of bytes of the same nonzero
    class, normalized with the `translation` table.
    """
    data, offsets = unpack_binary(texts)
    raw = data.tobytes()
    classes = np.frombuffer(raw.translate(byte_classes), np.uint8)
    is_boundary = np.empty(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[bounds[:-1]])
    starts = bounds[word_runs]
    separators = bytes(value for value in range(256) if not byte_classes[value])
    words = pack_binary(
        raw.translate(translation, separators),
        lengths_to_offsets(bounds[word_runs + 1] - starts),
    )
    return words, np.searchsorted(starts, offsets)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by `keys` so that no group spans two batches. Groups must be of bounded size.

    Yields each batch with its group offsets.
    """
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_columns = [rows[key].to_numpy() for key in keys]
        key_changed = np.any(
            [values[1:] != values[:-1] for values in key_columns], axis=0
        )
        offsets = np.append(0, np.flatnonzero(key_changed) + 1)
        if len(offsets) > 1:
            yield rows.slice(0, offsets[-1]), offsets
        remainder = rows.slice(offsets[-1])
    if remainder is not None and len(remainder):
        yield remainder, np.array([0, len(remainder)])


def hashes_of(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each value in a binary array."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31
