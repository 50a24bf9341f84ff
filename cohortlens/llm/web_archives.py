"""Read and write web pages as WARC records in ZIP packages, without extracting the packages.

A package follows the WACZ layout: WARC files under `archive/`, stored without ZIP compression, and CDXJ
indexes under `indexes/` that give each record's offset and length. Tasks access packages through PyArrow file
systems, so they can be stored in a mounted folder, HDFS or an object store.
"""

import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.llm.batches import SLICE_BYTES, iter_slices, unpack_binary, to_utf8
from cohortlens.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    parse_record,
    target_uri,
)
from cohortlens.llm.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    Member,
    ReadRange,
    members,
)
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize
from cohortlens.sources.folders import qualify_path
from cohortlens.sources.records import to_struct_type

MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 2**30
PACKAGE_RECORDS = 100_000

INDEX_SCHEMA = "package string, offset bigint, length bigint, url string, mime string, digest string"

_WARC_NAME = "data.warc.gz"
_READ_CHUNK_BYTES = 2**20
_INDEX_ROWS_PER_BATCH = 4096


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to the new folder `path` and return its packages.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response record
    and the others become revisit records. Rows that share that smallest id are also responses, as are duplicates whose
    ids are all null. Null html is written as an empty payload, a null id or URL reads back as null, and invalid URL
    characters are percent-encoded. Other columns are ignored, and empty input produces no packages. A very large page
    is held entirely in memory and stored as one record, even if its package then exceeds `package_bytes`.

    Each task attempt writes to unique file names. Only packages from successful attempts are added to the manifest,
    so an executor failure neither drops nor duplicates records.
    """
    spark = pages.sparkSession
    hashed_pages = pages.select(
        "page_id", "url", to_utf8("html").alias("payload")
    ).withColumns(
        {"payload_bytes": F.length("payload"), "payload_digest": F.sha2("payload", 256)}
    )
    eligible = hashed_pages.where(F.col("payload_bytes") >= min_revisit_bytes)
    digests = eligible.groupBy("payload_digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n_pages")
    )
    originals = materialize(digests.where("n_pages > 1").drop("n_pages"))
    joined = join_lookup(
        hashed_pages, originals, ["payload_digest"], spread_by=["page_id"], how="left"
    )
    records = joined.withColumn(
        "refers_to", F.nullif("original", "page_id")
    ).withColumn(
        "payload", F.when(F.isnull("refers_to"), F.col("payload")).otherwise(F.lit(b""))
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_packages, qualify_path(spark, f"{path}/packages"), date, package_bytes
    )
    records.mapInArrow(
        write_partition, "package string, n_records bigint"
    ).write.parquet(f"{path}/manifest")
    return list_written_packages(spark, path)


def list_written_packages(spark: SparkSession, path: str) -> DataFrame:
    """Return the path (`package`) and `n_records` of each package that `write_archives` committed under `path`."""
    manifest = spark.read.schema("package string, n_records bigint").parquet(
        f"{path}/manifest"
    )
    return manifest.withColumn(
        "package",
        F.concat(F.lit(qualify_path(spark, f"{path}/packages") + "/"), "package"),
    )


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the paths of packages from any source that match a glob pattern, without reading their contents."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(F.col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one `INDEX_SCHEMA` row per record, with its package byte range. Reads only ZIP directories and indexes."""
    paths = packages.select("package")
    partitioned = paths.repartition(max(paths.count(), 1))
    return partitioned.mapInArrow(
        partial(_read_indexes, to_arrow_schema(to_struct_type(INDEX_SCHEMA))),
        INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read one `RECORD_SCHEMA` record for each row of `index`, which may have been filtered or joined.

    Only the requested byte ranges are read, and adjacent ranges are coalesced. A corrupt package fails the job with an
    error that names the package.
    """
    ranges = index.select("package", "offset", "length").sortWithinPartitions(
        "package", "offset"
    )
    return ranges.mapInArrow(
        partial(_read_ranges, to_arrow_schema(to_struct_type(RECORD_SCHEMA))),
        RECORD_SCHEMA,
    )


def _write_packages(
    folder: str, date: str, package_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[span]
        for batch in batches
        for span in iter_slices(unpack_binary(batch["payload"])[1], SLICE_BYTES)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for first_page in pages:
        file_system, directory = _resolve_filesystem(folder)
        file_system.create_dir(directory)
        name = f"{uuid.uuid4().hex}.wacz"
        with file_system.open_output_stream(
            f"{directory}/{name}"
        ) as stream, zipfile.ZipFile(stream, "w") as package:
            n_records = _write_package_records(
                package, chain([first_page], pages), date, package_bytes
            )
        yield pa.record_batch({"package": [name], "n_records": [n_records]})


def _write_package_records(
    package: zipfile.ZipFile, pages: Iterator[dict], date: str, package_bytes: int
) -> int:
    index_lines = []
    offset = 0
    timestamp = re.sub(r"\D", "", date)
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
        for page in islice(pages, PACKAGE_RECORDS):
            length = warc.write(format_record(page, date))
            entry = {
                "url": target_uri(page["url"]),
                "mime": "text/html" if page["refers_to"] is None else "warc/revisit",
                "digest": f"sha256:{page['payload_digest']}",
                "filename": _WARC_NAME,
                "offset": offset,
                "length": length,
            }
            index_lines.append(
                f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
            )
            offset += length
            if offset >= package_bytes:
                break
    package.writestr("indexes/index.cdxj", "".join(sorted(index_lines)))
    resources = [
        {"path": member.filename, "bytes": member.file_size}
        for member in package.infolist()
    ]
    package.writestr(
        "datapackage.json",
        json.dumps({"profile": "data-package", "resources": resources}),
    )
    return len(index_lines)


def _surt_key(url: str) -> str:
    """Return the URL with its host labels reversed, so that pages from the same site sort together."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _read_indexes(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for package in chain.from_iterable(
        batch["package"].to_pylist() for batch in batches
    ):
        with _open_package(package) as (read_range, file_size):
            entries = _iter_index_entries(
                read_range, list(members(read_range, file_size))
            )
            while rows := [
                {**entry, "package": package}
                for entry in islice(entries, _INDEX_ROWS_PER_BATCH)
            ]:
                yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_index_entries(
    read_range: ReadRange, zip_members: list[Member]
) -> Iterator[dict]:
    indexes = [
        member
        for member in zip_members
        if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name)
    ]
    if not indexes:
        raise ArchiveError("there is no index under indexes/")
    offsets = {
        member.name.removeprefix("archive/"): member.data_offset(read_range)
        for member in zip_members
        if member.name.startswith("archive/") and member.method == STORED
    }
    for line in chain.from_iterable(
        _iter_lines(read_range, index) for index in indexes
    ):
        if line.strip() and not line.startswith(b"!"):
            entry = json.loads(line.split(b" ", 2)[2])
            if entry["filename"] not in offsets:
                raise ArchiveError(
                    f"archive/{entry['filename']} is missing or compressed by ZIP"
                )
            yield {
                **entry,
                "offset": offsets[entry["filename"]] + int(entry["offset"]),
                "length": int(entry["length"]),
            }


def _iter_lines(read_range: ReadRange, member: Member) -> Iterator[bytes]:
    start = member.data_offset(read_range)
    size = member.stored_bytes
    chunks = (
        read_range(start + pos, min(_READ_CHUNK_BYTES, size - pos))
        for pos in range(0, size, _READ_CHUNK_BYTES)
    )
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unsupported compression method {member.method}"
        )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _read_ranges(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for package, package_entries in groupby(entries, itemgetter("package")):
        with _open_package(package) as (read_range, _):
            for spans in _group_adjacent_ranges(package_entries):
                start = spans[0].start
                data = read_range(start, spans[-1].stop - start)
                records = [
                    parse_record(data[span.start - start : span.stop - start])
                    for span in spans
                ]
                yield pa.RecordBatch.from_pylist(records, schema)


def _group_adjacent_ranges(entries: Iterable[dict]) -> Iterator[list[range]]:
    spans = []
    for entry in entries:
        span = range(entry["offset"], entry["offset"] + entry["length"])
        if spans and (
            span.start != spans[-1].stop
            or span.stop - spans[0].start > _READ_CHUNK_BYTES
        ):
            yield spans
            spans = []
        spans.append(span)
    yield spans


@contextmanager
def _open_package(package: str) -> Iterator[tuple[ReadRange, int]]:
    file_system, path = _resolve_filesystem(package)
    with file_system.open_input_file(path) as file:
        try:
            yield (lambda offset, length: file.read_at(length, offset)), file.size()
        except ArchiveError as error:
            raise ArchiveError(f"{package}: {error}") from error


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow file system and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
