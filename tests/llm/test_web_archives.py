"""Test web archive round trips and in-place reads of packages written by Python's `zipfile`."""

import gzip
import hashlib
import io
import json
import shutil
import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cohortlens.llm import web_archives
from cohortlens.llm.web_archives import (
    find_packages,
    read_index,
    read_records,
    write_archives,
)
from cohortlens.llm.zip_directory import ArchiveError, members
from cohortlens.sources.records import from_records
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, collect_tuples

SCHEMA = "page_id bigint, url string, html string"


def make_edge_case_pages():
    # Synthetic pages; one payload mimics WARC and ZIP framing.
    framing = "WARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06" + "\r\n" * 60
    size_boundary_rows = [
        (900 + i, html) for i, html in enumerate(["é" * 50, "x" * 99, framing] * 2)
    ]
    rows = [
        *make_edge_case_rows(),
        *size_boundary_rows,
        (None, framing),
        *((2000 - i, "hot " * 50) for i in range(40)),
    ]
    return [
        (page_id, f"https://www.example.org/{page_id}" if html else None, html)
        for page_id, html in rows
    ]


def expected(pages):
    for page_id, url, html in pages:
        payload = (html or "").encode()
        min_id = min(
            (
                other_id
                for other_id, _, text in pages
                if text == html and other_id is not None
            ),
            default=None,
        )
        original_id = min_id if len(payload) >= 100 and min_id != page_id else None
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        yield page_id, url, record_type, original_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), stored_payload


def test_round_trip_with_revisits(spark, tmp_path, nothing_fits):
    pages = from_records(spark, make_edge_case_pages(), SCHEMA).withColumns(
        {"payload": F.lit(1), "original": F.lit(2)}
    )
    output_dir = tmp_path / "with space"
    packages = write_archives(pages, str(output_dir), package_bytes=3000)
    package_paths = list((output_dir / "packages").iterdir())
    # Simulate an orphan file left by a task attempt that fails after closing a package.
    shutil.copy(package_paths[0], output_dir / "packages/orphan.wacz")

    index = read_index(packages)
    assert len(package_paths) > 3
    assert_same_rows(
        collect_tuples(read_records(index).drop("record_id", "captured_at")),
        expected(make_edge_case_pages()),
    )
    assert collect_tuples(
        read_records(index.filter("url LIKE '%/900'")), "payload"
    ) == [("é".encode() * 50,)]
    with zipfile.ZipFile(package_paths[0]) as package:
        assert package.testzip() is None
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )


def test_url_escaping_prevents_header_injection(spark, tmp_path):
    # Synthetic URL that attempts CRLF injection.
    pages = from_records(
        spark, [(1, "http://example.org/a b\r\nWARC-Type: revisit", "text")], SCHEMA
    )
    records = read_records(read_index(write_archives(pages, str(tmp_path))))
    assert collect_tuples(records, "record_type", "url") == [
        ("response", "http://example.org/a%20b%0D%0AWARC-Type:%20revisit")
    ]


def make_third_party_package(warc_compression=zipfile.ZIP_STORED):
    """Build a package with non-gzipped records, a gzipped and deflated index, and a comment that mimics a ZIP end record."""
    body = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: urn:x\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    entries = [
        {"url": "urn:x", "filename": "a.warc", "offset": offset, "length": len(body)}
        for offset in ("0", 2 * len(body))
    ]
    index = b"".join(
        gzip.compress(f"x 2020 {json.dumps(entry)}\n".encode()) for entry in entries
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        package.writestr("pages/padding.bin", bytes(500_000))
        package.writestr("archive/a.warc", body * 3, warc_compression)
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_without_reading_entire_file(
    spark, tmp_path, monkeypatch, zip64
):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    data, read_sizes = make_third_party_package(), []
    assert (b"PK\x06\x06" in data) == zip64

    def read_range(offset, length):
        read_sizes.append(length)
        return data[offset : offset + length]

    _, warc, _ = members(read_range, len(data))
    assert (
        read_range(warc.data_offset(read_range), warc.stored_bytes).count(b"hello") == 3
        and sum(read_sizes) < 70_000
    )
    (tmp_path / "other.wacz").write_bytes(data)
    records = read_records(read_index(find_packages(spark, f"{tmp_path}/*.wacz")))
    assert (
        collect_tuples(records, "page_id", "record_type", "payload")
        == [(None, "resource", b"hello")] * 2
    )


def test_rejects_invalid_packages(spark, tmp_path):
    # One package is deliberately truncated; the other has a ZIP-compressed WARC member.
    data = make_third_party_package()[:-200]
    with pytest.raises(ArchiveError):
        list(members(lambda offset, length: data[offset : offset + length], len(data)))
    (tmp_path / "deflated.wacz").write_bytes(
        make_third_party_package(zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(PythonException, match="deflated.wacz.*compressed by ZIP"):
        read_index(find_packages(spark, f"{tmp_path}/*.wacz")).collect()


def test_empty_input(spark, tmp_path):
    write_archives(from_records(spark, [], SCHEMA), str(tmp_path))
    assert read_records(
        read_index(web_archives.list_written_packages(spark, str(tmp_path)))
    ).isEmpty()
