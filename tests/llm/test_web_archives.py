"""Tests for ZIP directories, WARC records and archive round trips. Pages and corrupt files are synthetic."""

import gzip
import io
import json
import zipfile
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from articleflow.llm import web_archives
from articleflow.llm.queries import archive_round_trip
from articleflow.llm.warc_format import parse_records
from articleflow.llm.zip_directory import ZIP64_END, open_member, read_members
from tests.llm.support import collect_by_id, generate_text
from tests.support import make_df, read_rows, collect_rows, collect_sorted_tuples

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING, payload STRING, original STRING"


def make_zip_archive(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name.endswith(".cdxj") else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def resource(url: str, payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n <{url}>\r\nContent-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def test_round_trip_preserves_sample_pages(spark, data_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_rows(data_dir, "pages")
    }
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = {
        page_id: (len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    }
    columns = "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert (
        collect_by_id(archive_round_trip(spark, data_dir), *columns, key="page_id")
        == expected
    )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 10])
def test_reads_members_from_standard_and_zip64_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "archive/ä.warc": b"PK\x01\x02" * 9,
        "empty": b"",
        "indexes/a.cdxj": generate_text(1, 50_000).encode(),
    }
    zip_bytes = make_zip_archive(
        members, comment=b"PK\x05\x06 is only a comment here, not the end record"
    )
    assert (ZIP64_END[0] in zip_bytes) == (zip64_from == 10)
    file = pa.BufferReader(zip_bytes)
    assert {
        member.name: open_member(file, member).read() for member in read_members(file)
    } == members


@pytest.mark.parametrize(
    "damage",
    [lambda data: b"", lambda data: data[:-5], lambda data: b"\0" * 4 + data[4:]],
)
def test_rejects_corrupt_zip_file(damage):
    with pytest.raises(ValueError, match="ZIP file"):
        list(read_members(pa.BufferReader(damage(make_zip_archive({"a": b"content"})))))


def test_rejects_truncated_warc_record():
    with pytest.raises(ValueError, match="cut off"):
        list(
            parse_records(io.BufferedReader(io.BytesIO(resource("u", b"payload")[:-6])))
        )


def test_reads_external_archives_by_index_with_full_scan_fallback(spark, tmp_path):
    first, second = (
        gzip.compress(resource(f"http://{name}.example/", name.encode()))
        for name in "ab"
    )
    unindexed_bytes = b"bytes that no index entry covers, and that are never read"
    entries = [("a", 0, len(first)), ("b", len(first + unindexed_bytes), len(second))]
    index_lines = [
        f"example,{name})/ 2025 "
        + json.dumps(
            {
                "url": f"http://{name}.example/",
                "filename": "one.warc.gz",
                "offset": str(offset),
                "length": str(length),
            }
        )
        for name, offset, length in entries
    ]
    members = {
        "archive/one.warc.gz": first + unindexed_bytes + second,
        "archive/two.warc": resource("http://c.example/", b"c\r\n\r\nWARC/1.0")
        + resource("http://d.example/", b""),
        "indexes/a.cdxj": f'!meta 0 {{"format": "cdxj"}}\n{index_lines[0]}\n'.encode(),
        "indexes/b.cdx.gz": gzip.compress(index_lines[1].encode()),
    }
    (tmp_path / "with space.wacz").write_bytes(make_zip_archive(members))
    archives_df = web_archives.list_archives(spark, str(tmp_path))
    sizes = collect_by_id(web_archives.list_members(archives_df), "size", key="name")
    assert sizes == {name: len(content) for name, content in members.items()}
    ranges_df = web_archives.locate_records(archives_df)
    payloads = collect_sorted_tuples(
        web_archives.read_records(ranges_df.union(ranges_df)), "payload"
    )
    assert payloads == [(b"",), (b"a",), (b"b",), (b"c\r\n\r\nWARC/1.0",)]
    filtered_df = web_archives.read_records(ranges_df.filter("url LIKE '%b.example%'"))
    assert collect_sorted_tuples(filtered_df, "url", "record_type", "payload") == [
        ("http://b.example/", "resource", b"b")
    ]


def test_writes_edge_case_pages_to_multiple_valid_archives(spark, tmp_path):
    long_text = generate_text(1, 1_000_000)
    duplicate_html = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/x y\r\nZ: <1>", long_text),
        (4, "u", duplicate_html),
        (5, "u", duplicate_html),
    ]
    rows = [
        (*page, "extra", "extra") for page in [*pages, pages[-1], (None, "u", "no id")]
    ]
    archives_df = web_archives.write_archives(
        make_df(spark, PAGE_SCHEMA, rows), f"{tmp_path}/a b", 1, archive_bytes=500
    )
    records_df = web_archives.resolve_revisits(
        web_archives.read_records(web_archives.locate_records(archives_df))
    )
    assert collect_by_id(
        records_df.selectExpr("*", "original.payload AS full"),
        "url",
        "payload",
        "full",
        key="page_id",
    ) == {
        1: (None, b"", None),
        2: (None, b"", None),
        3: ("http://a.example/x%20y%0D%0AZ:%20%3C1%3E", long_text.encode(), None),
        4: ("u", b"", duplicate_html.encode()),
        5: ("u", duplicate_html.encode(), None),
    }
    files = list(Path(tmp_path, "a b").glob("*.wacz"))
    assert (
        len(files) == archives_df.count() > 1
        and sum(row["records"] for row in collect_rows(archives_df)) == 5
    )
    for archive in map(zipfile.ZipFile, files):
        for entry in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                entry["hash"]
                == f"sha256:{sha256(archive.read(entry['path'])).hexdigest()}"
            )


def test_result_excludes_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    write_archive = web_archives._write_archive

    def fail_first_attempt(*args) -> int:
        count = write_archive(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return count

    monkeypatch.setattr(web_archives, "_write_archive", fail_first_attempt)
    archives_df = web_archives.write_archives(
        make_df(spark, PAGE_SCHEMA, [(n, "u", str(n)) for n in range(20)]),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("*.wacz"))) == 2 * archives_df.count()
    records_df = web_archives.read_records(web_archives.locate_records(archives_df))
    assert collect_sorted_tuples(records_df, "page_id") == [(n,) for n in range(20)]


def test_round_trip_of_empty_input_returns_no_records(spark, tmp_path):
    make_df(spark, PAGE_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_round_trip(spark, str(tmp_path)).isEmpty()
