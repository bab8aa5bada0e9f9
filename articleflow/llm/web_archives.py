"""Read and write ZIP-packaged web archives, with WARC files under ``archive/`` and CDXJ indexes under ``indexes/``.

Reading takes two distributed steps. ``locate_records`` turns each archive's ZIP directory
and indexes into byte ranges, which can be filtered by URL, and ``read_records`` fetches only those ranges.
Tasks open the files through Arrow, so archives can be stored on a shared mount, HDFS, S3, GCS or Azure.
"""

import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from posixpath import basename, dirname

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from articleflow.files import hadoop_path
from articleflow.functions.expressions import floor_div, let
from articleflow.llm.batches import split_batches_by_bytes
from articleflow.llm.corpus import deduplicate_by_id
from articleflow.llm.warc_format import (
    RECORD_SCHEMA,
    build_gzipped_record,
    format_index_line,
    parse_index,
    parse_records,
)
from articleflow.llm.zip_directory import STORED, open_member, open_range, read_members
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import join_salted, repartition_by_keys

MAX_ARCHIVE_BYTES = 1 << 30
# Capped because an archive's index is sorted in memory before it is written.
MAX_ARCHIVE_RECORDS = 200_000
# Ranges that start in the same split of an archive go to one task, which merges adjacent ranges into one read.
READ_SPLIT_BYTES = 4 << 20
BATCH_BYTES = 4 << 20
BATCH_ROWS = 10_000
WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)
MEMBER_SCHEMA = "archive STRING, name STRING, method INT, offset BIGINT, stored_size BIGINT, size BIGINT"
RANGE_SCHEMA = "archive STRING, url STRING, offset BIGINT, length BIGINT"


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 in uppercase Base32, as used in WARC headers. Ten hex digits map to eight Base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            )
        )

    digits = (string.digits + string.ascii_uppercase)[:32]
    return translate(
        let(sha1(payload), hex_to_base32), digits, string.ascii_uppercase + "234567"
    )


def _map_rows(
    df: DataFrame,
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Apply a row-yielding function with ``mapInArrow``, buffering its output into batches of bounded size."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in generate_rows(batches):
            buffer.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(generate_batches, ddl)


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the largest page id with the same payload, or null if that is the page's own id."""
    eligible_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    hashed = materialize(
        eligible_pages.select("page_id", unhex(sha2("payload", 256)).alias("hash"))
    )
    groups = hashed.groupBy("hash").agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = join_salted(
        hashed, groups.where(col("pages") > 1), ["hash"], ["page_id"]
    )
    revisits = materialize(
        duplicates.where(col("page_id") != col("original")).select(
            "page_id", "original"
        )
    )
    return pages.join(revisits, "page_id", "left")


def _write_member(
    zip_file: zipfile.ZipFile, name: str, chunks: Iterable[bytes]
) -> dict:
    """Write a ZIP member of any size and return its resource entry for ``datapackage.json``."""
    digest, size = hashlib.sha256(), 0
    with zip_file.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": basename(name),
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _write_archive(
    archive: str, pages: Iterator[dict], captured_at: datetime, archive_bytes: int
) -> int:
    """Write pages until the archive is full or the iterator is exhausted, and return the record count."""
    index_lines = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in islice(pages, MAX_ARCHIVE_RECORDS):
            yield (record := build_gzipped_record(page, captured_at))
            index_lines.append(
                format_index_line(
                    page, captured_at, basename(WARC_MEMBER), offset, len(record)
                )
            )
            if (offset := offset + len(record)) >= archive_bytes:
                return

    fs, path = FileSystem.from_uri(archive)
    fs.create_dir(dirname(path))
    with fs.open_output_stream(path, None, BATCH_BYTES) as stream, zipfile.ZipFile(
        stream, "w"
    ) as zip_file:
        resources = [_write_member(zip_file, WARC_MEMBER, generate_records())]
        resources.append(_write_member(zip_file, INDEX_MEMBER, sorted(index_lines)))
        zip_file.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _arrow_uri(uri: str) -> str:
    return "s3://" + uri.removeprefix("s3a://") if uri.startswith("s3a://") else uri


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_TIME,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to archives in a new directory and return the manifest.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the largest id becomes a
    response record and the rest become revisit records. The manifest, ``(archive, records)``, is also saved
    under ``manifest``. Use it when reading: every task attempt writes its own files, and only those from
    successful attempts are listed.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty URL is read back as
    null; spaces, control characters and angle brackets in URLs are percent-encoded. Other columns are
    ignored, and empty input produces no archives. For null and duplicate ids, see ``corpus.deduplicate_by_id``.
    """
    spark = pages.sparkSession
    fs, path = hadoop_path(spark, location)
    output_dir = _arrow_uri(fs.makeQualified(path).toUri().toASCIIString())
    captured_at = captured_at.astimezone(timezone.utc)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        page_iter = (
            page
            for batch in split_batches_by_bytes(batches, "payload", BATCH_BYTES)
            for page in batch.to_pylist()
        )
        for first_page in page_iter:
            archive = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            count = _write_archive(
                archive, chain([first_page], page_iter), captured_at, archive_bytes
            )
            yield {"archive": archive, "records": count}

    payloads = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    prepared = _with_original_ids(payloads, min_revisit_bytes).withColumn(
        "digest", payload_digest("payload")
    )
    manifest = _map_rows(prepared, write_partition, "archive STRING, records BIGINT")
    manifest.write.parquet(f"{location}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{location}/manifest")


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the ``archive`` paths in a directory written by another tool, without reading the files."""
    files = spark.read.format("binaryFile").load(
        location, pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("archive"))


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    fs, path = FileSystem.from_uri(_arrow_uri(archive))
    with fs.open_input_file(path) as file:
        try:
            yield file
        except (KeyError, OSError, ValueError) as error:
            raise ValueError(f"Cannot read {archive}: {error!r}") from error


def _map_archives(
    archives: DataFrame,
    extract_rows: Callable[[pa.NativeFile], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    def generate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with _open_archive(archive) as file:
                yield from ({"archive": archive, **row} for row in extract_rows(file))

    return _map_rows(
        repartition_by_keys(archives.select("archive").dropna(), "archive").distinct(),
        generate_rows,
        ddl,
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Return ``MEMBER_SCHEMA`` rows for each ``archive``, read from its central directory and ZIP64 records."""
    return _map_archives(
        archives,
        lambda file: (member._asdict() for member in read_members(file)),
        MEMBER_SCHEMA,
    )


def _record_ranges(file: pa.NativeFile) -> Iterator[dict]:
    members = list(read_members(file))
    warcs = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    if any(member.method != STORED for member in warcs):
        raise ValueError(
            "WARC members must be stored without ZIP compression to be read by range"
        )
    warcs_by_name = {basename(member.name): member for member in warcs}
    unindexed = set(warcs)
    for index in members:
        if index.name.endswith((".cdxj", ".cdxj.gz", ".cdx", ".cdx.gz")):
            for url, filename, offset, length in parse_index(open_member(file, index)):
                member = warcs_by_name[basename(filename)]
                if offset < 0 or offset + length > member.size:
                    raise ValueError(f"{index.name} points outside {member.name}")
                unindexed.discard(member)
                yield {"url": url, "offset": member.offset + offset, "length": length}
    yield from (
        {"url": None, "offset": member.offset, "length": member.size}
        for member in unindexed
    )


def locate_records(archives: DataFrame) -> DataFrame:
    """Return byte ranges as ``RANGE_SCHEMA`` rows: one per indexed record and one spanning each unindexed WARC member.

    Null and duplicate archive paths are skipped. A corrupt archive fails the job with an error naming the file.
    """
    return _map_archives(archives, _record_ranges, RANGE_SCHEMA)


def _merge_ranges(ranges: Iterator[dict]) -> Iterator[tuple[int, int]]:
    """Merge adjacent or overlapping ranges into ``(offset, length)`` pairs. The input must be sorted by offset."""
    start = end = 0
    for row in ranges:
        if row["offset"] > end:
            yield start, end - start
            start = row["offset"]
        end = max(end, row["offset"] + row["length"])
    yield start, end - start


def read_records(ranges: DataFrame) -> DataFrame:
    """Read the records in the byte ranges as ``warc_format.RECORD_SCHEMA`` rows. Duplicate ranges are read once."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for archive, archive_ranges in groupby(rows, itemgetter("archive")):
            with _open_archive(archive) as file:
                for offset, length in _merge_ranges(archive_ranges):
                    yield from parse_records(open_range(file, offset, length))

    split_id = floor_div(col("offset"), READ_SPLIT_BYTES)
    partitioned = repartition_by_keys(
        ranges.select("archive", "offset", "length"), "archive", split_id
    )
    return _map_rows(
        partitioned.sortWithinPartitions("archive", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``original``: a struct of the record a revisit refers to, or null for non-revisits and missing originals.

    ``records`` must have ``record_id``, ``record_type`` and ``refers_to``, and is scanned several times.
    """
    records = records.drop("original")
    is_revisit = col("record_type").eqNullSafe("revisit")
    row_struct = struct("*")
    originals = records.where(~is_revisit).select(
        col("record_id").alias("target"), row_struct.alias("original")
    )
    revisits = records.where(is_revisit).select(
        "record_id", col("refers_to").alias("target"), row_struct.alias("row")
    )
    resolved = join_salted(
        revisits,
        originals.dropDuplicates(["target"]),
        ["target"],
        ["record_id"],
        "left",
    )
    return resolved.select("row.*", "original").unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Set each revisit's ``payload`` to that of its original, or to null if the original is not in ``records``.

    ``records`` is scanned several times.
    """
    is_revisit = col("record_type") == "revisit"
    payload = when(is_revisit, col("original.payload")).otherwise(col("payload"))
    return resolve_revisits(records).withColumn("payload", payload).drop("original")
