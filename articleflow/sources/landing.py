"""Readers for landing files from upstream systems: envelopes as JSON lines and the labeled corpus as CSV."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, xxhash64

from articleflow.functions.text import trim_blanks
from articleflow.schemas import LABELED_CSV_SCHEMA
from articleflow.sources.tables import file_stream

# RFC 4180: quotes are doubled, and quoted fields may span lines. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``place``, each line's index within its file ``split``. A split is read in order by a single task."""
    counters = defaultdict(count)
    for batch in batches:
        line_numbers = [next(counters[split]) for split in batch["split"].to_pylist()]
        yield batch.append_column("place", pa.array(line_numbers, pa.int64()))


def read_envelope_lines(
    spark: SparkSession, location: str, streaming: bool = False
) -> DataFrame:
    """Read the non-blank lines of a landing directory verbatim, using the ``envelope_lines`` schema.

    ``received_at`` is the file's modification time. ``line_id`` depends on the line's position in the file, so
    identical lines are treated as separate records.
    """
    lines = (
        (file_stream(spark) if streaming else spark.read)
        .text(location)
        .select(
            "value",
            xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            ),
            col("_metadata.file_modification_time").alias("received_at"),
        )
    )
    numbered = lines.mapInArrow(
        _number_lines, "value STRING, split BIGINT, received_at TIMESTAMP, place BIGINT"
    )
    return numbered.filter(trim_blanks("value") != "").select(
        xxhash64("split", "place", "value").alias("line_id"),
        lit(None).cast("bigint").alias("feed_id"),
        lit("file").alias("channel"),
        "received_at",
        col("value").alias("envelope"),
    )


def read_labeled_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read ``text`` and ``category`` from the training CSV, dropping its two helper columns. Empty text becomes null.

    Multiline CSV files are not splittable, so provide a large corpus as many files.
    """
    df = spark.read.schema(LABELED_CSV_SCHEMA).options(**CSV_OPTIONS).csv(location)
    return df.select(
        nullif("Text", lit("")).alias("text"), col("Category").alias("category")
    )
