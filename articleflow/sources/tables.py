"""Read the input tables from Parquet with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from articleflow.files import is_file
from articleflow.schemas import TABLE_SCHEMAS

# Streams process a backlog in micro-batches of this size, so an interruption loses little progress.
BATCH_BYTES = 256 << 30


def table_location(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a Parquet file or folder using the table's schema from ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(location)


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that limits micro-batches to ``files_per_batch`` files, or else about ``BATCH_BYTES``."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)


def stream_parquet_path(
    spark: SparkSession,
    location: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files in a folder. A single file is read once."""
    if is_file(spark, location):
        # The file source only accepts folders and glob patterns.
        folder, _, file_name = location.rpartition("/")
        location = f"{folder or '.'}/{{{file_name}}}"
    return (
        file_stream(spark, files_per_batch)
        .schema(schema)
        .options(**options)
        .parquet(location)
    )


def stream_parquet(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``read_parquet``."""
    return stream_parquet_path(spark, location, TABLE_SCHEMAS[table], files_per_batch)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a folder of input tables."""
    return read_parquet(spark, table_location(data_dir, table), table)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Streaming version of ``read_table``."""
    return stream_parquet(spark, table_location(data_dir, table), table)
