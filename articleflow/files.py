"""Small-file I/O through the Hadoop FileSystem API, to support any location Spark can read."""

from pyspark.sql import SparkSession

# Disable dictionary encoding for embeddings: their values never repeat, so it only adds overhead.
PARQUET_OPTIONS = {"parquet.enable.dictionary#vector.list.element": "false"}


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = hadoop_path(spark, location)
    return fs.isFile(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    fs, path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sorted order, if any, without fetching the others from the JVM."""
    fs, path = hadoop_path(spark, pattern)
    statuses = fs.globStatus(path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, location: str, temp_location: str, text: str
) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    fs, path = hadoop_path(spark, location)
    _, temp_path = hadoop_path(spark, temp_location)
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{location} was published by another writer")
