"""The message topic between ingestion and enrichment, backed by Kafka or a folder.

Both backends are read as ``(record_id, feed_id, kafka_timestamp, value)``. Both write the output of
``operators.envelopes.to_records``: messages, and rejected payloads that go to a dead-letter queue.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from articleflow.schemas import TABLE_SCHEMAS
from articleflow.sources.tables import stream_parquet_path

_FOLDER_SCHEMA = f"{TABLE_SCHEMAS['topic_records']}, origin STRING, origin_id BIGINT, position INT, reason STRING, lane STRING"
_HEADERS = ("feed_id", "origin", "origin_id", "position", "reason")
_MAX_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as the Parquet partitions ``lane=messages`` and ``lane=refused``, with exactly-once writes."""

    location: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read the messages, including their ``origin``, ``origin_id`` and ``position`` columns.

        A streaming read starts at the earliest file and skips files removed by retention.
        """
        if streaming:
            df = stream_parquet_path(
                spark,
                self.location,
                _FOLDER_SCHEMA,
                self.files_per_batch,
                ignoreMissingFiles="true",
            )
        else:
            df = spark.read.schema(_FOLDER_SCHEMA).parquet(self.location)
        # Records exported from a broker have a null ``lane``.
        return df.filter(col("lane").isNull() | (col("lane") == "messages")).drop(
            "reason", "lane"
        )

    def read_refused(self, spark: SparkSession) -> DataFrame:
        """Read the dead-letter records, each with its raw payload in ``value`` and its rejection ``reason``."""
        df = spark.read.schema(_FOLDER_SCHEMA).parquet(self.location)
        return df.filter(col("lane") == "refused").select(
            "origin", "origin_id", "reason", "value"
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        partition_value = when(col("reason").isNull(), "messages").otherwise("refused")
        writer = records.withColumn("lane", partition_value).writeStream.partitionBy(
            "lane"
        )
        return writer.format("parquet").option("path", self.location)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the dead-letter topic ``<name>.refused``.

    Requires Spark's Kafka connector. Writes are at-least-once.
    """

    servers: str
    name: str

    def read_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset and tolerate data loss from retention."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
        }

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        return self.from_kafka(
            reader.format("kafka").options(**self.read_options()).load()
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            self.to_kafka(records)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
        )

    @staticmethod
    def from_kafka(df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to topic records.

        ``record_id`` combines offset and partition, so it is unique and increases within each partition.
        """
        feed_id = get(
            F.filter("headers", lambda header: header["key"] == "feed_id"), 0
        )["value"]
        return df.select(
            (col("offset") * _MAX_PARTITIONS + col("partition")).alias("record_id"),
            feed_id.cast("string").try_cast("bigint").alias("feed_id"),
            col("timestamp").alias("kafka_timestamp"),
            "value",
        )

    def to_kafka(self, records: DataFrame) -> DataFrame:
        """Convert records to Kafka sink rows. No key is set, so a high-volume feed is spread over all partitions."""
        headers = (
            struct(
                lit(name).alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in _HEADERS
        )
        topic = when(col("reason").isNull(), self.name).otherwise(
            f"{self.name}.refused"
        )
        return records.select(
            topic.alias("topic"), "value", array(*headers).alias("headers")
        )


Topic = FolderTopic | KafkaTopic


def open_topic(uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, and a ``FolderTopic`` otherwise."""
    if uri.startswith("kafka://"):
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name)
    return FolderTopic(uri)
