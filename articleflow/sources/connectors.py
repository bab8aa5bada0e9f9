"""Export of index documents to an external search engine, through its Spark connector or as JSON lines."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from articleflow.schemas import EXPORT_KEYS, INDEX_COLUMNS


@dataclass(frozen=True)
class Connector:
    """A Spark sink defined by its format name and options. Its JAR must be on the classpath."""

    format: str
    options: Mapping[str, str]

    @classmethod
    def elasticsearch(cls, nodes: str, index: str) -> "Connector":
        """Create an Elasticsearch sink keyed by ``doc_key``, so that replaying a micro-batch is idempotent."""
        return cls(
            "es", {"es.nodes": nodes, "es.resource": index, "es.mapping.id": "doc_key"}
        )

    def write(self, documents: DataFrame) -> None:
        documents.write.format(self.format).options(**self.options).mode(
            "append"
        ).save()


def open_connector(uri: str) -> Connector:
    """Return a connector for the Elasticsearch index at ``es://host:port[,host:port]/index``."""
    if not uri.startswith("es://"):
        raise ValueError(f"Not the address of a search engine: {uri}")
    nodes, _, index = uri.removeprefix("es://").partition("/")
    return Connector.elasticsearch(nodes, index)


def read_exported_documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read exported JSON documents and rename their fields to the index column names."""
    schema = ", ".join(
        f"`{key}` {INDEX_COLUMNS[column]}" for column, key in EXPORT_KEYS.items()
    )
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .json(paths)
        .toDF(*EXPORT_KEYS)
    )
