"""The index mapping that an external search engine requires before it can ingest documents."""

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from articleflow import files
from articleflow.functions.dates import is_unparseable_date
from articleflow.functions.vectors import is_valid_vector
from articleflow.schemas import DIMS
from articleflow.sources.index import MAPPING, SIMILARITY


def mapping_document(dims: int = DIMS) -> dict:
    """Build the request body for creating the external index."""
    properties = {}
    for field, _, field_type in MAPPING:
        parent, _, name = field.rpartition(".")
        nested = (
            properties.setdefault(parent, {"type": "nested", "properties": {}})
            if parent
            else None
        )
        settings = (
            {"dims": dims, "index": True, "similarity": SIMILARITY}
            if field_type == "dense_vector"
            else {}
        )
        (nested["properties"] if nested else properties)[name] = {
            "type": field_type,
            **settings,
        }
    return {"mappings": {"properties": properties}}


def _flatten_fields(parent: dict, prefix: str = "") -> Iterator[tuple[str, dict]]:
    for name, settings in parent.get("properties", {}).items():
        yield prefix + name, settings
        yield from _flatten_fields(settings, f"{prefix}{name}.")


def export_mapping(documents: DataFrame, location: str, dims: int = DIMS) -> DataFrame:
    """Write the mapping to a JSON file, read it back and return each field's invalid document count (``refused``).

    The write is skipped if the file already contains this mapping. A file with other content is never overwritten.
    """
    spark = documents.sparkSession
    mapping_json = json.dumps(mapping_document(dims), indent=2) + "\n"
    if (
        not files.is_file(spark, location)
        or files.read_text(spark, location) != mapping_json
    ):
        files.write_text_atomically(
            spark, location, f"{location}.{uuid.uuid4().hex}.draft", mapping_json
        )
    violations = {
        "date": is_unparseable_date(col("published_at")),
        "dense_vector": ~is_valid_vector(col("vector"), dims),
    }
    field_stats = (
        struct(
            lit(field).alias("field"),
            lit(settings["type"]).alias("mapping_type"),
            lit(settings.get("dims")).cast("int").alias("dims"),
            lit(settings.get("index")).cast("boolean").alias("indexed"),
            lit(settings.get("similarity")).cast("string").alias("similarity"),
            count_if(violations.get(settings["type"], lit(False))).alias("refused"),
        )
        for field, settings in _flatten_fields(
            json.loads(files.read_text(spark, location))["mappings"]
        )
    )
    return documents.agg(array(*field_stats).alias("fields")).select(inline("fields"))
