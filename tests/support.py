"""Helpers for building small test tables and comparing results."""

import json
import math
import re
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from articleflow.schemas import DIMS, TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return make_df(spark, TABLE_SCHEMAS[name], rows)


def make_record(
    record_id: int,
    text: str | None,
    time: datetime = START_TIME,
    feed_id: int = 1,
    **fields,
) -> dict:
    value = json.dumps(
        {"@timestamp": "t", "articles": {"content": text, **fields}}
    ).encode()
    return {
        "record_id": record_id,
        "feed_id": feed_id,
        "kafka_timestamp": time,
        "value": value,
    }


def document(doc_id: int, text: str, time: datetime = START_TIME, **fields) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "kafka_timestamp": time,
        "vector": vector(1),
        **fields,
    }


def make_fetch(
    fetch_id: int, kind: str, body: str | None, time: datetime = START_TIME, **fields
) -> dict:
    response = {"http_status": 200, "elapsed_ms": 50, "body": body}
    return {
        "fetch_id": fetch_id,
        "feed_id": 1,
        "feed_kind": kind,
        "fetched_at": time,
        **response,
        **fields,
    }


def turn(
    message_id: int, turn_number: int, role: str, text: str | None, conv_id: int = 1
) -> dict:
    return {
        "message_id": message_id,
        "conv_id": conv_id,
        "turn": turn_number,
        "role": role,
        "text": text,
        "sent_at": START_TIME,
    }


def make_atom_feed(*entries: str) -> str:
    entries_xml = "".join(f"<entry>{entry}</entry>" for entry in entries)
    return f'<feed xmlns="http://www.w3.org/2005/Atom"><id>feed</id><title>Feed</title>{entries_xml}</feed>'


def land(spark: SparkSession, folder: Path, **tables: Iterable[dict]) -> str:
    """Append rows to the Parquet input tables in `folder` and return its path for use as `data_dir`."""
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def vector(*leading_values: float) -> list[float]:
    return [float(value) for value in leading_values] + [0.0] * (
        DIMS - len(leading_values)
    )


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a repeatable order, selecting only `columns` if given."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(query).to_arrow_table().to_pylist()


def _sort_key(value) -> tuple:
    """Return a nulls-first sort key for mixed values. Floats are ignored because rounding errors may reorder them."""
    if value is None or isinstance(value, float):
        return ()
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (tuple(map(_sort_key, value)),)
    return (value,)


def _values_match(actual, expected) -> bool:
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-6, abs_tol=1e-7)
    if isinstance(expected, list) and isinstance(actual, list):
        return actual == expected or (
            len(actual) == len(expected) and all(map(_values_match, actual, expected))
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that both results have the same columns and multiset of rows, comparing floats to six significant digits."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


class WordVectors:
    """Reference encoder that embeds a single text by averaging its token vectors."""

    def __init__(self, data_dir: str):
        self.vectors = {
            row["token"]: np.array(row["vector"])
            for row in read_rows(data_dir, "token_vectors")
        }

    def __call__(self, text: str | None) -> np.ndarray:
        words = [word.lower() for word in re.findall(r"[^\W_]+", text or "")]
        return np.mean(
            [self.vectors[word] for word in words if word in self.vectors]
            or [np.zeros(DIMS)],
            axis=0,
        )


def l2_normalize(values) -> np.ndarray:
    values = np.asarray(values, dtype=np.float64)
    return values / np.linalg.norm(values, axis=-1, keepdims=True)


def read_searchable_rows(data_dir: str) -> list[dict]:
    def is_valid_vector(values: list | None) -> bool:
        is_complete = values is not None and len(values) == DIMS and None not in values
        return is_complete and np.isfinite(values).all() and any(values)

    return [
        row
        for row in read_rows(data_dir, "article_index")
        if is_valid_vector(row["vector"])
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
