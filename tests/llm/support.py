"""Test helpers for generating synthetic text and collecting results by ID."""

import random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, collect_rows

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


class Corpus(NamedTuple):
    """A documents DataFrame and the expected text for each document ID."""

    docs: DataFrame
    texts: dict[int, str]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return make_df(spark, "doc_id BIGINT, text STRING", texts.items())


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Map each ID to its column value, or to a tuple for multiple columns. Assert that IDs are unique."""
    rows = collect_rows(df.select(key, *columns))
    values = {
        row[key]: (
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
        for row in rows
    }
    assert len(values) == len(rows)
    return values


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
