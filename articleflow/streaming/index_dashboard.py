"""A dashboard of categories and their top keywords, updated incrementally as other jobs write to an index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from articleflow.functions.articles import category_label
from articleflow.operators.keyword_reports import explode_keywords, rank_keywords
from articleflow.scaling.bounded import prefilter
from articleflow.sources.index import DOCUMENTS_TABLE, ensure_index
from articleflow.sources.store import Store
from articleflow.streaming.runner import run_into_store

DASHBOARD_TABLE = "dashboard"
COUNTS_TABLE = "tallies"
TOP_KEYWORDS = 10
_KEYS = ["category", "keyword"]
_DASHBOARD_SCHEMA = "category STRING, documents BIGINT, top_keywords ARRAY<STRING>, top_counts ARRAY<BIGINT>"


def follow_index(
    spark: SparkSession,
    index_location: str,
    location: str,
    checkpoint: str,
    every: str | None = None,
    n: int = TOP_KEYWORDS,
) -> StreamingQuery:
    """Maintain the ``dashboard`` table: the ``documents`` count, ``share`` and top ``n`` keywords per category.

    The stream's input is the index's manifests, so it sees only committed documents. Each micro-batch increments
    the counts for added rows and decrements them for removed rows, which also handles compaction and relabelling.
    """
    ensure_index(spark, index_location)

    def update_dashboard(_: DataFrame, store: Store) -> None:
        index = Store(spark, index_location)
        seen_folders = store.properties.get("index_contents", [])
        dashboard = store.read(DASHBOARD_TABLE, _DASHBOARD_SCHEMA)
        write = store.append
        if (changes := index.changes(DOCUMENTS_TABLE, seen_folders)) is None:
            changes, dashboard, write = (
                index.changes(DOCUMENTS_TABLE, []),
                dashboard.limit(0),
                store.replace,
            )
        added, removed = (
            df.select(
                category_label().alias("category"),
                "unique_keywords",
                lit(sign).alias("documents"),
            )
            for df, sign in zip(changes, (1, -1))
        )
        doc_deltas = added.unionByName(removed)
        keyword_deltas = write(
            COUNTS_TABLE,
            _sum_document_counts(
                explode_keywords(doc_deltas, "category", "documents"), *_KEYS
            ).sort("keyword"),
        )
        top_keywords = rank_keywords(
            _get_top_keyword_candidates(
                store.read(COUNTS_TABLE), keyword_deltas, dashboard
            ),
            ["category"],
            n,
        )
        category_counts = _sum_document_counts(
            doc_deltas.unionByName(dashboard, allowMissingColumns=True), "category"
        )
        store.replace(DASHBOARD_TABLE, _format_dashboard(category_counts, top_keywords))
        store.properties["index_contents"] = index.contents(DOCUMENTS_TABLE)

    manifests = spark.readStream.text(
        f"{index_location}/versions", pathGlobFilter="*.json"
    )
    return run_into_store(manifests, update_dashboard, location, checkpoint, every)


def _sum_document_counts(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.sum("documents").alias("documents"))
        .filter(col("documents") != 0)
    )


def _get_top_keyword_candidates(
    counts: DataFrame, deltas: DataFrame, dashboard: DataFrame
) -> DataFrame:
    """Return total counts for the candidate top keywords.

    Unless a count decreased, the only candidates are the current top keywords and those whose count increased.
    """
    if not deltas.filter(col("documents") < 0).isEmpty():
        return _sum_document_counts(counts, *_KEYS)
    candidates = deltas.select(*_KEYS).union(
        dashboard.select("category", explode("top_keywords"))
    )
    return _sum_document_counts(
        prefilter(counts, candidates.select("keyword")).join(
            candidates, _KEYS, "left_semi"
        ),
        *_KEYS,
    )


def _format_dashboard(category_counts: DataFrame, top_keywords: DataFrame) -> DataFrame:
    sorted_keywords = sort_array(
        collect_list(struct("rank", "keyword", "documents"))
    ).alias("top")
    return category_counts.join(
        top_keywords.groupBy("category").agg(sorted_keywords), "category", "left"
    ).select(
        "category",
        "documents",
        (col("documents") / category_counts.select(F.sum("documents")).scalar()).alias(
            "share"
        ),
        coalesce("top.keyword", array()).alias("top_keywords"),
        coalesce("top.documents", array()).alias("top_counts"),
    )
