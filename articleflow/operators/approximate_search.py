"""Approximate cosine similarity search over an inverted file (IVF) index (Jégou et al. 2011).

Each query is compared only with the documents in its nearest ``vector_cells``, regardless of the number of
queries, so its hits depend only on the query and the index. Schemas match those of ``vector_search``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    try_divide,
    xxhash64,
)

from articleflow.operators.cell_routing import Probing, route
from articleflow.operators.vector_cells import VectorCells, build_cells
from articleflow.operators.vector_search import (
    HIT_COLUMNS,
    DEFAULT_TOP_K,
    Condition,
    get_document_columns,
    nearest,
    with_packed_vectors,
    get_query_columns,
    rank_hits,
    search_cells,
)
from articleflow.scaling.scratch import cached, materialize
from articleflow.scaling.skew import join_salted, top_per_group
from articleflow.schemas import SEED

# A hit counts toward recall if its score is at most this far below the exact k-th best score.
RECALL_TOLERANCE = 1e-6


def build_search_index(
    documents: DataFrame, k: int = DEFAULT_TOP_K, conditions: Sequence[Condition] = ()
) -> VectorCells:
    """Build and materialize the IVF cells for ``nearest_in_cells``.

    Among documents with identical vectors and filter values, only the first ``k`` can be hits. Dropping
    the rest leaves results unchanged and prevents duplicates from skewing cell sizes.
    """
    filter_columns = get_document_columns(conditions)
    projected = with_packed_vectors(documents).select(
        "doc_id",
        "vector",
        *filter_columns,
        _row_fingerprint(filter_columns).alias("identity"),
    )
    with cached(
        top_per_group(projected, ["identity"], ["doc_id"], k).drop("identity", "rank")
    ) as pruned_documents:
        cells = build_cells(pruned_documents)
        return VectorCells(cells.centres, materialize(cells.members.drop("similarity")))


def nearest_in_cells(
    queries: DataFrame,
    cells: VectorCells,
    k: int = DEFAULT_TOP_K,
    conditions: Sequence[Condition] = (),
    probe_config: Probing = Probing(),
) -> DataFrame:
    """Return each query's top ``k`` hits in its probed cells as materialized ``(query_id, rank, doc_id, score)`` rows.

    Duplicate queries are searched once. Queries with fewer than ``k`` hits fall back to exact search.
    """
    filter_columns = get_query_columns(conditions)
    projected = with_packed_vectors(queries).select(
        col("query_id").alias("asker"), "vector", *filter_columns
    )
    with (
        cached(
            projected.withColumn("query_id", _row_fingerprint(filter_columns))
        ) as keyed_queries,
        cached(
            route(
                keyed_queries.drop("asker").dropDuplicates(["query_id"]),
                cells,
                probe_config,
                conditions,
            )
        ) as routed,
    ):
        candidates = search_cells(_explode_cells(routed), cells.members, k, conditions)
        hits = materialize(rank_hits(candidates, k).select(*HIT_COLUMNS))
        complete_query_ids = hits.filter(col("rank") == k).select("query_id")
        if not (
            fallback_queries := routed.join(complete_query_ids, "query_id", "left_anti")
        ).isEmpty():
            exact_hits = nearest(fallback_queries, cells.members, k, conditions).select(
                *HIT_COLUMNS
            )
            hits = hits.join(complete_query_ids, "query_id", "left_semi").unionByName(
                exact_hits
            )
        expanded_hits = join_salted(
            keyed_queries.select("asker", "query_id"), hits, ["query_id"], ["asker"]
        )
        return materialize(
            expanded_hits.withColumn("query_id", col("asker")).select(*HIT_COLUMNS)
        )


def measure_recall(
    queries: DataFrame,
    documents: DataFrame,
    n_cells: int,
    probe_counts: Sequence[int],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Report the number of pairs ``compared`` and the ``recall`` against exact search for each probe count."""
    with cached(with_packed_vectors(documents)) as vectors:
        cells = build_cells(vectors, n_cells, settle=True)
        members = materialize(cells.members.drop("similarity"))
    routed = materialize(
        route(
            queries.select("query_id", "vector"),
            cells,
            Probing(max(probe_counts), max(probe_counts)),
        )
    )
    n_queries = routed.count()
    n_documents = members.count()

    probes_col = explode(lit(list(probe_counts))).alias("probes")
    query_probes = routed.select("query_id", "cells", probes_col)
    probed_cells = query_probes.select(
        "query_id", "probes", explode(F.slice("cells", 1, col("probes"))).alias("cell")
    )
    cell_sizes = members.groupBy("cell").agg(count("*").alias("size"))
    pair_count = F.sum(col("count") * col("size")).alias("compared")
    comparison_counts = (
        probed_cells.groupBy("probes", "cell")
        .count()
        .join(cell_sizes, "cell")
        .groupBy("probes")
        .agg(pair_count)
    )

    score_thresholds = (
        nearest(routed, members, k)
        .groupBy("query_id")
        .agg((F.min("score") - RECALL_TOLERANCE).alias("bar"))
    )
    candidates = search_cells(_explode_cells(routed), members, k).join(
        probed_cells, ["query_id", "cell"]
    )
    results = rank_hits(candidates, k, ["query_id", "probes"]).join(
        score_thresholds, "query_id"
    )
    true_positive_counts = results.groupBy("probes").agg(
        count_if(col("score") >= col("bar")).alias("reached")
    )

    report = queries.sparkSession.range(1).select(probes_col)
    return (
        report.join(comparison_counts, "probes", "left")
        .join(true_positive_counts, "probes", "left")
        .fillna(0)
        .select(
            "probes",
            lit(n_queries).cast("long").alias("n_questions"),
            lit(n_documents).cast("long").alias("n_documents"),
            "compared",
            try_divide("reached", lit(n_queries * min(k, n_documents))).alias("recall"),
        )
    )


def _row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the vector and the given columns, used as a deduplication key."""
    values = ["vector", *columns, *(isnull(name) for name in columns)]
    return concat_ws("-", F.hex(xxhash64(*values)), F.hex(xxhash64(lit(SEED), *values)))


def _explode_cells(routed: DataFrame) -> DataFrame:
    return routed.withColumn("cell", explode("cells")).drop("cells")
