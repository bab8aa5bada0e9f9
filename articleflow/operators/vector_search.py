"""Exact top-k search by cosine similarity.

Queries are ``(query_id, vector)`` rows and documents are ``(doc_id, vector)`` rows; both may have
additional columns. Hits have ``query_id``, ``score`` and all document columns except the vector.
Scores are rounded to six decimals for ranking, with ties broken by ascending ``doc_id``.
"""

import operator
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from articleflow.functions.expressions import grade
from articleflow.functions.vectors import is_valid_vector, pack, to_normalized_matrix
from articleflow.operators.centres import SCORES_PER_BATCH
from articleflow.scaling.bounded import collect_if_small
from articleflow.scaling.portions import iter_chunks
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import top_per_group
from articleflow.schemas import DIMS

DEFAULT_TOP_K = 3
HIT_COLUMNS = ("query_id", "rank", "doc_id", "score")
SCORE_DECIMALS = 6
# About 30 MB of 384-dimensional vectors.
MAX_BROADCAST_QUERIES = 20_000
TILE_ROWS = 20_000
_COMPARISON_OPERATORS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<=": operator.le,
    ">=": operator.ge,
}


class Condition(NamedTuple):
    """A search filter that matches documents where ``document_column <relation> query_column``.

    A null query value disables the filter; otherwise a null document value never matches.
    """

    document_column: str
    relation: str
    query_column: str


def get_query_columns(conditions: Sequence[Condition]) -> list[str]:
    return list(dict.fromkeys(condition.query_column for condition in conditions))


def get_document_columns(conditions: Sequence[Condition]) -> list[str]:
    return list(dict.fromkeys(condition.document_column for condition in conditions))


def filter_valid_vectors(df: DataFrame, dims: int = DIMS) -> DataFrame:
    """Return the rows whose vector is valid for cosine search."""
    return df.filter(is_valid_vector(col("vector"), dims))


def with_packed_vectors(df: DataFrame) -> DataFrame:
    """Pack vectors as binary for caching or shuffling. Searches accept both packed and unpacked vectors.

    The input must have passed ``filter_valid_vectors``.
    """
    return (
        df
        if ("vector", "binary") in df.dtypes
        else df.withColumn("vector", pack(col("vector")))
    )


def nearest(
    queries: DataFrame,
    documents: DataFrame,
    k: int = DEFAULT_TOP_K,
    conditions: Sequence[Condition] = (),
    max_broadcast_rows: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return the exact top ``k`` documents per query among those that satisfy ``conditions``.

    Both inputs must have passed ``filter_valid_vectors``. Up to ``max_broadcast_rows`` queries are broadcast
    and answered in one scan, without shuffling the documents. Above that, both sides are shuffled into tiles.
    Either way the cost is O(queries * documents), so see ``approximate_search`` for large query sets.
    """
    queries = queries.select("query_id", "vector", *get_query_columns(conditions))
    local_queries = collect_if_small(queries, max_broadcast_rows)
    if local_queries is None:
        single_cell_dfs = [
            materialize(with_packed_vectors(df)).withColumn("cell", lit(0))
            for df in (queries, documents)
        ]
        return rank_hits(search_cells(*single_cell_dfs, k, conditions).drop("cell"), k)

    broadcast_queries = documents.sparkSession.sparkContext.broadcast(local_queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = _TopKAccumulator(broadcast_queries.value, k, conditions)
        for batch in batches:
            accumulator.offer(pa.table(batch))
        yield from accumulator.hits()

    candidates = documents.mapInArrow(search_partition, _hit_schema(queries, documents))
    return rank_hits(candidates if len(local_queries) else candidates.limit(0), k)


def rank_hits(
    hits: DataFrame, k: int = DEFAULT_TOP_K, keys: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Return the top ``k`` hits per query with a 1-based ``rank``."""
    return top_per_group(
        hits, keys, [grade("score", SCORE_DECIMALS).desc(), "doc_id"], k
    )


def search_cells(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    conditions: Sequence[Condition] = (),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return unranked candidates that include each query's top ``k`` in every ``cell`` it is assigned to.

    Large cells are split into tiles of about ``tile_rows`` queries by ``tile_rows`` documents, so task
    memory is bounded regardless of skew. The broadcast table of shard counts has one row per cell,
    so it is bounded by ``vector_cells.MAX_CELLS``. Both inputs are scanned more than once.
    """

    def count_shards(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / tile_rows).alias(output_column))

    shard_counts = count_shards(queries, "query_shards").join(
        count_shards(documents, "doc_shards"), "cell"
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        shard = pmod(xxhash64(f"{side}_id"), col(f"{side}_shards")).alias(
            f"{side}_shard"
        )
        other_shards = explode(sequence(lit(0), col(f"{other_side}_shards") - 1)).alias(
            f"{other_side}_shard"
        )
        sharded = df.join(broadcast(shard_counts), "cell").select(
            *df.columns, shard, other_shards
        )
        tile_key = concat_ws("/", "cell", "query_shard", "doc_shard")
        # A new struct avoids ambiguous column references when both sides derive from the same table.
        return sharded.select(struct(*df.columns).alias(side), tile_key.alias("tile"))

    def search_tile(tile_queries: pa.Table, tile_docs: pa.Table) -> pa.Table:
        tile_queries = _unpack_tile(tile_queries)
        tile_docs = _unpack_tile(tile_docs)
        results = []
        for (chunk,) in iter_chunks(tile_queries):
            accumulator = _TopKAccumulator(chunk, k, conditions)
            accumulator.offer(tile_docs)
            results.append(accumulator.best)
        return pa.concat_tables(results)

    tiles = (
        assign_tiles(queries, "query", "doc")
        .groupBy("tile")
        .cogroup(assign_tiles(documents, "doc", "query").groupBy("tile"))
    )
    return tiles.applyInArrow(search_tile, _hit_schema(queries, documents))


def _unpack_tile(table: pa.Table) -> pa.Table:
    """Flatten the struct in the first column into a table without copying data."""
    return table.select([0]).flatten().rename_columns(table.field(0).type.names)


def _hit_schema(queries: DataFrame, documents: DataFrame) -> StructType:
    fields = [
        *documents.drop("vector").schema,
        queries.schema["query_id"],
        StructField("score", DoubleType()),
    ]
    return StructType([StructField(field.name, field.dataType) for field in fields])


def build_condition_mask(
    queries: pa.Table, documents: pa.Table, condition: Condition
) -> np.ndarray:
    """Evaluate the condition as a queries-by-documents boolean mask. Compares dense ranks to support any type."""
    query_values = queries[condition.query_column]
    doc_values = documents[condition.document_column]
    all_values = pa.chunked_array(
        query_values.chunks + doc_values.cast(query_values.type).chunks,
        query_values.type,
    )
    ranks = pc.rank(all_values, tiebreaker="dense").to_numpy()
    matches = _COMPARISON_OPERATORS[condition.relation](
        ranks[None, len(query_values) :], ranks[: len(query_values), None]
    )
    return (
        matches & doc_values.is_valid().to_numpy()[None, :]
    ) | query_values.is_null().to_numpy()[:, None]


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * 10**SCORE_DECIMALS + 0.5)


class _TopKAccumulator:
    """Accumulates each query's top ``k`` hits in ``best``, scoring document blocks with bounded matrix products."""

    def __init__(self, queries: pa.Table, k: int, conditions: Sequence[Condition]):
        self._queries = queries
        self._units = to_normalized_matrix(queries["vector"])
        self._k = k
        self._conditions = conditions
        self.best: pa.Table | None = None
        self._askers = np.empty(0, np.int64)

    def _block_hits(
        self, documents: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query indices, document indices and scores of the top hits. Documents must be sorted by id."""
        yield np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        doc_matrix = to_normalized_matrix(documents["vector"]).T
        batch_size = max(1, SCORES_PER_BATCH // max(len(documents), 1))
        for start in range(0, len(self._units) if len(documents) else 0, batch_size):
            scores = self._units[start : start + batch_size] @ doc_matrix
            quantized = _quantize_scores(scores)
            rows = np.arange(len(scores))
            for condition in self._conditions:
                quantized[
                    ~build_condition_mask(
                        self._queries.slice(start, batch_size), documents, condition
                    )
                ] = -np.inf
            for _ in range(self._k):
                top_indices = quantized.argmax(axis=1)
                has_hit = quantized[rows, top_indices] > -np.inf
                yield start + rows[has_hit], top_indices[has_hit], scores[
                    rows, top_indices
                ][has_hit]
                quantized[rows, top_indices] = -np.inf

    def offer(self, documents: pa.Table) -> None:
        for (block,) in iter_chunks(documents):
            self._keep_best(block.sort_by("doc_id"))

    def _keep_best(self, documents: pa.Table) -> None:
        query_indices, doc_indices, scores = map(
            np.concatenate, zip(*self._block_hits(documents))
        )
        hits = documents.drop_columns("vector").take(doc_indices)
        hits = hits.append_column(
            "query_id", self._queries["query_id"].take(query_indices)
        )
        hits = hits.append_column("score", pa.array(scores))
        if self.best is not None:
            hits = pa.concat_tables([self.best, hits])
            query_indices = np.concatenate([self._askers, query_indices])
            order = np.lexsort(
                (
                    pc.rank(hits["doc_id"]).to_numpy(),
                    -_quantize_scores(hits["score"].to_numpy()),
                    query_indices,
                )
            )
            top_indices = order[
                np.arange(len(order))
                - np.searchsorted(query_indices[order], query_indices[order])
                < self._k
            ]
            hits = hits.take(top_indices)
            query_indices = query_indices[top_indices]
        self.best, self._askers = hits, query_indices

    def hits(self) -> list[pa.RecordBatch]:
        return [] if self.best is None else self.best.to_batches()
