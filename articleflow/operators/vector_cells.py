"""Cluster documents into cells with spherical k-means, so that approximate search only has to probe a few cells.

Row schemas are the same as in ``vector_search``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from articleflow.functions.expressions import (
    evaluate_struct_once,
    deterministic_uniform,
)
from articleflow.functions.vectors import (
    from_matrix,
    l2_normalize,
    sum_vectors,
    to_matrix,
    to_normalized_matrix,
)
from articleflow.operators.centres import CentreTree
from articleflow.scaling.bounded import collect_bounded
from articleflow.scaling.portions import in_portions, iter_chunks
from articleflow.scaling.scratch import cached
from articleflow.schemas import SEED

# Centroids are broadcast, so their number is capped. This many take 800 MB and cover 69 billion documents.
MAX_CELLS = 1 << 18
SAMPLE_PER_CELL = 256
SAMPLE_PASSES = 2
MAX_SETTLING_PASSES = 100
# Quantization scale: directions within 1 / DIRECTION_STEPS are treated as equal, to absorb float32 rounding error.
DIRECTION_STEPS = 1_000_000
SETTLED_SHARE = 0.95
# A document's assignment has converged unless another centroid is more similar than its own by more than this.
CONVERGENCE_TOLERANCE = 0.001


@dataclass(frozen=True)
class VectorCells:
    """A clustering: ``centres`` has one unit-length centroid per cell, ``members`` each document with its ``cell``."""

    centres: np.ndarray
    members: DataFrame

    @classmethod
    def from_tables(cls, centroids: DataFrame, members: DataFrame) -> "VectorCells":
        table = collect_bounded(centroids, MAX_CELLS, "cells").sort_by("cell")
        return cls(to_matrix(table["centre"]), members)

    def centre_table(self) -> DataFrame:
        """Return the centroids as the ``(cell, centre)`` rows that ``from_tables`` expects."""
        table = pa.table(
            {
                "cell": np.arange(len(self.centres), dtype=np.int32),
                "centre": from_matrix(self.centres),
            }
        )
        return self.members.sparkSession.createDataFrame(table)

    def place(self, documents: DataFrame) -> DataFrame:
        """Assign new documents to their nearest centroid, adding ``cell`` and ``similarity`` columns."""
        return _assign_to_cells(documents, self.centres, self.centres)


def build_cells(
    documents: DataFrame,
    n_cells: int | None = None,
    settle: bool = False,
    samples_per_cell: int = SAMPLE_PER_CELL,
) -> VectorCells:
    """Cluster documents into ``n_cells`` cells, by default the square root of the document count.

    The documents must have passed ``filter_valid_vectors`` and are scanned several times. Centroids are fitted on
    about ``samples_per_cell`` documents each, and every document is assigned to the nearest one. With ``settle``,
    they are refined on all documents until ``SETTLED_SHARE`` of the assignments have converged, and each centroid
    is exactly the mean direction of its members. Members also get their ``similarity`` to their centroid.
    """
    total = documents.count()
    if not total:
        return VectorCells(
            np.empty((0, 1)),
            documents.withColumns({"cell": lit(0), "similarity": lit(0.0)}),
        )
    n_cells = n_cells or math.isqrt(total - 1) + 1
    if n_cells > MAX_CELLS:
        raise ValueError(
            f"At most {MAX_CELLS} cells are supported; ask for fewer than {n_cells}"
        )
    centroids = _fit_centroids(documents, n_cells, n_cells * samples_per_cell / total)
    routing_centroids, centroids = (
        _compute_cell_means(documents, centroids, total)
        if settle
        else (centroids, centroids)
    )
    return VectorCells(
        centroids, _assign_to_cells(documents, routing_centroids, centroids)
    )


def broadcast_centroids(df: DataFrame, centroids: np.ndarray) -> Broadcast:
    """Broadcast the centroid tree as a plain tuple, as executors without this package cannot unpickle its classes."""
    return df.sparkSession.sparkContext.broadcast(tuple(CentreTree.of(centroids)))


def _fit_centroids(documents: DataFrame, n_cells: int, fraction: float) -> np.ndarray:
    with cached(
        documents.filter(deterministic_uniform("doc_id") <= fraction).select("vector")
    ) as sample:
        seeds = _sample_initial_centroids(sample, 2 * n_cells)
        if len(seeds) < n_cells and fraction < 1:
            seeds = _sample_initial_centroids(documents, n_cells)
        centroids, spare_seeds = seeds[:n_cells], seeds[n_cells:]
        for _ in range(SAMPLE_PASSES):
            centroids, has_members, _ = _run_kmeans_iteration(sample, centroids)
            empty_cells = np.flatnonzero(~has_members)[: len(spare_seeds)]
            centroids[empty_cells], spare_seeds = (
                spare_seeds[: len(empty_cells)],
                spare_seeds[len(empty_cells) :],
            )
    return centroids


def _sample_initial_centroids(sample: DataFrame, count: int) -> np.ndarray:
    """Uniformly sample up to ``count`` document vectors with distinct directions."""

    @arrow_udf("array<long>")
    @in_portions
    def quantize_direction(vectors: pa.Array) -> pa.Array:
        normalized = to_normalized_matrix(vectors)
        projection = np.random.default_rng(SEED).normal(size=(normalized.shape[1], 4))
        return from_matrix(
            np.rint(normalized @ projection * DIRECTION_STEPS).astype(np.int64)
        )

    distinct = sample.select(
        "vector", xxhash64(quantize_direction("vector")).alias("draw")
    ).dropDuplicates(["draw"])
    return to_normalized_matrix(
        collect_bounded(distinct.orderBy("draw").limit(count), 2 * MAX_CELLS, "seeds")[
            "vector"
        ]
    )


def _compute_cell_means(
    documents: DataFrame, routing_centroids: np.ndarray, total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means to convergence and return, for non-empty cells, the centroids used for assignment and the means."""
    centroids, has_members, _ = _run_kmeans_iteration(documents, routing_centroids)
    for _ in range(MAX_SETTLING_PASSES):
        routing_centroids = routing_centroids[has_members]
        centroids = centroids[has_members]
        new_centroids, has_members, n_unconverged = _run_kmeans_iteration(
            documents, centroids, routing_centroids
        )
        if n_unconverged <= (1 - SETTLED_SHARE) * total:
            return routing_centroids, centroids
        routing_centroids = centroids
        centroids = new_centroids
    raise RuntimeError(f"The cells did not settle in {MAX_SETTLING_PASSES} passes")


def _run_kmeans_iteration(
    documents: DataFrame,
    centroids: np.ndarray,
    previous_centroids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one k-means iteration.

    Returns the updated centroids, a mask of the non-empty cells, and the number of documents whose assignment
    under ``previous_centroids`` has not converged.
    """
    trees = [
        broadcast_centroids(documents, matrix)
        for matrix in (centroids, previous_centroids)
        if matrix is not None
    ]

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, *previous = (CentreTree(*tree.value) for tree in trees)
        sums, (sizes, n_unconverged) = np.zeros(current.centres.shape), np.zeros(
            (2, len(current.centres)), np.int64
        )
        for (vectors,) in (
            chunk for batch in batches for chunk in iter_chunks(batch["vector"])
        ):
            normalized = to_normalized_matrix(vectors, current.centres.shape[1])
            new_cells = current.nearest(normalized)
            old_cells = previous[0].nearest(normalized) if previous else new_cells
            is_unconverged = (
                normalized * (current.centres[new_cells] - current.centres[old_cells])
            ).sum(axis=1) > CONVERGENCE_TOLERANCE
            order = np.argsort(new_cells, kind="stable")
            cells, offsets = np.unique(new_cells[order], return_index=True)
            sums[cells] += np.array(
                [
                    members.sum(axis=0)
                    for members in np.split(normalized[order], offsets[1:])
                ]
            )
            np.add.at(sizes, new_cells, 1)
            np.add.at(n_unconverged, new_cells[is_unconverged], 1)
        for (cell_ids,) in iter_chunks(pa.array(np.flatnonzero(sizes), pa.int32())):
            cells = cell_ids.to_numpy()
            yield pa.record_batch(
                [cell_ids, from_matrix(sums[cells]), n_unconverged[cells]],
                ["cell", "total", "unsettled"],
            )

    partial_sums = documents.select("vector").mapInArrow(
        sum_by_cell, "cell INT, total ARRAY<DOUBLE>, unsettled BIGINT"
    )
    cell_sums = partial_sums.groupBy("cell").agg(
        sum_vectors(col("total")).alias("total"), F.sum("unsettled").alias("n")
    )
    totals = collect_bounded(cell_sums, MAX_CELLS, "cells")
    for tree in trees:
        tree.unpersist()
    new_centroids = centroids.copy()
    nonempty_cells = totals["cell"].to_numpy()
    new_centroids[nonempty_cells] = to_normalized_matrix(
        totals["total"], centroids.shape[1]
    )
    return (
        new_centroids,
        np.isin(np.arange(len(centroids)), nonempty_cells),
        int(totals["n"].to_numpy().sum()),
    )


def _assign_to_cells(
    documents: DataFrame, routing_centroids: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    """Assign each document to the nearest of ``routing_centroids`` and score it against that row of ``centroids``."""
    tree = broadcast_centroids(documents, routing_centroids)
    means = documents.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("cell INT, similarity DOUBLE")
    @in_portions
    def assign_cell(vectors: pa.Array) -> pa.Array:
        normalized = to_normalized_matrix(vectors, means.value.shape[1])
        cells = CentreTree(*tree.value).nearest(normalized)
        similarity = (normalized * l2_normalize(means.value[cells])).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(cells), pa.array(similarity)], ["cell", "similarity"]
        )

    return documents.select("*", evaluate_struct_once(assign_cell("vector")))
