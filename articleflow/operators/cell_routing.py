"""Select the ``vector_cells`` to probe for each query. Schemas match those in ``vector_search``."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, struct, when

from articleflow.functions.vectors import to_normalized_matrix
from articleflow.operators.centres import CentreTree
from articleflow.operators.vector_cells import (
    MAX_CELLS,
    VectorCells,
    broadcast_centroids,
)
from articleflow.operators.vector_search import (
    Condition,
    build_condition_mask,
    get_query_columns,
)
from articleflow.scaling.bounded import collect_bounded
from articleflow.scaling.portions import in_portions


class Probing(NamedTuple):
    """Search limits: each query probes between ``least`` and ``most`` cells, nearest first.

    Within these limits, a query probes every cell whose centroid is within ``1 + slack`` times the cosine distance
    to the nearest centroid (as in Chen et al. 2021). Queries near many cell boundaries therefore probe more cells.
    """

    least: int = 4
    most: int = 64
    slack: float = 0.2


def _collect_single_value_cells(members: DataFrame, column: str) -> pa.Table:
    single_value = when(F.min(column) == F.max(column), F.min(column)).alias(column)
    return collect_bounded(
        members.groupBy("cell").agg(single_value).dropna(), MAX_CELLS, "cells"
    )


def route(
    queries: DataFrame,
    cells: VectorCells,
    config: Probing,
    conditions: Sequence[Condition] = (),
) -> DataFrame:
    """Add the ordered array of ``cells`` to probe for each query. Queries are routed independently.

    Near-duplicates can fill many cells, and a query that filters them out should not waste probes there.
    A cell is therefore skipped if all its members share one value that a query condition excludes.
    """
    if not len(cells.centres):
        return queries.withColumn("cells", array().cast("array<int>"))
    max_probes = min(config.most, len(cells.centres))
    tree = broadcast_centroids(queries, cells.centres)
    uniform_cells = [
        _collect_single_value_cells(cells.members, condition.document_column)
        for condition in conditions
    ]

    @arrow_udf("array<int>")
    @in_portions
    def select_probe_cells(query_structs: pa.Array) -> pa.Array:
        batch = pa.Table.from_struct_array(query_structs)

        def build_mask(rows: np.ndarray, group: np.ndarray) -> np.ndarray:
            mask = np.ones((len(rows), len(group)), bool)
            for condition, table in zip(conditions, uniform_cells):
                _, group_idx, table_idx = np.intersect1d(
                    group, table["cell"].to_numpy(), True, return_indices=True
                )
                query_values = batch.select([condition.query_column]).take(rows)
                mask[:, group_idx] &= build_condition_mask(
                    query_values, table.take(table_idx), condition
                )
            return mask

        ids, cosines = CentreTree(*tree.value).closest(
            to_normalized_matrix(batch["vector"]), max_probes, build_mask
        )
        is_near = 1 - cosines <= (1 + config.slack) * (1 - cosines[:, :1])
        probe_mask = (is_near | (np.arange(max_probes) < config.least)) & np.isfinite(
            cosines
        )
        return pa.ListArray.from_arrays(
            np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32),
            ids[probe_mask],
        )

    return queries.withColumn(
        "cells", select_probe_cells(struct("vector", *get_query_columns(conditions)))
    )
