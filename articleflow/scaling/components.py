"""Connected components of a graph that is too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import join_salted


def as_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Convert each component in a batch of edges to a star graph rooted at its smallest node."""
    endpoints = pa.concat_arrays([edges["node"], edges["parent"]])
    nodes = pc.unique(endpoints).sort()
    src, dst = np.split(pc.index_in(endpoints, value_set=nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], ["node", "parent"]
    )


def _contract_local_components(edges: DataFrame) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(as_stars, batches)

    distinct_edges = (
        edges.filter(col("node") != col("parent")).select("node", "parent").distinct()
    )
    return materialize(
        distinct_edges.mapInArrow(contract_batches, distinct_edges.schema)
    )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to its parent's smallest parent."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = join_salted(edges, grandparents, ["parent"], ["node"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all of its parents to its smallest parent."""
    joined = join_salted(edges, _min_parent_per_node(edges), ["node"], ["parent"])
    return joined.select(
        explode(array("node", "parent")).alias("node"), col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.min("end").alias("first_end")
    )
    return degrees.filter((col("first_end") == 0) & (col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given ``(node, parent)`` edges with ``parent <= node``.

    Large-star and small-star steps alternate (Kiveris et al. 2014), so the number of iterations is
    roughly logarithmic in the longest path. Tasks also contract the edges within each Arrow batch.
    """
    edges = _contract_local_components(edges)
    while not _is_star_forest(edges):
        edges = _contract_local_components(
            _small_star(_contract_local_components(_large_star(edges)))
        )
    return edges
