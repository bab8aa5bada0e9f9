"""Distributed loss and gradient computation for the multilayer perceptron over cached blocks of training examples."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from articleflow.functions.vectors import pack, to_matrix

BLOCK_SIZE = 128
# Blocks are cached and multiplied in batches, since larger matrix multiplications are faster per row.
STACK_SIZE = 4 * BLOCK_SIZE
# Above this many partitions, gradients are partially aggregated on the executors first.
GRADIENT_BATCH_SIZE = 128

Layer = tuple[np.ndarray, np.ndarray]
Stack = tuple[np.ndarray, np.ndarray]


def as_layers(params: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """Split flat parameters into per-layer views. MLlib stores each layer as an inputs-by-units matrix, then biases."""
    return [(matrix[:-1], matrix[-1]) for matrix in _as_matrices(params, sizes)]


def _as_matrices(params: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Return one matrix view per layer, with the biases in the last row."""
    matrices = []
    for n_inputs, n_units in pairwise(sizes):
        layer, params = np.split(params, [(n_inputs + 1) * n_units])
        matrices.append(layer.reshape(n_inputs + 1, n_units))
    return matrices


@contextmanager
def cached_blocks(examples: DataFrame, label: Column) -> Iterator[RDD]:
    """Cache examples in batches of up to ``STACK_SIZE`` rows, each a float32 ``vector`` matrix and its class indices.

    An RDD caches them in Python's serialized format, so later passes avoid row conversion and decompression.
    """

    def batch_rows(rows: Iterator[Row]) -> Iterator[Stack]:
        while batch := list(islice(rows, STACK_SIZE)):
            vectors, labels = zip(*batch)
            yield to_matrix(pa.array(vectors, pa.binary())).astype(
                np.float32
            ), np.array(labels)

    blocks = examples.select(pack(col("vector")), label).rdd.mapPartitions(batch_rows)
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def mean_loss(
    blocks: RDD, sizes: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the cross-entropy loss and gradient, averaged within each block and then across blocks, as in MLlib."""
    bc_weights = blocks.context.broadcast(weights)
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), GRADIENT_BATCH_SIZE)))
    totals = blocks.mapPartitions(
        lambda batches: [_sum_block_gradients(batches, sizes, bc_weights.value)]
    ).treeReduce(np.add, depth)
    bc_weights.destroy()
    return totals[1] / totals[0], totals[2:] / totals[0]


def _sum_block_gradients(
    batches: Iterator[Stack], sizes: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    """Return a flat array of a partition's block count, sum of block mean losses and sum of block mean gradients."""
    totals = np.zeros(2 + len(weights))
    layers = _as_matrices(weights, sizes)
    gradients = _as_matrices(totals[2:], sizes)
    for n_rows, same_size_batches in groupby(batches, key=lambda batch: len(batch[0])):
        block_idx = np.arange(n_rows) // BLOCK_SIZE
        block_sizes = np.bincount(block_idx)
        sample_weights = 1 / block_sizes[block_idx]
        # The last column of ones is the bias input. Column-major order keeps a layer's other inputs contiguous.
        activations = [
            np.ones((n_rows, sizes[0] + 1)),
            *(np.ones((n_rows, size + 1), order="F") for size in sizes[1:-1]),
        ]
        deltas = [np.empty((n_rows, size), order="F") for size in sizes[1:]]
        for vectors, labels in same_size_batches:
            activations[0][:, :-1] = vectors
            log_probs = _forward_pass(activations, layers)
            target_idx = (np.arange(n_rows), labels)
            totals[:2] += len(block_sizes), -sample_weights @ log_probs[target_idx]
            np.exp(log_probs, out=deltas[-1])
            deltas[-1][target_idx] -= 1
            deltas[-1] *= sample_weights[:, None]
            _backpropagate(activations, deltas, layers, gradients)
    return totals


def _forward_pass(
    activations: list[np.ndarray], layers: list[np.ndarray]
) -> np.ndarray:
    """Compute the hidden activations in place from ``activations[0]`` and return the class log-probabilities."""
    with np.errstate(over="ignore"):
        for (inputs, next_inputs), layer in zip(pairwise(activations), layers):
            hidden = np.matmul(inputs, layer, out=next_inputs[:, :-1])
            # Apply the sigmoid in place.
            np.exp(np.negative(hidden, out=hidden), out=hidden)
            np.reciprocal(np.add(hidden, 1, out=hidden), out=hidden)
    logits = np.matmul(activations[-1], layers[-1], order="F")
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _backpropagate(
    activations: list[np.ndarray],
    deltas: list[np.ndarray],
    layers: list[np.ndarray],
    gradients: list[np.ndarray],
) -> None:
    """Backpropagate the output layer's deltas and accumulate into ``gradients``. Overwrites the hidden activations."""
    for layer_idx in reversed(range(len(layers))):
        gradients[layer_idx] += activations[layer_idx].T @ deltas[layer_idx]
        if layer_idx:
            hidden = activations[layer_idx][:, :-1]
            prev_delta = np.matmul(
                deltas[layer_idx], layers[layer_idx][:-1].T, out=deltas[layer_idx - 1]
            )
            prev_delta *= hidden
            prev_delta *= np.subtract(1, hidden, out=hidden)
