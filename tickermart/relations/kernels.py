"""NumPy kernels that run on executors over batches of return vectors or graph edges."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with the task closure, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_distinct_days(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the distinct days on which any vector has a return, in ascending order."""
    return np.sort(pc.unique(pc.list_flatten(vectors["days"])).to_numpy())


def to_dense_matrix(vectors: pa.Table | pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    """Build a dense matrix with one row per vector and one column per day, filling missing returns with 0."""
    rows = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["days"]).to_numpy()
    )
    columns = np.searchsorted(days, pc.list_flatten(vectors["days"]).to_numpy())
    matrix = np.zeros((len(vectors), len(days)))
    matrix[rows, columns] = pc.list_flatten(vectors["returns"]).to_numpy()
    return matrix


def find_similar_row_pairs(
    vectors: pa.Table, first_tile: int, second_tile: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return both row indices and the cosine similarity of each pair (one row per tile) that meets `threshold`."""
    unit_vectors = to_dense_matrix(vectors, get_distinct_days(vectors))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    rows, columns = (
        np.flatnonzero(vectors["tile"].to_numpy() == tile)
        for tile in (first_tile, second_tile)
    )
    cosines = unit_vectors[rows] @ unit_vectors[columns].T
    matches = np.nonzero(
        np.triu(cosines >= threshold, 1)
        if first_tile == second_tile
        else cosines >= threshold
    )
    return rows[matches[0]], columns[matches[1]], cosines[matches]


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to n_nodes - 1 with the smallest node ID in their component, given edges (src[i], dst[i])."""
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels
