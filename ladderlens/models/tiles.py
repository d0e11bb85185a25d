"""Per-task step of the nearest neighbour search: comparing two bounded sets of vectors.

This module is pickled by value, so the library does not need to be installed on the executors.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

MOVE_BATCH_SIZE = 2048


def best_matches(
    queries: pa.Table, candidates: pa.Table, n: int, decimals: int
) -> pa.Table:
    """Return the ``n`` most similar candidates for each query, excluding self-matches.

    Similarities are compared at ``decimals`` decimal places, with ties broken by name.
    Both tables have the columns ``entity``, ``moves`` and ``weights``.
    """
    candidates = candidates.sort_by("entity")
    moves = pc.unique(pc.list_flatten(queries["moves"]))
    similarity = np.zeros((len(queries), len(candidates)))
    for start in range(0, len(moves), MOVE_BATCH_SIZE):
        batch = moves[start : start + MOVE_BATCH_SIZE]
        similarity += (
            _to_dense_matrix(queries, batch) @ _to_dense_matrix(candidates, batch).T
        )

    self_indices = _find_indices(
        queries["entity"], candidates["entity"].combine_chunks()
    )
    similarity[self_indices >= 0, self_indices[self_indices >= 0]] = 0
    # Self-matches and candidates with no shared move must not tie with a score that rounds to 0.
    sort_keys = np.where(similarity > 0, similarity.round(decimals), -1)
    top_indices = np.argsort(-sort_keys, axis=1, kind="stable")[:, :n]
    rows, ranks = np.nonzero(np.take_along_axis(similarity, top_indices, axis=1))
    columns = top_indices[rows, ranks]
    return pa.table(
        {
            "entity": queries["entity"].take(rows),
            "neighbour": candidates["entity"].take(columns),
            "similarity": similarity[rows, columns],
        }
    )


def _to_dense_matrix(vectors: pa.Table, moves: pa.Array) -> np.ndarray:
    """Build a dense weight matrix with one row per vector and one column per given move."""
    lengths = pc.list_value_length(vectors["moves"]).to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = _find_indices(pc.list_flatten(vectors["moves"]), moves)
    mask = columns >= 0
    matrix = np.zeros((len(vectors), len(moves)))
    matrix[rows[mask], columns[mask]] = pc.list_flatten(vectors["weights"]).to_numpy()[
        mask
    ]
    return matrix


def _find_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
