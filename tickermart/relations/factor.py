"""Extract the leading common factor from all tickers' returns.

Given a returns matrix X with one row per ticker, the factor is the leading eigenvector of the day-by-day
Gram matrix X'X. X stays distributed. Each pass over it multiplies X'X by a block of trial vectors and
collects only the product, whose size depends on the number of days rather than the number of tickers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.operators.pinning import Pinned
from tickermart.relations.kernels import to_dense_matrix

SCHEMA = "name string, exposure double, explained double"

# Number of trial vectors per pass. A wider block needs fewer passes but more computation per pass.
BLOCK_WIDTH = 32

_TOLERANCE = 1e-11
_NUM_DAY_CHUNKS = 16


def compute_factor_exposures(
    vectors: Pinned, block_width: int = BLOCK_WIDTH
) -> DataFrame:
    """Compute each ticker's factor exposure (dot product) and the fraction of its squared returns explained.

    The factor's sign is chosen so that the sum of the exposures is non-negative.
    """
    spark = vectors.rows.sparkSession
    if not vectors.count:
        return spark.createDataFrame([], SCHEMA)
    totals_df = (
        vectors.rows.selectExpr("inline(arrays_zip(days, returns))")
        .groupBy("days")
        .agg(F.sum("returns"))
    )
    days, day_totals = (
        column.to_numpy() for column in totals_df.toArrow().sort_by("days").columns
    )
    factor = _compute_leading_eigenvector(vectors.rows, days, block_width)
    if factor @ day_totals < 0:
        factor = -factor

    def project_onto_factor(batches):
        for batch in batches:
            matrix = to_dense_matrix(batch, days)
            exposure = matrix @ factor
            explained_ratio = exposure**2 / np.square(matrix).sum(axis=1)
            yield pa.record_batch(
                {
                    "name": batch["name"],
                    "exposure": exposure,
                    "explained": explained_ratio,
                }
            )

    return vectors.rows.mapInArrow(project_onto_factor, SCHEMA)


def _compute_leading_eigenvector(
    vectors_df: DataFrame, days: np.ndarray, block_width: int
) -> np.ndarray:
    """Compute the leading eigenvector of X'X with block Lanczos, extending the Krylov subspace until convergence."""
    n_days = len(days)
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(n_days, block_width))).Q
    basis = products = np.empty((n_days, 0))
    while True:
        product = _multiply_gram_matrix(vectors_df, days, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        eigenvalue = eigenvalues[-1]
        weights = eigenvectors[:, -1]
        factor = basis @ weights
        basis_size = basis.shape[1]
        if (
            basis_size == n_days
            or np.linalg.norm(products @ weights - eigenvalue * factor)
            <= _TOLERANCE * eigenvalue
        ):
            return factor
        block = np.linalg.qr(np.hstack([basis, product])).Q[:, basis_size:]


def _multiply_gram_matrix(
    vectors_df: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply X'X by a block, computing a partial sum per partition and merging the sums in chunks of days."""
    broadcast_block = vectors_df.sparkSession.sparkContext.broadcast(block)

    def multiply(batches):
        total = None
        for batch in batches:
            matrix = to_dense_matrix(batch, days)
            product = matrix.T @ (matrix @ broadcast_block.value)
            total = product if total is None else total + product
        if total is not None:
            chunks = [
                chunk.tobytes() for chunk in np.array_split(total, _NUM_DAY_CHUNKS)
            ]
            yield pa.record_batch({"slab": range(_NUM_DAY_CHUNKS), "numbers": chunks})

    def sum_chunks(batches):
        totals = {}
        for batch in batches:
            for chunk_id, chunk_bytes in zip(*batch.to_pydict().values(), strict=True):
                totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(chunk_bytes)
        if totals:
            yield pa.record_batch(
                {
                    "slab": list(totals),
                    "numbers": [total.tobytes() for total in totals.values()],
                }
            )

    schema = "slab bigint, numbers binary"
    try:
        chunks = (
            vectors_df.mapInArrow(multiply, schema)
            .repartition("slab")
            .mapInArrow(sum_chunks, schema)
            .collect()
        )
    finally:
        broadcast_block.unpersist()
    return np.frombuffer(
        b"".join(chunk_bytes for _, chunk_bytes in sorted(chunks))
    ).reshape(block.shape)
