"""Truncated SVD of a user-by-movie matrix, without densifying it.

Spark aggregates over users, so the driver collects only one row per movie. The top components are
computed iteratively, with one pass over the users per iteration. The full spectrum requires the
movie Gram matrix. Both methods fail fast if the catalogue is too large for the driver memory limit.
"""

import logging
import math
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.functions.vectors import dot, add_scaled_vector
from halfstar.operators import kernels
from halfstar.operators.joins import LookupTable, join_lookup, look_up_all
from halfstar.operators.sampling import DEFAULT_SEED
from halfstar.operators.similarity import as_vectors, pack_shards, compute_pairwise_sums
from halfstar.sources.schemas import ID_COLUMNS
from halfstar.sources.scratch import materialize, materialize_with_totals, tidy

logger = logging.getLogger(__name__)

# Maximum size of an array collected to the driver, which needs about five times as much memory.
COLLECTED_BYTES = 2 * 1024**3
# Components up to this size are broadcast. Larger ones are joined to the cells as a table.
BROADCAST_BYTES = 64 * 1024**2
PRODUCTS_PER_FETCH = 20_000_000

# Each iteration adds rank + SPARE_DIRECTIONS vectors to the basis, which restarts when full.
SPARE_DIRECTIONS = 22
STEPS_PER_RESTART = 16
MAX_ITERATIONS = 300
# Convergence tolerance for a component's residual norm, relative to its eigenvalue.
NEGLIGIBLE_THRESHOLD = 1e-9
# Values below this fraction of the largest eigenvalue are treated as rounding error.
NEGLIGIBLE = 1e-13


class LowRankFactors(NamedTuple):
    """A matrix factorization into per-user ``scores`` and per-movie ``loadings``.

    Attributes:
        squares: The sum of squared scores for each component, in descending order.
    """

    users: DataFrame
    movies: DataFrame
    squares: np.ndarray

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict a value for each of ``pairs``, dropping those with an unknown user or movie."""
        lookups = [
            LookupTable(materialize(self.users), ["user_id"]),
            LookupTable(self.movies, ["movie_id"]),
        ]
        prediction = dot("scores", "loadings", len(self.squares)).alias("prediction")
        return look_up_all(pairs, lookups, "inner").select(*pairs.columns, prediction)


class ShiftedMatrix:
    """A sparse matrix of ``z`` values plus a per-movie ``shift`` that also applies to missing cells.

    Args:
        shift: An expression over a movie's ``sum`` of z, the number of ``users`` and the columns
            of ``per_movie``.
    """

    def __init__(
        self, cells: DataFrame, shift: Column, per_movie: DataFrame | None = None
    ) -> None:
        self.cells = materialize(cells.select(*ID_COLUMNS, "z"))
        self.users = self.cells.select("user_id").distinct().count()
        movie_stats = self.cells.groupBy("movie_id").agg(
            F.sum("z").alias("sum"), F.sum(col("z") ** 2).alias("squares")
        )
        if per_movie is not None:
            movie_stats = movie_stats.join(per_movie, "movie_id")
        movie_stats, totals = materialize_with_totals(
            movie_stats.withColumn("users", lit(self.users)).withColumn("shift", shift),
            squares=expr("sum(squares + 2 * sum * shift + users * shift * shift)"),
        )
        self.movies: int = totals["rows"]
        self.sum_of_squares: float = totals["squares"] or 0.0

        self._require_room(4)
        movie_stats = movie_stats.select(
            "movie_id", "sum", "squares", "shift"
        ).toArrow()
        self._ids, self._sums, self._squares, self._shift = (
            column.to_numpy() for column in movie_stats.sort_by("movie_id").columns
        )

    def leading_factors(self, rank: int) -> LowRankFactors:
        """Compute the best approximation of a small ``rank`` by restarted block Lanczos iteration.

        Raises:
            ArithmeticError: The components did not converge within ``MAX_ITERATIONS`` iterations.
        """
        block_size = rank + SPARE_DIRECTIONS
        self._require_room(block_size * STEPS_PER_RESTART)
        basis = gram_basis = np.empty((self.movies, 0))
        if not self.movies:
            return self._factors(basis, np.empty(0))

        block = np.random.default_rng(DEFAULT_SEED).normal(
            size=(self.movies, block_size)
        )
        for iteration in range(1, MAX_ITERATIONS + 1):
            block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
            basis = np.hstack([basis, block])
            gram_basis = np.hstack([gram_basis, self._gram_times(block)])
            eigenvalues, rotation = _eigenpairs(basis.T @ gram_basis)
            eigenvalues = eigenvalues[:block_size]
            components = basis @ rotation[:, :block_size]
            block = gram_basis @ rotation[:, :block_size] - components * eigenvalues
            converged = (
                np.linalg.norm(block, axis=0)
                <= NEGLIGIBLE_THRESHOLD * eigenvalues + NEGLIGIBLE * eigenvalues[0]
            )
            if converged[:rank].all():
                logger.info(
                    "%d directions converged after %d iterations.", rank, iteration
                )
                return self._factors(components[:, :rank], eigenvalues[:rank])
            if basis.shape[1] >= block_size * STEPS_PER_RESTART:
                basis = components
                gram_basis = gram_basis @ rotation[:, :block_size]
        raise ArithmeticError(
            f"The directions have not converged in {MAX_ITERATIONS} iterations."
        )

    def factors_by_spectrum(
        self, select_rank: Callable[[np.ndarray], int]
    ) -> LowRankFactors:
        """Compute the best approximation at the rank ``select_rank`` picks from all eigenvalues."""
        self._require_room(self.movies)
        gram = self._sparse_products()
        gram += np.outer(self._sums, self._shift)
        gram += np.outer(self._shift, self._sums + self.users * self._shift)
        eigenvalues, components = _eigenpairs(gram)
        rank = select_rank(eigenvalues)
        return self._factors(components[:, :rank], eigenvalues[:rank])

    def _require_room(self, values_per_movie: int) -> None:
        required_bytes = 8 * self.movies * values_per_movie
        if required_bytes > COLLECTED_BYTES:
            raise MemoryError(
                f"Decomposing {self.movies} movies collects {required_bytes} bytes, and the limit "
                f"COLLECTED_BYTES is {COLLECTED_BYTES}. Raise it, or keep fewer movies."
            )

    @cached_property
    def _rows(self) -> DataFrame:
        """Each user's cells packed into one row, whose size is bounded by the validated movie count."""
        return materialize(
            pack_shards(as_vectors(self.cells, "user_id", "movie_id"), shards=1)
        )

    def _sparse_products(self) -> np.ndarray:
        pair_sums = compute_pairwise_sums(as_vectors(self.cells, "movie_id", "user_id"))
        upper_triangle = pack_shards(
            as_vectors(pair_sums.withColumnRenamed("dot", "z"), "id", "neighbor_id"), 1
        )
        n_batches = math.ceil(self.movies**2 / 2 / PRODUCTS_PER_FETCH)
        if n_batches > 1:
            upper_triangle = materialize(upper_triangle)
        gram = np.diag(self._squares)
        for batch_id in range(n_batches):
            batch = upper_triangle.filter(
                pmod(xxhash64("id"), lit(n_batches)) == batch_id
            ).toArrow()
            for row, entries in zip(
                np.searchsorted(self._ids, batch["id"]), batch["entries"]
            ):
                neighbor_ids, values = (
                    field.to_numpy() for field in entries.values.flatten()
                )
                columns = np.searchsorted(self._ids, neighbor_ids)
                gram[row, columns] = gram[columns, row] = values
        return gram

    def _factors(self, components: np.ndarray, squares: np.ndarray) -> LowRankFactors:
        loadings = self._as_table(components).select(
            "movie_id", col("vector").alias("loadings")
        )
        return LowRankFactors(
            self._times(components).toDF("user_id", "scores"), loadings, squares
        )

    def _times(self, components: np.ndarray) -> DataFrame:
        """Multiply the matrix by ``components``, returning one ``vector`` per user."""
        if components.nbytes <= BROADCAST_BYTES:
            kernel = kernels.make_projection_kernel(self._broadcast(components))
            scores = self._rows.mapInArrow(kernel, "id BIGINT, scores ARRAY<DOUBLE>")
            return scores.toDF("user_id", "vector")
        cells = join_lookup(self.cells, self._as_table(components), "movie_id")
        shifted = add_scaled_vector(
            "vector", lit(1.0), (self._shift @ components).tolist()
        )
        return _weighted_sums(cells, col("z"), "user_id").withColumn("vector", shifted)

    def _gram_times(self, components: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ components``, where ``A`` is the shifted matrix."""
        if components.nbytes <= BROADCAST_BYTES:
            broadcast = self._broadcast(components)
            kernel = kernels.make_back_projection_kernel(broadcast)
            sums = _collect_weighted_sums(
                self._rows.mapInArrow(kernel, "row BIGINT, vector ARRAY<DOUBLE>")
            )
            broadcast.destroy()
        else:
            sums = self._joined_products(components)
        return sums[:-1] + np.outer(self._shift, sums[-1])

    @tidy
    def _joined_products(self, components: np.ndarray) -> np.ndarray:
        """Compute the :func:`kernels.make_back_projection_kernel` totals by join, not broadcast."""
        scores = materialize(self._times(components))
        indexed_cells = join_lookup(
            self.cells, self._as_table(components[:, :0]).drop("vector"), "movie_id"
        )
        total_row_terms = scores.withColumns({"row": lit(self.movies), "z": lit(1.0)})
        terms = join_lookup(
            indexed_cells.drop("movie_id"), scores, "user_id"
        ).unionByName(total_row_terms)
        return _collect_weighted_sums(terms, col("z"))

    def _broadcast(self, components: np.ndarray) -> Broadcast:
        sc = self.cells.sparkSession.sparkContext
        return sc.broadcast((self._ids, components, self._shift @ components))

    def _as_table(self, components: np.ndarray) -> DataFrame:
        vectors = pa.array(list(components), pa.list_(pa.float64()))
        table = pa.table(
            {"movie_id": self._ids, "row": np.arange(self.movies), "vector": vectors}
        )
        return materialize(self.cells.sparkSession.createDataFrame(table))


def _weighted_sums(rows: DataFrame, weight: Column, key: str) -> DataFrame:
    """Compute the element-wise sum of ``weight * vector`` for each key."""
    elements = rows.select(key, weight.alias("weight"), posexplode("vector"))
    sums = elements.groupBy(key, "pos").agg(expr("sum(weight * col) AS total"))
    ordered = sort_array(collect_list(struct("pos", "total")))
    return sums.groupBy(key).agg(ordered["total"].alias("vector"))


def _collect_weighted_sums(
    terms: DataFrame, weight: Column | float = 1.0
) -> np.ndarray:
    """Sum ``weight * vector`` for each ``row`` index and collect the result as a dense matrix."""
    elements = terms.select("row", lit(weight).alias("weight"), posexplode("vector"))
    sums = elements.groupBy("row", "pos").agg(expr("sum(weight * col)")).toArrow()
    rows, columns, totals = (column.to_numpy() for column in sums.columns)
    matrix = np.zeros((rows.max() + 1, columns.max() + 1))
    matrix[rows, columns] = totals
    return matrix


def _eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return np.maximum(eigenvalues[::-1], 0), eigenvectors[:, ::-1]
