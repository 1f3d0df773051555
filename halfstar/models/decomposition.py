"""PCA and truncated SVD of a user-movie matrix stored as one row per cell."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from halfstar.operators.joins import join_lookup
from halfstar.operators.low_rank import LowRankFactors, ShiftedMatrix
from halfstar.operators.similarity import MIN_SQUARE
from halfstar.sources.scratch import materialize, tidy
from halfstar.sources.tables import literal_table

EXPLAINED_VARIANCE_RATIO = 0.9
SVD_RANK = 10


class PrincipalComponents(NamedTuple):
    """PCA result: the explained variance of each retained component, and the low-rank factors."""

    explained: DataFrame
    factors: LowRankFactors


@tidy
def principal_components(
    cells: DataFrame, explained_share: float = EXPLAINED_VARIANCE_RATIO
) -> PrincipalComponents:
    """Compute the fewest principal components that explain ``explained_share`` of the variance.

    Users are the observations and missing cells are 0. Movies are centred but not scaled. The movie
    covariance matrix is collected to the driver, so more than about 16,000 movies raises an error.
    """
    matrix = ShiftedMatrix(cells.withColumnRenamed("value", "z"), expr("-sum / users"))
    sum_of_squares = matrix.sum_of_squares
    degrees_of_freedom = matrix.users - 1

    def select_n_components(eigenvalues: np.ndarray) -> int:
        if degrees_of_freedom < 1 or sum_of_squares < MIN_SQUARE * degrees_of_freedom:
            return 0
        return 1 + int(
            np.searchsorted(np.cumsum(eigenvalues) / sum_of_squares, explained_share)
        )

    factors = matrix.factors_by_spectrum(select_n_components)
    eigenvalues = factors.squares
    rows = [
        (
            component,
            eigenvalue / degrees_of_freedom,
            eigenvalue / sum_of_squares,
            cumulative / sum_of_squares,
        )
        for component, (eigenvalue, cumulative) in enumerate(
            zip(eigenvalues, np.cumsum(eigenvalues)), start=1
        )
    ]
    schema = "component INT, variance DOUBLE, share DOUBLE, cumulative_share DOUBLE"
    return PrincipalComponents(literal_table(cells.sparkSession, rows, schema), factors)


@tidy
def imputed_svd(cells: DataFrame, rank: int = SVD_RANK) -> LowRankFactors:
    """Compute a truncated SVD of the given rank, imputing missing cells with the movie mean."""
    means = materialize(cells.groupBy("movie_id").agg(avg("value").alias("mean")))
    deviations = join_lookup(cells, means, "movie_id").withColumn(
        "z", expr("value - mean")
    )
    return ShiftedMatrix(deviations, col("mean"), means).leading_factors(rank)
