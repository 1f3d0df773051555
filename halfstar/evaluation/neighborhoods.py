"""Evaluation of collaborative filtering on held-out cells of the rating matrix."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from halfstar.functions.metrics import prediction_error, mae, mse, rmse
from halfstar.models.additive import AdditiveEffectsModel
from halfstar.models.neighborhood import (
    ITEM_NEIGHBORS,
    METHODS,
    USER_NEIGHBORS,
    NeighborhoodEstimator,
    Predictor,
    Profiles,
)
from halfstar.operators.joins import LookupTable, join_lookup, look_up_all
from halfstar.operators.matrix import sum_ratings_per_pair
from halfstar.operators.splits import get_warm_start_rows
from halfstar.session import run_concurrently, map_concurrently
from halfstar.sources.schemas import ID_COLUMNS
from halfstar.sources.scratch import materialize, materialize_with_totals
from halfstar.sources.tables import literal_table, union_all

logger = logging.getLogger(__name__)

# Default neighborhood size and tuning grid for each method.
DEFAULT_NEIGHBORHOOD_SIZES = {"ubcf": [USER_NEIGHBORS], "ibcf": [ITEM_NEIGHBORS]}
NEIGHBORHOOD_SIZE_GRIDS = {"ubcf": range(50, 81, 5), "ibcf": range(350, 701, 25)}


class Audience(NamedTuple):
    """Rating profiles of the training users and known ratings of the active users to score."""

    training: Profiles
    known: Profiles

    @classmethod
    def of(cls, training_cells: DataFrame, known_cells: DataFrame) -> "Audience":
        """Build profiles from both inputs, centering each on its own per-user means."""
        matrices = [training_cells, known_cells]
        return cls(*map_concurrently(known_cells.sparkSession, Profiles.of, matrices))

    @classmethod
    def of_newcomers(
        cls, training_cells: DataFrame, new_user_ratings: DataFrame
    ) -> "Audience":
        """Build profiles for new users using only their ratings of movies in the training set."""
        movies = materialize(training_cells.select("movie_id").distinct())
        known_cells = sum_ratings_per_pair(
            join_lookup(new_user_ratings, movies, "movie_id", how="semi")
        )
        return cls.of(training_cells, known_cells)

    def predictor(self, estimator: NeighborhoodEstimator) -> Predictor:
        """Fit ``estimator`` on the training users and return a predictor for the active users."""
        return estimator.fit_profiles(self.training).for_users(self.known)

    def hidden_cells(self, holdout: DataFrame) -> DataFrame:
        """Materialize the cells of ``holdout`` that pair an active user with a training movie."""
        movies = materialize(self.training.cells.select("movie_id").distinct())
        lookups = [
            LookupTable(self.known.means, ["user_id"]),
            LookupTable(movies, ["movie_id"]),
        ]
        return materialize(sum_ratings_per_pair(look_up_all(holdout, lookups, "semi")))


def predict_holdout(
    audience: Audience, holdout: DataFrame, sizes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return the held-out cells with a ``prediction`` per ``method`` and ``size``, where available.

    User-movie pairs that are already among the user's known ratings are excluded.
    """
    target_cells = holdout.join(audience.known.cells, list(ID_COLUMNS), "anti")

    def predict_with_method(method: str) -> DataFrame:
        predictor = audience.predictor(METHODS[method](k=max(sizes[method])))
        predictions = predictor.predict(target_cells, sizes[method]).join(
            holdout, list(ID_COLUMNS)
        )
        return predictions.withColumn("method", lit(method))

    return union_all(map_concurrently(holdout.sparkSession, predict_with_method, sizes))


def evaluate_accuracy(
    audience: Audience,
    holdout: DataFrame,
    sizes: Mapping[str, Sequence[int]] = DEFAULT_NEIGHBORHOOD_SIZES,
) -> DataFrame:
    """Compute error metrics per method and size over the held-out cells that have a prediction."""
    errors = prediction_error("value")
    metrics = (
        predict_holdout(audience, holdout, sizes)
        .groupBy("method", "size")
        .agg(
            count("*").alias("n_scored"),
            rmse(errors).alias("rmse"),
            mse(errors).alias("mse"),
            mae(errors).alias("mae"),
        )
    )
    n_holdout = holdout.count()
    param_grid = literal_table(
        holdout.sparkSession,
        [(method, size, n_holdout) for method in sizes for size in sizes[method]],
        "method STRING, size INT, n_hidden BIGINT",
    )
    return param_grid.join(metrics, ["method", "size"], "left").fillna({"n_scored": 0})


def compare_with_baselines(
    audience: Audience, holdout: DataFrame, additive_model: AdditiveEffectsModel
) -> DataFrame:
    """Compare UBCF and IBCF with user-mean and additive baselines on cells both methods predict."""
    by_cell = predict_holdout(audience, holdout, DEFAULT_NEIGHBORHOOD_SIZES).groupBy(
        *ID_COLUMNS, "value"
    )
    pivoted_df = by_cell.agg(
        *(F.max(when(col("method") == m, col("prediction"))).alias(m) for m in METHODS)
    )
    common_cells = materialize(pivoted_df.dropna())
    predictions = join_lookup(
        additive_model.transform(common_cells), audience.known.means, "user_id"
    )
    predictions = predictions.withColumnRenamed("prediction", "two_effects")
    metric_structs = [
        struct(
            lit(method).alias("method"),
            count("*").alias("n"),
            rmse(prediction_error("value", method)).alias("rmse"),
            mae(prediction_error("value", method)).alias("mae"),
        )
        for method in (*METHODS, "user_mean", "two_effects")
    ]
    return predictions.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def validate_on_whole_matrix(
    estimator: NeighborhoodEstimator, cells: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Fit on all ``cells``, not just a dense submatrix, and score warm-start ``holdout`` rows."""
    cells = materialize(cells)
    model, warm_start_df = run_concurrently(
        cells.sparkSession,
        lambda: estimator.fit(cells),
        lambda: materialize(get_warm_start_rows(holdout, cells)),
    )
    predictions, totals = materialize_with_totals(
        model.transform(warm_start_df),
        scored=count("prediction"),
        unscored=count("*") - count("prediction"),
        rmse=rmse(prediction_error()),
    )
    logger.info(
        "RMSE %(rmse)s over %(scored)d rows; %(unscored)d have no prediction.", totals
    )
    return predictions
