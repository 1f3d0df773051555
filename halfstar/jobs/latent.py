"""Latent factor jobs that model rating structure not captured by additive effects."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from halfstar.functions.metrics import prediction_error
from halfstar.models.additive import fit_effects
from halfstar.models.decomposition import EXPLAINED_VARIANCE_RATIO, principal_components
from halfstar.models.effects import TWO_FACTORS
from halfstar.models.factorization import MatrixFactorization, MatrixFactorizationModel
from halfstar.operators.joins import join_lookup
from halfstar.operators.matrix import dense_core, average_ratings_per_pair
from halfstar.session import run_concurrently
from halfstar.sources.schemas import ID_COLUMNS
from halfstar.sources.tables import write_table, write_tables

logger = logging.getLogger(__name__)


def run_residual_pca(
    ratings: DataFrame,
    output_dir: str,
    explained_variance_ratio: float = EXPLAINED_VARIANCE_RATIO,
) -> DataFrame:
    """Run PCA on the two-effect model's residuals over the dense core.

    Writes movie ``loadings``, user ``scores`` and ``explained_variance``, which is also returned.
    """
    model, core_ratings = run_concurrently(
        ratings.sparkSession,
        lambda: fit_effects(ratings, TWO_FACTORS),
        lambda: dense_core(average_ratings_per_pair(ratings)).withColumnRenamed(
            "value", "rating"
        ),
    )
    residuals = model.transform(core_ratings).select(
        *ID_COLUMNS, (-prediction_error()).alias("value")
    )
    explained_variance, factors = principal_components(
        residuals, explained_variance_ratio
    )
    tables = {
        "explained_variance": explained_variance,
        "loadings": factors.movies,
        "scores": factors.users,
    }
    return write_tables(tables, output_dir)["explained_variance"]


def factorize_and_score(
    ratings: DataFrame, holdout: DataFrame, output_dir: str
) -> DataFrame:
    """Fit and save user and movie factors, then score the holdout rows that have both."""
    model = MatrixFactorization().fit(ratings)
    model.save_in(output_dir)
    return model.transform(holdout).dropna(subset="prediction")


def factorize_and_recommend(
    ratings: DataFrame, holdout: DataFrame, output_dir: str
) -> DataFrame:
    """Fit and save the factors, write ``recommendations``, and log their holdout metrics."""
    model = MatrixFactorization().fit(ratings)
    model.save_in(output_dir)
    recommendations = write_table(
        model.recommend(ratings), output_dir, "recommendations"
    )
    matched_ratings = join_lookup(holdout, recommendations, *ID_COLUMNS, how="semi")
    n_matched, mean_rating = matched_ratings.agg(count("*"), avg("rating")).first()
    logger.info(
        "%d held-out ratings are of recommended movies; their mean score is %s.",
        n_matched,
        mean_rating,
    )
    return recommendations


def fold_in_users(
    model_dir: str, ratings: DataFrame, output_dir: str
) -> MatrixFactorizationModel:
    """Fit factors for new users from their initial ``ratings`` and the model saved at ``model_dir``.

    Writes their biases and factors to ``new_users`` and returns a model that can score them. The
    saved model is not modified.
    """
    model = MatrixFactorizationModel.load(model_dir).fold_in(ratings)
    model.tables["user"] = write_table(model.tables["user"], output_dir, "new_users")
    return model
