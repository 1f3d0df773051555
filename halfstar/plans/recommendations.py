"""Queries that generate and evaluate movie recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.evaluation.recommendations import evaluate_recommenders
from halfstar.jobs.latent import factorize_and_recommend, fold_in_users
from halfstar.models.additive import fit_effects
from halfstar.models.factorization import MatrixFactorization
from halfstar.models.inspection import recommend
from halfstar.models.neighborhood import METHODS
from halfstar.models.persistence import model_path
from halfstar.operators.content import recommend_by_genres
from halfstar.operators.recommend import (
    DEFAULT_NUM_RECOMMENDATIONS,
    select_top_predictions,
    recommend_by_popularity,
)
from halfstar.plans.inputs import DataFolder
from halfstar.session import map_concurrently
from halfstar.sources.scratch import scratch_folder, tidy
from halfstar.sources.tables import union_all, write_table


@tidy
def recommend_above_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return up to 10 unrated movies per user that the final model scores above 3.5."""
    recommendations = _recommend_with_additive_model(DataFolder(spark, data_dir))
    output_dir = output_dir or scratch_folder(spark, "recommendations")
    return write_table(recommendations, output_dir, "lists")


@tidy
def personalized_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return up to 10 unrated movies per user, ranked by matrix factorization."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_folder(spark, "personalized")
    return factorize_and_recommend(
        data.ratings(), data.ratings("holdout_ratings"), output_dir
    )


@tidy
def fold_in_newcomers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold new users into the saved factorization model and predict their holdout ratings."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_folder(spark, "newcomers")
    MatrixFactorization().fit(data.ratings()).save_in(output_dir)
    new_user_model = fold_in_users(
        model_path(output_dir), data.ratings("newcomer_ratings"), output_dir
    )
    return new_user_model.transform(data.ratings("holdout_ratings")).dropna(
        subset="prediction"
    )


@tidy
def genre_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return up to 10 unrated movies per user by genre similarity to liked movies."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_folder(spark, "by-genres")
    return write_table(
        recommend_by_genres(data.ratings(), data.movies()),
        output_dir,
        "recommendations",
    )


@tidy
def popular_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the 10 most widely rated movies they have not rated."""
    return recommend_by_popularity(DataFolder(spark, data_dir).ratings())


@tidy
def neighborhood_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new user's top 10 predictions above 3.5 for each neighborhood method."""
    new_users = DataFolder(spark, data_dir).newcomers()

    def recommend_with_method(method: str) -> DataFrame:
        predictions = new_users.predictor(METHODS[method]()).predict_unrated(
            best=DEFAULT_NUM_RECOMMENDATIONS
        )
        return select_top_predictions(predictions).select(
            lit(method).alias("method"), "*"
        )

    return union_all(map_concurrently(spark, recommend_with_method, METHODS))


@tidy
def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the additive and popularity recommenders against liked movies in the holdout set."""
    data = DataFolder(spark, data_dir)
    recommenders = {
        "additive": lambda users: _recommend_with_additive_model(data, users),
        "popular": lambda users: recommend_by_popularity(data.ratings(), users),
    }
    return evaluate_recommenders(
        recommenders, data.ratings(), data.ratings("holdout_ratings")
    )


def _recommend_with_additive_model(
    data: DataFolder, users: DataFrame | None = None
) -> DataFrame:
    return recommend(
        fit_effects(data.model_input()), data.ratings(), data.movies(), users
    )
