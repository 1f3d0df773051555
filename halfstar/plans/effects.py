"""Queries that fit additive models and show their effects and predictions."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.metrics import round_for_comparison
from halfstar.models.additive import AdditiveEffectsModel, fit_effects
from halfstar.models.effects import FIVE_FACTORS, TWO_FACTORS
from halfstar.models.inspection import get_extreme_effects, compute_movie_effects
from halfstar.models.joint import fit_jointly
from halfstar.plans.inputs import DataFolder
from halfstar.sources.scratch import tidy
from halfstar.sources.schemas import RATING_COLUMNS


@tidy
def movie_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the global mean, movie biases and then user biases, without shrinkage."""
    model = fit_effects(DataFolder(spark, data_dir).ratings(), TWO_FACTORS, penalty=0.0)
    return model.effects("id", "bigint").withColumn(
        "effect", round_for_comparison("effect")
    )


@tidy
def reg_movie_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the global mean and regularized movie and user biases."""
    return fit_effects(DataFolder(spark, data_dir).ratings(), TWO_FACTORS).effects(
        "id", "bigint"
    )


@tidy
def five_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved final model's regularized movie, user, genres, movie age and week effects."""
    return AdditiveEffectsModel.load(
        DataFolder(spark, data_dir).saved_model()
    ).effects()


@tidy
def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout ratings with the saved model, including each effect's contribution."""
    data = DataFolder(spark, data_dir)
    model = AdditiveEffectsModel.load(data.saved_model())
    scored = model.transform(data.model_input("holdout_ratings"))
    return scored.select(*RATING_COLUMNS, *model.effect_columns, "prediction")


@tidy
def label_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's title, rating count, and bias before and after shrinkage."""
    data = DataFolder(spark, data_dir)
    return compute_movie_effects(data.ratings(), data.movies())


@tidy
def movie_effect_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten movies by raw bias, which mostly reflects small samples."""
    return get_extreme_effects(label_movie_effects(spark, data_dir), "raw_effect")


@tidy
def regularized_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten movies by regularized bias, which discounts small samples."""
    return get_extreme_effects(label_movie_effects(spark, data_dir), "reg_effect")


@tidy
def joint_two_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the movie and user effects jointly, minimizing the penalized squared error."""
    fit = fit_jointly(
        DataFolder(spark, data_dir).ratings(), TWO_FACTORS, tolerance=0.001
    )
    return fit.converged_model().effects("id", "bigint").filter("factor != 'mean'")


@tidy
def joint_five_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five effects jointly, minimizing the penalized squared error."""
    fit = fit_jointly(
        DataFolder(spark, data_dir).model_input(), FIVE_FACTORS, tolerance=0.01
    )
    return fit.converged_model().effects().filter("factor != 'mean'")
