"""Tune, validate and save the additive model."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.evaluation.leaderboard import (
    ModelSelection,
    refit_and_validate,
    select_model,
)
from halfstar.evaluation.tuning import (
    best_penalty,
    cross_validate_penalty,
    sweep_penalty,
)
from halfstar.jobs.prepare import PreparedData, prepare_archive
from halfstar.models.additive import AdditiveEffectsModel, fit_effects
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.operators.features import with_features
from halfstar.operators.sampling import DEFAULT_SEED
from halfstar.operators.splits import stratified_folds, three_way_split
from halfstar.sources.tables import write_table, write_tables


def train_from_archive(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the end-to-end training job on a raw archive and return the leaderboard."""
    prepared = prepare_archive(
        spark, ratings_path, movies_path, output_dir, seed, three_way_split
    )
    return train_on_splits(prepared, output_dir).leaderboard


def train_on_splits(prepared: PreparedData, output_dir: str) -> ModelSelection:
    """Select, validate and save the model, then write both tuning curves and the leaderboard."""
    selection = select_model(*map(prepared.subset, ("train", "test", "validation")))
    if selection.model:
        selection.model.save_in(output_dir)
    tables = {
        "two_effect_curve": selection.two_effect_curve,
        "five_effect_curve": selection.five_effect_curve,
        "leaderboard": selection.leaderboard,
    }
    return selection._replace(**write_tables(tables, output_dir))


def fit_and_save(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    penalty: float = DEFAULT_PENALTY,
) -> AdditiveEffectsModel:
    """Fit the five-effect model with the given regularization penalty and save it."""
    model = fit_effects(with_features(ratings, movies), penalty=penalty)
    model.save_in(output_dir)
    return model


def tune_and_save(
    train: DataFrame, test: DataFrame, validation: DataFrame, output_dir: str
) -> DataFrame:
    """Tune the five-effect model, refit on train and test, and save it; return its validation error."""
    penalty = best_penalty(sweep_penalty(train, test))
    validation_result = refit_and_validate(train.unionByName(test), validation, penalty)
    if validation_result.model:
        validation_result.model.save_in(output_dir)
    return validation_result.summary


def cross_validate(
    ratings: DataFrame, movies: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write fold assignments to ``folds`` and per-fold tuning curves to ``cross_validation``."""
    ratings_with_folds = write_table(
        stratified_folds(ratings, seed=seed), output_dir, "folds"
    )
    curves = cross_validate_penalty(with_features(ratings_with_folds, movies))
    return write_table(curves, output_dir, "cross_validation")
