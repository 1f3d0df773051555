"""Model selection and leaderboard, from the mean baseline to the validated five-effect model."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    try_divide,
    when,
)

from halfstar.evaluation.tuning import (
    PENALTY_GRID,
    best_penalty,
    compare_variants,
    penalty_grid,
)
from halfstar.functions.metrics import prediction_error, round_for_report, strict_rmse
from halfstar.models.additive import AdditiveEffectsModel, fit_effects
from halfstar.models.effects import FIVE_FACTORS, TWO_FACTORS, Variant
from halfstar.sources.tables import collect_to_literal_table, literal_table

logger = logging.getLogger(__name__)

# Model names as published on the leaderboard, in step order.
MEAN_MODEL = "Just the average"
PLAIN_MODEL = "Movie and User"
TWO_EFFECT_MODEL = "Regularized Movie and User"
FIVE_EFFECT_MODEL = (
    "Regularized Movie, User, Genres, Rating Period and Date Effect Model"
)
VALIDATED_MODEL = "Validation set"


class Validation(NamedTuple):
    """The refitted model (None if no penalty was chosen) and a one-row validation summary."""

    model: AdditiveEffectsModel | None
    summary: DataFrame


class ModelSelection(NamedTuple):
    """The tuning curves of the two regularized models, the final model and the leaderboard."""

    two_effect_curve: DataFrame
    five_effect_curve: DataFrame
    model: AdditiveEffectsModel | None
    leaderboard: DataFrame


def refit_and_validate(
    dev: DataFrame, validation: DataFrame, penalty: float | None
) -> Validation:
    """Fit the five-effect model on all development ratings and score the validation set once.

    If tuning found no penalty, row counts are still reported, but there is no model or RMSE.
    """
    is_tuned = penalty is not None
    if not is_tuned:
        logger.warning("No penalty could be chosen, so this run has no final model.")
    model = fit_effects(dev, FIVE_FACTORS, penalty if is_tuned else 0.0)
    predictions = model.transform(validation).dropna(
        subset=["movie_effect", "user_effect"]
    )
    summary = predictions.agg(
        lit(penalty).cast("double").alias("reg_param"),
        lit(model.n).cast("bigint").alias("n_fit"),
        lit(model.mean).cast("double").alias("mu"),
        count("*").alias("n_eval"),
        count_if(isnull("prediction")).alias("n_missing"),
        when(lit(is_tuned), strict_rmse(prediction_error())).alias("rmse"),
    )
    return Validation(model if is_tuned else None, summary)


def select_model(
    train: DataFrame,
    test: DataFrame,
    validation: DataFrame,
    penalties: Sequence[float] = PENALTY_GRID,
) -> ModelSelection:
    """Compare four models on ``test``, refit the last on train and test, and score ``validation``.

    The four models and both penalty grids share one fit and one scoring pass.
    """
    curves = {
        MEAN_MODEL: [Variant(())],
        PLAIN_MODEL: [Variant(TWO_FACTORS)],
        TWO_EFFECT_MODEL: penalty_grid(TWO_FACTORS, penalties),
        FIVE_EFFECT_MODEL: penalty_grid(FIVE_FACTORS, penalties),
    }
    metrics = compare_variants(train, test, curves)
    two_effect_curve, five_effect_curve = (
        metrics.filter(col("model") == name).drop("model", "n_fit")
        for name in (TWO_EFFECT_MODEL, FIVE_EFFECT_MODEL)
    )
    penalty = best_penalty(five_effect_curve)
    validated = refit_and_validate(train.unionByName(test), validation, penalty)

    leaderboard, rows = collect_to_literal_table(
        _build_leaderboard(metrics, list(curves), validated.summary)
    )
    scored_rows = (row for row in rows if row.rmse is not None)
    best = min(scored_rows, key=lambda row: (row.rmse, row.step), default=None)
    if best:
        logger.info(
            "Best model: %s. Final penalty: %s. RMSE: %s.",
            best.model,
            penalty,
            best.rmse,
        )
    else:
        logger.warning("No model could be scored.")
    is_best = col("step").eqNullSafe(best and best.step).alias("is_best")
    report_cols = [
        "step",
        "model",
        "eval_split",
        "rmse",
        "improvement_pct",
        "reg_param",
    ]
    leaderboard = leaderboard.select(*report_cols, is_best, "n_fit", "n_eval")
    return ModelSelection(
        two_effect_curve, five_effect_curve, validated.model, leaderboard
    )


def _build_leaderboard(
    metrics: DataFrame, models: list[str], validation_summary: DataFrame
) -> DataFrame:
    """Return each model's RMSE at its best penalty and its improvement over the previous model."""
    is_tuned = col("model").isin(TWO_EFFECT_MODEL, FIVE_EFFECT_MODEL)
    test_summary = metrics.groupBy("model", "n_fit", "n_eval").agg(
        F.max(when(col("is_best"), col("rmse"))).alias("rmse"),
        F.max(when(col("is_best") & is_tuned, col("reg_param"))).alias("reg_param"),
    )
    results = test_summary.unionByName(
        validation_summary.withColumn("model", lit(VALIDATED_MODEL)).select(
            *test_summary.columns
        )
    )
    splits = [(model, "test") for model in models] + [(VALIDATED_MODEL, "validation")]
    steps = literal_table(
        metrics.sparkSession,
        [(step, *labels) for step, labels in enumerate(splits, start=1)],
        "step INT, model STRING, eval_split STRING",
    )
    previous_rmse = lag("rmse").over(Window.partitionBy("eval_split").orderBy("step"))
    improvement = try_divide(100 * (previous_rmse - col("rmse")), previous_rmse)
    return steps.join(results, "model").withColumns(
        {
            "improvement_pct": round_for_report(improvement),
            "rmse": round_for_report("rmse"),
        }
    )
