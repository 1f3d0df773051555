"""Prediction error analysis: overall metrics, per-group breakdowns and missing predictions."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    try_divide,
)

from halfstar.functions.metrics import (
    round_for_comparison,
    prediction_error,
    mae,
    rmse,
    strict_rmse,
)
from halfstar.functions.scores import LIKE_THRESHOLD
from halfstar.models.additive import AdditiveEffectsModel
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    TWO_FACTORS,
    Variant,
    factor_name,
    fit_variants,
)
from halfstar.operators.joins import LookupTable, look_up_all
from halfstar.operators.splits import get_warm_start_rows
from halfstar.sources.schemas import AXES
from halfstar.sources.scratch import materialize_with_totals

logger = logging.getLogger(__name__)


def evaluate_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Evaluate the training-mean baseline on the warm-start rows, which other models also score."""
    n, mean = train.agg(count("*"), avg("rating")).first()
    mu = lit(mean).cast("double")
    return get_warm_start_rows(test, train).agg(
        lit(n).cast("bigint").alias("n_fit"),
        mu.alias("mu"),
        count("*").alias("n_eval"),
        rmse(mu - col("rating")).alias("rmse"),
    )


def check_predictions(model: AdditiveEffectsModel, holdout: DataFrame) -> DataFrame:
    """Count missing predictions by the factor with an unseen level, and warn if there are any.

    ``rmse`` is null if any prediction is missing; ``rmse_scored`` skips those rows.
    """
    unseen_counts = [
        count_if(isnull(effect)).alias(f"n_unseen_{factor_name(factor)}")
        for factor, effect in zip(model.tables, model.effect_columns)
    ]
    summary, totals = materialize_with_totals(
        model.transform(holdout).agg(
            count("*").alias("n"),
            count_if(isnull("prediction")).alias("n_missing"),
            *unseen_counts,
            strict_rmse(prediction_error()).alias("rmse"),
            rmse(prediction_error()).alias("rmse_scored"),
        ),
        n=F.max("n"),
        missing=F.max("n_missing"),
    )
    if totals["missing"]:
        logger.warning("%(missing)d of %(n)d predictions are missing.", totals)
    return summary


def error_by_group(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute bias and error metrics per ``group_col`` value, skipping null predictions."""
    return (
        predictions.dropna(subset="prediction")
        .groupBy(group_col)
        .agg(
            count("*").alias("n"),
            avg("rating").alias("mean_rating"),
            avg("prediction").alias("mean_prediction"),
            rmse(prediction_error()).alias("rmse"),
            mae(prediction_error()).alias("mae"),
        )
    )


def error_by_support(
    train: DataFrame, test: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute the two-effect RMSE with and without regularization, by movie or user support.

    Support (training rating count) is bucketed by magnitude: ``support_from`` is 1, 10, 100, etc.
    """
    variants = {
        "rmse_raw": Variant(TWO_FACTORS),
        "rmse_reg": Variant(TWO_FACTORS, penalty),
    }
    fitted = fit_variants(train, list(variants.values()))
    lookups = [
        fitted.lookup(key)._replace(
            table=fitted.tables[key].withColumnRenamed("n", f"{axis}_support")
        )
        for axis, key in AXES.items()
    ]
    buckets = [
        struct(
            lit(axis).alias("axis"),
            _floor_power_of_ten(f"{axis}_support").alias("support_from"),
        )
        for axis in AXES
    ]
    baseline_error = lit(fitted.mean) - col("rating")
    rmse_exprs = [
        rmse(baseline_error + expr(fitted.deviation_sql(variant))).alias(name)
        for name, variant in variants.items()
    ]
    bucketed_df = look_up_all(test, lookups, "inner").select(
        "*", inline(array(*buckets))
    )
    return bucketed_df.groupBy("axis", "support_from").agg(
        count("*").alias("n_eval"), *rmse_exprs
    )


def like_confusion(
    predictions: DataFrame, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix and its metrics, with ratings above ``threshold`` as likes."""
    liked = col("rating") > threshold
    predicted = col("predicted")
    classified_df = predictions.withColumn(
        "predicted", round_for_comparison("prediction") > threshold
    )
    true_positives = count_if(liked & predicted)
    return classified_df.dropna(subset="prediction").agg(
        true_positives.alias("true_pos"),
        count_if(~liked & predicted).alias("false_pos"),
        count_if(liked & ~predicted).alias("false_neg"),
        count_if(~liked & ~predicted).alias("true_neg"),
        try_divide(true_positives, count_if(predicted)).alias("like_precision"),
        try_divide(true_positives, count_if(liked)).alias("like_recall"),
        try_divide(count_if(liked == predicted), count("*")).alias("accuracy"),
    )


def _floor_power_of_ten(count_col: str) -> Column:
    """Round a positive count down to the nearest power of ten."""
    return F.pow(10, length(col(count_col).cast("string")) - 1).cast("bigint")
