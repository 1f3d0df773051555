"""Penalty tuning and factor selection for the additive model.

Models are evaluated on held-out rows whose user and movie both appear in training. If any such row
has an unseen level of another factor the model uses, such as a new week, that model's RMSE is null.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    col,
    count,
    element_at,
    expr,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sqrt,
    when,
    zeroifnull,
)

from halfstar.functions.metrics import round_for_comparison
from halfstar.models.effect_grids import score_grid
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    FIVE_FACTORS,
    FittedVariants,
    Variant,
    factor_name,
    fit_variants,
    resolve_factor_order,
)
from halfstar.operators.splits import FOLDS
from halfstar.sources.scratch import tidy
from halfstar.sources.tables import collect_to_literal_table, literal_table, union_all

logger = logging.getLogger(__name__)

# Penalty grids in steps of 0.2: 4 to 6 for test-set tuning, 0 to 7 for cross-validation.
PENALTY_GRID = tuple(i / 5 for i in range(20, 31))
CROSS_VALIDATION_GRID = tuple(i / 5 for i in range(36))


def penalty_grid(factors: Sequence[str], penalties: Sequence[float]) -> list[Variant]:
    """Build one variant per penalty, all with the same factors."""
    return [Variant(tuple(factors), float(penalty)) for penalty in penalties]


def compute_error_curves(
    fitted: FittedVariants, holdout: DataFrame, curves: Mapping[str, Sequence[Variant]]
) -> DataFrame:
    """Score all variants in one pass, and warn if any prediction is missing.

    Returns an eagerly computed DataFrame with one row per variant and ``fitted.by`` group: the curve
    name as ``model``, the variant's ``step`` on that curve, ``reg_param``, ``n_eval``, ``n_missing``
    and ``rmse``.
    """
    points = [
        (model, step, variant)
        for model, variants in curves.items()
        for step, variant in enumerate(variants, start=1)
    ]
    metrics_sql = ", ".join(
        f"""named_struct(
            'n_missing', count_if({fitted.lacks_level_sql(variant)}),
            'mse', avg(pow({fitted.deviation_sql(variant)} - deviation, 2)))"""
        for _, _, variant in points
    )
    point_metrics = (
        fitted.attach(holdout.withColumn("deviation", col("rating") - lit(fitted.mean)))
        .filter(fitted.knows("user_id") & fitted.knows("movie_id"))
        .groupBy(*fitted.by)
        .agg(count("*").alias("n_eval"), expr(f"array({metrics_sql}) AS measures"))
        .select(*fitted.by, "n_eval", posexplode("measures").alias("point", "measure"))
    )
    labels = literal_table(
        holdout.sparkSession,
        [
            (i, model, step, variant.penalty)
            for i, (model, step, variant) in enumerate(points)
        ],
        "point INT, model STRING, step INT, reg_param DOUBLE",
    )
    rmse = when(col("measure.n_missing") == 0, sqrt("measure.mse")).alias("rmse")
    metrics, rows = collect_to_literal_table(
        point_metrics.join(broadcast(labels), "point").select(
            *fitted.by,
            "model",
            "step",
            "reg_param",
            "n_eval",
            "measure.n_missing",
            rmse,
        )
    )
    _warn_missing_predictions(row.n_missing for row in rows)
    return metrics


def _try_grid_error_curves(
    ratings: DataFrame,
    curves: Mapping[str, Sequence[Variant]],
    means: Sequence[float | None],
) -> DataFrame | None:
    """Compute per-``fold`` error curves with :func:`score_grid`, or None for unsupported input."""
    fold_scores = score_grid(
        ratings, [variant for curve in curves.values() for variant in curve], means
    )
    if fold_scores is None:
        return None
    _warn_missing_predictions(
        score.n_missing for scores in fold_scores for score in scores.values()
    )
    points = [
        (fold, model, step, variant.penalty, *scores[variant])
        for fold, scores in enumerate(fold_scores, start=1)
        for model, variants in curves.items()
        for step, variant in enumerate(variants, start=1)
    ]
    schema = "fold INT, model STRING, step INT, reg_param DOUBLE, n_eval BIGINT, n_missing BIGINT, rmse DOUBLE"
    return literal_table(ratings.sparkSession, points, schema)


def _warn_missing_predictions(counts: Iterable[int]) -> None:
    if max_missing := max(counts, default=0):
        logger.warning(
            "Up to %d predictions are missing; those RMSEs are null.", max_missing
        )


def mark_best(metrics: DataFrame, partition_col: str, order_col: str) -> DataFrame:
    """Flag each curve's lowest non-null RMSE as ``is_best``; break ties by lowest ``order_col``."""
    window = Window.partitionBy(partition_col).orderBy(
        round_for_comparison("rmse").asc_nulls_last(), order_col
    )
    return metrics.withColumn(
        "is_best", (row_number().over(window) == 1) & isnotnull("rmse")
    )


@tidy
def compare_variants(
    train: DataFrame, test: DataFrame, curves: Mapping[str, Sequence[Variant]]
) -> DataFrame:
    """Fit all variants together and return their error curves with ``n_fit`` and ``is_best``."""
    variants = [variant for curve in curves.values() for variant in curve]
    n, mean = train.agg(count("*"), avg("rating")).first()
    ratings = union_all(
        split.select(
            *resolve_factor_order(variants), "rating", lit(fold).alias("held_out_in")
        )
        for fold, split in enumerate([train, test])
    )
    if (grid_metrics := _try_grid_error_curves(ratings, curves, [mean])) is not None:
        metrics = grid_metrics.filter("n_eval > 0").drop("fold")
    else:
        metrics = compute_error_curves(fit_variants(train, variants), test, curves)
    return mark_best(metrics, "model", "step").withColumn(
        "n_fit", lit(n).cast("bigint")
    )


def sweep_penalty(
    train: DataFrame,
    test: DataFrame,
    factors: Sequence[str] = FIVE_FACTORS,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Compute the test RMSE for each penalty and flag the best one."""
    curve = compare_variants(train, test, {"sweep": penalty_grid(factors, penalties)})
    return curve.drop("model", "n_fit")


def best_penalty(curve: DataFrame) -> float | None:
    """Return the penalty flagged as best, or None if the curve has no non-null RMSE."""
    best = curve.filter("is_best").first()
    return best and best.reg_param


def run_ablation(
    train: DataFrame,
    test: DataFrame,
    factors: Sequence[str] = FIVE_FACTORS,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compute the test RMSE of the full model and of models refitted with one factor removed."""
    curves = {"none": [Variant(tuple(factors), penalty)]}
    for excluded_factor in factors:
        remaining_factors = tuple(
            factor for factor in factors if factor != excluded_factor
        )
        curves[factor_name(excluded_factor)] = [Variant(remaining_factors, penalty)]
    metrics = compare_variants(train, test, curves)
    return metrics.select(col("model").alias("left_out"), "n_eval", "rmse")


@tidy
def cross_validate_penalty(
    folded: DataFrame,
    factors: Sequence[str] = FIVE_FACTORS,
    penalties: Sequence[float] = CROSS_VALIDATION_GRID,
    folds: int = FOLDS,
    shared_mean: bool = True,
) -> DataFrame:
    """Find each fold's best penalty and report their mean as ``chosen_reg_param``.

    ``folded`` has the ``fold`` and ``is_scored`` columns of a stratified k-fold split. All folds and
    penalties are fitted in the same passes. Effects are relative to ``mu``: the mean of all
    ratings, or the mean of the fold's training rows if ``shared_mean`` is False.
    """
    fold_ids = list(range(1, folds + 1))
    holdout_fold = when(col("is_scored"), col("fold")).otherwise(0)
    training = folded.withColumn("fold", array_remove(lit(fold_ids), holdout_fold))
    mean_filters = [lit(shared_mean) | (holdout_fold != fold) for fold in fold_ids]
    mean_exprs = [avg(when(condition, col("rating"))) for condition in mean_filters]
    n, *means = folded.agg(count("*"), *mean_exprs).first()
    mu = element_at(lit(means).cast("array<double>"), col("fold"))

    grid = penalty_grid(factors, penalties)
    metrics = _try_grid_error_curves(
        folded.withColumn("held_out_in", holdout_fold), {"sweep": grid}, means
    )
    if metrics is None:
        fitted = fit_variants(training, grid, by="fold", mean=mu)
        metrics = compute_error_curves(
            fitted, folded.filter("is_scored"), {"sweep": grid}
        )

    # Left join from the full grid so that folds with no scored rows still appear in the output.
    points = literal_table(
        folded.sparkSession,
        [
            (fold, step, v.penalty)
            for fold in fold_ids
            for step, v in enumerate(grid, start=1)
        ],
        "fold INT, step INT, reg_param DOUBLE",
    )
    curves = points.join(metrics.drop("reg_param"), ["fold", "step"], "left").select(
        *points.columns,
        mu.alias("mu"),
        (n - zeroifnull("n_eval")).alias("n_fit"),
        zeroifnull("n_eval").alias("n_eval"),
        "rmse",
    )
    flagged_curves, rows = collect_to_literal_table(mark_best(curves, "fold", "step"))
    best_penalties = [row.reg_param for row in rows if row.is_best]
    chosen_penalty = fmean(best_penalties) if best_penalties else None
    logger.info("Cross-validation chose the penalty %s.", chosen_penalty)
    return flagged_curves.withColumn(
        "chosen_reg_param", lit(chosen_penalty).cast("double")
    )
