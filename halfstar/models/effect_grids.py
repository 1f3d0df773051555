"""Fit and score a grid of additive models without materializing their user effects.

The models are defined in :mod:`halfstar.models.effects`. Most users have only a few ratings, so
storing their effects for every fold and penalty would take far more space than the ratings.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from halfstar.models.effects import Variant, resolve_factor_order
from halfstar.operators.bundles import bundle_by_user
from halfstar.operators.kernels import Columns
from halfstar.sources.scratch import tidy

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_USER_COL = "user_id"


class HoldoutScore(NamedTuple):
    """Holdout error for users and movies seen in training. ``rmse`` is None if any prediction is missing."""

    n_eval: int
    n_missing: int
    rmse: float | None


class _EffectGrid(NamedTuple):
    """Each variant's factors and penalty, each fold's mean, and the effects fitted so far.

    A factor's effects are indexed by fold, variant and level, and are NaN for levels unseen in training.
    """

    variants: list[tuple[tuple[str, ...], float]]
    means: np.ndarray
    effects: dict[str, np.ndarray]


@tidy
def score_grid(
    rows: DataFrame, variants: Sequence[Variant], means: Sequence[float | None]
) -> list[dict[Variant, HoldoutScore]] | None:
    """Score the variants on each fold, training on all other rows with that fold's mean as intercept.

    ``held_out_in`` is a row's 1-based validation fold, or 0 if it is never held out. Returns None if
    the grid lacks user or movie effects, or the rows cannot be bundled by user.
    """
    factor_order, variants = resolve_factor_order(variants), list(
        dict.fromkeys(variants)
    )
    if not {_USER_COL, "movie_id"} <= set(factor_order):
        return None
    factors = [factor for factor in factor_order if factor != _USER_COL]
    hashed_keys = [xxhash64(factor).alias(factor) for factor in factor_order]
    hashed_ratings = rows.select(
        *hashed_keys, col("rating").cast("double"), col("held_out_in").cast("int")
    )
    bundles = bundle_by_user(
        hashed_ratings, _USER_COL, factors, len(means) * (len(variants) + 1)
    )
    if not bundles:
        return None

    grid = _EffectGrid(
        [(v.factors, v.penalty) for v in variants], np.array(means, float), {}
    )
    penalties = np.array([[variant.penalty] for variant in variants])
    for factor in factors:
        shape = len(means), 1 + len(variants), len(bundles.levels[factor])
        sums = bundles.total(partial(_compute_level_sums, factor, shape), grid).reshape(
            shape
        )
        grid.effects[factor] = _regularized_mean(sums[:, 1:], sums[:, :1], penalties)
    return [
        {
            variant: HoldoutScore(
                int(n),
                int(n_missing),
                (sse / n) ** 0.5 if n and not n_missing else None,
            )
            for variant, (n, n_missing, sse) in zip(variants, fold_sums)
        }
        for fold_sums in bundles.total(_compute_error_sums, grid)
        .reshape(len(means), -1, 3)
        .tolist()
    ]


def _compute_level_sums(
    factor: str, shape: tuple[int, int, int], rows: Columns, grid: _EffectGrid
) -> np.ndarray:
    """Compute the training row count, followed by each variant's residual sum, per fold and level."""
    sums = np.zeros(shape)
    for fold, fold_sums in enumerate(sums):
        is_train = rows["held_out_in"] != fold + 1
        train = {name: values[is_train] for name, values in rows.items()}
        fold_sums[0] = np.bincount(train[factor], minlength=shape[2])
        for index, residual in enumerate(
            _residuals(train, grid, fold, before=factor), start=1
        ):
            fold_sums[index] = np.bincount(train[factor], residual, shape[2])
    return sums.ravel()


def _compute_error_sums(rows: Columns, grid: _EffectGrid) -> np.ndarray:
    """Count evaluated rows and missing predictions, and sum squared errors, per fold and variant."""
    sums = []
    for fold, movie_effects in enumerate(grid.effects["movie_id"]):
        is_holdout = rows["held_out_in"] == fold + 1
        is_known_user = np.bincount(rows["owner"], ~is_holdout)[rows["owner"]] > 0
        eval_indices = np.flatnonzero(
            is_holdout & is_known_user & ~np.isnan(movie_effects[0, rows["movie_id"]])
        )
        for residual in _residuals(rows, grid, fold):
            errors = residual[eval_indices]
            sums += [len(errors), np.isnan(errors).sum(), np.nansum(errors**2)]
    return np.array(sums, float)


def _residuals(
    rows: Columns, grid: _EffectGrid, fold: int, before: str | None = None
) -> Iterator[np.ndarray]:
    """Yield each variant's residuals using the factors preceding ``before``, or all factors if None."""
    user_index = rows["owner"]
    is_train = rows["held_out_in"] != fold + 1
    # Map holdout rows to the unused user index 0 to exclude them from the user effects.
    train_user_index = user_index * is_train
    n = np.bincount(train_user_index, minlength=user_index.max(initial=0) + 1)
    for variant_index, (factors, penalty) in enumerate(grid.variants):
        residual = rows["rating"] - grid.means[fold]
        if before:
            factors = factors[: factors.index(before)] if before in factors else ()
        for factor in factors:
            if factor == _USER_COL:
                residual -= _regularized_mean(
                    np.bincount(train_user_index, residual, len(n)), n, penalty
                )[user_index]
            else:
                residual -= grid.effects[factor][fold, variant_index][rows[factor]]
        yield residual


def _regularized_mean(
    sums: np.ndarray, n: np.ndarray, penalty: np.ndarray | float
) -> np.ndarray:
    return sums / (np.where(n > 0, n, np.nan) + penalty)
