"""The exact penalized least-squares effects, which the one-pass fit only approximates.

The objective is the sum of squared residuals plus the penalty times the sum of squared effects.

A movie's effect is collinear with those of its genres and age, so the direct formulation converges
slowly. The problem is therefore reparameterized: a movie's unknown is the *sum* of these effects,
and one extra equation per movie penalizes that sum minus the property effects. The solution is the
same.
"""

import logging
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    posexplode,
    struct,
    var_pop,
    xxhash64,
)

from halfstar.functions.metrics import prediction_error
from halfstar.models.additive import AdditiveEffectsModel
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.operators.least_squares import conjugate_gradients
from halfstar.session import map_concurrently
from halfstar.sources.scratch import materialize, release
from halfstar.sources.tables import union_all

logger = logging.getLogger(__name__)

MOVIE_PROPERTIES = ("genres", "rating_period")
# A converged objective is provably within this relative tolerance of the minimum.
OBJECTIVE_TOLERANCE = 0.001


class ConvergenceMetrics(NamedTuple):
    """How far a model is from the minimum of the objective.

    Attributes:
        largest_correction: The largest change from re-solving one effect with the others fixed.
        excess: An upper bound on the optimality gap, the objective's distance from its minimum.
    """

    objective: float
    largest_correction: float
    excess: float

    def within(self, tolerance: float) -> bool:
        """Return whether the objective has converged and no correction exceeds ``tolerance``."""
        objective_converged = self.excess <= OBJECTIVE_TOLERANCE * (
            self.objective - self.excess
        )
        return objective_converged and self.largest_correction <= tolerance


class JointFit(NamedTuple):
    """A jointly fitted model and its convergence status."""

    model: AdditiveEffectsModel
    iterations: int
    objective: float
    converged: bool

    def converged_model(self) -> AdditiveEffectsModel:
        """Return the model, or raise ``ArithmeticError`` if the fit did not converge."""
        if not self.converged:
            raise ArithmeticError(
                f"The fit has not converged in {self.iterations} iterations."
            )
        return self.model


def fit_jointly(
    ratings: DataFrame,
    factors: Sequence[str],
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 0.001,
    max_iterations: int = 500,
) -> JointFit:
    """Fit all effects jointly around the fixed mean, until :meth:`ConvergenceMetrics.within` holds."""
    if penalty <= 0 or max_iterations < 1:
        raise ValueError(
            "A joint fit needs a positive penalty and at least one iteration."
        )
    n, mean, variance = ratings.agg(
        count("*"), avg("rating"), var_pop("rating")
    ).first()
    problem = _LeastSquaresProblem(ratings, factors, penalty, mean)
    solver = conjugate_gradients(
        problem.equations,
        problem.penalties,
        "user_id" if "user_id" in factors else None,
    )
    iterates = islice(solver, max_iterations)

    # The solver's own metric lags by an iteration, so it only triggers the full convergence check.
    check_threshold = 2 * tolerance
    # The objective only decreases from that of the mean-only model, so a larger gap rules out convergence.
    max_gap = OBJECTIVE_TOLERANCE * n * (variance or 0.0)
    for iterations, (solution, last_correction, gradients) in enumerate(
        iterates, start=1
    ):
        if last_correction > check_threshold and iterations < max_iterations:
            continue
        check_threshold = last_correction / 2
        # The full check joins every rating to its effects, so skip it when it is certain to fail.
        if iterations < max_iterations and 0 < max_gap < problem.least_excess(
            gradients
        ):
            continue
        model = AdditiveEffectsModel(problem.effect_tables(solution), mean=mean, n=n)
        model = model.copy({model.factorCols: list(factors), model.regParam: penalty})
        metrics = optimality(model, ratings)
        if metrics.within(tolerance):
            break

    solver.close()
    release(*problem.levels.values())
    fit = JointFit(model, iterations, metrics.objective, metrics.within(tolerance))
    logger.log(
        logging.INFO if fit.converged else logging.WARNING,
        "The joint fit %s after %d iterations, with objective %.6f.",
        "converged" if fit.converged else "had not converged",
        fit.iterations,
        fit.objective,
    )
    return fit


def optimality(model: AdditiveEffectsModel, ratings: DataFrame) -> ConvergenceMetrics:
    """Measure, in one pass, how close any additive model of ``ratings`` is to the joint optimum."""
    penalty = model.getRegParam()
    levels = [
        struct(_hash_level(factor).alias("key"), col(effect_col).alias("effect"))
        for factor, effect_col in zip(model.tables, model.effect_columns)
    ]
    level_stats = (
        model.transform(ratings)
        .select(
            posexplode(array(*levels)).alias("factor", "level"),
            prediction_error().alias("error"),
        )
        .groupBy("factor", "level.key", "level.effect")
        .agg(
            count("*").alias("n"),
            F.sum("error").alias("errors"),
            F.sum(col("error") ** 2).alias("squares"),
        )
    )
    gradient = col("errors") + penalty * col("effect")
    totals = level_stats.agg(
        F.sum("squares") / len(levels) + penalty * F.sum(col("effect") ** 2),
        F.max(F.abs(gradient) / (col("n") + penalty)),
        # The objective is strongly convex: its curvature is at least the penalty in every direction.
        F.sum(gradient**2) / penalty,
    ).first()
    return ConvergenceMetrics(*(total or 0.0 for total in totals))


class _LeastSquaresProblem:
    """Builds the solver's equations and converts its solution back to effect tables."""

    def __init__(
        self,
        ratings: DataFrame,
        factors: Sequence[str],
        penalty: float,
        mean: float | None,
    ) -> None:
        self.properties = [
            f for f in factors if f in MOVIE_PROPERTIES and "movie_id" in factors
        ]
        self.penalty = penalty
        self.penalties = dict.fromkeys(factors, penalty)

        def count_by_level(factor: str) -> DataFrame:
            return materialize(
                ratings.groupBy(*self._parts(factor)).agg(count("*").alias("n"))
            )

        level_counts = map_concurrently(ratings.sparkSession, count_by_level, factors)
        self.levels = dict(zip(factors, level_counts))

        direct_factors = [factor for factor in factors if factor not in self.properties]
        equations = _build_equations(
            ratings, direct_factors, 1.0, col("rating") - lit(mean)
        )
        if self.properties:
            self.penalties["movie_id"] = 0.0
            penalty_equations = _build_equations(
                self.levels["movie_id"], self._parts("movie_id"), penalty, lit(0.0)
            )
            equations = equations.unionByName(
                penalty_equations, allowMissingColumns=True
            )
        self.equations = equations

    def effect_tables(self, solution: DataFrame) -> dict[str, DataFrame]:
        """Materialize each factor's effects. The unknown of a movie property is its negated effect."""

        def build_effect_table(factor: str) -> DataFrame:
            table = self.levels[factor].withColumn("effect", lit(0.0))
            sign = -1 if factor in self.properties else 1
            for block in self._parts(factor):
                unknowns = solution.filter(col("block") == block).drop("block")
                table = table.join(unknowns, _hash_level(block) == col("key"))
                table = table.withColumn("effect", col("effect") + sign * col("value"))
                table = table.drop("key", "value")
            return materialize(table.select(factor, "n", "effect"))

        tables = map_concurrently(
            solution.sparkSession, build_effect_table, self.levels
        )
        return dict(zip(self.levels, tables))

    def least_excess(self, gradients: DataFrame) -> float:
        """Return a lower bound on :attr:`ConvergenceMetrics.excess` from the solver's ``gradients``.

        No ratings are scanned. The gradient of a property's effect is the sum of its movies'
        gradients minus the gradient of its own unknown.
        """
        contributions = [gradients]
        for factor in self.properties:
            movie_gradients = gradients.filter(col("block") == "movie_id")
            movies = self.levels["movie_id"].join(
                movie_gradients, _hash_level("movie_id") == col("key")
            )
            property_cols = {
                "block": lit(factor),
                "key": _hash_level(factor),
                "slope": -col("slope"),
            }
            contributions.append(
                movies.withColumns(property_cols).select(*gradients.columns)
            )
        level_gradients = (
            union_all(contributions)
            .groupBy("block", "key")
            .agg(F.sum("slope").alias("slope"))
        )
        return (
            level_gradients.agg(F.sum(col("slope") ** 2) / self.penalty).first()[0]
            or 0.0
        )

    def _parts(self, factor: str) -> list[str]:
        return [factor, *self.properties] if factor == "movie_id" else [factor]


def _build_equations(
    rows: DataFrame, factors: list[str], weight: float, target: Column
) -> DataFrame:
    keys = [_hash_level(factor).alias(factor) for factor in factors]
    return rows.select(
        *keys, lit(float(weight)).alias("weight"), target.alias("target")
    )


def _hash_level(factor: str) -> Column:
    """Hash a factor level of any type, including null, to a 64-bit key."""
    return xxhash64(factor)
