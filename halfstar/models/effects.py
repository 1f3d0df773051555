"""Fit additive effects for any number of model variants in shared passes over the data.

A model predicts the global mean plus one effect per factor. Factors are fitted once each, in
order: a level's effect is the sum of its ``n`` rows' residuals after the earlier effects, divided
by ``n + penalty``. A factor's table stores the effects of all variants in one array column, so a
whole tuning grid takes as many passes as a single model, without replicating ratings per variant.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping,
    isnotnull,
    lit,
    try_divide,
    when,
)

from halfstar.operators.joins import LookupTable, look_up_all
from halfstar.operators.skew import repartition_with_salt
from halfstar.session import run_concurrently
from halfstar.sources.schemas import ID_COLUMNS
from halfstar.sources.scratch import (
    materialize,
    materialize_with_totals,
    get_stored_row_count,
    tidy,
)

# The factor columns of the two standard models in fitting order, and the default penalty.
TWO_FACTORS = ("movie_id", "user_id")
FIVE_FACTORS = ("movie_id", "user_id", "genres", "rating_period", "week")
DEFAULT_PENALTY = 4.8

# Up to this many partial sums per user take no more shuffle space than a rating row.
_MAX_NARROW_SLOTS = 3
# Assumed size of a string key, such as genres, when estimating the size of an effects table.
_TEXT_KEY_BYTES = 256
_FACTOR_NAMES = {"movie_id": "movie", "user_id": "user", "rating_period": "period"}


def factor_name(column: str) -> str:
    """Return the output name for a factor column."""
    return _FACTOR_NAMES.get(column, column)


@dataclass(frozen=True)
class Variant:
    """A model configuration. With no factors, the model predicts the mean."""

    factors: tuple[str, ...]
    penalty: float = 0.0

    def __post_init__(self) -> None:
        if self.penalty < 0:
            raise ValueError(
                f"The penalty must not be negative, but is {self.penalty}."
            )


@dataclass
class FittedVariants:
    """The fitted effects of several variants, backed by materialized tables.

    Attributes:
        tables: Per factor, a table of the ``by`` columns, the level, ``n`` and an array of effects.
        sizes: Per factor, the estimated table size in bytes.
        slots: Per variant and factor, the variant's index in the effects array.
    """

    mean: float | Column | None
    n: int
    by: tuple[str, ...]
    tables: dict[str, DataFrame]
    sizes: dict[str, int]
    slots: dict[Variant, dict[str, int]]

    def lookup(self, factor: str) -> LookupTable:
        """Return a factor's effects as a lookup table keyed by level and the ``by`` columns."""
        return LookupTable(
            self.tables[factor].drop("n"), [factor, *self.by], self.sizes[factor]
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join every factor's effects to ``df``, as required by the other methods' expressions."""
        return look_up_all(df, [self.lookup(factor) for factor in self.tables])

    def knows(self, factor: str) -> Column:
        """Return whether the row's level of ``factor`` was seen in training."""
        return isnotnull(_effects_column_name(factor))

    def lacks_level_sql(self, variant: Variant) -> str:
        """Build a SQL predicate for rows with an unseen level in any of the variant's factors."""
        return (
            " OR ".join(
                f"{_effects_column_name(factor)} IS NULL" for factor in variant.factors
            )
            or "false"
        )

    def deviation_sql(self, variant: Variant) -> str:
        """Build SQL for the sum of the variant's effects, which is null if any level is unseen."""
        return (
            " + ".join(_effect_sql(*slot) for slot in self.slots[variant].items())
            or "0D"
        )

    def effects_of(self, variant: Variant) -> dict[str, DataFrame]:
        """Return one table per factor, with the variant's effect as a scalar ``effect`` column."""
        return {
            factor: self.tables[factor].selectExpr(
                *self.by, factor, "n", f"{_effect_sql(factor, slot)} AS effect"
            )
            for factor, slot in self.slots[variant].items()
        }


@tidy
def fit_variants(
    ratings: DataFrame,
    variants: Sequence[Variant],
    by: str | None = None,
    mean: float | Column | None = None,
) -> FittedVariants:
    """Fit all ``variants`` to ``ratings``. Shared factors must have the same order in every variant.

    Args:
        by: An array column, such as fold numbers. Separate effects are fitted for each value, using
            the rows whose array contains it. In the result, this column holds the scalar value.
        mean: The model intercept; defaults to the mean of ``ratings``. It may be an expression
            over the scalar value of ``by``.
    """
    factor_order = resolve_factor_order(variants)
    # Once users and movies are fitted, the remaining coarse factors can share passes over the ratings.
    n_fine = max(
        (i + 1 for i, factor in enumerate(factor_order) if factor in ID_COLUMNS),
        default=1,
    )
    coarse_factors = factor_order[n_fine:] if len(factor_order) - n_fine > 1 else []
    ratings = ratings.select(*filter(None, [by]), *factor_order, "rating")

    def fit_fine_factors() -> tuple[_FitState, DataFrame | None]:
        state = _FitState(ratings, variants, by, mean, factor_order[:1])
        for factor in factor_order[1 : len(factor_order) - len(coarse_factors)]:
            state.add_from_ratings(factor)
        return state, state.margins(coarse_factors) if coarse_factors else None

    if not coarse_factors:
        return fit_fine_factors()[0].fitted
    counts = ratings.groupBy(*filter(None, [by]), *coarse_factors).agg(
        count("*").alias("n")
    )
    (state, margins), counts = run_concurrently(
        ratings.sparkSession, fit_fine_factors, lambda: materialize(counts)
    )
    for position, factor in enumerate(coarse_factors):
        state.add_from_margins(factor, margins, counts, coarse_factors[:position])
    return state.fitted


class _FitState:
    """Intermediate fit state, initialised from the ``first`` factor's totals, which also give the mean."""

    def __init__(
        self,
        ratings: DataFrame,
        variants: Sequence[Variant],
        by: str | None,
        mean: float | Column | None,
        first: Sequence[str],
    ) -> None:
        self.ratings = ratings
        self.by = [by] if by else []
        self.fitted = FittedVariants(
            mean, 0, tuple(self.by), {}, {}, {v: {} for v in variants}
        )
        agg_exprs = count("*").alias("n"), F.sum("rating").alias("total")
        rating_sums, totals = materialize_with_totals(
            self._attached(ratings, []).groupBy(*self.by, *first).agg(*agg_exprs),
            n=F.sum("n"),
            mean=try_divide(F.sum("total"), F.sum("n")),
        )
        self.fitted.n = totals["n"] or 0
        self.fitted.mean = totals["mean"] if mean is None else mean
        self._mean = lit(self.fitted.mean).cast("double")
        for factor in first:
            level_sums = rating_sums.withColumn(
                "residual", col("total") - col("n") * self._mean
            )
            self._add(
                factor, level_sums, totals["rows"], dict.fromkeys(variants, "residual")
            )

    def add_from_ratings(self, factor: str) -> None:
        """Fit the next factor in one pass over the ratings."""
        residuals = {
            v: sql for v, sql in self._residuals().items() if factor in v.factors
        }
        should_repartition = (
            factor == "user_id" and len({*residuals.values()}) > _MAX_NARROW_SLOTS
        )
        with_effects = self._explained(
            repartition_with_salt(self.ratings, factor)
            if should_repartition
            else self.ratings
        )
        sum_exprs, sum_cols = _sums(residuals)
        level_sums = with_effects.groupBy(*self.by, factor).agg(
            count("*").alias("n"), *sum_exprs
        )
        level_sums, totals = materialize_with_totals(level_sums)
        self._add(factor, level_sums, totals["rows"], sum_cols)

    def margins(self, factors: Sequence[str]) -> DataFrame:
        """Sum the current residuals per level of each factor in one pass. ``margin`` names the factor."""
        sum_exprs, _ = _sums(self._residuals())
        margin = coalesce(*(when(grouping(f) == 0, f) for f in factors)).alias("margin")
        grouping_sets = [[*self.by, factor] for factor in factors]
        grouped = self._explained(self.ratings).groupingSets(
            grouping_sets, *self.by, *factors
        )
        return materialize(grouped.agg(margin, count("*").alias("n"), *sum_exprs))

    def add_from_margins(
        self,
        factor: str,
        margins: DataFrame,
        counts: DataFrame,
        added_factors: Sequence[str],
    ) -> None:
        """Fit the next factor from its marginal residual sums, minus the effects of ``added_factors``.

        Those were fitted after ``margins`` was computed; ``counts`` per level combination weight their effects.
        """
        _, sum_cols = _sums(self._residuals(without=added_factors))
        factor_margins = margins.filter(col("margin") == factor)
        if not added_factors:
            self._add(factor, factor_margins, get_stored_row_count(margins), sum_cols)
            return
        term_pairs = {
            variant: (name, f"-n * ({self._effects_sql(variant, added_factors)})")
            for variant, name in sum_cols.items()
            if factor in variant.factors
        }
        aliases = {
            pair: f"term_{i}"
            for i, pair in enumerate(dict.fromkeys(term_pairs.values()))
        }
        keys = [*self.by, factor]
        residuals = factor_margins.selectExpr(
            *keys, "n", *(f"{name} AS {alias}" for (name, _), alias in aliases.items())
        )
        corrections = self._attached(counts, added_factors).selectExpr(
            *keys, "0L", *(sql for _, sql in aliases)
        )
        sum_exprs, sum_cols = _sums(
            {variant: aliases[pair] for variant, pair in term_pairs.items()}
        )
        level_sums = (
            residuals.union(corrections)
            .groupBy(*keys)
            .agg(F.sum("n").alias("n"), *sum_exprs)
        )
        level_sums, totals = materialize_with_totals(level_sums)
        self._add(factor, level_sums, totals["rows"], sum_cols)

    def _add(
        self,
        factor: str,
        level_sums: DataFrame,
        n_levels: int,
        sum_cols: dict[Variant, str],
    ) -> None:
        """Convert residual sums to regularized effects. Variants with the same formula share a slot."""
        formulas = {
            variant: f"{sum_col} / (n + {float(variant.penalty)!r}D)"
            for variant, sum_col in sum_cols.items()
            if factor in variant.factors
        }
        distinct_formulas = list(dict.fromkeys(formulas.values()))
        effects = expr(f"array({', '.join(distinct_formulas)})").alias(
            _effects_column_name(factor)
        )
        self.fitted.tables[factor] = level_sums.select(*self.by, factor, "n", effects)
        key_bytes = (
            _TEXT_KEY_BYTES if dict(level_sums.dtypes)[factor] == "string" else 8
        )
        self.fitted.sizes[factor] = n_levels * (key_bytes + 8 * len(distinct_formulas))
        for variant, formula in formulas.items():
            self.fitted.slots[variant][factor] = distinct_formulas.index(formula)

    def _effects_sql(self, variant: Variant, factors: Sequence[str]) -> str:
        slots = self.fitted.slots[variant].items()
        return (
            " + ".join(_effect_sql(*slot) for slot in slots if slot[0] in factors)
            or "0D"
        )

    def _residuals(self, without: Sequence[str] = ()) -> dict[Variant, str]:
        """Build SQL for each variant's residual, to be evaluated on the output of :meth:`_explained`."""
        factors = [factor for factor in self.fitted.tables if factor not in without]
        return {
            v: f"deviation - ({self._effects_sql(v, factors)})"
            for v in self.fitted.slots
        }

    def _explained(self, ratings: DataFrame) -> DataFrame:
        with_effects = self._attached(ratings, list(self.fitted.tables))
        return with_effects.withColumn("deviation", col("rating") - self._mean)

    def _attached(self, df: DataFrame, factors: Sequence[str]) -> DataFrame:
        """Replicate each row per value in its ``by`` array and join the matching effects of ``factors``."""
        lookups = {factor: self.fitted.lookup(factor) for factor in factors}
        for by in self.by:
            if "user_id" in lookups:
                # Replicate through the join instead of exploding, so each row is shuffled by user only once.
                user_effects, _, size_bytes = lookups.pop("user_id")
                df = df.withColumnRenamed(by, "_listed")
                df = look_up_all(
                    df, [LookupTable(user_effects, ["user_id"], size_bytes)], "inner"
                )
                df = df.filter(array_contains("_listed", col(by)))
            else:
                df = df.withColumn(by, explode(by))
        return look_up_all(df, list(lookups.values()))


def _sums(terms: dict[Variant, str]) -> tuple[list[Column], dict[Variant, str]]:
    """Return one sum expression per distinct SQL term, and each variant's sum column name."""
    aliases = {sql: f"sum_{i}" for i, sql in enumerate(dict.fromkeys(terms.values()))}
    sum_exprs = [expr(f"sum({sql}) AS {alias}") for sql, alias in aliases.items()]
    return sum_exprs, {variant: aliases[sql] for variant, sql in terms.items()}


def resolve_factor_order(variants: Sequence[Variant]) -> list[str]:
    """Topologically sort all factors, preserving their order within each variant."""
    sorter: TopologicalSorter[str] = TopologicalSorter()
    for variant in variants:
        for position, factor in enumerate(variant.factors):
            sorter.add(factor, *variant.factors[:position])
    return list(sorter.static_order())


def _effects_column_name(factor: str) -> str:
    return f"{factor}_effects"


def _effect_sql(factor: str, slot: int) -> str:
    return f"{_effects_column_name(factor)}[{slot}]"
