"""Estimates from mergeable sketches, for when exact distinct counts and quantiles cost too much."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
)

from halfstar.operators.matrix import count_activity
from halfstar.sources.schemas import AXES
from halfstar.sources.tables import union_all

# 2**14 registers give a relative standard error of 0.8%.
HLL_PRECISION = 14
# Approximate percentiles have a relative rank error of at most 1/10,000.
PERCENTILE_ACCURACY = 10_000
PERCENTS = (50, 75, 90, 99)


def estimate_distinct_counts(
    ratings: DataFrame, dimensions: Sequence[str] = ("week", "genres")
) -> DataFrame:
    """Count ratings and estimate distinct users and movies, overall and per dimension value.

    The overall row, with dimension 'all', merges the sketches of the first dimension.
    """

    def build_sketches(dimension: str) -> DataFrame:
        return ratings.groupBy(dimension).agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
            hll_sketch_agg("movie_id", HLL_PRECISION).alias("movies"),
        )

    def to_estimates(sketches: DataFrame, dimension: str, level: Column) -> DataFrame:
        return sketches.select(
            lit(dimension).alias("dimension"),
            level.cast("string").alias("level"),
            "n",
            hll_sketch_estimate("users").alias("approx_users"),
            hll_sketch_estimate("movies").alias("approx_movies"),
        )

    merged = build_sketches(dimensions[0]).agg(
        F.sum("n").alias("n"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("movies").alias("movies"),
    )
    overall = to_estimates(merged.filter("n > 0"), "all", lit(None))
    return union_all(
        [
            overall,
            *(
                to_estimates(build_sketches(name), name, col(name))
                for name in dimensions
            ),
        ]
    )


def estimate_activity_percentiles(
    cells: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of per-user and per-movie cell counts. Estimates are observed values."""

    def estimate_for_axis(axis: str) -> DataFrame:
        probabilities = [percentile / 100 for percentile in percentiles]
        summary = count_activity(cells, axis).agg(
            count("*").alias("n_ids"),
            percentile_approx("n", probabilities, PERCENTILE_ACCURACY).alias("counts"),
        )
        return summary.select(
            "n_ids", posexplode("counts").alias("slot", "approx_count")
        ).select(
            lit(axis).alias("axis"),
            get(lit(list(percentiles)), "slot").alias("percent"),
            "n_ids",
            "approx_count",
        )

    return union_all(estimate_for_axis(axis) for axis in AXES)
