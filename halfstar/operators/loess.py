"""Local quadratic regression (Cleveland, 1979) of any number of series in one job.

The points are group means, such as one per week, so the size of a series is bounded by its date range.
Each output position of each series is its own window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from halfstar.operators.quantiles import as_fraction

# The fraction of points used in each local fit, and the number of evenly spaced grid points.
SPAN = 0.75
NUM_GRID_POINTS = 80


def loess(
    points: DataFrame,
    x: Column,
    y: Column,
    by: Sequence[str] = (),
    span: float = SPAN,
    positions: int = NUM_GRID_POINTS,
) -> DataFrame:
    """Smooth ``y`` over ``x``, separately for each value of the ``by`` columns.

    Returns ``by``, the 1-based grid ``position``, its ``x`` and the fitted ``trend``. The trend is
    null where fewer than three points have nonzero weight. Points with a null coordinate are
    ignored, and a series of fewer than two points gives no rows. ``x`` must be unique within a series.
    """
    if positions < 2:
        raise ValueError("A trend needs at least two positions.")
    series = points.select(*by, x.cast("double").alias("point"), y.alias("y"))
    weighted = _tricube_weights(
        series.dropna(subset=["point", "y"]), by, span, positions
    )
    return _quadratic_at_origin(weighted, [*by, "position"])


def week_trend(weekly_means: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Smooth ``mean_rating`` over ``week``, measured in days since 1970-01-01."""
    return loess(weekly_means, unix_date("week"), col("mean_rating"), by)


def period_trend(period_means: DataFrame) -> DataFrame:
    """Smooth ``mean_rating`` over the age of the movie."""
    return loess(period_means, col("rating_period"), col("mean_rating"))


def _tricube_weights(
    series: DataFrame, by: Sequence[str], span: float, positions: int
) -> DataFrame:
    """Compute the scaled offset ``u`` and tricube weight ``w`` per point and grid position."""
    window = Window.partitionBy(*by, "position")
    n_steps = positions - 1
    low = F.min("point").over(window)
    high = F.max("point").over(window)
    grid_offset = (high - low) * (col("position") - 1)
    exploded = series.withColumn(
        "position", explode(sequence(lit(1), lit(positions)))
    ).withColumns(
        {
            "n": count("*").over(window),
            "x": low + grid_offset / n_steps,
            # Not divided by n_steps, so that distance ties between integer points stay exact.
            "offset": (col("point") - low) * n_steps - grid_offset,
        }
    )
    numerator, denominator = as_fraction(span).as_integer_ratio()
    distance = F.abs("offset")
    distance_rank = row_number().over(window.orderBy(distance))
    ranked = exploded.filter("n >= 2").withColumn("nearest", distance_rank)
    bandwidth = F.max(
        when(expr(f"nearest = n * {numerator} div {denominator}"), distance)
    ).over(window)
    scaled = ranked.withColumn("u", try_divide("offset", bandwidth))
    tricube = when(F.abs("u") < 1, (1 - F.abs("u") ** 3) ** 3)
    return scaled.select(*by, "position", "x", "y", "u", tricube.alias("w"))


def _quadratic_at_origin(weighted: DataFrame, keys: list[str]) -> DataFrame:
    """Evaluate each weighted least-squares quadratic at ``u = 0``.

    The fit uses polynomials that are orthogonal under the weights. Solving the normal equations
    instead would be numerically unstable when the points are clustered far from the grid position.
    """
    window = Window.partitionBy(*keys)
    w, y, u, linear, quadratic = (
        col(name) for name in ("w", "y", "u", "linear", "square")
    )

    def weighted_mean(value: Column, weight: Column = w) -> Column:
        return try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    def evaluate_term(basis: Column, at_origin: str) -> Column:
        return try_divide(F.sum(w * basis * y), F.sum(w * basis * basis)) * F.max(
            at_origin
        )

    with_linear = weighted.withColumns(
        {
            "level": weighted_mean(y),
            "linear": u - weighted_mean(u),
            "linear_0": -weighted_mean(u),
        }
    )
    skew = weighted_mean(linear, w * linear * linear)
    variance = weighted_mean(linear * linear)
    with_quadratic = with_linear.withColumns(
        {
            "y": y - col("level"),
            "square": (linear - skew) * linear - variance,
            "square_0": (col("linear_0") - skew) * col("linear_0") - variance,
        }
    )
    trend = (
        F.max("level")
        + evaluate_term(linear, "linear_0")
        + evaluate_term(quadratic, "square_0")
    )
    return with_quadratic.groupBy(*keys).agg(
        F.max("x").alias("x"), when(count(w) >= 3, trend).alias("trend")
    )
