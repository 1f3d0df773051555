import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from halfstar.operators.loess import loess
from tests.support import assert_same_rows


def exact_local_fit(points: list[tuple[int, float]], x: Fraction) -> float | None:
    """Compute the local quadratic fit at `x` using Cramer's rule and exact rational arithmetic."""
    bandwidth = sorted(abs(px - x) for px, _ in points)[3 * len(points) // 4 - 1]
    neighbors = [(px - x, Fraction(y)) for px, y in points if abs(px - x) < bandwidth]
    if len(neighbors) < 3:
        return None
    weighted = [((1 - abs(d / bandwidth) ** 3) ** 3, d, y) for d, y in neighbors]
    s = [sum(w * d**k for w, d, _ in weighted) for k in range(5)]
    t = [sum(w * d**k * y for w, d, y in weighted) for k in range(3)]
    cofactors = (
        s[2] * s[4] - s[3] ** 2,
        s[2] * s[3] - s[1] * s[4],
        s[1] * s[3] - s[2] ** 2,
    )
    return float(math.sumprod(cofactors, t) / math.sumprod(cofactors, s[:3]))


def run_loess(spark, series: dict[str, list[tuple]], **options):
    rows = [(name, *point) for name, points in series.items() for point in points]
    points_df = spark.createDataFrame(rows, "series STRING, at INT, value DOUBLE")
    return loess(points_df, col("at"), col("value"), ["series"], **options)


def test_loess_matches_worked_example(spark):
    values = [3.0, 3.2, 3.1, 3.5, 3.4, 3.8, 3.9, 3.7, 4.1, 4.0]
    trend_df = run_loess(spark, {"only": list(enumerate(values, start=1))}, positions=3)
    expected = [(1.0, 3.022227), (5.5, 3.658214), (10.0, 4.035891)]
    assert_same_rows(trend_df.select("x", "trend"), expected, tolerance=1e-6)


def test_each_series_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    xs_by_series = {
        "even": range(0, 560, 7),
        "far outliers": [-4, 3, *range(13_888, 14_100, 7), 115_741],
        "too few to weigh": [1, 2, 4, 8],
        "a pair": [5, 6],
    }
    series = {
        name: [(x, rng.uniform(1, 5)) for x in xs] for name, xs in xs_by_series.items()
    }
    expected = []
    for name, xs in xs_by_series.items():
        for step in range(80):
            x = xs[0] + Fraction(step * (xs[-1] - xs[0]), 79)
            expected.append(
                (name, step + 1, float(x), exact_local_fit(series[name], x))
            )

    degenerate_series = {"one point": [(1, 3.0), (None, 2.0), (2, None)]}
    assert_same_rows(
        run_loess(spark, series | degenerate_series), expected, tolerance=1e-8
    )


def test_requires_at_least_two_evaluation_points(spark):
    with pytest.raises(ValueError):
        run_loess(spark, {}, positions=1)
