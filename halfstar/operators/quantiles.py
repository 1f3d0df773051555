"""Exact order statistics and quantiles, computed without sorting or shuffling the values.

Each pass builds an equal-width histogram and finds the bin containing the target rank; the next
pass refines only that bin. The search ends when the bin holds one distinct value. With a good
initial range, this takes one pass for ratings and two for a trillion random numbers.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    try_subtract,
)

BINS = 4096


class RankTarget(NamedTuple):
    """An order statistic to search for.

    Attributes:
        rank: The 1-based rank, as an SQL expression over the group size ``n``.
        span: The expected value range. A poor estimate only costs extra passes.
    """

    rank: str
    span: tuple[float, float]


class OrderStatistics(NamedTuple):
    """The size of a group and its values at the requested ranks."""

    n: int
    values: list


class Quantile(NamedTuple):
    """An interpolated quantile and the largest observed value at or below it."""

    value: float
    floor: float


def as_fraction(proportion: float | Fraction) -> Fraction:
    """Convert a proportion to an exact ratio so that derived row counts have no rounding error."""
    if not 0 <= proportion <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {proportion}.")
    return Fraction(proportion).limit_denominator(100_000)


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    span: tuple[float, float],
) -> list[Quantile]:
    """Interpolate each quantile p at position ``1 + p(n - 1)``. Return ``[]`` if there are no values."""
    ratios = [as_fraction(probability) for probability in probabilities]
    lower_ranks = [f"1 + (n - 1) * {p.numerator} div {p.denominator}" for p in ratios]
    upper_ranks = [f"least(n, 1 + {rank})" for rank in lower_ranks]
    stats = compute_order_statistics(
        df, value_col, [RankTarget(rank, span) for rank in lower_ranks + upper_ranks]
    )
    if not stats:
        return []
    n, values = stats[0]
    return [
        Quantile(float(Fraction(low) + (p * (n - 1) % 1) * Fraction(high - low)), low)
        for p, low, high in zip(ratios, values, values[len(ratios) :])
    ]


def compute_order_statistics(
    df: DataFrame, value_col: str, targets: Sequence[RankTarget], by: str | None = None
) -> dict[int, OrderStatistics]:
    """Find the values at the target ranks for each of a small number of groups.

    Args:
        value_col: The numeric column to order by. Nulls are ignored.
        by: A low-cardinality integer column to group by. If omitted, all rows form group 0.
    """
    group = col(by) if by else lit(0)
    values = df.select(group.alias("group"), col(value_col).alias("value")).dropna()
    searches = _find_initial_bins(values, targets)
    stats = {
        search.group: OrderStatistics(search.n, [None] * len(targets))
        for search in searches
    }
    while searches:
        for search in searches:
            stats[search.group].values[search.target] = search.low
        searches = _refine_bins(
            values, [search for search in searches if search.low < search.high]
        )
    return stats


def _find_initial_bins(values: DataFrame, targets: Sequence[RankTarget]) -> list[Row]:
    """Find the initial bin for each group and target. Targets with equal spans share a histogram."""
    spans = list(dict.fromkeys(target.span for target in targets))
    indexed_spans = [(index, *span) for index, span in enumerate(spans)]
    bins = _histograms(
        _explode_settings(values, indexed_spans, "span", "start", "stop"),
        "group",
        "span",
    )
    indexed_targets = [
        (i, expr(rank), spans.index(span)) for i, (rank, span) in enumerate(targets)
    ]
    bins = _explode_settings(bins, indexed_targets, "target", "rank", "guess")
    return _find_rank_bins(bins.filter("span = guess"))


def _refine_bins(values: DataFrame, searches: list[Row]) -> list[Row]:
    if not searches:
        return []
    ranges = [(s.group, s.target, s.rank, s.low, s.high) for s in searches]
    values = _explode_settings(
        values, ranges, "searched", "target", "rank", "start", "stop"
    )
    values_in_range = values.filter("group = searched AND value BETWEEN start AND stop")
    return _find_rank_bins(_histograms(values_in_range, "group", "target", "rank"))


def _explode_settings(
    df: DataFrame, settings: Sequence[tuple], *names: str
) -> DataFrame:
    structs = [
        struct(*(lit(field).alias(name) for field, name in zip(setting, names)))
        for setting in settings
    ]
    return df.select("*", inline(array(*structs)))


def _histograms(values: DataFrame, *keys: str) -> DataFrame:
    """Compute each bin's min, max, size and preceding row count, plus the histogram total ``n``.

    Equal-width bins cover ``start`` to ``stop``, with an underflow and an overflow bin at the ends.
    """
    start, stop = col("start"), col("stop")
    scaled = try_divide(_distance(start, col("value")), _distance(start, stop)) * BINS
    bin_index = F.floor(least(greatest(scaled, lit(-1.0)), lit(float(BINS))))
    bins = values.groupBy(*keys, bin_index.alias("bin")).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window = Window.partitionBy(*keys)
    return bins.withColumns(
        {
            "before": F.sum("size").over(window.orderBy("bin")) - col("size"),
            "n": F.sum("size").over(window),
        }
    )


def _distance(start: Column, stop: Column) -> Column:
    """Compute ``stop - start``, exactly for 64-bit integers, falling back to double on overflow."""
    return coalesce(try_subtract(stop, start), stop.cast("double") - start)


def _find_rank_bins(bins: DataFrame) -> list[Row]:
    """Collect the matching bin for each group and target, with the rank relative to that bin."""
    matching_bins = bins.filter("before < rank AND rank <= before + size")
    with_relative_rank = matching_bins.selectExpr(
        "group", "target", "n", "rank - before AS rank", "low", "high"
    )
    return with_relative_rank.collect()
