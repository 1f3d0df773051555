"""Build the source tables for the eight exploratory charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from halfstar.operators import summaries
from halfstar.operators.histogram import log_histogram
from halfstar.operators.loess import period_trend, week_trend
from halfstar.session import run_concurrently
from halfstar.sources.tables import union_all, write_table

# Maps each chart ID to its source table and plotted column.
CHARTS = {
    "A": ("popular_genres", "mean_rating"),
    "B": ("user_histogram", "n_ids"),
    "C": ("movie_histogram", "n_ids"),
    "D": ("score_distribution", "n"),
    "E": ("week_means", "mean_rating"),
    "F": ("period_means", "mean_rating"),
    "G": ("movie_stats", "mean_rating"),
    "H": ("user_stats", "mean_rating"),
}


def explore(ratings: DataFrame, movies: DataFrame, output_dir: str) -> DataFrame:
    """Write the chart tables, ``week_trend`` and ``period_trend``; return the per-chart ``summary``.

    Histograms and trends are derived from the written tables to avoid rescanning the ratings.
    """
    written_tables: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written_tables[name] = write_table(df, output_dir, name)
        return written_tables[name]

    def write_genres() -> None:
        write(
            "popular_genres",
            summaries.rank_genres(summaries.popular_genres(ratings, movies)),
        )

    def write_scores() -> None:
        write("score_distribution", summaries.score_distribution(ratings))

    def write_users() -> None:
        write(
            "user_histogram",
            log_histogram(write("user_stats", summaries.user_stats(ratings))),
        )

    def write_movies() -> None:
        stats = write("movie_stats", summaries.movie_stats(ratings))
        write("movie_histogram", log_histogram(stats))

    def write_weeks() -> None:
        write(
            "week_trend",
            week_trend(write("week_means", summaries.mean_by_week(ratings))),
        )

    def write_periods() -> None:
        means = write("period_means", summaries.mean_by_period(ratings, movies))
        write("period_trend", period_trend(means))

    run_concurrently(
        ratings.sparkSession,
        write_genres,
        write_scores,
        write_users,
        write_movies,
        write_weeks,
        write_periods,
    )
    chart_stats = [
        _summarize_chart(chart, written_tables[name], column)
        for chart, (name, column) in CHARTS.items()
    ]
    return write("summary", union_all(chart_stats))


def _summarize_chart(chart: str, df: DataFrame, value_col: str) -> DataFrame:
    value = col(value_col).cast("double")
    return df.agg(
        lit(chart).alias("chart"),
        count("*").alias("n_rows"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(value).alias("sum_value"),
    )
