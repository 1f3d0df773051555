"""Exploratory analysis queries on the ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.explore import explore
from halfstar.operators import loess, sketches, summaries
from halfstar.operators.histogram import activity_histograms
from halfstar.plans.inputs import DataFolder
from halfstar.sources.scratch import scratch_folder, tidy


@tidy
def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, user and movie counts and mean rating for the train, tuning and holdout sets."""
    data = DataFolder(spark, data_dir)
    table_names = ("ratings", "tuning_ratings", "holdout_ratings")
    return summaries.profile_datasets({name: data.raw(name) for name in table_names})


@tidy
def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts overall, per week and per genre string."""
    return sketches.estimate_distinct_counts(DataFolder(spark, data_dir).model_input())


@tidy
def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and rating statistics per user."""
    return summaries.user_stats(DataFolder(spark, data_dir).ratings())


@tidy
def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity and rating statistics per movie."""
    return summaries.movie_stats(DataFolder(spark, data_dir).ratings())


@tidy
def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each rating value."""
    return summaries.score_distribution(DataFolder(spark, data_dir).ratings())


@tidy
def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of rating counts per user and per movie, with 30 log-scale bins each."""
    return activity_histograms(DataFolder(spark, data_dir).ratings())


@tidy
def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean for every genre string, regardless of popularity."""
    data = DataFolder(spark, data_dir)
    return summaries.mean_by_genres(data.ratings(), data.movies()).dropna(
        subset="genres"
    )


@tidy
def popular_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank frequently rated genre strings by mean rating."""
    data = DataFolder(spark, data_dir)
    return summaries.rank_genres(
        summaries.popular_genres(data.ratings(), data.movies())
    )


@tidy
def popular_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings for frequently rated genre strings."""
    data = DataFolder(spark, data_dir)
    return summaries.popular_genre_rows(data.ratings(), data.movies())


@tidy
def mean_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by submission time, rounded to the nearest week."""
    return summaries.mean_by_week(DataFolder(spark, data_dir).ratings())


@tidy
def mean_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by movie age."""
    data = DataFolder(spark, data_dir)
    return summaries.mean_by_period(data.ratings(), data.movies())


@tidy
def loess_week_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS trend to the weekly mean rating."""
    return loess.week_trend(mean_by_week(spark, data_dir))


@tidy
def loess_period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS trend to the mean rating by movie age."""
    return loess.period_trend(mean_by_period(spark, data_dir))


@tidy
def loess_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS trend to the weekly mean rating of each frequently rated genre string."""
    data = DataFolder(spark, data_dir)
    weekly_means = summaries.popular_genres_by_week(data.ratings(), data.movies())
    return loess.week_trend(weekly_means, by=["genres"])


@tidy
def exploratory_report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eight chart tables and return a summary of them."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_folder(spark, "exploration")
    return explore(data.ratings(), data.movies(), output_dir)
