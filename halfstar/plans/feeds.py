"""Rating feed queries. Streaming queries process all available events and return their table."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.refresh import RefreshableModel
from halfstar.plans.inputs import DataFolder
from halfstar.sources.rating_store import RatingStore
from halfstar.sources.scratch import scratch_folder, tidy
from halfstar.sources.tables import table_path
from halfstar.streaming.feed import read_feed
from halfstar.streaming.ingest import CurrentRatings
from halfstar.streaming.scoring import ErrorMonitor, EventPredictions
from halfstar.streaming.summaries import MovieEffects, WeeklyMeans


@tidy
def stream_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly mean rating over deduplicated events, including late arrivals."""
    job = WeeklyMeans(spark, scratch_folder(spark, "weekly-means"))
    return job.catch_up(_read_rating_feed(spark, data_dir))


@tidy
def stream_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's regularized bias from the events received so far."""
    job = MovieEffects(spark, scratch_folder(spark, "movie-effects"))
    return job.catch_up(_read_rating_feed(spark, data_dir))


@tidy
def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user-movie pair."""
    job = CurrentRatings(spark, scratch_folder(spark, "current-ratings"))
    return job.catch_up(_read_rating_feed(spark, data_dir))


@tidy
def stream_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all events with the saved final model, including those with unseen factor levels."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "predictions")
    job = EventPredictions(spark, output_dir, data.saved_model(), data.movies())
    return job.catch_up(_read_rating_feed(spark, data_dir))


@tidy
def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved final model's prediction error and unseen users and movies per day."""
    data = DataFolder(spark, data_dir)
    job = ErrorMonitor(
        spark, scratch_folder(spark, "monitor"), data.saved_model(), data.movies()
    )
    return job.catch_up(_read_rating_feed(spark, data_dir))


@tidy
def merge_feed_into_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a stored copy of the ratings and return the latest rating per pair."""
    data = DataFolder(spark, data_dir)
    store = RatingStore(spark, scratch_folder(spark, "rating-store"))
    store.upsert(data.ratings())
    return store.merge(data.raw("rating_feed")).drop("event_id")


@tidy
def refresh_effects_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's movie and user effects before and after a refresh from the feed."""
    data = DataFolder(spark, data_dir)
    model = RefreshableModel(spark, scratch_folder(spark, "refreshable-model"))
    model.create(data.ratings())
    return model.refresh(data.raw("rating_feed"))


def _read_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # A glob path lets the streaming source read either a single file or a directory.
    return read_feed(spark, table_path(data_dir, "{rating_feed}"))
