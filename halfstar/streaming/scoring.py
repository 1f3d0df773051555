"""Streaming inference with a saved additive model. The model is never updated from the feed."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from halfstar.functions.metrics import prediction_error
from halfstar.functions.times import utc_date
from halfstar.models.additive import AdditiveEffectsModel
from halfstar.operators.features import with_features
from halfstar.operators.joins import join_lookup
from halfstar.sources import filesystem
from halfstar.sources.scratch import materialize, tidy
from halfstar.sources.tables import literal_table
from halfstar.sources.versions import COMMIT_MARKER, SnapshotTable, VersionedFolder
from halfstar.streaming.feed import StreamJob, deduplicate_valid_events


def score_events(
    events_df: DataFrame, model: AdditiveEffectsModel, movies: DataFrame
) -> DataFrame:
    """Score a materialized batch. Unseen levels contribute zero and are counted in ``n_unseen``.

    User effects are first filtered to the users in the batch, so a small batch does not shuffle
    the entire user effects table.
    """
    users_df = materialize(events_df.select("user_id").distinct())
    user_effects_df = join_lookup(
        model.tables["user_id"], users_df, "user_id", how="semi", salt=False
    )
    batch_model = model.with_cold_start("zero")
    batch_model.tables = {**model.tables, "user_id": materialize(user_effects_df)}
    scored_df = batch_model.transform(with_features(events_df, movies))
    unseen_flags = [isnull(effect).cast("int") for effect in model.effect_columns]
    return scored_df.withColumn("n_unseen", sum(unseen_flags, lit(0)))


class ScoringJob(StreamJob):
    """Scores each micro-batch as a batch job so that skewed user or movie keys can be salted."""

    def __init__(
        self, spark: SparkSession, output_dir: str, model_path: str, movies: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.model = AdditiveEffectsModel.load(model_path)
        self.movies = movies

    @abstractmethod
    def _record(self, scored_df: DataFrame, batch_name: str) -> None:
        """Write a scored micro-batch, unless a previous attempt already committed it."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        @tidy
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            scored_df = score_events(materialize(batch_df), self.model, self.movies)
            self._record(scored_df, f"batch-{batch_id}")

        return deduplicate_valid_events(stream_df).writeStream.foreachBatch(
            process_batch
        )


class EventPredictions(ScoringJob):
    """Appends a prediction for each event, exactly once."""

    schema = (
        "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, prediction DOUBLE, "
        "n_unseen INT"
    )

    def read(self) -> DataFrame:
        markers = filesystem.glob_paths(
            self.spark, f"{self.table_path}/batch-*/*/{COMMIT_MARKER}"
        )
        if not markers:
            return literal_table(self.spark, [], self.schema)
        committed_paths = [marker.removesuffix(COMMIT_MARKER) for marker in markers]
        return self.spark.read.schema(self.schema).parquet(*committed_paths)

    def _record(self, scored_df: DataFrame, batch_name: str) -> None:
        folder = VersionedFolder(self.spark, f"{self.table_path}/{batch_name}")
        output_df = scored_df.select(
            "event_id", "user_id", "movie_id", "rating", "prediction", "n_unseen"
        )
        if not folder.versions():
            with folder.new_version() as version:
                output_df.write.mode("append").parquet(version)


class ErrorMonitor(ScoringJob):
    """Tracks prediction error and cold-start counts by date received, to signal when to retrain."""

    def __init__(
        self, spark: SparkSession, output_dir: str, model_path: str, movies: DataFrame
    ) -> None:
        super().__init__(spark, output_dir, model_path, movies)
        totals_schema = "n BIGINT, n_cold BIGINT, ratings DOUBLE, predictions DOUBLE, squares DOUBLE"
        self._totals = SnapshotTable(
            spark, self.table_path, f"day DATE, {totals_schema}"
        )

    def read(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "day",
            "n",
            "n_cold",
            "ratings / n AS mean_rating",
            "predictions / n AS mean_prediction",
            "sqrt(squares / n) AS rmse",
        )

    def _record(self, scored_df: DataFrame, batch_name: str) -> None:
        if self._totals.label() == batch_name:
            return
        increments_df = scored_df.select(
            utc_date("received_at").alias("day"),
            lit(1).alias("n"),
            (isnull("user_effect") | isnull("movie_effect"))
            .cast("int")
            .alias("n_cold"),
            col("rating").alias("ratings"),
            col("prediction").alias("predictions"),
            (prediction_error() ** 2).alias("squares"),
        )
        sums = [F.sum(name).alias(name) for name in increments_df.columns[1:]]
        self._totals.publish(
            increments_df.unionByName(self._totals.read()).groupBy("day").agg(*sums),
            batch_name,
        )
