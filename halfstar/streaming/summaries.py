"""Streaming aggregations over the rating feed. Late events are never dropped."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from halfstar.functions.times import nearest_week
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.sources.scratch import materialize_with_totals, release
from halfstar.sources.versions import SnapshotTable
from halfstar.streaming.feed import StreamJob, deduplicate_valid_events


class SummaryJob(StreamJob):
    """A streaming aggregation with one row per day, week or movie, republished after each batch.

    Publishing a full snapshot makes micro-batch replays idempotent.
    """

    schema: str

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._table = SnapshotTable(spark, self.table_path, self.schema)

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _summarize(self, events_df: DataFrame) -> DataFrame:
        """Aggregate the valid, deduplicated events."""

    def _publish(self, summary_df: DataFrame) -> None:
        self._table.publish(summary_df)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self._summarize(
            deduplicate_valid_events(stream_df)
        ).writeStream.outputMode("complete")
        return writer.foreachBatch(lambda summary_df, _: self._publish(summary_df))


class WeeklyMeans(SummaryJob):
    """Computes the rating count and mean by nearest week, excluding events with an unknown time."""

    schema = "week DATE, n BIGINT, mean_rating DOUBLE"

    def _summarize(self, events_df: DataFrame) -> DataFrame:
        with_week_df = events_df.withColumn("week", nearest_week()).dropna(
            subset="week"
        )
        return _count_and_mean(with_week_df, "week")


class MovieEffects(SummaryJob):
    """Computes each movie's regularized bias relative to the running global mean."""

    schema = "movie_id BIGINT, n BIGINT, mean_rating DOUBLE, effect DOUBLE"

    def __init__(
        self, spark: SparkSession, output_dir: str, penalty: float = DEFAULT_PENALTY
    ) -> None:
        super().__init__(spark, output_dir)
        self.penalty = penalty

    def _summarize(self, events_df: DataFrame) -> DataFrame:
        return _count_and_mean(events_df, "movie_id")

    def _publish(self, summary_df: DataFrame) -> None:
        n, movie_mean = col("n"), col("mean_rating")
        movie_stats_df, totals = materialize_with_totals(
            summary_df, mean=F.sum(n * movie_mean) / F.sum(n)
        )
        effect = n * (movie_mean - lit(totals["mean"])) / (n + self.penalty)
        super()._publish(movie_stats_df.withColumn("effect", effect))
        release(movie_stats_df)


def _count_and_mean(events_df: DataFrame, group_key: str) -> DataFrame:
    return events_df.groupBy(group_key).agg(
        count("*").alias("n"), avg("rating").alias("mean_rating")
    )
