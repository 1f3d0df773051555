"""Streaming ingestion jobs for ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from halfstar.operators.features import with_features
from halfstar.sources import schemas
from halfstar.sources.archive import parse_rating_lines, read_text_lines
from halfstar.sources.rating_store import RatingStore
from halfstar.streaming.feed import BYTES_PER_BATCH, StreamJob, file_stream

_REJECTED_SCHEMA = "file STRING, line STRING, reason STRING"


def read_line_stream(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream lines from text files as they arrive in the directory ``path``."""
    return read_text_lines(file_stream(spark, bytes_per_batch), path)


class LineIngest(StreamJob):
    """Parses incoming rating lines into model input and quarantines malformed lines.

    Accepted and rejected rows go to separate partitions of the same table, so each file is parsed
    once and both outputs are committed atomically.
    """

    def __init__(self, spark: SparkSession, output_dir: str, movies: DataFrame) -> None:
        super().__init__(spark, output_dir)
        self.movies = movies

    def read(self) -> DataFrame:
        return self._partition("accepted", schemas.MODEL_INPUT)

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their source file and rejection reason."""
        return self._partition("rejected", _REJECTED_SCHEMA)

    def _partition(self, status: str, schema: str) -> DataFrame:
        df = self.spark.read.schema(f"{schema}, status STRING").parquet(self.table_path)
        return df.filter(col("status") == status).drop("status")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        status = when(isnull("reason"), "accepted").otherwise("rejected")
        parsed_df = with_features(
            parse_rating_lines(stream_df), self.movies
        ).withColumn("status", status)
        writer = parsed_df.writeStream.format("parquet").partitionBy("status")
        return writer.option("path", self.table_path)


class CurrentRatings(StreamJob):
    """Upserts events into a :class:`RatingStore`. Upserts are idempotent, so no state is needed."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._store = RatingStore(spark, self.table_path)

    def read(self) -> DataFrame:
        return self._store.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self._store.upsert(batch_df)
        )
