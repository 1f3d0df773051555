"""Streaming readers for the rating feed and the base class for streaming jobs."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from halfstar.functions.scores import is_on_scale
from halfstar.sources import schemas

# Maximum input size per micro-batch when processing a backlog. A single file may exceed it.
BYTES_PER_BATCH = 2 * 1024**3

# Deduplication state holds every event ID, so store it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


def file_stream(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a file stream reader. Each micro-batch includes at least one file."""
    # By default, Spark ignores files modified more than a week before the newest file.
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def read_feed(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream rating events from the Parquet files at ``path``, a directory or glob pattern."""
    return file_stream(spark, bytes_per_batch).schema(schemas.FEED).parquet(path)


def deduplicate_valid_events(events_df: DataFrame) -> DataFrame:
    """Filter to events with a valid score and deduplicate by ``event_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state holds one ID
    per event. :class:`StreamJob` stores that state on disk.
    """
    return events_df.filter(is_on_scale()).dropDuplicates(["event_id"])


class StreamJob(ABC):
    """Base class for streaming jobs that maintain one table under ``output_dir``.

    The checkpoint is stored alongside the table. A job restarted with the same directory resumes
    from the checkpoint with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.table_path = f"{output_dir}/table"
        self.checkpoint_path = f"{output_dir}/checkpoint"

    def start(self, stream_df: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start processing ``stream_df`` in the background at the given trigger interval."""
        return self._start(stream_df, processingTime=interval)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self._start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch. Safe while the job is running."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        writer = self._writer(stream_df).option(
            "checkpointLocation", self.checkpoint_path
        )
        # A query copies the session config at startup. Values set by the caller take precedence.
        with _start_lock:
            unset_keys = [
                key for key in STATE_SETTINGS if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    self.spark.conf.set(key, STATE_SETTINGS[key])
                return writer.trigger(**trigger).start()
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)
