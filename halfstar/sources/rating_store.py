"""A persistent table of the latest rating for each user-movie pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from halfstar.functions.scores import is_on_scale
from halfstar.functions.times import valid_epoch_or_null
from halfstar.operators.joins import join_lookup
from halfstar.sources import schemas
from halfstar.sources.schemas import ID_COLUMNS, RATING_COLUMNS
from halfstar.sources.scratch import materialize, materialize_with_totals, tidy
from halfstar.sources.tables import literal_table
from halfstar.sources.versions import VersionedFolder

SCHEMA = f"{schemas.RATINGS}, event_id BIGINT"


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and movie, keeping the highest timestamp, then event id, then rating.

    Missing or invalid timestamps tie with each other and rank below valid ones, and a null
    ``event_id`` ranks below any other. Remaining columns are preserved and act as tiebreakers.
    """
    tiebreak_columns = ["event_id", "rating", "epoch_s"]
    other_columns = [
        column
        for column in ratings.columns
        if column not in (*ID_COLUMNS, *tiebreak_columns)
    ]
    latest_record = F.max(
        struct(valid_epoch_or_null().alias("time"), *tiebreak_columns, *other_columns)
    ).alias("winner")
    deduplicated = (
        ratings.groupBy(*ID_COLUMNS).agg(latest_record).select(*ID_COLUMNS, "winner.*")
    )
    return deduplicated.select(*ratings.columns)


class RatingStore:
    """A merge-on-read ratings table, stored as one Parquet directory per batch.

    Storage is append-only, and reads deduplicate with :func:`latest_per_pair`. Because that takes a
    maximum per pair, writes are idempotent and order-independent. Uncommitted directories and rows
    with invalid rating values are ignored. To compact the history, upsert the current contents into
    a new store.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the store has any committed versions."""
        return bool(self._folder.versions())

    def read(self) -> DataFrame:
        """Return the latest row per user-movie pair, with its source ``event_id`` if any."""
        return latest_per_pair(self._stored())

    def upsert(self, ratings: DataFrame) -> None:
        """Upsert ratings or events without reading the existing data."""
        self._append(_get_latest_valid_ratings(ratings))

    @tidy
    def merge(self, events: DataFrame) -> DataFrame:
        """Store the events that change a rating, and return the table with each row's ``action``.

        The action is 'inserted' for a new pair, 'updated' if an event superseded the stored row,
        and 'kept' otherwise.
        """
        incoming = materialize(_get_latest_valid_ratings(events))
        stored = self._stored()
        matched = join_lookup(stored, incoming, *ID_COLUMNS, how="semi", salt=False)
        matched = materialize(matched.withColumn("is_stored", lit(True)))
        latest = latest_per_pair(
            matched.unionByName(incoming, allowMissingColumns=True)
        )
        existing_keys = matched.select(
            *ID_COLUMNS, lit("updated").alias("action")
        ).distinct()
        changes, metrics = materialize_with_totals(
            latest.filter(isnull("is_stored"))
            .join(existing_keys, list(ID_COLUMNS), "left")
            .select(
                *incoming.columns, coalesce("action", lit("inserted")).alias("action")
            )
        )
        if metrics["rows"]:
            self._append(changes.drop("action"))
        return latest_per_pair(
            stored.withColumn("action", lit("kept")).unionByName(changes)
        )

    def _stored(self) -> DataFrame:
        if version_dirs := self._folder.versions():
            return self._spark.read.schema(SCHEMA).parquet(*version_dirs)
        return literal_table(self._spark, [], SCHEMA)

    def _append(self, ratings: DataFrame) -> None:
        with self._folder.new_version("delivery") as version_dir:
            ratings.write.mode("append").parquet(version_dir)


def _get_latest_valid_ratings(ratings: DataFrame) -> DataFrame:
    event_id = (
        col("event_id") if "event_id" in ratings.columns else lit(None).cast("bigint")
    )
    valid_ratings = ratings.filter(is_on_scale()).select(
        *RATING_COLUMNS, event_id.alias("event_id")
    )
    return latest_per_pair(valid_ratings)
