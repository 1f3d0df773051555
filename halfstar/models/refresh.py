"""Refreshing a saved movie and user effects model as new batches of rating events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from halfstar.functions.scores import is_on_scale
from halfstar.models.additive import AdditiveEffectsModel, fit_effects
from halfstar.models.effects import DEFAULT_PENALTY, TWO_FACTORS
from halfstar.sources.scratch import materialize_with_totals, release
from halfstar.sources.tables import write_table
from halfstar.sources.versions import VersionedFolder

_COLUMNS = ("event_id", "user_id", "movie_id", "rating")
_SCHEMA = "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE"


class RefreshableModel:
    """A model saved together with the ratings it was fitted on.

    Each version atomically commits its new ratings and a model fitted on all ratings so far. New
    events change the mean, and with it every movie and user effect, so a refresh refits on all
    stored ratings and gives exactly the same result as a fit from scratch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether a model has been saved at this path."""
        return bool(self._folder.versions())

    def create(self, ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> None:
        """Fit and save the first version."""
        if self.exists():
            raise FileExistsError(f"{self._folder.path} already holds a model.")
        self._add(ratings.withColumn("event_id", lit(None).cast("bigint")), penalty)

    def load(self) -> AdditiveEffectsModel:
        """Load the latest saved model."""
        if not self.exists():
            raise FileNotFoundError(f"{self._folder.path} holds no model.")
        return AdditiveEffectsModel.load(f"{self._folder.versions()[-1]}/model")

    def refresh(self, events: DataFrame) -> DataFrame:
        """Apply any events not yet applied, and return every effect alongside its ``old_effect``."""
        old_model = self.load()
        valid_events = events.filter(is_on_scale()).select(*_COLUMNS).distinct()
        applied_events = self._ratings(self._folder.versions()).dropna(
            subset="event_id"
        )
        new_events, totals = materialize_with_totals(
            valid_events.join(applied_events, "event_id", "anti")
        )
        if totals["rows"]:
            self._add(new_events, old_model.getRegParam())
        release(new_events)

        old_effects = old_model.effects("id", "bigint").toDF(
            "old_factor", "old_id", "old_n", "old_effect"
        )
        new_effects = self.load().effects("id", "bigint")
        comparison = new_effects.join(
            old_effects, expr("factor = old_factor AND id <=> old_id"), "left"
        )
        return comparison.select("factor", "id", "n", "old_effect", "effect")

    def _add(self, ratings: DataFrame, penalty: float) -> None:
        previous_versions = self._folder.versions()
        with self._folder.new_version() as version:
            write_table(
                ratings.filter(is_on_scale()).select(*_COLUMNS), version, "ratings"
            )
            all_ratings = self._ratings([*previous_versions, version])
            fit_effects(all_ratings, TWO_FACTORS, penalty).save(f"{version}/model")

    def _ratings(self, versions: list[str]) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(
            *(f"{v}/ratings" for v in versions)
        )
