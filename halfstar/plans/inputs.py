"""Shared inputs for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.evaluation.neighborhoods import Audience
from halfstar.jobs.train import fit_and_save
from halfstar.models.persistence import model_path
from halfstar.operators.features import with_features
from halfstar.operators.matrix import dense_core, sum_ratings_per_pair
from halfstar.sources.scratch import scratch_folder
from halfstar.sources.tables import read_table, read_valid_ratings, table_path


class DataFolder:
    """Loads the tables in a data directory and prepares them as query inputs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def raw(self, name: str = "ratings") -> DataFrame:
        """Read a source table without filtering or transforming it."""
        return read_table(self.spark, self.path, name)

    def movies(self) -> DataFrame:
        """Read the movie catalogue."""
        return self.raw("movies")

    def ratings(self, name: str = "ratings") -> DataFrame:
        """Read a ratings table, keeping only rows with a valid rating value."""
        return read_valid_ratings(self.spark, self.path, name)

    def model_input(self, name: str = "ratings") -> DataFrame:
        """Return the valid ratings with feature columns added."""
        return with_features(self.ratings(name), self.movies())

    def train_test_validation(self) -> list[DataFrame]:
        """Return the model inputs for training, hyperparameter tuning and final evaluation."""
        return [
            self.model_input(name)
            for name in ("ratings", "tuning_ratings", "holdout_ratings")
        ]

    def cells(self) -> DataFrame:
        """Return the rating matrix entries, summing the ratings for each user-movie pair."""
        return sum_ratings_per_pair(self.ratings())

    def core(self) -> DataFrame:
        """Return the entries in the dense core of the rating matrix."""
        return dense_core(self.cells())

    def newcomers(self) -> Audience:
        """Return the new users to score with models trained on the dense core."""
        return Audience.of_newcomers(self.core(), self.ratings("newcomer_ratings"))

    def archive_paths(self) -> list[str]:
        """Return the paths to the archive's raw rating lines and movie lines."""
        return [table_path(self.path, name) for name in ("rating_lines", "movie_lines")]

    def saved_model(self) -> str:
        """Fit the five-effect model on the ratings, save it and return its path."""
        output_dir = scratch_folder(self.spark, "five-effects")
        fit_and_save(self.ratings(), self.movies(), output_dir)
        return model_path(output_dir)
