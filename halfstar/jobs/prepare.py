"""Convert a raw archive into model input datasets, partitioned by split."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.operators.features import with_features
from halfstar.operators.quality import check_titles
from halfstar.operators.sampling import DEFAULT_SEED
from halfstar.operators.splits import hold_out_validation
from halfstar.operators.summaries import profile_datasets
from halfstar.session import run_concurrently
from halfstar.sources.archive import read_catalogue, read_ratings
from halfstar.sources.tables import write_table

logger = logging.getLogger(__name__)


class PreparedData(NamedTuple):
    """The stored model input with its ``split`` column, and the movie catalogue used to build it."""

    ratings: DataFrame
    movies: DataFrame

    def subset(self, split: str) -> DataFrame:
        """Return the ratings in one split; 'dev' selects all splits except validation."""
        in_split = (
            col("split") != "validation" if split == "dev" else col("split") == split
        )
        return self.ratings.filter(in_split).drop("split")


def prepare_archive(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    splitter: Callable[..., DataFrame] = hold_out_validation,
) -> PreparedData:
    """Parse the archive, split the ratings, add features and write the splits.

    Writes ``ratings`` partitioned by split, along with ``rejected_ratings``, ``rejected_movies``,
    the dev set's ``faulty_titles`` and a ``profile`` of the dev and validation sets.
    """
    ratings, movies = run_concurrently(
        spark,
        lambda: read_ratings(spark, ratings_path, output_dir),
        lambda: read_catalogue(spark, movies_path, output_dir),
    )
    # Add features after splitting so that the split only shuffles four numeric columns.
    split_ratings = with_features(splitter(ratings, seed=seed), movies)
    prepared = PreparedData(write_splits(split_ratings, output_dir), movies)

    datasets = {name: prepared.subset(name) for name in ("dev", "validation")}
    _, profile_rows = run_concurrently(
        spark,
        lambda: write_table(
            check_titles(datasets["dev"], movies), output_dir, "faulty_titles"
        ),
        lambda: write_table(
            profile_datasets(datasets), output_dir, "profile"
        ).collect(),
    )
    for row in profile_rows:
        logger.info(
            "%(dataset)s: %(n_rows)d ratings, %(n_users)d users, %(n_movies)d movies.",
            row.asDict(),
        )
    return prepared


def write_splits(split_ratings: DataFrame, output_dir: str) -> DataFrame:
    """Write ``ratings`` partitioned by ``split`` so that each split can be read independently."""
    columns = [column for column in split_ratings.columns if column != "split"]
    return write_table(
        split_ratings.select(*columns, "split"), output_dir, "ratings", ["split"]
    )
