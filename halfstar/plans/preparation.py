"""Queries that parse, enrich and validate the ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.prepare import prepare_archive
from halfstar.operators import features, quality
from halfstar.plans.inputs import DataFolder
from halfstar.sources.archive import split_valid_and_rejected, parse_rating_lines
from halfstar.sources.scratch import scratch_folder, tidy


@tidy
def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's malformed rating lines, each with its first failed validation check."""
    lines = DataFolder(spark, data_dir).raw("rating_lines")
    return split_valid_and_rejected(parse_rating_lines(lines)).rejected


@tidy
def prepare_dev_and_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the archive to model input and write it, holding out 10% for validation."""
    paths = DataFolder(spark, data_dir).archive_paths()
    output_dir = output_dir or scratch_folder(spark, "prepared")
    return prepare_archive(spark, *paths, output_dir).ratings


@tidy
def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title and genres to all ratings, including invalid ones."""
    data = DataFolder(spark, data_dir)
    return features.enrich(data.raw(), data.movies())


@tidy
def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add release year, movie age and nearest week to all ratings, including invalid ones."""
    data = DataFolder(spark, data_dir)
    return features.with_features(data.raw(), data.movies())


@tidy
def encode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode users, movies and genre strings as contiguous indices in sorted order."""
    data = DataFolder(spark, data_dir)
    return features.encode_levels(data.ratings(), data.movies())


@tidy
def check_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rated movies with a missing release year and the rating rows affected."""
    data = DataFolder(spark, data_dir)
    return quality.check_titles(data.raw(), data.movies())


@tidy
def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and rows with an invalid rating, timestamp or movie."""
    data = DataFolder(spark, data_dir)
    return quality.audit_ratings(data.raw(), data.movies())
