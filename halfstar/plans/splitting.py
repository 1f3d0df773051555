"""Queries that split the ratings for training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.jobs.prepare import write_splits
from halfstar.operators import splits
from halfstar.plans.inputs import DataFolder
from halfstar.sources.scratch import scratch_folder, tidy


@tidy
def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating quartile strata with their validation and training sample sizes."""
    return splits.stratum_sizes(
        DataFolder(spark, data_dir).ratings(),
        n_tenth=splits.VALIDATION_FRACTION,
        n_three_quarters=splits.TRAIN_FRACTION,
    )


@tidy
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings with a reproducible 10% sample of each stratum flagged."""
    return splits.stratified_sample(DataFolder(spark, data_dir).ratings())


@tidy
def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return train, test and validation splits with no cold-start rows held out."""
    labelled = splits.three_way_split(DataFolder(spark, data_dir).ratings())
    output_dir = output_dir or scratch_folder(spark, "splits")
    return write_splits(labelled, output_dir)


@tidy
def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the ratings to four stratified folds and flag the rows that can be scored."""
    return splits.stratified_folds(DataFolder(spark, data_dir).ratings())


@tidy
def cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuning ratings whose user or movie is missing from the training set."""
    data = DataFolder(spark, data_dir)
    return splits.get_cold_start_rows(data.ratings("tuning_ratings"), data.ratings())


@tidy
def warm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuning ratings whose user and movie both appear in the training set."""
    data = DataFolder(spark, data_dir)
    return splits.get_warm_start_rows(data.ratings("tuning_ratings"), data.ratings())


@tidy
def repair_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and tuning ratings, moving cold-start tuning rows to the training set."""
    data = DataFolder(spark, data_dir)
    train, holdout = (
        data.ratings(name).withColumn("source", lit(name))
        for name in ("ratings", "tuning_ratings")
    )
    return splits.move_cold_start_to_train(train, holdout)
