"""Queries that tune the additive models and measure their error."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.evaluation import errors, tuning
from halfstar.evaluation.backtest import quarterly_backtest
from halfstar.evaluation.bootstrap import bootstrap_rmse_interval
from halfstar.evaluation.leaderboard import select_model
from halfstar.jobs import report, train
from halfstar.models.additive import fit_effects
from halfstar.models.effects import TWO_FACTORS
from halfstar.plans.inputs import DataFolder
from halfstar.sources.scratch import scratch_folder, tidy


@tidy
def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the training-mean baseline on the tuning set."""
    data = DataFolder(spark, data_dir)
    return errors.evaluate_mean_baseline(data.ratings(), data.ratings("tuning_ratings"))


@tidy
def sweep_two_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuning error of the movie and user model at each penalty from 4 to 6."""
    data = DataFolder(spark, data_dir)
    error_curve = tuning.sweep_penalty(
        data.ratings(), data.ratings("tuning_ratings"), TWO_FACTORS
    )
    return error_curve.drop("n_missing")


@tidy
def sweep_five_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuning error of the five-effect model at each penalty from 4 to 6."""
    data = DataFolder(spark, data_dir)
    return tuning.sweep_penalty(data.model_input(), data.model_input("tuning_ratings"))


@tidy
def cross_validate_lambda(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate penalties 0 to 7 on four folds and average each fold's best penalty."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or scratch_folder(spark, "folds")
    return train.cross_validate(data.ratings(), data.movies(), output_dir)


@tidy
def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuning error of the five-effect model, leaving out one factor at a time."""
    data = DataFolder(spark, data_dir)
    return tuning.run_ablation(data.model_input(), data.model_input("tuning_ratings"))


@tidy
def refit_and_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the tuned model on training and tuning data, save it and return its holdout error."""
    splits = DataFolder(spark, data_dir).train_test_validation()
    output_dir = output_dir or scratch_folder(spark, "refitted")
    return train.tune_and_save(*splits, output_dir)


@tidy
def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stepwise improvement of four increasingly complex models and validate the last."""
    splits = DataFolder(spark, data_dir).train_test_validation()
    return select_model(*splits).leaderboard.drop("n_fit", "n_eval")


@tidy
def archive_to_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end batch job on the raw archive and return its leaderboard."""
    paths = DataFolder(spark, data_dir).archive_paths()
    output_dir = output_dir or scratch_folder(spark, "training")
    return train.train_from_archive(spark, *paths, output_dir)


@tidy
def full_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis of the archive and return the results of every model."""
    paths = DataFolder(spark, data_dir).archive_paths()
    output_dir = output_dir or scratch_folder(spark, "report")
    return report.build_full_report(spark, *paths, output_dir)


@tidy
def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's error using a movie and user model fitted on earlier ratings."""
    return quarterly_backtest(DataFolder(spark, data_dir).ratings())


@tidy
def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tuning error with and without shrinkage, by movie or user training rating count."""
    data = DataFolder(spark, data_dir)
    return errors.error_by_support(data.ratings(), data.ratings("tuning_ratings"))


@tidy
def check_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final model's strict holdout error, and the rows it cannot score, by factor."""
    data = DataFolder(spark, data_dir)
    model = fit_effects(data.model_input())
    return errors.check_predictions(model, data.model_input("holdout_ratings"))


@tidy
def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's holdout bias and error per genre string."""
    return errors.error_by_group(_score_holdout(spark, data_dir), "genres")


@tidy
def like_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's confusion matrix for predicting holdout ratings above 3.5."""
    return errors.like_confusion(_score_holdout(spark, data_dir))


@tidy
def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's holdout RMSE with a 95% bootstrap confidence interval."""
    return bootstrap_rmse_interval(_score_holdout(spark, data_dir))


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return fit_effects(data.model_input()).transform(
        data.model_input("holdout_ratings")
    )
