"""Run the full analysis of an archive and write all tables under one output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from halfstar.evaluation.leaderboard import FIVE_EFFECT_MODEL
from halfstar.functions.metrics import round_for_report
from halfstar.jobs.collaborative import tune_neighborhoods
from halfstar.jobs.explore import explore
from halfstar.jobs.prepare import prepare_archive
from halfstar.jobs.train import cross_validate, train_on_splits
from halfstar.models.inspection import get_extreme_effects, compute_movie_effects
from halfstar.operators.sampling import DEFAULT_SEED
from halfstar.operators.splits import three_way_split
from halfstar.session import run_concurrently
from halfstar.sources.schemas import RATING_COLUMNS
from halfstar.sources.tables import union_all, write_table, write_tables


def build_full_report(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare the archive, run all report sections concurrently and return the ``results`` table.

    Each section has its own subdirectory: ``data``, ``exploration``, ``inspection``, ``additive``
    and ``neighborhoods``. ``results`` lists every model with its evaluation set, tuned
    ``parameter`` and RMSE. Metrics are only comparable between rows with the same ``scored_on``.
    """
    prepared = prepare_archive(
        spark, ratings_path, movies_path, f"{output_dir}/data", seed, three_way_split
    )
    dev, train = (
        prepared.subset(name).select(*RATING_COLUMNS) for name in ("dev", "train")
    )
    selection, cv_results, neighborhood_results, *_ = run_concurrently(
        spark,
        lambda: train_on_splits(prepared, f"{output_dir}/additive"),
        lambda: cross_validate(train, prepared.movies, f"{output_dir}/additive", seed),
        lambda: tune_neighborhoods(dev, f"{output_dir}/neighborhoods", seed),
        lambda: explore(dev, prepared.movies, f"{output_dir}/exploration"),
        lambda: _write_inspection_tables(
            train, prepared.movies, f"{output_dir}/inspection"
        ),
    )
    results = _combine_results(selection.leaderboard, cv_results, neighborhood_results)
    return write_table(results, output_dir, "results")


def _write_inspection_tables(
    train: DataFrame, movies: DataFrame, output_dir: str
) -> None:
    effects = write_table(
        compute_movie_effects(train, movies), output_dir, "movie_effects"
    )
    tables = {
        "raw_extremes": get_extreme_effects(effects, "raw_effect"),
        "regularized_extremes": get_extreme_effects(effects, "reg_effect"),
    }
    write_tables(tables, output_dir)


def _combine_results(
    leaderboard: DataFrame, cv_results: DataFrame, neighborhood_results: DataFrame
) -> DataFrame:
    columns = ("section", "model", "scored_on", "parameter", "n_eval", "rmse")
    additive = leaderboard.select(
        lit("additive"), "model", "eval_split", "reg_param", "n_eval", "rmse"
    )
    cross_validated = cv_results.filter("is_best").select(
        lit("cross_validation"),
        lit(FIVE_EFFECT_MODEL),
        format_string("fold %d", "fold"),
        *("reg_param", "n_eval", round_for_report("rmse")),
    )
    collaborative = neighborhood_results.filter("is_best").select(
        lit("neighborhoods"),
        "method",
        lit("dense core"),
        *(col("size").cast("double"), "n_scored", round_for_report("rmse")),
    )
    return union_all(
        df.toDF(*columns) for df in (additive, cross_validated, collaborative)
    )
