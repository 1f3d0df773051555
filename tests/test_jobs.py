import logging

import duckdb
import pytest

from halfstar.cli import parse_arguments
from halfstar.jobs.explore import CHARTS
from halfstar.models.additive import AdditiveEffectsModel
from halfstar.models.factorization import MatrixFactorizationModel
from halfstar.models.neighborhood import ItemKNNModel
from halfstar.plans.definitions import load_query_sql, expand_sql_template
from halfstar.plans.inputs import DataFolder
from halfstar.session import map_concurrently
from tests.support import assert_same_rows, connect_duckdb

ARCHIVE_CATALOGUE_SQL = """
SELECT movie_id, arg_min(title, line_no) AS title, arg_min(genres, line_no) AS genres
FROM ({{accepted_movie_lines}}) GROUP BY movie_id
"""


def run(spark, *argv):
    args = parse_arguments([str(arg) for arg in argv])
    return args.run(spark, args)


def run_on_archive(spark, command: str, data_dir: str, output_dir, *extra_args):
    ratings_path, movies_path = DataFolder(spark, data_dir).archive_paths()
    path_args = [
        "--ratings",
        ratings_path,
        "--movies",
        movies_path,
        "--output",
        output_dir,
    ]
    return run(spark, command, *path_args, *extra_args)


def connect_duckdb_to_splits(
    data_dir: str, splits_dir, **view_filters: str
) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with views over the saved splits and the archive's movie catalogue."""
    connection = connect_duckdb(data_dir)
    connection.sql(expand_sql_template(ARCHIVE_CATALOGUE_SQL)).create_view("movies")
    ratings = connection.read_parquet(
        f"{splits_dir}/ratings/*/*.parquet", hive_partitioning=True
    )
    for view_name, condition in view_filters.items():
        ratings.filter(condition).select(
            "user_id, movie_id, rating, epoch_s"
        ).create_view(view_name)
    return connection


def test_rerunning_prepare_overwrites_splits(spark, awkward_dir, tmp_path, caplog):
    run_on_archive(spark, "prepare", awkward_dir, tmp_path, "--seed", 2)
    with caplog.at_level(logging.INFO, "halfstar"):
        prepared_df = run_on_archive(spark, "prepare", awkward_dir, tmp_path)

    connection = connect_duckdb(awkward_dir)
    expected_accepted = connection.sql(load_query_sql("archive_model_input")).fetchall()
    assert_same_rows(prepared_df.drop("split"), expected_accepted)
    expected_rejected = connection.sql(
        load_query_sql("rejected_rating_lines")
    ).fetchall()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected_ratings"), expected_rejected
    )

    dev_pdf, validation_pdf = (
        spark.read.parquet(f"{tmp_path}/ratings/split={split}").toPandas()
        for split in ("dev", "validation")
    )
    assert (
        validation_pdf.user_id.isin(dev_pdf.user_id).all()
        and validation_pdf.movie_id.isin(dev_pdf.movie_id).all()
    )
    assert len(validation_pdf) / (len(dev_pdf) + len(validation_pdf)) == pytest.approx(
        0.1, abs=0.005
    )
    assert (
        f"validation: {len(validation_pdf)} ratings" in caplog.text
        and "TITLE (YEAR)" in caplog.text
    )


def test_report_writes_all_sections(spark, medium_dir, tmp_path):
    results_pdf = run_on_archive(spark, "report", medium_dir, tmp_path).toPandas()

    expected_section_counts = {"additive": 5, "cross_validation": 4, "neighborhoods": 2}
    assert results_pdf.section.value_counts().to_dict() == expected_section_counts
    assert results_pdf.rmse.between(0.5, 1.5).all()
    tables = [
        *(f"exploration/{table}" for table, _ in CHARTS.values()),
        *("exploration/week_trend", "exploration/period_trend", "data/profile"),
        *(
            "inspection/raw_extremes",
            "inspection/regularized_extremes",
            "neighborhoods/roles",
        ),
        *(
            "additive/leaderboard",
            "additive/two_effect_curve",
            "additive/cross_validation",
        ),
    ]
    for table in tables:
        assert len(duckdb.read_parquet(f"{tmp_path}/{table}/*.parquet")) > 0

    dev_connection = connect_duckdb_to_splits(
        medium_dir, tmp_path / "data", ratings="split <> 'validation'"
    )
    expected_summary = dev_connection.sql(
        load_query_sql("exploratory_report_tables")
    ).fetchall()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/exploration/summary"), expected_summary
    )


def test_named_query_writes_to_its_own_directory(spark, small_dir, tmp_path):
    run(spark, "query", "mean_by_week", "--data", small_dir, "--output", tmp_path)
    expected = connect_duckdb(small_dir).sql(load_query_sql("mean_by_week")).fetchall()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/mean_by_week"), expected)


def test_named_query_saves_artifacts_in_output_directory(spark, small_dir, tmp_path):
    model_classes = {
        "refit_and_validate": AdditiveEffectsModel,
        "item_neighbors": ItemKNNModel,
        "matrix_factorization": MatrixFactorizationModel,
    }

    def run_query(name: str) -> None:
        run(spark, "query", name, "--data", small_dir, "--output", tmp_path / name)

    map_concurrently(spark, run_query, [*model_classes, "pca_explained_variance"])
    for name, model_class in model_classes.items():
        tables = model_class.load(f"{tmp_path}/{name}/model").tables
        assert tables and not any(table.isEmpty() for table in tables.values())
    for table in "loadings", "scores":
        assert (
            len(
                duckdb.read_parquet(
                    f"{tmp_path}/pca_explained_variance/{table}/*.parquet"
                )
            )
            > 0
        )


@pytest.mark.parametrize("command", ["merge", "refresh"])
def test_merge_and_refresh_are_idempotent(spark, small_dir, tmp_path, command):
    events_path = f"{small_dir}/rating_feed.parquet"
    changed_condition = {
        "merge": "action != 'kept'",
        "refresh": "NOT effect <=> old_effect",
    }[command]
    for is_rerun in False, True:
        result_df = run(
            spark,
            command,
            "--data",
            small_dir,
            "--events",
            events_path,
            "--output",
            tmp_path,
        )
        assert result_df.where(changed_condition).isEmpty() == is_rerun
