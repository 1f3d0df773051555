"""Shared test helpers."""

import math
import re
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.definitions import load_query_sql
from halfstar.sources.schemas import RATINGS, TABLES
from halfstar.sources.tables import literal_table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from the given rows."""
    return literal_table(spark, rows, schema)


def create_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from (user, movie, rating) rows; the optional timestamp defaults to null."""
    return create_df(spark, RATINGS, [(*row, None)[:4] for row in rows])


def run_reference_query(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the named reference SQL query in DuckDB against a data directory."""
    return connect_duckdb(data_dir).sql(load_query_sql(query_name)).df()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table_name in TABLES:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def get_column_types(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return (column name, Spark type name) pairs for a DuckDB relation."""
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    return list(zip(relation.columns, types))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-7,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def losing_shuffle_output(spark) -> Iterator[list[int]]:
    """Simulate shuffle output loss by unregistering each new shuffle's first map output on completion."""
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    block_manager_id = context.env().blockManager().blockManagerId()
    first_shuffle_id = context.newShuffleId() + 1
    lost_shuffle_ids: list[int] = []
    stop_event = threading.Event()

    def unregister_map_outputs() -> None:
        while not stop_event.wait(0.005):
            next_shuffle_id = max(lost_shuffle_ids, default=first_shuffle_id - 1) + 1
            for shuffle_id in range(next_shuffle_id, next_shuffle_id + 4):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                    lost_shuffle_ids.append(shuffle_id)

    fault_injector = threading.Thread(target=unregister_map_outputs)
    fault_injector.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        fault_injector.join()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().sparkPlan().toString()


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the plan has no cross or nested loop join, unpartitioned window or row-at-a-time Python UDF."""
    plan = physical_plan(df)
    unpartitioned_window = (
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC))"
    )
    assert not re.search(
        f"CartesianProduct|NestedLoop|BatchEvalPython|{unpartitioned_window}", plan
    ), plan


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        rounded_floats = [
            f"{round(value, 6) + 0.0:.6f}" for value in row if isinstance(value, float)
        ]
        return exact_values, rounded_floats, [value is None for value in row]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
