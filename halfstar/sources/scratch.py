"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a DataFrame and reading it back truncates its lineage, makes it resilient to executor loss,
and gives the planner accurate size statistics, which all broadcast decisions here depend on.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import PurePosixPath
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from halfstar.sources.filesystem import ManagedFolders, folder_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StoredTable(NamedTuple):
    """Location and size statistics of an intermediate table, recorded at write time."""

    folder: str
    n_rows: int
    n_bytes: int


_lock = threading.Lock()
_own_folders = ManagedFolders()
_run_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_stored_tables: dict[str, StoredTable] = {}
_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_folders_created_in_call: ContextVar[dict[str, SparkSession]] = ContextVar(
    "made_in_call"
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory accessible to all executors."""
    with _lock:
        root = _shared_root(spark)
        if root not in _run_folders:
            _run_folders[root] = _own_folders.create(
                spark, f"{root}/halfstar-{uuid.uuid4().hex}"
            )
        run_folder = _run_folders[root]
    return _own_folders.create(spark, f"{run_folder}/{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads it back."""
    return materialize_with_totals(rows)[0]


def materialize_with_totals(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame, computing its row count (key ``rows``) and aggregates in one pass."""
    spark = rows.sparkSession
    observation = Observation()
    agg_exprs = [
        expr.alias(name) for name, expr in {"rows": count("*"), **aggregates}.items()
    ]
    folder = scratch_folder(spark, "table")
    _folders_created_in_call.get({})[folder] = spark
    rows.observe(observation, *agg_exprs).write.mode("append").parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    metrics = observation.get
    _table_folders[materialized_df] = folder
    _stored_tables[PurePosixPath(folder).name] = StoredTable(
        folder, metrics["rows"], folder_bytes(spark, folder)
    )
    return materialized_df, metrics


def stored_table_of(file: str) -> StoredTable | None:
    """Return the metadata of the intermediate table containing ``file``, if any."""
    return _stored_tables.get(PurePosixPath(file).parent.name)


def get_stored_row_count(df: DataFrame) -> int | None:
    """Return the source row count if ``df`` reads only one intermediate table, otherwise None."""
    sources = set(map(stored_table_of, df.inputFiles()))
    return sources.pop().n_rows if len(sources) == 1 and None not in sources else None


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer in use."""
    for df in dfs:
        if df in _table_folders:
            release_folder(df.sparkSession, _table_folders.pop(df))


def release_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory created by :func:`scratch_folder`. Other paths are ignored."""
    _own_folders.remove(spark, folder)


def tidy[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate ``job`` to clean up its intermediate tables, except those its result depends on.

    The result may be a DataFrame or contain DataFrames in its items or attributes.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        created_folders: dict[str, SparkSession] = {}
        referenced_folders: set[str] = set()
        token = _folders_created_in_call.set(created_folders)
        try:
            result = job(*args, **kwargs)
            for df in _find_dataframes(result) if created_folders else ():
                referenced_folders |= _get_input_folders(df)
            return result
        finally:
            _folders_created_in_call.reset(token)
            for folder, spark in created_folders.items():
                if PurePosixPath(folder).name in referenced_folders:
                    _folders_created_in_call.get({})[folder] = spark
                else:
                    release_folder(spark, folder)

    return wrapper


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    By default they remain until garbage collection, so disk usage accumulates over a long pipeline.
    The setting is session-wide, so use this only around steps that materialize their results. If
    contexts overlap across threads, the last one to exit restores the original value.
    """
    with _lock:
        _cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, _cleanup_settings[spark].pop())


def clear_scratch(spark: SparkSession) -> None:
    """Delete all scratch data created by this process. Results not saved elsewhere are lost."""
    with _lock:
        while _run_folders:
            _, run_folder = _run_folders.popitem()
            _own_folders.remove(spark, run_folder)


def _get_input_folders(df: DataFrame) -> set[str]:
    return {PurePosixPath(file).parent.name for file in df.inputFiles()}


def _find_dataframes(value: object, max_depth: int = 4) -> Iterator[DataFrame]:
    if isinstance(value, DataFrame):
        yield value
    elif max_depth and not isinstance(value, SparkSession | Column):
        children = (
            value
            if isinstance(value, Mapping | list | tuple)
            else getattr(value, "__dict__", ())
        )
        for child in children.values() if isinstance(children, Mapping) else children:
            yield from _find_dataframes(child, max_depth - 1)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    folder = tempfile.mkdtemp(prefix="halfstar-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"
