"""Helpers for reading and writing Parquet tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.scores import is_on_scale
from halfstar.session import run_concurrently
from halfstar.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_valid_ratings(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read ratings whose score is in the valid range, without deduplicating."""
    return read_table(spark, data_dir, name).where(is_on_scale())


def write_table(
    rows: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to the subdirectory ``name`` and return a DataFrame that reads it back.

    Overwrites any existing table with that name; the rest of ``output_dir`` is untouched.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain table name.")
    path = f"{output_dir}/{name}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a subdirectory named after it."""
    spark = next(iter(tables.values())).sparkSession
    write_jobs = [
        partial(write_table, df, output_dir, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_jobs)))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small parameter table as a local relation, without triggering a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_to_literal_table(rows: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Collect a result with one row per parameter value; return a local relation and the rows."""
    collected_rows = rows.collect()
    return (
        literal_table(
            rows.sparkSession, collected_rows, rows.schema.toNullable().toDDL()
        ),
        collected_rows,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, preserving duplicates."""
    return reduce(DataFrame.unionByName, dfs)
