"""Running aggregates over groups that may be far too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftright,
    struct,
    xxhash64,
)

from halfstar.operators.joins import join_lookup
from halfstar.sources.scratch import materialize

# A slice holds at most 2 ** SLICE_BITS consecutive rows of the sorted table.
SLICE_BITS = 16


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum, minimum or maximum of ``value`` over the preceding rows in each group.

    The first row of a group gets null. The table is range-sorted and split into slices. Each slice
    is seeded with a carry row aggregating the group's preceding slices, so no window spans a whole
    group. ``rows`` is scanned twice and should be narrow and materialized.
    """
    group_cols = ["_table", *by]
    frame = (Window.unboundedPreceding, -1)
    sorted_df = rows.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    sorted_df = materialize(
        sorted_df.withColumns(
            {"_table": lit(0), "_value": value, "_place": monotonically_increasing_id()}
        )
    ).withColumn("_slice", shiftright("_place", SLICE_BITS))

    slice_aggs = sorted_df.groupBy(*group_cols, "_slice").agg(
        agg_func("_value").alias("_value")
    )
    slice_window = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(*frame)
    carry_rows = slice_aggs.withColumn("_value", agg_func("_value").over(slice_window))

    # A carry row has a null _place, so it sorts first in its slice.
    row_window = Window.partitionBy("_slice", *by).orderBy("_place").rowsBetween(*frame)
    return (
        sorted_df.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(row_window))
        .filter(col("_place").isNotNull())
        .select(*rows.columns, name)
    )


def with_offset(
    rows: DataFrame, name: str, size: Column, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based offset: the sum of ``size`` over the preceding rows in its group."""
    prefix_sums = with_preceding_aggregate(
        rows, name, F.sum, size.cast("long"), by, order_by
    )
    return prefix_sums.withColumn(name, coalesce(name, lit(0)))


def with_stored_position(rows: DataFrame, name: str) -> DataFrame:
    """Add a 0-based row number to a sorted Parquet table, replacing any column called ``name``.

    Spark writes its nth partition to files named ``part-n``, so files are ordered numerically by n,
    regardless of digit count. Only the file list is sorted, not the rows. A DataFrame that is not
    read directly from files is materialized first, in partition order.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        indexed = rows.select(
            struct("*").alias("whole"), metadata["file_path"], metadata["row_index"]
        )
    except AnalysisException:
        return with_stored_position(materialize(rows), name)
    indexed = indexed.toDF("whole", "file", "index")
    partition_id = regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    files = (
        indexed.groupBy("file")
        .agg((F.max("index") + 1).alias("n"))
        .withColumn("part", partition_id)
    )
    offsets = with_offset(materialize(files), "first", col("n"), [], ["part", "file"])
    offsets = materialize(
        offsets.select(xxhash64("file").alias("file"), "first").hint("rebalance")
    )
    joined = join_lookup(
        indexed.withColumn("file", xxhash64("file")), offsets, "file", salt=False
    )
    input_cols = [
        col("whole")[column].alias(column)
        for column in rows.columns
        if column.lower() != name.lower()
    ]
    return joined.select(*input_cols, (col("first") + col("index")).alias(name))
