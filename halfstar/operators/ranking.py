"""Row numbering and ranking without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from halfstar.sources.scratch import materialize
from halfstar.sources.tables import literal_table

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add consecutive 1-based row numbers in ``order_by`` order, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected, to compute the offsets that convert local row numbers to global ones.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_partition", shiftright("_id", _ROW_BITS))
    partition_sizes = sorted(indexed_df.groupBy("_partition").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=1)
    offsets = literal_table(
        df.sparkSession,
        [(partition, start) for (partition, _), start in zip(partition_sizes, starts)],
        "_partition BIGINT, _first BIGINT",
    )
    row_number = col("_first") + col("_id") % (1 << _ROW_BITS)
    return indexed_df.join(offsets, "_partition").select(
        *df.columns, row_number.alias(output_col)
    )


def top_k_per_group(
    df: DataFrame, k: int, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Keep the top ``k`` rows of each group and add their 1-based ``rank``.

    For ``k`` up to 1,000, Spark applies the limit within each partition before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
