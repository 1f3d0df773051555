"""Compare query vectors with a table of vectors in tiles of bounded size.

The table is partitioned into blocks. A *visit* assigns one query vector to one block, and a tile pairs
a block with a slice of its visits. This bounds task size even for large tables or skewed blocks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from halfstar.operators.joins import join_lookup
from halfstar.sources.scratch import materialize_with_totals

# Total number of vector components per block, and per slice of its visits (8 MB each).
BLOCK_NUMBERS = 1 << 20
MIN_SLICE_SIZE = 64
MAX_TASKS = 50_000


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def block_rows(width: int) -> int:
    """Return the number of vectors of dimension ``width`` that fit in a block."""
    return max(BLOCK_NUMBERS // max(width, 16), 1)


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(lengths), max(width, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def replicate_to_all_blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Replicate each vector once per block, adding a ``block`` column."""
    return vectors.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1).cast("long")))
    )


def apply_in_tiles(
    visits: DataFrame,
    rows: DataFrame,
    width: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """For each ``block``, apply ``compare`` to every slice of its ``visits`` paired with its ``rows``.

    Visits with the same ``visitor`` hash to the same slice. Blocks with no visits are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    visit_counts, totals = materialize_with_totals(
        visits.groupBy("block").count(), visits=F.sum("count")
    )
    n_visits = totals["visits"] or 0
    slice_size = min(block_rows(width), max(n_visits // parallelism, MIN_SLICE_SIZE))
    slice_counts = visit_counts.select(
        "block", ceil(col("count") / slice_size).alias("slices")
    )
    n_partitions = min(2 * (n_visits // slice_size + totals["rows"]) + 1, MAX_TASKS)

    def assign_tiles(df: DataFrame, struct_name: str, slice_expr: Column) -> DataFrame:
        packed = df.select("block", struct("*").alias(struct_name))
        joined = join_lookup(packed, slice_counts, "block", how="inner", salt=False)
        return joined.select("block", slice_expr.alias("slice"), struct_name)

    def compare_tile(tile: pa.Table) -> pa.Table:
        sides = (tile[name].drop_null().combine_chunks() for name in ("visit", "entry"))
        return compare(*map(pa.Table.from_struct_array, sides))

    queries = assign_tiles(visits, "visit", pmod(xxhash64("visit.visitor"), "slices"))
    candidates = assign_tiles(
        rows, "entry", explode(sequence(lit(0), col("slices") - 1))
    )
    tiles = queries.unionByName(candidates, allowMissingColumns=True).repartition(
        n_partitions, "block", "slice"
    )
    return tiles.groupBy("block", "slice").applyInArrow(compare_tile, schema)
