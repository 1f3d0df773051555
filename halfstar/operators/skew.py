"""Hot key detection and salting to mitigate data skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from halfstar.sources.schemas import NEVER_NULL_KEYS
from halfstar.sources.sizes import broadcast_threshold, input_sizes

MAX_HOT_KEYS = 10_000
MIN_PARTITION_BYTES = 1024**2

# Hot key detection samples this many input bytes per potential hot key, or this fraction of the
# input if its size is unknown. The sample affects only the partitioning.
SAMPLE_BYTES_PER_KEY = 10_000
SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class HotKeys:
    """The keys that fill more than half a shuffle partition each.

    Attributes:
        key_hash: The hash of the key columns.
        row_hash: A hash that varies across rows with the same key.
        salts: Maps each hot key's hash to its number of salt buckets, most frequent key first.
    """

    key_hash: Column
    row_hash: Column
    salts: dict[int, int]

    def row_salt(self) -> Column:
        """Assign the row one of its key's salt values, or 0 if the key is not hot."""
        return pmod(self.row_hash, self._salt_count()).cast("int")

    def every_salt(self) -> Column:
        """Replicate the row once for each of its key's salt values."""
        return explode(sequence(lit(0), self._salt_count() - 1))

    def _salt_count(self) -> Column:
        salt_counts = expr(
            f"map({', '.join(f'{key}L, {n}' for key, n in self.salts.items())})"
        )
        return when(
            self.key_hash.isin(*self.salts), salt_counts[self.key_hash]
        ).otherwise(1)


def find_hot_keys(
    df: DataFrame, key_sets: Sequence[Sequence[str]], source_df: DataFrame | None = None
) -> list[HotKeys | None]:
    """Find the hot keys, if any, of several sets of key columns in one pass over a sample.

    Args:
        source_df: A materialized table that ``df`` is derived from. It is sampled instead of
            ``df`` to avoid running the intermediate shuffles and joins twice.
    """
    source_df = df if source_df is None else source_df
    # A micro-batch is already bounded by its trigger, and a small input cannot overload a task.
    if not key_sets or df.isStreaming:
        return [None] * len(key_sets)
    input_bytes = max(input_sizes(source_df), default=None)
    if input_bytes is not None and input_bytes <= max(broadcast_threshold(df), 0):
        return [None] * len(key_sets)

    # Equal keys of different types hash differently, so cast other tables' keys to the types in df.
    dtypes = dict(df.dtypes)
    key_hashes = [
        xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys)) for keys in key_sets
    ]
    hash_cols = [f"key_{i}" for i in range(len(key_hashes))]
    num_half_partitions = 2 * _shuffle_partitions(df)
    max_keys = min(num_half_partitions, MAX_HOT_KEYS)
    fraction = (
        min(1.0, max_keys * SAMPLE_BYTES_PER_KEY / input_bytes)
        if input_bytes
        else SAMPLE_FRACTION
    )
    sample_df = source_df.sample(fraction, seed=0).select(*key_hashes).toDF(*hash_cols)
    sketches = [
        expr(f"approx_top_k({name}, {max_keys}, {1000 + 10 * max_keys})")
        for name in hash_cols
    ]
    sample_size, *top_keys_per_set = sample_df.agg(count("*"), *sketches).first()

    # The source partition id spreads even exact duplicates, and is stable across task retries.
    row_hash = xxhash64(
        spark_partition_id(), *(key for key in NEVER_NULL_KEYS if key in dtypes)
    )
    hot_keys = []
    for key_hash, top_keys in zip(key_hashes, top_keys_per_set):
        salts = {
            key: math.ceil(n * num_half_partitions / sample_size)
            for key, n in top_keys
            if n * num_half_partitions > sample_size
        }
        hot_keys.append(HotKeys(key_hash, row_hash, salts) if salts else None)
    return hot_keys


def repartition_with_salt(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, salting hot keys to spread them over several partitions.

    Use this before summing many values per key when most keys have few rows: partial aggregation
    would barely reduce the row count and would make the rows much wider.
    """
    (hot_keys,) = find_hot_keys(df, [[key]])
    if not hot_keys:
        return repartition_for_parallelism(df, key)
    return repartition_for_parallelism(
        df.withColumn("_salt", hot_keys.row_salt()), key, "_salt"
    ).drop("_salt")


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys of bounded frequency ahead of a compute-heavy step.

    Even a small input gets a partition per core, where adaptive execution would coalesce them.
    """
    num_partitions = _shuffle_partitions(df)
    input_bytes = max(input_sizes(df), default=None)
    if input_bytes is not None:
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            num_partitions, max(num_cores, input_bytes // MIN_PARTITION_BYTES)
        )
    return df.repartition(num_partitions, *keys)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
