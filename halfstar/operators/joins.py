"""Skew-aware joins between rating rows and lookup tables of any size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from halfstar.operators.skew import find_hot_keys
from halfstar.sources.schemas import NEVER_NULL_KEYS
from halfstar.sources.sizes import broadcast_threshold, input_sizes, get_max_row_count

# Parquet can pack millions of rows into a small file, so a row counts as at least this many bytes.
MIN_ROW_BYTES = 8


class LookupTable(NamedTuple):
    """A lookup table and its join keys.

    Attributes:
        size: Size in bytes, if known to the caller. Otherwise a filtered table is estimated at
            its unfiltered size.
    """

    table: DataFrame
    keys: Sequence[str]
    size: int | None = None

    def fits_broadcast(self) -> bool:
        """Return whether the table fits the session's broadcast threshold by size and row count."""
        threshold = broadcast_threshold(self.table)
        if self.size is not None:
            return self.size <= threshold
        return (
            _fits_broadcast_threshold(self.table)
            and get_max_row_count(self.table) * MIN_ROW_BYTES <= threshold
        )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    salt: bool = True,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a single lookup table; see :func:`look_up_all`."""
    return look_up_all(rows, [LookupTable(table, keys)], how, salt, origin)


def look_up_all(
    rows: DataFrame,
    lookups: Sequence[LookupTable],
    how: str = "left",
    salt: bool = True,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to each lookup table on keys present in ``rows``, using null-safe equality.

    A table is broadcast if its size is within the session's broadcast threshold. Otherwise both
    sides are shuffled, and each hot key of ``rows`` is salted across partitions according to its
    share of the rows. Shuffle joins run first, while the rows are still narrow, except that
    broadcast semi and anti joins, which only filter rows, run before them. The tables should be
    materialized, or be projections of materialized tables, so that their size is measured rather
    than estimated. Spark decides whether to broadcast a table that has no input files.

    Args:
        how: 'left', 'inner', 'semi' or 'anti'.
        salt: Whether to salt hot keys, which takes a sampling pass over ``rows``. Disable it when
            ``rows`` is the unmaterialized output of a large join. Adaptive query execution then
            splits skewed partitions.
        origin: A materialized table that ``rows`` is derived from, sampled instead of ``rows``.
    """
    small, large = [], []
    for lookup in lookups:
        (small if lookup.fits_broadcast() else large).append(lookup)
    key_sets = [lookup.keys for lookup in large]
    hot_keys_per_table = (
        find_hot_keys(rows, key_sets, origin) if salt else [None] * len(large)
    )
    pre_shuffle, post_shuffle = (small, []) if how in ("semi", "anti") else ([], small)
    for table, keys, _ in pre_shuffle:
        rows = _null_safe_join(rows, broadcast(table), keys, how)
    for (table, keys, _), hot_keys in zip(large, hot_keys_per_table):
        if _fits_broadcast_threshold(table):
            table = table.hint(
                "merge"
            )  # Stop Spark from broadcasting based on file size alone.
        if hot_keys:
            rows = rows.withColumn("_salt", hot_keys.row_salt())
            table = table.withColumn("_salt", hot_keys.every_salt())
            keys = [*keys, "_salt"]
        rows = _null_safe_join(rows, table, keys, how).drop("_salt")
    for table, keys, _ in post_shuffle:
        rows = _null_safe_join(rows, broadcast(table), keys, how)
    return rows


def _fits_broadcast_threshold(table: DataFrame) -> bool:
    return 0 < sum(input_sizes(table)) <= broadcast_threshold(table)


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [_join_condition(key, alias) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _join_condition(left_key: str, right_key: str) -> Column:
    # Plain equality on non-nullable keys lets Spark use its faster hash table for integer keys.
    if left_key in NEVER_NULL_KEYS:
        return col(left_key) == col(right_key)
    return col(left_key).eqNullSafe(col(right_key))
