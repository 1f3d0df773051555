"""Rows packed into bundles that co-locate each user's data, for iterative fits.

A user's effect depends only on that user's rows and on the effects of the other factors. A task
that holds all those rows can compute it on demand, so no per-user table is written or shuffled.
Each pass then costs one scan, plus a sum per level of the other factors.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, posexplode, xxhash64

from halfstar.operators.kernels import Batches, Columns, from_bytes, to_bytes
from halfstar.sources.scratch import materialize
from halfstar.sources.sizes import get_max_row_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target and maximum number of rows that a task sorts by user at once.
GROUP_ROWS = 250_000
MAX_GROUP_ROWS = 2_000_000
# Bundles are small because Spark reads thousands per batch. Tasks concatenate them into chunks.
BUNDLE_ROWS = 256
ROWS_PER_CHUNK = 100_000
# Size limit for the per-level values of the non-user factors, since they are broadcast.
MAX_LEVEL_BYTES = 128 * 1024**2


class Bundles(NamedTuple):
    """Materialized rows whose level keys are dictionary-encoded as indices into ``levels``.

    A null key gets the index after the last level. A task receives ``Columns`` chunks holding all
    rows for a set of users, numbered from 1 in ``owner``. Rows with a null user have owner 0.

    Attributes:
        levels: The sorted keys of each factor.
    """

    table: DataFrame
    levels: dict[str, np.ndarray]
    n_rows: int

    def map(self, func: Callable[[Columns], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each chunk of users and return the resulting rows."""

        def map_partition(batches: Batches) -> Batches:
            return (
                pa.record_batch(func(chunk)) for chunk in _iter_user_chunks(batches)
            )

        return self.table.mapInArrow(map_partition, schema)

    def total(
        self,
        func: Callable[[Columns, object], np.ndarray],
        model: object,
        maxima: int = 0,
    ) -> np.ndarray:
        """Apply ``func`` to each chunk of users and the broadcast ``model``, and sum the vectors.

        The first ``maxima`` elements are aggregated with max instead of sum.
        """
        # A plain broadcast pickles classes by reference, so executors would have to import them.
        broadcast_model = self.table.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(model)
        )

        def aggregate_partition(batches: Batches) -> Batches:
            total = None
            local_model = cloudpickle.loads(broadcast_model.value)
            for chunk in _iter_user_chunks(batches):
                partial = func(chunk, local_model)
                if total is not None:
                    partial[:maxima] = np.maximum(partial[:maxima], total[:maxima])
                    partial[maxima:] += total[maxima:]
                total = partial
            if total is not None:
                segments = np.split(total, range(maxima, len(total), ROWS_PER_CHUNK))
                yield pa.record_batch(
                    {
                        "piece": range(len(segments)),
                        "numbers": [s.tobytes() for s in segments],
                    }
                )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                segment_id = batch["piece"][0].as_py()
                for payload in batch["numbers"]:
                    partial = np.frombuffer(payload.as_py())
                    total = (
                        partial
                        if total is None
                        else (np.add if segment_id else np.maximum)(total, partial)
                    )
            yield pa.record_batch({"piece": [segment_id], "numbers": [total.tobytes()]})

        schema = "piece BIGINT, numbers BINARY"
        segments = (
            self.table.mapInArrow(aggregate_partition, schema)
            .groupBy("piece")
            .applyInArrow(merge_partials, schema)
            .collect()
        )
        broadcast_model.destroy()
        return np.concatenate(
            [np.frombuffer(payload) for _, payload in sorted(segments)]
        )


def bundle_by_user(
    rows: DataFrame, user: str, factors: Sequence[str], values_per_level: int
) -> Bundles | None:
    """Pack ``rows`` into bundles by ``user`` and materialize them.

    The ``user`` and ``factors`` columns must hold BIGINT keys, and all others must be numeric.

    Returns None if there are no rows, if one user's rows might not fit into a task, or if the
    factors have too many levels to broadcast. The caller must then fall back to joins.
    """
    n_rows = get_max_row_count(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_groups = max(
        math.ceil(n_rows / GROUP_ROWS), min(parallelism, n_rows // ROWS_PER_CHUNK), 1
    )
    rows = rows.withColumn("group", pmod(xxhash64(user), lit(n_groups)))
    max_keys = MAX_LEVEL_BYTES // (8 * values_per_level) + n_groups
    exploded_keys = rows.select(posexplode(array("group", *factors))).dropna()
    key_counts = (
        exploded_keys.groupBy("pos", "col").count().limit(max_keys + 1).toArrow()
    )
    col_indices, keys, counts = (values.to_numpy() for values in key_counts.columns)
    if (
        not 0 < len(key_counts) <= max_keys
        or counts[col_indices == 0].max() > MAX_GROUP_ROWS
    ):
        return None
    levels = {
        factor: np.sort(keys[col_indices == i])
        for i, factor in enumerate(factors, start=1)
    }
    partitioned = rows.withColumn("group", col("group").cast("int")).repartitionById(
        n_groups, "group"
    )
    packed = partitioned.groupBy("group").applyInArrow(
        _make_bundle_packer(user, levels), "rows BINARY"
    )
    return Bundles(materialize(packed), levels, int(counts[col_indices == 0].sum()))


def _make_bundle_packer(
    user: str, levels: dict[str, np.ndarray]
) -> Callable[[pa.Table], pa.Table]:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.drop_columns("group").sort_by(user)
        columns = {}
        for name, values in zip(group.column_names, group.columns):
            columns[name] = (
                values.fill_null(0) if name in (user, *levels) else values
            ).to_numpy()
            if name in levels:
                indices = levels[name].searchsorted(columns[name])
                indices[values.is_null().to_numpy()] = len(levels[name])
                columns[name] = indices.astype(np.min_scalar_type(len(levels[name])))
        columns["has_user"] = group[user].is_valid().to_numpy()
        columns["is_first"] = (
            np.append(True, columns[user][1:] != columns[user][:-1])
            | ~columns["has_user"]
        )
        user_starts = np.flatnonzero(columns["is_first"])
        bounds = [
            *user_starts[np.diff(user_starts // BUNDLE_ROWS, prepend=-1) > 0],
            len(group),
        ]
        bundles = [
            to_bytes({name: columns[name][start:end] for name in columns})
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.table({"rows": bundles})

    return pack_group


def _iter_user_chunks(batches: Batches) -> Iterator[Columns]:
    bundles_per_chunk = ROWS_PER_CHUNK // BUNDLE_ROWS
    for batch in batches:
        for start in range(0, len(batch), bundles_per_chunk):
            bundles = [
                from_bytes(payload.as_py())
                for payload in batch["rows"][start : start + bundles_per_chunk]
            ]
            chunk = {
                name: np.concatenate([bundle[name] for bundle in bundles])
                for name in bundles[0]
            }
            chunk["owner"] = chunk.pop("is_first").cumsum() * chunk.pop("has_user")
            yield {
                name: x.astype(np.intp) if x.dtype.kind == "u" else x
                for name, x in chunk.items()
            }
