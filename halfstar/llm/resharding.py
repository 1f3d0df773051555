"""Reshard a corpus to a new shard count or size while minimizing data movement.

Only the old shard sizes are collected to the driver. A minimum-cost flow determines how many bytes go
from each old shard to each new one. Spark computes document byte offsets within each old shard and
splits at those amounts, so each transfer is one contiguous block. The routing table is broadcast, so
each task writes its input rows directly to their new shards and no text is shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    element_at,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.llm.expressions import text_or_empty
from halfstar.llm.flow import Arc, min_cost_flow
from halfstar.llm.ordering import with_offset
from halfstar.operators.joins import join_lookup
from halfstar.sources.scratch import materialize, tidy
from halfstar.sources.tables import literal_table

# Limit on each of the old and new shard counts. There are fewer transfers than twice their sum, which
# bounds the size of the flow network and the broadcast tables.
MAX_SHARDS = 200_000


class Transfer(NamedTuple):
    """Bytes assigned from an ``old`` shard to a new ``shard``. ``stays`` is true if they need not move."""

    old: str | None
    shard: int
    n_bytes: int
    stays: bool


@dataclass(frozen=True)
class ReshardingPlan:
    """The transfers and row assignments needed to reshard a corpus.

    Attributes:
        transfers: The flow solution. Documents are not split, so each transfer is accurate to
            within one document.
        routed: Each input row as the struct ``whole``, with its new ``shard`` and a ``gives`` flag
            that is true if any data moves out of its old shard.
    """

    transfers: list[Transfer]
    routed: DataFrame

    @property
    def moved_bytes(self) -> int:
        """The total number of bytes that move to a different shard."""
        return sum(
            transfer.n_bytes for transfer in self.transfers if not transfer.stays
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with their new ``shard``, replacing any existing column of that name."""
        return _unpack_rows(self.routed, "shard")


def stored_size() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text plus one separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def solve_transfers(
    sizes: dict[str | None, int], capacities: Sequence[float]
) -> list[Transfer]:
    """Compute transfers that fill new shards in proportion to ``capacities``, minimizing bytes moved.

    Old and new shards are paired in descending order of size, which leaves the most data in place.
    Bytes that stay in place cost 0 and moved bytes cost 1 each.
    """
    total_bytes = sum(sizes.values())
    total_capacity = sum(map(Fraction, capacities))
    boundaries = accumulate(map(Fraction, capacities), initial=Fraction(0))
    quotas = [
        end - start
        for start, end in pairwise(
            math.ceil(total_bytes * b / total_capacity) for b in boundaries
        )
    ]
    old_shards = sorted(sizes, key=lambda old: (-sizes[old], old is None, old))
    new_shards = sorted(range(len(quotas)), key=lambda new: -quotas[new])

    # All moves cost the same, so route them through one hub node instead of an arc per shard pair.
    in_place = [
        Arc(("old", old), ("new", new), total_bytes, 0)
        for old, new in zip(old_shards, new_shards)
    ]
    to_hub = [Arc(("old", old), "hub", total_bytes, 1) for old in old_shards]
    from_hub = [Arc("hub", ("new", new), total_bytes, 0) for new in new_shards]
    supplies = [Arc("source", ("old", old), sizes[old], 0) for old in old_shards]
    demands = [Arc(("new", new), "sink", quotas[new], 0) for new in new_shards]
    arcs = [*in_place, *to_hub, *from_hub, *supplies, *demands]
    flow = dict(zip(arcs, min_cost_flow(arcs, "source", "sink")))

    in_place_transfers = {
        arc.tail: Transfer(arc.tail[1], arc.head[1], flow[arc], True)
        for arc in in_place
    }
    transfers = []
    for arc in to_hub:
        transfers += (
            [in_place_transfers[arc.tail]] if arc.tail in in_place_transfers else []
        )
        while flow[arc]:
            n_bytes = min(flow[arc], flow[from_hub[-1]])
            transfers.append(
                Transfer(arc.tail[1], from_hub[-1].head[1], n_bytes, False)
            )
            flow[arc] -= n_bytes
            flow[from_hub[-1]] -= n_bytes
            if not flow[from_hub[-1]]:
                from_hub.pop()
    return [transfer for transfer in transfers if transfer.n_bytes]


@tidy
def plan_resharding(
    docs: DataFrame, old_shard: Column | str, capacities: Sequence[float]
) -> ReshardingPlan:
    """Assign every row of ``docs`` to one of ``len(capacities)`` shards.

    Args:
        docs: ``doc_id``, ``text`` and any columns ``old_shard`` references. All columns are preserved.
        capacities: Relative sizes of the new shards. All must be positive.

    Identical texts in an old shard sort together, so they are separated only by a transfer boundary.
    A null or empty text counts as one byte, and long texts are never split. Null is a valid old shard
    key. Null and duplicate ids are preserved, and empty input produces an empty plan.
    """
    if not 0 < len(capacities) <= MAX_SHARDS or min(capacities) <= 0:
        raise ValueError(f"Give 1 to {MAX_SHARDS} capacities, all above 0.")
    rows = docs.select(
        struct("*").alias("whole"),
        (col(old_shard) if isinstance(old_shard, str) else old_shard)
        .cast("string")
        .alias("old"),
        struct(xxhash64("text"), xxhash64("doc_id")).alias("key"),
        stored_size().alias("size"),
    )
    key_sizes = materialize(rows.groupBy("old", "key").agg(F.sum("size").alias("size")))
    shard_sizes = dict(
        key_sizes.groupBy("old").agg(F.sum("size")).limit(MAX_SHARDS + 1).collect()
    )
    if len(shard_sizes) > MAX_SHARDS:
        raise ValueError(f"There are more than {MAX_SHARDS} old shards.")
    transfers = solve_transfers(shard_sizes, capacities)

    candidate_routes = F.filter("routes", lambda route: route["first"] <= col("key"))
    shard = element_at(candidate_routes, -1)["shard"].alias("shard")
    routed = _broadcast_join_on_old_shard(rows, _build_routes(key_sizes, transfers))
    return ReshardingPlan(transfers, routed.select("whole", shard, "gives"))


def rewrite_shards(plan: ReshardingPlan, folder: str) -> DataFrame:
    """Write the rows of old shards with outgoing data to ``shard=N`` partitions in a new ``folder``.

    The files of every other old shard remain valid as part of its new shard. Returns all rows with
    their ``shard``, each read from its current location.
    """
    changed = plan.routed.filter("gives").drop("gives")
    changed.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    written = changed.sparkSession.read.schema(changed.schema).parquet(folder)
    return _unpack_rows(
        written.unionByName(plan.routed.filter("NOT gives").drop("gives")), "shard"
    )


@tidy
def write_in_order(rows: DataFrame, order: str, folder: str) -> DataFrame:
    """Write ``rows`` to ``shard=N`` partitions in a new ``folder``, sorted by ``order`` within each shard.

    Each shard is written as multiple range-sorted files, so no task holds a whole shard. Returns the
    written rows with ``shard`` and a consecutive 0-based ``slot`` as the last columns, replacing any
    existing columns of those names.
    """
    sorted_df = (
        rows.repartitionByRange("shard", order)
        .sortWithinPartitions("shard", order)
        .select(
            struct("*").alias("whole"),
            monotonically_increasing_id().alias("place"),
            "shard",
        )
    )
    sorted_df.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    written = rows.sparkSession.read.schema(sorted_df.schema).parquet(folder)

    # monotonically_increasing_id has the partition id in its high bits and is consecutive per partition.
    written = written.withColumn("part", shiftright("place", 33))
    partition_stats = written.groupBy("shard", "part").agg(
        count("*").alias("n"), F.min("place").alias("first")
    )
    n_preceding = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - col(
        "n"
    )
    offsets = materialize(
        partition_stats.select(
            "shard", "part", (n_preceding - col("first")).alias("shift")
        )
    )
    numbered = join_lookup(written, offsets, "shard", "part").withColumn(
        "slot", col("place") + col("shift")
    )
    return _unpack_rows(numbered, "shard", "slot")


def _unpack_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    input_cols = [
        name
        for name in rows.schema["whole"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(col("whole")[name].alias(name) for name in input_cols), *extra_cols
    )


def _build_routes(key_sizes: DataFrame, transfers: list[Transfer]) -> DataFrame:
    """Build the routing table: per old shard, the ``first`` key and target shard of each block."""
    boundaries = []
    for old, shard_transfers in groupby(transfers, lambda transfer: transfer.old):
        _, shards, byte_counts, in_place_flags = zip(*shard_transfers)
        boundaries.append(
            (old, not all(in_place_flags), shards, list(accumulate(byte_counts)))
        )
    schema = "old STRING, gives BOOLEAN, shards ARRAY<INT>, ends ARRAY<BIGINT>"
    boundaries = literal_table(key_sizes.sparkSession, boundaries, schema)
    midpoint = col("before") + col("size") / 2
    shard = col("shards")[size(F.filter("ends", lambda end: end <= midpoint))]
    return materialize(
        _broadcast_join_on_old_shard(
            with_offset(key_sizes, "before", col("size"), ["old"], ["key"]), boundaries
        )
        .groupBy("old", "gives", shard.alias("shard"))
        .agg(F.min("key").alias("first"))
        .groupBy("old", "gives")
        .agg(sort_array(collect_list(struct("first", "shard"))).alias("routes"))
    )


def _broadcast_join_on_old_shard(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    broadcast_df = broadcast(lookup_df.withColumnRenamed("old", "_old"))
    return rows.join(broadcast_df, col("old").eqNullSafe(col("_old")), "left").drop(
        "_old"
    )
