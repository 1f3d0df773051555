"""Exact cosine similarities of sparse vectors, computed without a self-join.

Vectors are tables of ``id``, ``feature`` and ``z``: users over movies, or movies over users. A join
on the feature would emit every pair of raters of a popular movie. Instead, the comparison is
partitioned into tiles, one per query block, candidate block and feature shard. Each tile has a
bounded size regardless of skew, aggregates its pairs locally, and emits only each query's top
candidates. Pairwise sums are merged by a shuffle only when vectors are too long for one shard.

A large table with few, long vectors is compared with itself using a different strategy: blocks are
sized by id count alone, and the features are streamed through the tiles. See :class:`_PairTiling`.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from halfstar.functions.metrics import COMPARISON_DECIMALS, round_for_comparison
from halfstar.operators import kernels, pair_kernel
from halfstar.operators.joins import join_lookup
from halfstar.operators.quantiles import RankTarget, compute_order_statistics
from halfstar.operators.ranking import top_k_per_group
from halfstar.operators.skew import repartition_for_parallelism
from halfstar.session import map_concurrently
from halfstar.sources.scratch import materialize, materialize_with_totals, tidy
from halfstar.sources.tables import union_all

logger = logging.getLogger(__name__)

# A squared norm below this is floating-point noise, so the vector is treated as zero.
MIN_SQUARE = 1e-12
# Likewise, individual deviations at the level of floating-point noise are treated as zero.
NONZERO_DEVIATION_SQL = "abs(z) >= 1e-9"

NEIGHBORS_SCHEMA = (
    "id BIGINT, neighbor_id BIGINT, similarity DOUBLE, n_shared BIGINT, rank INT"
)
_PAIR_SUMS_SCHEMA = "id BIGINT, neighbor_id BIGINT, n_shared BIGINT, dot DOUBLE, own DOUBLE, other DOUBLE"
SUMS_SCHEMA = f"{_PAIR_SUMS_SCHEMA}, floor DOUBLE"
# A candidate must exceed its query's similarity floor. This is below any cosine, so all pass.
NO_SIMILARITY_FLOOR = -2.0
MAX_TASKS = 50_000
_BATCH_GROWTH_FACTOR = 6
# Features are split into chunks one group at a time. This many groups hold one block's entries.
_GROUPS_PER_BLOCK = 4


@dataclass(frozen=True)
class TileSizes:
    """Size limits for tiling a comparison. They affect memory and speed, never the result.

    Attributes:
        entries: Number of entries per query or candidate block.
        ids: Number of vectors per query or candidate block.
        features: Number of features per shard, which bounds the length of a vector in a task.
        first_wave: Size of the first candidate batch, as a multiple of ``k``.
        paired_ids: Number of vectors per block when a tile keeps running sums for all its pairs.
    """

    entries: int = 2_000_000
    ids: int = 20_000
    features: int = 1_000_000
    first_wave: int = 40
    paired_ids: int = 2048


class Shape(NamedTuple):
    """The entry count and approximate distinct id and feature counts of a vector table."""

    entries: int
    ids: int
    features: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Shape":
        counts = (
            count("*"),
            approx_count_distinct("id"),
            approx_count_distinct("feature"),
        )
        return cls(*vectors.agg(*counts).first())


class Units(NamedTuple):
    """The L2-normalized entries and the ids of the non-zero vectors."""

    entries: DataFrame
    ids: DataFrame
    n_ids: int
    longest: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Units":
        vectors = vectors.filter(NONZERO_DEVIATION_SQL)
        squared_norms = vectors.groupBy("id").agg(
            expr("sum(z * z) AS square"), count("*").alias("n")
        )
        nonzero_norms = squared_norms.filter(col("square") >= MIN_SQUARE)
        ids, totals = materialize_with_totals(nonzero_norms, longest=F.max("n"))
        with_norms = join_lookup(vectors, ids, "id", how="inner")
        entries = materialize(
            with_norms.selectExpr("id", "feature", "z / sqrt(square) AS z", "n")
        )
        return cls(entries, ids, totals["rows"], totals["longest"] or 0)


def as_vectors(cells: DataFrame, id_col: str, feature_col: str) -> DataFrame:
    """View a table with a ``z`` column as one vector per ``id_col`` over ``feature_col``."""
    return cells.select(col(id_col).alias("id"), col(feature_col).alias("feature"), "z")


def pack_vectors(vectors: DataFrame, *keys: str) -> DataFrame:
    """Collect each vector into an ``entries`` array. The caller must bound the array size."""
    entries = collect_list(struct("feature", "z")).alias("entries")
    return vectors.groupBy("id", *keys).agg(entries)


def pack_shards(vectors: DataFrame, shards: int) -> DataFrame:
    """Collect ``entries`` per vector and feature ``shard``, with the ``floor`` disabled."""
    sharded = repartition_for_parallelism(
        vectors.withColumn("shard", _hash_bucket("feature", shards)), "id", "shard"
    )
    return pack_vectors(sharded, "shard").withColumn("floor", lit(NO_SIMILARITY_FLOOR))


def compute_pairwise_sums(
    vectors: DataFrame, sizes: TileSizes = TileSizes()
) -> DataFrame:
    """Compute sums over the shared features of each overlapping pair with ``id < neighbor_id``.

    Returns the count ``n_shared``, dot product ``dot``, and sums of squares ``own`` and ``other``.
    """
    tiling = _Tiling.of(vectors, vectors, sizes)
    pair_tiling = _PairTiling.if_cheaper(vectors, tiling.candidates, sizes)
    return pair_tiling.sums() if pair_tiling else tiling.sums(ascending_only=True)


def compute_cross_sums(
    queries: DataFrame, candidates: DataFrame, sizes: TileSizes
) -> DataFrame:
    """Like :func:`compute_pairwise_sums`, for overlapping query-candidate pairs of distinct ids."""
    return _Tiling.of(queries, candidates, sizes).sums()


def compute_pairwise_similarities(
    vectors: DataFrame, sizes: TileSizes = TileSizes()
) -> DataFrame:
    """Compute the cosine over shared features, if defined, for pairs with ``id < neighbor_id``."""
    return to_cosine_similarity(compute_pairwise_sums(vectors, sizes))


def to_cosine_similarity(sums: DataFrame) -> DataFrame:
    """Convert :func:`compute_pairwise_sums` output to ``similarity``, dropping zero-norm pairs."""
    cosine = round_for_comparison(col("dot") / sqrt(col("own") * col("other")))
    nonzero_pairs = sums.filter(least("own", "other") >= MIN_SQUARE)
    return nonzero_pairs.select(
        "id", "neighbor_id", cosine.alias("similarity"), "n_shared"
    )


def to_shrunk_similarity(sums: DataFrame, shrinkage: float) -> DataFrame:
    """Convert unit-vector sums to ``similarity``, shrinking it when few features are shared."""
    shrinkage_weight = col("n_shared") / (col("n_shared") + shrinkage)
    similarity = round_for_comparison(col("dot") * shrinkage_weight).alias("similarity")
    return sums.select("id", "neighbor_id", similarity, "n_shared")


@tidy
def nearest_neighbors(
    queries: DataFrame, candidates: DataFrame, k: int, sizes: TileSizes = TileSizes()
) -> DataFrame:
    """Materialize each query's top ``k`` candidates, ranked by cosine over shared features.

    Negative similarities are included, self-matches are excluded, and ties go to the smaller id.

    Candidates are searched in growing batches, in ascending id order. A query's k-th similarity
    becomes its floor for the next batch, so tiles emit only candidates that would enter its top k.
    A query is complete once its floor reaches 1. In sparse data many queries complete early,
    because a single shared feature already gives a similarity of 1 or -1.
    """
    _require_positive(k)
    tiling = _Tiling.of(queries, candidates, sizes)
    if queries is candidates and (
        pair_tiling := _PairTiling.if_cheaper(queries, tiling.candidates, sizes)
    ):
        return materialize(pair_tiling.nearest(k))
    ranks = []
    while (
        2 * (size := sizes.first_wave * k * _BATCH_GROWTH_FACTOR ** len(ranks))
        < tiling.candidates.ids
    ):
        ranks.append(size)
    if not ranks:
        return materialize(tiling.nearest(k))

    # Drop zero-norm queries: they have no neighbours and would stay pending through every batch.
    squared_norms = queries.groupBy("id").agg(expr("sum(z * z) AS square"))
    nonzero_queries = tiling.queries.rows.join(
        squared_norms.filter(col("square") >= MIN_SQUARE), "id", "semi"
    )
    pending, packed_candidates = map_concurrently(
        queries.sparkSession, _Side.stored, [nonzero_queries, tiling.candidates.rows]
    )

    final_results: list[DataFrame] = []
    partial_results: list[DataFrame] = []
    batches = _split_at_ranks(packed_candidates.rows, ranks)
    for batch in batches:
        logger.info("Comparing %d queries with %d candidates.", pending.ids, batch.ids)
        batch_top_k = _Tiling(pending, batch, tiling.shards, sizes).nearest(k)
        top_k = materialize(
            top_k_per_query(union_all([batch_top_k, *partial_results]), k)
            if partial_results
            else batch_top_k
        )
        if batch is batches[-1]:
            return materialize(union_all([*final_results, top_k]))
        floors = top_k.filter(col("rank") == k).select(
            "id", col("similarity").alias("floor")
        )
        completed = floors.filter("floor = 1")
        final_results.append(top_k.join(completed, "id", "semi"))
        partial_results = [top_k.join(completed, "id", "anti")]
        updated_queries = (
            pending.rows.drop("floor")
            .join(floors, "id", "left")
            .fillna({"floor": NO_SIMILARITY_FLOOR})
        )
        pending = _Side.stored(updated_queries.filter("floor < 1"))
        if not pending.ids:
            break
    return materialize(union_all(final_results))


def nearest_unit_vectors(
    queries: DataFrame, candidates: DataFrame, k: int, shrinkage: float = 0
) -> DataFrame:
    """Like :func:`nearest_neighbors`, but rank unit vectors by :func:`to_shrunk_similarity`."""
    return _Tiling.of(queries, candidates, TileSizes()).nearest(k, shrinkage)


def top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Return each id's ``k`` most similar neighbours, ranked from 1. Ties go to the smaller id."""
    return top_k_per_group(pairs, k, "id", desc("similarity"), "neighbor_id")


class _Side(NamedTuple):
    """Packed vectors (``id``, ``shard``, ``entries``, ``floor``) and their size statistics."""

    rows: DataFrame
    entries: int
    ids: int

    @classmethod
    def stored(cls, df: DataFrame) -> "_Side":
        df, totals = materialize_with_totals(df, entries=F.sum(F.size("entries")))
        return cls(df, totals["entries"] or 0, totals["rows"])


class _Tiling:
    """Partitions a comparison into tiles based on the measured query and candidate sizes."""

    def __init__(
        self, queries: _Side, candidates: _Side, shards: int, sizes: TileSizes
    ) -> None:
        def count_blocks(side: _Side) -> int:
            return max(
                _num_chunks(side.entries, sizes.entries * shards),
                _num_chunks(side.ids, sizes.ids),
            )

        self.queries = queries
        self.candidates = candidates
        self.shards = shards
        self.candidate_blocks = count_blocks(candidates)
        num_cores = queries.rows.sparkSession.sparkContext.defaultParallelism
        blocks_for_parallelism = _num_chunks(num_cores, self.candidate_blocks * shards)
        self.query_blocks = max(
            count_blocks(queries),
            min(blocks_for_parallelism, _num_chunks(queries.ids, 64)),
        )

    @classmethod
    def of(
        cls, queries: DataFrame, candidates: DataFrame, sizes: TileSizes
    ) -> "_Tiling":
        tables = [queries] if queries is candidates else [queries, candidates]
        shapes = map_concurrently(queries.sparkSession, Shape.of, tables)
        shards = _num_chunks(max(shape.features for shape in shapes), sizes.features)
        sides = [
            _Side(pack_shards(vectors, shards), shape.entries, shape.ids)
            for vectors, shape in zip(tables, shapes)
        ]
        return cls(sides[0], sides[-1], shards, sizes)

    def sums(self, ascending_only: bool = False) -> DataFrame:
        sums = self._per_tile(
            kernels.make_pair_sums_kernel(ascending_only), SUMS_SCHEMA
        ).drop("floor")
        return sums if self.shards == 1 else _sum_across_shards(sums)

    def nearest(self, k: int, shrinkage: float | None = None) -> DataFrame:
        """Return the top ``k`` neighbours by cosine over shared features.

        If ``shrinkage`` is given, rank by the shrunk dot product of unit vectors instead.
        """
        _require_positive(k)
        if self.shards == 1:
            min_square = MIN_SQUARE if shrinkage is None else None
            kernel = kernels.nearest(k, min_square, COMPARISON_DECIMALS, shrinkage or 0)
            tile_top_k = self._per_tile(kernel, NEIGHBORS_SCHEMA)
            return (
                tile_top_k
                if self.candidate_blocks == 1
                else top_k_per_query(tile_top_k, k)
            )
        # In a self-comparison, aggregate and shuffle each pair once, then emit both directions.
        is_symmetric = self.queries is self.candidates
        sums = self.sums(ascending_only=is_symmetric)
        pairs = (
            to_cosine_similarity(sums)
            if shrinkage is None
            else to_shrunk_similarity(sums, shrinkage)
        )
        return top_k_per_query(_symmetrize_pairs(pairs) if is_symmetric else pairs, k)

    def _per_tile(self, kernel: Callable, schema: str) -> DataFrame:
        if self.queries is self.candidates:
            tagged = self.queries.rows.withColumn(
                "is_query", explode(lit([True, False]))
            )
        else:
            tagged = self.queries.rows.withColumn("is_query", lit(True)).unionByName(
                self.candidates.rows.withColumn("is_query", lit(False))
            )
        # Replicate each query across its row of the tile grid, and each candidate down its column.
        is_query = col("is_query")
        num_rows = self.query_blocks
        num_cols = self.candidate_blocks
        replica_index = explode(
            sequence(lit(0), when(is_query, num_cols).otherwise(num_rows) - 1)
        )
        tile_row = when(is_query, _hash_bucket("id", num_rows)).otherwise(col("across"))
        tile_col = when(is_query, col("across")).otherwise(_hash_bucket("id", num_cols))
        tile_id = (
            ((col("shard") * num_rows + tile_row) * num_cols + tile_col)
            .cast("int")
            .alias("tile")
        )
        tiles = tagged.withColumn("across", replica_index).select(
            tile_id, "is_query", "id", "entries", "floor"
        )
        # Tiles are compute-heavy for their byte size, so give each a task and avoid coalescing.
        num_tasks = min(self.shards * num_rows * num_cols, MAX_TASKS)
        return (
            tiles.repartitionById(num_tasks, "tile")
            .groupBy("tile")
            .applyInArrow(kernel, schema)
        )


class _PairTiling:
    """Partitions a self-comparison into one tile per pair of id blocks and feature shard.

    An entry is shuffled at most once per block, and more features add neither blocks nor memory.
    Features are sharded only to increase parallelism when cores would otherwise be idle.
    """

    def __init__(self, vectors: DataFrame, num_blocks: int, groups: int) -> None:
        num_tiles = math.comb(num_blocks + 1, 2)
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        self.shards = max(1, min(num_cores // num_tiles, groups))
        bucket_cols = _hash_bucket("id", num_blocks).alias("block"), _hash_bucket(
            "feature", groups
        ).cast("int").alias("group")
        self.pieces = (
            vectors.select("id", "feature", "z", *bucket_cols)
            .repartitionById(min(groups, MAX_TASKS), "group")
            .groupBy("group")
            .applyInArrow(
                pair_kernel.make_tile_split_kernel(num_blocks, self.shards),
                pair_kernel.TILE_CHUNKS_SCHEMA,
            )
            .repartitionById(num_tiles * self.shards, "task")
        )

    @classmethod
    def if_cheaper(
        cls, vectors: DataFrame, side: _Side, sizes: TileSizes
    ) -> "_PairTiling | None":
        """Return a pair tiling, or None if whole-vector tiling needs one tile or fewer copies."""
        num_blocks = _num_chunks(side.ids, sizes.paired_ids)
        num_vector_blocks = _num_chunks(side.entries, sizes.entries)
        if (
            num_vector_blocks == 1
            or num_blocks > 2 * num_vector_blocks
            or math.comb(num_blocks + 1, 2) > MAX_TASKS
        ):
            return None
        return cls(vectors, num_blocks, _GROUPS_PER_BLOCK * num_vector_blocks)

    def sums(self) -> DataFrame:
        sums = self.pieces.mapInArrow(pair_kernel.pair_sums, _PAIR_SUMS_SCHEMA)
        return sums if self.shards == 1 else _sum_across_shards(sums)

    def nearest(self, k: int) -> DataFrame:
        if self.shards > 1:
            return top_k_per_query(
                _symmetrize_pairs(to_cosine_similarity(self.sums())), k
            )
        kernel = pair_kernel.make_tile_top_k_kernel(k, MIN_SQUARE, COMPARISON_DECIMALS)
        tile_top_k = repartition_for_parallelism(
            self.pieces.mapInArrow(kernel, pair_kernel.TOP_K_SCHEMA), "id"
        )
        return tile_top_k.groupBy("id").applyInArrow(
            pair_kernel.make_merge_top_k_kernel(k, COMPARISON_DECIMALS),
            NEIGHBORS_SCHEMA,
        )


def _sum_across_shards(sums: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("n_shared", "dot", "own", "other")]
    return sums.groupBy("id", "neighbor_id").agg(*totals)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions_sql = "inline(array(struct(id, neighbor_id), struct(neighbor_id AS id, id AS neighbor_id)))"
    return pairs.selectExpr(both_directions_sql, "similarity", "n_shared")


def _require_positive(k: int) -> None:
    if k < 1:
        raise ValueError(f"The number of neighbours must be positive, not {k}.")


def _split_at_ranks(packed: DataFrame, ranks: list[int]) -> list[_Side]:
    """Split materialized vectors into batches, breaking after the ids at the given ``ranks``."""
    id_range = tuple(packed.agg(F.min("id"), F.max("id")).first())
    targets = [RankTarget(f"least(n, {rank})", id_range) for rank in ranks]
    upper_bounds = compute_order_statistics(packed, "id", targets)[0].values
    batch_index = sum((col("id") > bound).cast("int") for bound in upper_bounds)
    batch_sizes = (
        packed.groupBy(batch_index).agg(F.sum(F.size("entries")), count("*")).collect()
    )
    return [
        _Side(packed.filter(batch_index == index), *counts)
        for index, *counts in sorted(batch_sizes)
    ]


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


def _num_chunks(total: int, chunk_size: int) -> int:
    return max(1, math.ceil(total / chunk_size))
