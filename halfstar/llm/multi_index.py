"""Approximate maximum inner product search (MIPS) using an inverted multi-index.

Each half of a vector is quantised separately, and the pair of centroids identifies its *cell*
(Babenko and Lempitsky, "The Inverted Multi-Index", 2012). The distance from a query to a cell is the
sum of the distances from its halves to the two centroids, so a heap can yield cells nearest first
without sorting them all. Candidates from the probed cells are reranked on their original vectors.

The number of cells to probe depends on the data. It is calibrated by running a brute-force search on
a sample of the queries, then using the depth that reaches the target recall for all queries.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    isnotnull,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from halfstar.llm.batches import Batches
from halfstar.llm.vector_tiles import (
    as_matrix,
    block_rows,
    apply_in_tiles,
    is_finite,
    replicate_to_all_blocks,
)
from halfstar.operators.ranking import top_k_per_group
from halfstar.operators.sampling import MAX_RANDOM_KEY, ticket
from halfstar.operators.skew import repartition_for_parallelism
from halfstar.sources.scratch import (
    materialize,
    materialize_with_totals,
    get_stored_row_count,
    tidy,
)

logger = logging.getLogger(__name__)

# Limit per vector half. It gives about a million cells, whose size array takes 8 MB.
MAX_CENTROIDS = 1024
ROWS_PER_CELL = 8
CLUSTERING_STEPS = 10
ASSIGNMENT_BATCH_SIZE = 2048

_PROBES_SCHEMA = pa.schema(
    {"row": pa.int64(), "block": pa.int64(), "cells": pa.list_(pa.int32())}
)
_RESULTS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, cell INT"


@dataclass(frozen=True)
class Cells:
    """The codebook for each vector half and the entry count of each cell.

    Cell i * n + j pairs centroid i of the first half with centroid j of the second. Entries are laid
    out in cell order, ``block_rows`` per block, so a large cell spans several blocks.
    """

    codebooks: list[np.ndarray]
    sizes: np.ndarray
    block_rows: int

    @cached_property
    def starts(self) -> np.ndarray:
        return self.sizes.cumsum() - self.sizes

    @property
    def width(self) -> int:
        return 2 * self.codebooks[0].shape[1]

    def nearest_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield non-empty cells by ascending distance: the negative inner product summed over both halves."""
        distances = [
            -codebook @ half
            for codebook, half in zip(self.codebooks, np.split(query, 2))
        ]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        n = len(rows)
        while heap:
            _, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < n:
                heapq.heappush(heap, (row_dists[i + 1] + column_dists[0], i + 1, 0))
            if j + 1 < n:
                heapq.heappush(heap, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if self.sizes[cell := rows[i] * n + columns[j]]:
                yield cell


class MultiIndex(NamedTuple):
    """The broadcast :class:`Cells` and the index ``entries`` (``vec_id``, ``vector``, ``cell``, ``block``)."""

    cells: Broadcast
    entries: DataFrame


class SearchDepth(NamedTuple):
    """The number of cells to probe and the recall it achieved on the sampled queries."""

    n_cells: int
    recall: float


@tidy
def build_multi_index(
    embeddings: DataFrame, sample_numbers: int = 1 << 22, seed: int = 0
) -> MultiIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns. Other columns are ignored.

    Centroids are fitted on a sample of about ``sample_numbers`` vector components in total: by default,
    65,536 vectors of dimension 64. Rows are skipped if the id is null, or if the vector is null, empty
    or zero or has a null or non-finite component. Shorter vectors are treated as zero-padded. Duplicate
    rows become separate entries, and empty input produces an empty index.
    """
    sc = embeddings.sparkSession.sparkContext
    valid_df, totals = materialize_with_totals(
        _filter_valid_embeddings(embeddings), longest=F.max(F.size("vector"))
    )
    width = 2 * math.ceil((totals["longest"] or 1) / 2)
    sample = as_matrix(
        _sample(valid_df, max(sample_numbers // width, 1), seed).toArrow()["vector"],
        width,
    )
    # Deduplicate the sample: a frequently repeated vector needs only one centroid.
    sample = np.unique(sample, axis=0) if len(sample) else np.zeros((1, width))
    n = min(math.isqrt(totals["rows"] // ROWS_PER_CELL) + 1, MAX_CENTROIDS, len(sample))
    codebooks = [_k_means(half, n, seed) for half in np.hsplit(sample, 2)]

    schema = "vec_id BIGINT, vector ARRAY<DOUBLE>, cell INT"
    quantised = materialize(
        valid_df.mapInArrow(partial(_quantise, sc.broadcast(codebooks)), schema)
    )
    cell_counts = quantised.groupBy("cell").count().toArrow()
    sizes = np.zeros(n * n, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    cells = sc.broadcast(Cells(codebooks, sizes, block_rows(width)))
    salted = quantised.withColumn(
        "lot", xxhash64("vec_id", monotonically_increasing_id())
    )
    return MultiIndex(
        cells,
        materialize(
            salted.mapInArrow(partial(_assign_blocks, cells), f"{schema}, block BIGINT")
        ),
    )


@tidy
def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    n_cells: int | None = None,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, excluding entries with its own id.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in
    double precision. Ties are broken by ascending id. ``queries`` are filtered like the indexed rows, and
    queries with the same id share one result list. If omitted, ``n_cells`` is set by :func:`audit_depth`.
    """
    valid_queries = materialize(_filter_valid_embeddings(queries).distinct())
    if n_cells is None:
        n_cells = audit_depth(
            index, valid_queries.toDF("vec_id", "embedding"), k, recall
        ).n_cells
    probes = repartition_for_parallelism(valid_queries, "vec_id").mapInArrow(
        partial(_plan_probes, index.cells, n_cells, k + 1),
        "vec_id BIGINT, vector ARRAY<DOUBLE>, block BIGINT, cells ARRAY<INT>",
    )
    return _rerank(index, materialize(probes), k).select(
        "query_id", "rank", "vec_id", "score"
    )


@tidy
def audit_depth(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    n_audited: int = 256,
    seed: int = 1,
) -> SearchDepth:
    """Find the minimum number of cells to probe to reach ``recall`` on about ``n_audited`` sampled queries."""
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall above 0 and at most 1.")
    cells = index.cells.value
    sample = materialize(_sample(_filter_valid_embeddings(queries), n_audited, seed))
    probes = replicate_to_all_blocks(
        sample, max(math.ceil(cells.sizes.sum() / cells.block_rows), 1)
    )
    ground_truth = _rerank(
        index, probes.withColumn("cells", lit(None).cast("array<int>")), k
    )
    target_cells = ground_truth.groupBy(col("query_id").alias("vec_id")).agg(
        collect_list("cell").alias("cells")
    )
    depths = target_cells.join(sample, "vec_id").mapInArrow(
        partial(_compute_search_depths, index.cells), "depth BIGINT"
    )
    depths = np.sort(depths.toArrow()["depth"].to_numpy())
    if not len(depths):
        return SearchDepth(1, 1.0)
    n_cells = int(depths[math.ceil(recall * len(depths)) - 1])
    depth = SearchDepth(n_cells, float(np.mean(depths <= n_cells)))
    logger.info(
        "%d cells give a recall of %.3f; %d have entries.",
        *depth,
        np.count_nonzero(cells.sizes),
    )
    return depth


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    return df.filter(
        isnotnull("vec_id") & is_finite("vector") & exists("vector", lambda x: x != 0)
    )


def _sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample about ``size`` distinct rows by row hash, or all of them if the input is no larger."""
    fraction = size / max(get_stored_row_count(df) or df.count(), size)
    return df.filter(
        ticket(seed, "vectors", "vec_id", "vector") <= fraction * MAX_RANDOM_KEY
    ).distinct()


def _k_means(points: np.ndarray, n: int, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(points, n, replace=False)
    for _ in range(CLUSTERING_STEPS):
        labels = _nearest_centroids(points, centroids)
        sums = np.column_stack([np.bincount(labels, column, n) for column in points.T])
        sizes = np.bincount(labels, minlength=n)[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids * centroids).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // ASSIGNMENT_BATCH_SIZE + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _quantise(codebooks: Broadcast, batches: Batches) -> Batches:
    n, half_width = codebooks.value[0].shape
    for batch in batches:
        halves = np.hsplit(as_matrix(batch["vector"], 2 * half_width), 2)
        first_codes, second_codes = map(_nearest_centroids, halves, codebooks.value)
        yield batch.append_column(
            "cell", pa.array(first_codes * n + second_codes, pa.int32())
        )


def _assign_blocks(shared: Broadcast, batches: Batches) -> Batches:
    """Assign blocks evenly without a sort, using the ``lot`` salt to pick a position in each entry's cell."""
    cells = shared.value
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        positions = (
            cells.starts[cell_ids] + batch["lot"].to_numpy() % cells.sizes[cell_ids]
        )
        yield batch.drop_columns("lot").append_column(
            "block", pa.array(positions // cells.block_rows)
        )


def _plan_probes(
    shared: Broadcast, n_cells: int, n_entries: int, batches: Batches
) -> Batches:
    """Emit one row per query and block to probe, listing the query's nearest cells in that block."""
    cells = shared.value

    def iter_probes(row: int, query: np.ndarray) -> Iterator[dict]:
        cell_ids, n_remaining = [], n_entries
        for cell in cells.nearest_first(query):
            cell_ids.append(cell)
            n_remaining -= cells.sizes[cell] if n_remaining > 0 else 0
            if len(cell_ids) >= n_cells and n_remaining <= 0:
                break
        cell_ids = np.sort(np.array(cell_ids, np.int32))
        first_blocks = cells.starts[cell_ids] // cells.block_rows
        block_counts = (
            (cells.starts[cell_ids] + cells.sizes[cell_ids] - 1) // cells.block_rows
            - first_blocks
            + 1
        )
        blocks, starts = np.unique(
            _concat_ranges(first_blocks, block_counts), return_index=True
        )
        for block, block_cells in zip(
            blocks, np.split(cell_ids.repeat(block_counts), starts[1:])
        ):
            yield {"row": row, "block": block, "cells": block_cells}

    for batch in batches:
        queries = as_matrix(batch["vector"], cells.width)
        chunk_size = max(100_000 // n_cells, 1)
        for start in range(0, len(queries), chunk_size):
            rows = enumerate(queries[start : start + chunk_size], start)
            probes = pa.RecordBatch.from_pylist(
                [probe for row in rows for probe in iter_probes(*row)], _PROBES_SCHEMA
            )
            query_rows = batch.take(probes["row"])
            yield query_rows.append_column("block", probes["block"]).append_column(
                "cells", probes["cells"]
            )


def _compute_search_depths(shared: Broadcast, batches: Batches) -> Batches:
    """Compute how many cells a query must probe to reach each of its target ``cells``."""
    for batch in batches:
        for query, target_cells in zip(
            as_matrix(batch["vector"], shared.value.width), batch["cells"].to_pylist()
        ):
            depths, unique_targets = {}, set(target_cells)
            for depth, cell in enumerate(shared.value.nearest_first(query), start=1):
                if cell in unique_targets:
                    depths[cell] = depth
                    if len(depths) == len(unique_targets):
                        break
            yield pa.record_batch({"depth": [depths[cell] for cell in target_cells]})


def _rerank(index: MultiIndex, probes: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` entries per query in the probed ``cells``. Null ``cells`` scans the whole block."""
    width = index.cells.value.width

    def search_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("cell")
        ids = block["vec_id"].to_numpy()
        cells = block["cell"].to_numpy()
        vectors = as_matrix(block["vector"], width)
        query_ids = queries["vec_id"].to_numpy()
        tolerance = (
            4 * width * np.finfo(float).eps * np.abs(vectors).max(axis=0, initial=0)
        )
        hits, scores = [np.empty(0, int)], [np.empty(0)]
        for query_id, query, probed_cells in zip(
            query_ids, as_matrix(queries["vector"], width), queries["cells"]
        ):
            rows = np.arange(len(ids))
            if probed_cells.is_valid:
                starts, ends = (
                    cells.searchsorted(probed_cells.values, side)
                    for side in ("left", "right")
                )
                rows = _concat_ranges(starts, ends - starts)
            rows = rows[ids[rows] != query_id]
            if len(rows) > k:
                approx_scores = vectors.take(rows, axis=0) @ query
                rows = rows[
                    approx_scores
                    >= np.partition(approx_scores, -k)[-k] - tolerance @ np.abs(query)
                ]
            # Sum left to right so that identical vectors get identical scores regardless of position.
            exact_scores = (vectors[rows] * query).cumsum(axis=1)[:, -1] + 0.0
            top_k = np.lexsort((ids[rows], -exact_scores))[:k]
            hits.append(rows[top_k])
            scores.append(exact_scores[top_k])
        hit_query_ids = query_ids.repeat([len(query_hits) for query_hits in hits[1:]])
        rows = np.concatenate(hits)
        return pa.table(
            {
                "query_id": hit_query_ids,
                "vec_id": ids[rows],
                "score": np.concatenate(scores),
                "cell": cells[rows],
            }
        )

    probes = probes.withColumn("visitor", xxhash64("vec_id", "vector"))
    candidates = apply_in_tiles(
        probes, index.entries, width, search_tile, _RESULTS_SCHEMA
    )
    return top_k_per_group(candidates, k, "query_id", desc("score"), "vec_id")


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return np.arange(len(offsets)) + offsets
