"""Exact inner-product similarity join on integer vectors, with L2AP-style norm pruning.

Each block of rows gets an inverted index by dimension. The index omits each row's *suffix*: the
trailing dimensions whose norm is too small to reach any threshold alone. Querying the index gives
partial scores. The remainder of a score is bounded by the product of the two suffix norms, which
prunes most rows before exact scoring (Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search
with Prefix L-2 Norm Bounds", 2014).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sqrt,
    xxhash64,
)

from halfstar.llm.vector_tiles import (
    as_matrix,
    block_rows,
    apply_in_tiles,
    replicate_to_all_blocks,
)
from halfstar.operators.ranking import top_k_per_group
from halfstar.sources.scratch import (
    materialize,
    materialize_with_totals,
    get_stored_row_count,
    tidy,
)
from halfstar.sources.tables import union_all

MAX_SCORE = 2**61
ANCHOR_BATCH_SIZE = 64

# Posting lists that cover more than this fraction of a block's rows are stored as dense arrays.
LONG_LIST_SHARE = 1 / 16

# Widen the bounds by this fraction of the maximum possible score to allow for floating-point error.
ROUNDING_TOLERANCE = 1e-9


class Pool(NamedTuple):
    """Materialized candidate ``rows`` with a ``row`` id, ``vec_id``, ``label``, integer ``vector`` and ``norm``."""

    rows: DataFrame
    n_blocks: int
    width: int
    largest_norm: float

    @classmethod
    def of(cls, vectors: DataFrame) -> "Pool":
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        rows, totals = materialize_with_totals(
            vectors.withColumns(
                {"row": monotonically_increasing_id(), "norm": sqrt(squared_norm)}
            ),
            width=F.max(F.size("vector")),
            norm=F.max("norm"),
        )
        width = totals["width"] or 1
        return cls(
            rows,
            max(math.ceil(totals["rows"] / block_rows(width)), 1),
            width,
            totals["norm"] or 0.0,
        )


@tidy
def fill_windows(
    windows: DataFrame,
    pool: Pool,
    wanted: int,
    same_label: bool,
    depths: Sequence[float],
) -> DataFrame:
    """Return up to ``wanted`` top matches per score window as ``window``, ``rank``, ``match``, ``score``.

    ``windows`` is a materialized table of anchors, each with the columns of a :class:`Pool`, a unique
    ``window`` id and an inclusive score range from ``low`` to ``high``. An anchor matches rows with a
    different id whose label is equal if ``same_label`` is set, or different otherwise. Ties are
    broken by ascending id.

    The threshold starts near the top of each window, where pruning is most effective. It is lowered
    for windows that still need matches, and each join covers only the scores not yet searched.

    Args:
        depths: Cumulative fractions of the score range, from the top, covered by successive joins.
            A final join covers the remainder.
    """
    score_bound = floor(col("norm") * (pool.largest_norm * (1 + ROUNDING_TOLERANCE)))
    max_score = least("high", score_bound)
    min_score = greatest("low", -score_bound)
    if (windows.agg(F.max("norm")).first()[0] or 0) * pool.largest_norm >= MAX_SCORE:
        raise ValueError(
            "The vectors are too long for their scores to fit into 64 bits."
        )
    pending = windows.withColumns({"ceiling": max_score, "n_found": lit(0)})
    results = []
    for threshold in [
        *(max_score - floor((max_score - min_score) * depth) for depth in depths),
        min_score,
    ]:
        pending = pending.withColumn("threshold", greatest(threshold, min_score))
        matches = threshold_join(
            pending.filter("threshold <= ceiling"), pool, wanted, same_label
        )
        ranked = top_k_per_group(matches, wanted, "window", desc("score"), "match")
        ranked = ranked.select(
            "window", (col("n_found") + col("rank")).alias("rank"), "match", "score"
        )
        results.append(materialize(ranked.filter(col("rank") <= wanted)))
        if threshold is min_score:
            break
        match_counts = results[-1].groupBy("window").agg(F.max("rank").alias("filled"))
        updates = {
            "ceiling": least("ceiling", col("threshold") - 1),
            "n_found": coalesce("filled", "n_found"),
        }
        pending = (
            pending.join(match_counts, "window", "left")
            .withColumns(updates)
            .drop("filled")
        )
        pending = materialize(
            pending.filter((col("n_found") < wanted) & (col("ceiling") >= min_score))
        )
        if not get_stored_row_count(pending):
            break
    return union_all(results)


def threshold_join(
    windows: DataFrame, pool: Pool, wanted: int, same_label: bool
) -> DataFrame:
    """Return the top ``wanted`` matches per window and block with scores from ``threshold`` to ``ceiling``."""
    width = pool.width

    def join_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
        return _join_tile(queries, block, width, wanted, same_label)

    def assign_block(id_col: str) -> Column:
        return pmod(xxhash64(id_col), lit(pool.n_blocks)).alias("block")

    queries = windows.selectExpr(
        "row AS visitor",
        "window",
        "n_found",
        "vec_id",
        "label",
        "vector",
        "threshold",
        "ceiling",
    )
    candidates = pool.rows.select(assign_block("row"), "vec_id", "label", "vector")
    schema = "window BIGINT, n_found INT, match BIGINT, score BIGINT"
    return apply_in_tiles(
        replicate_to_all_blocks(queries, pool.n_blocks),
        candidates,
        width,
        join_tile,
        schema,
    )


class PrefixIndex:
    """An inverted index over a block of vectors that omits suffixes with a norm below ``min_norm``."""

    def __init__(self, vectors: np.ndarray, min_norm: float) -> None:
        # Put the most frequent dimensions last (lowest magnitude on ties) so their posting lists get pruned.
        vectors = vectors.astype(float)
        self._order = np.lexsort(
            (-(vectors * vectors).sum(axis=0), np.count_nonzero(vectors, axis=0))
        )
        vectors = vectors[:, self._order]
        suffix_norms = _suffix_norms(vectors)
        is_indexed = suffix_norms[:, :-1] >= min_norm
        self._cuts = is_indexed.sum(axis=1)
        self._largest_norm = suffix_norms[:, 0].max(initial=0)
        self._suffix_norms = suffix_norms[np.arange(len(vectors)), self._cuts]

        by_dimension = np.where(is_indexed, vectors, 0).T
        self.list_sizes = np.count_nonzero(by_dimension, axis=1)
        self._is_long = self.list_sizes > LONG_LIST_SHARE * len(vectors)
        self._long_lists = by_dimension[self._is_long]
        self._short_lists = [
            (
                dimension,
                rows := np.flatnonzero(by_dimension[dimension]),
                by_dimension[dimension, rows],
            )
            for dimension in np.flatnonzero(~self._is_long & (self.list_sizes > 0))
        ]

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the score of each (anchor, row) pair."""
        anchors = anchors[:, self._order].astype(float)
        partial_scores = anchors[:, self._is_long] @ self._long_lists
        for dimension, rows, values in self._short_lists:
            partial_scores[:, rows] += np.outer(anchors[:, dimension], values)
        anchor_suffix_norms = _suffix_norms(anchors)
        residual_bound = anchor_suffix_norms[:, self._cuts] * self._suffix_norms
        residual_bound += (
            ROUNDING_TOLERANCE * self._largest_norm * anchor_suffix_norms[:, :1]
        )
        return partial_scores - residual_bound, partial_scores + residual_bound


def _join_tile(
    queries: pa.Table, block: pa.Table, width: int, wanted: int, same_label: bool
) -> pa.Table:
    ids = block["vec_id"].to_numpy()
    labels = block["label"].to_numpy()
    vectors = as_matrix(block["vector"], width)
    queries = queries.sort_by("visitor")
    _, offsets, sizes = np.unique(
        queries["visitor"].to_numpy(), return_index=True, return_counts=True
    )
    anchors = as_matrix(queries["vector"].take(offsets), width)
    windows = queries.drop("vector").to_pylist()
    norms = np.linalg.norm(anchors, axis=1).repeat(sizes)
    index = PrefixIndex(
        vectors,
        np.min(queries["threshold"].to_numpy() / np.maximum(norms, 1), initial=np.inf),
    )

    def find_top_matches(
        window: dict, anchor: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        threshold = window["threshold"]
        ceiling = window["ceiling"]
        rows = np.flatnonzero((upper >= threshold) & (lower <= ceiling))
        rows = rows[
            ((labels[rows] == window["label"]) == same_label)
            & (ids[rows] != window["vec_id"])
        ]
        # Top-k pruning: if k rows cannot exceed the ceiling, drop rows that cannot reach their k-th best lower bound.
        if len(eligible_bounds := lower[rows[upper[rows] <= ceiling]]) >= wanted:
            rows = rows[upper[rows] >= np.partition(eligible_bounds, -wanted)[-wanted]]
        pairs = np.stack([ids[rows], vectors[rows] @ anchor])
        pairs = pairs[:, (pairs[1] >= threshold) & (pairs[1] <= ceiling)]
        return pairs[:, np.lexsort((pairs[0], -pairs[1]))[:wanted]]

    results = []
    for start in range(0, len(anchors), ANCHOR_BATCH_SIZE):
        batch = slice(start, start + ANCHOR_BATCH_SIZE)
        for offset, size, *anchor_and_bounds in zip(
            offsets[batch], sizes[batch], anchors[batch], *index.bounds(anchors[batch])
        ):
            results += [
                find_top_matches(window, *anchor_and_bounds)
                for window in windows[offset : offset + size]
            ]
    matches, scores = np.concatenate([np.empty((2, 0), np.int64), *results], axis=1)
    query_indices = np.arange(len(results)).repeat(
        [pairs.shape[1] for pairs in results]
    )
    matched_queries = queries.select(["window", "n_found"]).take(query_indices)
    return matched_queries.append_column("match", pa.array(matches)).append_column(
        "score", pa.array(scores)
    )


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every suffix of each vector, ending with 0 for the empty suffix."""
    squares = np.pad(vectors * vectors, ((0, 0), (0, 1)))
    return np.sqrt(squares[:, ::-1].cumsum(axis=1)[:, ::-1])
