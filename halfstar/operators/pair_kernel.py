"""Executor kernels for pairwise comparison of a few long vectors, such as movies over their users.

A tile is a pair of id blocks. It accumulates sums for each pair of ids as features stream through
in chunks, so its memory use is independent of vector length.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from halfstar.operators.kernels import (
    Batches,
    Columns,
    coalesce_batches,
    from_bytes,
    expand_ranges,
    to_bytes,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_CHUNKS_SCHEMA = "task INT, first BINARY, second BINARY"
TOP_K_SCHEMA = "id BIGINT, best BINARY"
PRODUCTS_PER_BATCH = 30_000


def make_tile_split_kernel(
    n_blocks: int, n_shards: int
) -> Callable[[Batches], Batches]:
    """Build a kernel that splits one feature ``group`` into the chunk each tile needs.

    ``second`` is null for diagonal tiles, which compare a block with itself.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        shard = table["group"][0].as_py() % n_shards
        block_ids, ids, features, z = (
            table[name].to_numpy() for name in ("block", "id", "feature", "z")
        )
        unique_features, features = np.unique(features, return_inverse=True)
        order = np.lexsort([ids, features, block_ids])
        blocks = []
        for indices in np.split(
            order, block_ids[order].searchsorted(np.arange(1, n_blocks))
        ):
            blocks.append(
                (
                    *np.unique(ids[indices], return_inverse=True),
                    features[indices],
                    z[indices],
                )
            )
        for tile, (a, b) in enumerate(
            combinations_with_replacement(range(n_blocks), 2)
        ):
            lengths = {
                i: np.bincount(blocks[i][2], minlength=len(unique_features))
                for i in (a, b)
            }
            is_shared = (lengths[a] > (a == b)) & (lengths[b] > 0)
            if is_shared.any():
                sides = [
                    *(
                        _serialize_block(*blocks[i], lengths[i], is_shared)
                        for i in lengths
                    ),
                    None,
                ]
                first, second = (pa.array([side], pa.binary()) for side in sides[:2])
                task = pa.array([tile * n_shards + shard], pa.int32())
                yield pa.record_batch({"task": task, "first": first, "second": second})

    return kernel


def pair_sums(pieces: Batches) -> Batches:
    """Compute sums over shared features for each overlapping pair, with ``id < neighbor_id``."""
    return coalesce_batches(
        row for tile in _accumulate_tiles(pieces) for row in tile.pairs()
    )


def make_tile_top_k_kernel(
    k: int, min_squared_norm: float, decimals: int
) -> Callable[[Batches], Batches]:
    """Build a kernel that finds each id's ``k`` most similar neighbors within a tile.

    Each tile must receive all features.
    """

    def kernel(pieces: Batches) -> Batches:
        for tile in _accumulate_tiles(pieces):
            yield from tile.lists(k, min_squared_norm, decimals)

    return kernel


def make_merge_top_k_kernel(k: int, decimals: int) -> Callable[[pa.Table], pa.Table]:
    """Build a kernel that merges one id's :func:`make_tile_top_k_kernel` results into a top ``k``.

    Ties are broken by ascending neighbor id.
    """

    def kernel(tile_results: pa.Table) -> pa.Table:
        candidates = [
            from_bytes(payload).values() for payload in tile_results["best"].to_pylist()
        ]
        neighbor_ids, scaled_similarity, n_shared = map(
            np.concatenate, zip(*candidates)
        )
        order = np.lexsort([neighbor_ids, -scaled_similarity])[:k]
        return pa.table(
            {
                "id": np.full(len(order), tile_results["id"][0].as_py()),
                "neighbor_id": neighbor_ids[order],
                "similarity": scaled_similarity[order] / 10.0**decimals,
                "n_shared": n_shared[order].astype(np.int64),
                "rank": np.arange(1, len(order) + 1, dtype=np.int32),
            }
        )

    return kernel


def _serialize_block(
    ids: np.ndarray,
    codes: np.ndarray,
    features: np.ndarray,
    z: np.ndarray,
    lengths: np.ndarray,
    feature_mask: np.ndarray,
) -> bytes:
    """Serialize the block's entries selected by ``feature_mask``, in feature and id order."""
    entry_mask = feature_mask[features]
    return to_bytes(
        {
            "ids": ids,
            "codes": _downcast_counts(codes[entry_mask]),
            "z": z[entry_mask],
            "lengths": _downcast_counts(lengths[feature_mask]),
        }
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _accumulate_tiles(pieces: Batches) -> list["_Tile"]:
    tiles: dict[int, _Tile] = {}
    for batch in pieces:
        for task, *sides in zip(*batch.columns):
            sides = [from_bytes(side.as_py()) for side in sides if side.is_valid]
            tiles.setdefault(task.as_py(), _Tile(is_diagonal=len(sides) == 1)).add(
                sides[0], sides[-1]
            )
    return list(tiles.values())


class _Tile:
    """Matrices of running ``n_shared``, ``dot``, ``own`` and ``other`` sums that grow with new ids."""

    def __init__(self, is_diagonal: bool) -> None:
        self._rows: dict[int, int] = {}
        self._columns = self._rows if is_diagonal else {}
        self._sums = [np.zeros((0, 0)) for _ in range(4)]

    def add(self, first: Columns, second: Columns) -> None:
        rows = _assign_indices(first, self._rows)
        columns = _assign_indices(second, self._columns)
        height, width = self._sums[0].shape
        if len(self._rows) > height or len(self._columns) > width:
            # Over-allocate slightly to avoid a copy for each rare id first seen in a later chunk.
            height, width = (
                len(index_by_id) * 33 // 32
                for index_by_id in (self._rows, self._columns)
            )
            for i, sums in enumerate(self._sums):
                self._sums[i] = np.pad(
                    sums, [(0, height - sums.shape[0]), (0, width - sums.shape[1])]
                )

        first_lengths = first["lengths"].astype(np.intp)
        second_lengths = second["lengths"].astype(np.intp)
        ends = second_lengths.cumsum().repeat(first_lengths)
        sizes = (
            ends - np.arange(1, len(rows) + 1)
            if first is second
            else second_lengths.repeat(first_lengths)
        )
        # Process entries in row order to keep the sums being updated in the CPU cache.
        order = np.argsort(first["codes"], kind="stable")
        starts = (ends - sizes)[order]
        sizes = sizes[order]
        row_offsets = rows[order] * width
        z = first["z"][order]
        batch_starts = np.flatnonzero(
            np.diff(sizes.cumsum() // PRODUCTS_PER_BATCH, prepend=-1)
        )
        for a, b in pairwise([*batch_starts, len(sizes)]):
            match_indices = expand_ranges(starts[a:b], sizes[a:b])
            flat_indices = row_offsets[a:b].repeat(sizes[a:b]) + columns[match_indices]
            first_z = z[a:b].repeat(sizes[a:b])
            second_z = second["z"][match_indices]
            for sums, terms in zip(
                self._sums,
                (1.0, first_z * second_z, first_z * first_z, second_z * second_z),
            ):
                np.add.at(sums.reshape(-1), flat_indices, terms)

    def pairs(self) -> Iterator[Columns]:
        column_ids = np.array(list(self._columns))
        for row_id, *sums in zip(self._rows, *self._sums):
            nonzero = np.flatnonzero(sums[0])
            neighbor_ids, n_shared, dot, row_squares, column_squares = (
                values[nonzero] for values in (column_ids, *sums)
            )
            yield {
                "id": np.minimum(row_id, neighbor_ids),
                "neighbor_id": np.maximum(row_id, neighbor_ids),
                "n_shared": n_shared.astype(np.int64),
                "dot": dot,
                "own": np.where(row_id < neighbor_ids, row_squares, column_squares),
                "other": np.where(row_id < neighbor_ids, column_squares, row_squares),
            }

    def lists(self, k: int, min_squared_norm: float, decimals: int) -> Batches:
        n_shared, dot, row_squares, column_squares = (
            sums[: len(self._rows), : len(self._columns)] for sums in self._sums
        )
        row_squares[
            (row_squares < min_squared_norm) | (column_squares < min_squared_norm)
        ] = np.nan
        scaled_similarity = np.rint(
            dot / np.sqrt(row_squares * column_squares) * 10.0**decimals
        )
        sides = [
            (self._rows, self._columns, scaled_similarity, n_shared),
            (self._columns, self._rows, scaled_similarity.T, n_shared.T),
        ]
        if self._rows is self._columns:
            sides = [
                (
                    self._rows,
                    self._rows,
                    np.fmax(scaled_similarity, scaled_similarity.T),
                    n_shared + n_shared.T,
                )
            ]
        for ids, neighbor_ids, scaled_similarity, n_shared in sides:
            neighbor_ids = np.array(list(neighbor_ids))
            payloads = []
            id_order = np.argsort(neighbor_ids)
            for row, n in zip(scaled_similarity, n_shared):
                candidates = id_order[~np.isnan(row[id_order])]
                top_k = candidates[np.argsort(-row[candidates], kind="stable")[:k]]
                payloads.append(
                    to_bytes(
                        {
                            "ids": neighbor_ids[top_k],
                            "steps": row[top_k].astype(np.int64),
                            "n": _downcast_counts(n[top_k]),
                        }
                    )
                )
            yield pa.record_batch({"id": list(ids), "best": payloads})


def _assign_indices(block: Columns, index_by_id: dict[int, int]) -> np.ndarray:
    return np.array(
        [index_by_id.setdefault(key, len(index_by_id)) for key in block["ids"].tolist()]
    )[block["codes"]]
