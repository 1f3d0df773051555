"""NumPy kernels that run inside Spark tasks, on inputs whose size is already bounded.

Sparse vectors arrive as Arrow rows of ``id`` and ``entries``, a list of ``feature`` and ``z``.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, np.ndarray]

ROWS_PER_BATCH = 100_000


def make_pair_sums_kernel(ascending_only: bool) -> Callable[[Batches], Batches]:
    """Build a kernel that sums over the shared features of each overlapping pair in a tile."""

    def kernel(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(_sums_per_query(tile, ascending_only))

    return kernel


def compute_bucket_sums(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute pair sums in both directions for a single-bucket tile and append its ``bucket``."""
    batches = list(tile)
    bucket = batches[0]["bucket"][0]
    for sums in coalesce_batches(_sums_per_query(batches)):
        yield sums.append_column("bucket", pa.repeat(bucket, sums.num_rows))


def nearest(
    k: int, min_sum_squares: float | None, decimals: int, shrinkage: float = 0
) -> Callable[[Batches], Batches]:
    """Build a kernel that finds each query's ``k`` most similar candidates in a tile.

    Similarity is the cosine over shared features, and requires both sums of squares to be at least
    ``min_sum_squares``. If that is None, the vectors are assumed to have unit length and similarity
    is their dot product times n / (n + ``shrinkage``) for n shared features. Similarity must exceed
    the query's ``floor``. Ties go to the smaller id.
    """

    def select_top_k(sums: Columns) -> Columns:
        if min_sum_squares is None:
            shrinkage_factor = sums["n_shared"] / (sums["n_shared"] + shrinkage)
            rows = np.arange(len(shrinkage_factor))
            similarity = sums["dot"] * shrinkage_factor
        else:
            rows = np.flatnonzero(
                np.minimum(sums["own"], sums["other"]) >= min_sum_squares
            )
            similarity = sums["dot"][rows] / np.sqrt(
                sums["own"][rows] * sums["other"][rows]
            )
        similarity = similarity.round(decimals) + 0.0
        is_eligible = similarity > sums["floor"][0]
        if len(rows) > k:
            is_eligible &= similarity >= np.partition(similarity, -k)[-k]
        rows = rows[is_eligible]
        similarity = similarity[is_eligible]
        order = np.argsort(-similarity, kind="stable")[:k]
        return {
            "id": sums["id"][rows[order]],
            "neighbor_id": sums["neighbor_id"][rows[order]],
            "similarity": similarity[order],
            "n_shared": sums["n_shared"][rows[order]],
            "rank": np.arange(1, len(order) + 1, dtype=np.int32),
        }

    def kernel(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(map(select_top_k, _sums_per_query(tile)))

    return kernel


def make_projection_kernel(basis) -> Callable[[Batches], Batches]:
    """Build a kernel that projects vectors onto ``basis`` to produce ``scores``.

    ``basis`` is a broadcast ``(sorted features, matrix, offset)`` tuple.
    """

    def kernel(batches: Batches) -> Batches:
        known_features, matrix, offset = basis.value
        for batch in batches:
            ids, indptr, features, z = unpack_vectors(pa.Table.from_batches([batch]))
            rows = np.searchsorted(known_features, features)
            scores = [
                offset + z[a:b] @ matrix[rows[a:b]] for a, b in zip(indptr, indptr[1:])
            ]
            yield pa.record_batch({"id": ids, "scores": _as_lists(np.array(scores))})

    return kernel


def make_back_projection_kernel(basis) -> Callable[[Batches], Batches]:
    """Build a kernel that multiplies a partition's transposed vectors by their projection scores.

    Scores are computed as in :func:`make_projection_kernel`. The kernel yields a partial sum
    ``vector`` for each feature's ``row``, plus a final row with the sum of the scores.
    """

    def kernel(batches: Batches) -> Batches:
        known_features, matrix, offset = basis.value
        total = np.zeros((len(matrix) + 1, matrix.shape[1]))
        for batch in batches:
            _, indptr, features, z = unpack_vectors(pa.Table.from_batches([batch]))
            rows = np.searchsorted(known_features, features)
            for column, column_offset, sums in zip(matrix.T, offset, total.T):
                scores = column_offset + np.add.reduceat(z * column[rows], indptr[:-1])
                sums[:-1] += np.bincount(
                    rows, z * np.repeat(scores, np.diff(indptr)), len(matrix)
                )
                sums[-1] += scores.sum()
        yield pa.record_batch(
            {"row": np.arange(len(total)), "vector": _as_lists(total)}
        )

    return kernel


def make_top_k_products_kernel(
    movies, k: int, threshold: float, decimals: int
) -> Callable[[Batches], Batches]:
    """Build a kernel that finds each user's top ``k`` movies by dot product above ``threshold``.

    ``movies`` is a broadcast table of vectors sorted by ``movie_id``. Movies that the user has
    already ``rated`` are excluded.
    """

    def recommend_for_users(
        ids: np.ndarray, movie_vectors: np.ndarray, users: pa.RecordBatch
    ) -> Iterator[Columns]:
        user_vectors = _as_matrix(users["vector"])
        for user_id, user_vector, rated in zip(
            users["user_id"].to_numpy(), user_vectors, users["rated"]
        ):
            scores = user_vector @ movie_vectors
            if rated.is_valid:
                indices = np.searchsorted(ids, rated.values) % len(ids)
                scores[indices[ids[indices] == rated.values.to_numpy()]] = -np.inf
            # Scores further below the cutoff than this margin cannot round into the top k.
            cutoff = np.partition(scores, -k)[-k] if len(ids) > k else threshold
            candidates = np.flatnonzero(
                scores >= max(cutoff, threshold) - 2 * 10.0**-decimals
            )
            rounded = scores[candidates].round(decimals)
            order = np.argsort(-rounded, kind="stable")[:k]
            order = order[rounded[order] > threshold]
            yield {
                "user_id": np.full(len(order), user_id),
                "movie_id": ids[candidates[order]],
                "prediction": rounded[order],
            }

    def kernel(batches: Batches) -> Batches:
        ids = movies.value["movie_id"].to_numpy()
        for users in batches:
            if len(ids):
                movie_vectors = _as_matrix(
                    movies.value["vector"].combine_chunks()
                ).T.copy()
                yield from coalesce_batches(
                    recommend_for_users(ids, movie_vectors, users)
                )

    return kernel


def make_ridge_kernel(penalties: list[float]) -> Callable[[Batches], Batches]:
    """Build a kernel that solves the ridge normal equations for each row.

    ``gram`` is the Gram matrix's upper triangle in row-major order; ``moments`` is the right-hand side.
    """
    size = len(penalties)
    row_idx, col_idx = np.triu_indices(size)

    def kernel(batches: Batches) -> Batches:
        for batch in batches:
            gram = np.empty((len(batch), size, size))
            gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = _as_matrix(
                batch["gram"]
            )
            moments = _as_matrix(batch["moments"])[:, :, np.newaxis]
            weights = np.linalg.solve(gram + np.diag(penalties), moments)[:, :, 0]
            yield pa.record_batch({"id": batch["id"], "weights": _as_lists(weights)})

    return kernel


def _sums_per_query(tile: Batches, ascending_only: bool = False) -> Iterator[Columns]:
    """Yield each query's pair sums with the tile's overlapping candidates, sorted by candidate id."""
    vectors = pa.Table.from_batches(tile)
    is_query = vectors["is_query"].to_numpy()
    query_ids, query_indptr, query_features, query_z = unpack_vectors(
        vectors.filter(is_query)
    )
    floors = vectors["floor"].to_numpy()[is_query]
    ids, indptr, features, z = unpack_vectors(vectors.filter(~is_query).sort_by("id"))

    # Build an inverted index of candidate entries and locate each query entry's posting list.
    by_feature = np.argsort(features, kind="stable" if ascending_only else None)
    candidate_rows = np.repeat(np.arange(len(ids)), np.diff(indptr))[by_feature]
    features, z = features[by_feature], z[by_feature]
    posting_starts = np.searchsorted(features, query_features, side="left")
    posting_ends = np.searchsorted(features, query_features, side="right")
    if ascending_only:
        # Posting lists are sorted by id, so skip candidates up to and including the query's id.
        sort_keys = np.searchsorted(features, features) * len(ids) + candidate_rows
        n_skipped = np.searchsorted(ids, query_ids, side="right").repeat(
            np.diff(query_indptr)
        )
        posting_starts = np.minimum(
            np.searchsorted(sort_keys, posting_starts * len(ids) + n_skipped),
            posting_ends,
        )
    posting_sizes = posting_ends - posting_starts

    for query_id, floor, start, stop in zip(
        query_ids, floors, query_indptr, query_indptr[1:]
    ):
        sizes = posting_sizes[start:stop]
        ends = np.cumsum(sizes)
        hits = np.arange(ends[-1]) + np.repeat(
            posting_starts[start:stop] - (ends - sizes), sizes
        )
        hit_rows = candidate_rows[hits]
        query_values = np.repeat(query_z[start:stop], sizes)
        candidate_values = z[hits]
        n_shared = np.bincount(hit_rows, minlength=len(ids))
        neighbors = np.flatnonzero((n_shared > 0) & (ids != query_id))
        if len(neighbors):
            yield {
                "id": np.full(len(neighbors), query_id),
                "neighbor_id": ids[neighbors],
                "n_shared": n_shared[neighbors],
                "dot": np.bincount(hit_rows, query_values * candidate_values)[
                    neighbors
                ],
                "own": np.bincount(hit_rows, query_values * query_values)[neighbors],
                "other": np.bincount(hit_rows, candidate_values * candidate_values)[
                    neighbors
                ],
                "floor": np.full(len(neighbors), floor),
            }


def unpack_vectors(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors in CSR layout: ids, row offsets, and flattened features and values."""
    entries = vectors["entries"].combine_chunks()
    indptr = np.concatenate([[0], np.cumsum(entries.value_lengths().to_numpy())])
    features, z = (field.to_numpy() for field in entries.flatten().flatten())
    return vectors["id"].to_numpy(), indptr, features, z


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)


def to_bytes(arrays: Columns) -> bytes:
    """Serialize named arrays into one binary value to avoid per-element conversion in Spark."""
    header = json.dumps(
        [(name, values.dtype.str, len(values)) for name, values in arrays.items()]
    )
    return b"".join(
        [header.encode(), b"\n", *(values.tobytes() for values in arrays.values())]
    )


def from_bytes(payload: bytes) -> Columns:
    """Deserialize the arrays written by :func:`to_bytes`."""
    arrays, offset = {}, payload.index(b"\n") + 1
    for name, dtype, length in json.loads(payload[:offset]):
        arrays[name] = np.frombuffer(payload, dtype, length, offset).copy()
        offset += arrays[name].nbytes
    return arrays


def _as_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def coalesce_batches(chunks: Iterable[Columns]) -> Batches:
    """Concatenate small chunks with the same columns into batches of about ``ROWS_PER_BATCH``."""
    buffer: list[Columns] = []
    n_rows = 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(next(iter(chunk.values())))
        if n_rows >= ROWS_PER_BATCH:
            yield _concat_to_batch(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield _concat_to_batch(buffer)


def _concat_to_batch(chunks: list[Columns]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.concatenate([c[name] for c in chunks]) for name in chunks[0]}
    )
