"""NumPy and Arrow kernels for the Jaccard join, run on chunks whose size Spark has already bounded.

Each set is represented as a sorted array of 64-bit shingle hashes, called tokens.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from halfstar.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    split_batches,
    parent_indices,
    mix64,
    split_words,
)

TOKENS_TYPE = pa.list_(pa.int64())
POSTINGS_PER_PACK = 1 << 20

# Sentinel set id for a token that occurs in more than one set.
SHARED_SET_ID = 0


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Compute each text's shingle set. A non-empty text with fewer than ``width`` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words.flatten())
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with zeros so that shingles do not cross text boundaries.
    padded = np.zeros(len(encoded) + width * (len(words) + 1), np.uint64)
    padded[np.arange(len(encoded)) + width * parent_indices(words)] = hashes[
        encoded.indices.to_numpy()
    ]
    rolling = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        rolling = (rolling ^ (rolling >> np.uint64(29))) * GOLDEN_RATIO_64 + padded[
            offset : offset - width
        ]
    tokens = mix64(rolling).view(np.int64)

    n_words = np.diff(words.offsets)
    starts = words.offsets.to_numpy()[:-1] + width * np.arange(len(words))
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [_distinct(tokens[start:end]) for start, end in zip(starts, ends)]


def fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each set."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64, len(sets)).view(
        np.int64
    )


def profile(width: int, sieved_share: float, batches: Batches) -> Batches:
    """Yield each text's ``set_id``, shingle count and tokens in the lowest ``sieved_share`` of the hash range."""
    max_hash = int((2**64 - 1) * round(sieved_share * 1000) // 1000) - 2**63
    for chunk in split_batches(batches):
        sets = shingle_sets(chunk["text"], width)
        sampled_tokens = [
            tokens[: tokens.searchsorted(max_hash, "right")] for tokens in sets
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_id": chunk["text_id"],
                "set_id": fingerprints(sets),
                "n_shingles": np.fromiter(map(len, sets), np.int64),
                "tokens": pa.array(sampled_tokens, TOKENS_TYPE),
            }
        )


def whole_sets(width: int, n_min_hashes: int, batches: Batches) -> Batches:
    """Yield the ``set_id``, all ``tokens`` and MinHash signature of each chunk's distinct non-empty texts."""
    salts = mix64(np.arange(1, n_min_hashes + 1, dtype=np.uint64))
    for chunk in split_batches(batches):
        sets = [
            tokens
            for tokens in shingle_sets(chunk["text"].unique(), width)
            if len(tokens)
        ]
        if sets:
            token_lists = pa.array(sets, TOKENS_TYPE)
            flat_tokens, starts = (
                token_lists.values.to_numpy().view(np.uint64),
                token_lists.offsets.to_numpy()[:-1],
            )
            minima = [
                np.minimum.reduceat(mix64(flat_tokens ^ salt), starts) for salt in salts
            ]
            min_hashes = pa.array(
                list(np.stack(minima, axis=1).view(np.int64)), TOKENS_TYPE
            )
            yield pa.record_batch(
                {
                    "set_id": fingerprints(sets),
                    "tokens": token_lists,
                    "min_hashes": min_hashes,
                }
            )


def pack_postings(n_buckets: int, batches: Batches) -> Batches:
    """Hash-partition each chunk of postings into one row of ``codes`` and ``holders`` per bucket.

    Tokens are truncated to 32 bits within a bucket. Colliding tokens appear to be shared, which at
    worst makes the prefilter keep a set that it could have pruned.
    """
    for tokens, set_ids in _iter_postings(batches):
        bucket = (tokens >> 32) % n_buckets
        keys, set_ids = _find_unique_owners(bucket << 32 | tokens & 0xFFFFFFFF, set_ids)
        starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        offsets = np.append(starts, len(keys)).astype(np.int32)
        # Sort by set id within each bucket, since runs of equal values compress well.
        order = np.lexsort((set_ids, keys >> 32))
        yield pa.record_batch(
            {
                "bucket": keys[starts] >> 32,
                "codes": pa.ListArray.from_arrays(
                    offsets, keys[order].astype(np.int32)
                ),
                "holders": pa.ListArray.from_arrays(offsets, set_ids[order]),
            }
        )


def count_private(bucket: pa.Table) -> pa.Table:
    """Count the tokens in a bucket that are unique to each set."""
    codes, set_ids = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("codes", "holders")
    )
    _, set_ids = _find_unique_owners(codes, set_ids)
    unique_ids, counts = np.unique(
        set_ids[set_ids != SHARED_SET_ID], return_counts=True
    )
    return pa.table({"set_id": unique_ids, "n_private": counts})


def split_pieces(percent: int, batches: Batches) -> Batches:
    """Split each chunk of the sets assigned to an anchor into at most two groups.

    Sets connected to the anchor by edges within the chunk are marked ``linked`` and use the anchor
    as their node id. The others use a representative of their own connected component.
    """

    def split_chunk(
        anchor: int, chunk_id: int, anchor_tokens: np.ndarray, members: pa.StructArray
    ) -> Iterator[dict]:
        ids = members.field("set_id").to_numpy()
        sets = _as_arrays(members.field("tokens"))
        group = _SetGroup(sets, _distinct(np.concatenate(sets)))
        nodes = ids.copy()
        nodes[group.linked_with(anchor_tokens, percent)] = anchor
        for member, tokens in enumerate(sets):
            if nodes[member] != anchor:
                neighbours = nodes[group.linked_with(tokens, percent)]
                nodes[np.isin(nodes, neighbours)] = (
                    anchor if anchor in neighbours else nodes[member]
                )
        for linked in True, False:
            if len(indices := np.flatnonzero((nodes == anchor) == linked)):
                metadata = {
                    "anchor": anchor,
                    "piece": chunk_id,
                    "linked": linked,
                    "set_ids": ids[indices],
                }
                yield metadata | _build_group_contents(
                    nodes[indices], [sets[member] for member in indices]
                )

    for batch in batches:
        rows = zip(
            batch["anchor"].to_numpy(),
            batch["piece"].to_numpy(),
            _as_arrays(batch["anchor_tokens"]),
            (cell.values for cell in batch["members"]),
        )
        yield from _as_batch([group for row in rows for group in split_chunk(*row)])


def choose_probes(percent: int, batches: Batches) -> Batches:
    """Prune members that cannot match another family, and select each group's ``probes`` by prefix filtering.

    ``shared`` lists the group's tokens that also occur in other families, in a global order. If a
    member needs an overlap of k, its first token in common with a match cannot be among its last
    k - 1 shared tokens. Any two groups with a matching pair therefore have a probe in common.

    A match requires (100 + percent) * overlap >= percent * (size + other size), and only shared
    tokens can overlap. This bounds the size of a match (``largest_match``), which is emitted along
    with the size of the group's ``smallest`` set.
    """
    for batch in batches:
        candidate_groups = []
        for row, shared in enumerate(batch["shared"]):
            sets = batch["sets"][row].values
            ranks = pc.index_in(sets.flatten(), shared.values).fill_null(-1).to_numpy()
            is_probe = np.zeros(len(shared), bool)
            candidates = []
            sizes, max_match_sizes = [], []
            for member, member_ranks in enumerate(
                np.split(ranks, np.cumsum(np.diff(sets.offsets))[:-1])
            ):
                n_shared = np.count_nonzero(member_ranks >= 0)
                slack = n_shared - _min_overlap(len(member_ranks), percent)
                if slack >= 0:
                    is_probe[np.sort(member_ranks[member_ranks >= 0])[: slack + 1]] = (
                        True
                    )
                    candidates.append(member)
                    sizes.append(len(member_ranks))
                    max_match_sizes.append(
                        (100 + percent) * n_shared // percent - len(member_ranks)
                    )
            if candidates:
                metadata = {
                    name: batch[name][row].as_py() for name in ("group", "family")
                }
                metadata |= {
                    "smallest": min(sizes),
                    "largest_match": max(max_match_sizes),
                }
                nodes = batch["nodes"][row].values.to_numpy()[candidates]
                probes = {"probes": shared.values.to_numpy()[is_probe]}
                candidate_groups.append(
                    metadata
                    | probes
                    | _build_group_contents(nodes, _as_arrays(sets.take(candidates)))
                )
        yield from _as_batch(candidate_groups)


def open_groups(percent: int, batches: Batches) -> Batches:
    """Match each row's ``queries`` to its group, yielding enough edges (``a``, ``b``) to preserve connectivity."""
    for batch in batches:
        edges = []
        for row in range(batch.num_rows):
            record = {name: batch[name][row].values for name in batch.column_names}
            group = _SetGroup(_as_arrays(record["sets"]), record["union"].to_numpy())
            components = record["nodes"].to_numpy().copy()
            for node, tokens in zip(
                record["query_nodes"].to_numpy(), _as_arrays(record["queries"])
            ):
                for neighbour in set(components[group.linked_with(tokens, percent)]) - {
                    node
                }:
                    edges.append({"a": node, "b": neighbour})
                    components[components == neighbour] = node
        yield from _as_batch(edges)


class _SetGroup:
    """A group of sets whose token union gives an upper bound on a query's overlap with any member."""

    def __init__(self, sets: list[np.ndarray], union: np.ndarray) -> None:
        self._union = union
        self._sizes = np.fromiter(map(len, sets), np.int64)
        self._columns = union.searchsorted(np.concatenate(sets))

    def linked_with(self, tokens: np.ndarray, percent: int) -> np.ndarray:
        """Return a mask of members that meet the Jaccard threshold, exiting early if the bound rules all out."""
        positions = np.minimum(self._union.searchsorted(tokens), len(self._union) - 1)
        hits = positions[self._union[positions] == tokens]
        if len(hits) < _min_overlap(len(tokens), percent):
            return np.zeros(len(self._sizes), bool)
        in_query = np.zeros(len(self._union), np.int64)
        in_query[hits] = 1
        overlaps = np.add.reduceat(
            in_query[self._columns], np.cumsum(self._sizes) - self._sizes
        )
        return 100 * overlaps >= percent * (self._sizes + len(tokens) - overlaps)


def _build_group_contents(nodes: np.ndarray, sets: list[np.ndarray]) -> dict:
    return {"nodes": nodes, "sets": sets, "union": _distinct(np.concatenate(sets))}


def _as_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    values = lists.values.to_numpy()
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]


def _as_batch(rows: list[dict]) -> Batches:
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _min_overlap(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def _distinct(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    is_first = np.ones(len(tokens), bool)
    is_first[1:] = tokens[1:] != tokens[:-1]
    return tokens[is_first]


def _iter_postings(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        tokens = batch["tokens"].flatten().to_numpy()
        set_ids = np.repeat(
            batch["set_id"].to_numpy(), np.diff(batch["tokens"].offsets)
        )
        for start in range(0, len(tokens), POSTINGS_PER_PACK):
            chunk = slice(start, start + POSTINGS_PER_PACK)
            yield tokens[chunk], set_ids[chunk]


def _find_unique_owners(
    keys: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's set id, or ``SHARED_SET_ID`` if it is in several sets."""
    order = np.argsort(keys)
    keys, set_ids = keys[order], set_ids[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    min_ids = np.minimum.reduceat(set_ids, starts)
    return keys[starts], np.where(
        min_ids == np.maximum.reduceat(set_ids, starts), min_ids, SHARED_SET_ID
    )
