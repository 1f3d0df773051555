"""Helpers for the Arrow batches of text that tasks work on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

PIECE_BYTES = 2 << 20
MAX_COUNT_BUFFER_ROWS = 1 << 20

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_batches(batches: Batches) -> Batches:
    """Cut batches into pieces of about ``PIECE_BYTES`` of ``text``, without cutting a row."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0), PIECE_BYTES
        ):
            yield batch[rows]


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Runs of consecutive rows whose ``sizes`` add up to about ``limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes.to_numpy()) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_words(texts: pa.Array) -> pa.ListArray:
    """The runs between ASCII white space of each text. A null text has none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), lists.flatten())


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of several consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def parent_indices(lists: pa.ListArray) -> np.ndarray:
    """For each element of the lists, the number of its list."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit values in which every bit depends on all others."""
    for multiplier in MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(30))) * multiplier
    return values ^ (values >> np.uint64(31))


def partial_value_counts(name: str, chunks: Iterable[pa.Array]) -> Batches:
    """Partial counts ``n`` of the values in ``chunks``, summed as far as bounded memory allows."""

    def summed(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(name, use_threads=False)
        return (
            groups.aggregate([("n", "sum")])
            .select([name, "n_sum"])
            .rename_columns([name, "n"])
        )

    held: list[pa.Table] = []
    for chunk in chunks:
        held.append(pa.table(pc.value_counts(chunk).flatten(), names=[name, "n"]))
        if sum(map(len, held)) > 3 * MAX_COUNT_BUFFER_ROWS // 2:
            held = [summed(held)]
            if len(held[0]) > MAX_COUNT_BUFFER_ROWS:
                yield from held.pop().to_batches()
    if held:
        yield from summed(held).to_batches()
