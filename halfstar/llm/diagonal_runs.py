"""Align two tokenizations of the same bytes using galloping search along the diagonal.

Within a run of one-to-one matches, token i of the first ends at the same offset as token i + shift
of the second. These runs are skipped with probes of doubling length. Only the mismatched group
after a run is scanned token by token, which also determines the shift of the next run.
"""

from array import array
from typing import NamedTuple

import numpy as np


class TokenLinks(NamedTuple):
    """Overlapping token pairs in order: their indexes and whether each pair ends a group."""

    a: np.ndarray
    b: np.ndarray
    closes_group: np.ndarray


def align_ends(a_offsets: np.ndarray, b_offsets: np.ndarray) -> TokenLinks:
    """Align two token sequences by their increasing end offsets. The last offsets must be equal."""
    a, b = (
        array("q", offsets.astype(np.int64).tobytes())
        for offsets in (a_offsets, b_offsets)
    )
    only_a_ends, only_b_ends = array("q"), array("q")
    i = shift = 0
    while (i := _find_run_end(a, b, i, shift)) < len(a):
        while (offset_diff := a[i] - b[i + shift]) != 0:
            link_index = i + len(only_b_ends)
            if offset_diff < 0:
                only_a_ends.append(link_index)
                i, shift = i + 1, shift - 1
            else:
                only_b_ends.append(link_index)
                shift += 1
        i += 1

    a_ends, b_ends = np.ones((2, len(a) + len(only_b_ends)), bool)
    a_ends[only_b_ends] = b_ends[only_a_ends] = False
    return TokenLinks(
        a_ends.cumsum() - a_ends, b_ends.cumsum() - b_ends, a_ends & b_ends
    )


def _find_run_end(a: array, b: array, i: int, shift: int) -> int:
    """Return the first index from ``i`` where the end offsets differ, or at least ``len(a)`` if none.

    Each probe compares the entire slice, since two mismatched groups can cancel each other's shift.
    """
    step = 1
    while i < len(a) and a[i : i + step] == b[i + shift : i + shift + step]:
        i, step = i + step, 2 * step
    while step := step // 2:
        if a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
    return i
