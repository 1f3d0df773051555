"""Vectorized prediction and training routines for a context-mixing model over byte windows.

A *window* packs a target byte and the four preceding bytes into one integer, with the target as the
least significant byte. The model predicts the target byte bit by bit (Mahoney, "Adaptive Weighing
of Context Models for Lossless Data Compression", 2005):

1. Each context counts zeros and ones, conditioned on a subset of the preceding bytes and the bit
   prefix. Short contexts use hashed counters. Long contexts, which grow with the corpus, use exact
   counts.
2. A mixer computes a weighted sum of the counters' log-odds. A gate selects the weights based on the
   bit position and the observation counts of the two longest contexts.
3. An adaptive probability map corrects the mixed log-odds based on their value and the bit prefix.
"""

from typing import NamedTuple

import numpy as np

from halfstar.llm.batches import GOLDEN_RATIO_64

HISTORY_BYTES = 4

# (history byte mask, log2 of hash table size) for each short context: orders 0 to 2, plus a sparse
# context that skips the previous byte.
SHORT_CONTEXTS = (
    (0x00000000, 12),
    (0x000000FF, 17),
    (0x0000FFFF, 19),
    (0x00FFFF00, 19),
)
N_COUNTERS = sum(1 << hash_bits for _, hash_bits in SHORT_CONTEXTS)

# Masks for orders 3 and 4. Windows that share an order-3 context form a *family* of at most 65,536
# members. The long contexts only need the counts from a window's own family to predict it.
LONG_CONTEXTS = (0x00FFFFFF, 0xFFFFFFFF)
FAMILY_MASK = LONG_CONTEXTS[0] << 8
N_CONTEXTS = len(SHORT_CONTEXTS) + len(LONG_CONTEXTS)

PRIOR_COUNT = 0.2
EVIDENCE_LEVELS = (0.5, 3.5, 31.5)
N_GATES = 8 * (len(EVIDENCE_LEVELS) + 1) ** 2
MAP_RANGE = 12
MAP_KNOTS = 2 * MAP_RANGE + 2

# Parameter vector layout: mixer weights grouped by gate, followed by the adaptive map's knots.
N_WEIGHTS = N_GATES * N_CONTEXTS
N_PARAMETERS = N_WEIGHTS + 256 * MAP_KNOTS
DERIVATIVES_SHAPE = (1 + N_CONTEXTS, N_PARAMETERS)

# Damping added to each parameter's curvature, and the fraction of curvature retained per step.
DAMPING = 10.0
CURVATURE_DECAY = 0.7
# The map corrects the same errors as the mixer, so its updates are scaled down.
MAP_LEARNING_RATE = 0.5


class BitDecisions(NamedTuple):
    """The outcome, position, prefix and short-context hash slots of each window's eight target bits."""

    outcome: np.ndarray
    place: np.ndarray
    prefix: np.ndarray
    slots: np.ndarray


def extract_bit_decisions(windows: np.ndarray) -> BitDecisions:
    """Unpack each window's target byte into binary decisions, most significant bit first."""
    windows = windows.view(np.uint64)
    byte_with_sentinel = (windows & np.uint64(0xFF) | np.uint64(0x100))[:, None]
    shifts = np.arange(7, -1, -1, dtype=np.uint64)
    prefix = byte_with_sentinel >> (shifts + np.uint64(1))
    slots = np.empty((len(SHORT_CONTEXTS), prefix.size), np.int32)
    slot_offset = 0
    for row, (mask, hash_bits) in zip(slots, SHORT_CONTEXTS):
        context = (windows & np.uint64(mask << 8))[:, None] | prefix
        row[:] = ((context * GOLDEN_RATIO_64) >> np.uint64(64 - hash_bits)).ravel()
        row += slot_offset
        slot_offset += 1 << hash_bits
    outcome = ((byte_with_sentinel >> shifts) & np.uint64(1)).ravel().astype(np.float32)
    bit_position = np.tile(np.arange(8, dtype=np.int32), len(windows))
    return BitDecisions(outcome, bit_position, prefix.ravel().astype(np.int32), slots)


class _LongContext(NamedTuple):
    """Exact counts for one context: sorted masked windows (``keys``) and count prefix sums (``below``)."""

    mask: int
    keys: np.ndarray
    below: np.ndarray

    @classmethod
    def of(
        cls, context_mask: int, windows: np.ndarray, counts: np.ndarray
    ) -> "_LongContext":
        mask = context_mask << 8 | 0xFF
        keys, key_indices = np.unique(windows & mask, return_inverse=True)
        return cls(
            mask, keys, np.append(0.0, np.cumsum(np.bincount(key_indices, counts)))
        )

    def agreeing(self, windows: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
        """Count how often each window's context was followed by the first ``n_bits`` of its target byte."""
        range_sizes = 256 >> n_bits
        start_keys = (windows & self.mask)[:, None] & -range_sizes
        start, end = (
            self.below.take(self.keys.searchsorted(key))
            for key in (start_keys, start_keys + range_sizes)
        )
        return end - start


class Counters(NamedTuple):
    """Context counts: ``short`` covers all windows and ``long`` covers a subset of complete families."""

    short: np.ndarray
    long: list[_LongContext]

    @classmethod
    def of(
        cls, short_counts: np.ndarray, windows: np.ndarray, counts: np.ndarray
    ) -> "Counters":
        return cls(
            short_counts,
            [_LongContext.of(mask, windows, counts) for mask in LONG_CONTEXTS],
        )

    def has_family(self, windows: np.ndarray) -> np.ndarray:
        """Return whether each window's family is present in these counters."""
        return self.long[0].agreeing(windows, np.arange(1)).ravel() > 0

    def read(
        self, windows: np.ndarray, bits: BitDecisions
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each context's zero and one counts for every decision in ``bits``."""
        short_counts = self.short.take(bits.slots, axis=0)
        zero_counts = [*short_counts[..., 0]]
        one_counts = [*short_counts[..., 1]]
        is_one = bits.outcome > 0
        for context in self.long:
            prefix_counts = context.agreeing(windows, np.arange(9))
            match_counts = prefix_counts[:, 1:].ravel()
            mismatch_counts = -np.diff(prefix_counts).ravel()
            zero_counts.append(np.where(is_one, mismatch_counts, match_counts))
            one_counts.append(np.where(is_one, match_counts, mismatch_counts))
        return np.array(zero_counts, np.float32), np.array(one_counts, np.float32)


def initial_parameters() -> np.ndarray:
    """Return mixer weights that favour longer contexts and sum to 1 per gate, and an identity map."""
    weights = 2.0 ** np.arange(N_CONTEXTS)
    parameters = np.zeros(N_PARAMETERS, np.float32)
    parameters[:N_WEIGHTS] = np.tile(weights / weights.sum(), N_GATES)
    return parameters


def cost_in_bits(
    windows: np.ndarray, counters: Counters, parameters: np.ndarray
) -> np.ndarray:
    """Return the negative log2 probability of each window's target byte."""
    bits = extract_bit_decisions(windows)
    logits, _, _ = _predict(bits, *counters.read(windows, bits), parameters)
    nats = np.logaddexp(np.float32(0), (1 - 2 * bits.outcome) * logits)
    return nats.reshape(-1, 8).sum(axis=1) / np.float32(np.log(2))


def loss_derivatives(
    windows: np.ndarray, counts: np.ndarray, counters: Counters, parameters: np.ndarray
) -> np.ndarray:
    """Compute the log loss derivatives for each parameter, weighting windows by ``counts``.

    Row 0 is the negative gradient. The remaining rows approximate the Hessian: one block per gate
    for the mixer weights, and the diagonal, in row 1, for the knots. All entries are sums, so
    results for disjoint sets of windows can be added.

    The counters must already include these windows. Each bit is predicted from leave-one-out counts;
    otherwise target leakage would make the mixer overweight contexts that only contain that bit.
    """
    bits = extract_bit_decisions(windows)
    sample_weights = np.repeat(counts, 8).astype(np.float64)
    zero_counts, one_counts = counters.read(windows, bits)
    zero_counts = zero_counts - (1 - bits.outcome)
    one_counts = one_counts - bits.outcome
    logits, (weight_idx, knot_idx), (context_logits, knot_weights) = _predict(
        bits, zero_counts, one_counts, parameters
    )
    probability = (1 + np.tanh(logits.astype(np.float64) / 2)) / 2
    error = bits.outcome - probability
    # Floor the curvature: a confident misprediction has a large gradient but near-zero curvature,
    # which would make the Newton step overshoot.
    bit_curvature = sample_weights * np.maximum(
        probability * (1 - probability), error**2
    )

    def scatter_sum(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices.ravel(), values.ravel(), N_PARAMETERS)

    neg_gradient = scatter_sum(
        weight_idx, context_logits * (sample_weights * error)
    ) + scatter_sum(knot_idx, knot_weights * (sample_weights * error))
    curvature = [
        scatter_sum(weight_idx, context_logits * (row * bit_curvature))
        for row in context_logits
    ]
    curvature[0] += scatter_sum(knot_idx, knot_weights * bit_curvature)
    return np.array([neg_gradient, *curvature])


class OnlineNewton:
    """Online optimizer that applies a damped Newton step per batch using accumulated curvature."""

    def __init__(self) -> None:
        self.parameters = initial_parameters()
        self._curvature = np.zeros((N_CONTEXTS, N_PARAMETERS))

    def step(self, derivatives: np.ndarray) -> None:
        """Apply an update from one batch's :func:`loss_derivatives` at the current ``parameters``."""
        self._curvature = CURVATURE_DECAY * self._curvature + derivatives[1:]
        weight_neg_grad, knot_neg_grad = np.split(derivatives[0], [N_WEIGHTS])
        gate_hessians = self._curvature[:, :N_WEIGHTS].T.reshape(
            N_GATES, N_CONTEXTS, N_CONTEXTS
        )
        weight_updates = np.linalg.solve(
            gate_hessians + DAMPING * np.eye(N_CONTEXTS),
            weight_neg_grad.reshape(N_GATES, -1, 1),
        )
        knot_updates = (
            MAP_LEARNING_RATE
            * knot_neg_grad
            / (self._curvature[0, N_WEIGHTS:] + DAMPING)
        )
        self.parameters = self.parameters + np.append(
            weight_updates, knot_updates
        ).astype(np.float32)


def _predict(
    bits: BitDecisions,
    zero_counts: np.ndarray,
    one_counts: np.ndarray,
    parameters: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return the log-odds that each bit is 1, the parameter indices used, and their coefficients."""
    context_logits = np.log((one_counts + PRIOR_COUNT) / (zero_counts + PRIOR_COUNT))
    gate = bits.place
    for total_counts in zero_counts[-2:] + one_counts[-2:]:
        gate = gate * (len(EVIDENCE_LEVELS) + 1)
        for threshold in EVIDENCE_LEVELS:
            gate += total_counts > threshold
    weight_idx = gate * N_CONTEXTS + np.arange(N_CONTEXTS, dtype=np.int32)[:, None]
    mixed_logits = (parameters.take(weight_idx) * context_logits).sum(axis=0)

    fraction, lower_knot = np.modf(
        np.clip(mixed_logits, -MAP_RANGE, MAP_RANGE) + MAP_RANGE
    )
    lower_knot = N_WEIGHTS + bits.prefix * MAP_KNOTS + lower_knot.astype(np.int32)
    knot_idx = np.stack([lower_knot, lower_knot + 1])
    knot_weights = np.stack([1 - fraction, fraction])
    calibrated_logits = mixed_logits + (parameters.take(knot_idx) * knot_weights).sum(
        axis=0
    )
    return calibrated_logits, [weight_idx, knot_idx], [context_logits, knot_weights]
