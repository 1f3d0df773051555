import math
import random
from collections import Counter

import numpy as np
import pytest

from halfstar.llm import context_mixing, lm_scoring
from halfstar.llm.lm_scoring import score_documents, train_language_model
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

TRAIN_ROWS = [(i, generate_text(400, seed=i)) for i in range(20)] + [
    (20, None),
    (21, "İ Word WORD word"),
]


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text or "")), "\n"]


def encode_ngrams(text: str | None) -> np.ndarray:
    stream = b"\n\n\n\n" + " ".join(tokenize(text)[:-1]).encode() + b"\n"
    return np.array([int.from_bytes(stream[i : i + 5]) for i in range(len(stream) - 4)])


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAIN_ROWS))


def test_scores_match_per_document_reference(spark, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 50)
    monkeypatch.setattr(lm_scoring, "CACHE_BITS", 8)
    monkeypatch.setattr(lm_scoring, "PIECE_BYTES", 100_000)
    counts = Counter(token for _, text in TRAIN_ROWS for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    rows = [*TRAIN_ROWS, *make_edge_case_rows()]
    expected = []
    for doc_id, text, *_ in rows:
        tokens, windows = tokenize(text), encode_ngrams(text)
        costs = context_mixing.cost_in_bits(
            windows, model.counters.value, model.parameters
        )
        bits = float(costs.sum(dtype=float))
        unigram_score = sum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_in_vocab,
                unigram_score,
                -bits * math.log10(2),
                bits / len(windows),
            )
        )

    assert model.n_tokens == counts.total()
    assert_same_rows(
        score_documents(documents(spark, rows), model), expected, tolerance=1e-5
    )


def test_score_matches_bitwise_context_mixing_reference(spark, model):
    def iter_decisions(text: str | None):
        for window in map(int, encode_ngrams(text)):
            for bit_pos in range(8):
                prefix = (window & 0xFF | 0x100) >> (8 - bit_pos)
                short_keys = [
                    (window & mask << 8 | prefix) * 0x9E3779B97F4A7C15 % 2**64
                    >> (64 - bits)
                    for mask, bits in context_mixing.SHORT_CONTEXTS
                ]
                long_keys = [
                    window & mask << 8 | prefix for mask in context_mixing.LONG_CONTEXTS
                ]
                yield bit_pos, prefix, list(
                    enumerate(short_keys + long_keys)
                ), window >> (7 - bit_pos) & 1

    counts = Counter(
        (key, bit)
        for _, text in TRAIN_ROWS
        for *_, keys, bit in iter_decisions(text)
        for key in keys
    )
    text = f"{generate_text(25, seed=77)} Zq9"
    expected = 0.0
    weights, knots = np.split(
        model.parameters.astype(float), [context_mixing.N_WEIGHTS]
    )
    for bit_pos, prefix, keys, bit in iter_decisions(text):
        logits = [
            math.log((counts[key, 1] + 0.2) / (counts[key, 0] + 0.2)) for key in keys
        ]
        confidence_levels = [
            sum(counts[key, 0] + counts[key, 1] >= n for n in (1, 4, 32))
            for key in keys[-2:]
        ]
        mixed = weights.reshape(8, 4, 4, 6)[bit_pos, *confidence_levels] @ logits
        refined = mixed + np.interp(
            np.clip(mixed, -12, 12), range(-12, 14), knots.reshape(256, 26)[prefix]
        )
        expected -= math.log10(1 + math.exp(-refined if bit else refined))

    assert score_documents(
        documents(spark, [(1, text)]), model
    ).first().score == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("history", [b"\n\n\n\n", b"tion", b"\xff\x00qz"])
def test_next_byte_probabilities_sum_to_one(model, history):
    windows = (int.from_bytes(history) << 8) + np.arange(256)
    costs = context_mixing.cost_in_bits(windows, model.counters.value, model.parameters)
    assert (2.0**-costs).sum() == pytest.approx(1, abs=1e-4)


def test_training_reduces_held_out_loss_and_penalizes_scrambled_text(model):
    def bits_per_byte(text: str, parameters: np.ndarray) -> float:
        return context_mixing.cost_in_bits(
            encode_ngrams(text), model.counters.value, parameters
        ).mean()

    held_out = generate_text(2000, seed=99)
    # Deliberately corrupted for the test: the same characters in random order.
    scrambled = "".join(random.Random(0).sample(held_out, len(held_out)))
    trained_loss = bits_per_byte(held_out, model.parameters)
    assert trained_loss < bits_per_byte(held_out, context_mixing.initial_parameters())
    assert trained_loss < 2 < 5 < bits_per_byte(scrambled, model.parameters)


def test_training_is_independent_of_partitioning(spark, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "WINDOWS_PER_SHARE", 30)
    repartitioned_model = train_language_model(
        documents(spark, TRAIN_ROWS).repartition(7)
    )
    assert np.abs(model.parameters - context_mixing.initial_parameters()).max() > 0.1
    assert np.abs(repartitioned_model.parameters - model.parameters).max() < 1e-5


def test_gradient_matches_finite_differences_of_leave_one_out_loss():
    def build_counters(
        windows: np.ndarray, counts: np.ndarray
    ) -> context_mixing.Counters:
        short_counts = np.zeros((context_mixing.N_COUNTERS, 2), np.float32)
        bits = context_mixing.extract_bit_decisions(windows)
        np.add.at(
            short_counts,
            (bits.slots, bits.outcome.astype(int)),
            np.tile(np.repeat(counts, 8), (len(bits.slots), 1)),
        )
        return context_mixing.Counters.of(short_counts, windows, counts)

    windows, counts = np.unique(
        encode_ngrams("then the other then"), return_counts=True
    )
    leave_one_out = [
        build_counters(windows, counts - (windows == window)) for window in windows
    ]

    def loss(params: np.ndarray) -> float:
        costs = [
            context_mixing.cost_in_bits(windows[[i]], counters, params)[0]
            for i, counters in enumerate(leave_one_out)
        ]
        return counts @ np.array(costs, float) * math.log(2)

    initial = context_mixing.initial_parameters().astype(float)
    neg_gradient = context_mixing.loss_derivatives(
        windows, counts, build_counters(windows, counts), initial
    )[0]
    for delta in np.random.default_rng(0).normal(scale=1e-5, size=(3, len(initial))):
        assert neg_gradient @ delta == pytest.approx(
            (loss(initial - delta) - loss(initial + delta)) / 2, rel=1e-3
        )


def test_unseen_long_contexts_do_not_collide_with_seen_contexts(model):
    parameters = np.zeros(context_mixing.N_PARAMETERS, np.float32)
    parameters[: context_mixing.N_WEIGHTS] = np.tile(
        [0, 0, 0, 0, 1, 1], context_mixing.N_GATES
    )
    unseen_windows = np.array(
        [int.from_bytes(b"%05d" % number) for number in range(20_000)]
    )
    costs = context_mixing.cost_in_bits(
        unseen_windows, model.counters.value, parameters
    )
    assert np.abs(costs - 8).max() < 1e-4


@pytest.mark.parametrize("common_windows", [0, 1000])
def test_scores_are_unchanged_when_windows_exceed_broadcast_limit(
    spark, model, monkeypatch, common_windows
):
    monkeypatch.setattr(lm_scoring, "COMMON_WINDOWS", common_windows)
    split_model = train_language_model(documents(spark, TRAIN_ROWS))
    assert model.rare_windows is None and split_model.rare_windows is not None

    monkeypatch.setattr(lm_scoring, "WINDOWS_PER_SHARE", 200)
    docs = documents(spark, [*TRAIN_ROWS, *make_edge_case_rows()])
    assert_same_rows(
        score_documents(docs, split_model), score_documents(docs, model), tolerance=1e-5
    )


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    model = train_language_model(documents(spark, []))
    scored = score_documents(documents(spark, [(1, "two words")]), model)
    assert_same_rows(scored, [(1, 3, 0, 0.0, -80 * math.log10(2), 8.0)], tolerance=1e-5)
