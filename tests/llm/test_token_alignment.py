"""Test token alignment against references that encode full texts and check every token pair for overlap."""

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import diagonal_runs, queries, token_alignment
from halfstar.llm.token_alignment import (
    FIELD_TYPES,
    align_tokens,
    count_links,
    with_link_support,
)
from halfstar.llm.tokenizer_files import read_tokenizer
from halfstar.sources.scratch import materialize
from tests.llm.corpora import corpus_database, documents, make_edge_case_rows
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0  　▁́�",
    *"a The unbelievably 's ' 2024 . ... é Привет 日本語 😀 <|endoftext|> <s> </s> <unk> <0x41>".split(),
    " ",
    "  ",
]


@cache
def standard_pair():
    return read_tokenizer("byte_bpe_50k.json"), read_tokenizer("piece_bpe_32k.model")


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    return (
        tokenizer_a,
        tokenizer_b,
        [tokenizer.token_bytes.to_pylist() for tokenizer in standard_pair()],
    )


def reference_alignment(text: str | None) -> dict:
    tokenizer_a, tokenizer_b, vocabs = libraries()
    ids = (
        [
            tokenizer_a.encode(f" {text}", add_special_tokens=False).ids,
            tokenizer_b.encode(text),
        ]
        if text
        else [[], []]
    )
    tokens = [[vocab[token_id] for token_id in seq] for seq, vocab in zip(ids, vocabs)]
    if any(b"".join(seq) != f" {text}".encode() for seq in tokens):
        ids = tokens = [[], []]
    byte_to_token = [
        [i for i, token in enumerate(seq) for _ in token] for seq in tokens
    ]
    links = Counter(ids[0][i] << 32 | ids[1][j] for i, j in set(zip(*byte_to_token)))
    boundaries = sorted(
        set.intersection(*(set(accumulate(map(len, seq))) for seq in tokens))
    )
    groups = [
        [
            seq[start:end]
            for start, end in pairwise(
                [0, *(token_indices[boundary - 1] + 1 for boundary in boundaries)]
            )
        ]
        for seq, token_indices in zip(ids, byte_to_token)
    ]
    return {
        "n_a": len(ids[0]),
        "n_b": len(ids[1]),
        "n_groups": len(boundaries),
        "n_links": links.total(),
        "pairs": sorted(links),
        "times": [links[pair] for pair in sorted(links)],
        "a_ids": ids[0],
        "b_ids": ids[1],
        "a_sizes": [len(group) for group in groups[0]],
        "b_sizes": [len(group) for group in groups[1]],
        "groups": ";".join(
            "|".join(",".join(map(str, group)) for group in group_pair)
            for group_pair in zip(*groups)
        ),
    }


def reference_support(alignments: list[dict]) -> list[tuple[int, int]]:
    counts = Counter(pair for alignment in alignments for pair in alignment["pairs"])
    max_counts = Counter()
    for pair, n in counts.items():
        max_counts[pair >> 32] = max(max_counts[pair >> 32], n)
    doc_links = [
        list(zip(alignment["pairs"], alignment["times"])) for alignment in alignments
    ]
    return [
        (
            sum(n for p, n in links if counts[p] == max_counts[p >> 32]),
            sum(n * counts[p] for p, n in links),
        )
        for links in doc_links
    ]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60), max_size=6))
def test_align_ends_finds_every_overlap(ends, toggled_ends):
    a_ends = sorted(ends | {61})
    b_ends = sorted(ends ^ toggled_ends | {61})
    expected = [
        (i, j, a_end == b_end)
        for i, (a_start, a_end) in enumerate(pairwise([0, *a_ends]))
        for j, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
        if max(a_start, b_start) < min(a_end, b_end)
    ]
    assert (
        list(zip(*diagonal_runs.align_ends(np.array(a_ends), np.array(b_ends))))
        == expected
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_distinct_word_alignment_matches_full_text_alignment(texts):
    prefixed_texts = pa.array(
        [f" {text}" if text else "" for text in texts], pa.binary()
    )
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": prefixed_texts})
    (actual,) = token_alignment._align_batches(
        SimpleNamespace(value=standard_pair()), tuple(FIELD_TYPES), iter([batch])
    )
    assert actual.drop_columns("doc_id").to_pylist() == [
        reference_alignment(text) for text in texts
    ]


def test_edge_case_alignment_and_support_match_reference_with_broadcast_and_join(
    spark, monkeypatch
):
    rows = [
        *make_edge_case_rows(),
        (1, "a ▁ cannot be told from a space"),
        (2, "tie"),
        (3, " tie "),
    ]
    expected = [reference_alignment(row[1]) for row in rows]
    aligned = materialize(align_tokens(documents(spark, rows), *standard_pair()))
    assert_same_rows(
        aligned,
        [(row[0], *alignment.values()) for row, alignment in zip(rows, expected)],
    )

    expected_support = [
        (row[0], *sums) for row, sums in zip(rows, reference_support(expected))
    ]
    for threshold in token_alignment.BROADCAST_PAIRS, 0:
        monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", threshold)
        actual = with_link_support(aligned, count_links(aligned))
        assert_same_rows(
            actual.select("doc_id", "n_best", "count_sum"), expected_support
        )


def test_query_counts_and_digests_match_reference_alignment(spark, small_dir):
    rows = (
        corpus_database(small_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    alignments = [reference_alignment(text) for _, text in rows]
    expected = [
        (
            doc_id,
            *list(ref.values())[:4],
            *sums,
            ref["groups"] and hashlib.sha256(ref["groups"].encode()).hexdigest(),
        )
        for (doc_id, _), ref, sums in zip(
            rows, alignments, reference_support(alignments)
        )
    ]
    assert_same_rows(queries.token_alignment(spark, small_dir), expected)
