"""Token alignment between two tokenizers, for transferring labels, logits or embeddings.

A text is split into *groups* at the token boundaries shared by tokenizers A and B. Two tokens are
*linked* if their byte ranges overlap. Counting links over a corpus gives the most frequent B token
for each A token.

Common tokenizers never merge a word with the following space or newline, so every word ends on a
group boundary. Each task therefore aligns the distinct words of a batch once and reuses the results
to build the alignment of each text.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from halfstar.llm.batches import (
    Batches,
    slice_by_size,
    lengths_to_offsets,
    parent_indices,
)
from halfstar.llm.diagonal_runs import align_ends
from halfstar.llm.tokenizer_files import UNICODE_SPACES, Tokenizer
from halfstar.operators.joins import join_lookup
from halfstar.sources.scratch import materialize, materialize_with_totals, tidy

FIELD_TYPES = {
    "a_ids": "ARRAY<INT>",
    "b_ids": "ARRAY<INT>",
    "a_sizes": "ARRAY<INT>",
    "b_sizes": "ARRAY<INT>",
    "groups": "STRING",
}
COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

# Chunk sizes for word deduplication, encoding and assembly. Larger values trade memory for speed.
WORD_LIST_BYTES = 10 << 20
ENCODE_CHUNK_BYTES = 100_000
ASSEMBLY_CHUNK_WORDS = 100_000

# The tokenizer's per-call overhead is as high as encoding a word, so words are concatenated.
WORDS_PER_CALL = 16

# Maximum number of id pair counts to broadcast (34 MB). Larger tables are joined instead.
BROADCAST_PAIRS = 2_000_000


def align_tokens(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    fields: Sequence[str] = tuple(FIELD_TYPES),
) -> DataFrame:
    """Encode each ``text``, prefixed with a space, with both tokenizers and align the tokens.

    Returns one row per input row: ``doc_id``; the counts ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; the distinct linked id ``pairs``, packed as A * 2 ** 32 + B, with their link counts
    in ``times``; and the requested ``fields``:

    - ``a_ids``, ``b_ids``: the token ids.
    - ``a_sizes``, ``b_sizes``: the number of tokens in each group.
    - ``groups``: the grouped ids as a string, in the form ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that does not round-trip exactly through both tokenizers, has no
    tokens: its counts are 0 and its other outputs are empty. Long texts are not truncated. Null and
    duplicate ids are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    columns = [f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"]
    columns += [f"{name} BIGINT" for name in COUNT_COLUMNS] + [
        "pairs ARRAY<BIGINT>",
        "times ARRAY<INT>",
    ]
    columns += [f"{name} {FIELD_TYPES[name]}" for name in fields]
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast((a, b))
    prefixed_text = when(col("text") != "", concat(lit(" "), "text")).otherwise("")
    texts = docs.select("doc_id", prefixed_text.cast("binary").alias("text"))
    return texts.mapInArrow(
        partial(_align_batches, broadcast_tokenizers, tuple(fields)), ", ".join(columns)
    )


@tidy
def count_links(aligned: DataFrame) -> DataFrame:
    """Count the rows (``n_docs``) containing each linked ``pair`` of ``a_id`` and ``b_id``, including
    duplicate rows. ``is_best`` flags the most frequent pair for each A id, including ties.
    """
    counts = aligned.select(explode("pairs").alias("pair")).groupBy("pair").count()
    counts = materialize(
        counts.selectExpr(
            "pair",
            "int(pair >> 32) AS a_id",
            "int(pair % 4294967296) AS b_id",
            "count AS n_docs",
        )
    )
    # Small enough to broadcast: at most one row per vocabulary id.
    max_counts = broadcast(counts.groupBy("a_id").agg(F.max("n_docs").alias("highest")))
    return counts.join(max_counts, "a_id").select(
        *counts.columns, expr("n_docs = highest AS is_best")
    )


@tidy
def with_link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` in materialized alignments with two sums over each row's links.

    ``n_best`` counts the links flagged ``is_best``, and ``count_sum`` sums ``n_docs`` over all links.
    ``counts`` may come from :func:`count_links` on another corpus; missing pairs contribute 0.
    """
    passthrough_cols = [
        name
        for name in aligned.columns
        if name not in ("pairs", "times", "n_best", "count_sum")
    ]
    counts, totals = materialize_with_totals(counts.select("pair", "n_docs", "is_best"))
    alignments = aligned.select(
        struct(*passthrough_cols).alias("kept"), "pairs", "times"
    )
    if totals["rows"] <= BROADCAST_PAIRS:
        broadcast_counts = aligned.sparkSession.sparkContext.broadcast(counts.toArrow())
        schema = f"{alignments.select('kept').schema.toDDL()}, n_best BIGINT, count_sum BIGINT"
        with_support = alignments.mapInArrow(
            partial(_sum_support, broadcast_counts), schema
        )
    else:
        alignments = materialize(
            alignments.withColumn("row", monotonically_increasing_id())
        )
        exploded = alignments.select("row", inline(arrays_zip("pairs", "times"))).toDF(
            "row", "pair", "times"
        )
        sums = (
            join_lookup(exploded, counts, "pair", how="inner")
            .groupBy("row")
            .agg(
                expr("sum(if(is_best, times, 0)) AS n_best"),
                expr("sum(times * n_docs) AS count_sum"),
            )
        )
        with_support = alignments.join(sums, "row", "left").fillna(
            0, ["n_best", "count_sum"]
        )
    return with_support.select("kept.*", "n_best", "count_sum")


def _align_batches(
    tokenizers: Broadcast, fields: tuple[str, ...], batches: Batches
) -> Batches:
    a, b = tokenizers.value
    split_words = a.keeps_words_apart and b.keeps_words_apart
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]), WORD_LIST_BYTES
        ):
            texts, words = _dictionary_encode_words(
                batch["text"][row_slice].cast(pa.large_binary()), split_words
            )
            aligned = _AlignedWords(words, a, b, WORDS_PER_CALL if split_words else 1)
            for chunk in slice_by_size(texts.value_lengths(), ASSEMBLY_CHUNK_WORDS):
                columns = aligned.assemble(texts[chunk], fields)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice][chunk], **columns}
                )


def _dictionary_encode_words(
    texts: pa.LargeBinaryArray, split_words: bool
) -> tuple[pa.ListArray, pa.Array]:
    """Return each text as a list of word indices, and the word dictionary. Words keep leading whitespace."""
    data, offsets = _get_bytes_and_offsets(texts)
    starts = np.zeros(len(data) + 1, bool)
    if split_words:
        starts[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & _is_visible(
            data
        )[:-1]
        starts[offsets[offsets > 0] - 1] = False
    starts[offsets] = True
    starts = np.flatnonzero(starts)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    words = pc.dictionary_encode(
        pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    )
    return (
        _build_list_array(starts.searchsorted(offsets), words.indices),
        words.dictionary,
    )


def _get_bytes_and_offsets(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their zero-based offsets."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask that is False at the last byte of each whitespace or control character."""
    visible = data > ord(" ")
    for lead_byte, spaces in groupby(UNICODE_SPACES, lambda space: space[0]):
        starts = np.flatnonzero(data == lead_byte)
        for space in spaces:
            ends = starts[starts + len(space) <= len(data)] + len(space) - 1
            matches = [data[ends - i] == byte for i, byte in enumerate(reversed(space))]
            visible[ends[np.all(matches, axis=0)]] = False
    return visible


class _AlignedWords:
    """Per-word tokens, groups and links for distinct words, aligned as one concatenated sequence."""

    def __init__(
        self, words: pa.Array, a: Tokenizer, b: Tokenizer, words_per_call: int
    ) -> None:
        data, offsets = _get_bytes_and_offsets(words)
        is_segment_end = ~_is_visible(data)[offsets[1:] - 1] | (
            np.arange(len(words))[::-1] % words_per_call == 0
        )
        encoded = [_encode(words, is_segment_end, tokenizer) for tokenizer in (a, b)]
        self._faithful = np.all(
            [ids.value_lengths().to_numpy() > 0 for ids in encoded], axis=0
        )
        a_ids, b_ids = (_clear_masked_lists(ids, ~self._faithful) for ids in encoded)
        links = align_ends(
            _token_end_offsets(a_ids.values, a), _token_end_offsets(b_ids.values, b)
        )

        a_bounds, b_bounds = (
            np.append(0, indices[links.closes_group] + 1)
            for indices in (links.a, links.b)
        )
        group_offsets = a_bounds.searchsorted(a_ids.offsets)
        id_strings = [
            pc.binary_join(_build_list_array(bounds, ids.values.cast(pa.string())), ",")
            for bounds, ids in ((a_bounds, a_ids), (b_bounds, b_ids))
        ]
        self._fields = {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "a_sizes": _build_list_array(
                group_offsets, np.diff(a_bounds).astype(np.int32)
            ),
            "b_sizes": _build_list_array(
                group_offsets, np.diff(b_bounds).astype(np.int32)
            ),
            "groups": pc.binary_join(
                _build_list_array(
                    group_offsets, pc.binary_join_element_wise(*id_strings, "|")
                ),
                ";",
            ),
        }
        linked_a = a_ids.values.to_numpy()[links.a]
        linked_b = b_ids.values.to_numpy()[links.b]
        self._pairs, pair_indices = np.unique(
            linked_a.astype(np.int64) << 32 | linked_b, return_inverse=True
        )
        self._links = _build_list_array(
            links.a.searchsorted(a_ids.offsets), pair_indices
        )
        self._counts = np.diff(
            [a_ids.offsets, b_ids.offsets, group_offsets, self._links.offsets]
        )

    def assemble(
        self, texts: pa.ListArray, fields: Sequence[str]
    ) -> dict[str, pa.Array | np.ndarray]:
        """Build the :func:`align_tokens` output columns for texts given as lists of word indices."""
        is_invalid = np.zeros(len(texts), bool)
        is_invalid[parent_indices(texts)[~self._faithful[texts.flatten()]]] = True
        texts = _clear_masked_lists(texts, is_invalid)
        word_indices = texts.values
        offsets = texts.offsets.to_numpy()

        def concat_per_text(word_values: pa.Array) -> pa.Array:
            parts = word_values.take(word_indices)
            if pa.types.is_string(parts.type):
                return pc.binary_join(_build_list_array(offsets, parts), ";")
            return _build_list_array(parts.offsets.to_numpy()[offsets], parts.values)

        links = concat_per_text(self._links)
        text_pair_keys, link_counts = np.unique(
            parent_indices(links) << 32 | links.values.to_numpy(), return_counts=True
        )
        pair_offsets = text_pair_keys.searchsorted(np.arange(len(texts) + 1) << 32)
        totals = (
            np.diff(np.append(0, counts[word_indices].cumsum())[offsets])
            for counts in self._counts
        )
        return {
            **dict(zip(COUNT_COLUMNS, totals)),
            "pairs": _build_list_array(
                pair_offsets, self._pairs[text_pair_keys & 0xFFFFFFFF]
            ),
            "times": _build_list_array(pair_offsets, link_counts.astype(np.int32)),
            **{name: concat_per_text(self._fields[name]) for name in fields},
        }


def _encode(
    words: pa.Array, is_segment_end: np.ndarray, tokenizer: Tokenizer
) -> pa.ListArray:
    """Return each word's token ids, or an empty list if they do not decode back to the word."""
    offsets = np.append(0, np.flatnonzero(is_segment_end) + 1)
    separator = pa.scalar(b"", pa.large_binary())
    segments = pc.binary_join(_build_list_array(offsets, words), separator)
    lengths = []
    parts = [np.empty(0, np.int32)]
    for chunk in slice_by_size(pc.binary_length(segments), ENCODE_CHUNK_BYTES):
        encoded = tokenizer.encode(
            [text.decode(errors="replace") for text in segments[chunk].to_pylist()]
        )
        lengths += map(len, encoded)
        parts.append(np.fromiter(chain.from_iterable(encoded), np.int32))
    ids = _build_list_array(lengths_to_offsets(lengths), np.concatenate(parts))
    decoded = pc.binary_join(
        _build_list_array(
            lengths_to_offsets(lengths), tokenizer.token_bytes.take(ids.values)
        ),
        separator,
    )
    is_mismatch = pc.not_equal(decoded, segments).to_numpy(zero_copy_only=False)
    in_failed_segment = is_mismatch.repeat(np.diff(offsets))
    if (in_failed_segment & ~is_segment_end).any():
        return _encode(words, is_segment_end | in_failed_segment, tokenizer)
    ids = _clear_masked_lists(ids, is_mismatch).values
    word_ends = (pc.binary_length(words).to_numpy() * ~in_failed_segment).cumsum()
    return _build_list_array(
        _token_end_offsets(ids, tokenizer).searchsorted(
            np.append(0, word_ends), "right"
        ),
        ids,
    )


def _token_end_offsets(ids: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    return pc.binary_length(tokenizer.token_bytes).take(ids).to_numpy().cumsum()


def _sum_support(counts: Broadcast, batches: Batches) -> Batches:
    pairs = counts.value["pair"].combine_chunks()
    weights = {"n_best": counts.value["is_best"], "count_sum": counts.value["n_docs"]}
    weights = {
        name: np.append(column.to_numpy(), 0).astype(np.int64)
        for name, column in weights.items()
    }
    for batch in batches:
        for row_slice in slice_by_size(
            batch["pairs"].value_lengths(), max(len(pairs), 1 << 20)
        ):
            row_pairs, link_counts = (
                batch["pairs"][row_slice],
                batch["times"][row_slice].flatten().to_numpy(),
            )
            pair_indices = (
                pc.index_in(row_pairs.flatten(), pairs).fill_null(-1).to_numpy()
            )
            offsets = lengths_to_offsets(row_pairs.value_lengths())
            sums = {
                name: np.diff(
                    np.append(0, (weight[pair_indices] * link_counts).cumsum())[offsets]
                )
                for name, weight in weights.items()
            }
            yield pa.record_batch({"kept": batch["kept"][row_slice], **sums})


def _build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _clear_masked_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Empty the lists where ``mask`` is True and rebase the offsets to 0."""
    lengths = lists.value_lengths().to_numpy()
    return _build_list_array(
        lengths_to_offsets(np.where(mask, 0, lengths)),
        lists.flatten().filter(~mask.repeat(lengths)),
    )
