"""Document scoring with a context-mixing language model and a unigram baseline.

Each text is tokenized into ASCII-lowercased words followed by an end token. The baseline counts
these tokens. The model encodes them as bytes, with spaces between words and a line feed as the end
token. Byte windows repeat heavily in a corpus, so Spark first counts the distinct windows across
all training texts, and the bit-level computation runs once per distinct window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from halfstar.llm.batches import (
    GOLDEN_RATIO_64,
    PIECE_BYTES,
    Batches,
    split_batches,
    lengths_to_offsets,
    parent_indices,
    mix64,
    split_words,
    partial_value_counts,
)
from halfstar.llm.context_mixing import (
    DERIVATIVES_SHAPE,
    FAMILY_MASK,
    HISTORY_BYTES,
    N_COUNTERS,
    Counters,
    OnlineNewton,
    extract_bit_decisions,
    cost_in_bits,
    loss_derivatives,
)
from halfstar.sources.scratch import (
    materialize,
    materialize_with_totals,
    get_stored_row_count,
    tidy,
)

END_TOKEN = b"\n"

# Broadcast the most frequent short words (at most 9 MB). All other words are looked up with a join.
COMMON_WORDS = 1 << 17
COMMON_WORD_BYTES = 64

# Also broadcast the most frequent window families (at most 67 MB).
COMMON_WINDOWS = 1 << 21

WINDOWS_PER_SHARE = 1 << 15
WINDOWS_PER_CHUNK = 4096
CACHE_BITS = 22


@dataclass(frozen=True)
class LanguageModel:
    """Corpus statistics and fitted parameters returned by :func:`train_language_model`.

    Attributes:
        vocabulary: Every training ``word`` with its count ``n``.
        n_ends: The number of end tokens, one per training text.
        n_tokens: The total number of training tokens, including end tokens.
        n_types: The number of distinct training tokens.
        counters: Broadcast short-context counters and exact counts for the common window families.
        rare_windows: Each remaining training ``window`` with its count ``n``, or None if none remain.
        parameters: The gated mixer weights and the adaptive probability map.
    """

    vocabulary: DataFrame
    n_ends: int
    n_tokens: int
    n_types: int
    counters: Broadcast
    rare_windows: DataFrame | None
    parameters: np.ndarray


@tidy
def train_language_model(
    docs: DataFrame, passes: int = 2, batches: int = 4
) -> LanguageModel:
    """Train on the ``text`` of every row in ``docs``, including duplicate rows.

    The mixer is trained online for ``passes`` epochs of ``batches`` mini-batches, with one optimizer
    step per mini-batch. Tasks only sum derivatives, so the updates do not depend on the level of
    parallelism. With empty input, the model assigns a cost of eight bits to every byte.
    """
    texts = docs.select("text")
    vocabulary, word_totals = materialize_with_totals(
        _sum_partial_counts(
            texts.mapInArrow(_count_words, "word STRING, n BIGINT"), "word"
        ),
        words=F.sum("n"),
    )
    windows, end_totals = materialize_with_totals(
        _sum_partial_counts(
            texts.mapInArrow(_count_windows, "window BIGINT, n BIGINT"), "window"
        ),
        n=F.sum(when(col("window").bitwiseAND(0xFF) == END_TOKEN[0], col("n"))),
    )
    buckets = _assign_window_buckets(windows, get_stored_row_count(windows))
    common_windows, rare_windows = _split_windows(windows)
    counters = _build_counters(_fill_counters(buckets), common_windows.toArrow())
    counters = docs.sparkSession.sparkContext.broadcast(counters)

    optimizer = OnlineNewton()
    for step in range(passes * batches):
        batch = windows.filter(
            pmod(F.hash(_family_key()), lit(batches)) == step % batches
        )
        batch = _assign_window_buckets(batch, get_stored_row_count(windows) // batches)
        optimizer.step(_sum_derivatives(batch, counters, optimizer.parameters))
    n_ends = end_totals["n"] or 0
    n_tokens = (word_totals["words"] or 0) + n_ends
    n_types = word_totals["rows"] + (n_ends > 0)
    return LanguageModel(
        vocabulary,
        n_ends,
        n_tokens,
        n_types,
        counters,
        rare_windows,
        optimizer.parameters,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score ``docs``, returning one row per input row with its ``doc_id`` and:

    - ``score``, the model's log10 probability of the text, also expressed as ``bits_per_byte``;
    - ``n_tokens``, the token count, and ``n_known``, how many of those were seen in training;
    - ``base_score``, the log10 probability under a unigram model with add-one smoothing.

    Null or empty text is scored as just the end token, and long texts are not truncated. Rows are
    scored independently, even with null or duplicate ids. Other columns are ignored, and empty
    input returns an empty result.
    """
    common = docs.sparkSession.sparkContext.broadcast(
        _select_common_words(model.vocabulary)
    )
    scored = docs.select("doc_id", "text").mapInArrow(
        partial(
            _score_batches,
            common,
            model.counters,
            model.parameters,
            model.rare_windows is None,
        ),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes BIGINT, bits DOUBLE, "
        "n_words BIGINT, common_logs DOUBLE, rare ARRAY<STRING>, deferred ARRAY<BIGINT>",
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_logs"))
    )
    if model.rare_windows is not None:
        scored = scored.join(_score_deferred_windows(scored, model), "row", "left")
        scored = scored.withColumn(
            "bits", col("bits") + coalesce("deferred_bits", lit(0.0))
        )

    n_tokens = col("n_words") + 1
    n_unknown = F.size("rare") - coalesce("n_rare", lit(0)) + int(model.n_ends == 0)
    log_count_sum = (
        col("common_logs")
        + coalesce("rare_logs", lit(0.0))
        + math.log10(model.n_ends + 1)
    )
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (n_tokens - n_unknown).alias("n_known"),
        (
            log_count_sum - n_tokens * math.log10(model.n_tokens + model.n_types + 1)
        ).alias("base_score"),
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _sum_partial_counts(partial_counts: DataFrame, key: str) -> DataFrame:
    return partial_counts.groupBy(key).agg(F.sum("n").alias("n"))


def _select_common_words(vocabulary: DataFrame) -> pa.Table:
    """Select short words from the top frequency classes (four per doubling) that fit in ``COMMON_WORDS``."""
    short_words = vocabulary.filter(octet_length("word") <= COMMON_WORD_BYTES)
    return (
        short_words.filter(_in_top_frequency_classes(short_words, "n", COMMON_WORDS))
        .toArrow()
        .combine_chunks()
    )


def _in_top_frequency_classes(
    rows: DataFrame, frequency_col: str, limit: int
) -> Column:
    frequency_class = floor(4 * log2(frequency_col))
    sizes = sorted(rows.groupBy(frequency_class).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in sizes)
    return frequency_class.isin(
        [
            class_id
            for (class_id, _), total in zip(sizes, running_totals)
            if total <= limit
        ]
    )


def _family_key() -> Column:
    return col("window").bitwiseAND(FAMILY_MASK)


def _assign_window_buckets(windows: DataFrame, n_windows: int) -> DataFrame:
    n_buckets = max(1, math.ceil(n_windows / WINDOWS_PER_SHARE))
    return windows.withColumn("share", pmod(xxhash64(_family_key()), lit(n_buckets)))


def _split_windows(windows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split windows into the most frequent families that fit in ``COMMON_WINDOWS`` and the rest, if any."""
    if get_stored_row_count(windows) <= COMMON_WINDOWS:
        return windows, None
    with_frequency = materialize(
        windows.withColumn("use", avg("n").over(Window.partitionBy(_family_key())))
    )
    is_common = _in_top_frequency_classes(with_frequency, "use", COMMON_WINDOWS)
    return with_frequency.filter(is_common).drop("use"), materialize(
        with_frequency.filter(~is_common).drop("use")
    )


def _build_counters(
    short_context_counts: np.ndarray, window_counts: pa.Table
) -> Counters:
    return Counters.of(
        short_context_counts,
        window_counts["window"].to_numpy(),
        window_counts["n"].to_numpy(),
    )


def _score_deferred_windows(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """For each ``row``, sum the cost in bits of the windows whose families were not broadcast."""
    counters = model.counters
    parameters = model.parameters

    def score_bucket(bucket: pa.Table) -> pa.Table:
        windows = bucket["window"].to_numpy()[bucket["n"].to_numpy() == 0]
        costs = _costs(
            windows, _build_counters(counters.value.short, bucket), parameters
        )
        return pa.table({"window": windows, "cost": costs})

    deferred = scored.select("row", explode("deferred").alias("window"))
    # Add query windows with n = 0 to co-locate them with their families without changing the counts.
    query_windows = materialize(
        deferred.select("window").distinct().withColumn("n", lit(0).cast("long"))
    )
    n_windows = get_stored_row_count(query_windows) + get_stored_row_count(
        model.rare_windows
    )
    buckets = _assign_window_buckets(
        query_windows.unionByName(model.rare_windows), n_windows
    )
    costs = buckets.groupBy("share").applyInArrow(
        score_bucket, "window BIGINT, cost FLOAT"
    )
    return (
        deferred.join(costs, "window")
        .groupBy("row")
        .agg(F.sum("cost").alias("deferred_bits"))
    )


def _costs(
    windows: np.ndarray, counters: Counters, parameters: np.ndarray
) -> np.ndarray:
    costs = np.empty(len(windows), np.float32)
    for chunk in _chunk_slices(len(windows)):
        costs[chunk] = cost_in_bits(windows[chunk], counters, parameters)
    return costs


def _chunk_slices(n_windows: int) -> Iterator[slice]:
    return (
        slice(start, start + WINDOWS_PER_CHUNK)
        for start in range(0, n_windows, WINDOWS_PER_CHUNK)
    )


def _fill_counters(buckets: DataFrame) -> np.ndarray:
    def count_bits(bucket: pa.Table) -> pa.Table:
        bits = extract_bit_decisions(bucket["window"].to_numpy())
        cells = 2 * bits.slots + bits.outcome.astype(np.int32)
        counts = np.tile(np.repeat(bucket["n"].to_numpy(), 8), len(cells))
        groups = pa.table({"cell": cells.ravel(), "n": counts}).group_by(
            "cell", use_threads=False
        )
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    partial_counts = buckets.groupBy("share").applyInArrow(
        count_bits, "cell INT, n BIGINT"
    )
    totals = (
        _sum_partial_counts(partial_counts, "cell")
        .select("cell", col("n").cast("float"))
        .toArrow()
    )
    counters = np.zeros(2 * N_COUNTERS, np.float32)
    counters[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counters.reshape(-1, 2)


def _sum_derivatives(
    buckets: DataFrame, counters: Broadcast, parameters: np.ndarray
) -> np.ndarray:
    def compute_derivatives(bucket: pa.Table) -> pa.Table:
        windows = bucket["window"].to_numpy()
        counts = bucket["n"].to_numpy()
        bucket_counters = _build_counters(counters.value.short, bucket)
        sums = sum(
            loss_derivatives(windows[chunk], counts[chunk], bucket_counters, parameters)
            for chunk in _chunk_slices(len(windows))
        )
        cells = np.flatnonzero(sums)
        return pa.table({"cell": cells, "n": sums.take(cells)})

    totals = _sum_partial_counts(
        buckets.groupBy("share").applyInArrow(
            compute_derivatives, "cell BIGINT, n DOUBLE"
        ),
        "cell",
    ).toArrow()
    derivatives = np.zeros(DERIVATIVES_SHAPE)
    derivatives.put(totals["cell"].to_numpy(), totals["n"].to_numpy())
    return derivatives


def _tokenize(piece: pa.RecordBatch) -> pa.ListArray:
    return split_words(pc.ascii_lower(piece["text"]))


def _iter_window_blocks(words: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of byte windows along with the row index of each window's text."""
    texts = pc.binary_join(words, pa.scalar(" ", words.type.value_type))
    texts = texts.cast(pa.large_binary()).to_pylist()
    padding = END_TOKEN * HISTORY_BYTES
    stream = b"".join(part for text in texts for part in (padding, text, END_TOKEN))
    # Read eight bytes at each offset. Windows that end in padding get row index -1 and are skipped.
    all_windows = np.ndarray(len(stream), ">u8", stream + bytes(7), strides=(1,))
    lengths = np.array([(len(text) + 1, HISTORY_BYTES) for text in texts]).ravel()
    labels = np.array(
        [(row_index, -1) for row_index in range(len(texts))], np.int32
    ).ravel()
    row_indices = np.repeat(labels, lengths)
    for start in range(0, len(row_indices), PIECE_BYTES):
        block = slice(start, start + PIECE_BYTES)
        is_valid = row_indices[block] >= 0
        windows = all_windows[block] >> np.uint64(8 * (7 - HISTORY_BYTES))
        yield windows[is_valid].view(np.int64), row_indices[block][is_valid]


def _count_words(batches: Batches) -> Batches:
    return partial_value_counts(
        "word", (_tokenize(batch).flatten() for batch in split_batches(batches))
    )


def _count_windows(batches: Batches) -> Batches:
    blocks = (
        block
        for batch in split_batches(batches)
        for block, _ in _iter_window_blocks(_tokenize(batch))
    )
    return partial_value_counts("window", map(pa.array, blocks))


class _CostCache:
    """A fixed-size, direct-mapped cache of window costs, local to one task.

    If ``complete`` is false, windows whose family is missing from the counters get a cost of NaN.
    """

    def __init__(
        self, counters: Counters, parameters: np.ndarray, complete: bool
    ) -> None:
        self._counters = counters
        self._parameters = parameters
        self._complete = complete
        self._keys = np.zeros(1 << CACHE_BITS, np.int64)
        self._costs = np.zeros(1 << CACHE_BITS, np.float32)

    def costs(self, windows: np.ndarray) -> np.ndarray:
        slots = (
            (windows.view(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(64 - CACHE_BITS)
        ).view(np.int64)
        costs = self._costs.take(slots)
        misses = np.flatnonzero(self._keys.take(slots) != ~windows)
        if len(misses):
            encoded_misses = pc.dictionary_encode(pa.array(windows[misses]))
            costs[misses] = self._evaluate(encoded_misses.dictionary.to_numpy())[
                encoded_misses.indices.to_numpy()
            ]
            self._keys[slots[misses]], self._costs[slots[misses]] = (
                ~windows[misses],
                costs[misses],
            )
        return costs

    def _evaluate(self, windows: np.ndarray) -> np.ndarray:
        # Sort the windows to improve the memory locality of counter lookups.
        indices = np.argsort(windows)
        if not self._complete:
            indices = indices[self._counters.has_family(windows[indices])]
        costs = np.full(len(windows), np.nan, np.float32)
        costs[indices] = _costs(windows[indices], self._counters, self._parameters)
        return costs


def _score_batches(
    common: Broadcast,
    counters: Broadcast,
    parameters: np.ndarray,
    complete: bool,
    batches: Batches,
) -> Batches:
    cache = _CostCache(counters.value, parameters, complete)
    log_counts = np.append(np.log10(common.value["n"].to_numpy() + 1), 0.0)
    for batch in split_batches(batches):
        words, n_rows = _tokenize(batch), batch.num_rows
        n_bytes = np.zeros(n_rows, np.int64)
        bits = np.zeros(n_rows)
        deferred = []
        n_deferred = np.zeros(n_rows, np.int64)
        for windows, row_indices in _iter_window_blocks(words):
            costs = cache.costs(windows)
            deferred_indices = np.flatnonzero(np.isnan(costs))
            costs[deferred_indices] = 0
            deferred.append(windows[deferred_indices])
            n_deferred += np.bincount(row_indices[deferred_indices], minlength=n_rows)
            n_bytes += np.bincount(row_indices, minlength=n_rows)
            bits += np.bincount(row_indices, costs, n_rows)

        row_indices = parent_indices(words)
        tokens = words.flatten()
        vocab_indices = (
            pc.index_in(tokens, common.value["word"]).fill_null(-1).to_numpy()
        )
        common_logs = np.bincount(
            row_indices, log_counts[vocab_indices], n_rows
        ).astype(np.float64)
        n_rare = np.bincount(row_indices[vocab_indices < 0], minlength=n_rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "bits": bits,
                "n_words": np.diff(words.offsets).astype(np.int64),
                "common_logs": common_logs,
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare), tokens.filter(vocab_indices < 0)
                ),
                "deferred": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_deferred), np.concatenate(deferred)
                ),
            }
        )
