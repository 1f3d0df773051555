"""Quality filters that reject documents with outlier compression ratios.

Prose of a given length has a narrow range of compression ratios. Repetitive text falls below that
range and noise falls above it. The same check is applied to fixed-size chunks to detect low-quality
sections whose ratios cancel out at the document level.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    greatest,
    least,
    lit,
    log2,
    min_by,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from halfstar.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    split_batches,
    parent_indices,
    split_words,
)
from halfstar.llm.expressions import text_or_empty
from halfstar.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
ZSTD_LEVEL = 3
BANDS_PER_DOUBLING = 2
N_BANDS = 32 * BANDS_PER_DOUBLING

# The histogram bin width is 1/1000 of the expected prose ratio. Typical prose varies by about 15%.
RATIO_STEPS = 1000
PROSE_SPREAD = 0.15

_METRICS_SCHEMA = (
    "min_hash BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, n_bytes BIGINT, packed BIGINT, packed_chunks ARRAY<INT>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Attributes:
        min_words: Minimum word count required to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams allowed by the base rules.
        reach_down: Distance of the lower limit below the first quartile of the ratios in a length
            band, in interquartile ranges (IQRs). Text below the limit is rejected as repetitive.
        reach_up: Distance of the upper limit above the third quartile, in IQRs. Text above the limit
            is rejected as incompressible.
        chunk_reach: IQR multiplier for both the lower and upper chunk limits.
        min_spread: Minimum IQR, as a fraction of the expected prose ratio.
        chunk_bytes: Chunk size. The last chunk is aligned to the end of the text, so it may overlap.
        max_odd_chunk_percent: Maximum percentage of a document's chunks that may be outliers.
        borrowed_texts: Smoothing strength, in documents. Each length band gets up to this many
            pseudo-counts from other bands, plus half this number from a prose prior, so that sparse
            bands also have reliable limits.
        max_drift: Maximum factor by which a limit may differ from the expected prose ratio. Prevents
            low-quality text from becoming the baseline in a length band that it dominates.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach_down: float = 1.5
    reach_up: float = 3.0
    chunk_reach: float = 3.0
    min_spread: float = 0.03
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 34
    borrowed_texts: int = 20
    max_drift: float = 1.8


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and check each document against its length band's compression limits.

    Limits adapt to the corpus: they are derived from the quartiles of similar-length documents that
    pass the base rules, with duplicates and near-duplicates counted once. Writing systems that
    compress very differently from the rest of the corpus should be assessed separately.

    Returns one row per input row: ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``; ``base_failed``; ``kept``; the rejection ``reason``, if
    any; and the document-level ``ratio``, ``n_chunks`` and ``n_odd_chunks``.

    Null or empty text has zero counts and a null ratio, and fails the base rules. Long text is not
    truncated. Null and duplicate IDs are preserved, and identical texts get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_METRICS_SCHEMA}"
    )
    n_words, ratio = col("n_words"), col("ratio")
    metrics = materialize(
        texts.mapInArrow(partial(_compute_text_metrics, rules.chunk_bytes), schema)
    )
    metrics = metrics.withColumns(
        {
            "base_failed": (n_words < rules.min_words)
            | (100 * col("n_repeat_words") > rules.max_repeat_percent * n_words),
            "ratio": try_divide("packed", "n_bytes"),
        }
    )
    min_ratio, max_ratio, min_chunk_size, max_chunk_size = _fit_limits(
        metrics.filter(~col("base_failed")), rules
    )

    relative_ratio = ratio / _expected_prose_ratio(col("n_bytes"))
    outlier_chunks = F.filter(
        "packed_chunks", lambda size: ~size.between(min_chunk_size, max_chunk_size)
    )
    n_chunks = F.size("packed_chunks").cast("long")
    n_outliers = F.size(outlier_chunks).cast("long")
    reason = (
        when(col("base_failed"), "base")
        .when(relative_ratio < min_ratio, "repetitive")
        .when(relative_ratio > max_ratio, "incompressible")
        .when(100 * n_outliers > rules.max_odd_chunk_percent * n_chunks, "odd chunks")
    )
    return metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "ratio",
        n_chunks.alias("n_chunks"),
        n_outliers.alias("n_odd_chunks"),
    )


def compute_band_limits(
    counts: np.ndarray, lower_factor: float, upper_factor: float, rules: QualityRules
) -> np.ndarray:
    """Compute each band's IQR-based limits on the relative ratio from its histogram ``counts``."""
    ratios = np.arange(counts.shape[1]) / RATIO_STEPS
    bands = np.arange(len(counts))
    neighbor_weights = 0.5 ** np.abs(bands[:, None] - bands) * (bands[:, None] != bands)
    pseudo_counts = neighbor_weights @ counts
    pseudo_counts *= rules.borrowed_texts / np.maximum(
        pseudo_counts.sum(axis=1, keepdims=True), rules.borrowed_texts
    )
    prose_mask = np.abs(ratios - 1) <= PROSE_SPREAD
    cum_counts = (
        counts
        + pseudo_counts
        + prose_mask * rules.borrowed_texts / 2 / prose_mask.sum()
    ).cumsum(axis=1)
    q1, q3 = (
        ratios[np.argmax(cum_counts >= quantile * cum_counts[:, -1:], axis=1)]
        for quantile in (0.25, 0.75)
    )
    iqr = np.maximum(q3 - q1, rules.min_spread)
    return np.clip(
        [q1 - lower_factor * iqr, q3 + upper_factor * iqr],
        1 / rules.max_drift,
        rules.max_drift,
    )


def _expected_prose_ratio(n_bytes: Column) -> Column:
    """Estimate the Zstandard compression ratio of alphabetic prose: 0.7 at 256 bytes, 0.45 at 6 KB."""
    return 0.38 + 5.0 / sqrt(greatest(n_bytes, lit(1)))


def _fit_limits(metrics: DataFrame, rules: QualityRules) -> list[Column]:
    """Return each row's min and max ratio relative to prose, and min and max compressed chunk size.

    Only histograms are collected to the driver: at most ``(N_BANDS + 1) * (2 * RATIO_STEPS + 1)`` cells.
    """

    def to_ratio_bin(compressed_size: Column, n_bytes: Column) -> Column:
        return least(
            F.round(
                RATIO_STEPS * compressed_size / n_bytes / _expected_prose_ratio(n_bytes)
            ),
            lit(2 * RATIO_STEPS),
        ).cast("int")

    n_bytes = col("n_bytes")
    chunk_bytes = lit(rules.chunk_bytes)
    band = (BANDS_PER_DOUBLING * log2(greatest(n_bytes, lit(1)))).cast("int")
    sizes = struct("n_bytes", "packed", "packed_chunks")
    deduplicated = (
        metrics.filter(n_bytes > 0)
        .groupBy("min_hash")
        .agg(min_by(sizes, xxhash64(sizes)).alias("one"))
    )
    cells = array_append(
        transform(
            "packed_chunks",
            lambda size: array(lit(N_BANDS), to_ratio_bin(size, chunk_bytes)),
        ),
        array(band, to_ratio_bin(col("packed"), n_bytes)),
    )
    counts = np.zeros((N_BANDS + 1, 2 * RATIO_STEPS + 1))
    for cell, n in (
        deduplicated.select("one.*")
        .select(explode(cells))
        .groupBy("col")
        .count()
        .collect()
    ):
        counts[*cell] = n
    doc_limits = compute_band_limits(
        counts[:-1], rules.reach_down, rules.reach_up, rules
    ).tolist()
    chunk_limits = compute_band_limits(
        counts[-1:], rules.chunk_reach, rules.chunk_reach, rules
    ).tolist()
    expected_chunk_size = _expected_prose_ratio(chunk_bytes) * chunk_bytes
    return [lit(limits)[band] for limits in doc_limits] + [
        limit * expected_chunk_size for (limit,) in chunk_limits
    ]


def _min_hash(raw: bytes) -> int:
    """Return the MinHash over 32-byte shingles, which a text shares with most of its near-duplicates."""
    words = np.ndarray(len(raw) + 25, "<u8", raw + bytes(32), strides=(1,)).copy()
    hashes = np.zeros(max(len(raw) - 31, 1), np.uint64)
    for offset in range(0, 32, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes.view(np.int64).min()


def _compute_text_metrics(chunk_bytes: int, batches: Batches) -> Batches:
    compress = zstandard.ZstdCompressor(
        level=ZSTD_LEVEL, write_content_size=False
    ).compress

    def get_compressed_chunk_sizes(raw: bytes) -> list[int]:
        last_start = len(raw) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        return [len(compress(raw[start : start + chunk_bytes])) for start in starts]

    def to_int64_array(values: Iterable[int]) -> np.ndarray:
        return np.fromiter(values, np.int64)

    for batch in split_batches(batches):
        raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
        words = split_words(batch["text"])
        doc_indices = parent_indices(words)
        tokens = words.flatten()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "min_hash": to_int64_array(map(_min_hash, raw_texts)),
                "n_words": to_int64_array(np.diff(words.offsets)),
                "word_chars": to_int64_array(
                    np.bincount(doc_indices, pc.utf8_length(tokens), len(raw_texts))
                ),
                "n_symbols": to_int64_array(
                    len(raw) - len(raw.translate(None, SYMBOLS)) for raw in raw_texts
                ),
                "n_dup_lines": to_int64_array(map(_count_duplicate_lines, raw_texts)),
                "n_repeat_words": np.bincount(
                    doc_indices[_repeated_trigram_mask(doc_indices, tokens)],
                    minlength=len(raw_texts),
                ),
                "n_bytes": to_int64_array(map(len, raw_texts)),
                "packed": to_int64_array(len(compress(raw)) for raw in raw_texts),
                "packed_chunks": pa.array(
                    map(get_compressed_chunk_sizes, raw_texts), pa.list_(pa.int32())
                ),
            }
        )


def _count_duplicate_lines(raw: bytes) -> int:
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_trigram_mask(doc_indices: np.ndarray, tokens: pa.Array) -> np.ndarray:
    """Return a mask of the tokens in trigrams that occur more than once in the same document."""

    def dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
        return (
            pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)
        )

    token_ids = dictionary_encode(tokens)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    ngram_ids = doc_indices[starts]
    # An n-gram can only repeat if its prefix does, so prune the candidates after each token.
    for offset in range(3):
        ngram_ids = dictionary_encode(ngram_ids << 32 | token_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(tokens), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
