import math
import random
import string
from collections import Counter

import numpy as np
import zstandard

from halfstar.llm.compression_bands import assess_quality
from halfstar.llm.queries import quality_rules
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows


def noise(n_words: int, seed: int) -> str:
    """Generate intentionally meaningless test text from random characters."""
    rng = random.Random(seed)
    alphabet = string.ascii_letters + string.digits + string.punctuation
    return " ".join("".join(rng.choices(alphabet, k=12)) for _ in range(n_words))


def base_measures(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_reference_implementation(spark):
    unique_words = " ".join(f"u{i}" for i in range(30))
    rows = [
        (1, "a b c\na b c\n \n \na b c \n<#> a b"),
        (2, "x y"),
        (3, "z x y z"),
        (4, f"{'r ' * 30}{unique_words}"),
        (5, f"{'r ' * 31}{unique_words}"),
        *make_edge_case_rows(),
    ]
    quality_df = assess_quality(documents(spark, rows))
    assert_same_rows(
        quality_df.select(quality_df.columns[:7]),
        [(r[0], *base_measures(r[1])) for r in rows],
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_rejects_compression_ratio_outliers_per_length_bucket(spark):
    syllables = (
        "th he in er an re on at en ing tion ou st ble ly wh sh ea or es qu ck mp vi"
    )
    clean_texts = [
        generate_text(n, seed, syllables) for n in (60, 300, 2000) for seed in range(25)
    ]
    boilerplate = " ".join(f"made-up-catalogue-entry-number-{i}" for i in range(150))
    outlier_reasons = {
        boilerplate: "repetitive",
        noise(150, seed=0): "incompressible",
        f"{noise(350, seed=1)} {boilerplate}": "odd chunks",
    }
    # Duplicates of one outlier outnumber clean texts of its length but must not shift the thresholds.
    texts = [*clean_texts, *outlier_reasons, *[noise(150, seed=0)] * 60]
    quality_df = assess_quality(documents(spark, enumerate(texts))).select(
        "doc_id", "kept", "reason"
    )
    assert_same_rows(
        quality_df,
        [
            (i, text not in outlier_reasons, outlier_reasons.get(text))
            for i, text in enumerate(texts)
        ],
    )


def test_keeps_documents_labelled_high_quality(spark, medium_dir):
    high_quality_df = spark.read.parquet(f"{medium_dir}/labels.parquet").filter(
        "quality = 1"
    )
    quality_df = (
        quality_rules(spark, medium_dir)
        .join(high_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert quality_df.selectExpr("avg(int(kept))").first()[0] >= 0.99


def test_rejects_most_low_quality_documents_that_pass_base_rules(spark, large_dir):
    quality_df = quality_rules(spark, large_dir).join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        quality_df.filter("NOT base_failed")
        .selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[0] <= 0.3 and retention_rates[1] >= 0.97


def test_document_level_reasons_match_weighted_quartile_reference(spark):
    syllables = "th he in er an re on at en ing tion ou st ble ly wh sh ea or es qu ck mp vi".split()
    vocab_sizes = [24] * 30 + [3, 5, 8, 10, 12, 14, 16, 18]
    texts = [
        generate_text(n, 100 * n + i, " ".join(syllables[:size]))
        for n in (55, 80, 120)
        for i, size in enumerate(vocab_sizes)
    ]
    texts += [
        f"{generate_text(60, n, ' '.join(syllables))} {noise(n, n)}"
        for n in range(1, 40, 4)
    ]
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    ratios = [
        len(compress(text.encode())) / len(text) / (0.38 + 5 / len(text) ** 0.5)
        for text in texts
    ]
    length_buckets = np.array([int(2 * math.log2(len(text))) for text in texts])
    prior_ratios = np.arange(851, 1151) / 1000

    def get_rejection_reason(ratio: float, bucket: int) -> str | None:
        neighbor_weights = np.where(
            length_buckets == bucket, 0, 0.5 ** abs(length_buckets - bucket)
        )
        weights = [
            *(
                (length_buckets == bucket)
                + neighbor_weights * min(1, 20 / neighbor_weights.sum())
            ),
            *[10 / len(prior_ratios)] * len(prior_ratios),
        ]
        values = [*np.round(ratios, 3), *prior_ratios]
        q1, q3 = np.quantile(
            values, [0.25, 0.75], weights=weights, method="inverted_cdf"
        )
        iqr = max(q3 - q1, 0.03)
        return (
            "repetitive"
            if ratio < q1 - 1.5 * iqr
            else "incompressible" if ratio > q3 + 3 * iqr else None
        )

    expected = list(enumerate(map(get_rejection_reason, ratios, length_buckets)))
    assert max(map(len, texts)) < 1024 and {None, "repetitive"} <= {
        reason for _, reason in expected
    }
    assert_same_rows(
        assess_quality(documents(spark, enumerate(texts))).select("doc_id", "reason"),
        expected,
    )
