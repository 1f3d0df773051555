import math
import random
from collections import Counter

import numpy as np
import pytest

from halfstar.llm.language_id import (
    _find_sample_cutoffs,
    fit_languages,
    identify_languages,
)
from halfstar.llm.queries import language_id, read_documents
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df

# Synthetic languages. The last is written in two scripts.
SYLLABLES = [
    ("en", "th he in er an re on at en ing tion ou"),
    ("de", "sch ung keit ge ver ei ü ß ach lich tz pf"),
    ("sr", "ić ja ko vo dra mi sla že nje bo"),
    ("sr", "ић ја ко во дра ми сла же ње бо"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_text(80, i, syllables), lang)
        for lang, syllables in SYLLABLES
        for i in range(30)
    ]
    return fit_languages(
        documents(spark, [*rows, *make_edge_case_rows()]), texts_per_language=40
    )


def predict_languages(spark, model, rows):
    predictions = identify_languages(documents(spark, rows), model)
    assert predictions.filter("NOT language.score BETWEEN 0 AND 1").isEmpty()
    return predictions.select("doc_id", "language.lang", "language.rejected")


def hashed_ngram_counts(text: str) -> np.ndarray:
    """Count character n-grams of length 1 to 3 into hash buckets, one n-gram at a time."""
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    padded = f" {' '.join(words)} "
    counts = np.zeros(1 << 16)
    ngrams = Counter(
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )
    for ngram, count in ngrams.items():
        hash_value = 0
        for char in ngram:
            hash_value = (hash_value + ord(char)) * 0x9E3779B1 % 2**32
        counts[hash_value >> 16] += count
    return counts


def l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def test_single_centroid_is_normalized_mean_of_tf_idf_vectors(spark):
    rows = [
        (None, generate_text(40, i, syllables), lang)
        for lang, syllables in SYLLABLES
        for i in range(6)
    ]
    fitted = fit_languages(documents(spark, rows), centroids_per_language=1)

    counts = np.array([hashed_ngram_counts(text) for _, text, _ in rows])
    idf = 1 + np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0)))
    assert fitted.languages == ["de", "en", "sr"]
    np.testing.assert_allclose(fitted.idf, idf, atol=1e-5)
    for language, centroid in zip(fitted.languages, fitted.centroids.T):
        vectors = [
            l2_normalize(tf * idf)
            for tf, (_, _, lang) in zip(counts, rows)
            if lang == language
        ]
        np.testing.assert_allclose(centroid, l2_normalize(sum(vectors)), atol=1e-5)


def test_predictions_match_dense_nearest_centroid_search(spark, model):
    alphabets = [syllables for _, syllables in SYLLABLES] + [
        "th sch ić ја",
        "κα λη th",
        "q x z 7 -",
    ]
    texts = [
        generate_text(n, n, syllables).title()
        for syllables in alphabets
        for n in (3, 30, 700)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        counts = hashed_ngram_counts(text)
        similarities = l2_normalize(counts * model.idf) @ model.centroids
        nearest, score, n = (
            similarities.argmax(),
            float(similarities.max()),
            counts.sum(),
        )
        distance = max(0.0, 1 - score / math.sqrt(n / (n + model.noise[nearest])))
        expected.append(
            (doc_id, model.languages[nearest], score, distance, distance > 0.5)
        )

    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    assert {rejected for *_, rejected in expected} == {True, False}
    assert_same_rows(
        predictions.select("doc_id", "language.*"), expected, tolerance=1e-4
    )


def test_classifies_unseen_texts_across_lengths_and_scripts(spark, model):
    cases = [
        (lang, generate_text(n, 500 + n, syllables).upper())
        for lang, syllables in SYLLABLES
        for n in (4, 60, 9000)
    ]
    predictions = predict_languages(
        spark, model, [(i, text) for i, (_, text) in enumerate(cases)]
    )
    assert_same_rows(
        predictions, [(i, lang, False) for i, (lang, _) in enumerate(cases)]
    )


def test_multi_script_language_has_a_centroid_per_script(spark, model):
    rows = [
        (i, generate_text(2000, 77, syllables))
        for i, (_, syllables) in enumerate(SYLLABLES[2:])
    ]
    scores = identify_languages(documents(spark, rows), model).select("language.score")
    assert all(score > 0.95 for (score,) in scores.collect())


def test_texts_far_from_every_centroid_are_rejected(spark, model):
    rows = [
        (1, generate_text(60, 0, "κα λη μέ ρα σου το")),
        (2, "12 345 !?"),
        (3, None),
        (4, ""),
    ]
    predictions = {
        doc_id: tuple(rest)
        for doc_id, *rest in predict_languages(spark, model, rows).collect()
    }
    assert predictions.pop(1) in {(lang, True) for lang, _ in SYLLABLES}
    assert set(predictions.values()) == {("und", True)}
    assert predict_languages(spark, model, make_edge_case_rows()).count() == len(
        make_edge_case_rows()
    )


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    rows = [(1, "some words"), (2, "42")]
    predictions = predict_languages(spark, fit_languages(documents(spark, rows)), rows)
    assert_same_rows(predictions, [(1, "und", False), (2, "und", True)])


def test_held_out_accuracy_is_high_with_no_false_rejections(spark, medium_dir):
    predictions = language_id(spark, medium_dir).join(
        read_documents(spark, medium_dir), "doc_id"
    )
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    accuracy, false_rejections = (
        predictions.join(labels, "doc_id", "left")
        .filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))", "count_if(rejected AND quality = 1)")
        .first()
    )
    assert accuracy >= 0.97 and false_rejections == 0


def test_sample_cutoffs_match_full_sort(spark):
    rng = random.Random(0)
    sample_keys = {
        lang: [rng.randrange(-(2**63), 2**63) for _ in range(n)]
        for lang, n in [("a", 5000), ("b", 7)]
    }
    sample_keys["c"] = [-(2**63), *range(300), 2**63 - 1]
    rows = [(lang, key) for lang, keys in sample_keys.items() for key in keys * 2]
    cutoffs = _find_sample_cutoffs(
        create_df(spark, "lang STRING, ticket BIGINT", rows), 200
    )
    assert_same_rows(
        cutoffs, [(lang, max(sorted(keys)[:200])) for lang, keys in sample_keys.items()]
    )


def test_similarity_ties_resolve_to_first_language(spark):
    tied_model = fit_languages(
        documents(spark, [(1, "ab", "y"), (2, "ab", "X"), (3, "ab", "z")])
    )
    assert_same_rows(
        predict_languages(spark, tied_model, [(1, "ab")]), [(1, "X", False)]
    )
