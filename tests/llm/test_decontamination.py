import random
import re

import pandas as pd
import pytest

from halfstar.llm import decontamination, definitions, queries
from halfstar.llm.decontamination import find_contamination, remove_contaminated_docs
from tests.llm.corpora import (
    corpus_database,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import NO_BROADCAST, assert_same_rows, create_df, settings

BENCHMARK_ITEMS = [
    (n, generate_text(n, seed=100 + n))
    for n in (5, 6, 9, 14, 19, 20, 35, 36, 67, 68, 150)
]
EDGE_CASE_ITEMS = [
    (200, None),
    (201, " ?! "),
    (202, "Two words"),
    (None, generate_text(30, seed=0)),
    BENCHMARK_ITEMS[3],
]


def make_benchmark_df(spark, items):
    return create_df(spark, "item_id BIGINT, text STRING", items)


def word_ngrams(text: str | None, n: int = 5) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def all_word_ngrams(text: str | None) -> set[tuple]:
    return set().union(*(word_ngrams(text, n) for n in range(1, 6)))


def make_contaminated_rows() -> list[tuple]:
    """Embed each benchmark item in other text: verbatim, reformatted, truncated, and with up to six edits."""
    rng = random.Random(0)
    texts = ["two WORDS", "more than two words", EDGE_CASE_ITEMS[3][1]]
    for n, item in BENCHMARK_ITEMS:
        words = split_words(item)
        passages = [item, ", ".join(words).upper(), " ".join(words[: n * 5 // 6])]
        passages += [
            replace_words(item, rng.sample(range(n), min(n, k % 6 + 1)))
            for k in range(12)
        ]
        texts += [
            item,
            *(
                f"{generate_text(40, n)} {passage} {generate_text(15, -n)}"
                for passage in passages
            ),
        ]
    return [
        *enumerate(texts),
        (9100, f"{generate_text(60_000, seed=1)} {BENCHMARK_ITEMS[3][1]}"),
    ] + [(3, BENCHMARK_ITEMS[0][1])]


@pytest.mark.parametrize("broadcast_hashes", [0, 1_000_000])
def test_contaminated_pairs_match_brute_force(spark, monkeypatch, broadcast_hashes):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", broadcast_hashes)
    rows = [*make_contaminated_rows(), *make_edge_case_rows()]
    items = [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS]
    expected = {
        (
            doc_id,
            item_id,
            len(item_ngrams),
            len(item_ngrams & doc_ngrams),
            len(item_ngrams & doc_ngrams) / len(item_ngrams),
        )
        for doc_id, doc_ngrams in [(row[0], all_word_ngrams(row[1])) for row in rows]
        for item_id, item_ngrams in [
            (item_id, word_ngrams(text)) for item_id, text in items
        ]
        if item_ngrams and 100 * len(item_ngrams & doc_ngrams) >= 80 * len(item_ngrams)
    }
    assert {(0, 202), (1, 202), (2, None), (9100, 14)} <= {row[:2] for row in expected}
    assert any(row[-1] < 0.82 for row in expected)

    with settings(spark, NO_BROADCAST):
        matches = find_contamination(
            documents(spark, rows), make_benchmark_df(spark, items)
        )
        assert_same_rows(matches.drop("doc"), expected)


def test_detects_items_shorter_than_a_shingle(spark, tmp_path):
    items = ["owl", "red fox", "a grey heron", "the last brown hare"]
    texts = [
        "Owl, red fox and a grey heron met the last brown hare",
        "fox red owls grey heron",
        "a red fox",
    ]
    pd.DataFrame({"item_id": [1, 2, 3, 4], "text": items}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    pd.DataFrame({"doc_id": [0, 1, 2], "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )

    expected = [(*pair, 1, 1, 1.0) for pair in [(0, 1), (0, 2), (0, 3), (0, 4), (2, 2)]]
    assert_same_rows(queries.decontamination(spark, str(tmp_path)), expected)
    sql_result = corpus_database(str(tmp_path)).sql(definitions.CONTAINED_ITEMS_SQL)
    assert_same_rows(sql_result.fetchall(), expected)


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_keeps_clean_rows_sharing_an_id_with_contaminated_rows(spark, items):
    contaminated_rows = [
        (9007, BENCHMARK_ITEMS[4][1], None, None),
        (None, BENCHMARK_ITEMS[5][1], None, None),
    ]
    docs = documents(spark, [*contaminated_rows, *make_edge_case_rows()])
    clean_docs = remove_contaminated_docs(
        docs, find_contamination(docs, make_benchmark_df(spark, items))
    )
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select(docs.columns[:4]),
        make_edge_case_rows() + ([] if items else contaminated_rows),
    )


def test_reports_every_item_when_a_document_contains_the_whole_benchmark(spark):
    items = [(n, generate_text(20, seed=n)) for n in range(2000)]
    docs = documents(spark, [(1, "\n".join(text for _, text in items))])
    matches = find_contamination(docs, make_benchmark_df(spark, items))
    assert_same_rows(
        matches.select("item_id", "containment"), [(n, 1.0) for n, _ in items]
    )


def test_common_word_item_is_reported_but_drops_no_documents(spark):
    docs = documents(spark, [(1, "in the woods"), (2, f"in {BENCHMARK_ITEMS[4][1]}")])
    matches = find_contamination(
        docs, make_benchmark_df(spark, [(0, "In."), BENCHMARK_ITEMS[4]])
    )
    assert matches.where("item_id = 0").count() == 2
    assert_same_rows(remove_contaminated_docs(docs, matches).select("doc_id"), [(1,)])
