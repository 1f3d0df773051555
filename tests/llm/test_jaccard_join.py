import random
from itertools import combinations

import pytest

from halfstar.llm import jaccard_join
from halfstar.llm.jaccard_join import near_duplicates, without_near_duplicates
from tests.llm.corpora import (
    ascii_lower,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import NO_BROADCAST, assert_same_rows, settings


def make_numbered_text(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_near_threshold_rows() -> list[tuple]:
    """Build edited copies on both sides of the similarity threshold, plus a chain of overlapping windows."""
    rng, texts = random.Random(0), []
    for seed in range(6):
        original = generate_text(40 + 30 * seed, seed)
        positions = range(len(split_words(original)))
        texts += [
            replace_words(original, rng.sample(positions, rng.randint(1, 4)), f"x{i}")
            for i in range(25)
        ]
    texts += [
        make_numbered_text(start, start + 104, "chain") for start in range(0, 300, 10)
    ]
    texts += [
        make_numbered_text(0, 14),
        make_numbered_text(0, 12),
        make_numbered_text(0, 14, "v"),
        make_numbered_text(0, 11, "v"),
    ]
    texts += [
        "Few  WORDS",
        "few\twords\n",
        "few words more",
        "Éa",
        "éa",
        "b " * 5,
        "b " * 50,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = split_words(ascii_lower(text or ""))
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [get_shingles(row[1]) for row in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


@pytest.mark.parametrize("group_tokens", [300, 1 << 15])
def test_components_match_brute_force(spark, monkeypatch, group_tokens):
    monkeypatch.setattr(jaccard_join, "GROUP_TOKENS", group_tokens)
    rows = [
        *make_near_threshold_rows(),
        *make_edge_case_rows(),
        (9100, replace_words(make_edge_case_rows()[4][1], [5, 59_990])),
    ]
    with settings(spark, NO_BROADCAST):
        components = near_duplicates(documents(spark, rows))
        assert_same_rows(
            components.select("doc_id", "n_shingles", "component_id"),
            brute_force_jaccard_join(rows),
        )


@pytest.fixture
def sizes(monkeypatch) -> list[int]:
    """Force small groups and record the number of groups and candidate group pairs."""

    def find_links_spy(groups, threshold_pct):
        pairs = jaccard_join._find_candidate_pairs(
            jaccard_join._prune_group_members(groups, threshold_pct)
        )
        counts.extend([groups.count(), pairs.count()])
        return original_find_links(groups, threshold_pct)

    counts = []
    original_find_links = jaccard_join._find_links
    monkeypatch.setattr(jaccard_join, "_find_links", find_links_spy)
    monkeypatch.setattr(jaccard_join, "GROUP_TOKENS", 2560)
    return counts


def test_pages_sharing_a_template_produce_no_candidate_pairs(spark, sizes):
    rows = [
        (i, f"{make_numbered_text(0, 170)} {make_numbered_text(0, 30, f'page{i}-')}")
        for i in range(1000)
    ]
    components = near_duplicates(documents(spark, rows))

    assert components.filter("doc_id != component_id").isEmpty()
    n_groups, n_pairs = sizes
    assert n_groups >= 90 and n_pairs == 0


def test_large_duplicate_cluster_avoids_quadratic_group_comparisons(spark, sizes):
    original = generate_text(200, seed=0)
    rows = [(i, replace_words(original, [i % 200], f"x{i}")) for i in range(1000)]
    components = near_duplicates(documents(spark, rows))

    assert_same_rows(components.select("component_id").distinct(), [(0,)])
    n_groups, n_pairs = sizes
    assert n_groups >= 90 and n_pairs <= 5 * n_groups


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST])
def test_keeps_one_row_per_component(spark, limits):
    text = generate_text(100, seed=0)
    rows = [
        (None, text),
        (5, replace_words(text, [0])),
        (5, replace_words(text, [0])),
        (5, "other"),
        (6, text),
    ]
    docs = documents(spark, [*rows, (7, None), (7, None), (8, "")])
    components = near_duplicates(docs)
    with settings(spark, limits):
        deduplicated = without_near_duplicates(docs, components)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [rows[1], rows[3], (7, None), (7, None), (8, "")],
    )
