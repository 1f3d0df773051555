from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from halfstar.llm import curriculum
from halfstar.llm.curriculum import (
    assign_schedules_round_robin,
    order_for_training,
    plan_mix,
)
from halfstar.llm.queries import standard_mix
from tests.llm.corpora import documents, make_edge_case_rows, split_words
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    create_df,
    physical_plan,
    settings,
)

SCHEDULE_SCHEMA = "source STRING, schedule ARRAY<DOUBLE>"


def make_corpus_rows(doc_counts: dict[str | None, int]) -> list[tuple]:
    """Build the given number of ten-word documents for each source."""
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    return [(i, f"word{i} " * 10, None, source) for i, source in enumerate(sources)]


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, make_corpus_rows({"b": 1, None: 2, "😀": 1, "Z": 1, "￿": 1})
    )
    assignments = assign_schedules_round_robin(docs, [[5], [2], [1, 3]])
    expected = {"Z": [5.0], "b": [2.0], "￿": [1.0, 3.0], "😀": [5.0], None: [2.0]}
    assert dict(assignments.collect()) == expected


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # 1,500 words at 5:2:1. Source a hits its cap first, then b after taking its share of a's excess.
    mix = standard_mix(
        documents(spark, make_corpus_rows({"a": 5, "b": 20, None: 75}))
    ).documents
    totals = mix.groupBy("source", "source_size", "target").sum("taken")
    assert_same_rows(
        totals,
        [("a", 50, 100.0, 100), ("b", 200, 400.0, 400), (None, 750, 1000.0, 1000)],
    )


def test_each_training_quarter_follows_the_schedules(spark, monkeypatch):
    monkeypatch.setattr(curriculum, "MIN_RANGE_WORDS", 1)
    docs = documents(
        spark, make_corpus_rows({"early": 400, "late": 400, "muted": 5, "unlisted": 5})
    )
    schedules = [("early", [4, 0]), ("late", [0, 2, 4]), ("muted", [0])]
    mix = plan_mix(docs, create_df(spark, SCHEDULE_SCHEMA, schedules), volume=800 / 810)
    with settings(spark, NO_BROADCAST):
        ordered = order_for_training(docs, mix)
        assert "cast(doc#" not in physical_plan(
            ordered
        ), "a cast key shuffles the texts once more"
        sources, partition_ids = zip(
            *ordered.selectExpr("source", "spark_partition_id()").collect()
        )

    assert Counter(partition_ids) == dict.fromkeys(range(8), 100)
    assert Counter(sources) == {"early": 400, "late": 400}
    late_per_quarter = [
        sources[start : start + 200].count("late") for start in range(0, 800, 200)
    ]
    assert late_per_quarter == pytest.approx([25, 75, 125, 175], abs=1)


def test_moments_match_numerical_inverse_cdf_of_schedule(spark):
    schedule = [3, 0, 0, 1, 6]
    mix = plan_mix(
        documents(spark, make_corpus_rows({"web": 50})),
        create_df(spark, SCHEDULE_SCHEMA, [("web", schedule)]),
        1.5,
    )
    steps = (np.arange(100_000) + 0.5) / 100_000
    cumulative_weights = np.interp(
        steps, np.linspace(0, 1, len(schedule)), schedule
    ).cumsum()
    expected = steps[
        (750 * cumulative_weights / cumulative_weights[-1]).searchsorted(
            np.arange(5, 750, 10)
        )
    ]
    assert [
        row.moment for row in mix.placements.orderBy("position").collect()
    ] == pytest.approx(expected, abs=1e-4)


def test_mix_is_contiguous_and_deterministic_with_edge_case_rows(spark):
    rows = [*make_corpus_rows({"web": 40, "news": 10}), *make_edge_case_rows()]
    docs = documents(spark, rows)
    with settings(spark, NO_BROADCAST):
        mix = standard_mix(docs)
        ordered_rows = order_for_training(docs, mix).collect()
    planned_rows = mix.documents.collect()

    assert sorted(row.size for row in planned_rows) == sorted(
        len(split_words(row[1])) for row in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in planned_rows)
    offsets = list(
        accumulate((len(split_words(row.text)) for row in ordered_rows), initial=0)
    )
    assert sorted(row.position for row in mix.placements.collect()) == offsets[:-1]
    assert (
        offsets[-1] == sum(row.taken for row in planned_rows)
        and ordered_rows[0].position == "extra"
    )
    assert_same_rows(standard_mix(documents(spark, rows[::-1])).documents, planned_rows)
