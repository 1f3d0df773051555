import re
from collections import Counter, defaultdict
from itertools import permutations

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.flow import Arc, min_cost_flow
from halfstar.llm.ordering import with_stored_position
from halfstar.llm.resharding import (
    plan_resharding,
    rewrite_shards,
    solve_transfers,
    write_in_order,
)
from halfstar.sources.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import NO_BROADCAST, assert_same_rows, physical_plan, settings


def compute_shard_loads(rows) -> Counter:
    loads = Counter()
    for row in rows:
        loads[row.shard] += len((row.text or "").encode()) + 1
    return loads


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=4, max_size=4), min_size=4, max_size=4
    )
)
def test_min_cost_flow_solves_assignment_problems(costs):
    assignment_arcs = [
        Arc(("row", i), ("column", j), 1, costs[i][j])
        for i in range(4)
        for j in range(4)
    ]
    arcs = [*assignment_arcs, *(Arc("s", ("row", i), 1, 0) for i in range(4))]
    arcs += [Arc(("column", j), "t", 1, 0) for j in range(4)]
    flow = min_cost_flow(arcs, "s", "t")
    min_cost = min(
        sum(costs[i][j] for i, j in enumerate(order))
        for order in permutations(range(4))
    )
    assert (
        sum(flow[:16]) == 4
        and sum(n * arc.cost for n, arc in zip(flow, arcs)) == min_cost
    )


@given(
    st.lists(st.integers(1, 500), max_size=5),
    st.lists(st.integers(1, 4), min_size=1, max_size=5),
)
def test_transfers_balance_shards_and_minimize_moved_bytes(sizes, capacities):
    transfers = solve_transfers(
        {str(i): size for i, size in enumerate(sizes)}, capacities
    )
    sent = [
        sum(t.n_bytes for t in transfers if t.old == str(i)) for i in range(len(sizes))
    ]
    received = [
        sum(t.n_bytes for t in transfers if t.shard == j)
        for j in range(len(capacities))
    ]

    assert sent == sizes
    assert received == pytest.approx(
        [sum(sizes) * c / sum(capacities) for c in capacities], abs=1
    )
    assignments = permutations(received + [0] * (len(sizes) - len(received)))
    max_retained_bytes = max(
        sum(map(min, sizes, target_sizes)) for target_sizes in assignments
    )
    assert sum(t.n_bytes for t in transfers if t.stays) == max_retained_bytes


def test_rewrites_only_shards_with_outgoing_transfers_without_shuffling_text(
    spark, tmp_path
):
    sources = ["a"] * 20 + ["b"] * 10 + ["c"] * 10
    docs = documents(
        spark, [(i, f"{i:09d}", None, source) for i, source in enumerate(sources)]
    )
    plan = plan_resharding(materialize(docs), "source", [1, 1, 1, 1])
    resharded = rewrite_shards(plan, f"{tmp_path}/new").collect()

    assert plan.moved_bytes == 100 and compute_shard_loads(resharded) == dict.fromkeys(
        range(4), 100
    )
    assert sorted(path.name for path in tmp_path.glob("new/shard=*")) == [
        "shard=0",
        "shard=3",
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/new").select("whole.doc_id"), zip(range(20))
    )
    assert not re.search(
        "Exchange|SortMergeJoin|ShuffledHashJoin", physical_plan(plan.rows)
    )


def test_moved_bytes_match_plan_with_duplicate_texts(spark, tmp_path):
    texts = [generate_text(20, seed // 2) for seed in range(1500)] + [
        generate_text(20, seed=-1)
    ] * 750
    rows = [(i, text, None, f"source {i // 2 % 7 % 3}") for i, text in enumerate(texts)]
    with settings(spark, NO_BROADCAST):
        plan = plan_resharding(documents(spark, rows), "source", [1] * 8)
    resharded = rewrite_shards(plan, f"{tmp_path}/new").collect()
    max_doc_bytes = max(map(len, texts)) + 1

    moved = {
        old: compute_shard_loads(row for row in resharded if row.source == old)
        for old in {row[3] for row in rows}
    }
    assert sum(map(len, moved.values())) == len(plan.transfers)
    assert all(
        abs(moved[old][shard] - n_bytes) <= max_doc_bytes
        for old, shard, n_bytes, _ in plan.transfers
    )
    sizes = compute_shard_loads(resharded).values()
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 3 * max_doc_bytes
    assignments = {(row.source, row.text, row.shard) for row in resharded}
    assert len(assignments) - len(
        {assignment[:2] for assignment in assignments}
    ) <= len(plan.transfers) - len(moved)


def test_edge_case_rows_round_trip_with_contiguous_slots_in_stored_order(
    spark, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((i, generate_text(300, seed=i), "en", "web") for i in range(200, 0, -1)),
    ]
    with settings(
        spark,
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        docs = with_stored_position(
            documents(spark, rows).orderBy("doc_id"), "position"
        )
        written = write_in_order(
            plan_resharding(docs, "source", [2, 1]).rows, "position", f"{tmp_path}/new"
        )

    assert_same_rows(written.select("doc_id", "text", "lang", "source"), rows)
    rows_by_shard = defaultdict(list)
    for row in written.orderBy("slot").collect():
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert shard_rows == sorted(shard_rows, key=lambda row: row.doc_id or -1)


def test_part_files_are_ordered_numerically_not_lexicographically(spark, tmp_path):
    for part in 3, 20_000, 100_000:
        pd.DataFrame({"value": [part, part + 1]}).to_parquet(
            tmp_path / f"part-{part:05d}-a.parquet"
        )
    numbered = with_stored_position(spark.read.parquet(str(tmp_path)), "position")
    assert_same_rows(numbered, zip([3, 4, 20_000, 20_001, 100_000, 100_001], range(6)))


def test_capacities_must_be_positive(spark):
    with pytest.raises(ValueError):
        plan_resharding(documents(spark, []), "source", [1, 0])
