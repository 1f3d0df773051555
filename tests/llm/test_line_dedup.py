from collections import defaultdict

import pytest

from halfstar.llm.line_dedup import HASH_COLUMNS, LineIndex, dedup_lines, hash_lines
from tests.llm.corpora import ascii_lower, documents, make_edge_case_rows
from tests.support import NO_BROADCAST, assert_same_rows, physical_plan, settings

FOOTER = "Subscribe to our made-up newsletter"
ROWS = [
    (1, f"{FOOTER}\nfirst\n{FOOTER.upper()}\t"),
    (2, f" {FOOTER}\r"),
    (7, f"{FOOTER}\n\n{FOOTER}\n"),
    (None, f"nameless\n{FOOTER}"),
    *(
        (i, "é" * 19 + "\n" + "é" * 20 + "\n" + "É" * 20 * (i == 10))
        for i in (10, 11, 12)
    ),
    *((i, "a line that only two documents hold") for i in (20, 20, 20, 21)),
    *make_edge_case_rows(),
]


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id or -1)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(doc_ids) < 3 or doc_id == max(doc_ids)

    expected = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        expected.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return expected


@pytest.mark.parametrize(("batches", "fan_in"), [(1, 2), (5, 2)])
def test_dedup_matches_brute_force_regardless_of_batching(spark, batches, fan_in):
    expected = brute_force_line_dedup(ROWS)
    assert expected[:3] == [(1, "first", 3, 2), (2, "", 1, 1), (7, ROWS[2][1], 4, 0)]
    with settings(spark, NO_BROADCAST):
        deduplicated = dedup_lines(
            documents(spark, ROWS), batches=batches, fan_in=fan_in
        )
        assert_same_rows(deduplicated, expected)


def test_index_compacts_full_levels_and_stores_each_hash_in_one_run(spark):
    with LineIndex(spark, fan_in=2) as index:
        level_sizes = []
        for doc_id in range(3):
            index.add(
                hash_lines(documents(spark, [(doc_id, f"{FOOTER}\nline {doc_id}")]), 1)
            )
            level_sizes.append([len(level) for level in index.levels])
        assert level_sizes == [[1], [0, 1], [1, 1]]

        newer_run, older_run = (spark.table(level[0].table) for level in index.levels)
        assert (newer_run.count(), older_run.count()) == (1, 3)
        anti_join = newer_run.join(older_run.hint("merge"), HASH_COLUMNS, "left_anti")
        assert anti_join.count() == 1 and "SortMergeJoin" in physical_plan(anti_join)
        assert (
            "Exchange" not in anti_join._jdf.queryExecution().executedPlan().toString()
        )
        assert_same_rows(index.shared_lines(3).select("keeper"), [(2,)])
        table_names = [level[0].table for level in index.levels]
    assert not any(map(spark.catalog.tableExists, table_names))
