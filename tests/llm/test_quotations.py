"""All messages here are made up for the tests."""

import textwrap

from pyspark.sql.functions import lit

from halfstar.llm.quotations import Line, build_conversations, parse_quote_levels
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text
from tests.support import NO_BROADCAST, assert_same_rows, create_df, settings


def create_messages_df(spark, rows):
    df = create_df(
        spark, "message_id STRING, sent_at BIGINT, role STRING, text STRING", rows
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ", lambda _: True)


def test_parses_quote_levels_and_drops_attributions():
    text = "She wrote:\nno quote\nOn Monday, Kim wrote:\n\n> Lee wrote:\n> > deep\n >>> deeper\na > b"
    expected = [
        (0, "She wrote:"),
        (0, "no quote"),
        (2, " deep"),
        (3, " deeper"),
        (0, "a > b"),
    ]
    assert parse_quote_levels(text) == [Line(*line) for line in expected]


def test_replies_are_linked_ordered_and_stripped_of_quotes(spark):
    tea_question = "How long should green tea steep?\nMine is bitter."
    ink_question = "Which ink suits a dip pen?"
    replies = {
        question: f"Thanks for asking!\n\n{quote_text(question)}"
        for question in (tea_question, ink_question)
    }
    missing_reply = f"A reply that the archive lacks.\n{quote_text(ink_question)}"
    rows = [
        ("tea", 1, "user", tea_question),
        ("ink", 2, "user", ink_question),
        ("tea-1", 3, "assistant", replies[tea_question]),
        ("ink-1", 4, "assistant", replies[ink_question]),
        (
            "tea-2",
            5,
            "user",
            f"Kim wrote:\n{quote_text(replies[tea_question])}\n\nAnd the answer?",
        ),
        (
            "rewrapped",
            6,
            "assistant",
            "> HOW long should\n>  green tea steep? Mine is bitter.\nBriefly.",
        ),
        (
            "partial",
            7,
            "assistant",
            "> Mine is bitter.\nCool the water.\n> unknown\nThat is all.",
        ),
        ("orphan", 8, "user", f"Agreed.\n{quote_text(missing_reply)}"),
    ]
    expected = [
        ("tea", 0, "tea", None, 0, "user", tea_question),
        ("tea", 1, "tea-1", "tea", 1, "assistant", "Thanks for asking!"),
        ("tea", 2, "tea-2", "tea-1", 2, "user", "And the answer?"),
        ("tea", 3, "rewrapped", "tea", 1, "assistant", "Briefly."),
        ("tea", 4, "partial", "tea", 1, "assistant", "Cool the water.\nThat is all."),
        ("ink", 0, "ink", None, 0, "user", ink_question),
        ("ink", 1, "ink-1", "ink", 1, "assistant", "Thanks for asking!"),
        ("ink", 2, "orphan", "ink", 1, "user", "Agreed."),
    ]
    assert_same_rows(build_conversations(create_messages_df(spark, rows)), expected)


def test_reconstructs_deep_thread(spark):
    turns = [generate_text(30, seed) for seed in range(20)] + [
        generate_text(60_000, seed=20),
        "the end",
    ]
    messages = [
        turns[0],
        *(f"{quote_text(parent)}\n{reply}" for parent, reply in zip(turns, turns[1:])),
    ]
    with settings(spark, NO_BROADCAST):
        actual = build_conversations(
            create_messages_df(
                spark, [(str(i), i, None, m) for i, m in enumerate(messages)]
            )
        )
        expected = [("0", i, i, text) for i, text in enumerate(turns)]
        assert_same_rows(
            actual.select("conversation_id", "turn", "depth", "text"), expected
        )


def test_handles_edge_case_messages(spark):
    rows = [
        (None, None, None, "undated"),
        ("a", 1, "user", "> undated\nx\n> y"),
        ("b", 1, "user", "> x\ny"),
        ("b", 1, "user", "> x\ny"),
        ("self", 2, "user", "echo\n> echo"),
        ("null", 3, "user", None),
        ("empty", 3, "user", ""),
    ]
    expected = [
        (None, 0, None, None, 0, None, "undated"),
        (None, 1, "a", None, 1, "user", "x"),
        (None, 2, "b", "a", 2, "user", "y"),
        (None, 3, "b", "a", 2, "user", "y"),
        ("self", 0, "self", None, 0, "user", "echo"),
        ("null", 0, "null", None, 0, "user", ""),
        ("empty", 0, "empty", None, 0, "user", ""),
    ]
    assert_same_rows(build_conversations(create_messages_df(spark, rows)), expected)
    assert build_conversations(create_messages_df(spark, [])).isEmpty()
