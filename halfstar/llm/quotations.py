"""Reconstruct conversation threads from quoted text in messages such as emails and forum posts."""

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from halfstar.llm.batches import Batches, split_batches
from halfstar.llm.ordering import with_preceding_aggregate
from halfstar.operators.joins import LookupTable, look_up_all
from halfstar.operators.ranking import with_row_number
from halfstar.sources.scratch import materialize, materialize_with_totals, release, tidy

QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*+>)*+")
ATTRIBUTION_PATTERN = re.compile(r"\b(wrote|writes|said|schrieb|a écrit|escribió) ?:$")

_PASSAGES_TYPE = pa.list_(
    pa.struct({"hash": "int64", "level": "int32", "weight": "int64"})
)
_PARSED_SCHEMA = (
    "text STRING, written ARRAY<BIGINT>, "
    "quoted ARRAY<STRUCT<hash: BIGINT, level: INT, weight: BIGINT>>"
)


class Line(NamedTuple):
    """A line's quote level and its text with the quote prefix removed."""

    level: int
    text: str


@tidy
def build_conversations(messages: DataFrame) -> DataFrame:
    """Link each message to its parent and number the turns of each conversation.

    A passage is a paragraph or a line. Passages are normalized for case and whitespace, so a quote
    still matches if it is rewrapped or trimmed to a subset of lines. Each quoted passage votes for
    the latest earlier message containing it unquoted. A paragraph is also hashed with its nested
    quote to disambiguate common passages like "Thanks". The parent wins the weighted vote at the
    shallowest matched quote level, so a reply to a missing message links to that message's parent.

    Args:
        messages: ``message_id``, ``sent_at`` of any orderable type, ``role`` and ``text``. Other
            columns are ignored.

    Returns one row per input row: ``conversation_id``, the id of the root message; ``turn``, 0-based
    in send order, so each reply follows its parent; ``message_id``; ``parent_id``; ``depth``;
    ``role``; and ``text`` with quotes and their attribution lines removed.

    A message starts a conversation if its text is null, empty or has no matching quote. Long texts
    are not truncated. Null timestamps sort first, and ties are broken by id. Null ids and roles are
    passed through, and duplicate rows become separate turns. Empty input produces an empty result.
    """
    metadata = messages.select("message_id", "sent_at", "role")
    parsed = messages.select(*metadata.columns, "text").mapInArrow(
        _parse_messages, f"{metadata.schema.toDDL()}, {_PARSED_SCHEMA}"
    )
    parsed = materialize(parsed.withColumn("row", monotonically_increasing_id()))
    # Number and link rows without the text column, then join it back once at the end.
    sort_cols = ["sent_at", "message_id", "row"]
    numbered = materialize(
        with_row_number(parsed.select(sort_cols), "place", *sort_cols).drop("sent_at")
    )
    passages = materialize(
        parsed.select("row", "written", "quoted").join(numbered, "row")
    )

    parents = materialize(_choose_parents(passages))
    turns = with_preceding_aggregate(
        _find_roots(parents), "turn", F.sum, lit(1), ["root"], ["place"]
    )
    turns = materialize(turns.join(numbered.drop("message_id"), "place"))
    id_lookups = [
        LookupTable(
            numbered.select(
                col("place").alias(join_key), col("message_id").alias(id_col)
            ),
            [join_key],
        )
        for join_key, id_col in [("root", "conversation_id"), ("parent", "parent_id")]
    ]
    return (
        look_up_all(turns, id_lookups)
        .join(parsed, "row")
        .select(
            "conversation_id",
            coalesce("turn", lit(0)).alias("turn"),
            "message_id",
            "parent_id",
            "depth",
            "role",
            "text",
        )
    )


def parse_quote_levels(text: str) -> list[Line]:
    """Split a message into lines tagged with their quote level, dropping attribution lines."""
    lines: list[Line] = []
    last_nonblank_idx = None
    for raw_line in text.split("\n"):
        prefix = QUOTE_PREFIX_PATTERN.match(raw_line)[0]
        line = Line(prefix.count(">"), raw_line[len(prefix) :])
        if line.text.strip():
            if last_nonblank_idx is not None and _is_attribution_line(
                lines[last_nonblank_idx], line
            ):
                del lines[last_nonblank_idx:]
            last_nonblank_idx = len(lines)
        lines.append(line)
    return lines


def _is_attribution_line(line: Line, next_line: Line) -> bool:
    return line.level < next_line.level and bool(
        ATTRIBUTION_PATTERN.search(line.text.rstrip())
    )


def _hash_passages(levels: dict[int, list[list[str]]], level: int) -> dict[int, int]:
    """Map the passage hashes at one quote level to their weights.

    A passage is weighted by its length. A hash that includes the nested quote outweighs all the
    plain passages combined.
    """
    paragraphs = [" ".join(lines) for lines in levels.get(level, [])]
    passages = [
        *paragraphs,
        *(line for lines in levels.get(level, []) for line in lines),
    ]
    weights = {_hash(passage): len(passage) for passage in passages}
    if level + 1 in levels:
        nested_quote = " ".join(line for lines in levels[level + 1] for line in lines)
        context_hash = _hash(nested_quote)
        context_weight = sum(weights.values()) + 1
        weights |= {
            _hash(f"{context_hash} {paragraph}"): context_weight
            for paragraph in paragraphs
        }
    return weights


def _paragraphs(lines: list[Line]) -> Iterator[tuple[int, list[str]]]:
    normalized = (
        Line(level, " ".join(text.casefold().split())) for level, text in lines
    )
    for (level, has_text), group in groupby(
        normalized, lambda line: (line.level, bool(line.text))
    ):
        if has_text:
            yield level, [line.text for line in group]


def _hash(passage: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(passage.encode()), signed=True)


def _parse(text: str) -> tuple[str, list[int], list[tuple[int, int, int]]]:
    lines, levels = parse_quote_levels(text), {}
    for level, paragraph in _paragraphs(lines):
        levels.setdefault(level, []).append(paragraph)
    quoted_passages = [
        (passage_hash, level, weight)
        for level in levels.keys() - {0}
        for passage_hash, weight in _hash_passages(levels, level).items()
    ]
    unquoted_text = "\n".join(line.text for line in lines if not line.level).strip()
    return unquoted_text, list(_hash_passages(levels, 0)), quoted_passages


def _parse_messages(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        unquoted_texts, written, quoted = zip(
            *(_parse(text or "") for text in batch["text"].to_pylist())
        )
        yield (
            batch.drop_columns("text")
            .append_column("text", pa.array(unquoted_texts, batch["text"].type))
            .append_column("written", pa.array(written, pa.list_(pa.int64())))
            .append_column("quoted", pa.array(quoted, _PASSAGES_TYPE))
        )


def _choose_parents(passages: DataFrame) -> DataFrame:
    """Map each message's row number (``place``) to its ``parent``'s with an as-of join on passage hashes."""
    unquoted = passages.select("place", explode("written").alias("hash"))
    quoted = passages.select("place", inline("quoted"))
    # Quotes sort first within a message, so that a message cannot match itself as their source.
    is_unquoted = col("level").isNull()
    events = unquoted.unionByName(quoted, allowMissingColumns=True).withColumn(
        "own", is_unquoted
    )
    matches = with_preceding_aggregate(
        materialize(events),
        "parent",
        F.max,
        when(is_unquoted, col("place")),
        ["hash"],
        ["place", "own"],
    )
    votes = (
        matches.filter(~is_unquoted & col("parent").isNotNull())
        .groupBy("place", "level", "parent")
        .agg(F.sum("weight").alias("weight"))
    )
    ranking_key = struct(-col("level"), "weight", "parent")
    parents = votes.groupBy("place").agg(max_by("parent", ranking_key).alias("parent"))
    return passages.select("place").join(parents, "place", "left")


def _find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` by pointer doubling, in log2(maximum thread depth) iterations."""
    is_root = col("parent").isNull()
    is_unresolved = col("open_ended")
    pointers = parents.withColumns(
        {
            "root": coalesce("parent", "place"),
            "depth": (~is_root).cast("long"),
            "open_ended": ~is_root,
        }
    )
    while True:
        ancestors = pointers.select(
            col("place").alias("root"),
            struct("root", "depth", "open_ended").alias("ahead"),
        )
        updated = (
            pointers.filter(is_unresolved)
            .join(ancestors, "root")
            .select(
                "place",
                "parent",
                "ahead.root",
                (col("depth") + col("ahead.depth")).alias("depth"),
                "ahead.open_ended",
            )
        )
        next_pointers, totals = materialize_with_totals(
            updated.unionByName(pointers.filter(~is_unresolved)),
            unfinished=count_if(is_unresolved),
        )
        release(pointers)
        pointers = next_pointers
        if not totals["unfinished"]:
            return pointers.drop("open_ended")
