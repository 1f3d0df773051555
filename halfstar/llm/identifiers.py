"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) and its offsets."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    concat,
    forall,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from halfstar.llm.expressions import bind, running_sums

# Match schema: code point and byte offsets, the value, and the text between it and adjacent matches.
MATCHES_TYPE = (
    "ARRAY<STRUCT<start: INT, end: INT, first_byte: INT, end_byte: INT, "
    "value: STRING, before: STRING, after: STRING>>"
)


class IdentifierKind(NamedTuple):
    """An identifier kind with a cheap prefilter (``hint``), a regex ``pattern`` and a validator."""

    name: str
    hint: Callable[[Column], Column]
    pattern: str
    is_valid: Callable[[Column], Column]


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from ``value``."""
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = extract_digits(value)
    terms = transform(regexp_extract_all(reverse(digits), lit("[0-9]"), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return F.length(digits).between(12, 19) & passes_luhn


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and avoid stack overflows on very long runs of letters or digits.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    IdentifierKind(
        "ip",
        lambda text: text.rlike(r"\.[0-9]"),
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
    ),
    IdentifierKind(
        "card",
        lambda text: text.rlike("[0-9]"),
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        _is_card_number,
    ),
    IdentifierKind(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as a ``MATCHES_TYPE`` array."""

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def end_offsets(length: Callable[[Column], Column]) -> Column:
            return running_sums(
                transform(values, lambda value, i: length(gaps[i]) + length(value))
            )

        def build_match(offsets: Column, i: Column) -> Column:
            return struct(
                offsets["0"] - F.length(values[i]),
                offsets["0"],
                offsets["1"] - octet_length(values[i]),
                offsets["1"],
                values[i],
                gaps[i],
                gaps[i + 1],
            )

        return transform(
            arrays_zip(end_offsets(F.length), end_offsets(octet_length)), build_match
        )

    values = regexp_extract_all(text, lit(pattern), 0).alias("values")
    return bind(
        struct(values, split(text, pattern).alias("gaps")), locate_matches
    ).cast(MATCHES_TYPE)


def tag_matches(matches: Column, kind: str, rank: int) -> Column:
    """Wrap each match in a sortable struct of ``start``, ``rank``, ``kind`` and ``match``."""
    return transform(
        coalesce(matches, array()),
        lambda match: struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            lit(kind).alias("kind"),
            match.alias("match"),
        ),
    )


def extract_identifiers(text: Column) -> Column:
    """Return all valid matches, tagged by :func:`tag_matches`. Different kinds may overlap."""

    def find_valid(kind: IdentifierKind) -> Column:
        matches = find_matches(text, kind.pattern)
        return when(
            kind.hint(text),
            F.filter(matches, lambda match: kind.is_valid(match["value"])),
        )

    return concat(
        *(
            tag_matches(find_valid(kind), kind.name, rank)
            for rank, kind in enumerate(IDENTIFIER_KINDS)
        )
    )
