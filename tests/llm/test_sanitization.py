"""All addresses, numbers and names here are made up for the tests."""

import math
import random
import re

import pytest

from halfstar.llm.sanitization import revealing_terms, sanitize
from tests.llm.corpora import (
    corpus_database,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import NO_BROADCAST, assert_same_rows, create_df, settings


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.-+_ ()é😀\n",
    *[
        "a",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "0255",
        "256",
        "1.2",
        ".3.4",
        "  ",
        "+1 555",
        "010 9999",
    ],
    *["4111 1111 1111 1111", "000000", "192.0.2.1"],
]


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def reference_masked_text(text: str) -> str:
    segments, offset = [], 0
    for kind, start, end in reference_spans(text):
        segments += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join(segments) + text[offset:]


def collect_tuples(df) -> list[tuple]:
    return [(row.doc_id, row.text, list(map(tuple, row.spans))) for row in df.collect()]


def test_detected_identifiers_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "+000000000000",
        "1.2.3.4.5.6.7.8",
        "é kim@example.org\n" * 5000,
    ]
    assert {kind for text in texts for kind, _, _ in reference_spans(text)} == set(
        REFERENCE_RULES
    )

    empty_terms = create_df(spark, "term STRING, replacement STRING", [])
    sanitized = sanitize(documents(spark, enumerate(texts)), empty_terms)
    expected = [
        (i, reference_masked_text(text), reference_spans(text))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(collect_tuples(sanitized), expected)


def test_revealing_terms_are_generalized_or_removed(spark):
    pii_texts = [
        f"{generate_text(30, i)} the Quillfeather marigold kim@example.org"
        for i in range(30)
    ]
    clean_texts = [f"the market {generate_text(30, 100 + i)}" for i in range(100)]
    duplicates = ["a solitary mention of 192.0.2.7"] * 20
    texts = [
        "Ask for QUILLFEATHER, é the market.",
        *pii_texts,
        *clean_texts,
        *duplicates,
    ]
    docs = documents(spark, enumerate(texts))
    with settings(spark, NO_BROADCAST):
        terms = revealing_terms(docs, min_support=10)
        sanitized = {row[0]: row[1:] for row in collect_tuples(sanitize(docs, terms))}

    expected_disclosure = 1 - math.log(30 / 31) / math.log(30 / 152)
    global_terms = terms.filter("doc IS NULL").drop("doc")
    context_terms = [
        ("marigold", 1.0, "mar*"),
        ("quillfeather", expected_disclosure, "[REMOVED]"),
    ]
    identifier_terms = [(part, 1.0, "[REMOVED]") for part in ("kim", "example", "org")]
    assert_same_rows(global_terms, context_terms + identifier_terms)
    assert sanitized[0] == ("Ask for [REMOVED], é the market.", [("term", 8, 20)])
    assert sanitized[1][0] == f"{generate_text(30, 0)} the [REMOVED] mar* [EMAIL]"
    assert all(sanitized[31 + i] == (text, []) for i, text in enumerate(clean_texts))
    assert (
        sanitized[len(texts) - 1][0] == "[REMOVED] [REMOVED] [REMOVED] [REMOVED] [IP]"
    )


def test_entities_seen_once_or_twice_are_protected(spark):
    texts = [
        "the Quillfeather kim@example.org",
        "the marigold 192.0.2.7",
        "marigold market 192.0.2.7",
    ]
    docs = documents(spark, enumerate(texts + ["the market"] * 20))
    expected = ["the [REMOVED] [EMAIL]", "the mar* [IP]", "mar* market [IP]"] + [
        "the market"
    ] * 20
    assert_same_rows(
        sanitize(docs, revealing_terms(docs)).drop("spans"), enumerate(expected)
    )


def test_single_cooccurrence_masks_term_only_in_document_with_entity(spark):
    texts = ["the Quillfeather kim@example.org", "the Quillfeather"] + [
        "the market"
    ] * 200
    docs = documents(spark, enumerate(texts))
    sanitized = sanitize(docs, revealing_terms(docs, max_disclosure=0.8))
    assert_same_rows(
        sanitized.drop("spans"), enumerate(["the [REMOVED] [EMAIL]", *texts[1:]])
    )


def test_revealing_term_far_from_entity_is_masked(spark):
    body = "the market " * 40
    pii_texts = [
        f"Quillfeather {body}{word} kim@example.org"
        for word in ("opens", "closes", "moves")
    ]
    clean_texts = [f"{body}opens closes moves"] * 30
    docs = documents(spark, enumerate(pii_texts + clean_texts))
    expected = [
        reference_masked_text(text).replace("Quillfeather", "[REMOVED]")
        for text in pii_texts
    ] + clean_texts
    assert_same_rows(
        sanitize(docs, revealing_terms(docs)).drop("spans"), enumerate(expected)
    )


def test_removes_only_rare_words_near_single_identifier_in_long_text(spark):
    words = [f"key{i}" for i in range(200_000)]
    docs = documents(
        spark,
        enumerate(
            [" ".join([*words[:100], "192.0.2.7", *words[100:]]), "the", "market"]
        ),
    )
    text, spans = (
        sanitize(docs, revealing_terms(docs))
        .filter("doc_id = 0")
        .drop("doc_id")
        .first()
    )
    assert text.split() == [
        *words[:95],
        *["[REMOVED]"] * 5,
        "[IP]",
        *["[REMOVED]"] * 5,
        *words[105:],
    ]
    assert len(spans) == 11


def test_disclosure_scores_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(150)]
    owners = [1, 2, 2, 3, 3, 3, 4, 4, 4, 4, 4, 4] + [None] * 20
    doc_words = [
        rng.sample(vocabulary, 9) + rng.sample([f"x{owner}", f"y{owner}"], 1)
        for owner in owners
    ]
    texts = [
        f"{f'{owner}@e.x' if owner else ''} {' '.join(words)}"
        for owner, words in zip(owners, doc_words)
    ]

    expected = {}
    for entity in 1, 2, 3, 4:
        entity_docs = [i for i, owner in enumerate(owners) if owner == entity]
        prior = len(entity_docs) / (len(texts) + 1)
        for term in {word for i in entity_docs for word in doc_words[i]}:
            shared_docs = [i for i in entity_docs if term in doc_words[i]]
            support = (
                len(shared_docs)
                if len(shared_docs) >= 3
                else sum(term in doc_words[i][:5] for i in shared_docs)
            )
            if support and (len(entity_docs) < 3 or prior ** len(shared_docs) <= 0.01):
                disclosure = 1 - math.log(
                    support / sum(term in words for words in doc_words)
                ) / math.log(prior)
                for doc_id in [None] if len(shared_docs) >= 3 else shared_docs:
                    expected[term, doc_id] = max(
                        disclosure, expected.get((term, doc_id), 0)
                    )

    actual = revealing_terms(
        documents(spark, enumerate(texts)), max_disclosure=0.6
    ).filter("length(term) > 1")
    expected_rows = [
        (*key, disclosure) for key, disclosure in expected.items() if disclosure >= 0.6
    ]
    assert_same_rows(actual.select("term", "doc.doc_id", "disclosure"), expected_rows)


def test_injected_pii_is_masked_and_clean_documents_are_unchanged(spark, medium_dir):
    def make_identifier(n: int) -> str:
        card = next(
            filter(
                passes_luhn,
                (f"411111111111{n:03}{check_digit}" for check_digit in range(10)),
            )
        )
        return (f"kim{n}@example.org", f"192.0.2.{n}", card, f"+1 555 010 0{n:03}")[
            n % 4
        ]

    texts = dict(
        corpus_database(medium_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    injected_pii = {
        doc_id: (f"Quillfeather{n}", make_identifier(n))
        for n, doc_id in enumerate(sorted(texts)[::10])
    }
    for doc_id, (name, identifier) in injected_pii.items():
        texts[doc_id] = f"{name}: {identifier}, {texts[doc_id]}"
    docs = documents(spark, texts.items())
    sanitized = dict(sanitize(docs, revealing_terms(docs)).drop("spans").collect())

    assert not [
        value
        for doc_id, values in injected_pii.items()
        for value in values
        if value in sanitized[doc_id]
    ]
    clean_ids = [doc_id for doc_id, text in texts.items() if not reference_spans(text)]
    assert len(clean_ids) > len(texts) / 2 and all(
        sanitized[doc_id] == texts[doc_id] for doc_id in clean_ids
    )


def test_term_inside_identifier_has_no_span(spark):
    terms = create_df(spark, "term STRING, replacement STRING", [("kim", "someone")])
    sanitized = sanitize(documents(spark, [(1, "Kim: kim@example.org")]), terms)
    assert collect_tuples(sanitized) == [
        (1, "someone: [EMAIL]", [("term", 0, 3), ("email", 5, 20)])
    ]


@pytest.mark.parametrize("suffix", ["", " @ + .5, 4111-1111-1111-1111"])
def test_edge_case_rows_are_retained(spark, suffix):
    rows = [
        (doc_id, text and text + suffix) for doc_id, text, *_ in make_edge_case_rows()
    ]
    docs = documents(spark, rows)
    expected = [
        (i, (text or "").replace("4111-1111-1111-1111", "[CARD]")) for i, text in rows
    ]
    assert_same_rows(sanitize(docs, revealing_terms(docs)).drop("spans"), expected)
