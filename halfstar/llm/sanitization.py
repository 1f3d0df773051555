"""Redact personal identifiers (PII) and the terms that could be used to re-identify them.

Masking an address is of little use if a rare word next to it occurs nowhere else. Following Sánchez
and Batet ("C-sanitized: A Privacy Model for Document Redaction and Sanitization", 2016), the
*disclosure* of an entity c by a term t is the fraction of c's information content that t reveals:

    PMI(c; t) / IC(c) = 1 - log p(c | t) / log p(c)

Both probabilities are estimated from the corpus. Every identifier in it is a protected entity.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    printf,
    regexp_extract_all,
    reverse,
    right,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm.expressions import (
    bind,
    document_key,
    prefix_scan,
    sorted_lookup,
    text_or_empty,
)
from halfstar.llm.identifiers import (
    IDENTIFIER_KINDS,
    extract_digits,
    extract_identifiers,
    find_matches,
    tag_matches,
)
from halfstar.llm.sparse_join import join_sparse
from halfstar.sources.scratch import materialize, get_stored_row_count, tidy

TERM_PATTERN = r"[\p{L}\p{Nd}]+"
REDACTION_PLACEHOLDER = "[REMOVED]"
STEM_LETTERS = 3

# Context window on each side of an identifier: at most NEAR_TERMS terms within NEAR_CHARACTERS characters.
NEAR_TERMS = 5
NEAR_CHARACTERS = 200


def stem(term: Column) -> Column:
    """Generalise a term to its prefix, as in ``mar*``, or return null if the term is too short."""
    return when(length(term) > STEM_LETTERS, concat(term[1:STEM_LETTERS], lit("*")))


@tidy
def revealing_terms(
    docs: DataFrame,
    max_disclosure: float = 0.95,
    min_support: int = 3,
    generalise: Callable[[Column], Column] = stem,
    max_chance: float = 0.01,
) -> DataFrame:
    """Find the terms whose disclosure of an entity is at least ``max_disclosure``.

    A term is a lowercased run of letters and digits. It co-occurs with an entity in every document
    that contains both. Co-occurrences are counted once per distinct term sequence, so duplicates add
    no evidence, and are weighed against every document that contains the term without the entity.
    Every entity is scored, even if it is mentioned only once.

    Returns ``term``, ``disclosure``, ``replacement`` and ``doc``, where ``doc`` is the key of the
    document to redact the term from, or null for all documents.

    Args:
        min_support: Minimum number of distinct texts in which a term and an entity must co-occur,
            at any distance, for the term to be redacted globally. Fewer co-occurrences may be
            coincidental, since every text has some unique words. They count only where the term is
            within ``NEAR_TERMS`` of an identifier, and it is redacted only in the entity's documents.
        generalise: Maps a term to a broader term, or null. The broader term is the replacement if
            its own disclosure is below ``max_disclosure`` for every entity; otherwise the term is removed.
        max_chance: Significance threshold, needed because a very common entity co-occurs with any
            term. For an entity in at least ``min_support`` texts, co-occurrences count only if the same
            number of randomly sampled texts would all mention it with at most this probability.
    """

    def add_generalised_terms(terms: Column) -> Column:
        return bind(
            terms,
            lambda arr: array_union(arr, array_compact(transform(arr, generalise))),
        )

    pii_docs = materialize(_find_docs_with_identifiers(docs))
    count_aggs = [
        count("*").alias("n_rows"),
        count_distinct("doc.content").alias("n_texts"),
        count_distinct("context_id").alias("evidence"),
    ]
    has_min_support = col("n_texts") >= min_support
    evidence = col("evidence")
    n_docs = docs.count()
    prior = evidence / (n_docs + 1)
    # Above this document frequency, a term cannot reach the threshold even if it is in all the entity's documents.
    max_doc_freq = col("n_rows") + ceil(
        evidence * (F.pow(prior, max_disclosure - 1.0) - 1)
    )
    # A term that occurs in every document carries no information, regardless of the smoothed prior.
    max_doc_freq = least(max_doc_freq, lit(n_docs - 1))
    mentions = pii_docs.select(
        "row", "doc", "context_id", explode("entities").alias("entity")
    )
    # Entities in exactly the same rows (e.g. in a directory) have equal scores, so keep one representative.
    entities = (
        mentions.groupBy("entity")
        .agg(*count_aggs, bit_xor(xxhash64("row")).alias("rows_id"))
        .groupBy("rows_id", "n_rows", "n_texts", "evidence")
        .agg(F.min("entity").alias("entity"))
        .withColumns(
            {"prior": prior, "is_rare": ~has_min_support, "max_holders": max_doc_freq}
        )
        .select("entity", "prior", "is_rare", "max_holders")
    )
    mentions = materialize(mentions.join(materialize(entities), "entity"))

    freq_limits = mentions.groupBy("row").agg(F.max("max_holders").alias("max_holders"))
    all_terms = add_generalised_terms(col("terms"))
    near_terms = add_generalised_terms(col("near"))
    by_proximity = posexplode(
        array(
            array_except(all_terms, near_terms), array_intersect(all_terms, near_terms)
        )
    )
    doc_terms = pii_docs.join(freq_limits, "row").select(
        *freq_limits.columns, by_proximity
    )
    doc_terms = doc_terms.selectExpr(
        *freq_limits.columns, "pos = 1 AS is_near", "explode(col) AS term"
    )
    doc_terms = doc_terms.withColumn("hash", xxhash64("term"))
    hashes = docs.select(
        explode(add_generalised_terms(_extract_terms(text_or_empty())))
    ).select(xxhash64("col").alias("hash"))
    doc_freqs = hashes.groupBy("hash").agg(count("*").alias("n_holders"))
    within_freq_limit = col("n_holders") <= col("max_holders")
    candidates = (
        doc_terms.join(materialize(doc_freqs), "hash")
        .filter(within_freq_limit)
        .drop("hash", "max_holders")
    )
    cooccurrences = materialize(
        candidates.join(mentions, "row").filter(within_freq_limit)
    )

    n_without_entity = col("n_holders") - col("n_rows")
    effective_evidence = when(has_min_support, evidence).otherwise(col("near_evidence"))
    disclosure = 1 - log(effective_evidence / (evidence + n_without_entity)) / log(
        "prior"
    )
    risky_pairs = materialize(
        cooccurrences.groupBy("entity", "prior", "is_rare", "term", "n_holders")
        .agg(
            *count_aggs,
            count_distinct(when(col("is_near"), col("context_id"))).alias(
                "near_evidence"
            ),
        )
        .filter(col("is_rare") | (F.pow("prior", evidence) <= max_chance))
        .select(
            "entity",
            "term",
            disclosure.alias("disclosure"),
            has_min_support.alias("everywhere"),
        )
        .filter(col("disclosure") >= max_disclosure)
    )
    local_terms = cooccurrences.select("entity", "term", "doc").join(
        risky_pairs.filter("NOT everywhere"), ["entity", "term"]
    )
    terms_to_redact = (
        local_terms.unionByName(
            risky_pairs.filter("everywhere"), allowMissingColumns=True
        )
        .filter(col("term").rlike(f"^{TERM_PATTERN}$"))
        .groupBy("term", "doc")
        .agg(F.max("disclosure").alias("disclosure"))
    )

    unsafe_terms = risky_pairs.select(
        col("term").alias("broader"), lit(REDACTION_PLACEHOLDER).alias("removal")
    ).distinct()
    replacement = coalesce("removal", "broader", lit(REDACTION_PLACEHOLDER)).alias(
        "replacement"
    )
    return materialize(
        terms_to_redact.withColumn("broader", generalise(col("term")))
        .join(unsafe_terms, "broader", "left")
        .select("term", "disclosure", replacement, "doc")
    )


@tidy
def sanitize(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """Replace each identifier with its kind, and apply the replacements from :func:`revealing_terms`.

    A term without a ``doc`` is replaced in every document.

    Returns one row per input row: ``doc_id``, the sanitized ``text``, and the ``spans`` of the
    original that were replaced. A span has a ``kind`` (email, ip, card, phone or term), a ``start``
    and an exclusive ``end`` in code points. Spans are ordered by start and then by kind as listed.
    Identifier spans may overlap, but a term inside an identifier gets no separate span.

    Null text is treated as empty, and long text is scanned in full. Null and duplicate ids are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    text = col("text")

    def build_edit(tagged_match: Column, replacement: Column) -> Column:
        offset_fields = (
            tagged_match["match"][name].alias(name)
            for name in ("end", "first_byte", "end_byte")
        )
        sort_fields = (
            tagged_match[name].alias(name) for name in ("start", "rank", "kind")
        )
        return struct(*sort_fields, *offset_fields, replacement.alias("replacement"))

    def build_term_edit(tagged_match: Column) -> Column:
        term = lower(tagged_match["match"]["value"])
        return build_edit(
            tagged_match, sorted_lookup(col("terms"), col("replacements"), term)
        )

    term_matches = tag_matches(
        when(isnotnull("terms"), find_matches(text, TERM_PATTERN)),
        "term",
        len(IDENTIFIER_KINDS),
    )
    term_edits = F.filter(
        transform(term_matches, build_term_edit),
        lambda edit: edit["replacement"].isNotNull(),
    )
    identifier_edits = transform(
        extract_identifiers(text),
        lambda x: build_edit(x, printf(lit("[%S]"), x["kind"])),
    )
    edits = bind(
        sort_array(concat(identifier_edits, term_edits)), _resolve_overlapping_edits
    )
    with_edits = join_sparse(
        texts, _group_redactions_by_document(texts, revealing), "doc", "left"
    ).withColumn("edits", edits)
    spans = transform(
        "edits",
        lambda edit: struct(
            *(edit[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return with_edits.select(
        "doc.doc_id",
        _apply_edits(text, col("edits")).alias("text"),
        spans.alias("spans"),
    )


def _group_redactions_by_document(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """Materialize the sorted ``terms`` to redact from each ``doc``, with their ``replacements``."""
    if "doc" not in revealing.columns:
        revealing = revealing.withColumn(
            "doc", lit(None).cast(texts.schema["doc"].dataType)
        )
    redactions = revealing.filter(isnotnull("doc")).select("doc", "term", "replacement")
    global_terms = materialize(
        revealing.filter(isnull("doc")).select("term", "replacement")
    )
    if get_stored_row_count(global_terms):
        doc_terms = texts.select(
            "doc", explode(_extract_terms(col("text"))).alias("term")
        )
        redactions = redactions.unionByName(
            join_sparse(doc_terms, global_terms, "term")
        )
    pairs = redactions.groupBy("doc").agg(
        sort_array(collect_set(struct("term", "replacement"))).alias("pairs")
    )
    return materialize(
        pairs.selectExpr(
            "doc", "pairs.term AS terms", "pairs.replacement AS replacements"
        )
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _find_docs_with_identifiers(docs: DataFrame) -> DataFrame:
    """Return the rows that contain an identifier, with their ``entities``, ``terms`` and ``near`` terms."""

    def hash_entity(identifier: Column) -> Column:
        kind = identifier["kind"]
        value = identifier["match"]["value"]
        canonical = when(kind.isin("card", "phone"), extract_digits(value)).otherwise(
            lower(value)
        )
        return xxhash64(kind, canonical)

    def extract_near_terms(identifier: Column) -> Column:
        match = identifier["match"]
        max_chars = lit(NEAR_CHARACTERS)
        before, within, after = (
            regexp_extract_all(lower(part), lit(TERM_PATTERN), 0)
            for part in (
                right(match["before"], max_chars),
                match["value"],
                left(match["after"], max_chars),
            )
        )
        return concat(
            F.slice(reverse(before), 1, NEAR_TERMS),
            within,
            F.slice(after, 1, NEAR_TERMS),
        )

    texts = docs.select(
        monotonically_increasing_id().alias("row"),
        document_key().alias("doc"),
        text_or_empty().alias("text"),
    )
    # Use explode to drop rows without identifiers; a plain filter would scan each text twice.
    nonempty_matches = explode(
        F.filter(array(extract_identifiers(col("text"))), lambda arr: size(arr) > 0)
    )
    return (
        texts.withColumn("found", nonempty_matches)
        .select(
            "row",
            "doc",
            array_distinct(transform("found", hash_entity)).alias("entities"),
            array_distinct(flatten(transform("found", extract_near_terms))).alias(
                "near"
            ),
            _extract_terms(col("text")).alias("terms"),
        )
        .withColumn("context_id", xxhash64("terms"))
    )


def _resolve_overlapping_edits(edits: Column) -> Column:
    """Set ``covered`` to the maximum end byte of the preceding edits, and drop fully covered term edits."""
    running_max_end = concat(array(lit(0)), prefix_scan(edits["end_byte"], greatest))
    annotated = zip_with(
        edits,
        F.slice(running_max_end, 1, size(edits)),
        lambda edit, end: edit.withField("covered", end),
    )
    return F.filter(
        annotated,
        lambda edit: (edit["kind"] != "term") | (edit["end_byte"] > edit["covered"]),
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply the edits to the text, slicing by byte offset to avoid rescanning it for every slice."""

    def rewrite(text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, greatest(end - start, lit(0))).cast(
                "string"
            )

        segments = transform(
            edits,
            lambda edit: concat(
                slice_text(edit["covered"], edit["first_byte"]), edit["replacement"]
            ),
        )
        suffix = slice_text(array_max(edits["end_byte"]), octet_length(text_bytes))
        return concat(array_join(segments, ""), suffix)

    return when(size(edits) == 0, text).otherwise(bind(text.cast("binary"), rewrite))
