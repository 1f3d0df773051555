"""Detect benchmark contamination in documents using MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so the search
instead counts how many of the item's smallest shingle hashes (its MinHash signature) appear in the
document. Items are partitioned by size, and each partition uses the signature length required by
its largest items. A document only probes partitions whose items it is long enough to contain.
Items shorter than a shingle are searched with windows of their own ``width``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from halfstar.llm.expressions import bind, document_key, text_or_empty
from halfstar.llm.sparse_join import join_sparse
from halfstar.operators.joins import join_lookup
from halfstar.sources.scratch import (
    materialize,
    materialize_with_totals,
    get_stored_row_count,
    tidy,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Signature hashes in addition to the number allowed to be missing. A candidate must match about
# this many, so a common phrase alone does not produce a candidate.
MIN_SIGNATURE_MATCHES = 3

# Broadcast threshold. Signature rows are fixed-width, and this many make a hash table of about
# 100 MB. Above it, the documents' shingle hashes are matched with a shuffle join instead.
BROADCAST_HASHES = 2_000_000


@tidy
def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold_percent: int = 80,
) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item.

    Words are lowercased runs of letters and digits. A document contains an item if it has at least
    ``threshold_percent`` of the item's distinct shingles. A signature is longer than the number of
    shingles allowed to be missing, so there are no false negatives, and every candidate is verified
    against all of the item's shingles.

    Args:
        docs: ``doc_id`` and ``text``.
        items: ``item_id`` and ``text``.

    Returns ``doc_id``, ``item_id``, the item's ``n_shingles``, ``n_shared``, ``containment`` and
    the document key ``doc``.

    An item shorter than a shingle is treated as one shingle and matches every document containing
    that word sequence, however common. Texts that are null or have no words match nothing, and long
    texts are searched in full. Null ids are preserved, and rows with the same id and text are
    deduplicated. Other columns are ignored, and either input may be empty.
    """
    items = items.select(
        "item_id",
        least(F.size(_words()), lit(shingle_words)).alias("width"),
        _shingles(_words(), lit(shingle_words)).alias("shingles"),
    )
    items, totals = materialize_with_totals(
        items.distinct()
        .filter(F.size("shingles") > 0)
        .withColumn("item", monotonically_increasing_id()),
        widths=collect_set("width"),
        shingles=F.sum(F.size("shingles")),
    )
    signatures = materialize(_build_signatures(items, threshold_percent))
    if get_stored_row_count(signatures) <= BROADCAST_HASHES:
        signatures = broadcast(signatures)

    texts = docs.select(document_key().alias("doc"), "text")
    widths = sorted(totals["widths"] or [shingle_words])
    candidates = materialize(
        _explode_shingle_hashes(texts, widths)
        .drop("shingle")
        .join(signatures, "hash")
        .filter(col("doc_size") >= col("smallest_host"))
        .groupBy("doc", "item", "needed")
        .agg(count_distinct("hash").alias("matched"))
        .filter(col("matched") >= col("needed"))
        .select("doc", "item")
    )

    # Shingle each candidate document once, regardless of how many items it may contain.
    doc_shingles = _explode_shingle_hashes(
        join_sparse(
            texts, materialize(candidates.select("doc").distinct()), "doc", "semi"
        ),
        widths,
    )
    if (totals["shingles"] or 0) <= BROADCAST_HASHES:
        item_hashes = items.select(explode("shingles")).select(
            xxhash64(split("col", " ")).alias("hash")
        )
        doc_shingles = doc_shingles.join(broadcast(item_hashes), "hash", "semi")
    item_shingles = join_lookup(candidates, items, "item", how="inner").select(
        "doc",
        "item",
        "item_id",
        F.size("shingles").cast("long").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    overlaps = materialize(
        item_shingles.join(doc_shingles, ["doc", "shingle"], "semi")
        .groupBy("doc", "item", "item_id", "n_shingles")
        .agg(count("*").alias("n_shared"))
    )
    return overlaps.filter(
        100 * col("n_shared") >= threshold_percent * col("n_shingles")
    ).select(
        "doc.doc_id",
        "item_id",
        "n_shingles",
        "n_shared",
        (col("n_shared") / col("n_shingles")).alias("containment"),
        "doc",
    )


def remove_contaminated_docs(
    docs: DataFrame, matches: DataFrame, min_shingles: int = 4
) -> DataFrame:
    """Drop the documents flagged in ``matches``, the output of :func:`find_contamination`.

    Items with fewer than ``min_shingles`` shingles (under eight words by default) are ignored,
    because they can appear in clean text by chance.
    """
    flagged_keys = materialize(
        matches.filter(col("n_shingles") >= min_shingles).select("doc").distinct()
    )
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("whole"))
    return join_sparse(keyed_docs, flagged_keys, "doc", "anti").select("whole.*")


def _build_signatures(items: DataFrame, threshold_percent: int) -> DataFrame:
    """Return one row per item and signature hash, with the required match count in ``needed``.

    Partition p holds the items with 2 ** p to 2 ** (p + 1) - 1 shingles.
    """

    def max_missing(size: Column) -> Column:
        return floor(size.cast("long") * (100 - threshold_percent) / 100).cast("int")

    min_item_size = F.pow(2, length(F.bin(F.size("shingles"))) - 1).cast("int")
    signature_length = max_missing(2 * min_item_size - 1) + MIN_SIGNATURE_MATCHES
    hashes = transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    hashes = array_sort(array_distinct(hashes))
    with_signatures = items.withColumn(
        "signature", F.slice(hashes, 1, signature_length)
    )
    return with_signatures.select(
        "item",
        (min_item_size - max_missing(min_item_size)).alias("smallest_host"),
        (F.size("signature") - max_missing(F.size("shingles"))).alias("needed"),
        explode("signature").alias("hash"),
    )


def _explode_shingle_hashes(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode texts into shingles and their hashes for each width, streaming rows through codegen."""
    words, width = col("words"), col("width")
    return (
        texts.select("doc", _words().alias("words"))
        .select("doc", "words", explode(lit(widths)).alias("width"))
        .select("doc", "words", "width", explode(_starts(words, width)).alias("start"))
        .select(
            "doc",
            F.size(words).alias("doc_size"),
            xxhash64(F.slice(words, "start", width)).alias("hash"),
            array_join(F.slice(words, "start", width), " ").alias("shingle"),
        )
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _starts(words: Column, width: Column) -> Column:
    last_start = greatest(F.size(words) - width + 1, lit(1))
    return when(F.size(words) > 0, sequence(lit(1), last_start))


def _shingles(words: Column, width: Column) -> Column:
    """Return the distinct shingles as space-joined strings, or null if there are no words.

    Spark's set functions hash strings, but would compare arrays of words pairwise.
    """

    def build_shingles(bound_words: Column) -> Column:
        starts = _starts(bound_words, width)
        return transform(
            starts, lambda start: array_join(F.slice(bound_words, start, width), " ")
        )

    return array_distinct(bind(words, build_shingles))
