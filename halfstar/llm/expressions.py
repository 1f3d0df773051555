"""Shared column expressions for text and arrays."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a document join key from ``doc_id`` and a hash of ``text`` and any ``extra_cols``.

    The key is never null and distinguishes different documents that share an id.
    """
    return struct(col("doc_id"), xxhash64("text", *extra_cols).alias("content"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array without nulls, using an associative ``combine``.

    Each step combines every element with an earlier one, doubling the stride each time, so the cost
    is O(n log n). Appending to an accumulator would be O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        shifted = concat(array_repeat(lit(None), F.pow(2, exponent).cast("int")), acc)
        return zip_with(
            F.slice(shifted, 1, size(acc)),
            acc,
            lambda left, right: when(left.isNull(), right).otherwise(
                combine(left, right)
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return bind(values, scan)


def running_sums(values: Column) -> Column:
    """Return the inclusive cumulative sums of an array."""
    return prefix_scan(values, lambda left, right: left + right)


def sorted_lookup(keys: Column, values: Column, key: Column) -> Column:
    """Look up ``key`` in sorted ``keys`` and return the corresponding value, or null if absent.

    ``keys`` and ``values`` must be plain columns. Uses binary search, whereas a Spark map lookup
    is a linear scan.
    """

    def search_step(index: Column, exponent: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), exponent)
        return when(get(keys, next_index) <= key, next_index).otherwise(index)

    exponents = sequence(log2(size(keys) + 1).cast("int"), lit(0))
    return aggregate(
        exponents,
        lit(-1),
        search_step,
        lambda i: when(get(keys, i) == key, get(values, i)),
    )
