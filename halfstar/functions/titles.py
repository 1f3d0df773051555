"""Release year parsing for titles formatted as ``TITLE (YEAR)``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, regexp_replace

# Matches one whitespace character followed by four digits in parentheses (ASCII only).
YEAR_PATTERN = r"\s\((\d{4})\)"


def has_year(title_col: str = "title") -> Column:
    """Return whether ``YEAR_PATTERN`` matches anywhere in the title; false for a null title."""
    return coalesce(col(title_col).rlike(YEAR_PATTERN), lit(False))


def release_year(title_col: str = "title") -> Column:
    """Extract the year from the first ``YEAR_PATTERN`` match, or null if there is none."""
    return regexp_extract(title_col, YEAR_PATTERN, 1).try_cast("int")


def strip_year(title_col: str = "title") -> Column:
    """Remove the first ``YEAR_PATTERN`` match, preserving later matches and all other text."""
    return regexp_replace(title_col, f"(?s){YEAR_PATTERN}(.*)", "$2")
