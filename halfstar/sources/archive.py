"""Readers for archives of ``user::movie::rating::time`` and ``movie::title::genres`` lines.

The files have no header and no quoting. Malformed lines never fail a job: they are quarantined
unchanged with a rejection reason so that the source can be fixed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from halfstar.operators.ranking import with_row_number
from halfstar.sources import schemas
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import write_table

SEPARATOR = "::"

# Regex and data type for each field of a rating line, in order. Surrounding whitespace is allowed.
ID_PATTERN = r"\d{1,18}"
RATING_FIELDS = {
    "user_id": (ID_PATTERN, "bigint"),
    "movie_id": (ID_PATTERN, "bigint"),
    "rating": (r"0*(?:[0-4](?:\.\d+)?|5(?:\.0+)?)", "double"),
    "epoch_s": (r"-?\d{1,10}", "bigint"),
}


class ParseResult(NamedTuple):
    """Typed rows parsed from valid lines, and rejected lines with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def read_ratings(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Read rating lines into typed ratings; malformed lines are written to ``rejected_ratings``.

    ``path`` points to UTF-8 text files or a ``.parquet`` table with ``line_no`` and ``line``.
    """
    lines = (
        _read_parquet_lines(spark, path)
        if _is_parquet_path(path)
        else read_text_lines(spark.read, path)
    )
    parsed = split_valid_and_rejected(materialize(parse_rating_lines(lines)))
    write_table(parsed.rejected, output_dir, "rejected_ratings")
    return parsed.accepted


def read_movies(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Read movies with their ``line_no``; lines with no valid id are written to ``rejected_movies``.

    See :func:`read_ratings` for ``path``. Duplicate ids are preserved.
    """
    lines = (
        _read_parquet_lines(spark, path)
        if _is_parquet_path(path)
        else read_numbered_text_lines(spark, path)
    )
    parsed = parse_movie_lines(lines)
    write_table(parsed.rejected, output_dir, "rejected_movies")
    return parsed.accepted


def read_catalogue(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Deduplicate and materialize :func:`read_movies` output, keeping the first line per id."""
    first_entry = min_by(struct("title", "genres"), "line_no").alias("entry")
    movies = read_movies(spark, path, output_dir)
    return materialize(
        movies.groupBy("movie_id").agg(first_entry).select("movie_id", "entry.*")
    )


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each text ``line`` at ``path`` with its source ``file``, in batch or streaming mode."""
    return _read_text(reader, path).select(
        col("_metadata.file_path").alias("file"), "line"
    )


def read_numbered_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with a global ``line_no``, ordered by file path and position in file."""
    lines_with_position = _read_text(spark.read, path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        "line",
    )
    numbered_lines = with_row_number(
        materialize(lines_with_position), "line_no", "file", "block", "place"
    )
    return numbered_lines.select("line_no", "line")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the four typed columns and ``reason``, the first validation check the line fails.

    For valid lines, ``reason`` is null and the now redundant raw ``line`` is set to null.
    """
    line, fields = col("line"), col("_fields")
    is_well_formed = _matches_fields(
        line, *(pattern for pattern, _ in RATING_FIELDS.values())
    )
    reason = (
        when(is_well_formed, lit(None))
        .when(_matches_fields(line, ""), "blank")
        .when(size(fields) != len(RATING_FIELDS), "field_count")
    )
    typed_columns = {}
    for position, (name, (pattern, data_type)) in enumerate(RATING_FIELDS.items()):
        reason = reason.when(~_matches_fields(get(fields, position), pattern), name)
        typed_columns[name] = get(fields, position).try_cast(data_type)
    return (
        lines.withColumn("_fields", split(line, SEPARATOR, len(RATING_FIELDS) + 1))
        .withColumns({"reason": reason.otherwise("blank"), **typed_columns})
        .withColumn("line", when(isnotnull("reason"), line))
        .drop("_fields")
    )


def split_valid_and_rejected(parsed: DataFrame) -> ParseResult:
    """Split the output of :func:`parse_rating_lines` into valid ratings and rejected lines."""
    return ParseResult(
        accepted=parsed.filter("reason IS NULL").select(*RATING_FIELDS),
        rejected=parsed.filter("reason IS NOT NULL").drop(*RATING_FIELDS),
    )


def parse_movie_lines(lines: DataFrame) -> ParseResult:
    """Split lines on the first two separators; missing titles and genres become empty strings."""
    fields = split("line", SEPARATOR, 3)
    movie_id, title, genres = (coalesce(get(fields, i), lit("")) for i in range(3))
    has_valid_id = _matches_fields(movie_id, ID_PATTERN)
    return ParseResult(
        accepted=lines.filter(has_valid_id).select(
            movie_id.try_cast("bigint").alias("movie_id"),
            title.alias("title"),
            genres.alias("genres"),
            "line_no",
        ),
        rejected=lines.filter(~has_valid_id).withColumn("reason", lit("movie_id")),
    )


def _matches_fields(text: Column, *patterns: str) -> Column:
    """Check that ``text`` fully matches the field patterns, allowing ASCII whitespace around each."""
    regex = SEPARATOR.join(rf"\s*+{pattern}\s*+" for pattern in patterns)
    return text.rlike(rf"\A{regex}\z")


def _read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    # Split on line feeds only; carriage returns are preserved in the line text.
    return reader.schema("line STRING").text(path, lineSep="\n")


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_parquet_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LINES).parquet(path)
