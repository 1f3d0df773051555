"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Extra columns whose names collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    "doc row key hash line lines words tokens size score language whole order old shard slot "
    "position target spans kept n_lines n_words component_id set_id text_id item place level"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    n_words: int, seed: int, syllables: str = "th he in er an re on at en ing tion ou"
) -> str:
    """Generate random words of one to four ``syllables`` each, twelve words per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def replace_words(text: str, indices: Iterable[int], prefix: str = "x") -> str:
    """Replace each word at ``indices`` with ``prefix`` followed by its index."""
    words = split_words(text)
    for index in indices:
        words[index] = f"{prefix}{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty/blank/very long texts, and duplicate IDs and rows."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c", "en", None),
        (9004, "Ünïcode İ ẞ 😀   #$ \x00 é", None, None),
        (9005, generate_text(60_000, seed=1), "en", "books"),
        (9006, "a" * 200_000 + " " + "7" * 200_000, "en", "books"),
        (9007, generate_text(70, seed=2), "en", "web"),
        (9007, generate_text(70, seed=2), "en", "web"),
        (9007, generate_text(80, seed=3), "en", "news"),
        (None, generate_text(90, seed=4), "en", "news"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition corpus with ``CONFLICTING_COLUMNS``. Omitted fields are null."""
    df = create_df(spark, SCHEMA, [(*row, None, None)[:4] for row in rows])
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def corpus_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with documents and benchmark views over ``data_dir``."""
    connection = duckdb.connect()
    for name in "documents", "benchmark":
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of (ID, vector, label) rows with conflicting extra columns."""
    df = create_df(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT", rows)
    conflicting_columns = (
        "vector row norm block cell window score rank is_anchor".split()
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(conflicting_columns, lit("extra"))
    )


def make_edge_case_vectors() -> list[tuple]:
    """Build rows with nulls in each column, empty/zero/short/non-finite vectors, and a duplicate."""
    return [
        (9000, None, 1),
        (9100, [1.0, None], 1),
        (9200, [float("nan"), 1.0], 2),
        (9300, [1.0, float("-inf")], 1),
        (9400, [], 1),
        (9500, [0.0, -0.0], 2),
        (9600, [0.5], None),
        (9700, [-0.75, 0.5, 0.25], 0),
        (9701, [0.25, 0.5], 2),
        (9701, [0.25, 0.5], 2),
        (None, [1.0, 1.0], 1),
    ]
