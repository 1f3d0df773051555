"""Cross-document line deduplication using a log-structured index of line hashes."""

import uuid
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from halfstar.llm.expressions import ascii_lower, document_key, text_or_empty
from halfstar.llm.sparse_join import join_sparse
from halfstar.sources.scratch import (
    materialize,
    release,
    release_folder,
    scratch_folder,
)
from halfstar.sources.tables import union_all

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

# Identify each line by two 64-bit hashes, since a single hash would collide at trillions of lines.
HASH_COLUMNS = ["hash_a", "hash_b"]


class SortedRun(NamedTuple):
    """An immutable table of distinct line hashes, bucketed and sorted by hash."""

    table: str
    folder: str


class LineIndex:
    """A log-structured index of line hashes, stored in levels of sorted runs.

    Each hash is stored in exactly one run, with ``n_docs`` and ``keeper`` (the largest document id)
    from the first batch that contained it. Updates from later batches are stored as separate deltas.
    All runs use the same bucketing, so lookups and compaction never shuffle stored hashes.

    Args:
        fan_in: When a level reaches this many runs, they are compacted into one run at the next level.
    """

    def __init__(self, spark: SparkSession, fan_in: int = 3) -> None:
        if fan_in < 2:
            raise ValueError("A compaction needs at least two runs.")
        self._spark, self._fan_in = spark, fan_in
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._repeats: list[DataFrame] = []
        self.levels: list[list[SortedRun]] = []

    def __enter__(self) -> "LineIndex":
        return self

    def __exit__(self, *_: object) -> None:
        self._drop(self._runs())
        release(*self._repeats)
        self.levels, self._repeats = [], []

    def add(self, lines: DataFrame) -> None:
        """Index a batch of :func:`hash_lines` output. All lines of a document id must be in one batch."""
        batch = (
            lines.select(*HASH_COLUMNS, "doc.doc_id")
            .distinct()
            .groupBy(*HASH_COLUMNS)
            .agg(count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        )
        existing_runs = self._runs()
        if not existing_runs:
            self._insert(self._write(batch), level=0)
            return
        batch = materialize(batch)
        run = self._write(reduce(self._without, existing_runs, batch))
        self._repeats.append(materialize(self._without(batch, run)))
        release(batch)
        self._insert(run, level=0)

    def shared_lines(self, min_docs: int) -> DataFrame:
        """Return the hashes found in at least ``min_docs`` documents, each with its ``keeper``."""
        partial_counts = union_all(
            [*(self._spark.table(run.table) for run in self._runs()), *self._repeats]
        )
        totals = partial_counts.groupBy(*HASH_COLUMNS).agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )
        return totals.filter(col("n_docs") >= min_docs).drop("n_docs")

    def _runs(self) -> list[SortedRun]:
        return [run for level in self.levels for run in level]

    def _without(self, hashes: DataFrame, run: SortedRun) -> DataFrame:
        return hashes.join(
            self._spark.table(run.table).hint("merge"), HASH_COLUMNS, "left_anti"
        )

    def _insert(self, run: SortedRun, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self._fan_in:
            runs_to_compact = self.levels[level]
            merged = self._write(
                union_all(self._spark.table(run.table) for run in runs_to_compact)
            )
            self.levels[level] = []
            self._drop(runs_to_compact)
            self._insert(merged, level + 1)

    def _write(self, hashes: DataFrame) -> SortedRun:
        run = SortedRun(
            f"line_run_{uuid.uuid4().hex}", scratch_folder(self._spark, "line-run")
        )
        writer = hashes.repartition(self._buckets, *HASH_COLUMNS).write.format(
            "parquet"
        )
        writer.bucketBy(self._buckets, *HASH_COLUMNS).sortBy(*HASH_COLUMNS).saveAsTable(
            run.table, path=run.folder
        )
        return run

    def _drop(self, runs: Iterable[SortedRun]) -> None:
        for run in runs:
            self._spark.sql(f"DROP TABLE {run.table}")
            release_folder(self._spark, run.folder)


def hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc``, ``line_no`` and hashes for each normalized line of at least ``min_length`` code points."""
    lines = docs.select(
        document_key().alias("doc"), posexplode(_split_lines()).alias("line_no", "line")
    )
    stripped = btrim("line", lit(WHITESPACE_CHARS))
    keys = lines.filter(length(stripped) >= min_length).withColumn(
        "key", ascii_lower(stripped)
    )
    hashes = (xxhash64(lit(name), "key").alias(name) for name in HASH_COLUMNS)
    return keys.select("doc", "line_no", *hashes)


def dedup_lines(
    docs: DataFrame,
    min_docs: int = 3,
    min_length: int = 20,
    batches: int = 4,
    fan_in: int = 3,
) -> DataFrame:
    """Remove frequently duplicated lines from all but one of the documents that contain them.

    Texts are split on line feeds. Each line is normalized by trimming whitespace and lowercasing
    ASCII letters. A normalized line of at least ``min_length`` code points that appears in at least
    ``min_docs`` documents is kept only in the document with the largest id. Documents are added to
    a :class:`LineIndex` in batches; their number, ``batches``, does not affect the result.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines`` (the original
    line count) and ``n_dropped``.

    Null or empty text counts as one empty line, and long texts are not truncated. Rows with the
    same id count as one document, and null ids sort first. Other columns are ignored, and empty
    input returns an empty result.
    """
    lines = materialize(hash_lines(docs, min_length))
    batch_no = pmod(xxhash64("doc.doc_id"), lit(batches))
    with LineIndex(docs.sparkSession, fan_in) as index:
        for batch in range(batches):
            index.add(lines.filter(batch_no == batch))
        duplicate_hashes = materialize(index.shared_lines(min_docs))

    # Adaptive query execution splits the skewed partitions caused by very common lines.
    lines_to_drop = materialize(
        lines.join(duplicate_hashes, HASH_COLUMNS)
        .filter(~col("doc.doc_id").eqNullSafe(col("keeper")))
        .groupBy("doc")
        .agg(collect_set("line_no").alias("dropped"))
    )
    release(lines, duplicate_hashes)

    joined = join_sparse(
        docs.select(document_key().alias("doc"), "text"), lines_to_drop, "doc", "left"
    )
    joined = joined.select("doc.doc_id", "dropped", _split_lines().alias("lines"))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    retained_lines = coalesce(
        transform(retained_indices, lambda line_no: col("lines")[line_no]), "lines"
    )
    return joined.select(
        "doc_id",
        array_join(retained_lines, "\n").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")
