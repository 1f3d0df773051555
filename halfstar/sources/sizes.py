"""DataFrame size estimates based on input file sizes and row counts."""

import re
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.scratch import get_stored_row_count, stored_table_of

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# First letters of Spark's byte size units. Each unit is 1,024 times the previous one.
_UNITS = "bkmgtp"


def input_sizes(df: DataFrame) -> list[int]:
    """Return the byte size of each intermediate table ``df`` reads, plus one total for other files.

    Filters and projections do not reduce these sizes. The list is empty if there are no input files.
    """
    tables_by_file = {file: stored_table_of(file) for file in df.inputFiles()}
    sizes = [table.n_bytes for table in set(tables_by_file.values()) if table]
    if external_files := frozenset(
        file for file, table in tables_by_file.items() if not table
    ):
        sizes.append(_file_bytes(df.sparkSession, external_files))
    return sizes


def get_max_row_count(df: DataFrame) -> int:
    """Return an upper bound on the row count of a projection or filter of a stored table.

    Intermediate tables use the count recorded at write time. Other inputs trigger a count.
    """
    row_count = get_stored_row_count(df)
    return df.count() if row_count is None else row_count


def broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes; negative if auto-broadcast is disabled."""
    setting = df.sparkSession.conf.get(BROADCAST_SETTING).strip().lower()
    number, unit = re.match(rf"(-?\d+)([{_UNITS}]?)", setting).groups()
    return int(number) * 1024 ** _UNITS.index(unit or "b")


@lru_cache(maxsize=32)
def _file_bytes(spark: SparkSession, uris: frozenset[str]) -> int:
    """Sum file sizes from metadata only. Wildcards are escaped because the reader expands globs."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return (
        spark.read.format("binaryFile").load(paths).agg(F.sum("length")).first()[0] or 0
    )
