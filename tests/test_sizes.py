from pathlib import Path
from urllib.parse import urlparse

import pytest

from halfstar.operators.joins import join_lookup
from halfstar.sources.scratch import materialize, get_stored_row_count
from halfstar.sources.sizes import BROADCAST_SETTING, broadcast_threshold, input_sizes
from tests.support import physical_plan, settings


@pytest.mark.parametrize(
    ("setting", "n_bytes"),
    [
        ("1000", 1000),
        ("10485760b", 10 << 20),
        ("32MB", 32 << 20),
        ("2g", 2 << 30),
        ("-1", -1),
    ],
)
def test_broadcast_threshold_parses_size_units(spark, setting, n_bytes):
    with settings(spark, {BROADCAST_SETTING: setting}):
        assert broadcast_threshold(spark.range(1)) == n_bytes


def test_input_sizes_match_file_sizes_with_special_characters_in_path(spark, tmp_path):
    spark.range(0, 5000, 1, 3).write.parquet(f"{tmp_path}/a b%20[é]{{1}}")
    source_df = spark.read.parquet(f"{tmp_path}/*")
    scratch_df = materialize(spark.range(0, 10, 1, 2))
    source_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/*.parquet"))
    scratch_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in scratch_df.inputFiles()
    )

    joined_df = source_df.join(scratch_df, "id").filter("id > 3")
    assert input_sizes(joined_df) == [scratch_bytes, source_bytes]
    assert (
        get_stored_row_count(scratch_df),
        get_stored_row_count(source_df),
        get_stored_row_count(joined_df),
    ) == (10, None, None)


def test_lookup_without_input_files_defers_broadcast_decision_to_spark(spark):
    large_df = spark.range(10**9)
    assert input_sizes(large_df) == []
    assert "Broadcast" in physical_plan(
        join_lookup(large_df, spark.range(10), "id", salt=False)
    )
    assert "Broadcast" not in physical_plan(
        join_lookup(large_df, spark.range(10**8), "id", salt=False)
    )
