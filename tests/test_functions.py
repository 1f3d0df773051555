from datetime import UTC, date, datetime

from pyspark.sql.functions import unix_seconds

from halfstar.functions.metrics import (
    prediction_error,
    round_for_report,
    rmse,
    strict_rmse,
)
from halfstar.functions.times import nearest_week, quarter_start, utc_date
from halfstar.functions.titles import has_year, release_year, strip_year
from tests.support import assert_same_rows, create_df


def test_title_parsing_uses_only_first_year_match(spark):
    cases = [
        ("2001 (1968)", True, 1968, "2001"),
        ("Alias (a.k.a. B) (1960)", True, 1960, "Alias (a.k.a. B)"),
        ("Twice (1984) (2001)", True, 1984, "Twice (2001)"),
        ("Two\nlines\t(1984)\n (2001) $1", True, 1984, "Two\nlines\n (2001) $1"),
        ("Tight(1999)", False, None, "Tight(1999)"),
        ("Range (1999-2001)", False, None, "Range (1999-2001)"),
        ("Wide (１９９９)", False, None, "Wide (１９９９)"),
        ("", False, None, ""),
        (None, False, None, None),
    ]
    titles_df = create_df(spark, "title STRING", [case[:1] for case in cases])
    assert_same_rows(
        titles_df.select("title", has_year(), release_year(), strip_year()), cases
    )


def test_nearest_week_boundary_is_wednesday_noon(spark):
    cases = [
        (820_670_399, date(1995, 12, 31)),
        (820_670_400, date(1996, 1, 7)),
        (820_972_800, date(1996, 1, 7)),
        (0, date(1970, 1, 4)),
        (-43_200, date(1970, 1, 4)),
        (-43_201, date(1969, 12, 28)),
        (9_999_999_999, date(2286, 11, 21)),
        (10_000_000_000, None),
        (-(2**63), None),
        (None, None),
    ]
    timestamps_df = create_df(spark, "epoch_s BIGINT", [case[:1] for case in cases])
    assert_same_rows(timestamps_df.select("epoch_s", nearest_week()), cases)


def test_dates_and_quarters_use_utc(spark):
    quarter_end = datetime(2008, 3, 31, 23, 59, 59, tzinfo=UTC)
    timestamp_df = create_df(spark, "at TIMESTAMP", [[quarter_end]]).withColumn(
        "s", unix_seconds("at")
    )
    actual = timestamp_df.select(utc_date("at"), quarter_start("s")).first()
    assert actual == (date(2008, 3, 31), date(2008, 1, 1))


def test_strict_rmse_is_null_when_a_prediction_is_missing(spark):
    scored_df = create_df(
        spark, "rating DOUBLE, prediction DOUBLE", [(1.0, 3.0), (2.0, None)]
    )
    assert scored_df.agg(
        strict_rmse(prediction_error()), rmse(prediction_error())
    ).first() == (None, 2.0)
    assert scored_df.dropna().agg(strict_rmse(prediction_error())).first() == (2.0,)


def test_round_for_report_rounds_half_to_even(spark):
    rounded_df = create_df(spark, "x DOUBLE", [[0.03125], [0.09375]]).select(
        round_for_report("x")
    )
    assert_same_rows(rounded_df, [[0.0312], [0.0938]])
