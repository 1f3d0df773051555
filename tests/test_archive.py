"""Tests for the archive readers. All input lines, including the malformed ones, are synthetic."""

import gzip

from halfstar.plans.definitions import load_query_sql
from halfstar.sources import archive
from halfstar.sources.tables import table_path
from tests.support import assert_same_rows, connect_duckdb, settings


def test_read_ratings_parses_valid_lines_and_quarantines_malformed_lines_unchanged(
    spark, tmp_path
):
    accepted = {
        "1::2::3.5::4": (1, 2, 3.5, 4),
        " 007 ::\t08 :: 05.000 :: -0000000009\r": (7, 8, 5.0, -9),
        "999999999999999999::0::0::9999999999\x0b": (10**18 - 1, 0, 0.0, 9_999_999_999),
    }
    rejected = {
        "": "blank",
        " \r": "blank",
        "1,2,3,4": "field_count",
        "1::2::3::4::": "field_count",
        "1::2::3::4\r5::6::1::8": "field_count",
        "-1::x::9::y": "user_id",
        "0000000000000000001::2::3::4": "user_id",
        "1:::2::3::4": "movie_id",
        "1::2::5.01::4": "rating",
        "1::2::.5::4": "rating",
        "1::2::４::4": "rating",
        "1::2::3::1200000000000": "epoch_s",
        "1::2::3::4\u0085": "epoch_s",
    }
    lines = [*accepted, *rejected] * 2
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.txt").write_bytes("\n".join(lines[:10]).encode())
    (tmp_path / "in/packed.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[10:]).encode())
    )

    ratings = archive.read_ratings(spark, f"{tmp_path}/in", str(tmp_path))

    assert_same_rows(ratings, list(accepted.values()) * 2)
    quarantined = spark.read.parquet(f"{tmp_path}/rejected_ratings")
    assert_same_rows(quarantined.select("line", "reason"), list(rejected.items()) * 2)
    assert quarantined.select("file").distinct().count() == 2


def test_read_movies_preserves_quotes_and_extra_delimiters(spark, tmp_path):
    lines = [
        '1::"Quoted" Tale (1998)::Féerie',
        "2::A (2000)::X::Y",
        " 03 ::Short",
        "x::B::C",
        "1",
    ]
    (tmp_path / "movies.txt").write_text("\n".join(lines), encoding="utf-8")

    movies = archive.read_movies(spark, f"{tmp_path}/movies.txt", str(tmp_path))

    expected = [
        (1, '"Quoted" Tale (1998)', "Féerie", 1),
        (2, "A (2000)", "X::Y", 2),
        (3, "Short", "", 3),
        (1, "", "", 5),
    ]
    assert_same_rows(movies, expected)
    quarantined = spark.read.parquet(f"{tmp_path}/rejected_movies")
    assert_same_rows(quarantined, [(4, "x::B::C", "movie_id")])


def test_deduplication_keeps_first_line_per_movie_across_files_and_splits(
    spark, tmp_path
):
    lines = [f"{i // 7 % 40}::line {i}::" for i in range(900)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_text("\n".join(lines[:200]))
    (tmp_path / "in/b.txt").write_text("\n".join(lines[200:]))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        movies = archive.read_catalogue(spark, f"{tmp_path}/in", str(tmp_path))

    assert_same_rows(
        movies, [(movie_id, f"line {7 * movie_id}", "") for movie_id in range(40)]
    )


def test_parsed_line_tables_match_reference_queries(spark, awkward_dir, tmp_path):
    readers = {"rating_lines": archive.read_ratings, "movie_lines": archive.read_movies}
    for table, reader in readers.items():
        actual = reader(spark, table_path(awkward_dir, table), str(tmp_path))
        expected = connect_duckdb(awkward_dir).sql(load_query_sql(f"accepted_{table}"))
        assert_same_rows(actual, expected.fetchall())
