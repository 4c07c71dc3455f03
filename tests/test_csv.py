"""Test the strict CSV readers and the permissive line loader. The malformed files are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from reelkin import read_movies, read_ratings
from reelkin.plans import loading, loading_sql
from reelkin.sources.csv_files import write_csv
from reelkin.sources.csv_lines import RATING_FIELDS, parse_lines, read_lines
from reelkin.sources.tables import read_table
from tests.brute_force import EUCLIDEAN, ReferenceModel, compute_mean_cells
from tests.compare import assert_same_rows, collect_rows, run_sql


@pytest.fixture
def csv_file(tmp_path):
    def write(text, name="table.csv"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


def test_columns_are_resolved_by_name(spark, csv_file):
    path = csv_file(
        "\ufeffmovieId,timestamp,userId,rating\r\n7,1,5000000000,4.5\r\n8,1,2,NA\r\n9,1,2,\r\n"
    )
    assert_same_rows(
        read_ratings(spark, path), [(5_000_000_000, 7, 4.5), (2, 8, None), (2, 9, None)]
    )


def test_titles_preserve_quotes_and_whitespace(spark, csv_file):
    path = csv_file(
        '\ufefftitle,movieId\n"Harbor, The ""Lost"" (1999)",1\nN/A,2\n,3\n padded ,4\n'
    )
    expected = [(1, 'Harbor, The "Lost" (1999)'), (2, None), (3, None), (4, " padded ")]
    assert_same_rows(read_movies(spark, path), expected)


def test_movies_csv_round_trip(spark, odd_dir, tmp_path):
    movies_df = read_table(spark, odd_dir, "movies")
    write_csv(
        movies_df.withColumnRenamed("movie_id", "movieId"), f"{tmp_path}/movies.csv"
    )
    expected = [
        (movie_id, None if title in ("", "NA") else title)
        for movie_id, title, _ in collect_rows(movies_df)
    ]
    assert_same_rows(read_movies(spark, f"{tmp_path}/movies.csv"), expected)


def test_missing_column_raises(spark, csv_file):
    with pytest.raises(ValueError, match="lacks the column rating"):
        read_ratings(spark, csv_file("userId,movieId,stars\n1,1,4\n"))


@pytest.mark.parametrize(
    "line",
    [
        ",9,4",
        "NA,9,4",
        "1.5,9,4",
        "1,m-9,4",
        "1,99999999999999999999,4",
        "1,9,four",
        "1",
    ],
)
def test_malformed_field_raises_even_if_row_is_filtered_out(spark, csv_file, line):
    ratings_df = read_ratings(
        spark, csv_file(f"userId,movieId,rating\n1,1,4\n{line}\n")
    )
    with pytest.raises(PySparkException, match="must be a"):
        ratings_df.filter("movie_id = 1").collect()


def test_mismatched_headers_across_files_raise(spark, csv_file, tmp_path):
    csv_file("userId,movieId,rating\n1,2,4\n", "a.csv")
    csv_file("movieId,userId,rating\n1,2,4\n", "b.csv")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_ratings(spark, str(tmp_path)).collect()


def test_line_numbers_are_continuous_across_file_splits(spark, csv_file, configure):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    path = csv_file(
        "rating,userId,movieId\r\n"
        + "".join(f"4,{line_no},1\r\n" for line_no in range(2, 400))
    )
    parsed_df = parse_lines(read_lines(spark, path), RATING_FIELDS)
    assert_same_rows(
        parsed_df.select("line_no", "user_id"),
        [(line_no, line_no) for line_no in range(2, 400)],
    )


def test_fit_model_from_csv_matches_reference(spark, odd_dir):
    movies, ratings = (
        [row[3:] for row in collect_rows(run_sql(query, odd_dir)) if row[2] == "ok"]
        for query in (loading_sql.MOVIE_LINES, loading_sql.RATING_LINES)
    )
    reference = ReferenceModel(compute_mean_cells(movies, ratings), EUCLIDEAN)
    expected = [
        (
            title,
            row,
            reference.n_users[title],
            10,
            np.linalg.norm(reference.vectors[title]),
        )
        for title, row in reference.titles.items()
    ]
    assert_same_rows(loading.fit_model_from_csv(spark, odd_dir), expected)


def test_movies_csv_without_multiline_records_is_read_in_multiple_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 2_000})
    movies = [(movie_id, f'Film, "{movie_id}"') for movie_id in range(500)]
    (tmp_path / "movies.csv").write_text(
        "movieId,title\n"
        + "".join(f'{movie_id},"Film, ""{movie_id}"""\n' for movie_id, _ in movies)
    )
    movies_df = read_movies(spark, f"{tmp_path}/movies.csv")
    assert movies_df.rdd.getNumPartitions() > 1
    assert_same_rows(movies_df, movies)
