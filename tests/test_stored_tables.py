"""Tests for stored tables and the jobs that maintain them: idempotency, write failures and quarantined rows."""

from __future__ import annotations

import pytest

from reelkin import read_published
from reelkin.plans import loading, matrix
from reelkin.sources.stored import StoredTable, merge_latest_by, publish
from tests.brute_force import get_expected_results
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.made_up import at, make_edge_case_tables, write_tables
from tests.test_jobs import SQL_JOBS


def test_publish_replaces_table_atomically_without_affecting_readers(
    spark, tmp_path, fail_next_write
):
    first_version = publish(spark.range(3), str(tmp_path))
    fail_next_write(str(tmp_path))
    with pytest.raises(OSError):
        publish(spark.range(4), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3
    assert publish(spark.range(5), str(tmp_path)).count() == 5
    assert first_version.count() == 3
    assert len(StoredTable(spark, str(tmp_path)).superseded()) == 1


def test_read_published_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, f"{tmp_path}/nothing")


def test_upserts_remain_idempotent_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), merge_latest_by("id"))
    for load_id in [*range(19), 3]:
        table.add(
            spark.range(load_id % 3, 3, numPartitions=1).selectExpr(
                "id", f"{load_id} AS value"
            ),
            f"load_{load_id}",
        )
    assert table.superseded()
    assert_same_rows(table.read(), [(0, 18), (1, 18), (2, 18)])
    assert_same_rows(table.read(spark.range(1)), [(0, 18)])
    with pytest.raises(ValueError, match="merge function"):
        read_published(spark, str(tmp_path))


def test_reloading_file_is_idempotent(spark, odd_dir, tmp_path):
    job = loading.load_ratings_csv
    output = f"{tmp_path}/output"
    initial_lines = [
        line
        for line in make_edge_case_tables()["rating_csv_lines"]
        if line[0] == "b.csv"
    ]
    job(spark, write_tables(tmp_path, {"rating_csv_lines": initial_lines}), output)
    assert_same_rows(
        job(spark, odd_dir, output), collect_rows(run_sql(SQL_JOBS[job], odd_dir))
    )
    assert ("b.csv", 2, "3,2,four", "bad_rating") in collect_rows(
        read_published(spark, f"{output}/ratings/quarantine")
    )


def test_stored_title_index_decodes_matrix_entries(spark, odd_dir, tmp_path):
    entries = matrix.prepare_matrix(spark, odd_dir, str(tmp_path))
    decoded = entries.drop("title").join(
        read_published(spark, f"{tmp_path}/title_index"), "item_idx"
    )
    assert_same_rows(decoded.select(entries.columns), collect_rows(entries))


def test_incremental_load_adds_appended_lines_and_raises_on_modified_line(
    spark, odd_dir, tmp_path
):
    job = loading.load_ratings_csv
    output = f"{tmp_path}/output"
    lines = make_edge_case_tables()["rating_csv_lines"]
    job(
        spark,
        write_tables(
            tmp_path / "start",
            {"rating_csv_lines": [line for line in lines if line[1] < 6]},
        ),
        output,
    )
    assert_same_rows(
        job(spark, odd_dir, output), collect_rows(run_sql(SQL_JOBS[job], odd_dir))
    )
    modified_lines = [("b.csv", 1, "userId,movieId,rating"), ("b.csv", 2, "3,2,4")]
    with pytest.raises(ValueError, match="line 2 of b.csv has changed"):
        job(
            spark,
            write_tables(tmp_path / "mended", {"rating_csv_lines": modified_lines}),
            output,
        )
