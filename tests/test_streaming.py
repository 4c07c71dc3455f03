"""Streaming jobs produce the same result across multiple micro-batches and after a mid-batch failure."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from reelkin import read_published
from reelkin.scratch import resolve_hadoop_path
from reelkin.streaming import requests
from tests.brute_force import get_expected_results
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import at, make_edge_case_tables, write_rows


def write_input_batch(source_dir, tables, table_names, batch_index):
    """Write one of three input files for each table. Rows are not ordered by event time, so many arrive late."""
    for name in table_names:
        write_rows(
            source_dir / f"{name}.parquet" / f"part-{batch_index}.parquet",
            name,
            tables[name][batch_index::3],
        )


def test_requests_are_processed_exactly_once_with_same_model_after_restart(
    spark, odd_dir, tmp_path, fail_next_write
):
    tables = make_edge_case_tables()
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    for name in ("movies", "ratings"):
        write_rows(source / f"{name}.parquet", name, tables[name])
    write_input_batch(source, tables, ["title_requests"], 0)
    fail_next_write(f"{output}/rejects/")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        requests.stream_recommendations(spark, str(source), output)

    write_rows(source / "ratings.parquet", "ratings", [])
    for batch_index in (1, 2):
        write_input_batch(source, tables, ["title_requests"], batch_index)
    responses = requests.stream_recommendations(
        spark, str(source), output, files_per_batch=1
    )
    assert_same_rows(responses, get_expected_results(odd_dir).stream_recommendations())
    unanswered_ids = {row[0] for row in tables["title_requests"]} - {
        row[0] for row in collect_rows(responses)
    }
    assert sorted(
        row[0] for row in collect_rows(read_published(spark, f"{output}/rejects"))
    ) == sorted(unanswered_ids)
