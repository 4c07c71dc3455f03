"""Test every job with empty input tables."""

from __future__ import annotations

import pytest

from reelkin import EmptyModelError, cli
from tests.brute_force import get_expected_results
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.made_up import write_tables
from tests.test_jobs import BRUTE_FORCE_JOBS, SQL_JOBS, job_name

JOBS_REQUIRING_MODEL = {"fit_model_from_csv"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("job", cli.discover_jobs().values(), ids=job_name)
def test_empty_tables(spark, empty_dir, job):
    if job.__name__ in JOBS_REQUIRING_MODEL:
        with pytest.raises(EmptyModelError):
            job(spark, empty_dir)
    elif job in SQL_JOBS:
        assert_same_rows(
            job(spark, empty_dir), collect_rows(run_sql(SQL_JOBS[job], empty_dir))
        )
    elif job in BRUTE_FORCE_JOBS:
        assert_same_rows(
            job(spark, empty_dir),
            getattr(get_expected_results(empty_dir), job.__name__)(),
        )
    else:
        assert job(spark, empty_dir).isEmpty()
