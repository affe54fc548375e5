"""Tests that jobs with data-dependent control flow handle empty input tables."""

import pytest

from tests.compare import collect_rows
from tillwise.jobs import TABLE_JOBS

JOBS_WITH_DEFAULT_ROW = [
    "affinity_baseline",
    "approx_segment_thresholds",
    "dataset_totals",
    "segment_thresholds",
]


@pytest.mark.parametrize("job", JOBS_WITH_DEFAULT_ROW)
def test_empty_input_returns_single_row_of_zeros(spark, data_dir, job):
    (row,) = collect_rows(TABLE_JOBS[job](spark, data_dir()))
    assert set(row) == {0}
