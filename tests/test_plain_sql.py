"""Check every job with an exact result against its reference SQL query."""

import pytest

from tests.compare import assert_matches_sql
from tillwise import plain_sql
from tillwise.jobs import TABLE_JOBS


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("job", plain_sql.list_sql_jobs())
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        TABLE_JOBS[job](spark, data_dir), data_dir, plain_sql.load_job_sql(job)
    )
