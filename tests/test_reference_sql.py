"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from oracle import compare
from threadlens.plans import jobs
from threadlens.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    problems = compare(getattr(jobs, name)(spark, tables), tables, REFERENCE_SQL[name])
    assert not problems, problems
