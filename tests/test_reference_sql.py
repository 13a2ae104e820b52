"""Every job that has reference SQL returns the same rows as DuckDB does, on clean and odd tables."""

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from worklens.plans import jobs
from worklens.reference_sql import reference_sql, reference_sql_names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, path), path, reference_sql(name))
