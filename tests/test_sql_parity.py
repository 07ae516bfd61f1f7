"""Every job that has a DuckDB statement returns the same rows as that statement.

The statements are written independently of the Spark code, straight from
the definition of each result, and run over the same source files.
"""

import pytest

from conftest import assert_same_rows, duck_rows, sf_dir
from visitwise import jobs
from visitwise.plans import sql

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_statement(spark, name, scale):
    folder = sf_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck_rows(sql.statement(name), folder))
