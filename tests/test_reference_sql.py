"""Each ready-made job matches its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from pulseboard.plans import catalog
from pulseboard.plans import sql as reference_sql

from conftest import ODD, SF, assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, duck, name):
    job = catalog.JOBS[name]
    actual = rows_of_spark(job(spark, SF))
    expected = rows_of_duck(duck, reference_sql.text(name))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    """The same comparison on a small copy of the tables with NULLs, repeated rows and keys."""
    job = catalog.JOBS[name]
    actual = rows_of_spark(job(spark, ODD))
    expected = rows_of_duck(duck_odd, reference_sql.text(name))
    assert_same_rows(actual, expected)
