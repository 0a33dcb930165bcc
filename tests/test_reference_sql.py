"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from tests.compare import duck, duck_rows, spark_rows
from vistaspark.plans import sql as refsql
from vistaspark.plans.catalog import JOBS


@pytest.mark.parametrize("name", refsql.names())
def test_job_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    got = spark_rows(df)
    want = duck_rows(duck(sf001), refsql.load(name), df.columns)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", refsql.names())
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows")
    df = JOBS[name](spark, odd)
    assert spark_rows(df) == duck_rows(duck(odd), refsql.load(name), df.columns)
