"""Every job with reference SQL returns the same rows as the SQL, on the
small and the odd (nulls, repeated rows and keys) test folders."""

import pytest

from fabyield.plans import jobs
from fabyield.plans.reference_sql import REFERENCE_SQL

from .conftest import data_dir, duck_for
from .helpers import assert_same_rows

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_for(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, ducks, folder, name):
    got = getattr(jobs, name)(spark, data_dir(folder)).collect()
    want = ducks[folder].execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(got, want)


def test_job_columns_follow_reference_sql(spark, ducks):
    folder = data_dir("sf0.01")
    for name, sql in REFERENCE_SQL.items():
        cols = [d[0] for d in ducks["sf0.01"].execute(sql + " LIMIT 0").description]
        assert getattr(jobs, name)(spark, folder).columns == cols, name
