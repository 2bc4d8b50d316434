"""Every query with a reference statement returns the same rows as that statement, on regular and odd data."""

from __future__ import annotations

import pytest

from layercake import queries
from layercake.plans import reference_sql
from tests.conftest import assert_same_rows, duck_for

STATED = reference_sql.names()
SILVER = list(reference_sql.SILVER_QUERIES)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_dir
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_for(folder)


@pytest.mark.parametrize("name", STATED)
def test_query_matches_reference(spark, folder, con, name):
    df = getattr(queries, name)(spark, folder)
    assert_same_rows(df, con, reference_sql.statement(name))


@pytest.mark.parametrize("name", SILVER)
def test_silver_matches_reference(spark, folder, con, name):
    df = getattr(queries, name)(spark, folder)
    assert_same_rows(df, con, reference_sql.statement(name), drop=("dwh_create_date",))
