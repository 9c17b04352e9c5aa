"""Every batch job equals its reference SQL, on the small table set and on the table set with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import batch
from ledgerline.plans.reference_sql import BY_RESULT
from tests.compare import assert_same, duckdb_over

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", sorted(BY_RESULT))
def test_job_equals_reference_sql(spark, folder, name):
    df = getattr(batch, name)(spark, folder)
    assert_same(df, duckdb_over(folder), BY_RESULT[name])
