"""Every batch job against its reference SQL, on the regular and the dirty table sets."""

from __future__ import annotations

import os

import pytest

from tallyloom import catalog
from tallyloom.plans.sql import reference_sql
from tests.compare import assert_same

SQL = reference_sql()
BATCH = sorted(n for n in SQL if hasattr(catalog, n))


def _roots(data_dir):
    roots = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_reference_sql(spark, data_dir, name):
    for root in _roots(data_dir):
        df = getattr(catalog, name)(spark, root)
        assert_same(df, SQL[name], root, catalog.LINE_TABLES)
