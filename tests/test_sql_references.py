"""Each job that has a SQL statement of its result matches it on whole tables."""

from __future__ import annotations

import os

import pytest

from leadflow.plans import classify, crm, pages, reports, search
from tests.oracle import assert_same


@pytest.mark.parametrize("job", ["platform_quality", "overview_kpis", "top_locations", "score_distribution"])
def test_matches_sql_on_odd_rows(spark, data_root, job):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    odd = odd if os.path.isdir(odd) else os.path.join(data_root, "odd")
    assert_same(getattr(reports, job)(spark, odd), odd, getattr(reports, job.upper() + "_SQL"))
