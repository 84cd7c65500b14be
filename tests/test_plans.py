"""Physical plan checks: filters reach the scan, no Python in the hot
path, no nested-loop joins except against single rows, HTML not shuffled."""

from __future__ import annotations

import contextlib
import io

from leadflow.plans import pages, reports, search


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        search.search_contractors(spark, sf001).explain("formatted")
    p = buf.getvalue()
    pushed = p.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(lead_score,7)" in pushed and "IsNotNull(location)" in pushed
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "services_offered" in read_schema and "notes" not in read_schema


def test_no_python_and_no_nested_loops(spark, sf001):
    for df in [search.suppressed_leads(spark, sf001), reports.overview_kpis(spark, sf001),
               pages.extract_gumtree_listings(spark, sf001)]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        assert "CartesianProduct" not in p


def test_html_is_not_shuffled(spark, sf001):
    p = plan(pages.extract_gumtree_listings(spark, sf001))
    for line in p.split("\n"):
        if "Exchange" in line:
            assert "html" not in line


def test_a_load_does_not_shuffle_the_stored_table(spark, sf001):
    """Made-up candidates; the stored table is only scanned for their URLs."""
    from leadflow.operators.ingest import new_by_key
    from leadflow.session import store_table
    from leadflow.sources.tables import read_table

    stored = read_table(spark, sf001, "contractor_leads")
    known = stored.first().source_url
    candidates = store_table(spark.createDataFrame([(known, 1), ("https://new.example", 2), (None, 3)], "source_url string, n int"), "test")
    new = new_by_key(candidates, stored)
    assert sorted(r.n for r in new.collect()) == [2, 3]
    scan = [line for line in plan(new).split("\n") if "contractor_leads" in line or "BroadcastHashJoin" in line or "Exchange" in line]
    at = next(i for i, line in enumerate(scan) if "contractor_leads" in line)
    assert "BroadcastHashJoin" in scan[at - 1] and "LeftSemi" in scan[at - 1]
