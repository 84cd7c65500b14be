"""Live tables, runs that break off, and jobs whose groups span tasks."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from leadflow.operators import analytics, audit, ingest, search
from leadflow.plans import crm
from leadflow.plans.outputs import commit_run
from leadflow.schemas import DO_NOT_CONTACT, LEAD_CHANGES, OUTREACH_LOGS
from leadflow.sources import read_table
from leadflow.sources.versions import VersionConflict, commit, latest_version, open_live_tables
from tests.test_cases import contractors, customers

DAY = datetime(2025, 6, 1)


def test_tables_switch_together_and_never_overwrite_each_other(spark, sf001, tmp_path):
    live = str(tmp_path / "live")
    start = open_live_tables(spark, live, sf001, ["contractor_leads", "do_not_contact"])
    assert open_live_tables(spark, live, sf001, ["customer_leads"]) == start
    sizes = lambda: (read_table(spark, live, "contractor_leads").count(), read_table(spark, live, "do_not_contact").count())
    before = sizes()
    extra = str(tmp_path / "extra")
    read_table(spark, sf001, "contractor_leads").limit(3).write.parquet(extra)
    commit(spark, live, start, add={"contractor_leads": {"more": extra}}, replace={"do_not_contact": {"none": str(tmp_path / "none")}})
    read_table(spark, sf001, "do_not_contact").limit(0).write.parquet(str(tmp_path / "none"))
    assert sizes() == (before[0] + 3, 0)
    with pytest.raises(VersionConflict):
        commit(spark, live, start, drop={"contractor_leads": ["more"]})
    commit(spark, live, start + 1, drop={"contractor_leads": ["more"]})
    assert sizes() == (before[0], 0)


def test_queueing_that_broke_off_can_be_repeated(spark, sf001, tmp_path):
    """The first run writes everything but never commits; the second does; the third finds nothing to do."""
    live = str(tmp_path / "live")
    open_live_tables(spark, live, sf001, ["contractor_leads", "outreach_logs", "do_not_contact"])
    messages = read_table(spark, live, "outreach_logs").count()
    crm.outreach_queue_run(spark, live, out_dir=str(tmp_path / "broken"))
    assert read_table(spark, live, "outreach_logs").count() == messages
    for n, run in enumerate(["second", "third"]):
        version, _ = latest_version(spark, live)
        queued = crm.outreach_queue_run(spark, live, out_dir=str(tmp_path / run)).count()
        assert (queued > 0) == (n == 0)
        commit_run(spark, live, str(tmp_path / run), version)
        messages += queued
        log = read_table(spark, live, "outreach_logs")
        assert log.count() == messages == log.select("id").distinct().count()
    left = read_table(spark, live, "contractor_leads").where("contact_status = 'new'")
    assert search.unsuppressed(left, read_table(spark, live, "do_not_contact")).count() == 0


def plain_transitions(changes):
    """The same figures from one sorted list, in plain Python."""
    leads, out = {}, {}
    for c in {c[0]: c for c in changes}.values():
        leads.setdefault((c[1], c[3]), []).append((c[6], c[0], None if c[2] == "delete" else c[5]))
    for (table, _), rows in leads.items():
        stays = []
        for at, _, status in sorted(rows, key=lambda r: r[:2]):
            if not stays or stays[-1][1] != status:
                stays.append((at, status))
        for (at, status), after in zip(stays, stays[1:] + [None]):
            if status is not None:
                following = "open" if after is None else after[1] or "deleted"
                out.setdefault((table, status, following), []).append(None if after is None else (after[0] - at).total_seconds() / 3600)
    return {k: (len(v), None if v[0] is None else sum(v) / len(v)) for k, v in out.items()}


def test_stays_of_a_lead_that_spans_tasks(spark):
    """Made-up changes: one lead has nearly all of them, with repeats, deletions and null statuses."""
    status = ["new", "new", "contacted", None, "contacted", "replied", "replied"]
    rows = [(i, "contractor_leads", "delete" if i % 11 == 0 else "update", "hot" if i % 20 else f"lead {i % 3}", "x", status[i * i % 7],
             DAY + timedelta(minutes=i * 37 % 1000), DAY) for i in range(900)]
    rows += rows[:50]
    got = analytics.status_transitions(spark.createDataFrame(rows, LEAD_CHANGES)).collect()
    want = plain_transitions(rows)
    assert {(r.lead_table, r.status, r.next_status): (r.stays, r.avg_hours and pytest.approx(r.avg_hours)) for r in got} == want
    assert analytics.status_transitions(spark.createDataFrame([], LEAD_CHANGES)).count() == 0


def test_breaches_count_from_the_first_listing(spark):
    """Made-up leads: one listed twice by phone and once by e-mail, one without either."""
    c = contractors(spark, [{"id": "a", "phone": "07700 900 001", "email": "A@x.example"}, {"id": "b"}])
    u = customers(spark, [{"id": "a", "phone": "", "email": "b@x.example"}])
    days = lambda n: DAY + timedelta(days=n)
    dnc = spark.createDataFrame([("1", "07700900001", None, None, "r", days(5), None), ("2", "07700 900001", "", None, "r", days(9), None),
                                 ("3", None, "a@X.example", None, "r", days(3), None), ("4", None, None, None, "r", days(0), None),
                                 ("5", "", "", None, "r", days(0), None)], DO_NOT_CONTACT)
    message = lambda i, lead, day, status="sent", kind="contractor": (i, kind, lead, "sms", None, "hi", days(day), status, None, None, None, DAY)
    o = spark.createDataFrame([message("before", "a", 2), message("at", "a", 3), message("later", "a", 30, "bounced"), message("queued", "a", 30, "queued"),
                               message("other", "a", 30, kind="customer"), message("keyless", "b", 30), message("orphan", "z", 30)], OUTREACH_LOGS)
    assert {(r.message_id, r.listed_at) for r in audit.contact_breaches(o, c, u, dnc).collect()} == {("at", days(3)), ("later", days(3))}


def test_leads_without_contact_details_spread_over_tasks(spark):
    """Made-up leads; none has a phone or an e-mail, and none is suppressed."""
    leads = spark.range(4000).selectExpr("string(id) as id", "string(null) as phone", "'' as email")
    dnc = spark.createDataFrame([("1", None, "", None, "r", DAY, None)], DO_NOT_CONTACT)
    assert search.unsuppressed(leads, dnc).count() == 4000
    keys = search._with_match_keys(leads).repartition(8, "_pkey").selectExpr("spark_partition_id() as task").groupBy("task").count()
    assert keys.agg({"count": "max"}).first()[0] < 800
