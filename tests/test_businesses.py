"""Merged businesses and register checks, on made-up rows and over whole tables."""

from __future__ import annotations

import json
from datetime import date, datetime

import pandas as pd

from leadflow.operators import businesses
from leadflow.plans import crm
from leadflow.schemas import DO_NOT_CONTACT
from tests.test_cases import contractors

DAY = datetime(2025, 6, 1)


def test_details_come_from_the_earliest_lead_that_has_them(spark):
    lead = lambda i, day, **more: {"id": i, "created_at": datetime(2025, 6, day), "source_platform": "yell", "contact_status": "new", **more}
    rows = [lead("b", 1, company_name=" ", email="a@x.example", phone="07700 900 001", location=""),
            lead("a", 2, company_name="Ann Ltd", email="A@x.example ", website="https://ann.example", source_platform="checkatrade"),
            lead("c", 3, company_name="Ann & Co", phone="07700900001", location="Leeds", licence_mentioned=True, reply_status="do_not_contact"),
            lead("z", 1, company_name="Zed")]
    rows += [lead(f"s{i}", 4, phone="07700 900000") for i in range(51)]
    got = {r.business_id: r for r in businesses.business_directory(contractors(spark, rows), spark.createDataFrame([], DO_NOT_CONTACT)).collect()}
    assert len(got) == 53 and got["s7"].phone is None
    assert tuple(got["b"]) == ("b", "Ann Ltd", "07700 900 001", "a@x.example", "https://ann.example", "Leeds", True, ["checkatrade", "yell"], 3, True)
    assert tuple(got["z"]) == ("z", "Zed", None, None, None, None, False, ["yell"], 1, False)


def test_every_lead_is_in_one_business(spark, odd_dir):
    got = crm.business_directory(spark, odd_dir)
    c = pd.read_parquet(f"{odd_dir}/contractor_leads.parquet")
    groups = crm.duplicate_groups(spark, odd_dir).toPandas()
    assert got.groupBy().sum("leads").first()[0] == len(c)
    assert {r.business_id for r in got.collect()} == set(groups.group_id) | (set(c.id) - set(groups.id))


def test_the_surest_match_and_the_longest_licence_count(spark):
    item = lambda number, name, place="Leeds", until="2026-01-01", url=None: {
        "registrationNumber": number, "@id": url, "holder": {"name": name}, "site": {"siteAddress": {"locality": place}}, "expiryDate": until}
    pages = [(1, 200, [item("R1", "Ann Ltd", until="2030-01-01"), item("R2", "Ann", until="2025-12-30", url="u2"), item("R3", "Bob", "York", "2025-02-30")]),
             (2, 200, [item("R1", "Ann Ltd", until="2025-12-31"), item("R4", "Ann", "Hull", "2031-01-01"), item("R0", "Bob", "York", None)]), (3, 503, [item("R9", "Cat")])]
    responses = spark.createDataFrame([(i, status, json.dumps({"items": items}), datetime(2025, 1, i)) for i, status, items in pages],
                                      "response_id long, http_status int, body string, fetched_at timestamp_ntz")
    c = contractors(spark, [{"id": "url", "source_url": "u2", "company_name": "Other"}, {"id": "place", "source_url": "", "company_name": "ANN limited", "location": " leeds , N"},
                            {"id": "name", "company_name": "Ann", "location": "Bath"}, {"id": "undated", "company_name": "Bob"}, {"id": "none", "company_name": "Cat"}, {"id": "bare"}])
    got = {r.id: tuple(r)[1:] for r in businesses.licence_check(c, responses).collect()}
    assert got == {"url": ("url", "R2", date(2025, 12, 30), "expired"), "place": ("place", "R1", date(2025, 12, 31), "valid"),
                   "name": ("name", "R4", date(2031, 1, 1), "valid"), "undated": ("name", "R0", None, "undated"),
                   "none": ("none", None, None, "none"), "bare": ("none", None, None, "none")}
