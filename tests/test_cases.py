"""Hand-written cases for the rules that are easy to get wrong.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadflow.functions import patterns as R
from leadflow.functions.text import clean_markup, extract
from leadflow.operators import classify, extract as X, ingest, outreach, pacing, reports, search
from leadflow.schemas import CONTRACTOR_LEADS, CUSTOMER_LEADS, DO_NOT_CONTACT, OUTREACH_LOGS, PAGE_CAPTURES, \
    STAGED_LEADS


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def contractors(spark, rows):
    base = {f.name: None for f in CONTRACTOR_LEADS.fields}
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(tuple(d[f.name] for f in CONTRACTOR_LEADS.fields))
    return spark.createDataFrame(data, CONTRACTOR_LEADS)


def customers(spark, rows):
    base = {f.name: None for f in CUSTOMER_LEADS.fields}
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(tuple(d[f.name] for f in CUSTOMER_LEADS.fields))
    return spark.createDataFrame(data, CUSTOMER_LEADS)


def test_postcode_case_rules(spark):
    v = F.col("v")
    assert one(spark, F.upper(extract(v, R.POSTCODE, 1, ignore_case=True)), "near zz1 1zz") == "ZZ1 1ZZ"
    assert one(spark, F.upper(extract(v, R.POSTCODE, 1)), "near zz1 1zz") == ""


def test_email_keeps_whole_domain(spark):
    assert one(spark, extract(F.col("v"), R.EMAIL, 0), "mail jo@mail.example.com now") == "jo@mail.example.com"


def test_masked_phone_gives_nothing(spark):
    assert one(spark, extract(F.col("v"), R.PH_MOB, 1), "Phone: 0770090XXXX") == ""


def test_clean_markup(spark):
    assert one(spark, clean_markup(F.col("v")), "<b>old</b> sofa") == "old  sofa"


def test_urgency_lists(spark):
    u = customers(spark, [{"id": "a", "post_title": "go quickly", "post_description": None}])
    r = classify.urgency_flags(u).first()
    assert (r.urg_a, r.urg_b, r.urg_c, r.urg_d) == ("normal", "high", "high", "normal")


def test_licence_flag_reads_description_then_title(spark):
    staged = spark.createDataFrame(
        [("u1", "gumtree", "", "", "Nice van", "unlicensed", ""), ("u2", None, "", "", "du", "cb", None)],
        "source_url string, source_platform string, phone string, location string, post_title string, "
        "post_description string, email string")
    rows = {r.source_url: r for r in ingest.listings_to_contractors(staged).collect()}
    assert rows["u1"].licence_mentioned and rows["u2"].licence_mentioned
    assert rows["u2"].source_platform == "gumtree" and rows["u2"].location == "London"


def test_score_bands(spark):
    c = contractors(spark, [{"id": str(s), "lead_score": s} for s in (4, 5, 7, None)])
    u = customers(spark, [{"id": "n", "lead_score": None}])
    bands = {(r.lead_type, r.id): r.band for r in classify.score_bands(c, u).collect()}
    assert bands[("contractor", "4")] == "low" and bands[("contractor", "5")] == "mid"
    assert bands[("contractor", "7")] == "high" and bands[("contractor", "None")] == "low"
    assert bands[("customer", "n")] is None


def test_intent_and_trade(spark):
    u = customers(spark, [{"id": "1", "post_title": "Sofa removal needed", "post_description": ""},
                          {"id": "2", "post_title": "Sofa removal needed", "post_description": "must be insured"}])
    assert [r.id for r in classify.customer_intent_posts(u).collect()] == ["1"]


def test_optout_substrings(spark):
    replies = spark.createDataFrame([(1, "Ask Christopher"), (2, "Yes please"), (3, None), (4, "")],
                                    "reply_id bigint, text string")
    flags = {r.reply_id: r.opted_out for r in classify.reply_optout_flags(replies).collect()}
    assert flags == {1: True, 2: False, 3: False, 4: False}


def test_null_order_differs_between_lists(spark):
    c = contractors(spark, [{"id": "a", "lead_score": 9, "created_at": datetime(2025, 1, 1)},
                            {"id": "b", "lead_score": None, "created_at": datetime(2025, 1, 1)},
                            {"id": "c", "lead_score": 3, "created_at": datetime(2025, 1, 1)}])
    assert [r.id for r in search.search_contractors(c).orderBy("rank").collect()] == ["b", "a", "c"]
    u = customers(spark, [{"id": "a", "lead_score": 9}, {"id": "b", "lead_score": None}, {"id": "c", "lead_score": 3}])
    assert [r.id for r in search.search_customers(u, sort="score").orderBy("rank").collect()] == ["a", "c", "b"]


def test_search_text_is_a_like_pattern(spark):
    c = contractors(spark, [{"id": "a", "company_name": "A1 ClearXnce"}, {"id": "b", "company_name": "Clearance"}])
    assert {r.id for r in search.search_contractors(c, search="clear_nce").collect()} == {"a", "b"}
    assert {r.id for r in search.search_contractors(c, search="1 clear").collect()} == {"a"}


def test_empty_tables_give_one_kpi_row(spark):
    empty_c = contractors(spark, [])
    empty_u = customers(spark, [])
    empty_o = spark.createDataFrame([], OUTREACH_LOGS)
    sources = spark.createDataFrame([], "status string")
    rows = reports.overview_kpis(empty_c, empty_u, empty_o, sources).collect()
    assert len(rows) == 1 and rows[0].contractors == 0 and rows[0].avg_score is None


def test_share_rounds_in_floating_point(spark):
    c = contractors(spark, [{"id": str(i), "lead_score": 5 if i < 29 else 6} for i in range(200)])
    pct = {r.lead_score: r.pct for r in reports.score_distribution(c).collect()}
    assert pct[5] == 14


def test_outreach_join_count(spark, ):
    c = contractors(spark, [{"id": "x"}, {"id": "y"}])
    o = spark.createDataFrame([("m1", "contractor", "x"), ("m2", "customer", "x"), ("m3", "contractor", "x")],
                              "id string, lead_type string, lead_id string")
    assert search.outreach_join_count(c, o).first().rows == 4


def test_suppression_normalises_both_sides(spark):
    leads = spark.createDataFrame([("contractor", "a", "07700900123", None), ("contractor", "b", "", "X@Y.EXAMPLE")],
                                  "lead_type string, id string, phone string, email string")
    dnc = spark.createDataFrame([("07700 900123", None), (None, "x@y.example"), ("", "")], "phone string, email string")
    flags = {r.id: (r.by_phone, r.by_email) for r in search.flag_suppressed(leads, dnc).collect()}
    assert flags == {"a": (True, False), "b": (False, True)}


def test_daily_limit_reached_at_cap(spark):
    as_of = datetime(2025, 12, 31)
    o = spark.createDataFrame([(f"m{i}", "queued", datetime(2025, 12, 30)) for i in range(50)],
                              "id string, delivery_status string, sent_at timestamp_ntz")
    r = pacing.daily_limit_status(o, as_of, 50).first()
    assert r.counted == 50 and r.limit_reached


def test_first_writer_wins(spark):
    existing = spark.createDataFrame([("a",)], "source_url string")
    batch = spark.createDataFrame([(1, 1, "a", "x"), (1, 2, "b", "first"), (1, 3, "b", "second")],
                                  "batch_id bigint, batch_pos int, source_url string, v string")
    first = ingest.first_per_key(batch, "source_url", ["batch_id", "batch_pos"])
    added = ingest.new_by_key(first, existing).collect()
    assert [(r.source_url, r.v) for r in added] == [("b", "first")]


def test_staged_load_is_idempotent(spark, sf001):
    from leadflow.sources.tables import read_table
    staged, stored = read_table(spark, sf001, "staged_leads"), read_table(spark, sf001, "customer_leads")
    added = ingest.load_staged_customers(staged, stored)["added"]
    again = ingest.load_staged_customers(staged, stored.select("source_url").unionByName(added.select("source_url")))
    assert added.count() > 0 and again["added"].count() == 0


def test_posting_dates(spark):
    v = F.col("v")
    assert one(spark, ingest.parse_posted(v), "2025-07-22T00:56:42+01:00") == datetime(2025, 7, 22, 0, 56, 42)
    assert one(spark, ingest.parse_posted(v), "2025-07-22") == datetime(2025, 7, 22)
    assert one(spark, ingest.parse_posted(v), "yesterday") is None


def test_queue_twice_adds_nothing(spark):
    c = contractors(spark, [{"id": "a", "contact_status": "new", "notes": None, "phone": "07700 900001"},
                            {"id": "b", "contact_status": "new", "phone": "07700900002"}])
    dnc = spark.createDataFrame([("b1", "07700 900002", None, None, "r", None, None)], DO_NOT_CONTACT)
    first = outreach.queue_outreach(c, dnc)
    assert [r.lead_id for r in first["messages"].collect()] == ["a"]
    nxt = first["next_contractors"]
    notes = {r.id: r.notes for r in nxt.collect()}
    assert notes["a"] == " | Queued for manual review" and notes["b"] is None
    assert outreach.queue_outreach(nxt, dnc)["messages"].count() == 0


def test_status_change_overwrites_with_null(spark):
    c = contractors(spark, [{"id": "a", "contact_status": "new", "reply_status": "replied"}])
    ch = spark.createDataFrame([(1, "a", "contacted", None, None, datetime(2025, 5, 1)),
                                (2, "a", "Contacted", None, None, datetime(2025, 5, 2))],
                               "seq bigint, id string, contact_status string, reply_status string, "
                               "registration_status string, changed_at timestamp_ntz")
    res = outreach.apply_status_changes(c, ch)
    row = res["applied"].first()
    assert (row.contact_status, row.reply_status, row.applied_seq) == ("contacted", None, 1)
    assert res["invalid"].count() == 1


def _page(spark, profile, html, url="https://www.yell.example/biz/a/", status=200):
    row = {f.name: None for f in PAGE_CAPTURES.fields}
    row.update(capture_id=1, url=url, profile=profile, page_kind="detail", page_seq=1, status=status, html=html,
               fetched_at=datetime(2025, 1, 1))
    return spark.createDataFrame([tuple(row[f.name] for f in PAGE_CAPTURES.fields)], PAGE_CAPTURES)


def test_blank_heading_wins_and_drops_page(spark):
    html = '<h1>   </h1><script>{"name": "Valid Name Ltd"}</script>'
    assert X.extract_yell(_page(spark, "yell", html)).count() == 0


def test_ratings_print_and_malformed_rating_drops(spark):
    ok = '<h1>Acme Clearance</h1>{"ratingValue": "5", "reviewCount": 12}'
    r = X.extract_yell(_page(spark, "yell", ok)).first()
    assert r.rating == 5.0 and r.review_count == 12 and "Rating: 5.0. Reviews: 12" in r.services_offered
    absent = X.extract_yell(_page(spark, "yell", "<h1>Acme Clearance</h1>")).first()
    assert "Rating: 0. Reviews: 0" in absent.services_offered
    bad = '<h1>Acme Clearance</h1>{"ratingValue": "4.5.1"}'
    assert X.extract_yell(_page(spark, "yell", bad)).count() == 0


def test_gumtree_page_without_content_keeps_a_row(spark):
    html = "<html><script>var x = 1;</script><body></body></html>"
    p = _page(spark, "gumtree", html, url="https://www.gumtree.example/p/x/1")
    r = X.gumtree_listings(p).first()
    assert r.post_title == "" and r.location == "London"
    pf = _page(spark, "gumtree_free", html, url="https://www.gumtree.example/p/x/1")
    assert X.gumtree_free(pf).count() == 0


def test_staged_validation_codes(spark):
    row = {f.name: "" for f in STAGED_LEADS.fields}
    row.update(batch_id=1, batch_pos=1, source_url=None, postcode="X" * 21, date_posted="yesterday",
               staged_at=datetime(2025, 1, 1))
    df = spark.createDataFrame([tuple(row[f.name] for f in STAGED_LEADS.fields)] * 2, STAGED_LEADS)
    rows = ingest.lead_validation(df).collect()
    assert len(rows) == 1
    assert rows[0].violations == ["date_posted:format", "postcode:length", "source_url:null"]


def test_mark_sent_and_failed(spark):
    o = spark.createDataFrame([("m1", "queued", datetime(2025, 1, 1)), ("m2", "delivered", datetime(2025, 1, 2))],
                              "id string, delivery_status string, sent_at timestamp_ntz")
    ids = spark.createDataFrame([("m1",), ("m2",), ("zz",)], "id string")
    sent = {r.id: (r.delivery_status, r.sent_at) for r in outreach.mark_sent(o, ids, "2025-06-01 00:00:00").collect()}
    assert sent == {"m1": ("sent", datetime(2025, 6, 1)), "m2": ("sent", datetime(2025, 6, 1))}
    failed = {r.id: (r.delivery_status, r.sent_at) for r in outreach.mark_failed(o, ids.limit(1)).collect()}
    assert failed["m1"] == ("failed", datetime(2025, 1, 1)) and failed["m2"] == ("delivered", datetime(2025, 1, 2))


def test_lookup_contractors_by_id(spark):
    c = contractors(spark, [{"id": "a", "company_name": "Alpha"}, {"id": "b", "company_name": "Beta"},
                            {"id": None, "company_name": "No id"}])
    ids = spark.createDataFrame([("a",), ("a",), ("zz",), (None,)], "id string")
    rows = search.lookup_contractors(c, ids).collect()
    assert [(r.id, r.company_name) for r in rows] == [("a", "Alpha")]
    assert rows[0].asDict().keys() == {f.name for f in CONTRACTOR_LEADS.fields}


def test_lead_json_backup_round_trip(spark, tmp_path):
    from leadflow.schemas import STAGED_LEAD_FIELDS
    from leadflow.sources import read_lead_json, write_lead_json
    # Made-up staged lead for the test.
    row = {f: "" for f in STAGED_LEAD_FIELDS}
    row.update(source_url="https://ads.example/p/1", post_title='Old sofa, "urgent"\nplease', date_posted=None)
    df = spark.createDataFrame([tuple(row[f] for f in STAGED_LEAD_FIELDS)],
                               ", ".join(f"{f} string" for f in STAGED_LEAD_FIELDS))
    path = str(tmp_path / "backup")
    write_lead_json(df, path)
    back = read_lead_json(spark, path).collect()
    assert [r.asDict() for r in back] == [row]
    empty = str(tmp_path / "empty")
    write_lead_json(df.limit(0), empty)
    assert read_lead_json(spark, empty).count() == 0
    (tmp_path / "array.json").write_text("[]")
    assert read_lead_json(spark, str(tmp_path / "array.json")).count() == 0


def test_lead_json_backups_come_back_whole_in_both_forms(spark, tmp_path):
    """Made-up leads, saved as lines in one file and as an array over many lines in another."""
    import json

    from leadflow.schemas import STAGED_LEAD_FIELDS
    from leadflow.sources import read_lead_json
    leads = [{f: f"{f} {i}\n[x" for f in STAGED_LEAD_FIELDS} for i in range(20)]
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, leads[:9])))
    (tmp_path / "array.json").write_text(json.dumps(leads[9:], indent=2))
    (tmp_path / "empty.json").write_text("")
    back = [r.asDict() for r in read_lead_json(spark, str(tmp_path)).collect()]
    assert sorted(back, key=str) == sorted(leads, key=str)


def test_contractor_detail_counts_contractor_messages(spark):
    """Made-up contractor and messages."""
    c = spark.createDataFrame([("a", "Alpha"), ("b", "Beta")], "id string, company_name string")
    at = datetime(2025, 1, 2)
    o = spark.createDataFrame([("1", "a", "contractor", at), ("2", "a", "customer", datetime(2025, 2, 1))],
                              "id string, lead_id string, lead_type string, created_at timestamp_ntz")
    ids = spark.createDataFrame([("a",), ("a",), ("b",), ("zz",)], "id string")
    assert sorted(map(tuple, search.contractor_detail(c, o, ids).collect())) == [("a", "Alpha", 1, at), ("b", "Beta", 0, None)]
