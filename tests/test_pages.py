"""Page jobs on short made-up pages with the rows written out, and crawl figures over a whole table folder."""

from __future__ import annotations

import math
from datetime import date, datetime

import pandas as pd
import pytest

from leadflow.operators import extract as X
from leadflow.operators import frontier, ingest, page_ingest
from leadflow.schemas import CONTRACTOR_LEADS, CUSTOMER_LEADS, PAGE_CAPTURES
from leadflow.sources.tables import read_pages


def _same(df, expected_rows, key):
    got = {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
    exp = {tuple(r[k] for k in key): r for r in expected_rows}
    assert set(got) == set(exp), (sorted(set(got) ^ set(exp)))[:5]
    for k, e in exp.items():
        g = got[k]
        for col, v in e.items():
            gv = g[col]
            if isinstance(v, float) and isinstance(gv, float):
                assert math.isclose(v, gv), (k, col, gv, v)
            else:
                assert gv == v, (k, col, gv, v)


def captures(spark, rows):
    """Page captures from (url, profile, page_kind, html, day) with numbers in order; all pages are made up."""
    return spark.createDataFrame([(i, url, profile, kind, i, 200, html, datetime(2025, 3, day)) for i, (url, profile, kind, html, day)
                                  in enumerate(rows, 1)], PAGE_CAPTURES)


LONG = "Old sofa and two chairs to take away"

# job, profile, page, and what the job reads from it (None: the page is dropped).
ADVERTS = [
    (X.gumtree_listings, "gumtree", f'<h1> Sofa ASAP </h1>{{"description":" {LONG} ","seller_name":"Ann","location":"Leeds, North"}}'
     '<time datetime="2025-03-01">Ring 07700  900 123, ann@mail.x.example, ls1 4ab',
     ["Sofa ASAP", LONG, "Leeds, North", "07700 900 123", "ann@mail.x.example", "LS1 4AB", "high", "Ann", "2025-03-01"]),
    (X.gumtree_listings, "gumtree", f'<p class="ad description">{LONG}</p><i class="location">  York </i><b class="seller-name"> Bo </b>',
     ["", LONG, "York", "", "", "", "normal", "Bo", None]),
    (X.gumtree_wanted, "gumtree_wanted", f'<h1>Van wanted</h1>{{"description":"{LONG}"}} 07700900123',
     ["Van wanted", LONG, "London", "", "", "", "normal", "", None]),
    (X.gumtree_wanted, "gumtree_wanted", "<h1>Clearance from £20</h1>", None),
    (X.freeads_services, "freeads_services", f'<h1>Tip run</h1><div class="description"> {LONG}</div>0113 496 0000 x',
     ["Tip run", LONG, "London", "0113 496 0000 ", "", "", "normal", "", None]),
    (X.friday_ad, "friday_ad", f'<h1>Shed</h1><div class="desc">{LONG}</div>0113 496 0000 or 07700 900123',
     ["Shed", LONG, "London", "07700 900123", "", "", "normal", "", None]),
    (X.gumtree_intent, "gumtree_intent", f'<h1>Help needed quickly</h1><p itemprop="description">{LONG}</p>077 00 900 123 jo@x.example',
     ["Help needed quickly", LONG, "London", "07700900123", "jo@x.example", "", "high", "", None]),
    (X.gumtree_intent, "gumtree_intent", "<h1>Help needed? We offer it</h1>", None),
    (X.gumtree_intent, "gumtree_intent", "<h1>Sofa</h1>", None),
    (X.lovejunk, "lovejunk", f'<h1>Fridge</h1>{{"description":"{LONG} <b>today</b>"}}',
     ["Fridge", f"{LONG}  today", "London", "", "", "", "high", "", None]),
    (X.lovejunk, "lovejunk", "<h1> </h1>", None),
    (X.trashnothing, "trashnothing", f'<h1>OFFER: pram</h1><div class="post-body">{LONG}<br>Bring a car</div> N1 9GU',
     ["OFFER: pram", f"{LONG} Bring a car", "London", "", "", "N1 9GU", "normal", "", None]),
    (X.gumtree_free, "gumtree_free", f'<h1>Free bricks</h1>{{"description":"{LONG}","location":"Hull"}} 07700 900 123',
     ["Free bricks", LONG, "Hull", "07700 900 123", "", "", "normal", "", None]),
    (X.gumtree_free, "gumtree_free", '<h1>Bricks</h1>{"description":"Bricks of all kinds, call now"}', None),
    (X.freeads_wanted, "freeads_wanted", "<h1>Man with van</h1>07700 900123<", ["Man with van", "", "London", "07700 900123", "", "", "normal", "", None]),
]
ADVERT_FIELDS = ["post_title", "post_description", "location", "phone", "email", "postcode", "urgency", "customer_name", "date_posted"]


@pytest.mark.parametrize("job,profile,html,expected", ADVERTS, ids=[f"{a[1]}-{i}" for i, a in enumerate(ADVERTS)])
def test_adverts(spark, job, profile, html, expected):
    rows = job(captures(spark, [("u", profile, "detail", html, 1)])).select(*ADVERT_FIELDS).collect()
    assert [list(r) for r in rows] == ([] if expected is None else [expected])


def test_directory_pages(spark):
    """The latest capture counts; one without a name or with a broken rating gives nothing."""
    pages = captures(spark, [
        ("a", "checkatrade", "detail", "<h1>Old name</h1>", 1),
        ("a", "checkatrade", "detail", '<h1>Ann Ltd</h1>{"ratingValue":"9.50","reviewCount":12,"town":"Leeds","website":"https://ann.example"} 0113 496 0000', 2),
        ("b", "checkatrade", "detail", "<h1>B</h1>", 1), ("c", "checkatrade", "detail", '<h1>Cat Ltd</h1>"ratingValue":"4.5.1"', 1),
        ("y", "yell", "detail", '<h1>Yak Ltd</h1><a href="tel:0113 496 0001">"url":"https://www.yell.example" "url":"https://yak.example" LS1 4AB', 1)])
    _same(X.extract_checkatrade(pages), [{"source_url": "a", "company_name": "Ann Ltd", "phone": "0113 496 0000", "location": "Leeds", "website": "https://ann.example",
                                          "notes": "Checkatrade verified. 12 reviews. Score: 9.5"}], ["source_url"])
    _same(X.extract_yell(pages), [{"source_url": "y", "company_name": "Yak Ltd", "phone": "0113 496 0001", "location": "London", "website": "https://yak.example",
                                   "notes": "Yell.com. Postcode: LS1 4AB. Rating: 0/5 (0 reviews)"}], ["source_url"])


def links(*names):
    return "".join(f'<a href="/p/{n}/1">' for n in names)


SITE = "https://www.gumtree.example"


def test_links_frontier_and_captured_pages(spark, monkeypatch):
    """Page caps come before repeats are dropped, run caps after; each day starts afresh."""
    pages = captures(spark, [(f"{SITE}/s?1", "gumtree_wanted", "search", links("a", "a", "b", "c"), 1), (f"{SITE}/s?2", "gumtree_wanted", "search", links("b", "d"), 1),
                             (f"{SITE}/s?3", "gumtree_wanted", "search", links("a"), 2), (f"{SITE}/s?4", "gumtree", "search", links("x", "y", "x", "z"), 1),
                             (f"{SITE}/p/a/1", "gumtree_wanted", "detail", "old", 1), (f"{SITE}/p/a/1", "gumtree_wanted", "detail", "new", 3),
                             (f"{SITE}/p/x/1", "gumtree_wanted", "detail", "other profile", 3)])
    assert [(r.link_pos, r.url[-3:]) for r in frontier.listing_links(pages).where("capture_id = 1").orderBy("link_pos").collect()] == [
        (1, "a/1"), (2, "a/1"), (3, "b/1"), (4, "c/1")]
    kept = frontier.capped_frontier(pages, page_caps={"gumtree_wanted": 3}, run_caps={"gumtree": 2}).collect()
    assert {(r.profile, r.run_date.day, r.link_rank, r.url[-3:-2]) for r in kept} == {
        ("gumtree_wanted", 1, 1, "a"), ("gumtree_wanted", 1, 2, "b"), ("gumtree_wanted", 1, 3, "d"), ("gumtree_wanted", 2, 1, "a"),
        ("gumtree", 1, 1, "x"), ("gumtree", 1, 2, "y")}
    matched = {(r.profile, r.url[-3:-2]): (r.capture_id, r.captures) for r in frontier.detail_page_match(pages).collect()}
    assert matched == {("gumtree_wanted", "a"): (6, 2), **{("gumtree_wanted", n): (None, 0) for n in "bcd"}, **{("gumtree", n): (None, 0) for n in "xyz"}}
    yields = {r.capture_id: (r.found, r.new, r.running_unique) for r in frontier.link_yield(pages).collect()}
    assert yields == {1: (4, 3, 3), 2: (2, 1, 4), 3: (1, 0, 4), 4: (4, 3, 3)}


def test_earlier_profile_wins_and_defaults_fill_the_row(spark):
    """One URL in two profiles; the stored row has every column, an explicit null among them."""
    page = f"<h1>Help needed</h1>{{'x'}} {LONG}"
    pages = captures(spark, [(f"{SITE}/s", p, "search", links("a"), 1) for p in ("gumtree_intent", "gumtree")]
                     + [(f"{SITE}/p/a/1", p, "detail", page, 1) for p in ("gumtree_intent", "gumtree")])
    added = page_ingest.load_customer_pages(page_ingest.customer_candidates(pages), spark.createDataFrame([], CUSTOMER_LEADS))["added"]
    assert [r.notes for r in added.collect()] == ["Captured gumtree listing"]
    row = ingest.apply_defaults(added, "customer_leads", "2025-04-01").first()
    assert row.asDict().keys() == {f.name for f in CUSTOMER_LEADS.fields}
    assert (row.contact_status, row.reply_status, row.created_at, row.lead_score, row.date_posted) == ("new", "no_reply", datetime(2025, 4, 1), None, None)
    firm = spark.createDataFrame([("u", "yell", None)], "source_url string, source_platform string, licence_mentioned boolean")
    row = ingest.apply_defaults(firm, "contractor_leads", "2025-04-01").first()
    assert (row.licence_mentioned, row.registration_status, len(row)) == (None, "not_registered", len(CONTRACTOR_LEADS.fields))


def _crawl_yield_rows(folder, found):
    """Crawl yield computed row by row with pandas and plain Python."""
    pdf = pd.read_parquet(f"{folder}/page_captures.parquet")
    leads = pd.concat([pd.read_parquet(f"{folder}/{t}.parquet", columns=["source_url", "lead_score"])
                       for t in ("contractor_leads", "customer_leads")])

    def day(ts):
        return None if ts is None or pd.isna(ts) else pd.Timestamp(ts).date()

    def profile(p):
        return None if p is None or (isinstance(p, float) and math.isnan(p)) else p

    groups = {}

    def g(k):
        return groups.setdefault(k, dict(search_pages=0, detail_pages=0, links_found=0, unique=set(),
                                          leads_stored=0, s=0, k=0))

    by_capture = {}
    for r in pdf.itertuples():
        k = (profile(r.profile), day(r.fetched_at))
        by_capture[r.capture_id] = k
        g(k)["search_pages"] += r.page_kind == "search"
        g(k)["detail_pages"] += r.page_kind == "detail"
    for link in found:
        e = g(by_capture[link["capture_id"]])
        e["links_found"] += 1
        e["unique"].add(link["url"])
    first = {}
    for r in pdf[(pdf.page_kind == "detail") & pdf.url.notna()].itertuples():
        key = (profile(r.profile), r.url)
        ts = None if pd.isna(r.fetched_at) else r.fetched_at
        if key not in first or (ts is not None and (first[key] is None or ts < first[key])):
            first[key] = ts
    for (prof, url), ts in first.items():
        rows = leads[leads.source_url == url]
        if len(rows):
            e = g((prof, day(ts)))
            e["leads_stored"] += len(rows)
            scores = [int(v) for v in rows.lead_score if not pd.isna(v)]
            e["s"] += sum(scores)
            e["k"] += len(scores)
    out = []
    for (prof, d), e in groups.items():
        avg = None
        if e["k"]:
            q = (abs(e["s"]) * 20 + e["k"]) // (2 * e["k"])
            avg = (1 if e["s"] > 0 else -1 if e["s"] < 0 else 0) * q / 10.0
        out.append(dict(profile=prof, capture_date=d, search_pages=e["search_pages"], detail_pages=e["detail_pages"],
                        links_found=e["links_found"], unique_links=len(e["unique"]),
                        leads_stored=e["leads_stored"], avg_score=avg))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_crawl_yield(spark, which, request):
    from leadflow.plans import pages as page_jobs

    folder = request.getfixturevalue(which)
    got = page_jobs.crawl_yield(spark, folder)
    found = frontier.listing_links(read_pages(spark, folder)).collect()
    _same(got, _crawl_yield_rows(folder, found), ["profile", "capture_date"])


def test_crawl_yield_null_groups_and_repeats(spark):
    """Made-up captures: a null profile, a null fetch time, a URL captured
    twice, a link repeated on its search page, and a stored URL twice."""
    site = "https://www.gumtree.example"
    html = '<a href="/p/a/1">A</a> <a href="/p/a/1">A again</a> <a href="/p/b/2">B</a>'
    pages_df = spark.createDataFrame([
        (1, f"{site}/search?q=x", "gumtree", "search", 1, 200, html, datetime(2025, 1, 1, 10)),
        (2, f"{site}/p/a/1", "gumtree", "detail", 2, 200, "<h1>A</h1>", datetime(2025, 1, 2, 9)),
        (3, f"{site}/p/a/1", "gumtree", "detail", 3, 200, "<h1>A</h1>", datetime(2025, 1, 1, 11)),
        (4, "https://other.example/p/c/3", None, "detail", 4, 200, "<h1>C</h1>", datetime(2025, 1, 3, 8)),
        (5, f"{site}/p/b/2", "gumtree", "detail", 5, 200, "<h1>B</h1>", None),
    ], PAGE_CAPTURES)
    leads = spark.createDataFrame([(f"{site}/p/a/1", 7), (f"{site}/p/a/1", None), ("https://other.example/p/c/3", 4),
                                   (f"{site}/p/b/2", 5), ("https://never.example/x", 9)],
                                  "source_url string, lead_score int")
    got = {(r.profile, r.capture_date): (r.search_pages, r.detail_pages, r.links_found, r.unique_links,
                                         r.leads_stored, r.avg_score)
           for r in frontier.crawl_yield(pages_df, leads).collect()}
    assert got == {
        ("gumtree", date(2025, 1, 1)): (1, 1, 3, 2, 2, 7.0),
        ("gumtree", date(2025, 1, 2)): (0, 1, 0, 0, 0, None),
        (None, date(2025, 1, 3)): (0, 1, 0, 0, 1, 4.0),
        ("gumtree", None): (0, 1, 0, 0, 1, 5.0),
    }


def test_source_yield_counts_every_page_and_lead(spark, sf001):
    """Made-up rows first, then totals over whole tables."""
    at = datetime(2025, 3, 1, 9)
    leads = spark.createDataFrame([("https://WWW.gumtree.example/p/a/1", at, 7), (f"{SITE}?x", at, 4), ("no address", at, None)],
                                  "source_url string, created_at timestamp_ntz, lead_score int")
    sources = spark.createDataFrame([(f"{SITE}/all",), (f"{SITE}/more",)], "source_url string")
    got = frontier.source_yield(captures(spark, [(f"{SITE}/s", "gumtree", "search", links("a", "a"), 1), (f"{SITE}/p/a/1", "gumtree", "detail", links("a"), 2)]), leads, sources)
    assert {tuple(r) for r in got.collect()} == {("www.gumtree.example", date(2025, 3, 1), 1, 2, 2, 5.5, True), ("www.gumtree.example", date(2025, 3, 2), 1, 0, 0, None, True),
                                                 ("", date(2025, 3, 1), 0, 0, 1, None, False)}
    from leadflow.plans import pages as page_jobs

    total = page_jobs.source_yield_report(spark, sf001).groupBy().sum("pages", "leads", "links").first()
    rows = {t: spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in ("page_captures", "contractor_leads", "customer_leads")}
    assert tuple(total) == (rows["page_captures"], rows["contractor_leads"] + rows["customer_leads"], frontier.listing_links(read_pages(spark, sf001)).count())
