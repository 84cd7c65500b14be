"""Crawl frontier jobs over captured search pages.

Links are pulled from search pages with each site's link rule, numbered in
match order, then capped, deduplicated and paired with captured detail
pages.  Order ("first wins") lives in real columns: ``page_seq`` is fetch
order and ``link_pos`` is match order within a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.ranking import rank_within, running_sum_within
from leadflow.operators.reports import count_where, round_ratio_1
from leadflow.session import store_table

# Per-page caps (first n links of a search page, repeats included).
PAGE_CAPS = {"freeads_services": 10, "friday_ad": 10, "gumtree_wanted": 10,
             "lovejunk": 8, "trashnothing": 8, "gumtree_free": 8, "freeads_wanted": 8}

# Per-run caps (first n unique links of one profile on one day).
RUN_CAPS = {"gumtree": 30, "gumtree_intent": 50}

GUMTREE_PROFILES = ["gumtree", "gumtree_wanted", "gumtree_intent", "gumtree_free"]


def _origin(url: Column) -> Column:
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+)", 1)


def _quoted(origin: Column) -> Column:
    return F.concat(F.lit(r"\Q"), origin, F.lit(r"\E"))


def _find_all(html: Column, *parts) -> Column:
    """All matches of a pattern assembled from literal text and Columns."""
    pattern = F.concat(F.lit("(?U)"), *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.regexp_extract_all(html, pattern, F.lit(1))


def _absolute(links: Column, origin: Column) -> Column:
    return F.transform(links, lambda u: F.when(u.startswith("http"), u).otherwise(F.concat(origin, u)))


def _link_array(profile: Column, html: Column, origin: Column) -> Column:
    """The listing links of one search page, in match order, made absolute."""
    o = _quoted(origin)
    gumtree = _absolute(_find_all(html, r'href="(/p/[^"]+/\d+)"'), origin)
    freeads_services = _find_all(html, r'href="(', o, r'/[^"]+/\d+[^"]*)"')
    freeads_wanted = _find_all(html, r'href="(', o, r'/[^"]+\d+[^"]*)"')
    friday_ad = _find_all(html, r'href="(', o, r'/[^"]+)"')
    lovejunk = _absolute(F.concat(_find_all(html, r'href="(', o, r'/[^"]+/item/[^"]+)"'),
                                  _find_all(html, r'href="(/[^"]+/item/[^"]+)"')), origin)
    trashnothing = _absolute(F.concat(_find_all(html, r'href="(', o, r'/[^"]+/post/[^"]+)"'),
                                      _find_all(html, r'href="(/[a-z/]+/post/[^"]+)"')), origin)
    checkatrade = F.transform(F.filter(_find_all(html, r'"', o, r'/trades/([^"]+)"'), lambda s: ~s.contains("?")),
                              lambda s: F.concat(origin, F.lit("/trades/"), s))
    yell = _absolute(F.filter(_find_all(html, r'href="(/biz/[^"#]+/)"'),
                              lambda s: F.length(s) - F.length(F.replace(s, F.lit("/"), F.lit(""))) <= 3), origin)
    empty = F.array().cast("array<string>")
    return (F.when(profile.isin(*GUMTREE_PROFILES), gumtree)
            .when(profile == "freeads_services", freeads_services)
            .when(profile == "freeads_wanted", freeads_wanted)
            .when(profile == "friday_ad", friday_ad)
            .when(profile == "lovejunk", lovejunk)
            .when(profile == "trashnothing", trashnothing)
            .when(profile == "checkatrade", checkatrade)
            .when(profile == "yell", yell)
            .otherwise(empty))


def search_pages(pages: DataFrame) -> DataFrame:
    return pages.filter((F.col("page_kind") == "search") & F.col("html").isNotNull())


def page_links(pages: DataFrame) -> DataFrame:
    """One row per link on each search page, with the page's order columns."""
    sp = search_pages(pages).select("capture_id", "profile", "page_seq", "fetched_at",
                                    _link_array(F.col("profile"), F.col("html"), _origin(F.col("url"))).alias("_links"))
    return sp.select("capture_id", "profile", "page_seq", "fetched_at",
                     F.posexplode("_links").alias("link_pos", "url")) \
        .withColumn("link_pos", (F.col("link_pos") + 1).cast("int"))


def listing_links(pages: DataFrame) -> DataFrame:
    """Every listing link of every search page, in match order, made absolute."""
    return page_links(pages).select("capture_id", "link_pos", "url")


def link_yield(pages: DataFrame) -> DataFrame:
    """Per search page: links found, links new to its profile, running unique total."""
    sp = search_pages(pages).select("capture_id", "profile", "page_seq")
    links = store_table(page_links(pages), "page-links")
    found = links.groupBy("capture_id").agg(F.count(F.lit(1)).cast("int").alias("found"))
    first = links.groupBy("profile", "url").agg(F.min(F.struct("page_seq", "capture_id")).alias("_first"))
    new = first.groupBy(F.col("_first.capture_id").alias("capture_id")).agg(F.count(F.lit(1)).cast("int").alias("new"))
    per_page = sp.join(found, "capture_id", "left").join(new, "capture_id", "left") \
        .fillna(0, subset=["found", "new"])
    out = running_sum_within(per_page, ["profile"], [F.col("page_seq").asc(), F.col("capture_id").asc()],
                             F.col("new").cast("long"), "running_unique")
    return out.select("capture_id", "profile", "page_seq", "found", "new",
                      F.col("running_unique").cast("long").alias("running_unique"))


def _cap_for(profile: Column, caps: dict) -> Column:
    expr = F.lit(None).cast("int")
    for name, n in caps.items():
        expr = F.when(profile == name, F.lit(n)).otherwise(expr)
    return expr


def capped_frontier(pages: DataFrame, page_caps: dict = PAGE_CAPS, run_caps: dict = RUN_CAPS) -> DataFrame:
    """Each day's crawl frontier per profile.

    Per-page caps come first (repeats included), then each run keeps a URL
    once at its first (page_seq, link_pos), then per-run caps apply.  The
    first-seen step is an aggregation, so a URL repeated on many pages
    costs one row after map-side combining.
    """
    return capped_frontier_from_links(page_links(pages), page_caps, run_caps)


def capped_frontier_from_links(links: DataFrame, page_caps: dict = PAGE_CAPS, run_caps: dict = RUN_CAPS) -> DataFrame:
    """``capped_frontier`` over already extracted search-page links."""
    links = links.withColumn("run_date", F.to_date("fetched_at"))
    page_cap = _cap_for(F.col("profile"), page_caps)
    links = links.filter(page_cap.isNull() | (F.col("link_pos") <= page_cap))
    first = links.groupBy("profile", "run_date", "url").agg(F.min(F.struct("page_seq", "link_pos")).alias("_at"))
    first = first.select("profile", "run_date", "url", F.col("_at.page_seq").alias("page_seq"),
                         F.col("_at.link_pos").alias("link_pos"))
    ranked = rank_within(first, ["profile", "run_date"], [F.col("page_seq").asc(), F.col("link_pos").asc()],
                         "link_rank")
    run_cap = _cap_for(F.col("profile"), run_caps)
    kept = ranked.filter(run_cap.isNull() | (F.col("link_rank") <= run_cap))
    return kept.select("profile", "run_date", "url", "link_rank")


def latest_detail_captures(pages: DataFrame) -> DataFrame:
    """Per (profile, url): its latest detail capture and how many there are."""
    detail = pages.filter(F.col("page_kind") == "detail")
    return detail.groupBy("profile", "url").agg(
        F.max(F.struct("fetched_at", "capture_id", "status")).alias("_latest"),
        F.count(F.lit(1)).alias("captures"))


def detail_page_match(pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Pair each linked listing with its latest captured detail page.

    ``links`` are the already extracted search-page links, if any, so the
    search-page HTML is not read again.
    """
    linked = (page_links(pages) if links is None else links).select("profile", "url").distinct()
    matched = linked.join(latest_detail_captures(pages), ["profile", "url"], "left")
    return matched.select("profile", "url", F.col("_latest.capture_id").alias("capture_id"),
                          F.coalesce(F.col("captures"), F.lit(0)).alias("captures"),
                          F.col("_latest.status").alias("status"))


def uncaptured_link_count(pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """One row: how many linked listings were never captured."""
    return detail_page_match(pages, links).agg(F.count_if(F.col("capture_id").isNull()).alias("uncaptured"))


def search_frontier(sources: DataFrame, pages: int = 5) -> DataFrame:
    """Ordered search-page URLs of every active source.

    Directory sources use the bare URL for page 1.
    """
    active = sources.filter(F.col("status") == "active")
    expanded = active.select(F.col("id").alias("source_id"), "source_url", "source_type",
                             F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page_no"))
    url = F.when((F.col("source_type") == "directory") & (F.col("page_no") == 1), F.col("source_url")) \
        .otherwise(F.concat(F.col("source_url"), F.lit("&page="), F.col("page_no").cast("string")))
    return expanded.select("source_id", F.col("page_no").cast("int").alias("page_no"), url.alias("search_url"))


def crawl_yield(pages: DataFrame, leads: DataFrame) -> DataFrame:
    """Per site profile and capture day: pages captured, links found, leads stored.

    ``leads`` holds ``source_url`` and ``lead_score`` of stored leads of
    either table.  A stored lead counts on the day its URL was first captured
    as a detail page of the profile.  Leads are counted per URL before the
    join, so a URL stored many times costs one row; the three parts meet in
    one aggregation, so null profiles and days stay their own groups.
    """
    keys = ["profile", "capture_date"]
    day = F.to_date("fetched_at").alias("capture_date")
    zero = F.lit(0).cast("long")
    captured = pages.groupBy("profile", day).agg(
        count_where(F.col("page_kind") == "search").alias("search_pages"),
        count_where(F.col("page_kind") == "detail").alias("detail_pages"))
    found = page_links(pages).groupBy("profile", day).agg(
        F.count(F.lit(1)).alias("links_found"), F.count_distinct("url").alias("unique_links"))
    first = pages.filter((F.col("page_kind") == "detail") & F.col("url").isNotNull()) \
        .groupBy("profile", "url").agg(F.min("fetched_at").alias("fetched_at"))
    per_url = leads.filter(F.col("source_url").isNotNull()).groupBy(F.col("source_url").alias("url")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("lead_score").cast("long")).alias("_s"),
        F.count("lead_score").alias("_k"))
    stored = first.join(per_url, "url").groupBy("profile", day).agg(
        F.sum("_n").alias("leads_stored"), F.sum("_s").alias("_s"), F.sum("_k").alias("_k"))
    cols = ["search_pages", "detail_pages", "links_found", "unique_links", "leads_stored", "_s", "_k"]

    def part(df):
        return df.select(*keys, *[F.coalesce(F.col(n).cast("long"), zero).alias(n) if n in df.columns
                                  else zero.alias(n) for n in cols])

    both = part(captured).unionByName(part(found)).unionByName(part(stored))
    out = both.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in cols])
    return out.select(*keys, *cols[:5], round_ratio_1(F.col("_s"), F.col("_k")).alias("avg_score"))


def site_of(url: Column) -> Column:
    """The host of a URL, lower-cased; '' when it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, "^[\\s\\S]*?://([^/?#]*)", 1), F.lit("")))


def source_yield(pages: DataFrame, leads: DataFrame, sources: DataFrame) -> DataFrame:
    """Per site and day: pages captured, links found on them, leads added and their average score.

    Captures and leads meet in one aggregation, so a site that holds most of
    either is summed up before anything is shuffled.  ``registered`` tells
    whether the site is a known lead source.
    """
    zero = F.lit(0).cast("bigint")
    is_search = (F.col("page_kind") == "search") & F.col("html").isNotNull()
    found = F.when(is_search, F.size(_link_array(F.col("profile"), F.col("html"), _origin(F.col("url"))))).otherwise(0)
    captured = pages.select(site_of(F.col("url")).alias("site"), F.to_date("fetched_at").alias("day"), F.lit(1).cast("bigint").alias("pages"),
                            found.cast("bigint").alias("links"), zero.alias("leads"), F.lit(None).cast("bigint").alias("score"))
    added = leads.select(site_of(F.col("source_url")).alias("site"), F.to_date("created_at").alias("day"), zero.alias("pages"), zero.alias("links"),
                         F.lit(1).cast("bigint").alias("leads"), F.col("lead_score").cast("bigint").alias("score"))
    per_day = captured.unionByName(added).groupBy("site", "day").agg(
        *[F.sum(n).alias(n) for n in ("pages", "links", "leads")], round_ratio_1(F.sum("score"), F.count("score")).alias("avg_score"))
    known = sources.select(site_of(F.col("source_url")).alias("site")).distinct().withColumn("registered", F.lit(True))
    return per_day.join(known, "site", "left").withColumn("registered", F.coalesce("registered", F.lit(False)))
