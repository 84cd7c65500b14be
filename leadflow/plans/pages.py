"""Page capture jobs: links, frontiers and per-site extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import extract as X
from leadflow.operators import frontier as ops
from leadflow.plans.common import Tables
from leadflow.sources.tables import read_pages


def _pages(spark, tables_dir):
    return read_pages(spark, tables_dir)


def listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.listing_links(_pages(spark, tables_dir))


def link_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.link_yield(_pages(spark, tables_dir))


def crawl_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sites and days give pages, links and stored leads, and of what score."""
    t = Tables(spark, tables_dir)
    leads = t.contractor_leads.select("source_url", "lead_score").unionByName(
        t.customer_leads.select("source_url", "lead_score"))
    return ops.crawl_yield(_pages(spark, tables_dir), leads)


def capped_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.capped_frontier(_pages(spark, tables_dir))


def detail_page_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.detail_page_match(_pages(spark, tables_dir))


def search_frontier(spark: SparkSession, tables_dir: str, pages: int = 5) -> DataFrame:
    return ops.search_frontier(Tables(spark, tables_dir).lead_sources, pages)


SEARCH_FRONTIER_SQL = """
SELECT id AS source_id, CAST(p AS INTEGER) AS page_no,
       CASE WHEN source_type = 'directory' AND p = 1 THEN source_url ELSE source_url || '&page=' || p END
         AS search_url
FROM lead_sources, range(1, 6) t(p) WHERE status = 'active'
"""


def page_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.page_contacts(_pages(spark, tables_dir))


def extract_gumtree_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.gumtree_listings(_pages(spark, tables_dir)).select(*X.CUSTOMER_COLUMNS, "customer_name", "date_posted")


def _customer(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_pages(spark, tables_dir)).select(*X.CUSTOMER_COLUMNS)
    run.__doc__ = fn.__doc__
    return run


extract_gumtree_wanted = _customer(X.gumtree_wanted)
extract_freeads_services = _customer(X.freeads_services)
extract_friday_ad = _customer(X.friday_ad)
extract_gumtree_intent = _customer(X.gumtree_intent)
extract_lovejunk = _customer(X.lovejunk)
extract_trashnothing = _customer(X.trashnothing)
extract_gumtree_free = _customer(X.gumtree_free)
extract_freeads_wanted = _customer(X.freeads_wanted)


def extract_checkatrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_checkatrade(_pages(spark, tables_dir))


def extract_yell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_yell(_pages(spark, tables_dir))


def source_yield_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sites are worth crawling: pages, links, leads and their average score per site and day."""
    t = Tables(spark, tables_dir)
    leads = [df.select("source_url", "created_at", "lead_score") for df in (t.contractor_leads, t.customer_leads)]
    return ops.source_yield(_pages(spark, tables_dir), leads[0].unionByName(leads[1]), t.lead_sources)
