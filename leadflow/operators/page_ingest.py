"""Daily page ingest: captured pages to new lead rows.

Customer adverts come from the nine customer profiles, each limited to the
detail pages its capped crawl frontier points at; contractors come from
the two directory profiles, limited to pages some search page links to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators import extract as X
from leadflow.operators.frontier import capped_frontier_from_links, page_links
from leadflow.session import cut_lineage, store_table
from leadflow.operators.ingest import CUSTOMER_LOAD_COLUMNS, first_per_key, load_summary, new_by_key, \
    staged_violations, parse_posted

CONTRACTOR_PROFILES = ["checkatrade", "yell"]


def customer_candidates(pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Extracted adverts of pages the frontier keeps, tagged with profile priority.

    The detail pages of all nine profiles are matched in one scan and the
    small match table is checkpointed, so the HTML is read once; the
    profiles then finish their fields from the matches.  ``links`` are the
    already extracted search-page links, if any.
    """
    links = page_links(pages) if links is None else links
    return customer_candidates_from(links, cut_lineage(X.customer_matches(pages)))


def customer_candidates_from(links: DataFrame, matches: DataFrame) -> DataFrame:
    """Candidates from search-page links and each URL's latest raw matches."""
    return customer_candidates_kept(capped_frontier_from_links(links), matches)


def customer_candidates_kept(frontier: DataFrame, matches: DataFrame) -> DataFrame:
    """Candidates from the frontier (profile, url) and each URL's latest raw matches.

    The matches are narrowed to the frontier with one semi join on
    (profile, url) and checkpointed, so the nine profiles finish from a
    small table instead of each joining the frontier again.
    """
    kept = frontier.select("profile", F.col("url").alias("source_url")).distinct()
    in_frontier = cut_lineage(matches.join(kept, ["profile", "source_url"], "left_semi"))
    parts = []
    for rank, (profile, finish) in enumerate(X.CUSTOMER_PROFILES):
        rows = finish(in_frontier.where(F.col("profile") == profile)).select(*CUSTOMER_LOAD_COLUMNS)
        parts.append(rows.withColumn("profile_rank", F.lit(rank)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_customer_pages(cand: DataFrame, customers: DataFrame) -> dict:
    """Candidates validated and loaded like staged leads; earlier profiles win."""
    cand = cand.withColumn("violations", staged_violations(cand))
    rejected = cand.where(F.size("violations") > 0)
    accepted = cand.where(F.size("violations") == 0).drop("violations") \
        .withColumn("date_posted", parse_posted(F.col("date_posted")))
    first = first_per_key(accepted, "source_url", ["profile_rank"])
    added = new_by_key(store_table(first, "load-candidates"), customers)
    return {"added": added, "staged": cand.drop("violations", "profile_rank"), "accepted": accepted,
            "rejected": rejected, "summary": load_summary(accepted, rejected, added)}


def contractor_candidates(pages: DataFrame) -> DataFrame:
    """Directory pages some search page of the same profile links to."""
    return contractor_candidates_from(page_links(pages), X.latest_capture(X.contractor_capture_fields(pages)))


def contractor_candidates_from(links: DataFrame, fields: DataFrame) -> DataFrame:
    """Candidates from search-page links and each URL's latest directory fields."""
    linked = links.select("profile", F.col("url").alias("source_url")).distinct()
    parts = []
    for rank, profile in enumerate(CONTRACTOR_PROFILES):
        rows = fields.where(F.col("profile") == profile).join(
            linked.where(F.col("profile") == profile).select("source_url"), "source_url", "left_semi")
        parts.append(rows.drop("profile").withColumn("profile_rank", F.lit(rank)))
    return parts[0].unionByName(parts[1])


def load_contractor_pages(cand: DataFrame, contractors: DataFrame) -> dict:
    """Accepted directory pages inserted for unseen URLs; checkatrade wins ties."""
    errors = cand.where(F.col("rating_error")).select("source_url", "source_platform", "capture_id",
                                                      F.lit("malformed rating").alias("reason"))
    accepted = X.accepted_contractors(cand)
    rejected = cand.where(~F.col("rating_error") & (F.col("company_name") == ""))
    first = first_per_key(accepted.drop("rating_error", "capture_id"), "source_url", ["profile_rank"])
    added = new_by_key(store_table(first, "load-candidates"), contractors).withColumn("licence_mentioned", F.lit(False))
    summary = load_summary(accepted, rejected, added).crossJoin(errors.agg(F.count(F.lit(1)).alias("errors")))
    return {"added": added, "errors": errors, "accepted": accepted, "rejected": rejected, "summary": summary}
