"""Rescoring leads whose contact details change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.classify import contractor_score, customer_score

# The details a change may replace, by the table that has them.
DETAILS = {"contractor_leads": ["phone", "email", "website", "location"],
           "customer_leads": ["phone", "email", "location", "postcode"]}
FIELDS = ["phone", "email", "website", "location", "postcode"]


def applying_changes(changes: DataFrame) -> DataFrame:
    """Changes of a detail that the lead's table has."""
    fits = F.lit(False)
    for table, fields in DETAILS.items():
        fits = fits | ((F.col("lead_table") == table) & F.col("field").isin(*fields))
    return changes.where(fits)


def latest_details(changes: DataFrame) -> DataFrame:
    """Per lead: each detail's latest change, and when the last change of any was.

    The latest change decides whatever order changes arrive in, and copies
    change nothing, so the result may be built up from any parts of the feed.
    """
    at = F.struct("changed_at", "change_id", "new_value")
    return changes.groupBy("lead_table", "row_id").agg(
        *[F.max(F.when(F.col("field") == f, at)).alias(f) for f in FIELDS], F.max("changed_at").alias("last_changed_at"))


def with_new_details(leads: DataFrame, details: DataFrame, table: str) -> DataFrame:
    """The leads of ``table`` that ``details`` names, with the new values in place, and ``last_changed_at``."""
    new = details.where(F.col("lead_table") == table).select(F.col("row_id").alias("id"), "last_changed_at", F.struct(*FIELDS).alias("_new"))
    joined = leads.join(new, "id")
    replaced = {f: F.when(F.col(f"_new.{f}").isNotNull(), F.col(f"_new.{f}.new_value")).otherwise(F.col(f)) for f in DETAILS[table]}
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in leads.columns], "last_changed_at")


def rescored(c: DataFrame, u: DataFrame, details: DataFrame) -> DataFrame:
    """One row per lead with new details, scored afresh; invalid leads are left out."""
    parts = []
    for kind, table, leads, score in (("contractor", "contractor_leads", c, contractor_score), ("customer", "customer_leads", u, customer_score)):
        now = with_new_details(leads.where(F.col("contact_status") != "invalid"), details, table)
        parts.append(now.select(F.lit(kind).alias("lead_type"), "id", F.col("lead_score").alias("old_score"), score(now).alias("lead_score"),
                                "last_changed_at"))
    return parts[0].unionByName(parts[1])


def next_leads(leads: DataFrame, details: DataFrame, table: str) -> DataFrame:
    """The whole table with new details and, unless invalid, new scores; ``updated_at`` is when a lead last changed."""
    changed = with_new_details(leads, details, table)
    score = (contractor_score if table == "contractor_leads" else customer_score)(changed)
    now = changed.withColumn("lead_score", F.when(F.col("contact_status") != "invalid", score).otherwise(F.col("lead_score"))) \
        .withColumn("updated_at", F.greatest("updated_at", "last_changed_at")).select(*leads.columns)
    ids = details.where(F.col("lead_table") == table).select(F.col("row_id").alias("id"))
    return leads.join(ids, "id", "left_anti").unionByName(now)
