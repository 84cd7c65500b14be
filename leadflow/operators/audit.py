"""Data-safety audit, messages to suppressed leads and duplicate URL listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.keys import email_lower, phone_nospace
from leadflow.operators.reports import count_where

WENT_OUT = ["sent", "delivered", "bounced"]


def duplicate_urls(c: DataFrame, u: DataFrame, staged: DataFrame) -> DataFrame:
    """URLs occurring more than once per table (null URLs left out)."""
    urls = (c.select(F.lit("contractor_leads").alias("table_name"), "source_url")
            .unionByName(u.select(F.lit("customer_leads").alias("table_name"), "source_url"))
            .unionByName(staged.select(F.lit("staged_leads").alias("table_name"), "source_url")))
    g = urls.where(F.col("source_url").isNotNull()).groupBy("table_name", "source_url") \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    return g.where(F.col("occurrences") > 1)


def _empty(col: str):
    return F.coalesce(F.col(col), F.lit("")) == ""


# (number, name, how the observed count passes)
CHECKS = [
    (1, "contractors without a source URL", "zero"),
    (2, "customers without a source URL", "zero"),
    (3, "repeated contractor source URLs", "zero"),
    (4, "do-not-contact entries readable", "any"),
    (5, "outreach messages exist", "positive"),
    (6, "sent messages outside the manual channel", "zero"),
    (7, "messages without a creation time", "zero"),
    (8, "unscored contractors that are not invalid", "below_100"),
    (9, "contractors marked invalid", "positive"),
    (10, "lead sources registered", "at_least_10"),
    (11, "contractors without a platform", "zero"),
    (12, "messages queued for review", "positive"),
]


def run_checks(observed: DataFrame, checks) -> DataFrame:
    """Turn one row of observed counts into one row per check.

    ``checks`` holds (number, name, column of ``observed``, pass rule); a
    rule maps the observed Column to a boolean Column.
    """
    stacked = observed.select(F.explode(F.array(*[
        F.struct(F.lit(n).cast("int").alias("check_no"), F.lit(name).alias("check_name"),
                 F.col(col).cast("long").alias("observed"), rule(F.col(col)).alias("passed"))
        for n, name, col, rule in checks])).alias("chk")).select("chk.*")
    return stacked.crossJoin(stacked.agg(F.bool_and("passed").alias("compliant")))


def compliance_audit(c: DataFrame, u: DataFrame, o: DataFrame, dnc: DataFrame, sources: DataFrame) -> DataFrame:
    """Twelve checks, each an observed count with its pass flag.

    Every table is scanned once with one conditional aggregate.
    """
    cf = c.agg(count_where(_empty("source_url")).alias("c1"),
               count_where(F.col("lead_score").isNull() & ~F.col("contact_status").eqNullSafe("invalid")).alias("c8"),
               count_where(F.col("contact_status") == "invalid").alias("c9"),
               count_where(_empty("source_platform")).alias("c11"))
    repeated = c.where(F.col("source_url").isNotNull()).groupBy("source_url").count() \
        .agg(count_where(F.col("count") > 1).alias("c3"))
    uf = u.agg(count_where(_empty("source_url")).alias("c2"))
    df = dnc.agg(F.count(F.lit(1)).alias("c4"))
    of = o.agg(F.count(F.lit(1)).alias("c5"),
               count_where((F.col("delivery_status") == "sent") & (F.col("channel") != "manual")).alias("c6"),
               count_where(F.col("created_at").isNull()).alias("c7"),
               count_where(F.col("delivery_status") == "queued").alias("c12"))
    sf = sources.agg(F.count(F.lit(1)).alias("c10"))
    row = cf.crossJoin(repeated).crossJoin(uf).crossJoin(df).crossJoin(of).crossJoin(sf)
    rules = {"zero": lambda x: x == 0, "any": lambda x: x >= 0, "positive": lambda x: x > 0,
             "below_100": lambda x: x < 100, "at_least_10": lambda x: x >= 10}
    return run_checks(row, [(n, name, f"c{n}", rules[rule]) for n, name, rule in CHECKS])


def audit_totals(audit: DataFrame) -> DataFrame:
    """One row: how many checks passed and failed."""
    return audit.agg(F.count_if("passed").alias("passed"), F.count_if(~F.col("passed")).alias("failed"))


def first_listed(leads: DataFrame, dnc: DataFrame) -> DataFrame:
    """(lead_type, lead_id, listed_at): since when each listed lead is on the do-not-contact list.

    Phones and e-mails are looked up one after the other with inner joins, so
    leads and entries without one never reach a shuffle.
    """
    def by(column: str, key) -> DataFrame:
        listed = dnc.select(key(F.col(column)).alias("key"), "date_added").where("key is not null") \
            .groupBy("key").agg(F.min("date_added").alias("listed_at"))
        return leads.select("lead_type", "lead_id", key(F.col(column)).alias("key")).join(listed, "key").drop("key")

    return by("phone", phone_nospace).unionByName(by("email", email_lower)) \
        .groupBy("lead_type", "lead_id").agg(F.min("listed_at").alias("listed_at"))


def contact_breaches(o: DataFrame, c: DataFrame, u: DataFrame, dnc: DataFrame) -> DataFrame:
    """Messages that went out to a lead at or after the time it was first listed.

    Later repeats of an entry change nothing; one row per message.
    """
    leads = c.select(F.lit("contractor").alias("lead_type"), F.col("id").alias("lead_id"), "phone", "email").unionByName(
        u.select(F.lit("customer").alias("lead_type"), F.col("id").alias("lead_id"), "phone", "email"))
    out = o.where(F.col("delivery_status").isin(*WENT_OUT)).select(F.col("id").alias("message_id"), "lead_type", "lead_id", "channel", "sent_at")
    return out.join(first_listed(leads, dnc), ["lead_type", "lead_id"]).where("sent_at >= listed_at").select(
        "message_id", "lead_type", "lead_id", "channel", "sent_at", "listed_at")
