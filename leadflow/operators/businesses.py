"""Contractors as businesses: one record per business, and what the public register says about each contractor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.keys import name_key, phone_key
from leadflow.functions.text import is_present
from leadflow.operators.allocation import area
from leadflow.operators.dedup import duplicate_groups
from leadflow.operators.register import entry_licences
from leadflow.operators.search import flag_suppressed


def business_directory(c: DataFrame, dnc: DataFrame, max_share: int = 50) -> DataFrame:
    """One row per business, merged from the leads that duplicate detection links.

    Each detail comes from the earliest lead that has it.  A phone shared by
    more than ``max_share`` contractors belongs to a site, not to a business.
    Details are picked by aggregation, so a business with very many leads is
    summed up before it is shuffled.
    """
    groups = duplicate_groups(c, max_share).select("id", "group_id")
    number = phone_key(F.col("phone"))
    crowded = c.groupBy(number.alias("_number")).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > max_share) & F.col("_number").isNotNull())
    # No number holds a space: leads without one match nothing and spread by id.
    leads = flag_suppressed(c, dnc).withColumn("_number", F.coalesce(number, F.concat(F.lit(" "), "id"))).join(crowded, "_number", "left") \
        .join(groups, "id", "left").withColumn("business_id", F.coalesce("group_id", "id"))

    def earliest(name: str, usable: Column) -> Column:
        return F.min(F.when(usable, F.struct("created_at", "id", name)))[name].alias(name)

    barred = F.col("by_phone") | F.col("by_email")
    for status in ("contact_status", "reply_status"):
        barred = barred | F.col(status).eqNullSafe("do_not_contact")
    own_phone = number.isNotNull() & F.col("_n").isNull() & is_present(F.col("phone"))
    return leads.groupBy("business_id").agg(
        earliest("company_name", is_present(F.col("company_name"))), earliest("phone", own_phone),
        *[earliest(n, is_present(F.col(n))) for n in ("email", "website", "location")],
        F.bool_or(F.coalesce("licence_mentioned", F.lit(False))).alias("licence_mentioned"),
        F.array_sort(F.collect_set("source_platform")).alias("platforms"), F.count(F.lit(1)).alias("leads"), F.bool_or(barred).alias("do_not_contact"))


# How a register entry is found, surest first.
MATCHES = ["url", "place", "name"]


def _match_keys(url: Column, company: Column, location: Column) -> Column:
    """What a contractor or a register entry can be found by, as (rank, key)."""
    name = name_key(company)
    keys = [F.nullif(url, F.lit("")), F.concat(name, F.lit("\n"), area(location)), name]
    return F.explode(F.filter(F.array(*[F.struct(F.lit(i).alias("rank"), k.alias("key")) for i, k in enumerate(keys)]), lambda k: k["key"].isNotNull()))


def licence_check(c: DataFrame, responses: DataFrame, as_of="2025-12-31") -> DataFrame:
    """Whether each contractor is on the register of waste carriers, until when, and how it was found.

    Entries are reduced to the best one per key first: the one that lasts
    longest, undated ones last, then the smaller number.  So a common name costs
    one row on the register's side, and contractors without a key reach no join.
    """
    entries = entry_licences(responses)
    order = F.struct(F.col("expires_on").isNull().alias("undated"), (-F.unix_date("expires_on")).alias("late"), "registration_number", "expires_on")
    best = entries.select(_match_keys(F.col("source_url"), F.col("company_name"), F.col("location")).alias("by"), order.alias("entry")) \
        .groupBy("by").agg(F.min("entry").alias("entry"))
    found = c.select("id", _match_keys(F.col("source_url"), F.col("company_name"), F.col("location")).alias("by")).join(best, "by") \
        .groupBy("id").agg(F.min(F.struct("by.rank", "entry")).alias("hit"))
    until = F.col("hit.entry.expires_on")
    status = F.when(F.col("hit").isNull(), "none").when(until.isNull(), "undated").when(until >= F.lit(as_of).cast("date"), "valid").otherwise("expired")
    how = F.when(F.col("hit").isNull(), "none").otherwise(F.element_at(F.array(*map(F.lit, MATCHES)), F.col("hit.rank") + 1))
    return c.select("id").join(found, "id", "left").select(
        "id", how.alias("matched_by"), F.col("hit.entry.registration_number").alias("registration_number"), until.alias("expires_on"), status.alias("status"))
