"""Erasing the personal data of people who asked for it, wherever it is stored.

``named`` finds their leads, ``erased_records`` every record that hangs
on those, and ``emptied`` gives the next version of a table.  Records stay,
with their ids, addresses, statuses and times; what they say of the person goes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.keys import email_key, phone_key

REQUEST = "Asked to be removed"
LEAD_TABLES = ("contractor_leads", "customer_leads")

# Per table what is emptied; these columns become null, or '' where they are never null.
PERSONAL = {
    "contractor_leads": ["company_name", "contact_name", "phone", "email", "website", "location", "area_covered",
                         "services_offered", "message_sent", "notes"],
    "customer_leads": ["customer_name", "phone", "email", "location", "postcode", "post_title", "post_description",
                       "message_sent", "notes"],
    "outreach_logs": ["message_body", "reply_text"],
    "reply_inbox": ["text"],
    "contact_changes": ["new_value"],
    "staged_leads": ["customer_name", "phone", "email", "location", "postcode", "post_title", "post_description", "notes"],
    "page_captures": ["html"],
}
NEVER_NULL = {"outreach_logs": {"message_body"}, "staged_leads": set(PERSONAL["staged_leads"])}


def record_id(df: DataFrame, table: str) -> Column:
    """What names a record of ``table``: its first column, for staged leads batch and place."""
    if table == "staged_leads":
        return F.concat_ws("/", "batch_id", "batch_pos")
    return F.col(df.columns[0]).cast("string")


def requests(leads: DataFrame, dnc: DataFrame, max_share: int = 50) -> DataFrame:
    """(kind, key): phones and e-mails of removal requests.

    A phone that more than ``max_share`` leads share belongs to a site or a
    placeholder, so it names nobody.
    """
    asked = dnc.where(F.col("reason") == REQUEST)
    phones = asked.select(phone_key(F.col("phone")).alias("key")).where("key is not null").distinct()
    crowded = (leads.select(phone_key(F.col("phone")).alias("key")).join(phones, "key", "left_semi")
               .groupBy("key").count().where(F.col("count") > max_share))
    emails = asked.select(email_key(F.col("email")).alias("key")).where("key is not null").distinct()
    return phones.join(crowded, "key", "left_anti").select(F.lit("phone").alias("kind"), "key").union(
        emails.select(F.lit("email"), "key"))


def named(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` whose phone or e-mail is requested; a row named by both comes twice, and rows without either meet in no join."""
    keys = F.array(F.struct(F.lit("phone").alias("kind"), phone_key(F.col("phone")).alias("key")),
                   F.struct(F.lit("email").alias("kind"), email_key(F.col("email")).alias("key")))
    by = rows.select("*", F.explode(F.filter(keys, lambda k: k["key"].isNotNull())).alias("_by"))
    return by.join(wanted, (F.col("_by.kind") == wanted["kind"]) & (F.col("_by.key") == wanted["key"]), "left_semi").drop("_by")


def all_leads(contractors: DataFrame, customers: DataFrame) -> DataFrame:
    """Contractors and customers as (table_name, id, source_url, phone, email)."""
    return reduce(DataFrame.union, [df.select(F.lit(table).alias("table_name"), "id", "source_url", "phone", "email")
                                    for table, df in zip(LEAD_TABLES, (contractors, customers))])


def erased_records(tables: dict[str, DataFrame], leads: DataFrame, wanted: DataFrame) -> DataFrame:
    """(table_name, record_id) of every record to empty, once each.

    ``leads`` are the erased leads (table_name, id, source_url) and ``wanted``
    the requests.  Messages follow their lead, replies their message, and
    staged leads and captured pages the lead's address; an empty address leads nowhere.
    """
    lead = leads.select(F.col("table_name").alias("_table"), F.col("id").alias("_id"))
    urls = leads.where("source_url != ''").select(F.col("source_url").alias("_url")).distinct()
    logs, replies, changes, staged, pages = (tables[t] for t in ("outreach_logs", "reply_inbox", "contact_changes", "staged_leads", "page_captures"))
    messages = logs.select("id", "lead_type", "lead_id").join(
        lead, (F.concat("lead_type", F.lit("_leads")) == F.col("_table")) & (F.col("lead_id") == F.col("_id")), "left_semi").select("id")
    found = {
        "outreach_logs": messages,
        "reply_inbox": replies.join(messages.withColumnRenamed("id", "outreach_id"), "outreach_id", "left_semi").select("reply_id"),
        "contact_changes": changes.join(lead, (F.col("lead_table") == F.col("_table")) & (F.col("row_id") == F.col("_id")), "left_semi"),
        "staged_leads": named(staged.select("batch_id", "batch_pos", "phone", "email"), wanted).select("batch_id", "batch_pos").union(
            staged.join(urls, F.col("source_url") == F.col("_url"), "left_semi").select("batch_id", "batch_pos")),
        "page_captures": pages.select("capture_id", "url").join(urls, F.col("url") == F.col("_url"), "left_semi"),
    }
    parts = [df.select(F.lit(table).alias("table_name"), record_id(df, table).alias("record_id")) for table, df in found.items()]
    return reduce(DataFrame.union, parts, leads.select("table_name", F.col("id").alias("record_id"))).distinct()


def emptied(df: DataFrame, table: str, erased: DataFrame) -> DataFrame:
    """The next version of ``table``: all its rows, those in ``erased`` without personal data.

    Erased leads get the status do_not_contact.
    """
    own = erased.where(F.col("table_name") == table).select(F.col("record_id").alias("_erased"))
    hit = F.col("_erased").isNotNull()
    new = {c: F.lit("" if c in NEVER_NULL.get(table, ()) else None).cast("string") for c in PERSONAL[table]}
    if table in LEAD_TABLES:
        new["contact_status"] = F.lit("do_not_contact")
    joined = df.join(own, record_id(df, table) == F.col("_erased"), "left")
    return joined.select(*[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in df.columns])
