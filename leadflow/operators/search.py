"""Dashboard searches, message feeds and lead-to-message joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.keys import email_lower, phone_nospace
from leadflow.functions.ranking import rank_within, top_k
from leadflow.functions.text import like_pattern


def search_contractors(c: DataFrame, status: str = "", min_score=None, location: str = "", reply: str = "",
                       search: str = "", sort: str = "", limit: int = 100) -> DataFrame:
    """AND the non-empty filters; sort by date, name, or score then date."""
    cond = F.lit(True)
    if status:
        cond = cond & (F.col("contact_status") == status)
    if min_score not in (None, ""):
        cond = cond & (F.col("lead_score") >= int(min_score))
    if location:
        cond = cond & F.col("location").ilike(like_pattern(location))
    if reply:
        cond = cond & (F.col("reply_status") == reply)
    if search:
        pat = like_pattern(search)
        cond = cond & (F.col("company_name").ilike(pat) | F.col("services_offered").ilike(pat))
    if sort == "date":
        order = [F.col("created_at").desc_nulls_first()]
    elif sort == "name":
        order = [F.col("company_name").asc_nulls_last()]
    else:
        order = [F.col("lead_score").desc_nulls_first(), F.col("created_at").desc_nulls_first()]
    order.append(F.col("id").asc())
    rows = c.filter(cond).select(
        "id", "company_name", "location", "phone", "email", "lead_score", "contact_status", "reply_status",
        "registration_status", "licence_mentioned", "source_platform", "source_url",
        F.left(F.col("services_offered"), F.lit(120)).alias("services_short"), "created_at")
    r = top_k(rows, order, limit)
    return r.select("rank", *[c_ for c_ in rows.columns])


def search_customers(u: DataFrame, status: str = "", urgency: str = "", location: str = "", search: str = "",
                     sort: str = "", limit: int = 100) -> DataFrame:
    """AND the non-empty filters; sort by score (nulls last) or by date."""
    cond = F.lit(True)
    if status:
        cond = cond & (F.col("contact_status") == status)
    if urgency:
        cond = cond & (F.col("urgency") == urgency)
    if location:
        cond = cond & F.col("location").ilike(like_pattern(location))
    if search:
        pat = like_pattern(search)
        cond = cond & (F.col("post_title").ilike(pat) | F.col("post_description").ilike(pat))
    if sort == "score":
        order = [F.col("lead_score").desc_nulls_last(), F.col("created_at").desc_nulls_first()]
    else:
        order = [F.col("created_at").desc_nulls_first()]
    order.append(F.col("id").asc())
    rows = u.filter(cond).select(
        "id", "post_title", "location", "postcode", "phone", "email", "urgency", "lead_score", "contact_status",
        "reply_status", "source_platform", "source_url", "job_type",
        F.left(F.col("post_description"), F.lit(150)).alias("desc_short"), "created_at")
    r = top_k(rows, order, limit)
    return r.select("rank", *rows.columns)


def lookup_contractors(c: DataFrame, ids: DataFrame) -> DataFrame:
    """Full rows of the given contractor ids (column ``id``); unknown ids give nothing."""
    return c.join(ids.select("id").distinct(), "id", "left_semi")


def contractor_detail(c: DataFrame, o: DataFrame, ids: DataFrame) -> DataFrame:
    """The stored records of the given contractors with the number of messages to each and when the last was made."""
    sent = (o.where(F.col("lead_type") == "contractor").join(ids.select(F.col("id").alias("lead_id")).distinct(), "lead_id", "left_semi")
            .groupBy(F.col("lead_id").alias("id")).agg(F.count(F.lit(1)).alias("messages"), F.max("created_at").alias("last_message_at")))
    return (lookup_contractors(c, ids).join(sent, "id", "left").select(*c.columns, F.coalesce("messages", F.lit(0)).alias("messages"), "last_message_at"))


def contractor_history(c: DataFrame, o: DataFrame) -> DataFrame:
    """Each contractor's contractor-type messages, newest first, with its name.

    Messages are numbered before the names join them, so names are not sorted along.
    """
    msgs = o.filter(F.col("lead_type") == "contractor").select(
        "lead_id", F.col("id").alias("message_id"), "channel", "delivery_status", "created_at")
    names = c.select(F.col("id").alias("lead_id"), "company_name")
    ranked = rank_within(msgs, ["lead_id"], [F.col("created_at").desc_nulls_last(), F.col("message_id").asc()],
                         "msg_rank")
    return ranked.join(names, "lead_id").select("lead_id", "company_name", "message_id", "channel", "delivery_status", "created_at",
                         "msg_rank")


def _lead_directory(c: DataFrame, u: DataFrame) -> DataFrame:
    """Both lead tables in one shape, tagged with the lead type."""
    cc = c.select(F.lit("contractor").alias("lead_type"), F.col("id").alias("lead_id"),
                  F.col("company_name").alias("lead_name"), F.col("location").alias("lead_location"),
                  F.col("phone").alias("lead_phone"), F.col("lead_score").cast("string").alias("lead_score"),
                  F.col("source_url").alias("lead_url"))
    uu = u.select(F.lit("customer").alias("lead_type"), F.col("id").alias("lead_id"),
                  F.col("post_title").alias("lead_name"), F.col("location").alias("lead_location"),
                  F.col("phone").alias("lead_phone"), F.col("lead_score").cast("string").alias("lead_score"),
                  F.col("source_url").alias("lead_url"))
    return cc.unionByName(uu)


def outreach_feed(o: DataFrame, c: DataFrame, u: DataFrame, status: str = "", lead_type: str = "",
                  limit: int = 100) -> DataFrame:
    """Newest messages with their lead's details; orphans keep their row.

    The limit is taken before the join, so only ``limit`` messages look up
    their leads, and the lead tables are first cut down to those ids.
    """
    msgs = o
    if status:
        msgs = msgs.filter(F.col("delivery_status") == status)
    if lead_type:
        msgs = msgs.filter(F.col("lead_type") == lead_type)
    cols = ["id", "lead_type", "lead_id", "channel", "delivery_status", "message_body", "message_template",
            "sent_at", "reply_received", "created_at"]
    newest = top_k(msgs.select(*cols), [F.col("created_at").desc_nulls_last(), F.col("id").asc()], limit,
                   "feed_rank")
    wanted = F.broadcast(newest.select("lead_type", "lead_id"))
    leads = _lead_directory(c, u).join(wanted, ["lead_type", "lead_id"], "left_semi")
    joined = newest.join(leads, ["lead_type", "lead_id"], "left")
    return joined.select("feed_rank", "id", "lead_type", "channel", "delivery_status", "message_body",
                         "message_template", "sent_at", "reply_received", "created_at", "lead_name",
                         "lead_location", "lead_phone", "lead_score", "lead_url")


def outreach_join_count(c: DataFrame, o: DataFrame) -> DataFrame:
    """Rows of contractors left-joined to messages on id alone.

    Messages are counted per lead id first (partial aggregation before the
    shuffle), so a lead with a huge share of messages costs one row in the
    join instead of a skewed partition.
    """
    per_lead = o.groupBy(F.col("lead_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    joined = c.select("id").join(per_lead, "id", "left")
    return joined.agg(F.sum(F.coalesce(F.col("_n"), F.lit(1))).cast("long").alias("rows"))


def suppression_keys(dnc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct listed phones (white space removed) and e-mails (lower-cased)."""
    phones = dnc.select(phone_nospace(F.col("phone")).alias("_pkey")).where(F.col("_pkey").isNotNull()).distinct()
    emails = dnc.select(email_lower(F.col("email")).alias("_ekey")).where(F.col("_ekey").isNotNull()).distinct()
    return phones, emails


def _with_match_keys(leads: DataFrame) -> DataFrame:
    """Add the phone and e-mail a lead is looked up by.

    A lead without one gets a filler that no listed key can equal (listed
    phones hold no white space, listed e-mails no capitals).  It differs per
    row, so such leads spread over the tasks of a join instead of sharing the
    null key.
    """
    row = F.xxhash64(*leads.columns).cast("string")
    return leads.withColumn("_pkey", F.coalesce(phone_nospace(F.col("phone")), F.concat(F.lit(" "), row))) \
        .withColumn("_ekey", F.coalesce(email_lower(F.col("email")), F.concat(F.lit("N"), row)))


def flag_suppressed(leads: DataFrame, dnc: DataFrame) -> DataFrame:
    """Add ``by_phone`` and ``by_email`` flags to ``leads``.

    Two equi-joins against the distinct listed keys, rather than one join on
    phone OR email, which Spark could only plan as a nested loop.
    """
    phones, emails = suppression_keys(dnc)
    phones = phones.withColumn("_hit_p", F.lit(True))
    emails = emails.withColumn("_hit_e", F.lit(True))
    out = _with_match_keys(leads).join(phones, "_pkey", "left").join(emails, "_ekey", "left")
    return out.withColumn("by_phone", F.coalesce(F.col("_hit_p"), F.lit(False))) \
        .withColumn("by_email", F.coalesce(F.col("_hit_e"), F.lit(False))) \
        .drop("_pkey", "_ekey", "_hit_p", "_hit_e")


def unsuppressed(leads: DataFrame, dnc: DataFrame) -> DataFrame:
    """Leads whose phone and e-mail are both unlisted (two anti-joins)."""
    phones, emails = suppression_keys(dnc)
    kept = _with_match_keys(leads).join(phones, "_pkey", "left_anti").join(emails, "_ekey", "left_anti")
    return kept.drop("_pkey", "_ekey")


def suppressed_leads(c: DataFrame, u: DataFrame, dnc: DataFrame) -> DataFrame:
    """Every lead of both tables whose phone or e-mail is listed."""
    leads = c.select(F.lit("contractor").alias("lead_type"), "id", "phone", "email").unionByName(
        u.select(F.lit("customer").alias("lead_type"), "id", "phone", "email"))
    flagged = flag_suppressed(leads, dnc)
    return flagged.filter(F.col("by_phone") | F.col("by_email")).select("lead_type", "id", "by_phone", "by_email")
