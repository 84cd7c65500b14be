"""Dashboard searches, feeds and lead/message joins over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import pacing, search as ops
from leadflow.plans.common import Tables
from leadflow.functions.timeutil import DEFAULT_AS_OF


def search_contractors(spark: SparkSession, tables_dir: str, status: str = "", min_score=7,
                       location: str = "london", reply: str = "", search: str = "clear", sort: str = "",
                       limit: int = 100) -> DataFrame:
    """Contractor search with the dashboard's filters (defaults: a typical query)."""
    return ops.search_contractors(Tables(spark, tables_dir).contractor_leads, status, min_score, location, reply,
                                  search, sort, limit)


SEARCH_CONTRACTORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lead_score DESC NULLS FIRST, created_at DESC NULLS FIRST, id) AS INTEGER)
         AS rank, id, company_name, location, phone, email, lead_score, contact_status, reply_status,
       registration_status, licence_mentioned, source_platform, source_url, left(services_offered, 120)
         AS services_short, created_at
FROM contractor_leads
WHERE lead_score >= 7 AND location ILIKE '%london%'
  AND (company_name ILIKE '%clear%' OR services_offered ILIKE '%clear%')
ORDER BY lead_score DESC NULLS FIRST, created_at DESC NULLS FIRST, id LIMIT 100
"""


def search_customers(spark: SparkSession, tables_dir: str, status: str = "", urgency: str = "high",
                     location: str = "london", search: str = "sofa", sort: str = "score",
                     limit: int = 100) -> DataFrame:
    """Customer search with the dashboard's filters (defaults: a typical query)."""
    return ops.search_customers(Tables(spark, tables_dir).customer_leads, status, urgency, location, search, sort,
                                limit)


SEARCH_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lead_score DESC NULLS LAST, created_at DESC NULLS FIRST, id) AS INTEGER)
         AS rank, id, post_title, location, postcode, phone, email, urgency, lead_score, contact_status,
       reply_status, source_platform, source_url, job_type, left(post_description, 150) AS desc_short, created_at
FROM customer_leads
WHERE urgency = 'high' AND location ILIKE '%london%'
  AND (post_title ILIKE '%sofa%' OR post_description ILIKE '%sofa%')
ORDER BY lead_score DESC NULLS LAST, created_at DESC NULLS FIRST, id LIMIT 100
"""


def contractor_detail(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Detail pages of the contractors in ``ids`` (column ``id``), by default of all that were edited there."""
    t = Tables(spark, tables_dir)
    return ops.contractor_detail(t.contractor_leads, t.outreach_logs, t.status_changes if ids is None else ids)


CONTRACTOR_DETAIL_SQL = """
SELECT c.*, count(o.id) AS messages, max(o.created_at) AS last_message_at
FROM contractor_leads c LEFT JOIN outreach_logs o ON o.lead_type = 'contractor' AND o.lead_id = c.id
WHERE c.id IN (SELECT id FROM status_changes)
GROUP BY ALL
"""


def contractor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.contractor_history(t.contractor_leads, t.outreach_logs)


CONTRACTOR_HISTORY_SQL = """
SELECT o.lead_id, c.company_name, o.id AS message_id, o.channel, o.delivery_status, o.created_at,
       CAST(row_number() OVER (PARTITION BY o.lead_id ORDER BY o.created_at DESC NULLS LAST, o.id) AS INTEGER)
         AS msg_rank
FROM outreach_logs o JOIN contractor_leads c ON c.id = o.lead_id
WHERE o.lead_type = 'contractor'
"""


def outreach_feed(spark: SparkSession, tables_dir: str, status: str = "", lead_type: str = "",
                  limit: int = 100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.outreach_feed(t.outreach_logs, t.contractor_leads, t.customer_leads, status, lead_type, limit)


OUTREACH_FEED_SQL = """
WITH m AS (SELECT * FROM outreach_logs ORDER BY created_at DESC NULLS LAST, id LIMIT 100),
     l AS (SELECT 'contractor' AS lead_type, id, company_name AS lead_name, location, phone, lead_score, source_url
           FROM contractor_leads
           UNION ALL
           SELECT 'customer', id, post_title, location, phone, lead_score, source_url FROM customer_leads)
SELECT CAST(row_number() OVER (ORDER BY m.created_at DESC NULLS LAST, m.id) AS INTEGER) AS feed_rank,
       m.id, m.lead_type, m.channel, m.delivery_status, m.message_body, m.message_template, m.sent_at,
       m.reply_received, m.created_at, l.lead_name, l.location AS lead_location, l.phone AS lead_phone,
       CAST(l.lead_score AS VARCHAR) AS lead_score, l.source_url AS lead_url
FROM m LEFT JOIN l ON l.lead_type = m.lead_type AND l.id = m.lead_id
"""


def outreach_join_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.outreach_join_count(t.contractor_leads, t.outreach_logs)


OUTREACH_JOIN_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows FROM contractor_leads c LEFT JOIN outreach_logs o ON o.lead_id = c.id
"""


def suppressed_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.suppressed_leads(t.contractor_leads, t.customer_leads, t.do_not_contact)


SUPPRESSED_LEADS_SQL = """
WITH p AS (SELECT DISTINCT regexp_replace(phone, '\\s+', '', 'g') AS k FROM do_not_contact
           WHERE nullif(regexp_replace(phone, '\\s+', '', 'g'), '') IS NOT NULL),
     e AS (SELECT DISTINCT lower(email) AS k FROM do_not_contact WHERE nullif(lower(email), '') IS NOT NULL),
     l AS (SELECT 'contractor' AS lead_type, id, phone, email FROM contractor_leads
           UNION ALL SELECT 'customer', id, phone, email FROM customer_leads),
     f AS (SELECT lead_type, id,
                  regexp_replace(phone, '\\s+', '', 'g') IN (SELECT k FROM p) IS TRUE AS by_phone,
                  lower(email) IN (SELECT k FROM e) IS TRUE AS by_email FROM l)
SELECT * FROM f WHERE by_phone OR by_email
"""


def daily_limit_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, cap: int = 50) -> DataFrame:
    return pacing.daily_limit_status(Tables(spark, tables_dir).outreach_logs, as_of, cap)


DAILY_LIMIT_STATUS_SQL = """
SELECT count(*) AS counted, CAST(50 AS INTEGER) AS cap, count(*) >= 50 AS limit_reached
FROM outreach_logs
WHERE delivery_status IS NOT NULL AND delivery_status <> 'failed'
  AND sent_at >= TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 24 HOURS
"""


def send_slots(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, cap: int = 5000,
               gap_seconds: int = 60) -> DataFrame:
    return pacing.send_slots(Tables(spark, tables_dir).outreach_logs, as_of, cap, gap_seconds)


SEND_SLOTS_SQL = """
WITH used AS (SELECT count(*) AS n FROM outreach_logs
              WHERE delivery_status IN ('sent', 'delivered', 'bounced')
                AND sent_at >= TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 24 HOURS),
     q AS (SELECT id, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS slot_no FROM outreach_logs
           WHERE delivery_status = 'queued')
SELECT id, CAST(slot_no AS INTEGER) AS slot_no,
       TIMESTAMP '2025-12-31 00:00:00' + (slot_no - 1) * INTERVAL 60 SECONDS AS send_after
FROM q WHERE slot_no <= greatest(5000 - (SELECT n FROM used), 0)
"""
