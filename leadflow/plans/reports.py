"""Dashboard report jobs over a folder of stored tables.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import reports as ops
from leadflow.plans.common import Tables

# Mean of integer scores rounded half away from zero to one decimal, exactly.
_ROUND_MEAN = ("CAST(CASE WHEN count({c}) > 0 THEN sign(sum({c})) * floor((abs(sum({c})) * 20 + count({c})) "
               "/ (2 * count({c}))) / 10.0 END AS DOUBLE)")


def platform_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which source gives the most reachable contractors."""
    return ops.platform_quality(Tables(spark, tables_dir).contractor_leads)


PLATFORM_QUALITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY leads DESC, source_platform ASC NULLS FIRST) AS INTEGER) AS position,
       source_platform, leads, avg_score, with_phone
FROM (SELECT source_platform, count(*) AS leads,
             {_ROUND_MEAN.format(c='lead_score')} AS avg_score,
             count(*) FILTER (WHERE phone IS NOT NULL AND phone <> '') AS with_phone
      FROM contractor_leads GROUP BY source_platform)
"""


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.overview_kpis(t.contractor_leads, t.customer_leads, t.outreach_logs, t.lead_sources)


OVERVIEW_KPIS_SQL = f"""
SELECT c.contractors, u.customers, o.queued, o.sent, c.high_quality, c.replied, c.new_contractors,
       u.new_customers, s.active_sources, c.avg_score
FROM (SELECT count(*) AS contractors,
             count(*) FILTER (WHERE lead_score >= 7) AS high_quality,
             count(*) FILTER (WHERE reply_status = 'replied') AS replied,
             count(*) FILTER (WHERE contact_status = 'new') AS new_contractors,
             {_ROUND_MEAN.format(c='lead_score')} AS avg_score FROM contractor_leads) c,
     (SELECT count(*) AS customers, count(*) FILTER (WHERE contact_status = 'new') AS new_customers
      FROM customer_leads) u,
     (SELECT count(*) FILTER (WHERE delivery_status = 'queued') AS queued,
             count(*) FILTER (WHERE delivery_status = 'sent') AS sent FROM outreach_logs) o,
     (SELECT count(*) FILTER (WHERE status = 'active') AS active_sources FROM lead_sources) s
"""


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.report_summary(t.contractor_leads, t.customer_leads, t.outreach_logs)


REPORT_SUMMARY_SQL = f"""
SELECT c.total_contractors, u.total_customers, o.queued, o.sent, o.failed, c.replied, c.interested,
       c.registered, c.avg_score, c.licensed
FROM (SELECT count(*) AS total_contractors,
             count(*) FILTER (WHERE reply_status = 'replied') AS replied,
             count(*) FILTER (WHERE reply_status = 'interested') AS interested,
             count(*) FILTER (WHERE registration_status = 'registered') AS registered,
             count(*) FILTER (WHERE licence_mentioned) AS licensed,
             {_ROUND_MEAN.format(c='lead_score')} AS avg_score FROM contractor_leads) c,
     (SELECT count(*) AS total_customers FROM customer_leads) u,
     (SELECT count(*) FILTER (WHERE delivery_status = 'queued') AS queued,
             count(*) FILTER (WHERE delivery_status = 'sent') AS sent,
             count(*) FILTER (WHERE delivery_status = 'failed') AS failed FROM outreach_logs) o
"""


def live_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.live_counts(t.contractor_leads, t.customer_leads, t.outreach_logs)


LIVE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM contractor_leads) AS contractors,
       (SELECT count(*) FROM customer_leads) AS customers,
       (SELECT count(*) FILTER (WHERE delivery_status = 'queued') FROM outreach_logs) AS queued,
       (SELECT count(*) FILTER (WHERE delivery_status = 'sent') FROM outreach_logs) AS sent
"""


def top_tier_kpis(spark: SparkSession, tables_dir: str, threshold: int = 9) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.top_tier_kpis(t.contractor_leads, t.customer_leads, t.outreach_logs, threshold)


TOP_TIER_KPIS_SQL = f"""
SELECT c.contractors, u.customers, o.queued, c.high_quality, c.avg_score
FROM (SELECT count(*) AS contractors, count(*) FILTER (WHERE lead_score >= 9) AS high_quality,
             {_ROUND_MEAN.format(c='lead_score')} AS avg_score FROM contractor_leads) c,
     (SELECT count(*) AS customers FROM customer_leads) u,
     (SELECT count(*) FILTER (WHERE delivery_status = 'queued') AS queued FROM outreach_logs) o
"""


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.segment_counts(t.contractor_leads, t.lead_sources)


SEGMENT_COUNTS_SQL = """
SELECT count(*) AS all_leads,
       count(*) FILTER (WHERE source_platform = 'environment_agency') AS from_register,
       count(*) FILTER (WHERE lead_score >= 9) AS score_9_plus,
       count(*) FILTER (WHERE strpos(lower(location), 'london') > 0) AS london,
       count(*) FILTER (WHERE phone IS NOT NULL AND phone <> '') AS with_phone,
       (SELECT count(*) FILTER (WHERE status = 'active') FROM lead_sources) AS active_sources
FROM contractor_leads
"""


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.score_distribution(Tables(spark, tables_dir).contractor_leads)


SCORE_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lead_score DESC NULLS FIRST) AS INTEGER) AS position,
       lead_score, cnt AS count,
       CAST(floor(CAST(cnt AS DOUBLE) / sum(cnt) OVER () * 100 + 0.5) AS BIGINT) AS pct
FROM (SELECT lead_score, count(*) AS cnt FROM contractor_leads GROUP BY lead_score)
"""


def top_locations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ops.top_locations(Tables(spark, tables_dir).contractor_leads, k)


TOP_LOCATIONS_SQL = """
WITH g AS (SELECT location, count(*) AS cnt FROM contractor_leads GROUP BY location),
     r AS (SELECT *, row_number() OVER (ORDER BY cnt DESC, location ASC NULLS FIRST) AS rn FROM g)
SELECT CAST(rn AS INTEGER) AS position, location,
       CASE WHEN coalesce(location, '') = '' THEN 'Unknown' ELSE location END AS label, cnt AS count,
       CAST(floor(CAST(cnt AS DOUBLE) / (SELECT count(*) FROM contractor_leads) * 100 + 0.5) AS BIGINT) AS pct
FROM r WHERE rn <= 10
"""


def contact_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.contact_status_counts(Tables(spark, tables_dir).contractor_leads)


CONTACT_STATUS_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, contact_status ASC NULLS FIRST) AS INTEGER) AS position,
       contact_status, cnt AS count
FROM (SELECT contact_status, count(*) AS cnt FROM contractor_leads GROUP BY contact_status)
"""


def platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.platform_counts(Tables(spark, tables_dir).contractor_leads)


PLATFORM_COUNTS_SQL = """
WITH g AS (SELECT source_platform, count(*) AS cnt FROM contractor_leads GROUP BY source_platform)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, source_platform ASC NULLS FIRST) AS INTEGER) AS position,
       source_platform, cnt AS count, false AS is_total FROM g
UNION ALL
SELECT CAST((SELECT count(*) FROM g) + 1 AS INTEGER), NULL, (SELECT count(*) FROM contractor_leads), true
"""


def reply_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reply_status_counts(Tables(spark, tables_dir).contractor_leads)


REPLY_STATUS_COUNTS_SQL = "SELECT reply_status, count(*) AS count FROM contractor_leads GROUP BY reply_status"


def delivery_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.delivery_status_counts(Tables(spark, tables_dir).outreach_logs)


DELIVERY_STATUS_COUNTS_SQL = "SELECT delivery_status, count(*) AS count FROM outreach_logs GROUP BY delivery_status"


def full_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.full_report(t.contractor_leads, t.customer_leads, t.outreach_logs)


def recent_contractors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.recent_contractors(Tables(spark, tables_dir).contractor_leads)


RECENT_CONTRACTORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, company_name, location, lead_score, contact_status, created_at
FROM contractor_leads ORDER BY created_at DESC NULLS LAST, id LIMIT 5
"""


def recent_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.recent_customers(Tables(spark, tables_dir).customer_leads)


RECENT_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, post_title, location, urgency, contact_status, created_at
FROM customer_leads ORDER BY created_at DESC NULLS LAST, id LIMIT 5
"""


def top_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_by_score(Tables(spark, tables_dir).contractor_leads)


TOP_BY_SCORE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lead_score DESC NULLS FIRST, id) AS INTEGER) AS rank, id, lead_score
FROM contractor_leads ORDER BY lead_score DESC NULLS FIRST, id LIMIT 50
"""


def recent_suppressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.recent_suppressions(Tables(spark, tables_dir).do_not_contact)


RECENT_SUPPRESSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date_added DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, phone, email, name, reason, date_added, source
FROM do_not_contact ORDER BY date_added DESC NULLS LAST, id LIMIT 100
"""


def outreach_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outreach_candidates(Tables(spark, tables_dir).contractor_leads)


OUTREACH_CANDIDATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lead_score DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id, company_name, location, source_url, lead_score
FROM contractor_leads WHERE contact_status = 'new'
"""


def platform_monthly_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads added per table, platform and month, with reachability and progress."""
    t = Tables(spark, tables_dir)
    return ops.platform_monthly_intake(t.contractor_leads, t.customer_leads)


PLATFORM_MONTHLY_INTAKE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS lead_table, source_platform, CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(*) AS leads,
       count(*) FILTER (WHERE (phone IS NOT NULL AND phone <> '') OR (email IS NOT NULL AND email <> ''))
         AS reachable,
       count(*) FILTER (WHERE lead_score IS NOT NULL) AS scored, {_ROUND_MEAN.format(c='lead_score')} AS avg_score,
       count(*) FILTER (WHERE contact_status <> 'new') AS worked
FROM {table} GROUP BY ALL""" for table in ["contractor_leads", "customer_leads"])
