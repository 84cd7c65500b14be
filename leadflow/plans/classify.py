"""Classification and enrichment jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions import phrases as P
from leadflow.operators import classify as ops
from leadflow.plans.common import Tables


def _any_sql(text: str, phrases) -> str:
    return "(" + " OR ".join(f"strpos({text}, '{p.replace(chr(39), chr(39) * 2)}') > 0" for p in phrases) + ")"


_T = "lower(coalesce(post_title, '') || ' ' || coalesce(post_description, ''))"


def customer_intent_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_intent_posts(Tables(spark, tables_dir).customer_leads)


CUSTOMER_INTENT_POSTS_SQL = (f"SELECT id, post_title FROM customer_leads WHERE {_any_sql(_T, P.INTENT)} "
                             f"AND NOT {_any_sql(_T, P.TRADE)}")


def trade_advert_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trade_advert_filter(Tables(spark, tables_dir).customer_leads)


TRADE_ADVERT_FILTER_SQL = (f"SELECT id, {_any_sql("lower(coalesce(post_title, ''))", P.ADS_TITLE)} AS trade_by_title, "
                           f"{_any_sql(_T, P.ADS_TEXT)} AS trade_by_text FROM customer_leads")


def reply_optout_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reply_optout_flags(Tables(spark, tables_dir).reply_inbox)


REPLY_OPTOUT_FLAGS_SQL = (f"SELECT reply_id, coalesce({_any_sql('lower(text)', P.OPT_OUT)}, false) AS opted_out "
                          f"FROM reply_inbox")


def urgency_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.urgency_flags(Tables(spark, tables_dir).customer_leads)


URGENCY_FLAGS_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN {_any_sql(_T, lst)} THEN 'high' ELSE 'normal' END AS {name}"
    for name, lst in [("urg_a", P.URGENCY_A), ("urg_b", P.URGENCY_B), ("urg_c", P.URGENCY_C),
                      ("urg_d", P.URGENCY_D)]) + " FROM customer_leads"


def score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.score_bands(t.contractor_leads, t.customer_leads)


SCORE_BANDS_SQL = """
SELECT 'contractor' AS lead_type, id, lead_score,
       CASE WHEN lead_score >= 7 THEN 'high' WHEN lead_score >= 5 THEN 'mid' ELSE 'low' END AS band
FROM contractor_leads
UNION ALL
SELECT 'customer', id, lead_score,
       CASE WHEN lead_score IS NULL THEN NULL WHEN lead_score >= 7 THEN 'high' WHEN lead_score >= 5 THEN 'mid'
            ELSE 'low' END
FROM customer_leads
"""


def report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.report_columns(Tables(spark, tables_dir).contractor_leads)


REPORT_COLUMNS_SQL = """
SELECT id, split_part(location, ',', 1) AS short_location, replace(company_name, '&amp;', '&') AS display_name,
       left(services_offered, 80) || '...' AS services_preview, CAST(created_at AS DATE) AS created_date
FROM contractor_leads
"""


def contact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.contact_keys(t.contractor_leads, t.customer_leads)


def lead_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.lead_scoring(t.contractor_leads, t.customer_leads)


_PRESENT = "coalesce(trim({c}) <> '', false)"
LEAD_SCORING_SQL = f"""
SELECT 'contractor' AS lead_type, id, CAST(least(greatest(1
        + CASE WHEN {_PRESENT.format(c='phone')} THEN 3 ELSE 0 END
        + CASE WHEN coalesce(licence_mentioned, false) THEN 2 ELSE 0 END
        + CASE WHEN {_PRESENT.format(c='email')} THEN 1 ELSE 0 END
        + CASE WHEN {_PRESENT.format(c='website')} THEN 1 ELSE 0 END
        + CASE WHEN {_PRESENT.format(c='services_offered')} THEN 1 ELSE 0 END
        + CASE WHEN coalesce(strpos(lower(location), 'london') > 0, false) THEN 1 ELSE 0 END, 1), 10) AS INTEGER)
        AS lead_score
FROM contractor_leads WHERE lead_score IS NULL AND contact_status IS DISTINCT FROM 'invalid'
UNION ALL
SELECT 'customer', id, CAST(least(greatest(1
        + CASE WHEN {_PRESENT.format(c='phone')} THEN 3 ELSE 0 END
        + CASE WHEN coalesce(urgency = 'high', false) THEN 2 ELSE 0 END
        + CASE WHEN {_PRESENT.format(c='email')} THEN 2 ELSE 0 END
        + CASE WHEN {_PRESENT.format(c='postcode')} THEN 1 ELSE 0 END
        + CASE WHEN {_PRESENT.format(c='post_description')} THEN 1 ELSE 0 END, 1), 10) AS INTEGER)
FROM customer_leads WHERE lead_score IS NULL AND contact_status IS DISTINCT FROM 'invalid'
"""
