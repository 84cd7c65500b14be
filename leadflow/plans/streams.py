"""Streaming jobs run to the end of the available input, as batch entry points."""

from __future__ import annotations

from leadflow.streaming.jobs import (run_live_counts_stream, run_optout_stream, run_rescore_stream, run_send_volume_stream,
                                     run_staged_lead_stream)
from leadflow.streaming.pages import run_page_ingest_stream

staged_lead_stream = run_staged_lead_stream
page_ingest_stream = run_page_ingest_stream
live_counts_stream = run_live_counts_stream
send_volume_stream = run_send_volume_stream
optout_stream = run_optout_stream
rescore_stream = run_rescore_stream

LIVE_COUNTS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM lead_changes)
SELECT CAST(sum(CASE WHEN lead_table = 'contractor_leads' AND op = 'insert' THEN 1
                     WHEN lead_table = 'contractor_leads' AND op = 'delete' THEN -1 ELSE 0 END) AS BIGINT) AS net_contractors,
       CAST(sum(CASE WHEN lead_table = 'customer_leads' AND op = 'insert' THEN 1
                     WHEN lead_table = 'customer_leads' AND op = 'delete' THEN -1 ELSE 0 END) AS BIGINT) AS net_customers,
       CAST(sum(CASE WHEN lead_table = 'outreach_logs' THEN (CASE WHEN new_status = 'queued' THEN 1 ELSE 0 END)
                     - (CASE WHEN old_status = 'queued' THEN 1 ELSE 0 END) ELSE 0 END) AS BIGINT) AS net_queued,
       CAST(sum(CASE WHEN lead_table = 'outreach_logs' THEN (CASE WHEN new_status = 'sent' THEN 1 ELSE 0 END)
                     - (CASE WHEN old_status = 'sent' THEN 1 ELSE 0 END) ELSE 0 END) AS BIGINT) AS net_sent
FROM d
"""

SEND_VOLUME_STREAM_SQL = """
WITH m AS (SELECT sent_at FROM outreach_logs WHERE delivery_status IS NOT NULL AND delivery_status <> 'failed'),
     w AS (SELECT date_trunc('hour', sent_at) - INTERVAL 1 HOUR * k AS window_start
           FROM m, range(0, 24) t(k))
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS messages, count(*) >= 50 AS cap_reached
FROM w GROUP BY window_start
"""

OPTOUT_STREAM_SQL = """
WITH r AS (SELECT * FROM reply_inbox
           WHERE regexp_matches(lower(text), 'stop|unsubscribe|remove me|remove my|not interested|don''t contact|do not contact|leave me alone|no thanks|no thank you|please stop|opt out|opt-out'))
SELECT o.lead_type, o.lead_id, min(r.received_at) AS first_optout_at, count(*) AS optout_replies
FROM r JOIN outreach_logs o ON o.id = r.outreach_id GROUP BY o.lead_type, o.lead_id
"""

RESCORE_STREAM_SQL = r"""
WITH f AS (SELECT DISTINCT * FROM contact_changes
           WHERE lead_table = 'contractor_leads' AND field IN ('phone', 'email', 'website', 'location')
              OR lead_table = 'customer_leads' AND field IN ('phone', 'email', 'location', 'postcode')),
     l AS (SELECT *, row_number() OVER (PARTITION BY lead_table, row_id, field ORDER BY changed_at DESC, change_id DESC) AS rn FROM f),
     n AS (SELECT lead_table, row_id, map(list(field), list(coalesce(new_value, ''))) AS v FROM l WHERE rn = 1 GROUP BY ALL),
     a AS (SELECT lead_table, row_id, max(changed_at) AS last_changed_at FROM f GROUP BY ALL),
     leads AS (
       SELECT 'contractor_leads' AS lead_table, 'contractor' AS lead_type, id, contact_status, lead_score, phone, email, website, location,
              NULL AS postcode, coalesce(licence_mentioned, false) AS two, services_offered AS details FROM contractor_leads
       UNION ALL SELECT 'customer_leads', 'customer', id, contact_status, lead_score, phone, email, NULL, location, postcode,
              coalesce(urgency = 'high', false), post_description FROM customer_leads),
     j AS (SELECT leads.*, last_changed_at, coalesce(v['phone'], phone, '') AS p, coalesce(v['email'], email, '') AS e,
                  coalesce(v['website'], website, '') AS w, coalesce(v['location'], location, '') AS loc, coalesce(v['postcode'], postcode, '') AS pc
           FROM leads JOIN n ON n.lead_table = leads.lead_table AND n.row_id = id JOIN a ON a.lead_table = leads.lead_table AND a.row_id = id
           WHERE contact_status <> 'invalid'),
     t AS (SELECT *, regexp_matches(p, '[^\s\p{Z}]')::INT * 3 + two::INT * 2 + coalesce(regexp_matches(details, '[^\s\p{Z}]'), false)::INT AS base,
                  regexp_matches(e, '[^\s\p{Z}]')::INT AS has_e, regexp_matches(w, '[^\s\p{Z}]')::INT AS has_w,
                  regexp_matches(pc, '[^\s\p{Z}]')::INT AS has_pc FROM j)
SELECT lead_type, id, lead_score AS old_score,
       CAST(least(10, 1 + base + CASE WHEN lead_type = 'contractor' THEN has_e + has_w + contains(lower(loc), 'london')::INT
                                      ELSE 2 * has_e + has_pc END) AS INTEGER) AS lead_score, last_changed_at
FROM t
"""
