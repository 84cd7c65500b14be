"""CRM jobs: outreach queueing, outcomes, edits, replies, suppressions,
duplicate detection, the audit and outreach analytics.

Jobs that change tables write the next versions (and appended rows) into
their run folder and return the rows they changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.timeutil import DEFAULT_AS_OF
from leadflow.operators import allocation, analytics, audit, businesses, dedup, erasure, feed, outreach
from leadflow.operators import repeat_adverts as repeats
from leadflow.plans.common import Tables
from leadflow.plans.outputs import RunOutputs

_SUPPRESSED = """
  (regexp_replace(c.phone, '\\s+', '', 'g') IN
     (SELECT regexp_replace(phone, '\\s+', '', 'g') FROM do_not_contact
      WHERE nullif(regexp_replace(phone, '\\s+', '', 'g'), '') IS NOT NULL)
   OR lower(c.email) IN (SELECT lower(email) FROM do_not_contact WHERE nullif(lower(email), '') IS NOT NULL))
"""


def outreach_queue_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       message: str = outreach.DEFAULT_MESSAGE, out_dir: str | None = None) -> DataFrame:
    """Queue invitations for new, unsuppressed contractors from one snapshot."""
    t = Tables(spark, tables_dir)
    out = RunOutputs(spark, "outreach_queue_run", out_dir)
    res = outreach.queue_outreach(t.contractor_leads, t.do_not_contact, as_of, message)
    queued = out.write(res["messages"], "queued")
    out.new_rows(res["log_rows"], "outreach_logs")
    out.next_table(res["next_contractors"], "contractor_leads")
    return queued.select("lead_id", "lead_type", "channel", "message_template", "message_body", "delivery_status",
                         "sent_at", "queue_rank")


OUTREACH_QUEUE_RUN_SQL = f"""
SELECT c.id AS lead_id, 'contractor' AS lead_type, 'manual' AS channel, 'contractor_invite_v1' AS message_template,
       '{outreach.DEFAULT_MESSAGE}' AS message_body, 'queued' AS delivery_status,
       TIMESTAMP '2025-12-31 00:00:00' AS sent_at,
       CAST(row_number() OVER (ORDER BY c.lead_score DESC NULLS FIRST, c.id) AS INTEGER) AS queue_rank
FROM contractor_leads c
WHERE c.contact_status = 'new' AND NOT coalesce({_SUPPRESSED}, false)
"""


def outreach_outcome_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = RunOutputs(spark, "outreach_outcome_apply", out_dir)
    res = outreach.apply_outcomes(t.outreach_logs, t.lead_changes)
    applied = out.write(res["applied"], "applied")
    out.next_table(res["next_messages"], "outreach_logs")
    return applied


OUTREACH_OUTCOME_APPLY_SQL = """
WITH oc AS (SELECT DISTINCT * FROM lead_changes
            WHERE lead_table = 'outreach_logs' AND op = 'update' AND new_status IN ('sent', 'failed')),
     l AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM oc)
SELECT o.id, l.new_status AS delivery_status,
       CASE WHEN l.new_status = 'sent' THEN l.changed_at ELSE o.sent_at END AS sent_at,
       l.change_id AS applied_change_id
FROM outreach_logs o JOIN l ON l.row_id = o.id AND l.rn = 1
"""


def lead_status_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = RunOutputs(spark, "lead_status_apply", out_dir)
    res = outreach.apply_status_changes(t.contractor_leads, t.status_changes)
    out.write(res["invalid"], "invalid_changes")
    applied = out.write(res["applied"], "applied")
    out.next_table(res["next_contractors"], "contractor_leads")
    return applied


LEAD_STATUS_APPLY_SQL = """
WITH v AS (SELECT * FROM status_changes
           WHERE contact_status IN ('new', 'contacted', 'interested', 'not_interested', 'registered',
                                    'do_not_contact', 'invalid')
             AND (reply_status IS NULL OR reply_status IN ('no_reply', 'replied', 'interested', 'not_interested',
                                                           'do_not_contact'))
             AND (registration_status IS NULL OR registration_status IN ('not_registered', 'invited',
                                                                         'registered', 'active'))),
     l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM v)
SELECT c.id, l.contact_status, l.reply_status, l.registration_status, l.changed_at AS updated_at, l.seq AS applied_seq
FROM contractor_leads c JOIN l ON l.id = c.id AND l.rn = 1
"""


def suppression_add(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = RunOutputs(spark, "suppression_add", out_dir)
    entries = out.write(outreach.suppressions_from_changes(t.status_changes, t.contractor_leads), "entries")
    out.new_rows(outreach.suppression_rows(entries, ["seq"], "changed_at"), "do_not_contact")
    return entries.select("seq", "phone", "email", "name", "reason", "source")


SUPPRESSION_ADD_SQL = """
SELECT s.seq, CASE WHEN trim(c.phone) = '' THEN NULL ELSE c.phone END AS phone,
       CASE WHEN trim(c.email) = '' THEN NULL ELSE c.email END AS email,
       CASE WHEN trim(c.company_name) = '' THEN NULL ELSE c.company_name END AS name,
       'Manual add' AS reason, 'manual' AS source
FROM status_changes s JOIN contractor_leads c ON c.id = s.id
WHERE s.contact_status = 'do_not_contact'
"""


def reply_apply(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = RunOutputs(spark, "reply_apply", out_dir)
    res = outreach.apply_replies(t.outreach_logs, t.contractor_leads, t.customer_leads, t.reply_inbox, as_of)
    msgs = out.write(res["messages"], "replied_messages")
    out.next_table(res["next_messages"], "outreach_logs")
    out.next_table(res["next_contractors"], "contractor_leads")
    out.next_table(res["next_customers"], "customer_leads")
    out.new_rows(res["new_suppressions"], "do_not_contact")
    return msgs


_OPT_OUT_RE = "stop|unsubscribe|remove me|remove my|not interested|don''t contact|do not contact|leave me alone|" \
    "no thanks|no thank you|please stop|opt out|opt-out"

REPLY_APPLY_SQL = f"""
WITH r AS (SELECT r.*, o.lead_type, o.lead_id,
                  coalesce(regexp_matches(lower(r.text), '{_OPT_OUT_RE}'), false) AS opt
           FROM reply_inbox r JOIN outreach_logs o ON o.id = r.outreach_id),
     l AS (SELECT *, row_number() OVER (PARTITION BY outreach_id ORDER BY received_at DESC, reply_id DESC) AS rn FROM r)
SELECT outreach_id AS id, max(CASE WHEN rn = 1 THEN text END) AS reply_text, bool_or(opt) AS opted_out,
       any_value(lead_type) AS lead_type, any_value(lead_id) AS lead_id
FROM l GROUP BY outreach_id
"""


def current_status_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.current_status(Tables(spark, tables_dir).lead_changes)


CURRENT_STATUS_FROM_FEED_SQL = """
WITH d AS (SELECT DISTINCT * FROM lead_changes),
     l AS (SELECT *, row_number() OVER (PARTITION BY lead_table, row_id ORDER BY changed_at DESC, change_id DESC) AS rn,
                  count(*) OVER (PARTITION BY lead_table, row_id) AS n FROM d)
SELECT lead_table, row_id, CASE WHEN op = 'delete' THEN NULL ELSE new_status END AS status, op = 'delete' AS deleted,
       changed_at AS last_changed_at, n AS changes
FROM l WHERE rn = 1
"""


def duplicate_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = RunOutputs(spark, "duplicate_groups", out_dir)
    groups = out.write(dedup.duplicate_groups(t.contractor_leads), "groups")
    out.next_table(dedup.invalidate_duplicates(t.contractor_leads, groups), "contractor_leads")
    return groups


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.conversion_funnel(t.contractor_leads, t.outreach_logs)


CONVERSION_FUNNEL_SQL = """
WITH m AS (SELECT lead_id, bool_or(coalesce(reply_received, false)) AS replied FROM outreach_logs
           WHERE lead_type = 'contractor' GROUP BY lead_id),
     g AS (SELECT c.source_platform, count(*) AS leads, count(m.lead_id) AS messaged,
                  count(*) FILTER (WHERE m.replied) AS replied,
                  count(*) FILTER (WHERE c.registration_status IN ('registered', 'active')) AS registered
           FROM contractor_leads c LEFT JOIN m ON m.lead_id = c.id GROUP BY c.source_platform)
SELECT source_platform, leads, messaged, replied, registered,
       CASE WHEN leads = 0 THEN NULL ELSE messaged / leads END AS msg_rate,
       CASE WHEN messaged = 0 THEN NULL ELSE replied / messaged END AS reply_rate,
       CASE WHEN leads = 0 THEN NULL ELSE registered / leads END AS reg_rate
FROM g
"""


def approx_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_reach(Tables(spark, tables_dir).outreach_logs)


def reply_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.reply_delay_quantiles(t.outreach_logs, t.reply_inbox)


def compliance_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = RunOutputs(spark, "compliance_audit", out_dir)
    result = out.write(audit.compliance_audit(t.contractor_leads, t.customer_leads, t.outreach_logs,
                                              t.do_not_contact, t.lead_sources), "checks")
    out.write(audit.audit_totals(result), "totals")
    return result


COMPLIANCE_AUDIT_SQL = """
WITH v AS (
  SELECT 1 AS check_no, 'contractors without a source URL' AS check_name,
         (SELECT count(*) FROM contractor_leads WHERE coalesce(source_url, '') = '') AS observed
  UNION ALL SELECT 2, 'customers without a source URL',
         (SELECT count(*) FROM customer_leads WHERE coalesce(source_url, '') = '')
  UNION ALL SELECT 3, 'repeated contractor source URLs',
         (SELECT count(*) FROM (SELECT source_url FROM contractor_leads WHERE source_url IS NOT NULL
                                GROUP BY source_url HAVING count(*) > 1))
  UNION ALL SELECT 4, 'do-not-contact entries readable', (SELECT count(*) FROM do_not_contact)
  UNION ALL SELECT 5, 'outreach messages exist', (SELECT count(*) FROM outreach_logs)
  UNION ALL SELECT 6, 'sent messages outside the manual channel',
         (SELECT count(*) FROM outreach_logs WHERE delivery_status = 'sent' AND channel <> 'manual')
  UNION ALL SELECT 7, 'messages without a creation time', (SELECT count(*) FROM outreach_logs WHERE created_at IS NULL)
  UNION ALL SELECT 8, 'unscored contractors that are not invalid',
         (SELECT count(*) FROM contractor_leads WHERE lead_score IS NULL AND contact_status IS DISTINCT FROM 'invalid')
  UNION ALL SELECT 9, 'contractors marked invalid',
         (SELECT count(*) FROM contractor_leads WHERE contact_status = 'invalid')
  UNION ALL SELECT 10, 'lead sources registered', (SELECT count(*) FROM lead_sources)
  UNION ALL SELECT 11, 'contractors without a platform',
         (SELECT count(*) FROM contractor_leads WHERE coalesce(source_platform, '') = '')
  UNION ALL SELECT 12, 'messages queued for review',
         (SELECT count(*) FROM outreach_logs WHERE delivery_status = 'queued')),
p AS (SELECT CAST(check_no AS INTEGER) AS check_no, check_name, CAST(observed AS BIGINT) AS observed,
             CASE WHEN check_no IN (1, 2, 3, 6, 7, 11) THEN observed = 0 WHEN check_no = 4 THEN observed >= 0
                  WHEN check_no IN (5, 9, 12) THEN observed > 0 WHEN check_no = 8 THEN observed < 100
                  ELSE observed >= 10 END AS passed FROM v)
SELECT *, bool_and(passed) OVER () AS compliant FROM p
"""


def duplicate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.duplicate_urls(t.contractor_leads, t.customer_leads, t.staged_leads)


DUPLICATE_URLS_SQL = """
SELECT table_name, source_url, count(*) AS occurrences FROM (
  SELECT 'contractor_leads' AS table_name, source_url FROM contractor_leads
  UNION ALL SELECT 'customer_leads', source_url FROM customer_leads
  UNION ALL SELECT 'staged_leads', source_url FROM staged_leads)
WHERE source_url IS NOT NULL GROUP BY table_name, source_url HAVING count(*) > 1
"""


def reply_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply probability of messages from 2025-10-01 on, learnt from earlier ones."""
    from leadflow.operators import propensity

    t = Tables(spark, tables_dir)
    return propensity.reply_propensity(t.outreach_logs, t.contractor_leads, t.customer_leads)


def follow_ups_due(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Leads whose follow-up is due with no reply, skipping suppressed ones."""
    t = Tables(spark, tables_dir)
    return outreach.follow_ups_due(t.outreach_logs, t.contractor_leads, t.customer_leads, t.do_not_contact, as_of)


FOLLOW_UPS_DUE_SQL = """
WITH due AS (SELECT * FROM outreach_logs
             WHERE next_follow_up_date <= DATE '2025-12-31' AND NOT coalesce(reply_received, false)
               AND NOT coalesce(delivery_status IN ('failed', 'bounced'), false)),
     l AS (SELECT *, row_number() OVER (PARTITION BY lead_type, lead_id ORDER BY created_at DESC, id DESC) AS rn,
                  count(*) OVER (PARTITION BY lead_type, lead_id) AS n FROM due),
     leads AS (SELECT 'contractor' AS lead_type, id, contact_status, phone, email FROM contractor_leads
               UNION ALL SELECT 'customer', id, contact_status, phone, email FROM customer_leads),
     ok AS (SELECT * FROM leads c WHERE contact_status IS DISTINCT FROM 'do_not_contact'
              AND NOT coalesce(""" + _SUPPRESSED.strip() + """, false))
SELECT l.lead_type, l.lead_id, l.id AS message_id, l.next_follow_up_date AS due_date, l.n AS due_messages
FROM l JOIN ok ON ok.lead_type = l.lead_type AND ok.id = l.lead_id WHERE l.rn = 1
"""


def contact_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that went out to leads already on the do-not-contact list."""
    t = Tables(spark, tables_dir)
    return audit.contact_breaches(t.outreach_logs, t.contractor_leads, t.customer_leads, t.do_not_contact)


CONTACT_BREACHES_SQL = r"""
WITH d AS (SELECT nullif(regexp_replace(phone, '[\s\p{Z}]+', '', 'g'), '') AS phone, nullif(lower(email), '') AS email, date_added
           FROM do_not_contact),
     leads AS (SELECT 'contractor' AS lead_type, id, phone, email FROM contractor_leads
               UNION ALL SELECT 'customer', id, phone, email FROM customer_leads),
     listed AS (SELECT l.lead_type, l.id, min(d.date_added) AS listed_at FROM leads l JOIN d
                  ON regexp_replace(l.phone, '[\s\p{Z}]+', '', 'g') = d.phone OR lower(l.email) = d.email GROUP BY ALL)
SELECT o.id AS message_id, o.lead_type, o.lead_id, o.channel, o.sent_at, l.listed_at
FROM outreach_logs o JOIN listed l ON l.lead_type = o.lead_type AND l.id = o.lead_id
WHERE o.delivery_status IN ('sent', 'delivered', 'bounced') AND o.sent_at >= l.listed_at
"""


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How leads and messages move from status to status, and how long they stay in each."""
    return analytics.status_transitions(Tables(spark, tables_dir).lead_changes)


STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT change_id, lead_table, row_id, changed_at,
                  CASE WHEN op = 'delete' OR new_status IS NULL THEN 'deleted' ELSE 's:' || new_status END AS s FROM lead_changes),
     p AS (SELECT *, lag(s) OVER (PARTITION BY lead_table, row_id ORDER BY changed_at, change_id) AS before FROM d),
     n AS (SELECT *, lead(s) OVER w AS next, lead(changed_at) OVER w AS next_at FROM p WHERE before IS DISTINCT FROM s
           WINDOW w AS (PARTITION BY lead_table, row_id ORDER BY changed_at, change_id))
SELECT lead_table, s[3:] AS status, CASE WHEN next IS NULL THEN 'open' WHEN next = 'deleted' THEN next ELSE next[3:] END AS next_status,
       count(*) AS stays, avg(date_diff('microsecond', changed_at, next_at)) / 3600000000.0 AS avg_hours
FROM n WHERE s <> 'deleted' GROUP BY ALL
"""


def job_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted customer jobs shared out in turn to the registered contractors of their area."""
    t = Tables(spark, tables_dir)
    return allocation.allocate_jobs(t.customer_leads, t.contractor_leads, t.do_not_contact)


JOB_ALLOCATION_SQL = r"""
WITH j AS (SELECT id AS job_id, nullif(lower(regexp_replace(split_part(location, ',', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS area,
                  created_at FROM customer_leads WHERE contact_status = 'job_posted'),
     c AS (SELECT c.id, nullif(lower(regexp_replace(split_part(location, ',', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS area, lead_score
           FROM contractor_leads c WHERE registration_status IN ('registered', 'active')
             AND contact_status NOT IN ('do_not_contact', 'invalid') AND NOT coalesce(""" + _SUPPRESSED.strip() + """, false)),
     cn AS (SELECT id, area, row_number() OVER (PARTITION BY area ORDER BY lead_score DESC NULLS LAST, id) - 1 AS turn,
                   count(*) OVER (PARTITION BY area) AS n FROM c WHERE area IS NOT NULL),
     jn AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY created_at, job_id) - 1 AS no FROM j)
SELECT job_id, jn.area, cn.id AS contractor_id FROM jn LEFT JOIN cn ON cn.area = jn.area AND no % n = turn
"""


def area_shortage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where to recruit next: customers waiting and contractors at hand per area."""
    t = Tables(spark, tables_dir)
    return allocation.area_shortage(t.customer_leads, t.contractor_leads, t.do_not_contact)


AREA_SHORTAGE_SQL = r"""
WITH l AS (SELECT location, 1 AS u, 0 AS c, 0 AS i FROM customer_leads WHERE contact_status NOT IN ('not_interested', 'do_not_contact', 'invalid')
           UNION ALL SELECT location, 0, CASE WHEN registration_status IN ('registered', 'active')
                              AND contact_status NOT IN ('do_not_contact', 'invalid') THEN 1 ELSE 0 END,
                            CASE WHEN contact_status = 'new' THEN 1 ELSE 0 END
           FROM contractor_leads c WHERE NOT coalesce(""" + _SUPPRESSED.strip() + """, false))
SELECT nullif(lower(regexp_replace(split_part(location, ',', 1), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')), '') AS area,
       CAST(sum(u) AS BIGINT) AS customers, CAST(sum(c) AS BIGINT) AS contractors, CAST(sum(i) AS BIGINT) AS to_invite,
       sum(u) / nullif(sum(c), 0) AS per_contractor
FROM l WHERE u + c + i > 0 GROUP BY 1
"""


def business_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged record per business, so that each is contacted once."""
    t = Tables(spark, tables_dir)
    return businesses.business_directory(t.contractor_leads, t.do_not_contact)


def licence_check(spark: SparkSession, tables_dir: str, as_of="2025-12-31") -> DataFrame:
    """Whether each contractor is a registered waste carrier on ``as_of``."""
    t = Tables(spark, tables_dir)
    return businesses.licence_check(t.contractor_leads, t.register_responses, as_of)


def erasure_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase the personal data of everyone who asked to be removed; returns the erased records.

    The do-not-contact list keeps its entries, so nobody erased is contacted again.
    """
    t = Tables(spark, tables_dir)
    out = RunOutputs(spark, "erasure_run", out_dir)
    tables = {name: getattr(t, name) for name in erasure.PERSONAL}
    leads = erasure.all_leads(t.contractor_leads, t.customer_leads)
    wanted = out.write(erasure.requests(leads, t.do_not_contact), "requests")
    found = out.write(erasure.named(leads, wanted).select("table_name", "id", "source_url").distinct(), "erased_leads")
    erased = out.write(erasure.erased_records(tables, found, wanted), "erased")
    for name, df in tables.items():
        out.next_table(erasure.emptied(df, name, erased), name)
    return erased


ERASURE_RUN_SQL = r"""
WITH people AS (
  SELECT 'contractor_leads' AS t, id AS r, source_url AS url, phone, email FROM contractor_leads
  UNION ALL SELECT 'customer_leads', id, source_url, phone, email FROM customer_leads
  UNION ALL SELECT 'staged_leads', batch_id || '/' || batch_pos, source_url, phone, email FROM staged_leads
  UNION ALL SELECT 'request', id, NULL, phone, email FROM do_not_contact WHERE reason = 'Asked to be removed'),
k AS (SELECT t, r, url, nullif(lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS e,
             nullif(CASE WHEN regexp_replace(phone, '^[\s\p{Z}]+', '') LIKE '+44%' THEN '0' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3)
                         ELSE regexp_replace(phone, '[^0-9]', '', 'g') END, '') AS p FROM people),
crowded AS (SELECT p FROM k WHERE t IN ('contractor_leads', 'customer_leads') AND p IS NOT NULL GROUP BY p HAVING count(*) > 50),
hit AS (SELECT t, r, url FROM k WHERE t != 'request' AND (e IN (SELECT e FROM k WHERE t = 'request' AND e IS NOT NULL)
          OR p IN (SELECT p FROM k WHERE t = 'request' AND p IS NOT NULL) AND p NOT IN (SELECT p FROM crowded))),
lead AS (SELECT * FROM hit WHERE t != 'staged_leads'),
message AS (SELECT id FROM outreach_logs WHERE (lead_type || '_leads', lead_id) IN (SELECT (t, r) FROM lead))
SELECT t AS table_name, r AS record_id FROM hit
UNION SELECT 'outreach_logs', id FROM message
UNION SELECT 'reply_inbox', CAST(reply_id AS VARCHAR) FROM reply_inbox WHERE outreach_id IN (SELECT id FROM message)
UNION SELECT 'contact_changes', CAST(change_id AS VARCHAR) FROM contact_changes WHERE (lead_table, row_id) IN (SELECT (t, r) FROM lead)
UNION SELECT 'staged_leads', batch_id || '/' || batch_pos FROM staged_leads WHERE source_url != '' AND source_url IN (SELECT url FROM lead)
UNION SELECT 'page_captures', CAST(capture_id AS VARCHAR) FROM page_captures WHERE url != '' AND url IN (SELECT url FROM lead)
"""


def repeat_adverts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Mark customer adverts that repeat an earlier one, so that nobody is contacted twice for one job."""
    customers = Tables(spark, tables_dir).customer_leads
    out = RunOutputs(spark, "repeat_adverts", out_dir)
    found = out.write(repeats.repeat_adverts(customers), "repeats")
    out.next_table(repeats.mark_repeats(customers, found, as_of), "customer_leads")
    return found


REPEAT_ADVERTS_SQL = r"""
WITH a AS (SELECT id, created_at, contact_status,
                  nullif(lower(regexp_replace(split_part(location, ',', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS area,
                  nullif(CASE WHEN regexp_replace(phone, '^[\s\p{Z}]+', '') LIKE '+44%' THEN '0' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3)
                              ELSE regexp_replace(phone, '[^0-9]', '', 'g') END, '') AS p,
                  list_distinct(regexp_extract_all(lower(coalesce(post_title, '') || ' ' || coalesce(post_description, '')), '[\p{L}\p{Nd}]+')) AS w
           FROM customer_leads),
m AS (SELECT x.id, y.id AS repeat_of, y.created_at AS since, x.contact_status, len(list_intersect(x.w, y.w)) AS shared, len(x.w) + len(y.w) AS words
      FROM a x JOIN a y ON x.area = y.area AND (y.created_at, y.id) < (x.created_at, x.id) AND x.created_at - INTERVAL 30 DAY <= y.created_at
      WHERE len(x.w) >= 5 AND len(y.w) >= 5 AND coalesce(x.p = y.p, true))
SELECT id, repeat_of, shared / (words - shared) AS similarity, CASE WHEN contact_status = 'new' THEN 'invalid' ELSE contact_status END AS new_status
FROM m WHERE 5 * shared >= 4 * (words - shared)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY since, repeat_of) = 1
"""
