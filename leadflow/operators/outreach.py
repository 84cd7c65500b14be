"""Outreach state changes: queueing, send outcomes, dashboard edits,
replies and suppressions.

Each job takes the current tables and a batch of changes and returns the
rows it changed plus the next versions of the tables, all derived from one
input snapshot.  Ids of new rows are hashes of their natural key and
``as_of``, so a retried task produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.ranking import global_rank
from leadflow.functions.text import blank_to_null
from leadflow.functions.timeutil import DEFAULT_AS_OF, ts_ntz
from leadflow.operators.classify import opted_out
from leadflow.operators.ingest import lead_id
from leadflow.operators.search import unsuppressed
from leadflow.schemas import CONTRACTOR_CONTACT_STATUSES, REGISTRATION_STATUSES, REPLY_STATUSES

QUEUE_NOTE = " | Queued for manual review"
INVITE_TEMPLATE = "contractor_invite_v1"
DEFAULT_MESSAGE = "Hi, we connect local customers with licensed waste carriers. Would you like to join?"


def queue_outreach(c: DataFrame, dnc: DataFrame, as_of=DEFAULT_AS_OF, message: str = DEFAULT_MESSAGE) -> dict:
    """Queue one invitation per new, unsuppressed contractor.

    Returns the queued messages (ranked by score, unscored first), the
    message rows to append, and the next contractor table.
    """
    now = ts_ntz(as_of)
    new = c.where(F.col("contact_status") == "new").select("id", "phone", "email", "lead_score")
    chosen = unsuppressed(new, dnc).select(F.col("id").alias("lead_id"), "lead_score")
    ranked = global_rank(chosen, [F.col("lead_score").desc_nulls_first(), F.col("lead_id").asc()], "queue_rank")
    messages = ranked.select(
        "lead_id", F.lit("contractor").alias("lead_type"), F.lit("manual").alias("channel"),
        F.lit(INVITE_TEMPLATE).alias("message_template"), F.lit(message).alias("message_body"),
        F.lit("queued").alias("delivery_status"), now.alias("sent_at"), "queue_rank", "lead_score")
    log_rows = messages.select(
        lead_id("outreach_logs", F.concat_ws("|", F.col("lead_id"), now.cast("string"), F.lit(INVITE_TEMPLATE))).alias("id"),
        "lead_type", "lead_id", "channel", "message_template", "message_body", "sent_at", "delivery_status",
        F.lit(False).alias("reply_received"), F.lit(None).cast("string").alias("reply_text"),
        F.lit(None).cast("date").alias("next_follow_up_date"), now.alias("created_at"))
    hit = ranked.select(F.col("lead_id").alias("id"), F.lit(True).alias("_queued"))
    marked = c.join(hit, "id", "left")
    q = F.coalesce(F.col("_queued"), F.lit(False))
    next_c = marked.select(*[
        F.when(q, F.lit("contacted")).otherwise(F.col(n)).alias(n) if n == "contact_status" else
        F.when(q, F.lit(message)).otherwise(F.col(n)).alias(n) if n == "message_sent" else
        F.when(q, F.lit("manual")).otherwise(F.col(n)).alias(n) if n == "message_channel" else
        F.when(q, F.concat(F.coalesce(F.col(n), F.lit("")), F.lit(QUEUE_NOTE))).otherwise(F.col(n)).alias(n)
        if n == "notes" else
        F.when(q, now).otherwise(F.col(n)).alias(n) if n == "updated_at" else F.col(n)
        for n in c.columns])
    return {"messages": messages, "log_rows": log_rows, "next_contractors": next_c}


def _latest(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """Per ``key``, the row with the greatest ``order`` (an aggregate, skew-safe)."""
    agg = df.groupBy(key).agg(F.max(F.struct(*order, *cols)).alias("_m"))
    return agg.select(key, *[F.col(f"_m.{c}").alias(c) for c in order + cols])


def apply_outcomes(o: DataFrame, changes: DataFrame) -> dict:
    """Mark messages sent or failed from the change feed (latest change wins)."""
    outcomes = changes.where((F.col("lead_table") == "outreach_logs") & (F.col("op") == "update")
                             & F.col("new_status").isin("sent", "failed"))
    latest = _latest(outcomes.select(F.col("row_id").alias("id"), "changed_at", "change_id", "new_status"), "id",
                     ["changed_at", "change_id"], ["new_status"])
    latest = latest.select("id", F.col("changed_at").alias("_at"), F.col("change_id").alias("applied_change_id"),
                           F.col("new_status").alias("_status"))
    joined = o.join(latest, "id", "left")
    hit = F.col("applied_change_id").isNotNull()
    status = F.when(hit, F.col("_status")).otherwise(F.col("delivery_status"))
    sent_at = F.when(hit & (F.col("_status") == "sent"), F.col("_at")).otherwise(F.col("sent_at"))
    next_o = joined.select(*[status.alias(n) if n == "delivery_status" else sent_at.alias(n) if n == "sent_at"
                             else F.col(n) for n in o.columns])
    applied = joined.where(hit).select("id", status.alias("delivery_status"), sent_at.alias("sent_at"),
                                       "applied_change_id")
    return {"applied": applied, "next_messages": next_o}


def change_violations(changes: DataFrame) -> DataFrame:
    cs, rs, gs = F.col("contact_status"), F.col("reply_status"), F.col("registration_status")
    return changes.withColumn("violations", F.array_compact(F.array(
        F.when(~F.coalesce(cs.isin(*CONTRACTOR_CONTACT_STATUSES), F.lit(False)), F.lit("contact_status:illegal")),
        F.when(rs.isNotNull() & ~rs.isin(*REPLY_STATUSES), F.lit("reply_status:illegal")),
        F.when(gs.isNotNull() & ~gs.isin(*REGISTRATION_STATUSES), F.lit("registration_status:illegal")))))


def apply_status_changes(c: DataFrame, changes: DataFrame) -> dict:
    """The latest valid edit per contractor overwrites all three statuses."""
    checked = change_violations(changes)
    invalid = checked.where(F.size("violations") > 0)
    valid = checked.where(F.size("violations") == 0)
    latest = _latest(valid.select("id", "seq", "contact_status", "reply_status", "registration_status", "changed_at"),
                     "id", ["seq"], ["contact_status", "reply_status", "registration_status", "changed_at"])
    latest = latest.select("id", F.col("seq").alias("applied_seq"), F.col("contact_status").alias("_cs"),
                           F.col("reply_status").alias("_rs"), F.col("registration_status").alias("_gs"),
                           F.col("changed_at").alias("_at"))
    joined = c.join(latest, "id", "left")
    hit = F.col("applied_seq").isNotNull()
    repl = {"contact_status": "_cs", "reply_status": "_rs", "registration_status": "_gs", "updated_at": "_at"}
    next_c = joined.select(*[F.when(hit, F.col(repl[n])).otherwise(F.col(n)).alias(n) if n in repl else F.col(n)
                             for n in c.columns])
    applied = joined.where(hit).select("id", F.col("_cs").alias("contact_status"), F.col("_rs").alias("reply_status"),
                                       F.col("_gs").alias("registration_status"), F.col("_at").alias("updated_at"),
                                       "applied_seq")
    return {"applied": applied, "invalid": invalid, "next_contractors": next_c}


def suppressions_from_changes(changes: DataFrame, c: DataFrame, source: str = "manual",
                              reason: str = "Manual add") -> DataFrame:
    """One do-not-contact entry per edit that marked a contractor do_not_contact."""
    marked = changes.where(F.col("contact_status") == "do_not_contact").select("seq", "id", "changed_at")
    leads = c.select("id", "phone", "email", F.col("company_name").alias("name"))
    joined = marked.join(leads, "id")
    return joined.select("seq", blank_to_null(F.col("phone")).alias("phone"), blank_to_null(F.col("email")).alias("email"),
                         blank_to_null(F.col("name")).alias("name"), F.lit(reason).alias("reason"),
                         F.lit(source).alias("source"), "changed_at")


def suppression_rows(entries: DataFrame, key_cols: list[str], when_col: str) -> DataFrame:
    """Entries in the stored do-not-contact shape, with deterministic ids."""
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key_cols])
    return entries.select(lead_id("do_not_contact", key).alias("id"), "phone", "email", "name", "reason",
                          F.col(when_col).alias("date_added"), "source")


def apply_replies(o: DataFrame, c: DataFrame, u: DataFrame, replies: DataFrame, as_of=DEFAULT_AS_OF) -> dict:
    """Store the latest reply per message, move leads to replied, and turn
    opt-outs into do-not-contact status plus one suppression per lead."""
    msgs = o.select(F.col("id").alias("outreach_id"), "lead_type", "lead_id")
    known = replies.join(msgs, "outreach_id")
    flagged = known.withColumn("_opt", opted_out(F.col("text")))
    per_msg = flagged.groupBy("outreach_id", "lead_type", "lead_id").agg(
        F.max(F.struct("received_at", "reply_id", "text")).alias("_last"), F.bool_or("_opt").alias("opted_out"))
    per_msg = per_msg.select(F.col("outreach_id").alias("id"), F.col("_last.text").alias("reply_text"), "opted_out",
                             "lead_type", "lead_id")
    per_lead = per_msg.groupBy("lead_type", "lead_id").agg(F.bool_or("opted_out").alias("_opt_lead"))

    upd = per_msg.select("id", F.col("reply_text").alias("_text"), F.lit(True).alias("_hit"))
    jo = o.join(upd, "id", "left")
    h = F.coalesce(F.col("_hit"), F.lit(False))
    next_o = jo.select(*[F.when(h, F.col("_text")).otherwise(F.col(n)).alias(n) if n == "reply_text" else
                         F.when(h, F.lit(True)).otherwise(F.col(n)).alias(n) if n == "reply_received" else F.col(n)
                         for n in o.columns])

    def next_leads(table: DataFrame, kind: str) -> DataFrame:
        hits = per_lead.where(F.col("lead_type") == kind).select(F.col("lead_id").alias("id"), "_opt_lead")
        j = table.join(hits, "id", "left")
        replied = F.col("_opt_lead").isNotNull()
        opt = F.coalesce(F.col("_opt_lead"), F.lit(False))
        rs = (F.when(opt, F.lit("do_not_contact"))
              .when(replied & (F.col("reply_status").isNull() | (F.col("reply_status") == "no_reply")), F.lit("replied"))
              .otherwise(F.col("reply_status")))
        cs = F.when(opt, F.lit("do_not_contact")).otherwise(F.col("contact_status"))
        changed = ~rs.eqNullSafe(F.col("reply_status")) | ~cs.eqNullSafe(F.col("contact_status"))
        new = {"reply_status": rs, "contact_status": cs, "updated_at": F.when(changed, ts_ntz(as_of)).otherwise(F.col("updated_at"))}
        return j.select(*[new.get(n, F.col(n)).alias(n) for n in table.columns])

    opted = per_lead.where("_opt_lead")
    dnc_c = opted.where(F.col("lead_type") == "contractor").join(
        c.select(F.col("id").alias("lead_id"), "phone", "email", F.col("company_name").alias("name")), "lead_id")
    dnc_u = opted.where(F.col("lead_type") == "customer").join(
        u.select(F.col("id").alias("lead_id"), "phone", "email", F.col("customer_name").alias("name")), "lead_id")
    entries = dnc_c.unionByName(dnc_u).select(
        "lead_type", "lead_id", blank_to_null(F.col("phone")).alias("phone"), blank_to_null(F.col("email")).alias("email"),
        blank_to_null(F.col("name")).alias("name"), F.lit("Opted out by reply").alias("reason"),
        F.lit("reply").alias("source"), ts_ntz(as_of).alias("date_added"))
    new_dnc = suppression_rows(entries, ["lead_type", "lead_id", "date_added"], "date_added")
    return {"messages": per_msg, "next_messages": next_o, "next_contractors": next_leads(c, "contractor"),
            "next_customers": next_leads(u, "customer"), "new_suppressions": new_dnc}


def _mark(o: DataFrame, ids: DataFrame, status: str, sent_at=None) -> DataFrame:
    hit = ids.select("id").distinct().withColumn("_hit", F.lit(True))
    j = o.join(hit, "id", "left")
    h = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[F.when(h, F.lit(status)).otherwise(F.col(n)).alias(n) if n == "delivery_status" else
                      F.when(h, sent_at).otherwise(F.col(n)).alias(n) if (n == "sent_at" and sent_at is not None)
                      else F.col(n) for n in o.columns])


def mark_sent(o: DataFrame, ids: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Messages with the given ids become 'sent' at ``as_of``, whatever their status."""
    return _mark(o, ids, "sent", ts_ntz(as_of))


def mark_failed(o: DataFrame, ids: DataFrame) -> DataFrame:
    """Messages with the given ids become 'failed'; their send time stays."""
    return _mark(o, ids, "failed")


def follow_ups_due(o: DataFrame, c: DataFrame, u: DataFrame, dnc: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Leads with a follow-up due by ``as_of`` and no reply yet.

    A message is due when its follow-up date is on or before the day of
    ``as_of``, it got no reply, and it did not fail or bounce.  Leads that
    are do_not_contact, or whose phone or e-mail is suppressed, are left
    out.  One row per lead: its latest due message and how many are due.
    """
    due = o.where((F.col("next_follow_up_date") <= F.to_date(ts_ntz(as_of)))
                  & ~F.coalesce(F.col("reply_received"), F.lit(False))
                  & ~F.coalesce(F.col("delivery_status").isin("failed", "bounced"), F.lit(False)))
    per_lead = due.groupBy("lead_type", "lead_id").agg(
        F.max(F.struct("created_at", "id", "next_follow_up_date")).alias("_last"),
        F.count(F.lit(1)).alias("due_messages"))
    leads = c.select(F.lit("contractor").alias("lead_type"), F.col("id").alias("lead_id"), "contact_status", "phone",
                     "email") \
        .unionByName(u.select(F.lit("customer").alias("lead_type"), F.col("id").alias("lead_id"), "contact_status",
                              "phone", "email"))
    reachable = unsuppressed(leads.where(~F.col("contact_status").eqNullSafe("do_not_contact")), dnc)
    joined = per_lead.join(reachable.select("lead_type", "lead_id"), ["lead_type", "lead_id"])
    return joined.select("lead_type", "lead_id", F.col("_last.id").alias("message_id"),
                         F.col("_last.next_follow_up_date").alias("due_date"), "due_messages")
