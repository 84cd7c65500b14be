"""Outreach analytics: funnels, reach estimates and reply-delay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.ranking import in_slices, neighbour_within
from leadflow.functions.timeutil import micros_between


def conversion_funnel(c: DataFrame, o: DataFrame) -> DataFrame:
    """Per platform: leads, messaged, replied and registered, with step rates.

    Messages are reduced to one row per lead before the join, so a lead
    with a huge share of messages costs one row.
    """
    per_lead = o.where(F.col("lead_type") == "contractor").groupBy(F.col("lead_id").alias("id")).agg(
        F.bool_or(F.coalesce(F.col("reply_received"), F.lit(False))).alias("_replied"))
    j = c.select("id", "source_platform", "registration_status").join(per_lead, "id", "left")
    g = j.groupBy("source_platform").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("_replied").isNotNull()).alias("messaged"),
        F.count_if(F.coalesce(F.col("_replied"), F.lit(False))).alias("replied"),
        F.count_if(F.coalesce(F.col("registration_status").isin("registered", "active"), F.lit(False)))
        .alias("registered"))

    def rate(a, b):
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    return g.select("source_platform", "leads", "messaged", "replied", "registered",
                    rate("messaged", "leads").alias("msg_rate"), rate("replied", "messaged").alias("reply_rate"),
                    rate("registered", "leads").alias("reg_rate"))


def approx_reach(o: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Messages and estimated distinct leads per (lead_type, channel).

    HyperLogLog++ sketches merge across tasks, so no task holds all ids.
    """
    return o.groupBy("lead_type", "channel").agg(F.count(F.lit(1)).alias("messages"),
                                                 F.approx_count_distinct("lead_id", rsd).alias("leads_est"))


def reply_delays(o: DataFrame, replies: DataFrame) -> DataFrame:
    """Hours from message creation to each reply received at or after it."""
    m = o.select(F.col("id").alias("outreach_id"), "channel", "created_at")
    j = replies.select("outreach_id", "received_at").join(m, "outreach_id")
    j = j.where(F.col("received_at") >= F.col("created_at"))
    micros = micros_between(F.col("created_at"), F.col("received_at"))
    return j.select("channel", (micros / F.lit(3_600_000_000.0)).alias("delay"))


def reply_delay_quantiles(o: DataFrame, replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile reply delay per channel (approximate)."""
    d = reply_delays(o, replies)
    g = d.groupBy("channel").agg(F.count(F.lit(1)).alias("replies"),
                                 F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("channel", "replies", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def status_stays(changes: DataFrame) -> DataFrame:
    """Every stay of a lead or message in one status: since when, and what followed when.

    Changes count once however often they were delivered, in the order they
    happened.  Changes that leave the status as it is lengthen the stay.  The
    status after a deletion is null; ``next`` is null while a stay lasts.
    """
    key, order = ["lead_table", "row_id"], ["changed_at", "change_id"]
    status = F.when(F.col("op") != "delete", F.col("new_status"))
    seen = changes.select(*key, *order, status.alias("status")).dropDuplicates(["change_id"])
    sliced = in_slices(seen, key, [F.col(c).asc() for c in order])
    before = neighbour_within(sliced, key, order, ["status"], "_before")
    starts = before.where(F.col("_before").isNull() | ~F.col("_before.status").eqNullSafe(F.col("status"))).drop("_before")
    return neighbour_within(starts, key, order, ["status", "changed_at"], "next", ahead=True).select(
        *key, "status", F.col("changed_at").alias("since"), "next")


def status_transitions(changes: DataFrame) -> DataFrame:
    """How many stays in each status led to which next one, and their mean length in hours."""
    stays = status_stays(changes).where(F.col("status").isNotNull())
    following = F.when(F.col("next").isNull(), "open").otherwise(F.coalesce("next.status", F.lit("deleted")))
    length = micros_between(F.col("since"), F.col("next.changed_at"))
    return stays.groupBy("lead_table", "status", following.alias("next_status")).agg(
        F.count(F.lit(1)).alias("stays"), (F.sum(length) / F.count(length) / F.lit(3_600_000_000.0)).alias("avg_hours"))
