"""Outreach pacing: the daily send limit and earliest send slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.ranking import top_k
from leadflow.functions.timeutil import DEFAULT_AS_OF, ts_ntz


def daily_limit_status(o: DataFrame, as_of=DEFAULT_AS_OF, cap: int = 50) -> DataFrame:
    """Non-failed messages since ``as_of`` minus 24 hours, against ``cap``.

    Queued messages count, because their send time defaults to insert time;
    there is no upper time bound.
    """
    since = ts_ntz(as_of) - F.expr("INTERVAL 24 HOURS")
    counted = o.filter(F.col("delivery_status").isNotNull() & (F.col("delivery_status") != "failed")
                       & (F.col("sent_at") >= since)).agg(F.count(F.lit(1)).alias("counted"))
    return counted.select("counted", F.lit(cap).cast("int").alias("cap"),
                          (F.col("counted") >= cap).alias("limit_reached"))


def remaining_allowance(o: DataFrame, as_of=DEFAULT_AS_OF, cap: int = 5000) -> DataFrame:
    """One row: how many more messages may go out under ``cap`` today.

    Only messages already out (sent, delivered, bounced) use the allowance;
    queued rows are the ones waiting for a slot.
    """
    since = ts_ntz(as_of) - F.expr("INTERVAL 24 HOURS")
    used = o.filter(F.col("delivery_status").isin("sent", "delivered", "bounced") & (F.col("sent_at") >= since)) \
        .agg(F.count(F.lit(1)).alias("used"))
    return used.select(F.greatest(F.lit(cap) - F.col("used"), F.lit(0)).alias("remaining"))


def slot_times(ranked: DataFrame, slot_col: str, as_of, gap_seconds: int) -> "F.Column":
    return ts_ntz(as_of) + F.make_dt_interval(secs=((F.col(slot_col) - 1) * gap_seconds).cast("decimal(18,6)"))


def send_slots(o: DataFrame, as_of=DEFAULT_AS_OF, cap: int = 5000, gap_seconds: int = 60) -> DataFrame:
    """Earliest send times, one gap apart, for queued messages within the allowance.

    The allowance never exceeds ``cap``, so only the first ``cap`` messages are numbered.
    """
    queued = o.filter(F.col("delivery_status") == "queued").select("id", "created_at")
    ranked = top_k(queued, [F.col("created_at").asc_nulls_last(), F.col("id").asc()], cap, "slot_no")
    allowed = ranked.crossJoin(F.broadcast(remaining_allowance(o, as_of, cap))) \
        .filter(F.col("slot_no") <= F.col("remaining"))
    return allowed.select("id", "slot_no", slot_times(allowed, "slot_no", as_of, gap_seconds).alias("send_after"))
