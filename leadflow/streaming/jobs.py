"""The streaming jobs.

* ``staged_lead_stream``  - staged backups to new customer leads.
* ``live_counts_stream``  - net dashboard counts from the change feed.
* ``send_volume_stream``  - non-failed messages per trailing 24 hours.
* ``optout_stream``       - leads that opted out by reply.
* ``rescore_stream``      - leads whose contact details changed, scored afresh.

Captured pages are loaded by the stream in ``pages``.

Each ``*_stream`` function starts the query and returns it; the matching
``run_*`` function runs it to the end of the available input and returns
the accumulated result.  URL uniqueness lasts for ever, so the staged-lead
stream anti-joins every micro-batch against the stored table plus every
earlier micro-batch's inserts instead of relying on expiring state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.timeutil import DEFAULT_AS_OF, hour_of
from leadflow.operators import ingest, rescoring
from leadflow.operators.classify import opted_out
from leadflow.plans.outputs import RunOutputs
from leadflow.session import run_folder
from leadflow.sources.tables import read_table
from leadflow.streaming.common import latest_per_key, read_epochs, run_until_done, start_with, stream_table, write_epoch


def _stored_plus(spark: SparkSession, stored: DataFrame, folder: str, epoch_id: int, cols: list[str]) -> DataFrame:
    earlier = read_epochs(spark, folder, before=epoch_id)
    base = stored.select(*cols)
    return base if earlier is None else base.unionByName(earlier.select(*cols))


def staged_lead_stream(spark: SparkSession, tables_dir: str, out_dir: str, trigger=None, as_of=DEFAULT_AS_OF,
                       max_files_per_trigger: int | None = None):
    """Load staged backups into customer leads as they arrive."""
    stored = read_table(spark, tables_dir, "customer_leads")
    added_dir, rejected_dir, summary_dir = f"{out_dir}/added", f"{out_dir}/rejected", f"{out_dir}/summary"

    def load(batch: DataFrame, epoch_id: int) -> None:
        existing = _stored_plus(spark, stored, added_dir, epoch_id, ["source_url"])
        res = ingest.load_staged_customers(batch, existing)
        write_epoch(res["rejected"], rejected_dir, epoch_id)
        write_epoch(ingest.apply_defaults(res["added"], "customer_leads", as_of), added_dir, epoch_id)
        added = read_epochs(spark, added_dir).where(F.col("epoch") == epoch_id)
        write_epoch(ingest.load_summary(res["accepted"], res["rejected"], added), summary_dir, epoch_id)

    source = stream_table(spark, tables_dir, "staged_leads", max_files_per_trigger)
    writer = source.writeStream.foreachBatch(load).option("checkpointLocation", f"{out_dir}/checkpoint")
    return start_with(writer, trigger)


def run_staged_lead_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "staged_lead_stream")
    run_until_done(staged_lead_stream(spark, tables_dir, out_dir))
    added = read_epochs(spark, f"{out_dir}/added")
    return added.select("source_url", "source_platform", "post_title", "phone", "date_posted", "contact_status")


def live_count_deltas(changes: DataFrame) -> DataFrame:
    """+1 for each change's new state and -1 for its old state."""
    t, op = F.col("lead_table"), F.col("op")

    def lead(table):
        return (F.when((t == table) & (op == "insert"), 1).when((t == table) & (op == "delete"), -1).otherwise(0))

    def status(value):
        new = F.when((t == "outreach_logs") & (F.col("new_status") == value), 1).otherwise(0)
        old = F.when((t == "outreach_logs") & (F.col("old_status") == value), 1).otherwise(0)
        return new - old

    return changes.select(lead("contractor_leads").alias("d_contractors"), lead("customer_leads").alias("d_customers"),
                          status("queued").alias("d_queued"), status("sent").alias("d_sent"))


def live_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str, trigger="30 seconds",
                       max_files_per_trigger: int | None = None):
    """Keep the net dashboard counts current, refreshed every ``trigger``.

    A change may be delivered again at any time, so the ids of all changes
    seen stay in the stream's state: eight bytes each, spread over the
    shuffle partitions.  A long-running stream should keep that state on disk
    (``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB one).
    """
    source = stream_table(spark, tables_dir, "lead_changes", max_files_per_trigger)
    totals = live_count_deltas(source.dropDuplicates(["change_id"])).agg(
        F.sum("d_contractors").alias("net_contractors"), F.sum("d_customers").alias("net_customers"),
        F.sum("d_queued").alias("net_queued"), F.sum("d_sent").alias("net_sent"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in batch.columns]),
                    f"{out_dir}/counts", epoch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    return start_with(writer, trigger)


def run_live_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "live_counts_stream")
    run_until_done(live_counts_stream(spark, tables_dir, out_dir, trigger=None))
    counts = read_epochs(spark, f"{out_dir}/counts")
    last = counts.agg(F.max("epoch").alias("epoch"))
    return counts.join(last, "epoch").select("net_contractors", "net_customers", "net_queued", "net_sent")


def send_volume_stream(spark: SparkSession, tables_dir: str, out_dir: str, trigger=None,
                       max_files_per_trigger: int | None = None):
    """Non-failed messages per hour of their send time.

    Every message counts, however late or early: there is one number per hour
    to keep, so no hour is ever closed.  ``trailing_volume`` adds the hours up.
    """
    source = stream_table(spark, tables_dir, "outreach_logs", max_files_per_trigger)
    counted = source.where(F.col("delivery_status").isNotNull() & (F.col("delivery_status") != "failed") & F.col("sent_at").isNotNull())
    hours = counted.groupBy(hour_of(F.col("sent_at")).alias("hour")).agg(F.count(F.lit(1)).alias("messages"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out_dir}/hours", epoch_id)

    writer = hours.writeStream.outputMode("update").foreachBatch(publish) \
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    return start_with(writer, trigger)


def trailing_volume(hours: DataFrame, cap: int = 50) -> DataFrame:
    """Messages in every 24-hour window that starts on a whole hour, from counts per hour."""
    starts = F.explode(F.sequence(F.col("hour") - F.expr("INTERVAL 23 HOURS"), F.col("hour"), F.expr("INTERVAL 1 HOUR")))
    windows = hours.select(starts.alias("window_start"), "messages").groupBy("window_start").agg(F.sum("messages").alias("messages"))
    return windows.select("window_start", (F.col("window_start") + F.expr("INTERVAL 24 HOURS")).alias("window_end"), "messages",
                          (F.col("messages") >= cap).alias("cap_reached"))


def run_send_volume_stream(spark: SparkSession, tables_dir: str, cap: int = 50, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "send_volume_stream")
    run_until_done(send_volume_stream(spark, tables_dir, out_dir))
    return trailing_volume(latest_per_key(read_epochs(spark, f"{out_dir}/hours"), ["hour"]), cap)


def rescore_stream(spark: SparkSession, tables_dir: str, out_dir: str, trigger=None, max_files_per_trigger: int | None = None):
    """Follow contact details as they change: the latest value of each, per lead.

    The stream's state is one row per lead with changes.  Late changes and
    copies are harmless, because the latest change of a detail decides.
    """
    changes = rescoring.applying_changes(stream_table(spark, tables_dir, "contact_changes", max_files_per_trigger))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out_dir}/details", epoch_id)

    writer = rescoring.latest_details(changes).writeStream.outputMode("update").foreachBatch(publish) \
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    return start_with(writer, trigger)


def run_rescore_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rescore the leads whose details changed and write the next lead tables."""
    outputs = RunOutputs(spark, "rescore_stream", out_dir)
    run_until_done(rescore_stream(spark, tables_dir, outputs.root))
    details = latest_per_key(read_epochs(spark, outputs.path("details")), ["lead_table", "row_id"])
    c, u = read_table(spark, tables_dir, "contractor_leads"), read_table(spark, tables_dir, "customer_leads")
    for table, leads in (("contractor_leads", c), ("customer_leads", u)):
        outputs.next_table(rescoring.next_leads(leads, details, table), table)
    return rescoring.rescored(c, u, details)


def optout_stream(spark: SparkSession, tables_dir: str, out_dir: str, trigger=None,
                  max_files_per_trigger: int | None = None):
    """Leads with at least one opt-out reply, with the first opt-out time."""
    messages = read_table(spark, tables_dir, "outreach_logs").select(F.col("id").alias("outreach_id"), "lead_type",
                                                                     "lead_id")
    replies = stream_table(spark, tables_dir, "reply_inbox", max_files_per_trigger)
    opted = replies.where(opted_out(F.col("text"))).join(messages, "outreach_id")
    per_lead = opted.groupBy("lead_type", "lead_id").agg(F.min("received_at").alias("first_optout_at"),
                                                         F.count(F.lit(1)).alias("optout_replies"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out_dir}/leads", epoch_id)

    writer = per_lead.writeStream.outputMode("update").foreachBatch(publish) \
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    return start_with(writer, trigger)


def run_optout_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "optout_stream")
    run_until_done(optout_stream(spark, tables_dir, out_dir))
    return latest_per_key(read_epochs(spark, f"{out_dir}/leads"), ["lead_type", "lead_id"]) \
        .select("lead_type", "lead_id", "first_optout_at", "optout_replies")
