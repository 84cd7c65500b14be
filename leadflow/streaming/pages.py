"""Captured pages to lead rows, as they arrive.

The stream gives what the daily page loads give over all pages read so far.
A later page can change that: a newer capture replaces a lead's details or
turns it away, and a search page fetched earlier than one already read moves
links into or out of a day's frontier.  So every micro-batch looks again at
the URLs it could have changed, and corrects or withdraws what the stream
added before.

State lies beside the stream's checkpoint: search-page links by day, the raw
fields of every detail page, and each day's frontier.  HTML is read once.  The
stream's leads are parts of the live lead tables, split by URL, of which a
micro-batch rewrites those it changes.  Its changes to both tables appear at
once, together with the number of the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.timeutil import DEFAULT_AS_OF
from leadflow.operators import extract as X
from leadflow.operators import ingest, page_ingest
from leadflow.operators.frontier import capped_frontier_from_links, page_links
from leadflow.session import run_folder, store_table
from leadflow.sources.tables import valid_text
from leadflow.sources.versions import commit, latest_version, list_folder, open_live_tables
from leadflow.schemas import TABLES
from leadflow.streaming.common import read_epochs, run_until_done, start_with, stream_table, write_epoch

LEAD_TABLES = ["customer_leads", "contractor_leads"]
PART = "pages-"
PROGRESS = "_page_stream"


def lead_rows(spark: SparkSession, parts: dict, table: str, own: bool = True) -> DataFrame:
    """The rows of a lead table that the stream added, or (``own`` false) found there."""
    paths = [path for name, path in parts[table].items() if name.startswith(PART) == own]
    return spark.read.schema(TABLES[table]).parquet(*paths) if paths else spark.createDataFrame([], TABLES[table])


class PageLeads:
    """What the stream keeps between micro-batches, and how one of them is loaded."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, as_of=DEFAULT_AS_OF, buckets: int = 16):
        self.spark, self.out_dir, self.as_of, self.buckets = spark, out_dir, as_of, buckets
        self.live_dir = f"{out_dir}/live"
        open_live_tables(spark, self.live_dir, tables_dir, LEAD_TABLES)

    def state(self, name: str, epoch_id: int) -> DataFrame:
        return read_epochs(self.spark, f"{self.out_dir}/state/{name}").where(F.col("epoch") <= epoch_id).drop("epoch")

    def load(self, batch: DataFrame, epoch_id: int) -> None:
        """Load one micro-batch, unless it was committed before a restart."""
        version, parts = latest_version(self.spark, self.live_dir)
        if int(parts.get(PROGRESS, {}).get("epoch", -1)) >= epoch_id:
            return
        batch = batch.withColumn("html", valid_text(F.col("html")))
        run_date = F.to_date("fetched_at")
        write_epoch(page_links(batch).withColumn("run_date", run_date), f"{self.out_dir}/state/links", epoch_id, by="run_date")
        write_epoch(X.customer_capture_matches(batch), f"{self.out_dir}/state/matches", epoch_id)
        write_epoch(X.contractor_capture_fields(batch), f"{self.out_dir}/state/fields", epoch_id)
        seen = {name: self.state(name, epoch_id) for name in ("matches", "fields")}
        links = self.state("links", epoch_id)
        touched = self.refresh_frontier(links, epoch_id)
        for name in seen:
            new = read_epochs(self.spark, f"{self.out_dir}/state/{name}").where(F.col("epoch") == epoch_id)
            touched = touched.union(new.select("source_url"))
        touched = store_table(touched.distinct(), "touched-urls")

        def about(df: DataFrame, url: str = "source_url") -> DataFrame:
            """The rows of ``df`` about URLs this batch may have changed."""
            return df.join(touched.select(F.col("source_url").alias(url)), url, "left_semi")

        frontier = self.spark.read.parquet(f"{self.out_dir}/state/frontier")
        adverts = page_ingest.customer_candidates_kept(about(frontier, "url"), X.latest_capture(about(seen["matches"])))
        firms = page_ingest.contractor_candidates_from(about(links, "url"), X.latest_capture(about(seen["fields"])))
        cust = page_ingest.load_customer_pages(store_table(adverts, "page-candidates"), lead_rows(self.spark, parts, "customer_leads", own=False))
        cont = page_ingest.load_contractor_pages(store_table(firms, "page-candidates"), lead_rows(self.spark, parts, "contractor_leads", own=False))
        new_parts, gone, counts = {}, {}, None
        for table, res in (("customer_leads", cust), ("contractor_leads", cont)):
            wanted = store_table(ingest.apply_defaults(res["added"], table, self.as_of), "wanted-leads")
            own = lead_rows(self.spark, parts, table)
            changes = self.changes(table, wanted, about(own), epoch_id)
            new_parts[table], gone[table] = self.rewrite(table, own, wanted, changes)
            done = changes.agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("saved", "corrected", "withdrawn")])
            judged = done.crossJoin(res["accepted"].agg(F.count(F.lit(1)).alias("accepted"))).crossJoin(
                res["rejected"].agg(F.count(F.lit(1)).alias("rejected")))
            row = judged.select(F.lit(table).alias("lead_table"), "saved", "corrected", "withdrawn",
                                (F.col("accepted") - F.col("saved") - F.col("corrected")).alias("skipped"), "rejected")
            counts = row if counts is None else counts.unionByName(row)
        write_epoch(counts, f"{self.out_dir}/summary", epoch_id)
        commit(self.spark, self.live_dir, version, add={**new_parts, PROGRESS: {"epoch": str(epoch_id)}}, drop=gone)

    def refresh_frontier(self, links: DataFrame, epoch_id: int) -> DataFrame:
        """Work out the frontier again for the days of the batch's links; returns the URLs linked on them."""
        batch = read_epochs(self.spark, f"{self.out_dir}/state/links").where(F.col("epoch") == epoch_id)
        days = [r["run_date"] for r in batch.select("run_date").distinct().collect()]
        of_days = links.where(F.col("run_date").isin(days)) if days else links.limit(0)
        kept = capped_frontier_from_links(of_days).select("profile", "url", "run_date")
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f"{self.out_dir}/state/frontier")
        return of_days.select(F.col("url").alias("source_url"))

    def changes(self, table: str, wanted: DataFrame, present: DataFrame, epoch_id: int) -> DataFrame:
        """(source_url, change) where the leads wanted now differ from those present."""
        def side(df: DataFrame, name: str) -> DataFrame:
            return df.select("source_url", F.struct(*df.columns).alias(name))

        both = side(wanted, "new").join(side(present, "old"), "source_url", "full")
        change = F.when(F.col("old").isNull(), "saved").when(F.col("new").isNull(), "withdrawn") \
            .when(~F.col("new").eqNullSafe(F.col("old")), "corrected")
        write_epoch(both.select("source_url", change.alias("change")).where("change is not null"), f"{self.out_dir}/changes/{table}", epoch_id)
        return self.spark.read.parquet(f"{self.out_dir}/changes/{table}/epoch={epoch_id}")

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("source_url"), F.lit(self.buckets)).cast("int")

    def rewrite(self, table: str, own: DataFrame, wanted: DataFrame, changes: DataFrame) -> tuple[dict, list]:
        """Write the parts that hold changed URLs anew; returns the new parts and the names of emptied ones."""
        hit = [r["bucket"] for r in changes.select(self.bucket().alias("bucket")).distinct().collect()]
        if not hit:
            return {}, []
        folder = run_folder(self.spark, "page_leads") + f"/{table}"
        kept = own.withColumn("bucket", self.bucket()).where(F.col("bucket").isin(hit)).join(changes, "source_url", "left_anti")
        new = wanted.withColumn("bucket", self.bucket()).join(changes, "source_url", "left_semi")
        kept.unionByName(new).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = {f"{PART}{n.split('=')[1]}": f"{folder}/{n}" for n in list_folder(self.spark, folder) if n.startswith("bucket=")}
        return written, [f"{PART}{b}" for b in hit if f"{PART}{b}" not in written]


def page_ingest_stream(spark: SparkSession, tables_dir: str, out_dir: str, trigger=None, as_of=DEFAULT_AS_OF,
                       max_files_per_trigger: int | None = None):
    """Keep the lead tables in ``out_dir/live`` up to date with the pages captured so far."""
    leads = PageLeads(spark, tables_dir, out_dir, as_of)
    source = stream_table(spark, tables_dir, "page_captures", max_files_per_trigger)
    writer = source.writeStream.foreachBatch(leads.load).option("checkpointLocation", f"{out_dir}/checkpoint")
    return start_with(writer, trigger)


def page_stream_leads(spark: SparkSession, out_dir: str) -> DataFrame:
    """The leads the stream has added, of both tables, as they stand now."""
    _, parts = latest_version(spark, f"{out_dir}/live")
    both = [lead_rows(spark, parts, t).select(F.lit(t).alias("lead_table"), "source_url", "source_platform") for t in LEAD_TABLES]
    return both[0].unionByName(both[1])


def run_page_ingest_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "page_ingest_stream")
    run_until_done(page_ingest_stream(spark, tables_dir, out_dir))
    return page_stream_leads(spark, out_dir)
