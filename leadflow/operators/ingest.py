"""Loading leads: validation, first-writer-wins inserts and defaults.

A load never rewrites stored rows.  New rows are the accepted rows whose
key is unseen: the first row per key (in the batch's own order) is found by
aggregation, which collapses repeats map-side before the shuffle, and
stored keys are removed with an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import phrases as P
from leadflow.functions.text import contains_any, cut
from leadflow.functions.timeutil import DEFAULT_AS_OF, ts_ntz
from leadflow.schemas import CONTRACTOR_LEADS, CUSTOMER_LEADS, CUSTOMER_WIDTHS, SOURCE_TYPES, SOURCES, STAGED_LEAD_FIELDS
from leadflow.session import store_table


def parse_posted(text: Column) -> Column:
    """A posting date as ``timestamp_ntz``; a 'Z' or offset is ignored.

    Null when the text is neither a date nor a timestamp; a year or a month
    alone is not a date.
    """
    stamp = r"^(\d{4}-\d{1,2}-\d{1,2}(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)(?:[Zz]|[+-]\d{2}(?::?\d{2})?)?$"
    return F.nullif(F.regexp_extract(F.trim(text), stamp, 1), F.lit("")).try_cast("timestamp_ntz")


def staged_violations(staged: DataFrame) -> Column:
    """Sorted distinct ``column:kind`` codes a staged row breaks."""
    checks = [F.when(F.col("source_url").isNull(), F.lit("source_url:null")),
              F.when(F.col("source_platform").isNull(), F.lit("source_platform:null"))]
    for name, width in CUSTOMER_WIDTHS.items():
        checks.append(F.when(F.length(F.col(name)) > width, F.lit(f"{name}:length")))
    checks.append(F.when(F.col("date_posted").isNotNull() & parse_posted(F.col("date_posted")).isNull(),
                         F.lit("date_posted:format")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def lead_validation(staged: DataFrame) -> DataFrame:
    """Rule violations of each staged row; repeated rows give one row."""
    v = staged.select("batch_id", "batch_pos", staged_violations(staged).alias("violations"))
    return v.where(F.size("violations") > 0).dropDuplicates(["batch_id", "batch_pos"])


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first row per ``key`` in ``order`` (order columns make rows unique).

    ``min(struct(order..., row))`` is a plain aggregate: each task keeps one
    row per key before the shuffle, so a key repeated millions of times
    moves one row per task.
    """
    rest = [c for c in df.columns if c not in order and c != key]
    agg = df.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return agg.select(key, *[F.col(f"_first.{c}").alias(c) for c in order + rest])


def new_by_key(candidates: DataFrame, existing: DataFrame, key: str = "source_url") -> DataFrame:
    """Candidates whose key is not already stored (null keys never match).

    A load is small beside the table it adds to.  Loads write their candidates
    before they call this, so that Spark knows their size and sends their keys
    to the stored table instead of shuffling that table; only keys found there
    come back.  When there are too many to send, Spark puts a Bloom filter of
    them in front of the shuffle of a large table.
    """
    found = existing.select(key).join(candidates.select(key).where(F.col(key).isNotNull()), key, "left_semi").distinct()
    return candidates.join(found, key, "left_anti")


def load_summary(accepted: DataFrame, rejected: DataFrame, added: DataFrame) -> DataFrame:
    """One row: saved, skipped (accepted but not added) and rejected counts."""
    a = accepted.agg(F.count(F.lit(1)).alias("_accepted"))
    r = rejected.agg(F.count(F.lit(1)).alias("rejected"))
    s = added.agg(F.count(F.lit(1)).alias("saved"))
    return s.crossJoin(a).crossJoin(r).select("saved", (F.col("_accepted") - F.col("saved")).alias("skipped"),
                                             "rejected")


def lead_id(table: str, key: Column) -> Column:
    """Deterministic UUID-shaped id from the table name and natural key."""
    h = F.sha2(F.concat(F.lit(table + "\u0000"), F.coalesce(key, F.lit(""))), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
                       F.substring(h, 21, 12))


_DEFAULTS = {
    "customer_leads": {"contact_status": "new", "reply_status": "no_reply"},
    "contractor_leads": {"contact_status": "new", "reply_status": "no_reply", "registration_status": "not_registered",
                         "licence_mentioned": False},
    "lead_sources": {"status": "active"},
}
_SCHEMAS = {"customer_leads": CUSTOMER_LEADS, "contractor_leads": CONTRACTOR_LEADS, "lead_sources": SOURCES}


def apply_defaults(rows: DataFrame, table: str, as_of=DEFAULT_AS_OF, key: str = "source_url") -> DataFrame:
    """Rows in the full table shape: omitted columns take their defaults.

    An explicit null in a supplied column stays null.
    """
    now = ts_ntz(as_of)
    cols = []
    for field in _SCHEMAS[table].fields:
        name = field.name
        if name in rows.columns:
            cols.append(F.col(name).cast(field.dataType).alias(name))
        elif name == "id":
            cols.append(lead_id(table, F.col(key)).alias("id"))
        elif name in ("date_found", "created_at", "updated_at"):
            cols.append(now.alias(name))
        elif name in _DEFAULTS.get(table, {}):
            cols.append(F.lit(_DEFAULTS[table][name]).cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return rows.select(*cols)


def staged_customer_candidates(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into accepted rows (date converted) and rejected rows."""
    v = staged.withColumn("violations", staged_violations(staged))
    rejected = v.where(F.size("violations") > 0)
    accepted = v.where(F.size("violations") == 0).drop("violations") \
        .withColumn("date_posted", parse_posted(F.col("date_posted")))
    return accepted, rejected


CUSTOMER_LOAD_COLUMNS = ["source_url", "source_platform", "customer_name", "phone", "email", "location", "postcode",
                         "post_title", "post_description", "job_type", "urgency", "date_posted", "notes"]


def load_staged_customers(staged: DataFrame, customers: DataFrame) -> dict:
    """Validate, keep the first row per URL in (batch_id, batch_pos) order,
    and keep only URLs not yet stored."""
    accepted, rejected = staged_customer_candidates(staged)
    first = first_per_key(accepted.select("batch_id", "batch_pos", *CUSTOMER_LOAD_COLUMNS), "source_url",
                          ["batch_id", "batch_pos"])
    added = new_by_key(store_table(first, "load-candidates"), customers)
    return {"added": added, "accepted": accepted, "rejected": rejected,
            "summary": load_summary(accepted, rejected, added)}


def listings_to_contractors(staged: DataFrame, placeholders=P.PLACEHOLDER_PHONES, keep=()) -> DataFrame:
    """Re-read staged adverts as businesses.

    The title becomes the company, the description the services; the
    licence flag reads description then title with no separator between.
    """
    desc, title = F.coalesce(F.col("post_description"), F.lit("")), F.coalesce(F.col("post_title"), F.lit(""))
    licence = contains_any(F.lower(F.concat(desc, title)), P.LICENCE)
    phone = F.when(F.col("phone").isin(*placeholders), F.lit("")).otherwise(cut(F.col("phone"), 50))
    location = F.when(F.coalesce(F.col("location"), F.lit("")) == "", F.lit("London")).otherwise(F.col("location"))
    return staged.select(*keep, "source_url",
                         F.coalesce(F.col("source_platform"), F.lit("gumtree")).alias("source_platform"),
                         cut(F.col("post_title"), 255).alias("company_name"), phone.alias("phone"),
                         location.alias("location"), cut(F.col("post_description"), 1000).alias("services_offered"),
                         licence.alias("licence_mentioned"))


def load_staged_contractors(staged: DataFrame, contractors: DataFrame, placeholders=P.PLACEHOLDER_PHONES,
                            note: str = "Scraped from Gumtree removal-services") -> dict:
    """Staged adverts inserted as contractors for unseen URLs."""
    base = staged.withColumn("phone", F.coalesce(F.col("phone"), F.lit("")))
    mapped = listings_to_contractors(base, placeholders, keep=("batch_id", "batch_pos")) \
        .withColumn("notes", F.lit(note))
    bad = F.length(F.col("source_platform")) > 100
    rejected = mapped.where(bad).withColumn("violations", F.array(F.lit("source_platform:length")))
    accepted = mapped.where(~bad)
    first = first_per_key(accepted, "source_url", ["batch_id", "batch_pos"])
    added = new_by_key(store_table(first, "load-candidates"), contractors)
    return {"added": added, "accepted": accepted, "rejected": rejected,
            "summary": load_summary(accepted, rejected, added)}


def register_sources(sources: DataFrame, proposals: DataFrame, as_of=DEFAULT_AS_OF) -> dict:
    """Add each valid proposal whose URL is not yet a known source."""
    reasons = F.array_compact(F.array(
        F.when(F.col("name").isNull(), F.lit("name:null")),
        F.when(F.col("url").isNull(), F.lit("url:null")),
        F.when(~F.coalesce(F.col("type").isin(*SOURCE_TYPES), F.lit(False)), F.lit("type:illegal"))))
    v = proposals.withColumn("violations", reasons)
    rejected = v.where(F.size("violations") > 0)
    accepted = v.where(F.size("violations") == 0).drop("violations")
    first = first_per_key(accepted.select("proposed_at", "proposal_id", "name", "type", "url", "notes"), "url",
                          ["proposed_at", "proposal_id"])
    stored = sources.select(F.col("source_url").alias("url")).where(F.col("url").isNotNull())
    added = first.join(stored, "url", "left_anti").select(
        F.col("url").alias("source_url"), F.col("name").alias("source_name"), F.col("type").alias("source_type"),
        "notes", F.lit("active").alias("status"))
    return {"added": added, "accepted": accepted, "rejected": rejected,
            "summary": load_summary(accepted, rejected, added)}


def generate_test_contractors(spark, n: int = 200) -> DataFrame:
    """``n`` numbered contractors for load testing."""
    i = F.col("id")
    return spark.range(n).select(
        F.concat(F.lit("https://test.example.com/contractor/"), i.cast("string")).alias("source_url"),
        F.lit("stress_test").alias("source_platform"),
        F.concat(F.lit("Test Contractor "), i.cast("string"), F.lit(" Ltd")).alias("company_name"),
        F.concat(F.lit("0700"), F.lpad(i.cast("string"), 6, "0")).alias("phone"),
        F.lit("London").alias("location"), F.lit("Rubbish removal test service").alias("services_offered"),
        F.lit(True).alias("licence_mentioned"), F.lit("Stress test lead").alias("notes"),
        F.lit(None).cast("int").alias("lead_score"))


def load_test_contractors(spark, contractors: DataFrame, n: int = 200) -> DataFrame:
    """Test contractors whose URL is not stored yet."""
    return new_by_key(generate_test_contractors(spark, n), contractors)


def purge_platform(contractors: DataFrame, platform: str = "stress_test") -> tuple[DataFrame, DataFrame]:
    """(next table without ``platform``'s rows, one-row removal count)."""
    hit = F.col("source_platform").eqNullSafe(platform)
    kept = contractors.where(~hit)
    removed = contractors.agg(F.count_if(hit).alias("removed")).select(F.lit(platform).alias("platform"), "removed")
    return kept, removed
