"""Dashboard figures: KPI rows, breakdowns and newest-first lists.

Every KPI row is one conditional aggregate per table (a single scan with
partial aggregation before the shuffle), and the single-row results are
joined together.  Breakdowns group on low-cardinality columns, so their
results are bounded by the number of distinct values and can be numbered
with a global window.  Lists end in a top-k with a unique tie-breaker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.ranking import global_rank, small_rank, top_k
from leadflow.functions.text import has_text


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; null counts as false and no rows give 0."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def round_mean_1(values: Column) -> Column:
    """Mean of non-null integers rounded half away from zero to one decimal.

    Uses exact integer arithmetic on the sum and count, so the rounding is
    that of the exact mean, not of its binary approximation.
    """
    return round_ratio_1(F.sum(values.cast("long")), F.count(values))


def round_ratio_1(total: Column, n: Column) -> Column:
    """``total / n`` of integers rounded half away from zero to one decimal; null when ``n`` is 0."""
    q = F.floor((F.abs(total) * 20 + n) / (n * 2))
    return F.when(n > 0, F.signum(total) * q / F.lit(10.0)).cast("double")


def share_pct(count: Column, total: Column) -> Column:
    """count / total * 100 in binary floating point, rounded with halves up."""
    return F.floor(count.cast("double") / total * 100 + 0.5).cast("long")


def _contractor_figures(c: DataFrame) -> DataFrame:
    return c.agg(
        F.count(F.lit(1)).alias("contractors"),
        count_where(F.col("lead_score") >= 7).alias("high_quality"),
        count_where(F.col("lead_score") >= 9).alias("score_9_plus"),
        count_where(F.col("reply_status") == "replied").alias("replied"),
        count_where(F.col("reply_status") == "interested").alias("interested"),
        count_where(F.col("registration_status") == "registered").alias("registered"),
        count_where(F.col("licence_mentioned")).alias("licensed"),
        count_where(F.col("contact_status") == "new").alias("new_contractors"),
        round_mean_1(F.col("lead_score")).alias("avg_score"),
    )


def _message_figures(o: DataFrame) -> DataFrame:
    st = F.col("delivery_status")
    return o.agg(
        count_where(st == "queued").alias("queued"),
        count_where(st == "sent").alias("sent"),
        count_where(st == "failed").alias("failed"),
    )


def _customer_figures(u: DataFrame) -> DataFrame:
    return u.agg(
        F.count(F.lit(1)).alias("customers"),
        count_where(F.col("contact_status") == "new").alias("new_customers"),
    )


def _source_figures(sources: DataFrame) -> DataFrame:
    return sources.agg(count_where(F.col("status") == "active").alias("active_sources"))


def overview_kpis(c: DataFrame, u: DataFrame, o: DataFrame, sources: DataFrame) -> DataFrame:
    """Home-page KPI row."""
    row = (_contractor_figures(c).crossJoin(_customer_figures(u)).crossJoin(_message_figures(o))
           .crossJoin(_source_figures(sources)))
    return row.select("contractors", "customers", "queued", "sent", "high_quality", "replied",
                      "new_contractors", "new_customers", "active_sources", "avg_score")


def report_summary(c: DataFrame, u: DataFrame, o: DataFrame) -> DataFrame:
    """Report-page summary row."""
    row = _contractor_figures(c).crossJoin(_customer_figures(u)).crossJoin(_message_figures(o))
    return row.select(F.col("contractors").alias("total_contractors"),
                      F.col("customers").alias("total_customers"),
                      "queued", "sent", "failed", "replied", "interested", "registered", "avg_score",
                      "licensed")


def live_counts(c: DataFrame, u: DataFrame, o: DataFrame) -> DataFrame:
    """The four live dashboard numbers."""
    row = (c.agg(F.count(F.lit(1)).alias("contractors")).crossJoin(_customer_figures(u))
           .crossJoin(_message_figures(o)))
    return row.select("contractors", "customers", "queued", "sent")


def top_tier_kpis(c: DataFrame, u: DataFrame, o: DataFrame, threshold: int = 9) -> DataFrame:
    """Load-test KPI row with a score threshold."""
    cf = c.agg(F.count(F.lit(1)).alias("contractors"),
               count_where(F.col("lead_score") >= threshold).alias("high_quality"),
               round_mean_1(F.col("lead_score")).alias("avg_score"))
    row = cf.crossJoin(_customer_figures(u)).crossJoin(_message_figures(o))
    return row.select("contractors", "customers", "queued", "high_quality", "avg_score")


def segment_counts(c: DataFrame, sources: DataFrame) -> DataFrame:
    """Named contractor segments of the load test, plus active sources."""
    cf = c.agg(
        F.count(F.lit(1)).alias("all_leads"),
        count_where(F.col("source_platform") == "environment_agency").alias("from_register"),
        count_where(F.col("lead_score") >= 9).alias("score_9_plus"),
        count_where(F.lower(F.col("location")).contains("london")).alias("london"),
        count_where(has_text(F.col("phone"))).alias("with_phone"),
    )
    return cf.crossJoin(_source_figures(sources))


def platform_quality(c: DataFrame) -> DataFrame:
    """Per platform: leads, average score and leads with a phone, largest first."""
    g = c.groupBy("source_platform").agg(
        F.count(F.lit(1)).alias("leads"),
        round_mean_1(F.col("lead_score")).alias("avg_score"),
        count_where(has_text(F.col("phone"))).alias("with_phone"),
    )
    g = small_rank(g, [F.col("leads").desc(), F.col("source_platform").asc_nulls_first()], "position")
    return g.select("position", "source_platform", "leads", "avg_score", "with_phone")


def _counts_by(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def contact_status_counts(c: DataFrame) -> DataFrame:
    g = small_rank(_counts_by(c, "contact_status"),
                   [F.col("count").desc(), F.col("contact_status").asc_nulls_first()], "position")
    return g.select("position", "contact_status", "count")


def reply_status_counts(c: DataFrame) -> DataFrame:
    return _counts_by(c, "reply_status").select("reply_status", "count")


def delivery_status_counts(o: DataFrame) -> DataFrame:
    return _counts_by(o, "delivery_status").select("delivery_status", "count")


def platform_counts(c: DataFrame) -> DataFrame:
    """Count per platform, largest first, with a grand total row last.

    ``rollup`` computes the groups and the total in one aggregation.
    """
    g = c.rollup("source_platform").agg(F.count(F.lit(1)).alias("count"),
                                        F.grouping("source_platform").alias("_g"))
    g = g.withColumn("is_total", F.col("_g") == 1)
    g = small_rank(g, [F.col("_g").asc(), F.col("count").desc(), F.col("source_platform").asc_nulls_first()],
                   "position")
    return g.select("position", "source_platform", "count", "is_total")


def score_distribution(c: DataFrame) -> DataFrame:
    """Count per score, unscored first then descending, with whole-percent share."""
    g = _counts_by(c, "lead_score")
    total = F.sum("count").over(Window.partitionBy())
    g = g.withColumn("pct", share_pct(F.col("count"), total))
    g = small_rank(g, [F.col("lead_score").desc_nulls_first()], "position")
    return g.select("position", "lead_score", "count", "pct")


def top_locations(c: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest raw locations with their share of all contractors."""
    total = c.agg(F.count(F.lit(1)).alias("_total"))
    g = _counts_by(c, "location")
    g = top_k(g, [F.col("count").desc(), F.col("location").asc_nulls_first()], k, "position")
    g = g.crossJoin(total)
    label = F.when(F.coalesce(F.col("location"), F.lit("")) == "", F.lit("Unknown")).otherwise(F.col("location"))
    return g.select("position", "location", label.alias("label"), "count",
                    share_pct(F.col("count"), F.col("_total")).alias("pct"))


def full_report(c: DataFrame, u: DataFrame, o: DataFrame) -> DataFrame:
    """The report page as one table of sections from one snapshot."""
    summary = report_summary(c, u, o)
    cols = summary.columns
    stacked = summary.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("grp"), F.col(n).cast("double").alias("value")) for n in cols
    ])).alias("kv")).select(F.lit("summary").alias("section"), "kv.grp", "kv.value",
                            F.lit(None).cast("long").alias("pct"), F.lit(None).cast("int").alias("position"))
    score = score_distribution(c).select(F.lit("score").alias("section"), F.col("lead_score").cast("string").alias("grp"),
                                         F.col("count").cast("double").alias("value"), "pct", "position")
    loc = top_locations(c).select(F.lit("location").alias("section"), F.col("location").alias("grp"),
                                  F.col("count").cast("double").alias("value"), "pct", "position")
    status = contact_status_counts(c).select(F.lit("contact_status").alias("section"),
                                             F.col("contact_status").alias("grp"),
                                             F.col("count").cast("double").alias("value"),
                                             F.lit(None).cast("long").alias("pct"), "position")
    plat = platform_counts(c).filter(~F.col("is_total")).select(
        F.lit("platform").alias("section"), F.col("source_platform").alias("grp"),
        F.col("count").cast("double").alias("value"), F.lit(None).cast("long").alias("pct"), "position")
    reply = reply_status_counts(c).select(F.lit("reply").alias("section"), F.col("reply_status").alias("grp"),
                                          F.col("count").cast("double").alias("value"),
                                          F.lit(None).cast("long").alias("pct"),
                                          F.lit(None).cast("int").alias("position"))
    return stacked.unionByName(score).unionByName(loc).unionByName(status).unionByName(plat).unionByName(reply)


def recent_contractors(c: DataFrame, k: int = 5) -> DataFrame:
    r = top_k(c.select("id", "company_name", "location", "lead_score", "contact_status", "created_at"),
              [F.col("created_at").desc_nulls_last(), F.col("id").asc()], k)
    return r.select("rank", "id", "company_name", "location", "lead_score", "contact_status", "created_at")


def recent_customers(u: DataFrame, k: int = 5) -> DataFrame:
    r = top_k(u.select("id", "post_title", "location", "urgency", "contact_status", "created_at"),
              [F.col("created_at").desc_nulls_last(), F.col("id").asc()], k)
    return r.select("rank", "id", "post_title", "location", "urgency", "contact_status", "created_at")


def top_by_score(c: DataFrame, k: int = 50) -> DataFrame:
    """Highest scores first, unscored leading as the source database orders them."""
    r = top_k(c.select("id", "lead_score"), [F.col("lead_score").desc_nulls_first(), F.col("id").asc()], k)
    return r.select("rank", "id", "lead_score")


def recent_suppressions(dnc: DataFrame, k: int = 100) -> DataFrame:
    r = top_k(dnc, [F.col("date_added").desc_nulls_last(), F.col("id").asc()], k)
    return r.select("rank", "id", "phone", "email", "name", "reason", "date_added", "source")


def outreach_candidates(c: DataFrame) -> DataFrame:
    """Every new contractor, best score first with unscored ones leading."""
    new = c.filter(F.col("contact_status") == "new").select(
        "id", "company_name", "location", "source_url", "lead_score")
    r = global_rank(new, [F.col("lead_score").desc_nulls_first(), F.col("id").asc()])
    return r.select("rank", "id", "company_name", "location", "source_url", "lead_score")


def platform_monthly_intake(c: DataFrame, u: DataFrame) -> DataFrame:
    """Leads added per table, platform and month, with how reachable and
    how far worked they are."""
    def per(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(F.lit(name).alias("lead_table"), "source_platform",
                             F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
            F.count(F.lit(1)).alias("leads"),
            count_where(has_text(F.col("phone")) | has_text(F.col("email"))).alias("reachable"),
            count_where(F.col("lead_score").isNotNull()).alias("scored"),
            round_mean_1(F.col("lead_score")).alias("avg_score"),
            count_where(F.col("contact_status") != "new").alias("worked"))
    return per(c, "contractor_leads").unionByName(per(u, "customer_leads"))
