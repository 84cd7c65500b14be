"""Change-feed jobs: current status per row, rebuilt from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_status(changes: DataFrame) -> DataFrame:
    """Each row's current status: the change with the latest (changed_at,
    change_id) decides whatever its arrival order; redelivered copies of a
    change count once."""
    agg = changes.groupBy("lead_table", "row_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", "new_status")).alias("_last"),
        F.count_distinct("change_id").alias("changes"))
    deleted = F.col("_last.op") == "delete"
    return agg.select("lead_table", "row_id", F.when(deleted, F.lit(None).cast("string"))
                      .otherwise(F.col("_last.new_status")).alias("status"), deleted.alias("deleted"),
                      F.col("_last.changed_at").alias("last_changed_at"), "changes")
