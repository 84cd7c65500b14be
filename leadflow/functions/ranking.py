"""Ordering helpers.

``small_rank`` numbers a result that is bounded by construction (a handful
of groups, or rows kept by a top-k limit).  ``global_rank`` numbers an
unbounded DataFrame without moving it into one task: rows are range
partitioned on the order keys, numbered inside each partition, and shifted
by the row counts of the partitions before them.  The partitioned rows are
checkpointed first, so the partition a row falls in cannot change between
the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import cut_lineage


def small_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows of a bounded result from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so only ``k`` rows ever meet in one place.
    """
    return small_rank(df.orderBy(*order).limit(k), order, name)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row of ``df`` from 1 in ``order`` (order must be total)."""
    return rank_within(df, [], order, name, partitions)


def rank_within(df: DataFrame, groups: list[str], order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number the rows of each group from 1 in ``order`` (see ``running_sum_within``)."""
    return running_sum_within(df, groups, order, F.lit(1), name).withColumn(name, F.col(name).cast("int"))


def running_sum_within(df: DataFrame, groups: list[str], order: list[Column], value: Column, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Running total of ``value`` within each group in ``order``, skew-safely.

    Rows are range partitioned on the group columns followed by the order,
    so one very large group is split over many tasks instead of landing in
    one.  Each task sums its slice, and the totals of earlier slices of the
    same group are added on.
    """
    parted = in_slices(df, groups, order, partitions).withColumn("_v", value)
    upto = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = parted.withColumn("_local", F.sum("_v").over(upto))
    sizes = parted.groupBy("_part", *groups).agg(F.sum("_v").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only a group that began in an earlier slice has an offset: one per slice at most.
    offsets = sizes.withColumn("_offset", F.sum("_n").over(before)).where("_offset != 0").select(
        F.col("_part").alias("_p2"), F.struct(F.lit(0), *groups).alias("_of"), "_offset")
    own = F.struct(F.lit(0), *groups)
    ranked = local.join(F.broadcast(offsets), (F.col("_part") == F.col("_p2")) & own.eqNullSafe(F.col("_of")), "left")
    return ranked.withColumn(name, F.coalesce("_offset", F.lit(0)) + F.col("_local")).drop("_part", "_local", "_offset", "_v", "_p2", "_of")


def in_slices(df: DataFrame, groups: list[str], order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` range partitioned on the group columns, then the order, with each row's slice in ``_part``.

    The result is checkpointed, so a row stays in its slice.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    return cut_lineage(df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()))


def neighbour_within(sliced: DataFrame, groups: list[str], order: list[str], cols: list[str], name: str,
                     ahead: bool = False) -> DataFrame:
    """Add struct ``name``: ``cols`` of the row before (``ahead``: after) in the same group, null at the end.

    ``sliced`` comes from ``in_slices`` with the same groups and ``order``
    ascending, and may have been filtered since.  A group may span slices: the
    neighbour of a slice's outermost row is the row next to it in the slice
    beside it, so one row per slice is all that tasks exchange.
    """
    toward = [F.col(c).desc() if ahead else F.col(c).asc() for c in order]
    near = F.lag(F.struct(*cols)).over(Window.partitionBy("_part", *groups).orderBy(*toward))
    pick = F.min_by if ahead else F.max_by
    outermost = sliced.groupBy("_part").agg(pick(F.struct(F.struct(*groups).alias("group"), F.struct(*cols).alias("value")),
                                                 F.struct(*groups, *order)).alias("_edge"))
    beside = Window.orderBy(F.col("_part").desc() if ahead else F.col("_part").asc())
    carried = outermost.select("_part", F.lag("_edge").over(beside).alias("_edge"))
    return (sliced.withColumn(name, near).join(F.broadcast(carried), "_part", "left")
            .withColumn(name, F.coalesce(name, F.when(F.col("_edge.group").eqNullSafe(F.struct(*groups)), F.col("_edge.value")))).drop("_edge"))
