"""Linking similar items that share buckets, without listing all pairs of a bucket.

In every round each bucket names one leader, the member that shares the most
buckets with others, and only leader-member pairs are verified.  Members
already connected need no further test with each other, so a bucket is done
when its members form one component.  When few pairs are left between members
of different components, all of them are verified: no link between components
is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import passing_results, stored

TASK_LINKS = 500_000  # that one task follows


def components(links: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """(id, label) for every item in ``links`` (a, b) or ``labels``: the smallest id it is connected to.

    ``labels`` may hold the components of earlier links; every label must be
    a member's id.  Few links are followed in few tasks, and up to
    ``TASK_LINKS`` in one, without any shuffle.
    """
    edges = links.select("a", "b").union(links.select("b", "a"))
    if labels is not None:
        back = labels.where("id != label")
        edges = edges.union(back.select("id", "label")).union(back.select("label", "id"))
    edges = stored(edges.distinct(), "links")
    tasks = edges.count() // TASK_LINKS + 1
    edges = edges.coalesce(tasks)
    now = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("label")), "labels", lasts=True).coalesce(tasks)
    while True:
        near = (edges.join(now, edges["b"] == now["id"]).groupBy("a").agg(F.min("label").alias("near")))
        best = now.join(near, now["id"] == near["a"]).select("id", "label", F.least("label", "near").alias("best"))
        # The label of a label lies in the same component: following it halves long chains.
        far = now.select(F.col("id").alias("best"), F.col("label").alias("far"))
        after = stored(best.join(far, "best", "left").select("id", F.col("label").alias("old"), F.least("best", "far").alias("label")), "labels", lasts=True)
        now = after.select("id", "label").coalesce(tasks)
        if after.where("old != label").isEmpty():
            return now


def pairs_apart(state: DataFrame) -> DataFrame:
    """Pairs (a, b) of rows of a bucket that lie in different parts."""
    own = [c for c in state.columns if c not in ("bucket", "id", "part", "weight", "largest", "first", "all")]
    side = lambda s: state.select("bucket", F.col("id").alias(s), F.col("part").alias(f"part_{s}"), *[F.col(c).alias(f"{c}_{s}") for c in own])
    return side("a").join(side("b"), "bucket").where("part_a != part_b and a < b")


def link_buckets(members: DataFrame, contents: Callable[[DataFrame], DataFrame],
                 verify: Callable[[DataFrame, DataFrame], DataFrame], rounds: int = 3,
                 rest: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Verified links (a, b) and the components (id, label) of the distinct ``members`` (bucket, id).

    ``contents`` gets the ids that share a bucket and returns what ``verify``
    needs to compare them; ``verify`` gets that and pairs (a, b), and keeps the similar ones.
    ``rest`` may pick the last pairs itself from those contents and (bucket, id, part, all),
    where rows of equal part are connected and ``all`` counts the bucket's members.
    The components are those of all similar pairs that share a bucket; items
    without a link are not listed, and with no shared bucket there are none.
    """
    size = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(members.join(size, "bucket"), "buckets")
    weight = stored(shared.groupBy("id").agg(F.sum("n").alias("weight")), "bucket-items")
    known = contents(weight.select("id"))
    open_ = stored(shared.drop("n").join(weight, "id"), "buckets")
    links, labels = None, None
    for step in range(rounds + 1):
        with passing_results(members.sparkSession):
            state = open_ if labels is None else open_.join(labels, "id", "left")
            state = state.withColumn("part", F.col("id") if labels is None else F.coalesce("label", "id"))
            parts = state.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("weight", "id")).alias("top"))
            # The next leader comes from outside the largest component: those inside it are connected.
            buckets = parts.groupBy("bucket").agg(
                F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("inside"), F.count(F.lit(1)).alias("parts"),
                F.max_by("part", F.struct("n", "part")).alias("largest"), F.max("top").alias("first"))
            buckets = stored(buckets.where("parts > 1"), "bucket-parts")
            left = buckets.agg(F.sum((F.col("all") * F.col("all") - F.col("inside")) / 2).alias("pairs"), F.sum("all").alias("rows")).first()
            if not left["pairs"]:
                break
            state = stored(state.join(buckets.select("bucket", "largest", "first", "all"), "bucket"), "bucket-members")
            last = step == rounds or left["pairs"] <= 2 * left["rows"]
            if last:
                pairs = rest(known, state) if rest else pairs_apart(state)
            else:
                if step:
                    outside = state.where("part != largest").groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("lead"))
                else:
                    outside = buckets.select("bucket", F.col("first").alias("lead"))
                led = stored(outside.select("bucket", F.col("lead.id").alias("a")), "leaders")
                pairs = state.select("bucket", F.col("id").alias("b"), "part").join(led, "bucket").where("a != b")
                # A leader has met its whole bucket and leaves it.
                open_ = stored(state.select("bucket", "id", "weight").join(
                    led.withColumnRenamed("a", "id"), ["bucket", "id"], "left_anti"), "buckets", lasts=True)
            pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            found = stored(verify(known, stored(pairs, "pairs")).select("a", "b"), "links", lasts=True)
            links = found if links is None else links.union(found)
            labels = components(found, labels)
            if last:
                break
    return links, labels
