"""Duplicate contractors: connected components over shared match keys.

Two contractors are linked when they share a phone, e-mail, or name plus
locality key.  Keys shared by implausibly many rows (a site placeholder
number, a default town) would join unrelated leads and make one giant hot
group, so they are ignored above a threshold.  Components are found by
min-label propagation through the keys plus one pointer jump (each label
takes its label's label): each iteration is two aggregations and three joins,
the labels are stored and read back, which keeps every plan small, and the loop
stops when no label changes (or fails after ``max_iterations``).  Tables are joined
by shuffling both sides, so none is collected in the driver; each iteration brings
back a single yes-or-no answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.keys import email_key, name_key, phone_key
from leadflow.functions.timeutil import DEFAULT_AS_OF, ts_ntz
from leadflow.session import store_table


class GroupsDidNotSettle(RuntimeError):
    pass


def match_keys(c: DataFrame, max_share: int = 50) -> DataFrame:
    """(id, key) pairs of usable keys: non-null and shared by two to ``max_share`` rows.

    An empty location is a locality like any other; only a missing one is none.
    """
    locality = F.lower(F.trim(F.substring_index(F.col("location"), ",", 1)))
    nk = name_key(F.col("company_name"))
    keys = F.array(
        F.when(phone_key(F.col("phone")).isNotNull(), F.concat(F.lit("phone:"), phone_key(F.col("phone")))),
        F.when(email_key(F.col("email")).isNotNull(), F.concat(F.lit("email:"), email_key(F.col("email")))),
        F.when(nk.isNotNull() & locality.isNotNull(), F.concat(F.lit("name:"), nk, F.lit("|"), locality)))
    pairs = store_table(c.select("id", F.explode(F.array_compact(keys)).alias("key")).distinct(), "match-keys")
    usable = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n").between(2, max_share)).select("key")
    return pairs.join(usable.hint("merge"), "key", "left_semi").select("id", "key")


def components(pairs: DataFrame, max_iterations: int = 100) -> DataFrame:
    """(id, label): the smallest id reachable through shared keys."""
    pairs = store_table(pairs, "shared-keys")
    labels = store_table(pairs.select("id").distinct().withColumn("label", F.col("id")), "group-labels")
    for _ in range(max_iterations):
        key_min = pairs.join(labels.hint("merge"), "id").groupBy("key").agg(F.min("label").alias("_kmin"))
        cand = pairs.join(key_min.hint("merge"), "key").groupBy("id").agg(F.min("_kmin").alias("_cand"))
        hop = labels.join(cand.hint("merge"), "id", "left").select(
            "id", "label", F.least(F.col("label"), F.coalesce(F.col("_cand"), F.col("label"))).alias("_hop"))
        # The label of a label lies in the same component, so following it
        # is safe and halves the remaining chain length each iteration.
        via = labels.select(F.col("id").alias("_hop"), F.col("label").alias("_via"))
        best = F.least(F.col("_hop"), F.coalesce(F.col("_via"), F.col("_hop")))
        nxt = store_table(hop.join(via.hint("merge"), "_hop", "left").select(
            "id", best.alias("label"), (best != F.col("label")).alias("_changed")), "group-labels")
        labels = nxt.select("id", "label")
        if nxt.where("_changed").isEmpty():
            return labels
    raise GroupsDidNotSettle(f"duplicate groups still changing after {max_iterations} iterations")


def duplicate_groups(c: DataFrame, max_share: int = 50, max_iterations: int = 100) -> DataFrame:
    """Members of groups of two or more: survivor is the smallest (created_at, id)."""
    labels = components(match_keys(c, max_share), max_iterations)
    members = c.select("id", "created_at", "contact_status").join(labels.hint("merge"), "id")
    groups = members.groupBy("label").agg(F.count(F.lit(1)).alias("_size"),
                                          F.min(F.struct("created_at", "id")).alias("_first"))
    groups = groups.where(F.col("_size") >= 2).select("label", F.col("_first.id").alias("group_id"))
    out = members.join(groups.hint("merge"), "label")
    survivor = F.col("id") == F.col("group_id")
    status = F.when(~survivor & (F.col("contact_status") == "new"), F.lit("invalid")).otherwise(F.col("contact_status"))
    return out.select("id", "group_id", survivor.alias("survivor"), status.alias("new_status"))


def invalidate_duplicates(c: DataFrame, groups: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The contractor table with the group statuses applied; nothing is deleted.

    A contractor whose status changes is stamped as updated at ``as_of``.
    """
    j = c.join(groups.select("id", "new_status").hint("merge"), "id", "left")
    changed = F.col("new_status").isNotNull() & ~F.col("new_status").eqNullSafe(F.col("contact_status"))
    new = {"contact_status": F.col("new_status"), "updated_at": ts_ntz(as_of)}
    return j.select(*[F.when(changed, new[n]).otherwise(F.col(n)).alias(n) if n in new else F.col(n) for n in c.columns])
