"""Mixing sources to target weights.

Every document gets a random key from a hash.  Within its source it has a
place in key order, and the words before it there are a distributed prefix
sum: keys are uniform, so cutting their value range evenly gives even slices,
each slice is summed by one task, and only the slice totals are accumulated.
A source is read in whole epochs and then up to the place where its budget
ends.  Built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import stored, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    The total size is shared by weight.  No target exceeds ``max_epochs``
    times its source; the excess is shared again among the others, which ends
    where every source below its limit gets the same amount per unit of weight.
    That level is the largest one that the sources, taken in order of limit
    per weight, leave for the rest.  There is one row per source here, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    s = sources.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")))
    s = s.withColumn("_limit", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    s = s.withColumn("_level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                     / F.sum("_w").over(rest))
    target = F.least(F.col("_limit"), F.col("_w") * F.max("_level").over(everything))
    return s.withColumn("target", target).drop("_w", "_limit", "_level")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, source, size, source_size, target, copies, cut_words, taken.

    ``size`` counts words.  ``copies`` is how often the mix takes the whole
    document, ``cut_words`` how many of its first words it takes once more:
    that is above 0 only for the document at which its source's budget ends.
    ``taken`` is the words of both.  ``weights`` repeat over the sources in
    code-point order, the null source last.  Null texts have size 0; a source
    without words gets target 0 and no copies.  The result depends on ids,
    texts and ``seed`` alone.
    """
    size = F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
    rows = rows.withColumn("_key", F.xxhash64(F.lit(seed), "_id", "size"))
    # A text key that is never null lets sources meet in plain equality joins.
    rows = stored(rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "mix-sizes")
    totals = rows.groupBy("_source", "source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.col("_docs") / F.sum("_docs").over(Window.partitionBy(F.lit(1)))
    targets = stored(source_targets(totals.withColumn("_slices", F.ceil(share * slices)), weights, max_epochs)
                     .drop("source", "_docs"), "mix-targets")

    at = F.floor((F.col("_key") / F.lit(2.0 ** 64) + 0.5) * F.col("_slices"))
    placed = rows.join(targets, "_source").withColumn("_slice", F.least(at, F.col("_slices") - 1))
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_source", "_slice").agg(F.sum("size").alias("_sum"))
               .select("_source", "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    inside = (Window.partitionBy("_source", "_slice").orderBy("_key", "_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    ordered = placed.join(offsets, ["_source", "_slice"]).withColumn(
        "_before", F.col("_offset") + F.coalesce(F.sum("size").over(inside), F.lit(0)))

    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    room = F.floor(F.col("target") - epochs * F.col("source_size")) - F.col("_before")
    part = F.when(room < F.col("size"), F.greatest(room, F.lit(0))).otherwise(0)
    copies = epochs + ((room >= F.col("size")) & (room > 0)).cast("long")
    return ordered.select(F.col("_id").alias(id_col), "source", "size", "source_size", "target", copies.cast("int").alias("copies"),
                          part.cast("long").alias("cut_words"), (copies * F.col("size") + part).cast("long").alias("taken"))


def first_words(text, n):
    """The text up to the end of its ``n``-th word."""
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, the cut ones with their first words only.

    Rows that share an id and a size share what the mix takes of them evenly.
    """
    share = lambda c: F.round(F.sum(c) / F.count(F.lit(1))).cast("int")
    plan = (mix.groupBy(F.col(id_col).alias("_id"), F.col("size").alias("_size"))
            .agg(share("copies").alias("_copies"), share("cut_words").alias("_cut")).where("_copies > 0 or _cut > 0"))
    size = F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long")
    taken = docs.withColumn("_words", size).join(plan, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_size")))
    whole = F.array_repeat(F.lit(0), F.col("_copies"))
    parts = F.when(F.col("_cut") > 0, F.array_append(whole, F.col("_cut"))).otherwise(whole)
    text = F.when(F.col("_part") > 0, first_words(F.col(text_col), F.col("_part"))).otherwise(F.col(text_col))
    return taken.withColumn("_part", F.explode(parts)).select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
