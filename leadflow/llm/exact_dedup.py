"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths and their beginnings are equal, so
rows are first counted by byte length and by a hash of the first characters.
Both come from one scan, and only those small counts are shuffled.  The whole
text is hashed only for rows whose length and beginning occur more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import stored, text_or_empty


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 256, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Of equal texts the row with the largest id stays.  A null text equals the
    empty text.  Rows repeated with the same id and text form a group whose
    rows are all marked kept.  A null id ranks below every other id.  An empty
    table gives an empty result.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), *[F.col(c).alias(f"_c_{c}") for c in carry])
    rows = (rows.withColumn("_bytes", F.octet_length("_text"))
            .withColumn("_head", F.xxhash64(F.substring("_text", 1, prefix_chars))))
    suspects = stored(rows.groupBy("_bytes", "_head").agg(F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1").select("_bytes", "_head", F.lit(True).alias("_suspect")), "exact-suspects")
    hashed = rows.join(suspects, ["_bytes", "_head"], "left").withColumn(
        "_digest", F.when(F.col("_suspect"), F.sha2("_text", 256)))
    groups = stored(hashed.where("_digest is not null").groupBy(F.col("_digest").alias("_key"))
                    .agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
                    .where("_size > 1"), "exact-groups")
    # Rows without a digest get a key of their own, so they spread over all tasks in a shuffled join.
    keyed = hashed.withColumn("_key", F.coalesce("_digest", F.hex(F.xxhash64("_id", "_bytes", "_head"))))
    out = keyed.drop("_text").join(groups, "_key", "left")
    keep = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return out.select(F.col("_id").alias(id_col), keep.alias("keep_id"),
                      F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                      F.col("_id").eqNullSafe(keep).alias("kept"), *[F.col(f"_c_{c}").alias(c) for c in carry])
