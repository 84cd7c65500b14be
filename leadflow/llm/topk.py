"""Exact top-k inner-product search by pivot tables.

Every vector's distances to a few dozen pivots are computed once.  By the
triangle inequality the largest difference between two vectors' distances to
a pivot is a lower bound of their own distance, which with their lengths
gives an upper bound of their inner product.  Rows near the same pivots form a
group with one bound for each query.  A query passes over groups whose bound
does not reach its k-th best score, so the result is exact; the others are
scored by one matrix product for all queries that need them.

Queries and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import stored

GROUP = 256  # rows near the same pivots that are scored together


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; missing components are 0."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Each next pivot is the sample vector farthest from those chosen."""
    chosen = [0]
    near = np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        near = np.minimum(near, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        chosen.append(int(near.argmax()))
    return sample[chosen]


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` rows of one block for each query of one block."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "asked": [], "vec_id": [], "score": []}, dtype="int64")
    width = max(queries["vector"].map(len).max(), rows["vector"].map(len).max())
    rows = rows.sort_values("id")
    q, x, own, ids = matrix(queries["vector"], width), matrix(rows["vector"], width), queries["id"].to_numpy(), rows["id"].to_numpy()
    dq, dx = np.stack(queries["pivots"]), np.stack(rows["pivots"])
    qq, xx = (q * q).sum(1), (x * x).sum(1)
    # Sums of products below 2**53 are exact as doubles; beyond that whole numbers are multiplied.
    if np.sqrt(qq.max() * xx.max()) >= 2 ** 52:
        q, x = q.astype(np.int64), x.astype(np.int64)
    groups = np.array_split(np.argsort(dx.argmin(1), kind="stable"), -(-len(x) // GROUP))
    bounds = []
    for group in groups:
        # No row of the group is nearer to a query than this.
        apart = np.maximum(dx[group].min(0) - dq, dq - dx[group].max(0)).max(1).clip(0)
        longest = xx[group].max()
        bounds.append((qq + longest - apart * apart) / 2 + 1e-6 * (qq + longest) + 1e-6)  # rounding of the stored distances
    least = np.full(len(q), -np.inf)  # the k-th best score so far
    by, at, best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    for n in np.argsort([-bound.mean() for bound in bounds]):
        asked = np.flatnonzero(bounds[n] >= least)
        group = np.sort(groups[n])
        scores = q[asked] @ x[group].T
        other = own[asked, None] != ids[group]
        scores[~other] = np.iinfo(np.int64).min
        enough = least[asked]
        if len(group) > k:
            enough = np.maximum(enough, np.partition(scores, len(group) - k, axis=1)[:, len(group) - k])
        i, j = np.nonzero((scores >= enough[:, None]) & other)
        by, at, best = np.r_[by, asked[i]], np.r_[at, group[j]], np.r_[best, scores[i, j].astype(np.int64)]
        order = np.lexsort((at, -best, by))
        by, at, best = by[order], at[order], best[order]
        rank = np.arange(len(by)) - np.searchsorted(by, by)
        least[by[rank == k - 1]] = best[rank == k - 1]
        by, at, best = by[rank < k], at[rank < k], best[rank < k]
    return pd.DataFrame({"query_id": own[by], "asked": queries["asked"].to_numpy()[by], "vec_id": ids[at], "score": best})


def top_k(vectors: DataFrame, is_query, k: int = 20, n_pivots: int = 24, block_rows: int = 2048,
          id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows with the largest inner product for each query.

    ``vectors`` holds whole-number vectors and ``is_query`` says which rows are
    queries; every row but the query's own is a candidate.  Ties go to the
    smaller id.  Rows with a null id, a null vector or a null component take
    no part, and components a shorter vector lacks count as 0.  Equal query
    rows count as one; rows of one id with different vectors are searched each,
    and a repeated candidate is found once per row.  Pivots come from at most 512 rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"),
                          is_query.alias("query")).where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(512).toPandas()["vector"]
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = int(sample.map(len).max())
    pivots = spark.sparkContext.broadcast(choose_pivots(matrix(sample, width), n_pivots))

    @F.pandas_udf("array<double>")
    def distances(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            size = max([pivots.value.shape[1], *map(len, batch)])
            p = np.pad(pivots.value, ((0, 0), (0, size - pivots.value.shape[1])))
            x = matrix(batch, size)
            yield pd.Series([*np.stack([np.linalg.norm(x - one, axis=1) for one in p], axis=1)])

    table = stored(rows.withColumn("pivots", distances("vector")), "pivot-table")
    counts = table.agg(F.count(F.lit(1)).alias("rows"), F.count_if("query").alias("queries")).first()
    row_blocks, query_blocks = -(-counts["rows"] // block_rows), max(1, -(-counts["queries"] // block_rows))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = table.where("query").withColumn("asked", F.xxhash64("vector")).dropDuplicates(["id", "asked"]).withColumn("q", block(query_blocks)).withColumn("r", each(row_blocks))
    offered = table.withColumn("r", block(row_blocks)).withColumn("q", each(query_blocks))
    found = asked.drop("query").groupBy("q", "r").cogroup(offered.drop("query").groupBy("q", "r")).applyInPandas(
        lambda a, b: search_block(a, b, k), "query_id long, asked long, vec_id long, score long")
    best = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
