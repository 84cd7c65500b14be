"""Ranked word search over documents with a length-stratified index.

A document's score depends on its length only through a small whole number,
the normaliser m.  Documents of equal m form a stratum: in it, a word's weight
follows from its count alone and is worked out once per count.  A stratum's
highest counts give the best score any of its documents can reach, so a query
visits strata from the best bound down and stops where no bound reaches its
k-th best score.  Results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import stored

# Letters, digits and everything beyond ASCII belong to words; all else separates them.  Only A-Z change case.
WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(128)).lower() + bytes(range(128, 256))
BLOCK_WORDS = 100_000


def words(text: str | None) -> list[bytes]:
    """The words of a text in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def count_asked_words(docs: DataFrame, asked: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, words, counts): every document with words, its length, and how often it has each asked word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words(text.as_py())
                if found:
                    hits = Counter(filter(asked.__contains__, found))
                    rows.append((key, len(found), [asked[w] for w in hits], list(hits.values())))
            columns = zip(*rows) if rows else ([], [], [], [])
            types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "n", "words", "counts"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(count, "id long, n long, words array<int>, counts array<long>")


class Queries:
    """A block of queries: per query the numbers of its words, and every word's weight."""

    def __init__(self, ids: list, terms: list[list[int]], weights: np.ndarray):
        self.ids, self.terms, self.weights = ids, [np.array(t, np.int64) for t in terms], weights
        self.flat = np.concatenate(self.terms) if terms else np.empty(0, np.int64)
        self.starts = np.cumsum([0] + [len(t) for t in self.terms])[:-1]


def impact(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """A word's share of the score by its count, in whole numbers."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * m)


class Stratum:
    """Documents of equal m: each asked word's postings, highest counts first."""

    def __init__(self, m: int, docs: np.ndarray, word: np.ndarray, doc: np.ndarray, count: np.ndarray):
        order = np.lexsort((-count, word))
        self.docs, self.doc = docs, doc[order]
        self.words, self.first = np.unique(word[order], return_index=True)
        self.last = np.append(self.first[1:], len(word))
        counts, which = np.unique(count[order], return_inverse=True)
        self.impacts = impact(counts, np.int64(m))[which]

    def bounds(self, queries: Queries) -> np.ndarray:
        """No document of the stratum scores higher than this, per query."""
        best = np.zeros(len(queries.weights), np.int64)
        best[self.words] = queries.weights[self.words] * self.impacts[self.first]
        return np.add.reduceat(best[queries.flat], queries.starts)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.docs), np.int64)
        at = np.searchsorted(self.words, terms)
        for term, i in zip(terms, at):
            if i < len(self.words) and self.words[i] == term:
                part = slice(self.first[i], self.last[i])
                np.add.at(total, self.doc[part], weights[term] * self.impacts[part])
        return total


def strata_of(rows: pd.DataFrame) -> list[Stratum]:
    """The strata of a batch of documents."""
    out = []
    for m, part in rows.groupby("m", sort=True):
        sizes = part["words"].map(len).to_numpy()
        if sizes.sum():
            out.append(Stratum(m, part["id"].to_numpy(), np.concatenate(part["words"].to_list()).astype(np.int64),
                               np.repeat(np.arange(len(part)), sizes), np.concatenate(part["counts"].to_list()).astype(np.int64)))
    return out


def best_of_batches(batches: Iterator[pd.DataFrame], queries: Queries, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best documents of one task for every query."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.ids]
    for batch in batches:
        strata = strata_of(batch)
        if not strata:
            continue
        bounds = np.stack([s.bounds(queries) for s in strata])
        for q, terms in enumerate(queries.terms):
            ids, scores = best[q]
            for s in np.argsort(-bounds[:, q], kind="stable"):
                if bounds[s, q] == 0 or (len(scores) == k and bounds[s, q] < scores[-1]):
                    break
                new = strata[s].scores(terms, queries.weights)
                hit = np.flatnonzero(new > 0 if len(scores) < k else new >= scores[-1])
                ids, scores = np.r_[ids, strata[s].docs[hit]], np.r_[scores, new[hit]]
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
            best[q] = ids, scores
    for query, (ids, scores) in zip(queries.ids, best):
        yield pd.DataFrame({"query_id": query, "doc_id": ids, "score": scores})


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Queries with their distinct words, in blocks of bounded size."""
    block, size = [], 0
    for row in queries.select(id_col, text_col).toLocalIterator():
        terms = sorted(set(words(row[1])))
        if block and size + len(terms) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        if terms:
            block.append((row[0], terms))
            size += len(terms)
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """query_id, rank, doc_id, score: the ``k`` best documents for every query.

    Words count once per query.  Documents that share no word with a query are
    not listed; equal scores go to the smaller id.  Null and wordless texts
    match nothing, a repeated row is listed each time, and texts of any length
    are read whole.  Queries are answered in blocks of 100,000 words, each of
    which reads the documents once.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], "query_id long, doc_id long, score long")
    for block in query_blocks(queries, query_id_col, query_text_col):
        asked = {w: i for i, w in enumerate(sorted({w for _, terms in block for w in terms}))}
        counted = stored(count_asked_words(docs, asked, id_col, text_col), "word-counts")
        n_docs, length = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_docs:
            continue
        holding = dict(counted.select(F.explode("words").alias("w")).groupBy("w").count().toLocalIterator())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(asked))], np.int64)
        sent = spark.sparkContext.broadcast(Queries([q for q, _ in block], [[asked[w] for w in terms] for _, terms in block], weights))
        m = F.expr(f"10 + (90 * n * {n_docs}L) div {length}L")
        strata = counted.where(F.size("words") > 0).withColumn("m", m).repartitionByRange("m", "id").sortWithinPartitions("m")
        out = out.union(strata.mapInPandas(lambda b: best_of_batches(b, sent.value, k), out.schema))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return out.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


RANKED_DOCUMENTS_SQL = r"""
WITH d AS (SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents WHERE text IS NOT NULL),
     n AS (SELECT doc_id, len(terms) AS n, terms FROM d WHERE len(terms) > 0),
     s AS (SELECT count(*) AS big_n, CAST(sum(n) AS BIGINT) AS l FROM n),
     tf AS (SELECT doc_id, n, term, count(*) AS tf FROM (SELECT doc_id, n, unnest(terms) AS term FROM n) GROUP BY ALL),
     q AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
     w AS (SELECT term, CAST(floor(1000 * ln((2.0::DOUBLE * big_n + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, s GROUP BY term, big_n),
     r AS (SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * big_n) // l)))) AS BIGINT) AS score
           FROM q JOIN tf USING (term) JOIN w USING (term), s GROUP BY ALL),
     k AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
           FROM r WHERE score > 0)
SELECT * FROM k WHERE rank <= 10
"""
