"""Near-duplicate documents by consistent weighted sampling.

A document is the set of its five-word shingles, weighted by how often it
holds them and by how rare they are in the corpus.  Improved consistent
weighted sampling draws samples that two documents share with the probability
of their weighted Jaccard similarity.  Samples are joined into bands; documents
sharing a band are compared by their whole weighted shingle sets.

Shingles that fewer than one document in a thousand holds all count as rare,
so only the frequent ones need to be known, and there are at most a thousand
times as many of them as shingles in an average document.  Which ones these are
is decided by their counts over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.bpe import slices
from leadflow.llm.common import stored, text_or_empty
from leadflow.llm.links import link_buckets, pairs_apart

RARE = 1000  # a shingle is frequent if more than one document in so many holds it
SLICE_BYTES = 1 << 19  # of text sampled or compared together; every byte takes a dozen 64-bit numbers
RANGE_BYTES = 1 << 24  # of text whose shingles are summed at once
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


def shingles(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, shingle hash and count, sorted by text.

    Words are runs of letters and digits in lower case.  A text of fewer than
    ``width`` words is one shingle, a text without words has none.
    """
    data = [(t or "").lower().encode() + b"\n" for t in texts]
    flat = np.frombuffer(b"".join(data), np.uint8)
    table = np.zeros(256, bool)
    table[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
    letter = table[flat]
    edge = np.flatnonzero(np.diff(np.r_[False, letter, False].astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    # A word's hash is a difference of prefix sums of byte * base**place, moved to place 0.
    value = mix(np.arange(1, 257, dtype=np.uint64))[flat] * powers(BASE, len(flat))
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)]
    word = mix((total[end] - total[start]) * powers(pow(BASE, -1, 1 << 64), len(flat) + 1)[start])
    text = np.searchsorted(np.cumsum([len(d) for d in data]), start, side="right")
    words = np.bincount(text, minlength=len(texts))
    first = np.r_[0, np.cumsum(words)][:-1]
    count = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), count)
    at = first[owner] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    stop = (first + words)[owner]
    value = np.zeros(len(at), np.uint64)
    for j in range(width):
        here = np.minimum(at + j, len(word) - 1) if len(word) else at
        value = value * np.uint64(BASE) + np.where(at + j < stop, word[here], np.uint64(j))
    value = mix(value)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])][:len(owner)])
    return owner[new], value[new], np.diff(np.r_[new, len(owner)])


class Weights:
    """Shingle weights: count times the logarithm of documents per document holding it."""

    def __init__(self, frequent: tuple[np.ndarray, np.ndarray], documents: int):
        self.keys, self.found, self.documents = *frequent, documents

    def __call__(self, value: np.ndarray, count: np.ndarray) -> np.ndarray:
        rare = max(1.0, self.documents / RARE)
        holding = np.full(len(value), rare)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, value), len(self.keys) - 1)
            holding = np.where(self.keys[at] == value, np.maximum(self.found[at], rare), rare)
        return (count * np.log(1 + self.documents / holding)).astype(np.float32)


def corpus_weights(docs: DataFrame, text_col: str) -> Weights:
    """Count all shingles over all documents and keep the frequent ones.

    The shingles of a slice are packed by ranges of their hash, so that a range
    of the whole corpus is summed at once and few rows are shuffled.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    documents, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = size // RANGE_BYTES + 1
    least = max(1, documents / RARE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, value, _ = shingles(part["text"].to_pylist())
                value, n = np.unique(value, return_counts=True)
                own = ((value >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]][:len(own)])
                ends = np.r_[first[1:], len(own)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(own[first]), pa.array([value[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                    pa.array([n[a:b].astype(np.int32).tobytes() for a, b in zip(first, ends)], pa.binary())], ["range", "shingles", "counts"])

    def total(packed: pa.Table) -> pa.Table:
        value = np.frombuffer(b"".join(packed["shingles"].to_pylist()), np.int64)
        n = np.frombuffer(b"".join(packed["counts"].to_pylist()), np.int32)
        order = np.argsort(value)
        value, n = value[order], n[order]
        first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
        n = np.add.reduceat(n, first, dtype=np.int64)
        return pa.table({"shingle": value[first][n > least], "n": n[n > least]})

    found = stored(texts.mapInArrow(count, "range long, shingles binary, counts binary").groupBy("range")
                   .applyInArrow(total, "shingle long, n long"), "frequent-shingles").toPandas()
    keys = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Weights((keys[order], found["n"].to_numpy(np.float64)[order]), documents)


def samples(owner: np.ndarray, value: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """``n`` consistent weighted samples per text (rows: samples, columns: texts that have shingles).

    Each sample draws, from hashes of the shingle, r and c ~ Gamma(2, 1) and
    b ~ U(0, 1); t = floor(ln w / r + b), and the shingle with the smallest
    ln c - r (t - b + 1) is sampled together with its t.
    """
    random = np.random.default_rng(5)
    size = 1 << 16
    r = random.gamma(2, 1, size).astype(np.float32)
    log_c = np.log(random.gamma(2, 1, size)).astype(np.float32)
    b = random.random(size, np.float32)
    log_w = np.log(weight)
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][:len(owner)])
    out = np.empty((n, len(first)), np.uint64)
    for i in range(n):
        own = value * np.uint64((BASE * (2 * i + 1)) & MASK)
        at = (own >> np.uint64(48)).astype(np.int32)
        ri, bi = r[at], b[at]
        t = np.floor(log_w / ri + bi)
        order = (log_c[at] - ri * (t - bi + 1)).view(np.uint32)
        # Signed floats in an order that unsigned numbers keep.
        order = np.where(order >> 31, ~order, order | np.uint32(1 << 31))
        name = (own ^ (t.astype(np.int64).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) & np.uint64(0xFFFFFFFF)
        out[i] = np.minimum.reduceat(order.astype(np.uint64) << np.uint64(32) | name, first) & np.uint64(0xFFFFFFFF)
    return out


def weighted_shingles(texts: list[str], weigh: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of the distinct shingles of each text, a slice of text at a time."""
    batch, found, done = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())}), [], 0
    for part in slices(batch, "text", SLICE_BYTES):
        owner, value, count = shingles(part["text"].to_pylist())
        found.append((owner + done, value, weigh(value, count).astype(np.float64)))
        done += part.num_rows
    return tuple(np.concatenate(columns) for columns in zip(*found))


def similar_in_block(group: pd.DataFrame, least: int, weigh: Callable, threshold: float) -> pd.DataFrame:
    """Similar pairs of two blocks of a bucket, or within one, that are not connected yet.

    Pairs whose samples agree at ``least`` times are compared by their weighted
    shingles, each in the first bucket that both are in.
    """
    drawn, bands = np.stack(group["samples"]), np.stack(group["bands"])
    ids, parts, own = (group[c].to_numpy() for c in ("id", "part", "own"))
    one_block, bucket = group["i"].iloc[0] == group["j"].iloc[0], group["bucket"].iloc[0]
    near = {}
    for i in range(len(ids) - 1):
        later = slice(i + 1, None)
        at = np.flatnonzero(((drawn[later] == drawn[i]).sum(1) >= least) & (parts[later] != parts[i]) & (one_block | (own[later] != own[i]))) + i + 1
        at = at[bands[i][(bands[at] == bands[i]).argmax(1)] == bucket]
        if len(at):
            near[i] = at
    if not near:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    used = np.unique(np.concatenate([[*near], *near.values()]))
    owner, value, weight = weighted_shingles(group["text"].iloc[used].tolist(), weigh)
    _, value = np.unique(value, return_inverse=True)
    ends, total = np.searchsorted(owner, np.arange(len(used) + 1)), np.bincount(owner, weight, len(used))
    mine, found = np.zeros(len(value)), []
    for i, at in near.items():
        i, at = np.searchsorted(used, i), np.searchsorted(used, at)
        span = slice(ends[i], ends[i + 1])
        mine[value[span]] = weight[span]
        sizes = ends[at + 1] - ends[at]
        theirs = np.repeat(ends[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        common = np.bincount(np.repeat(np.arange(len(at)), sizes), np.minimum(mine[value[theirs]], weight[theirs]), len(at))
        mine[value[span]] = 0
        at = at[common >= (threshold - 1e-9) * (total[i] + total[at] - common)]
        found.append(np.stack([np.full(len(at), ids[used[i]]), ids[used[at]]], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 12, rows: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``class_id``, ``class_size``, ``n_links`` and ``kept``.

    Documents of weighted Jaccard similarity ``threshold`` or more are linked;
    a class is a connected group and its id the smallest document id in it,
    whose row is kept.  ``n_links`` counts the different texts verified as
    similar to a row's text.  Equal texts are one item throughout, so copies
    cost no comparisons.  Texts without words are alike only if they are equal.  A null id
    is never kept if its class has another one.
    """
    rows_in = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    weights = docs.sparkSession.sparkContext.broadcast(vars(corpus_weights(docs, text_col)))

    def weigh(value, count):
        known = weights.value
        return Weights((known["keys"], known["found"]), known["documents"])(value, count)

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                owner, value, count = shingles(part["text"].to_pylist())
                keys, draws = [None] * part.num_rows, [None] * part.num_rows
                if len(owner):
                    drawn = samples(owner, value, weigh(value, count), bands * rows)
                    band_keys = np.zeros((bands, drawn.shape[1]), np.uint64)
                    for j in range(rows):
                        band_keys = mix(band_keys * np.uint64(BASE) + drawn[j::rows] + np.uint64(1))
                    band_keys = mix(band_keys + np.arange(bands, dtype=np.uint64)[:, None]).T.view(np.int64)
                    for i, k, d in zip(np.unique(owner), band_keys, drawn.astype(np.uint32).view(np.int32).T):
                        keys[i], draws[i] = k, d
                yield pa.RecordBatch.from_arrays([part["id"], part["item"], pa.array(keys, pa.list_(pa.int64())),
                                                  pa.array(draws, pa.list_(pa.int32()))], ["id", "item", "bands", "samples"])

    texts = rows_in.withColumn("item", F.xxhash64("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    signed = stored(texts.mapInArrow(band, f"id {id_type}, item long, bands array<long>, samples array<int>"), "signatures")
    items = stored(signed.groupBy("item").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"),
                                              F.first("bands").alias("bands"), F.first("samples").alias("samples")), "distinct-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_b", SLICE_BYTES):
                n = part.num_rows
                owner, value, count = shingles(part["text_a"].to_pylist() + part["text_b"].to_pylist())
                weight = weigh(value, count).astype(np.float64)
                pair = owner % n
                total = np.bincount(pair, weight, n)
                order = np.lexsort((value, pair))
                pair, value, weight = pair[order], value[order], weight[order]
                both = np.flatnonzero((pair[1:] == pair[:-1]) & (value[1:] == value[:-1]))
                common = np.bincount(pair[both], np.minimum(weight[both], weight[both + 1]), n)
                similar = common >= (threshold - 1e-9) * (total - common)
                yield part.select(["a", "b"]).filter(pa.array(similar & (total > 0)))

    def contents(wanted: DataFrame) -> DataFrame:
        wanted = wanted.join(items.select("item", "first"), wanted["id"] == F.col("item")).select("item", "first")
        # Of rows repeated with the same id and text any will do.
        found = texts.join(wanted, (texts["item"] == wanted["item"]) & texts["id"].eqNullSafe(wanted["first"]))
        return stored(found.select(texts["item"], "text").dropDuplicates(["item"]), "compared-texts")

    def verify(known: DataFrame, pairs: DataFrame) -> DataFrame:
        side = lambda s: known.select(F.col("item").alias(s), F.col("text").alias(f"text_{s}"))
        return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")

    # Samples of similar texts agree threshold * n times on average; three and a half deviations less is the least.
    n = bands * rows
    least = max(1, int(n * threshold - 3.5 * (n * threshold * (1 - threshold)) ** 0.5))

    def rest(known: DataFrame, state: DataFrame) -> DataFrame:
        """Pairs in different parts whose samples agree often enough; large buckets are compared in square blocks."""
        rows_ = stored(state.select("bucket", "id", "part", "all").join(items.select(F.col("item").alias("id"), "samples"), "id"), "bucket-samples")
        agree = F.size(F.filter(F.zip_with("samples_a", "samples_b", lambda x, y: x == y), lambda same: same))
        few = pairs_apart(rows_.where(F.col("all") <= 32)).where(agree >= least).select("a", "b")
        blocks = F.ceil(F.col("all") / 256).cast("int")
        many = rows_.where(F.col("all") > 32).join(items.select(F.col("item").alias("id"), "bands"), "id")
        many = many.join(known.select(F.col("item").alias("id"), "text"), "id").withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        many = (many.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
        return few.union(many.groupBy("bucket", "i", "j").applyInPandas(
            lambda group: similar_in_block(group, least, weigh, threshold), "a long, b long"))

    links, labels = link_buckets(items.select(F.explode("bands").alias("bucket"), F.col("item").alias("id")), contents, verify, rest=rest)
    if labels is None:
        grouped = items.select("item", F.col("item").alias("label"), F.lit(0).cast("long").alias("n_links"), "first", "copies")
    else:
        degree = links.distinct().select(F.explode(F.array("a", "b")).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n_links"))
        grouped = (items.drop("bands", "samples").join(labels.withColumnRenamed("id", "item"), "item", "left").join(degree, "item", "left")
                   .select("item", F.coalesce("label", "item").alias("label"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "first", "copies"))
    grouped = stored(grouped, "document-classes")
    classes = grouped.groupBy("label").agg(F.min("first").alias("class_id"), F.sum("copies").alias("class_size"))
    result = signed.select("id", "item").join(grouped.join(classes, "label").select("item", "class_id", "class_size", "n_links"), "item")
    return result.select(F.col("id").alias(id_col), "class_id", "class_size", "n_links", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))
