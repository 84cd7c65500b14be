"""Documents connected by nearly equal sets of word shingles.

Two documents link when their sets' Jaccard similarity reaches a threshold,
which for given sizes means a least number of shingles in common.  Small and
large sets are joined differently:

* A small set lists all its subsets of exactly that number.  Sets with a
  subset in common are linked, so no pair is compared.
* A large set would have too many.  It is cut into parts by ranges of hashes, more
  of them than linked sets can have shingles apart, so linked sets are equal in
  whole parts.  It enters the inverted lists of the parts with its rarest
  shingles, enough of them that linked sets must meet in a list.  Unlike sets may
  share a shingle but hardly a whole part, however many sets there are.  Of the
  sets that meet, those whose shingles lie too differently in the range of hashes
  cannot link; the others are read again and compared.

The size that separates them is where listing subsets begins to cost more than
scanning lists, by the lists' actual lengths.  Equal sets are one item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import passing_results, stored
from leadflow.llm.links import components, link_buckets, pairs_apart

SLOTS = 1 << 21
CELLS = 64
MOST_SMALL = 29
ODD = tuple(np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct three-word shingles, A-Z lower-cased.

    A text of one or two words is one shingle; without words the set is empty.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    word = hash_array(np.array(found, object), categorize=False)
    if len(word) < 3:
        word = np.r_[word, np.full(3 - len(word), len(word), np.uint64)]
    values = np.sort(mix(word[:-2] * ODD[0] + word[1:-1] * ODD[1] + word[2:] * ODD[2]))
    # Several times faster than numpy.unique, which hashes.
    return values[np.append(True, values[1:] != values[:-1])]


def set_number(values: np.ndarray) -> int:
    """A 64-bit number that names a set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(values.tobytes())).view(np.int64))


def least_common(a: int, b: int, percent: int) -> int:
    """Shingles that sets of these sizes must share to link."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Size pairs (smaller, larger), of small sets, that a set of ``size`` can link in."""
    for other in range(1, MOST_SMALL + 1):
        small, large = sorted((size, other))
        if least_common(small, large, percent) <= small:
            yield small, large


def subset_keys(values: np.ndarray, small: int, large: int, percent: int) -> np.ndarray:
    """One key per subset of the size that sets of these two sizes must share."""
    left_out = len(values) - least_common(small, large, percent)
    total = values.sum(dtype=np.uint64)
    spread = np.array([values[list(c)].sum(dtype=np.uint64) for c in combinations(range(len(values)), left_out)], np.uint64)
    return mix(mix(total - spread) + np.uint64(small * 64 + large))


def holders(docs: DataFrame) -> np.ndarray:
    """How many documents hold the shingles of each of a fixed number of slots."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(slots, (shingle_set(text.as_py()) >> np.uint64(43)).astype(np.int64), np.uint32(1))
        yield pa.RecordBatch.from_pydict({"slots": pa.array([slots.tobytes()], pa.binary())})

    # Tasks' tables are added up in four steps, so that few meet in one place.
    tables = docs.select("text").mapInArrow(count, "slots binary").rdd.map(lambda row: np.frombuffer(row[0], np.uint32))
    return tables.treeReduce(np.add, 4) if tables.getNumPartitions() else np.zeros(SLOTS, np.uint32)


def most_apart(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` and a larger one can have in one of the two only and still link."""
    return (100 - percent) * size // percent


@cache
def part_starts(bits: int) -> np.ndarray:
    """Where the 2 ** bits equal parts of the range of hashes begin."""
    return np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)


def rarest_parts(values: np.ndarray, held: np.ndarray, percent: int) -> np.ndarray:
    """Keys of parts of a set, among which a linked set must have one in common, given that it picks its own the same way.

    Two sets are cut alike, by the size of the smaller one, so a set is cut for its own size and, if that gives other
    parts, for the size of its smallest partner.  Parts come first when ranked by how many documents hold their rarest
    shingle, then by key.  Linked sets differ in at most ``most_apart`` parts, so one of the first parts beyond that
    number is common; all that tie with the last one are among them.  Equal sets need no key.
    """
    size = len(values)
    apart = most_apart(size, percent)
    least = most_apart(-(-percent * size // 100), percent)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    holding = np.append(held[(values >> np.uint64(43)).astype(np.int64)], np.uint32(0))
    found = [np.empty(0, np.uint64)]
    # One part more than needed, so that an empty one, which many sets may share, can stay out.
    for bits in range(max(2, (least + 1).bit_length()), (apart + 1).bit_length() + 1):
        edges = np.append(np.searchsorted(values, part_starts(bits)), size)
        first, last = edges[:-1], edges[1:]
        keys = before[last] - before[first] + part_starts(bits) + np.uint64(bits)
        rarest = np.where(first < last, np.minimum.reduceat(holding, first), np.uint32(0xFFFFFFFF))
        rank = rarest.astype(np.uint64) << np.uint64(32) | keys >> np.uint64(32)
        needed = min(len(keys), apart + 1)
        found.append(keys[rank <= np.partition(rank, needed - 1)[needed - 1]])
    return np.concatenate(found)


def describe(docs: DataFrame, percent: int) -> DataFrame:
    """Every document's set: a number for it (``item``), its size ``n``, how many shingles lie in each cell of
    the range of hashes, the keys of its rarest parts, and all ``values`` of a small one."""
    held = docs.sparkSession.sparkContext.broadcast(holders(docs))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, sizes, cells, rarest, small = [], [], [], [], []
            for text in batch.column(1):
                values = shingle_set(text.as_py())
                n = len(values)
                items.append(set_number(values))
                sizes.append(n)
                cells.append(np.minimum(np.bincount((values >> np.uint64(58)).astype(np.int64), minlength=CELLS), 65535).astype(np.uint16).tobytes())
                rarest.append(rarest_parts(values, held.value, percent).view(np.int64) if n else None)
                small.append(values.view(np.int64) if 0 < n <= MOST_SMALL else None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(items, pa.int64()), pa.array(sizes, pa.int64()), pa.array(cells, pa.binary()),
                                              pa.array(rarest, longs), pa.array(small, longs)], ["id", "item", "n", "cells", "rarest", "values"])

    return docs.mapInArrow(read, f"id {docs.schema['id'].dataType.simpleString()}, item long, n long, cells binary, rarest array<long>, values array<long>")


def cheapest_boundary(sets: DataFrame, shared: DataFrame, percent: int) -> int:
    """The largest set size for which listing subsets costs less than scanning lists; ``shared`` has the lists of several sets."""
    small = F.col("n") <= MOST_SMALL
    longer = {r["n"]: r["more"] for r in shared.where(small).groupBy("n").agg(F.sum(F.col("length") - 1).alias("more")).collect()}
    few = sets.where(small).groupBy("n").agg(F.count(F.lit(1)).alias("sets"), F.sum(F.size("rarest")).alias("lists")).collect()
    number = {r["n"]: r["sets"] for r in few}
    scanned = {r["n"]: r["lists"] + longer.get(r["n"], 0) for r in few}
    subsets = {n: sum(comb(n, least_common(*pair, percent)) for pair in partner_sizes(n, percent)) for n in number}
    cost = lambda x: sum(number[n] * subsets[n] if n <= x else scanned.get(n, 0) for n in number)
    return min(range(MOST_SMALL + 1), key=cost)


def small_links(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked sets up to the boundary."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = values.values.to_numpy().view(np.uint64)
                for pair in partner_sizes(len(own), percent):
                    if pair[1] <= boundary:
                        found = subset_keys(own, *pair, percent)
                        yield pa.RecordBatch.from_pydict({"item": np.full(len(found), item, np.int64), "key": found.view(np.int64),
                                                          "smaller": np.full(len(found), len(own) == pair[0])})

    listed = stored(sets.where(F.col("n").between(1, boundary)).select("item", "values").mapInArrow(keys, "item long, key long, smaller boolean"), "subsets")
    # A set of the smaller size links with all others of its key; without one the larger ones need not link.
    heads = listed.groupBy("key").agg(F.min(F.when(F.col("smaller"), F.col("item"))).alias("a"), F.count(F.lit(1)).alias("members"))
    heads = heads.where("members > 1 and a is not null").select("key", "a")
    return listed.join(heads, "key").where("a != item").select("a", F.col("item").alias("b")).distinct()


def may_link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose numbers of shingles per cell allow that they link: at least so many are in one set only."""
    for batch in batches:
        cells = [np.frombuffer(b"".join(batch[f"cells_{s}"].to_pylist()), np.uint16).reshape(-1, CELLS).astype(np.int64) for s in "ab"]
        sizes = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
        apart = np.abs(cells[0] - cells[1]).sum(1)
        yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * apart <= (100 - percent) * sizes))


def compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs that link, by their whole sets."""
    for batch in batches:
        keep = []
        for a, b in zip(batch["set_a"], batch["set_b"]):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            common = np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b)
            keep.append(100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, set) of texts (item, text); a text with another set, of a repeated id, is passed over."""
    for batch in batches:
        found = [shingle_set(t.as_py()) for t in batch["text"]]
        kept = [(item, v.tobytes()) for item, v in zip(batch["item"].to_pylist(), found) if set_number(v) == item]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in kept], pa.int64()), pa.array([v for _, v in kept], pa.binary())], ["item", "set"])


def similar_pairs(rows: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Of pairs of sets, those that link; ``rows`` (id, text) are read again for sets that come close."""
    side = lambda df, s, *cols: df.select(F.col("item").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in cols])
    sized = pairs.join(side(sets, "a", "n", "cells"), "a").join(side(sets, "b", "n", "cells"), "b")
    sized = sized.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    close = stored(sized.mapInArrow(lambda batches: may_link(batches, percent), "a long, b long"), "close-pairs")
    wanted = close.select(F.explode(F.array("a", "b")).alias("item")).distinct()
    wanted = stored(wanted.join(sets.select("item", "first"), "item").select("item", F.col("first").alias("id")), "close-sets")
    whole = stored(rows.join(wanted, "id").select("item", "text").mapInArrow(whole_sets, "item long, set binary"), "compared-sets")
    return close.join(side(whole, "b", "set"), "b").join(side(whole, "a", "set"), "a").select("a", "b", "set_a", "set_b").mapInArrow(
        lambda batches: compare(batches, percent), "a long, b long")


def close_in_block(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs of two blocks of a list, or within one, that may link and are not connected yet."""
    cells = np.frombuffer(b"".join(group["cells"]), np.uint16).reshape(-1, CELLS).astype(np.int32)
    n, ids, part, own = (group[c].to_numpy() for c in ("n", "id", "part", "own"))
    one_block = group["i"].iloc[0] == group["j"].iloc[0]
    found = [np.empty((0, 2), np.int64)]
    for r in range(len(ids) - 1):
        apart = np.abs(cells[r + 1:] - cells[r]).sum(1)
        near = ((100 + percent) * apart <= (100 - percent) * (n[r + 1:] + n[r])) & (part[r + 1:] != part[r]) & (one_block | (own[r + 1:] != own[r]))
        at = np.flatnonzero(near) + r + 1
        found.append(np.stack([np.full(len(at), ids[r]), ids[at]], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def last_pairs(state: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs still to compare in lists whose sets are not all connected; long lists are searched block by block."""
    rows = state.select("bucket", "id", "part", "all").join(sets.select(F.col("item").alias("id"), "n", "cells"), "id")
    rows = stored(rows, "open-lists")
    short = pairs_apart(rows.where(F.col("all") <= 16)).select("a", "b", "n_a", "n_b", "cells_a", "cells_b")
    blocks = F.ceil(F.col("all") / 512).cast("int")
    long = rows.where(F.col("all") > 16).withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    long = (long.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    # Blocks are small but take long to search, so their number decides on tasks, not their size.
    long = long.repartition(int(state.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket", "i", "j")
    return short.mapInArrow(lambda batches: may_link(batches, percent), "a long, b long").union(
        long.groupBy("bucket", "i", "j").applyInPandas(lambda group: close_in_block(group, percent), "a long, b long"))


def similar_components(docs: DataFrame, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_shingles and component_id of every document.

    Documents link when 100 * common shingles >= percent * shingles of either;
    a component is a connected group, named by its smallest id.  Null and
    wordless texts link with nothing, and so do rows with a null id.  Rows that
    share an id are in the component of their own set.  Texts are read whole,
    whatever their length, and an empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with passing_results(docs.sparkSession):
        described = stored(describe(rows, percent), "shingle-sets")
        found = stored(described.select("id", "item", "n"), "documents-of-sets", lasts=True)
        listed = stored(described.where("n > 0 and id is not null").groupBy("item").agg(
            F.min("id").alias("first"), *[F.first(c).alias(c) for c in ("n", "cells", "rarest", "values")]), "distinct-sets")
        # Most lists hold one set; counting in place moves every row once.
        lists = listed.select(F.explode("rarest").alias("part"), F.col("item").alias("id"), "n")
        same = Window.partitionBy("part")
        lists = lists.withColumns({"length": F.count(F.lit(1)).over(same), "bucket": F.bit_xor("id").over(same)}).where("length > 1")
        # Near copies share many parts: lists of the same sets, named by these, are one.
        lists = stored(lists.select("bucket", "id", "n", "length").distinct(), "shared-lists", lasts=True)
        boundary = cheapest_boundary(listed, lists, percent)
        sets = stored(listed.drop("rarest"), "distinct-sets", lasts=True)
    # A large set may link with one that is smaller by the threshold.
    scanned = lists.where(100 * F.col("n") >= percent * (boundary + 1)).select("bucket", "id")
    _, labels = link_buckets(scanned, lambda ids: sets.select("item", "first", "n", "cells"),
                             lambda known, pairs: similar_pairs(rows, known, pairs, percent), rounds=1,
                             rest=lambda known, state: last_pairs(state, sets, percent))
    labels = components(small_links(sets, boundary, percent), labels)
    known = stored(sets.select("item", "first").join(labels.withColumnRenamed("id", "item"), "item").select("item", "first", "label"), "linked-sets")
    named = known.join(known.groupBy("label").agg(F.min("first").alias("component")), "label").select("item", "component")
    alone = sets.select("item", "first").join(named, "item", "left").select("item", F.coalesce("component", "first").alias("component"))
    found = found.join(alone, "item", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                        F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("component")).otherwise(F.col("id")).alias("component_id"))
