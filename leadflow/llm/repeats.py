"""Removing byte strings that occur earlier in the corpus, with suffix arrays.

Two equal strings of ``length`` bytes hold the same anchor: the 32-byte piece
with the smallest hash.  Every possible start of a repeated string belongs to
one anchor, so suffixes with a common beginning meet in the same group, and
only anchors that occur more than once need their text.

Equal pieces of text around an anchor are counted by their hash: all but the
first are repeated from end to end.  Different pieces of one anchor get a
suffix array, cut at ``length`` bytes.  Among suffixes equal so far the array
is in corpus order, so the previous smaller position of a suffix is its
neighbour, and the longest previous factor reaches ``length`` exactly where
that neighbour's bytes are equal.  An anchor with very many different pieces
has its suffixes dealt out by a hash of their first ``length`` bytes instead,
so no task holds them all.  The first occurrence always stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.bpe import slices
from leadflow.llm.common import stored, text_or_empty
from leadflow.llm.minhash import BASE, mix, powers

PIECE = 32
SLICE_BYTES = 1 << 19  # of text looked at together; every byte takes a dozen 64-bit numbers
GROUP_BYTES = 8_000_000


def doubled(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every window of ``width`` (a power of two) values."""
    size = 1
    while size < width:
        values = join(values[:-size], values[size:], size) if len(values) > size else values[:0]
        size *= 2
    return values


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts that share an anchor: text number, hashes of the anchor and of all bytes of the run's strings, first start in the text, number of starts."""
    none = tuple(np.empty(0, np.int64) for _ in range(5))
    flat = np.frombuffer(b"".join(texts), np.uint8)
    if len(flat) < length:
        return none
    value = mix(np.arange(1, 257, dtype=np.uint64))[flat]
    piece = mix(doubled(value, PIECE, lambda a, b, n: a * np.uint64(pow(BASE, n, 1 << 64)) + b))
    window = length - PIECE + 1
    half = 1 << (window.bit_length() - 1)
    marked = (piece & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(piece), dtype=np.uint64)
    least = doubled(marked, half, lambda a, b, n: np.minimum(a, b))
    n = len(flat) - length + 1
    anchor = (np.minimum(least[:n], least[window - half:window - half + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)[:n]
    inside = np.flatnonzero(np.arange(n) + length <= (begins + sizes)[owner])
    if not len(inside):
        return none
    owner, anchor = owner[inside], anchor[inside]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])
    count = np.diff(np.r_[first, len(inside)])
    # A run's hash is a difference of prefix sums of byte * base**place, moved to place 0.
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(value * powers(BASE, len(flat)), dtype=np.uint64)]
    begin = inside[first]
    content = mix((total[begin + count + length - 1] - total[begin]) * powers(pow(BASE, -1, 1 << 64), len(flat))[begin])
    return owner[first], piece[anchor[first]].view(np.int64), content.view(np.int64), begin - begins[owner[first]], count


def earlier_matches(pieces: list[bytes], starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start in each piece whose ``length`` bytes also begin earlier, or -1.

    ``pieces`` are in corpus order; the first ``starts[i]`` places of piece i are starts.
    """
    flat = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8).astype(np.uint64)
    word = doubled(flat, 8, lambda a, b, n: a << np.uint64(8 * n) | b)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    owner = np.repeat(np.arange(len(pieces)), starts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    at = (np.cumsum(sizes) - sizes)[owner] + place
    columns = [word[at + k] for k in [*range(0, length - 8, 8), length - 8]]
    suffixes = np.lexsort(columns[::-1])  # stable: equal suffixes stay in corpus order
    equal = np.ones(len(at) - 1, bool)
    for column in columns:
        ordered = column[suffixes]
        equal &= ordered[1:] == ordered[:-1]
    repeated = np.sort(suffixes[1:][equal])
    low, high = np.full(len(pieces), -1), np.full(len(pieces), -1)
    high[owner[repeated]] = place[repeated]
    low[owner[repeated[::-1]]] = place[repeated[::-1]]
    return low, high


def later_ones(strings: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``strings`` (id, start, doc and ``keys``) whose keys also stand at an earlier place."""
    place = F.struct("id", "start", "doc")
    groups = strings.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    return strings.join(groups.drop("last"), keys).where(~place.eqNullSafe(F.col("first"))).drop("first")


def remove_repeats(docs: DataFrame, length: int = 100, most_pieces: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each row's text.

    Every byte is removed that lies in a string of ``length`` bytes which also
    starts earlier, in a document with a smaller id or earlier in the same one.  Matches are judged on the
    input.  Null counts as the empty text, and the null id comes first.  Rows
    repeated with the same id and text are one document.  Anchors with more than
    ``most_pieces`` different pieces are dealt out; the result is the same.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.encode(text_or_empty(text_col), "UTF-8").alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                owner, anchor, content, start, n = anchored_runs(part["text"].to_pylist(), length)
                owner = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(owner), part["doc"].take(owner), pa.array(anchor), pa.array(content), pa.array(start), pa.array(n)],
                    ["id", "doc", "anchor", "content", "start", "n"])

    found = rows.mapInArrow(runs, f"id {id_type}, doc long, anchor long, content long, start long, n long")
    often = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor")
    shared = stored(found.join(often, "anchor"), "shared-anchors")
    copies = later_ones(shared, ["anchor", "content"]).select("id", "doc", F.col("start").alias("first"), (F.col("start") + F.col("n") - 1 + length).alias("end"))
    firsts = stored(shared.groupBy("anchor", "content").agg(F.min(F.struct("id", "start", "doc", "n")).alias("run")), "distinct-pieces")
    rivals = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1")
    wanted = (firsts.join(rivals, "anchor").groupBy("run.id", "run.doc")
              .agg(F.collect_list(F.struct("anchor", "run.start", "run.n", "pieces")).alias("runs")))
    same = lambda other: rows["id"].eqNullSafe(other["id"]) & (rows["doc"] == other["doc"])
    pieces = stored(rows.join(wanted, same(wanted)).select(rows["id"], rows["doc"], "text", F.explode("runs").alias("run")).select(
        "id", "doc", "run.*", F.substring("text", F.col("run.start").cast("int") + 1, F.col("run.n").cast("int") + length - 1).alias("piece")), "pieces")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by anchor and corpus order; whole anchors are matched together."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= GROUP_BYTES:
                table = pa.Table.from_batches(held).combine_chunks()
                anchors = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield spans(table.slice(0, cut))
                    table = table.slice(cut)
                held, size = table.to_batches(), table.nbytes if not cut else 0
        if held and sum(b.num_rows for b in held):
            yield spans(pa.Table.from_batches(held))

    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        ids, docs_, anchor, start = (table[c].to_pylist() for c in ("id", "doc", "anchor", "start"))
        places = list(zip(anchor, ids, start, docs_))
        # A repeated row gives the same occurrence once more.
        table = table.take(pa.array([i for i, p in enumerate(places) if not i or p != places[i - 1]], pa.int64())).combine_chunks()
        start, n = table["start"].to_numpy(), table["n"].to_numpy()
        low, high = earlier_matches(table["piece"].to_pylist(), n, length)
        hit = pa.array(np.flatnonzero(high >= 0))
        return pa.RecordBatch.from_arrays([table["id"].combine_chunks().take(hit), table["doc"].combine_chunks().take(hit), pa.array((start + low)[high >= 0]),
                                           pa.array((start + high)[high >= 0] + length)], ["id", "doc", "first", "end"])

    ranked = (pieces.where(F.col("pieces") <= most_pieces).drop("pieces").repartition("anchor")
              .sortWithinPartitions("anchor", F.col("id").asc_nulls_first(), "start", "doc"))
    matched = ranked.mapInArrow(match, f"id {id_type}, doc long, first long, end long")
    crowded = pieces.where(F.col("pieces") > most_pieces).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)))
    string = F.substring("piece", F.col("at") + 1, F.lit(length))
    strings = stored(crowded.select("id", "doc", (F.col("start") + F.col("at")).alias("start"), "anchor", F.xxhash64(string).alias("string"),
                                    F.crc32(string).alias("check")), "crowded-strings")
    again = later_ones(strings, ["anchor", "string", "check"]).select("id", "doc", F.col("start").alias("first"), (F.col("start") + length).alias("end"))
    matched = matched.union(copies).union(again)
    removed = stored(matched.groupBy("id", "doc").agg(F.collect_list(F.struct("first", "end")).alias("spans")), "repeated-spans")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                out = []
                for text, found in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                    edges = np.zeros(len(text) + 1, np.int32)
                    for s in found or []:
                        edges[s["first"]] += 1
                        edges[s["end"]] -= 1
                    gone = np.cumsum(edges)[:-1] > 0
                    n_spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
                    out.append((len(text), int(gone.sum()), n_spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays([part["id"], *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                                                 ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(removed, same(removed), "left").select(rows["id"], "text", "spans")
    return joined.mapInArrow(keep, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
