"""Short codes for vectors: one codebook entry per part of a vector.

Codebooks are refined over all vectors: each round assigns every part to its
nearest entry and moves the entries to the mean of their parts, all in whole
numbers.  The nearest entry is found with bitmasks.  Per dimension the
entries' coordinates are sorted, and every position carries the mask of the
entries before it.  The distance to a few entries gives a radius; a nearer
entry lies within it in every dimension, so two masks per dimension select a
slice, and their intersection holds every entry that can be nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
CHUNK = 1024


class Codebook:
    """Entries of one part of the vectors, ready for nearest-entry searches."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, 0)
        bits = np.zeros((count, -(-count // 64)), np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        # before[d, i]: the entries at the first i places of dimension d.
        self.before = np.zeros((width, count + 1, bits.shape[1]), np.uint64)
        for d in range(width):
            np.bitwise_or.accumulate(bits[self.order[:, d]], axis=0, out=self.before[d, 1:])

    def candidates(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which entries lie within ``radius`` of ``x`` in every dimension: rows by entries."""
        inside = np.full((len(x), self.before.shape[2]), np.uint64(0xFFFFFFFFFFFFFFFF))
        for d in range(x.shape[1]):
            low = np.searchsorted(self.sorted[:, d], x[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], x[:, d] + radius, "right")
            inside &= self.before[d, high] ^ self.before[d, low]
        return np.unpackbits(inside.astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, :len(self.entries)]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entry, the first of equally near ones, and its squared distance."""
        found, apart = np.empty(len(x), np.int64), np.empty(len(x), np.int64)
        probes = self.entries[:: max(1, len(self.entries) // 16)]
        for at in range(0, len(x), CHUNK):
            part = x[at:at + CHUNK]
            known = ((part[:, None] - probes) ** 2).sum(2).min(1)
            row, entry = np.nonzero(self.candidates(part, np.ceil(np.sqrt(known.astype(np.float64))).astype(np.int64) + 1))
            distance = ((part[row] - self.entries[entry]) ** 2).sum(1)
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            best = np.minimum.reduceat(distance, starts)
            tied = np.flatnonzero(distance == np.repeat(best, np.diff(np.r_[starts, len(row)])))
            first = tied[np.unique(row[tied], return_index=True)[1]]
            found[at:at + CHUNK], apart[at:at + CHUNK] = entry[first], best
        return found, apart


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of equal length as whole steps of 1/1024, rounded down."""
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64).reshape(-1, width)


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    v = F.col(vector_col)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(v.isNotNull() & ~F.coalesce(bad, F.lit(False)))


def refined(rows: DataFrame, books: list[np.ndarray], width: int) -> list[np.ndarray]:
    """The codebooks after one round; an entry without parts stays."""
    sent = rows.sparkSession.sparkContext.broadcast([Codebook(b) for b in books])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per task: the sum and number of the parts of every entry."""
        count = [np.zeros(len(b.entries), np.int64) for b in sent.value]
        total = [np.zeros_like(b.entries) for b in sent.value]
        for batch in batches:
            for p, x in enumerate(np.split(whole_numbers(batch.column(0), width), PARTS, axis=1)):
                entry, _ = sent.value[p].nearest(x)
                count[p] += np.bincount(entry, minlength=len(count[p]))
                np.add.at(total[p], entry, x)
        for p in range(PARTS):
            used = np.flatnonzero(count[p])
            yield pa.RecordBatch.from_pydict({"part": np.full(len(used), p, np.int32), "entry": used.astype(np.int32), "n": count[p][used],
                                              "total": pa.array(list(total[p][used]), pa.list_(pa.int64()))})

    parts = rows.select("vector").mapInArrow(sums, "part int, entry int, n long, total array<long>")
    each = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width // PARTS)]
    out = [b.copy() for b in books]
    # One row per entry at most, however many vectors there are.
    for part, entry, n, *total in parts.groupBy("part", "entry").agg(F.sum("n"), *each).collect():
        out[part][entry] = np.array(total, np.int64) // n
    return out


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """id, label, code, error and codebooks_sha256 of every usable vector.

    ``code`` has two hex digits per part, ``error`` is the squared distance
    between the vector and what its code stands for, in steps of 1/1024.
    Vectors that are null or hold null or infinite components get no row.
    All others must have one length, a multiple of four, or the job fails.
    Repeated rows count each time; with fewer than 256 vectors the codebooks
    are shorter; an empty table gives an empty one.  Other columns are ignored.
    """
    rows = usable(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, code string, error long"
    first = rows.orderBy("id", "vector").limit(ENTRIES).select("vector").toArrow().column(0).combine_chunks()
    if not len(first):
        return rows.sparkSession.createDataFrame([], f"{schema}, codebooks_sha256 string")
    width = len(first[0])
    if width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    books = np.split(whole_numbers(first, width), PARTS, axis=1)
    for _ in range(ROUNDS):
        books = refined(rows, books, width)
    sent = rows.sparkSession.sparkContext.broadcast([Codebook(b) for b in books])

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value[p].nearest(x) for p, x in enumerate(np.split(whole_numbers(batch.column(2), width), PARTS, axis=1))]
            entries = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([e.tobytes().hex() for e in entries], pa.string()),
                                              pa.array(sum(f[1] for f in found), pa.int64())], ["id", "label", "code", "error"])

    digest = hashlib.sha256(",".join(str(c) for b in books for c in b.ravel().tolist()).encode()).hexdigest()
    return rows.mapInArrow(codes, schema).withColumn("codebooks_sha256", F.lit(digest))
