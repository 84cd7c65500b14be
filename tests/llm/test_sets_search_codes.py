"""Shingle-set components, ranked search and vector codes against plain versions of the same."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from leadflow.llm import links, queries, ranked_search, similar_sets, vector_codes
from tests.oracle import assert_same


def plain_components(rows):
    """Compare all pairs of sets and follow the links."""
    sets = []
    for i, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append((i, {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()))
    parent = {i: i for i, _ in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x, (a, one) in enumerate(sets):
        for b, two in sets[x + 1:]:
            if one and 100 * len(one & two) >= 90 * len(one | two):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return sorted((i, len(s), top(i)) for i, s in sets)


@pytest.mark.parametrize("boundary", [None, 0, 20])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, boundary):
    """Made-up texts around the threshold, at any boundary between small and large sets; odd texts among them."""
    pick = random.Random(4)
    rows = [(5000, None), (5001, ""), (5002, " \t"), (5003, "Word"), (5004, "word"), (5005, "word word"), (5006, "a b É"), (5007, "A b É")]
    for _ in range(40):
        base = [f"w{pick.randrange(9999)}" for _ in range(pick.randrange(1, 60))]
        for _ in range(pick.randrange(1, 8)):
            words = base[pick.choice([0, 0, 1]):len(base) - pick.choice([0, 0, 1])] + ["end"] * pick.choice([0, 0, 1])
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
    if boundary is not None:
        monkeypatch.setattr(similar_sets, "cheapest_boundary", lambda *_: boundary)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, item int, bucket string")
    assert sorted(map(tuple, similar_sets.similar_components(docs).collect())) == plain_components(rows)


def test_a_long_list_of_unlike_texts_loses_no_link(spark):
    """Made-up texts that share most words but not enough, except for two near copies."""
    shared = [f"s{i}" for i in range(60)]
    rows = [(i, " ".join(shared + [f"own{i}-{j}" for j in range(10)])) for i in range(120)]
    rows.append((900, rows[70][1] + " more"))
    got = {r.doc_id: r.component_id for r in similar_sets.similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i for i in range(120)} | {900: 70}


@pytest.mark.parametrize("percent", [60, 90])
def test_linked_sets_have_a_key_in_common(percent):
    """Random sets of all sizes that differ as much as linked sets may, by shingles spread evenly over the range of hashes."""
    pick = np.random.default_rng(5)
    held = pick.integers(1, 9, similar_sets.SLOTS).astype(np.uint32)
    for size in [*range(2, 80), 257, 1000, 3001]:
        values = np.unique(pick.integers(0, 2**64, size, np.uint64))
        for gone in range(1, size):
            common = np.delete(values, np.linspace(0, size - 1, gone).astype(int))
            if 100 * len(common) < percent * size:
                break
            # The rest of the difference is in the other set.
            more = 100 * len(common) // percent - size
            other = np.union1d(common, np.arange(more, dtype=np.uint64) * np.uint64(2**64 // max(2, more)) + np.uint64(7))
            keys = [similar_sets.rarest_parts(v, held, percent) for v in (values, other)]
            assert np.intersect1d(*keys).size, (size, gone)


def test_texts_that_only_share_phrases_do_not_meet(spark, monkeypatch):
    """Made-up texts of ten phrases each, nearly all of whose shingles stand in other texts too; chance may bring two together."""
    pick, met = random.Random(8), []

    def link_buckets(members, *args, link=similar_sets.link_buckets, **kwargs):
        met.append(members.count())
        return link(members, *args, **kwargs)

    monkeypatch.setattr(similar_sets, "link_buckets", link_buckets)
    phrases = [" ".join(f"p{i}w{j}" for j in range(40)) for i in range(60)]
    rows = [(i, " ".join(pick.sample(phrases, 10))) for i in range(60)]
    got = similar_sets.similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(60)}
    assert met[0] < 10


def test_components_of_rows_without_or_with_repeated_ids(spark):
    """Made-up texts: a null id stays alone, and rows that share an id follow their own text."""
    text = [" ".join(f"{k}-{i}" for i in range(50)) for k in "abc"]
    rows = [(7, text[0]), (3, text[0] + " more"), (None, text[0]), (None, None), (9, text[1]), (9, text[2]), (4, text[2] + " more"), (5, None), (5, " ")]
    got = similar_sets.similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (7, 48, 3), (3, 49, 3), (None, 48, None), (None, 0, None), (9, 48, 9), (9, 48, 4), (4, 49, 4), (5, 0, 5), (5, 0, 5)]))
    assert similar_sets.similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_search_equals_sql(spark, sf001):
    assert_same(queries.ranked_documents(spark, sf001), sf001, ranked_search.RANKED_DOCUMENTS_SQL)


def test_search_in_blocks_with_odd_rows(spark, monkeypatch):
    """Made-up documents: repeated, null and wordless ones, and one of 200,000 words."""
    docs = spark.createDataFrame([(1, "Red fox"), (2, "red-red FOX!"), (2, "red-red FOX!"), (3, None), (4, "?!"), (5, "fox " * 200_000), (6, "É é")],
                                 "doc_id long, text string")
    asked = spark.createDataFrame([(1, "the red red fox"), (2, None), (3, "É"), (4, "hen")], "item_id long, text string")
    whole = sorted(map(tuple, ranked_search.search(docs, asked).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", 1)
    assert sorted(map(tuple, ranked_search.search(docs, asked).collect())) == whole
    assert [(q, r, d) for q, r, d, _ in whole if q != 1] == [(3, 1, 6)]
    assert [d for q, _, d, _ in whole if q == 1] == [2, 2, 1, 5]
    assert ranked_search.search(docs.limit(0), asked).count() == 0 == ranked_search.search(docs, asked.limit(0)).count()


def plain_codes(rows):
    """The same codebooks from distances between all parts and all entries."""
    rows = sorted(rows)
    parts = np.split(np.array([[math.floor(1024 * x) for x in v] for _, v in rows], np.int64), 4, axis=1)
    books = [p[:256].copy() for p in parts]

    def nearest(x, book):
        apart = ((x[:, None] - book) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(4):
        for x, book in zip(parts, books):
            entry, _ = nearest(x, book)
            for e in set(entry.tolist()):
                book[e] = x[entry == e].sum(0) // (entry == e).sum()
    found = [nearest(x, b) for x, b in zip(parts, books)]
    digest = hashlib.sha256(",".join(str(c) for b in books for c in b.ravel().tolist()).encode()).hexdigest()
    return [(i, "".join(f"{int(e[r]):02x}" for e, _ in found), int(sum(d[r] for _, d in found)), digest) for r, (i, _) in enumerate(rows)]


@pytest.mark.parametrize("n", [1, 90, 700])
def test_codes_equal_comparing_all_entries(spark, n):
    """Made-up vectors with ties and repeats; unusable ones get no row."""
    values = np.random.default_rng(1).integers(-3, 4, (n, 8)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(9001, None), (9002, [None] * 8), (9003, [float("nan")] * 8), (9004, [float("inf")] + [0.0] * 7)]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, label int, code string")
    got = vector_codes.encode_vectors(table).select("id", "code", "error", "codebooks_sha256")
    assert sorted(map(tuple, got.collect())) == plain_codes(rows)
    assert vector_codes.encode_vectors(table.where("vec_id > 9000")).count() == 0
