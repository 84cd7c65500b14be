"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import glob
import os
import random
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm import bpe, common, exact_dedup, fuzzy_lines, minhash, mixing, repeats, site_style, topk, toxicity, url_rules

SCHEMA = "doc_id long, text string, source string, kept string"


def words(seed, n):
    """Made-up text of n words."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(3, 9))) for _ in range(n))


BASE, OTHER = words(1, 120), words(2, 90)
ROWS = [
    (1, BASE, "a", "x"), (2, BASE, "b", None), (3, BASE.replace(" ", "  ", 1) + " tail", "a", "x"), (4, None, None, None),
    (5, "", "a", "x"), (6, OTHER, "b", "x"), (7, OTHER + "\n" + BASE[:300], "c", "x"), (7, OTHER + "\n" + BASE[:300], "c", "x"),
    (8, "é😀 " * 200, "a", "x"), (9, words(3, 20_000), "b", "x"), (None, "no id", "a", "x"), (10, "short", "", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_duplicates_keep_the_largest_id(docs):
    got = sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()), key=str)
    groups = {}
    for i, text, *_ in ROWS:
        groups.setdefault(text or "", []).append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    assert got == sorted(((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""]) for i, t, *_ in ROWS), key=str)


def test_encoding_equals_the_tokenizers_library(spark):
    texts = [None, "", "Don't  stop", "ΑΣ İx ½ 12", "<|endoftext|>a<|startoftext|>", "aaaa aaa", "é😀​", words(4, 500)]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tables = bpe.vocabulary()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in bpe.decode_ids(bpe.encode_texts(df, tables), tables).collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("most_pieces", [2000, 1])
def test_repeated_strings_are_removed_like_by_brute_force(docs, most_pieces):
    small = docs.where("doc_id is null or doc_id != 9")
    rows = {(r[0], r[1]) for r in ROWS if r[0] != 9}
    seen, want = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            gone[at:at + 100] |= piece in seen
            seen.add(piece)
        want[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    got = repeats.remove_repeats(small, most_pieces=most_pieces).collect()
    assert len(got) == len(ROWS) - 1
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)


def test_near_duplicates_share_a_class(docs):
    got = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    assert got[1].class_id == got[2].class_id == got[3].class_id == 1
    assert got[1].kept and not got[2].kept and not got[3].kept and got[3].n_links == 1
    assert all(got[i].class_id == i for i in (6, 7, 8, 9, 10)) and got[4].class_id == got[5].class_id == 4


@pytest.mark.parametrize("parts", [1, 16])
def test_shingle_counts_cover_all_documents(spark, parts):
    """A passage that one document in forty holds is counted whole, however the table is partitioned."""
    texts = [words(i, 30) + (" " + words(-1, 20) if i % 40 == 0 else "") for i in range(400)]
    found = minhash.corpus_weights(spark.createDataFrame([(t,) for t in texts], "text string").repartition(parts), "text")
    _, value, _ = minhash.shingles(texts)
    value, n = np.unique(value, return_counts=True)
    assert found.documents == 400 and dict(zip(found.keys, found.found)) == dict(zip(value[n > 1], n[n > 1]))


def test_blocks_of_half_alike_texts_give_only_similar_pairs():
    """Each text has a shared passage and words of its own; every pair looks close by its samples."""
    shared, weigh = words(70, 60), lambda value, count: count * (1.0 + value % np.uint64(3))
    texts = [f"{shared} {words(100 + i, 4 + i % 7 * 6)}" for i in range(40)]
    n = len(texts)
    group = pd.DataFrame({"bucket": 7, "i": 0, "j": 1, "own": [i % 2 for i in range(n)], "id": range(100, 100 + n), "part": [i % 5 for i in range(n)],
                          "text": texts, "samples": [np.zeros(4, np.int32)] * n, "bands": [np.array([i % 3 - 9, 7]) for i in range(n)]})
    owner, value, weight = minhash.weighted_shingles(texts, weigh)
    sets = [dict(zip(value[owner == i], weight[owner == i])) for i in range(n)]
    alike = lambda a, b: sum(min(w, b.get(v, 0)) for v, w in a.items()) >= 0.8 * sum(max(a.get(v, 0), b.get(v, 0)) for v in {*a, *b})
    # Texts of equal i % 3 share an earlier bucket, where they are compared.
    expected = {(100 + i, 100 + j) for i in range(n) for j in range(i + 1, n)
                if i % 5 != j % 5 and i % 2 != j % 2 and i % 3 != j % 3 and alike(sets[i], sets[j])}
    got = minhash.similar_in_block(group, 3, weigh, 0.8)
    assert expected and set(zip(got["a"], got["b"])) == expected and len(got) == len(expected)


def test_lines_keep_their_first_occurrence(spark):
    line = words(5, 40)
    near = line + " ab"
    rows = [(1, f"{line}\n\nA b.", "x"), (2, f"new words here\n{near}\na B!", "y"), (3, None, None), (4, "", "z"), (2, f"new words here\n{near}\na B!", "y")]
    got = fuzzy_lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines string")).collect()
    assert sorted(((r.doc_id, r.text, r.n_removed) for r in got), key=str) == sorted(
        [(1, rows[0][1], 0), (2, "new words here", 2), (2, "new words here", 2), (3, None, 0), (4, "", 0)], key=str)


def test_lines_with_small_spelling_differences_are_alike(spark):
    """Three of twelve words have one other letter each."""
    line = "the garden waste collection service clears household rubbish from an old shed"
    near = line.replace("the", "tha", 1).replace("an old", "on old").replace("from", "fram")
    got = {r.doc_id: r.n_removed for r in fuzzy_lines.dedup_lines(spark.createDataFrame([(1, line), (2, near)], "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 1}


def edits(a, b):
    """Edit distance of two strings."""
    row = np.arange(len(b) + 1)
    codes, places = np.array([ord(c) for c in b]), np.arange(len(b) + 1)
    for i, c in enumerate(a, 1):
        best = np.r_[i, np.minimum(row[1:] + 1, row[:-1] + (codes != ord(c)))]
        row = np.minimum.accumulate(best - places) + places
    return row[-1]


def test_lines_with_changed_long_words_are_found_like_by_brute_force(spark):
    """Every line has a later copy in which up to a fifth of the long words are replaced by others."""
    draw, rows = random.Random(8), []
    for i, n in enumerate([6, 8, 10, 12, 15, 20, 30, 50] * 12):
        line = words(1000 + i, n).split()
        long = [k for k, word in enumerate(line) if len(word) >= 5]
        near = line.copy()
        for k in draw.sample(long, draw.randint(1, max(1, len(long) // 5))):
            near[k] = "".join(draw.choices("qrstuvwxyz", k=len(line[k])))
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(near))]
    alike = {b for (_, x), (b, y) in zip(rows[::2], rows[1::2]) if edits(x, y) <= 0.2 * max(len(x), len(y)) + 1e-9}
    got = fuzzy_lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").collect()
    assert len(alike) > 60 and {r.doc_id for r in got} == alike


def test_lines_with_a_typing_error_in_every_third_long_word_are_found(spark):
    rows = []
    for i in range(60):
        line = [word for word in words(3000 + i, 200).split() if len(word) >= 5][:24]
        near = [f"{word[:2]}q{word[3:]}" if k % 3 == 1 else word for k, word in enumerate(line)]
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(near))]
    got = fuzzy_lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").collect()
    assert len(got) >= 54 and all(r.doc_id % 2 for r in got)


def test_keys_of_lines_of_unlike_lengths_are_dropped(spark):
    """Lines 1 and 2 share keys but not their length; 3 is the first with one more word."""
    start = "garden waste collection service"
    short, long = f"{start} clears household rubbish", f"{start} {words(77, 60)}"
    docs = spark.createDataFrame([(1, short), (2, long), (3, f"{short} too")], "doc_id long, text string")
    found = fuzzy_lines.line_keys(fuzzy_lines.text_lines(docs, "doc_id", "text"), 0.2, 5)
    ids = {r.line: r.id for r in found.where("pos is not null").collect()}
    kept = fuzzy_lines.shared_keys(found, 0.8)
    assert kept.where("pos is not null").count() == 3
    assert {ids[r.line] for r in kept.where("pos is null").collect()} == {1, 3}


def test_stored_results_leave_no_shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
    files = lambda: {*glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data")}
    counts, setting, before = spark.range(1000).groupBy(F.col("id") % 7).count(), spark.conf.get(common.SHUFFLE_CLEANUP), files()
    counts.collect()
    left = files()
    assert left - before
    assert len(common.stored(counts.toDF("k", "n"), "counts").collect()) == 7
    for _ in range(50):
        if files() <= left:
            break
        time.sleep(0.1)
    assert files() <= left and spark.conf.get(common.SHUFFLE_CLEANUP) == setting


def test_lines_are_found_by_about_half_as_many_keys_as_words(spark):
    """Long lines too: what is shuffled grows with the text."""
    rows = [(i, " ".join(word for word in words(5000 + i, 900).split() if len(word) >= 5)) for i in range(5)]
    lines = fuzzy_lines.text_lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    found = fuzzy_lines.line_keys(lines, 0.2, 5).where("pos is null").count()
    assert 0 < found <= 0.52 * sum(len(text.split()) for _, text in rows)


def test_site_rules_and_word_rules(spark):
    rules = [url_rules.site_rule("block", "net/"), url_rules.site_rule("allow", "example.net/en/"), url_rules.word_rule("block", "free bets")]
    urls = {"http://A.example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://example.net": ("example.net", "", None, "allow"),
            "http://x.net/": ("x.net", "/", "net/", "block"), "http://internet/": ("internet", "/", None, "allow"), None: ("", "", None, "allow"),
            "no address": ("", "", None, "allow"), "http://m.free-bets.org/": ("m.free-bets.org", "/", "free bets", "block")}
    df = spark.createDataFrame([(u, "clash") for u in [*urls, None]], "url string, host string")
    got = url_rules.filter_urls(df, rules).collect()
    assert len(got) == len(urls) + 1 and all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)


def test_mix_meets_its_targets(docs):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(ROWS)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and sum(r.size for r in own) == own[0].source_size
        assert own[0].target <= 3 * own[0].source_size
    mixed = mixing.mixed_documents(docs, mixing.mix_sources(docs))
    assert mixed.columns == docs.columns
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert abs(sum(count(r.text) for r in mixed.collect()) - sum(r.taken for r in got)) <= 2


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(0)
    vectors = r.integers(-20, 20, (300, 8))
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [1, None])]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, k=5, block_rows=64)
    want = []
    for q in range(0, 300, 20):
        score = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-score[i], i))[:5]
        want += [(q, n + 1, i, int(score[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == want


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<html><head><title>T</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>Head &amp; more</h1>"
            "<p><b>One<br>two<p>three  four</p><div class='comments'>me too</div></article><footer>&copy;</footer>")
    own = lambda i: f"<body><p>{words(i, 12)}</p><p>All pages say this.</p></body>"
    rows = [(0, "http://a.b/", page), (1, None, None), (2, "http://a.b/", "")] + [(i, "http://same.site/", own(i)) for i in range(3, 33)]
    got = {r.page_id: r.text for r in site_style.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[0] == "Head & more\nOne two\nthree four" and got[1] == got[2] == ""
    assert all(got[i] == words(i, 12) for i in range(3, 33))


def test_copies_of_one_article_are_no_boilerplate(spark):
    article = "<article>" + "".join(f"<p>{words(i, 12)}</p>" for i in range(3)) + "</article>"
    rows = [(i, f"http://a.b/story?from={i}", article) for i in range(40)]
    got = site_style.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.text for r in got} == {"\n".join(words(i, 12) for i in range(3))}


@pytest.mark.parametrize("page, text", [
    ("<div class='content no-sidebar'><p>menu</p><article>one</article></div>", "one"),
    ("<div class='site has-sticky-header'><nav>menu</nav><main><h1>one</h1></main></div>", "one"),
    ("<form><div class=share>menu</div><article>one</article></form>", "one"),
    ("<main><div class='no-sidebar'><h1>one</h1><article>two</article></div></main>", "one\ntwo"),
    ("<div class=sidebar><article class=ad>buy</article></div><p>one</p>", "one"),
    ("<article>one<div class=comments><article>me too</article></div></article><aside><article>more</article></aside>", "one"),
])
def test_marked_wrappers_keep_their_article(page, text):
    assert "\n".join(t for _, t in site_style.blocks(page)) == text


def test_words_are_counted_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(toxicity, "COUNTED_UNITS", 500)
    texts = pd.DataFrame({"text": [words(i % 20, 30) for i in range(60)], "toxic": [i % 2 for i in range(60)]})
    parts = list(toxicity.unit_counts(iter([texts[:25], texts[25:]])))
    monkeypatch.setattr(toxicity, "COUNTED_UNITS", 10**9)
    whole, = toxicity.unit_counts(iter([texts]))
    assert max(map(len, parts)) < 700 < len(whole)
    assert pd.concat(parts).groupby("unit").sum().equals(whole.set_index("unit").sort_index())


def test_toxic_words_are_learned_and_found(spark):
    """Made-up insults 'grolk...' mark the toxic texts."""
    text = lambda i: words(i, 60) + (f" grolk{i % 7} and grolkan " + words(-i, 40) + " grolker" if i % 5 == 0 else "")
    rows = [(i, text(i), int(i % 5 == 0)) for i in range(1, 400)]
    lexicon = toxicity.train(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    new = [(i, text(i)) for i in range(400, 500)] + [(0, None), (-1, "")]
    for r in toxicity.score_texts(spark.createDataFrame(new, "doc_id int, text string"), lexicon).collect():
        assert 0 <= r.score <= 1 and (r.score >= 0.3) == (r.doc_id % 5 == 0 and r.doc_id > 0)


def test_training_reads_the_texts_once(spark):
    """Made-up texts; each is counted when it is read."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        reads.add(1)
        return words(i, 20)

    numbers = spark.range(50)
    toxicity.train(numbers.select(text.asNondeterministic()("id").alias("text"), (F.col("id") % 2).alias("toxic")))
    assert reads.value == 50


@pytest.mark.parametrize("rows, prior", [
    ([("a", 0), ("a", 0), ("a", 1), (None, 0), ("", 0), ("b", None), ("c", 2)], 1 / 3), ([("a", 0), ("a", 0), (None, 0)], 0.5 / 3), ([], 0.5)])
def test_share_of_toxic_texts(spark, rows, prior):
    """Equal texts with equal labels count once, null ones as empty, and rows without a label not at all."""
    assert toxicity.train(spark.createDataFrame(rows, "text string, toxic int")).prior == pytest.approx(prior)


def test_passages_of_repeated_words_are_listed(spark):
    """Made-up insults, first apart from each other and then together again."""
    lexicon = toxicity.Lexicon(0.1, charge=0.05, decay=1.0, starts=0.05, scores={"grolk": 3.0, "grelk": 3.0})
    text = f"grolk grelk {words(1, 300)} grelk grolk"
    row = toxicity.score_texts(spark.createDataFrame([(text,)], "text string"), lexicon).first()
    once = toxicity.score_texts(spark.createDataFrame([(text[:-11] + "other words",)], "text string"), lexicon).first()
    assert [(p.first_word, p.last_word) for p in row.passages] == [(0, 1), (302, 303)]
    assert row.score == pytest.approx(once.score)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for f in (exact_dedup.exact_duplicates, minhash.near_duplicates, fuzzy_lines.dedup_lines, mixing.mix_sources, repeats.remove_repeats):
        assert f(none).count() == 0


def test_passing_results_go_and_lasting_ones_stay(spark):
    numbers = spark.range(5)
    with common.passing_results(spark):
        passing, lasting = common.stored(numbers, "numbers"), common.stored(numbers, "numbers", lasts=True)
        assert passing.count() == 5
    later = common.stored(numbers, "numbers")
    exists = lambda df: os.path.exists(os.path.dirname(df.inputFiles()[0].removeprefix("file://")))
    assert [exists(df) for df in (passing, lasting, later)] == [False, True, True]
