"""Page texts, toxic passages and vector search on small made-up rows that once went wrong, and clashing column names."""

import random
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadflow.llm import fuzzy_lines, site_style, topk, toxicity, url_rules


def prose(seed, n=12):
    """Made-up text of n words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(n))


def texts(spark, pages):
    rows = [(i, "http://site.example/", page) for i, page in enumerate(pages)]
    found = site_style.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize("page, text", [
    ("<article><header class='entry-header'><h1>Title</h1></header><p>one</p></article>", "Title\none"),
    ("<article><div class='article-header'><h1>Title</h1></div><p>one</p></article>", "Title\none"),
    ("<div class='page no-sidebar'><p>one</p></div>", "one"),
    ("<div class='site-header'><p>menu</p></div><p>one</p><div class='page-sidebar'>more</div>", "one"),
    ("<table><tr><td>one<td>two<tr><td>three<table><tr><td>four</table></table><p>five", "one\ntwo\nthree\nfour\nfive"),
])
def test_names_that_do_not_mark_an_element(page, text):
    assert "\n".join(t for _, t in site_style.blocks(page)) == text


def test_headings_of_many_pages_stay_with_their_text(spark):
    pages = [f"<article><h1>{prose(i, 3)}</h1><h2>Ingredients</h2><p>{prose(i)}</p></article>" for i in range(40)]
    assert texts(spark, pages) == [f"{prose(i, 3)}\nIngredients\n{prose(i)}" for i in range(40)]


def test_numbered_pages_share_their_boilerplate(spark):
    pages = [f"<body id=p{i} class='postid-{i}'><p>{prose(i)}</p><div>All rights reserved</div></body>" for i in range(40)]
    assert texts(spark, pages) == [prose(i) for i in range(40)]


def test_unclosed_cells_do_not_nest():
    cells = site_style.blocks("<table><tr>" + "<td>x" * 20_000)
    assert len(cells) == 20_000 and len(set(cells)) == 1 and len(cells[0][0]) < 40


def brute_force_segments(hits, charge):
    """Maximal segments by their recursive definition: the best segment of a stretch, then those left and right of it."""
    scores = {i: s for i, s in hits}
    line = [scores.get(i, -charge) for i in range(hits[-1][0] + 1)] if hits else []

    def search(low, high):
        best = max(((sum(line[a:b]), a - b, -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
        return search(low, best[3]) + [(best[3], best[4] - 1, best[0])] + search(best[4], high) if best[0] > 0 else []

    return search(0, len(line))


def test_segments_equal_brute_force():
    draw = random.Random(4)
    for _ in range(150):
        # Multiples of 1/8 add up exactly, so ties are ties.
        hits = [(i, draw.randint(1, 40) / 8 + i / 2**20) for i in range(24) if draw.random() < 0.4]
        got = toxicity.segments(hits, 1.125)
        want = brute_force_segments(hits, 1.125)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_segments_take_linear_time():
    """Scattered hits, each of them a segment that starts lower than all before it."""
    def seconds(n):
        hits = [(40 * i, 1.0) for i in range(n)]
        start = time.process_time()
        assert len(toxicity.segments(hits, 0.05)) == n
        return time.process_time() - start

    assert min(seconds(200_000) for _ in range(2)) < 40 * max(seconds(20_000) for _ in range(3))


def test_repeated_queries_count_once(spark):
    vectors = [(i, [i % 7, i % 5, i % 3]) for i in range(60)]
    once = topk.top_k(spark.createDataFrame(vectors, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, k=5)
    again = topk.top_k(spark.createDataFrame(vectors + [vectors[20]] * 3, "vec_id long, vector array<long>"),
                       F.col("vec_id") % 20 == 0, k=5)
    own = lambda found: sorted(tuple(r) for r in found.collect() if r.query_id == 20)
    assert own(once) == own(again) and len(own(once)) == 5


def test_columns_with_names_used_inside_stay(spark):
    names = ["_low", "low", "site", "_host", "host_", "_url", "address", "best_rule", "_id", "doc", "_drop", "drop", "_judged", "judged"]
    rows = [(i, "http://a.example/x", "one two three four five", *names) for i in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, url string, text string, " + ", ".join(f"`{n}` string" for n in names))
    rule = url_rules.site_rule("block", "a.example/")
    lexicon = toxicity.Lexicon(0.1, scores={"grolk": 3.0})
    for found in (site_style.main_text(docs, html_col="text", out_col="main"), url_rules.filter_urls(docs, [rule]),
                  fuzzy_lines.dedup_lines(docs), toxicity.score_texts(docs, lexicon)):
        assert [tuple(r[n] for n in names) for r in found.collect()] == [tuple(names)] * 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, url string, text string, vector array<long>, toxic int")
    lexicon = toxicity.train(none)
    found = (site_style.main_text(none, html_col="text"), url_rules.filter_urls(none, []), toxicity.score_texts(none, lexicon),
             topk.top_k(none, F.lit(True), id_col="doc_id"))
    assert all(f.count() == 0 for f in found)


def test_groups_of_vectors_give_the_same_neighbours_as_brute_force():
    """Many equal scores, repeated ids."""
    draw = np.random.default_rng(3)
    centres = draw.integers(-400, 400, (6, 5))
    x = centres[draw.integers(0, 6, 1500)] + draw.integers(-3, 4, (1500, 5))
    rows = pd.DataFrame({"id": np.r_[0:1490, 0:10], "vector": [*x]})
    rows["pivots"] = [np.linalg.norm(centres - v, axis=1) for v in x]
    queries = rows.iloc[:60].assign(asked=range(60))
    got = topk.search_block(queries, rows, 7)
    for asked, query, vector in zip(queries["asked"], queries["id"], queries["vector"]):
        best = sorted((-int(vector @ v), i) for i, v in zip(rows["id"], x) if i != query)[:7]
        assert sorted(zip(-got["score"][got["asked"] == asked], got["vec_id"][got["asked"] == asked])) == best
