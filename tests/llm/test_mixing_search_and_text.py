"""Mixing, vector search, page text and the two classifiers, on small tables with odd rows."""

import math
import random
from collections import Counter

import numpy as np

from orderlake.llm import language, mixing, page_text, quality, vector_search


def test_sources_come_near_their_targets(spark):
    random.seed(1)
    sizes = {i: random.choice([0, 1, 5, 40, 300]) for i in range(300)}
    names = {i: random.choice(["a", "a", "a", "b", "c", "é", None]) for i in sizes}
    rows = [(i, None if i == 0 else "w " * n, names[i], 1) for i, n in sizes.items()]
    sizes[0] = 0
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mixed(table).collect()
    assert {row.doc_id: row["size"] for row in found} == sizes
    taken, target = Counter(), {}
    for row in found:
        assert row.taken in (0, row["size"], 2 * row["size"]) and row.target <= 2 * row.source_size
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert math.isclose(sum(target.values()), 1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= max(5, 0.02 * target[s]) for s in target)
    again = mixing.mixed(table.repartition(5)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in found}
    assert mixing.mixed(table.limit(0)).count() == 0


def test_search_equals_brute_force(spark):
    random.seed(2)
    rows = [(i, [random.gauss(i % 3, 0.2) for _ in range(4)]) for i in range(120)]
    rows += [(7, rows[7][1]), (130, None), (131, [1.0, None]), (132, [math.nan]), (133, [math.inf]), (134, []), (135, [9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    valid = [(i, np.floor(np.array(v) * 256)) for i, v in rows if v is not None and None not in v and all(map(math.isfinite, v))]
    expected = []
    for place, (query, a) in enumerate(valid):
        if query % 10 == 0:
            scores = [(-int(a[: len(b)] @ b[: len(a)]), i) for other, (i, b) in enumerate(valid) if other != place]
            expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, vector_search.top_k(table, "vec_id % 10 = 0", pivots=8).collect())) == sorted(expected)


def test_marked_articles_are_kept_whole():
    page = """<html><head><title>t</title></head><body><header>top</header><nav><a href="/">home</a></nav><article><h1>A &amp; B</h1>
    <p>one <b>two<br>three<p>four<div class="newsletter">sign up</div><script>var t = "</p>";</script><section id="comments">c</section>
    </article><aside>more</aside><footer>end</footer>"""
    assert page_text.blocks(page) == (["A & B", "one two three", "four"], True)
    assert page_text.blocks(None) == page_text.blocks("") == ([], False)


def test_class_names_of_wrappers_drop_no_article():
    for opening in (
        '<div class="has-sidebar"><article>',
        '<div class="sidebar widget"><div id="search"><main>',
        '<article class="post comments-open">',
        '<article class="post comments">',
        '<div class="banner" role="main">',
        '<div data-id="menu" title="the class=ad rule"><p>',
    ):
        assert page_text.blocks(f"{opening}the text")[0] == ["the text"], opening
    page = '<div class="sidebar"><p class="ad">buy</p><article>text<span class="share">tell</span></article></div><div class="ad">more</div>'
    assert page_text.blocks(page) == (["text"], True)
    assert page_text.blocks('<div class="Cookie-Banner">ok?</div><div class="download">text') == (["text"], False)


def test_comments_teasers_and_adverts_go_though_they_are_articles():
    page = """<article><p>main</p><label>a label</label><div class="ad-box">buy</div><div class="article-comments">c0</div>
    <article class="comment">c1</article></article><section id="comments"><article>c2</article></section>
    <div class="related-posts"><article>another story</article></div>"""
    assert page_text.blocks(page) == (["main", "a label"], True)
    assert page_text.blocks(f'<div class="widget">{page}</div>') == (["main", "a label"], True)


def test_a_passage_that_pages_quote_stays(spark):
    quote = " ".join(f"quoted{i}" for i in range(12))
    rows = [(i, "http://h/", f"<p>page {i} quotes: {quote} and goes on</p><div>{quote} again</div>") for i in range(3)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"page {i} quotes: {quote} and goes on" for i in range(3)}


def test_icons_closed_in_their_own_tag_hide_no_text():
    page = '<nav><svg class="icon" /></nav><article>one<math/> two<svg><text>icon</text></svg></article>'
    assert page_text.blocks(page) == (["one", "two"], True)


def test_text_that_pages_of_a_host_share_is_dropped_where_no_article_is_marked(spark):
    shared = " ".join(f"shared{i}" for i in range(15))
    rows = [(i, "http://h/", f"<div>{shared}</div><p>{i}own text {i}") for i in range(4)] + [(9, "http://other/", f"<p>{shared}"), (10, None, None)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {**{i: f"{i}own text {i}" for i in range(4)}, 9: shared, 10: ""}


def test_copies_of_an_unmarked_page_keep_their_text(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(i, f"http://h/{i}", f"<p>{text}") for i in range(3)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [row.text for row in found] == [text] * 3


def test_words_without_a_label_get_vectors_from_their_use(spark):
    # Made up for the test: "zebra" and "okapi" are used alike, in documents without labels only.
    rows = [(i, f"the {('zebra', 'okapi')[i % 2]} grazes here") for i in range(40)] + [(100 + i, "good words") for i in range(5)]
    documents = spark.createDataFrame(rows + [(200, None)], "doc_id long, text string").repartition(3)
    vectors = quality.fit(documents, spark.createDataFrame([(100 + i, 1) for i in range(5)], "doc_id long, quality int")).vectors
    a, b = (vectors[quality.Slots()[word]] for word in ("zebra", "okapi"))
    assert a @ b / np.linalg.norm(a) / np.linalg.norm(b) > 0.4
    places, signs = quality.random_ones()
    expected = np.zeros(quality.SIZE)
    for word in ("the", "grazes", "here"):
        np.add.at(expected, places[quality.Slots()[word]], 20 * signs[quality.Slots()[word]])
    assert quality.word_contexts(documents)[quality.Slots()["okapi"]].tolist() == expected.tolist()


def test_classifiers_on_made_up_texts(spark):
    # Made up for the test: two "languages" and shouted junk.
    random.seed(5)
    words = {"xx": ["lorem", "ipsum", "dolor", "amet"], "yy": ["zwolf", "boxkampf", "jagte", "quer"]}
    rows, labels = [], []
    for i in range(300):
        name, bad = random.choice(["xx", "yy"]), i % 4 == 0
        text = " ".join(random.choices(words[name], k=30))
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text, name, "own column"))
        labels.append((i, int(not bad)))
    rows += [(1000, None, None, None), (1001, "", "xx", None), (1002, "123 !?", None, None), (1003, "lorem ipsum " * 30_000, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    found = {row.doc_id: row for row in quality.score_documents(documents, known).collect()}
    assert len(found) == len(rows) and all(0 <= row.score <= 1 for row in found.values())
    held = [(found[i].predicted, good) for i, good in labels if found[i].held_out]
    assert len(held) > 20 and np.mean([a == b for a, b in held]) > 0.95
    assert quality.keep_good(documents, known).columns == documents.columns
    named = {row.doc_id: row for row in language.identify(documents, language.fit(documents)).collect()}
    assert all(named[i].lang_pred == name for i, _, name, _ in rows[:300])
    assert [named[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xx"]


def test_columns_of_any_name_pass_through_the_mix_and_the_classifier(spark):
    schema = "doc_id long, text string, source string, taken_copy string, taken_copies string, own_score string, score string"
    documents = spark.createDataFrame([(i, "some words here", "s", "a", "b", "c", "d") for i in range(20)], schema)
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    for found in (mixing.mix_documents(documents), quality.keep_good(documents, labels)):
        assert found.columns == documents.columns and {tuple(r)[3:] for r in found.collect()} == {("a", "b", "c", "d")}


def test_pages_and_vectors_of_empty_tables(spark):
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
    assert vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id = 0").isEmpty()
