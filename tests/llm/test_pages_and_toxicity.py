"""Page text on made-up pages, toxicity on made-up labelled texts, and the pipeline."""

from __future__ import annotations

import random
from itertools import combinations

import corpus_pipeline
from repolens.llm.page_text import lines_of, page_texts, shared_lines
from repolens.llm.toxicity import stems_of, toxicity, without_toxic


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(7)
    for _ in range(200):
        a = draw.choices("abc", k=draw.randrange(7))
        b = draw.choices("abc", k=draw.randrange(7))
        found = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert all(x in rest for x in found)
        longest = max(
            (n for n in range(len(a) + 1) for x in combinations(a, n) if all(y in i for i in [iter(b)] for y in x)),
            default=0,
        )
        assert len(found) == longest


def test_page_texts(spark):
    article = "<nav>Menu</nav><article><h1>T &amp; U</h1><p>One\n two<br>three<p>Four<script>x()</script></article>"
    template = "<div>Top &nbsp; line</div><p>{}</p><div>Bottom line</div>"
    pages = [
        (1, "http://a.example/x/1", article + "<footer>f</footer>"),
        (2, "http://www.a.example/x/2?q=1", article),
        (3, "http://b.example/1", template.format("own words")),
        (4, "http://b.example/2", template.format("other words")),
        (5, "http://b.example/2", template.format("other words")),
        (6, None, "<p>No &lt;host&gt;"),
        (7, "http://[bad", None),
        (8, "http://c.example/", "<div class='ad'>Buy<article><p>Left open</p></article>"),
        (9, "http://d.example/", "<p>Kept</p><div class='user comments'><p>Gone</p></div><form>Gone"),
        (10, "http://e.example/", ""),
    ]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, host int")
    found = {r["page_id"]: r["text"] for r in page_texts(table.coalesce(1)).collect()}
    assert found == {
        1: "T & U\n\nOne two three\n\nFour",
        2: "T & U\n\nOne two three\n\nFour",
        3: "own words",
        4: "other words",
        5: found[5],
        6: "No <host>",
        7: "",
        8: "Left open",
        9: "Kept",
        10: "",
    }
    assert "other words" in found[5]
    assert page_texts(table.limit(0)).count() == 0


def test_layout_classes_do_not_hide_a_page_or_its_article():
    for name in ("has-sidebar", "no-sidebar", "nav-open"):
        html = f"<html class='{name}'><body class='{name}'><div class='sidebar'>Gone</div><p>Kept</p></body></html>"
        assert lines_of(html) == [("Kept", False)]
    for tag in ("article", "main"):
        kept = [("Kept", tag == "article")]
        assert lines_of(f"<{tag} class='post comments-open' id='share'><p>Kept</p></{tag}>") == kept
    comment = "<article class='post'>Kept<article class='comment'><p>Gone</p></article></article>"
    assert lines_of(comment) == [("Kept", True)]


def test_ordinary_markup_loses_no_text():
    """What site generators write: ids of headings, layout classes and elements that are never closed."""
    words = "Some words that fill the page."
    pages = {
        f"<article><section id='search'><h2 id='related-work'>Search</h2><p>{words}</section></article>": ["Search", words],
        f"<div class='has-sidebar'><p>{words}</p><div class='sidebar'>Gone</div></div>": [words],
        f"<div class='sidebar'><p>{words}</p></div>": [words],
        f"<ul><li class='share'>Gone<li>{words}<li>Two</ul>": [words, "Two"],
        f"<table><tr><td class=ad>Gone<td>{words}<tr><td>Two</table>": [words, "Two"],
        f"<p class=ad>Gone<div>{words}</div>": [words],
        f"<article><header><h1>Title</h1></header><p>{words}<script>x()</script> More<footer>Gone</footer></article>": ["Title", f"{words} More"],
        f"<article>{words}</article><div id='comments'><p>{'Gone. ' * 30}</p></div>": [words],
        f"<div>{words}</div><div class='site-nav menu-list'>Gone</div><div class='cookie-banner'>Gone</div>": [words],
        f"<p>{words}</p><article class='comment'>Gone</article>": [words],
    }
    assert {html: [line for line, _ in lines_of(html)] for html in pages} == pages


def test_pages_are_compared_with_the_nearest_that_is_no_copy(spark):
    template = "<main><p>Home / {}</p><p>{}</p><p>Contact us</p></main>"
    texts = {i: f"This is what only page {i // 4} of the site has to say, and no other one." for i in range(12)}
    pages = [(i, f"http://a.example/{i:02d}", template.format("Home", text)) for i, text in texts.items()]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    assert {r["page_id"]: r["text"] for r in page_texts(table).collect()} == texts


def _labelled(spark):
    """Ordinary sentences of made-up words; toxic ones carry inflected insults."""
    draw = random.Random(8)
    rows = []
    for i in range(900):
        words = [f"{draw.choice('bcdfg')}o{draw.choice('lmnrt')}{draw.randrange(99)}" for _ in range(60)]
        toxic = int(i % 4 == 0)
        for _ in range(4 * toxic):
            words[draw.randrange(60)] = "grumph" + draw.choice(("", "s", "ly", f"x{draw.randrange(99)}"))
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_stems_are_cut_by_letters_in_every_script():
    stems = [stem.decode() for stem in stems_of("Réeuxal réelle grumphs, привет 漢字かなabcdef")]
    assert stems == ["réeu", "réel", "grum", "прив", "漢", "字", "か", "な", "abcd"]


def test_toxicity_is_learned_and_applies_to_other_texts(spark):
    labelled = _labelled(spark)
    docs = labelled.select("doc_id", "text").union(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "!!"), (None, "grumphed")], "doc_id long, text string")
    )
    scored = toxicity(docs, labelled.where("doc_id % 3 > 0")).collect()
    assert len(scored) == 904 and all(0 <= r["toxicity"] <= 1 for r in scored)
    apart = [(r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored if (r["doc_id"] or -1) >= 0 and r["doc_id"] % 3 == 0]
    assert sum(apart) >= 0.97 * len(apart)


def test_nothing_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    assert without_toxic(docs, labels).count() == 1


def test_a_few_labels_make_no_text_toxic(spark):
    docs = spark.createDataFrame([(i, f"an ordinary text number {i}") for i in range(40)], "doc_id long, text string")
    for count in (2, 4, 10):
        labels = spark.createDataFrame([(i, i % 2) for i in range(count)], "doc_id long, toxic int")
        assert without_toxic(docs, labels).count() == 40


def test_pipeline_stages_pass_documents_on(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs, before = documents, documents.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == documents.columns, name
    assert 0.5 * before < docs.count() < before
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.count() > 0.5 * before
