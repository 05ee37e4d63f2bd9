"""Classifiers by held-out accuracy, page texts on made-up pages, URL rules against a plain reading."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import batches, boosting, language, main_text, quality, queries, urls

ODD = [(-1, None), (-2, ""), (-3, "12 !? 34"), (-4, "x" * 300_000), (-5, "one two " * 200_000)]


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_quality_of_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_scores_odd_texts_and_learns_from_nothing(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ODD], "doc_id long, text string, statistics string")
    nothing = quality.fit(docs, spark.createDataFrame([(-1, None), (7, 1)], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, nothing).collect()} == {0.5}
    some = quality.fit(docs, spark.createDataFrame([(i, i % 2) for i, _ in ODD] * 2, "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in quality.score(docs, some).collect())


def test_statistics_do_not_depend_on_how_a_text_is_read(monkeypatch):
    text = "The red fox , fox fox 12 !\n" * 30 + "end end"
    whole = quality.statistics(text)
    for size in (1, 7, 40):
        monkeypatch.setattr(quality, "slices", lambda t, size=size: batches.slices(t, size))
        assert np.allclose(quality.statistics(text), whole)


def test_isotonic_means_never_fall():
    rng = np.random.default_rng(1)
    n, total = rng.integers(1, 9, 200).astype(float), rng.random(200)
    fitted = quality.isotonic(total * n, n)
    assert (np.diff(fitted) >= -1e-12).all() and np.isclose((fitted * n).sum(), (total * n).sum())


def test_language_of_held_out_documents(spark, tables):
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = queries.languages(spark, tables).where("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95


def test_language_of_odd_texts(spark):
    # Made-up lines in two invented languages.
    lines = [(i, ("mola keto rani " if i % 2 else "schrup trng flokz ") * (i % 5 + 1), "aa" if i % 2 else "bb") for i in range(60)]
    docs = spark.createDataFrame([*lines, (90, None, "aa"), (91, "mola", None)], "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert set(model.languages) == {"aa", "bb"}
    new = spark.createDataFrame([*ODD, (1, "RANI keto"), (2, "flokz, schrup")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(new, model).collect()}
    assert [got[i].lang_pred for i in (-1, -2, -3, 1, 2)] == ["und", "und", "und", "aa", "bb"]
    assert not any(got[i].near or got[i].score for i in (-1, -2, -3)) and got[1].near
    nobody = language.fit(docs.where("lang IS NULL"))
    assert {r.lang_pred for r in language.identify(new, nobody).collect()} == {"und"}


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    trees = boosting.fit_trees(x[:3000], y[:3000])
    assert ((trees.chance(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert boosting.fit_trees(x, np.ones(4000)).chance(x[:2]).min() > 0.99


# Made-up pages: the same article among different surroundings.
ARTICLE = "<h1>Title &amp; more</h1><p>First  line<br>goes on, with a <a href=/x>link</a>.<p>Short.</p><ul><li>One<li>Two</ul>"
EXPECTED = "Title & more\n\nFirst line goes on, with a link.\n\nShort.\n\nOne\n\nTwo"
AROUND = [
    "<body><nav><a href=/>Home</a></nav><article>{}</article><footer>&copy; us</footer>",
    "<body><header><p>Site name</p></header><main>{}<section class='comments'><p>Nice post, thanks a lot!</p></section></main>",
    "<body><div id=wrap><div class='cookie-notice'>We use cookies.</div><article>{}<form><label>Mail</label><button>Go</button></form>"
    "</article><aside><p>Other posts</p></aside></div>",
    "<html><head><title>T</title><style>p{{}}</style></head><body><script>var t='</p>';</script><div class='ad'>Buy</div>"
    "<div class='sidebar'><p>Links</p></div><article>{}<!-- end --></article></body></html>",
]


def test_main_text_of_made_up_pages(spark, tables):
    trees = main_text.fit(spark.read.parquet(f"{tables}/pages.parquet"))
    pages = [(i, a.format(ARTICLE), "x") for i, a in enumerate(AROUND)] + [(10, None, "x"), (11, "", "x"), (12, "<p", "x")]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(pages, "page_id long, html string, text string"),
                                                        trees).collect()}
    assert [got[i] for i in range(len(AROUND))] == [EXPECTED] * len(AROUND)
    assert got[10] == got[11] == ""


# Wrappers whose names also speak of surroundings.
WRAPPED = [
    "<body><form id=aspnetForm><nav><a href=/>Home</a></nav><article>{}</article><footer>&copy; us</footer></form>",
    "<body><div class='content has-sidebar'><article>{}</article><div class=sidebar><p>Links</p></div></div>",
    "<body><nav><a href=/>Home</a></nav><main class='with-sidebar'>{}<aside><p>Other posts</p></aside></main>",
    "<body><main><div class='no-comments'><article class='post social'>{}</article></div>"
    "<section class=comments><article class=comment><p>Nice post!</p></article></section></main>",
]


def test_wrappers_named_like_surroundings_keep_their_article(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("html")
    wrapped = [(i, a.format(ARTICLE)) for i, a in enumerate(WRAPPED)]
    made = spark.createDataFrame(wrapped, "page_id long, html string")
    for trees in (main_text.fit(pages), main_text.fit(made)):
        got = {r.page_id: r.text for r in main_text.extract(made, trees).collect()}
        assert [got[i] for i in range(len(WRAPPED))] == [EXPECTED] * len(WRAPPED)
    for _, html in wrapped:
        page = main_text.Page(html)
        assert "\n\n".join(b.text for b, holds in zip(page.blocks, page.answers()) if holds and b.text) == EXPECTED


# Articles with parts that are named like surroundings, or are no prose.
KEPT_PARTS = [
    ("<p class='related-work'>Related work is long and winding.</p>", "Related work is long and winding."),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p>", "So x=1 holds."),
    ("<header><h1>The title</h1></header><p>Text.</p>", "The title\n\nText."),
]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_articles_keep_all_their_parts(spark, data_dir, size):
    trees = main_text.fit(spark.read.parquet(f"{data_dir}/{size}/pages.parquet").select("html"))
    pages = [(i, f"<body><header><a href=/>Site</a></header><article>{ARTICLE}{part}</article><footer>Us</footer>") for i, (part, _) in enumerate(KEPT_PARTS)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(pages, "page_id long, html string"), trees).collect()}
    assert [got[i] for i in range(len(pages))] == [f"{EXPECTED}\n\n{text}" for _, text in KEPT_PARTS]


def test_deeply_nested_pages_take_time_in_proportion():
    began = time.monotonic()
    page = main_text.Page("<li><div>" * 20_000 + "text" + "</section>" * 20_000 + "<li>" * 20_000)
    assert time.monotonic() - began < 5
    assert [b.text for b in page.blocks if b.text] == ["text"]


@pytest.mark.parametrize("start", ["<head><title>T</title>", "<head><meta charset=utf-8><title>T</title><script>var a='<p>';</script>",
                                   "<!doctype html><title>T</title>", "<html><head><style>p{}</style></head>"])
def test_a_head_ends_at_the_first_thing_that_cannot_stand_in_it(start):
    for rest, texts in (("<article><p>Text</p></article>", ["Text"]), ("Loose text<p>Text", ["Loose text", "Text"])):
        assert [b.text for b in main_text.Page(start + rest).blocks if b.text] == texts


def test_main_text_without_helpful_markup(spark, tables):
    trees = main_text.fit(spark.read.parquet(f"{tables}/pages.parquet"))
    prose = "".join(f"<p>{'A made-up sentence that runs on for a while. ' * 6}</p>" for _ in range(6))
    menu = "<ul class=menu>" + "<li><a href=/a>Item</a></li>" * 8 + "</ul>"
    page = spark.createDataFrame([(1, f"<body>{menu}<div><div>{prose}</div></div><div class=footer>Imprint</div>")], "id long, html string")
    text = main_text.extract(page, trees).first().text
    assert text.count("\n\n") == 5 and "Item" not in text and "Imprint" not in text


def test_url_rules_and_parts(spark):
    rng = random.Random(6)
    made = [None, "", "no scheme/x", "http://A.NET", "http://a.net/", "HTTPS://Example.NET/en/1", "https://example.net/EN/1", "x://www.example.com/de/?q=//",
            "http://fr.org/fr/", "http://org/fr/x#y", "http://notnet/", "http://xnet/", "http://a.net?b=/", "http://é.net/ü", "http://a://b.net/c"]
    made += [f"http://{rng.choice('ab')}.example.{rng.choice(['net', 'com', 'org'])}/{rng.choice(['en', 'de', 'fr'])}/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(made)], "page_id long, url string, host string")
    labelled = urls.apply_rules(pages, queries.RULES).where("ruled IS NOT NULL").select("url", (F.col("ruled") == "block").alias("blocked"))
    rows = {r.page_id: r for r in urls.judge(pages, queries.RULES, urls.fit(labelled)).collect()}
    for i, url in enumerate(made):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [r for r in queries.RULES for h, _, p in [r.pattern.partition("/")]
                if ("." + host).endswith("." + h) and path.startswith("/" + p)]
        rule = max(fits, key=lambda r: len(r.pattern), default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule and rule.pattern)
        assert rows[i].verdict in ("allow", "block") and (rule is None or rows[i].verdict == rule.verdict)


def test_models_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality.score(docs, quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
    assert language.identify(docs, language.fit(docs)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract(pages, main_text.fit(pages)).count() == 0
    nothing = urls.apply_rules(pages, queries.RULES).select("url", F.lit(True).alias("blocked"))
    assert urls.judge(pages, queries.RULES, urls.fit(nothing)).count() == 0
