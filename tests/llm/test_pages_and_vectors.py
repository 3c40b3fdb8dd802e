"""Page texts and near vectors on small inputs made up for the tests."""

import time

import numpy as np
import pytest

from taxilake.llm import embeddings, html


def page(body, head="<title>t</title><script>var a='</p>'</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body>"


def test_article_text_without_noise():
    found = html.Page(page("<nav><ul><li>Home</ul></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>one\n <b>two<br><p>three"
                           "<form><p>name</form><section id=comments><p>nice</section></article><footer>&copy;</footer>"))
    assert found.main_text(frozenset()) == "A & B\none two\nthree"
    assert html.Page("").main_text(frozenset()) == "" and html.Page("a < b & c").main_text(frozenset()) == "a < b & c"


@pytest.mark.parametrize("body", [
    "<body class='right-sidebar menu'><p>Text", "<body class=no-sidebar><p>Text", "<article class='post has-comments'><p>Text</article>",
    "<main id=social><p>Text</main>", "<div class=right-sidebar><main><p>Text</main></div>", "<h2 id=social-history>Text</h2>", "<h2 id=share>Text</h2>", "<section id=market-share><p>Text</section>"])
def test_names_that_only_hold_a_noise_word_keep_their_text(body):
    assert html.Page(body).main_text(frozenset()) == "Text"


def test_story_beside_article_cards_stays():
    cards = "<section><article><h3>Teaser</h3></article><article><h3>Other</h3></article></section>"
    story = "<div class='content'><h1>Story</h1><p>It goes on for a while.</p></div>"
    assert html.Page(story + cards).main_text(frozenset()) == "Story\nIt goes on for a while."
    assert html.Page("<div class=content><h1>Tale</h1><p>.</div><article><h3>Tease</h3></article>").main_text(frozenset()) == "Tale\n."
    assert html.Page("<div>Much longer text about the site</div><main><p>Short</main>").main_text(frozenset()) == "Short"


def test_repeated_text_does_not_outweigh_the_article(spark):
    top = "<div class=about>" + "What this site is about. " * 20 + "</div>"
    rows = [(k, f"https://h.example/{k}", f"{top}<article><p>Text {k}</article>") for k in range(40)]
    found = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.main_text for r in found} == {k: f"Text {k}" for k in range(40)}
    assert html.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("text", ["<a " * 300_000, "<a \"" * 250_000, "<div>" * 10_000 + "</section>" * 10_000 + "<p>x", "<p>x" * 50_000])
def test_broken_pages_take_time_in_proportion(text):
    start = time.perf_counter()
    html.Page(text)
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize("names", ["comments-container", "sidebar-inner", "advertisement-top", "cookie-notice-container", "ad", "box sidebar", "right-sidebar", "Cookie_Banner", "menu--open", "comment-17", "site-footer"])
def test_named_noise_goes(names):
    assert html.Page(f"<p>Text</p><div class='{names}'><p>noise</div>").main_text(frozenset()) == "Text"


@pytest.mark.parametrize("html_text", [
    "<head><title>t</title><body><article><p>One<p>Two</article>", "<head><meta charset=utf-8><style>p{}</style><p>One<p>Two",
    "<p>One<svg viewBox='0 0 1 1'/><p>Two", "<p>One<svg/><p>Two<svg><text>icon</text></svg>", "<p>One<svg><p>Two<svg><text>icon</text></svg>",
    "<p>One<noscript><p>Two", "<p>One<iframe src=a><p>Two", "<title-bar></title-bar><p>One<p>Two<script>var a = '<p>Three'"])
def test_missing_end_tags_keep_the_text_after_them(html_text):
    assert html.Page(html_text).main_text(frozenset()) == "One\nTwo"


def test_repeated_branches_go_and_odd_rows_stay(spark):
    rows = [(k, f"https://h.example/{k}", page(f"<div class=top>Same line</div><div class=body><p>Text {k} of its own</div>"), "x") for k in range(30)]
    rows += [(50, None, None, None), (51, "no url", "", "x"), (51, "no url", "<p>plain", "x")]
    found = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, MAIN_TEXT string")).collect()
    assert sorted((r.page_id, r.main_text) for r in found) == sorted(
        [(k, f"Text {k} of its own") for k in range(30)] + [(50, ""), (51, ""), (51, "plain")])


def test_copies_of_an_article_are_no_template(spark):
    copy = "<div id=post-7><p>Often copied</div>"
    bodies = [copy if k % 3 == 0 else f"<div id=post-{k + 100}><p>Text {k}</div>" for k in range(120)]
    rows = [(k, f"https://h.example/{k}", page(f"<nav>{k}</nav><div class=top>Same line</div>{body}")) for k, body in enumerate(bodies)]
    rows += [(200 + k, f"https://alone.example/{k}", page(copy)) for k in range(5)]
    found = {r.page_id: r.main_text for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: "Often copied" if k % 3 == 0 or k >= 200 else f"Text {k}" for k, *_ in rows}


@pytest.mark.parametrize("tile", [1024, 16])
def test_near_vectors_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 24))
    vectors = np.repeat(centres, 20, axis=0) + 0.25 * rng.standard_normal((120, 24)) * rng.random((120, 1))
    vectors[40:50] = vectors[40]
    labels = np.arange(120) % 2
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    least = np.arange(120)
    for _ in range(120):
        least = np.minimum(least, np.where(linked, least, 999).min(axis=1))
    odd = [(200, None, 0), (201, [0.0] * 24, 0), (202, [float("nan")] * 24, 0), (203, [None] * 24, 1), (204, [1.0], 1), (205, [], 1),
           (206, vectors[0].tolist(), None)]
    rows = [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(vectors, labels))] + odd
    found = {r.vec_id: tuple(r)[1:] for r in embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    want = {k: (int(linked[k].sum()), int(least[k]), bool(least[k] == k)) for k in range(120)}
    assert found == want | {i: (0, i, True) for i, *_ in odd}
