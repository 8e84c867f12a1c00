"""Article text of pages built in ways that the labelled pages do not show.

All pages are made up for the tests, some of them with deliberately broken markup.
"""

from __future__ import annotations

import pytest

from carewatch.llm import mainhtml

LONG = "These words tell a longer story about the river, the old mill and the people who lived beside it."
MORE = "In the second year the water rose, and they carried all that they had up to the church on the hill."

IN_ARTICLE = [
    ('<a title="The hidden valley">valley</a>', "valley"),
    ("<section id='discussion'><h2>Discussion</h2><p>What it means.</p></section>", "Discussion What it means."),
    ('<p class="legal">The law of rivers is old.</p>', "The law of rivers is old."),
    ("<p><a href=it's>A link</a> and text.</p><p>It's here.</p>", "A link and text. It's here."),
    ('<p><a href="x"">A link</a> and text.</p><p>"Here."</p>', 'A link and text. "Here."'),
    ('<p data-note="a > b">Greater.</p>', "Greater."),
    ("<p hidden>no</p><p style='display: none'>no</p><p aria-hidden=true>no</p><p>Seen.</p>", "Seen."),
    ("<div class='newsletter'>Get our letter every week.</div><div class='ad'>Buy this.</div>", ""),
    ("<div class='related'><a href=/a>Another story</a></div><ul class='share'><li>Send</li></ul>", ""),
]

PAGES = {
    "plain blocks": (
        f"<div><a href=/>Home</a></div><div>Menu</div><div><a href=/n>News</a></div><div><a href=/m>More</a></div><h1>The river</h1>"
        f"<div>{LONG}</div><h2>Later</h2><div>{MORE}</div><div><a href=/o>Older</a></div><div>Copyright 2020 A Company</div>",
        f"The river {LONG} Later {MORE}"),
    "tables": (
        f"<table><tr><td><a href=/>Start</a><td><a href=/b>Books</a></tr></table><table><tr><td>{LONG}</td></tr>"
        f"<tr><td>{MORE}</td></tr></table><center>All rights reserved.</center>", f"{LONG} {MORE}"),
    "named parts": (
        f"<div id='masthead'>The daily paper of the valley</div><div class='post-body'><h1>The river</h1><p>{LONG}</p>"
        f"<p>{MORE}</p><div class='footer'>About this paper and who writes it.</div></div>"
        f"<div class='comments'><p>{LONG}</p></div>", f"The river {LONG} {MORE}"),
    "main element": (
        f"<header><nav><a href=/>Home</a></nav></header><main><h1>The river</h1><p>{LONG}</p><aside>{MORE}</aside></main>"
        f"<footer>{MORE}</footer>", f"The river {LONG}"),
}


@pytest.fixture(scope="module")
def tree():
    return mainhtml.train_tree()


@pytest.mark.parametrize("markup, text", IN_ARTICLE)
def test_inside_an_article(tree, markup, text):
    page = f"<nav><a href=/>Home</a></nav><article><p>{LONG}</p>{markup}<p>{MORE}</p></article>"
    assert mainhtml.main_text(page, tree) == " ".join(filter(None, [LONG, text, MORE]))


@pytest.mark.parametrize("kind", PAGES)
def test_unseen_page(tree, kind):
    page, text = PAGES[kind]
    assert mainhtml.main_text(page, tree) == text


def test_the_tree_uses_words_and_neighbours(tree):
    def used(node):
        return set() if node.feature is None else {mainhtml.FEATURES[node.feature]} | used(node.low) | used(node.high)

    assert {"words", "links"} <= used(tree) and used(tree) & {"words_before", "links_before", "words_after", "links_after"}


@pytest.mark.parametrize("page", ["<a " + "=" * 300_000, "<a " + '="' * 100_000, "<a b='" * 50_000, "<" * 300_000])
def test_long_broken_markup(tree, page):
    assert len(mainhtml.main_text(page, tree)) <= len(page)


def test_very_long_text(tree):
    page = f"<article>{'<p>' + LONG + '</p>'}" + f"<p>{MORE}</p>" * 20_000 + "</article>"
    assert mainhtml.main_text(page, tree) == " ".join([LONG] + [MORE] * 20_000)
