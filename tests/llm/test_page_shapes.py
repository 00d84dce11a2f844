"""Shapes of web pages whose article must survive.  All pages are made up."""

from __future__ import annotations

import pytest

from harborline.llm.pages import blocks_of

TEXT = "<h1>Title</h1><p>The body of it.</p>"


@pytest.mark.parametrize("page", [
    f'<div class="has-sidebar"><p>Menu</p><article>{TEXT}</article></div><div class="sidebar">Links</div>',
    f'<article class="post category-social">{TEXT}</article>',
    f'<main class="search-results">{TEXT}</main><footer>End</footer>',
    f'<div id="page-header-wrap"><div><main role="main">{TEXT}</main></div></div>',
    f'<article>{TEXT}</article><div id="comments"><article class="comment-body">I disagree</article></div>',
    f'<article>{TEXT}</article><article class="comment">I disagree</article>',
    f'<aside><article>Teaser</article></aside><article>{TEXT}<div class="share-buttons">Share</div></article>',
])
def test_article_is_kept_and_nothing_else(page):
    assert [text for text, settled in blocks_of(page) if settled] == ["Title", "The body of it."]


def test_formulas_are_content():
    [(text, _)] = blocks_of("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>")
    assert "".join(text.split()) == "Sox=2holds."
