"""Article text of hand-written pages whose layouts the page model has not been fitted to; all content is made up."""

import re

import pytest

from trialframe.llm import page_text as PT
from trialframe.llm.labelled_pages import labelled_pages

TEXT = "<h1>A long road</h1><p>It began in spring, when nobody was looking.</p><p>By autumn all had changed.</p>"
PLAIN = "A long road It began in spring, when nobody was looking. By autumn all had changed."
FRAME = '<body><nav><a href="/">Home</a> <a href="/n">News</a></nav>{}<footer>All rights reserved.</footer></body>'


@pytest.fixture(scope="module")
def weights():
    return PT.train_page_model(labelled_pages())


@pytest.mark.parametrize("name", [
    "mw-parser-output", "prose", "field-item", "page-wrap", "lead", "hentry", "copy", "richtext module", "post__body", "td-ss-main",
    "node--type-page", "c-longform", "s7h2k", "markdown-body", "ArticleText", "rte", "single", "blog", "",
])
def test_article_is_kept_whatever_its_container_is_called(weights, name):
    assert PT.main_text(FRAME.format(f'<div class="{name}">{TEXT}</div>'), weights) == PLAIN
    assert PT.main_text(FRAME.format(f'<div id="app"><div class="{name}"><section>{TEXT}</section></div></div>'), weights) == PLAIN


@pytest.mark.parametrize("block", [
    "<p><a href='/a'>The report of the first year</a></p>", "<ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul>",
    "<h2><a href='/a'>What came next</a></h2>", "<table><tr><td><a href='/a'>1901</a></td><td>Rain</td></tr></table>",
])
def test_links_inside_an_article_are_part_of_it(weights, block):
    shown = " ".join(re.sub("<[^>]*>", " ", block).split())
    assert PT.main_text(FRAME.format(f"<article>{TEXT}{block}<p>The end.</p></article>"), weights) == f"{PLAIN} {shown} The end."


@pytest.mark.parametrize("other", [
    '<div class="gdpr-bar">We use cookies. Accept?</div>', '<div class="dfp-slot">Buy two, get one free.</div>',
    '<div id="disqus_thread"><p>First! I liked this a lot.</p><p>So did I, thanks for writing.</p></div>',
    '<div class="site-header"><p>The Daily Page</p></div>', '<section class="comments"><p>What a story.</p></section>',
    '<aside><p>Other readers also liked our guide to tea.</p></aside>', '<form><p>Your name</p><input></form>',
    '<div class="cookie-consent"><p>We value your privacy.</p></div>', '<div class="share-links"><a href="/">Send</a></div>',
])
@pytest.mark.parametrize("container", ["<article>{}</article>", '<div class="prose">{}</div>', '<div id="content">{}</div>'])
def test_what_stands_around_an_article_goes(weights, other, container):
    article = container.format(TEXT)
    assert PT.main_text(FRAME.format(other + article), weights) == PLAIN
    assert PT.main_text(FRAME.format(article + other), weights) == PLAIN


def test_deeply_nested_pages_are_read_whole(weights):
    assert PT.main_text("<div>" * 20_000 + "Deep down." + "</div>" * 20_000, weights) == "Deep down."
