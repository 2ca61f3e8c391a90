"""Small web pages whose blocks are labelled as article or not, to fit the page model on.

A page is built from common layouts. Texts are runs of neutral made-up words, so
only structure, tag and attribute names tell the labels apart.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore magna".split()

# Elements that hold an article, as (tag, attributes). Other pages name theirs in ways nobody can list.
ARTICLES = [
    ("article", ""), ("article", 'class="post"'), ("main", ""), ("main", 'id="content"'), ("div", 'class="article-body"'),
    ("div", 'id="main-content"'), ("div", 'class="post-content"'), ("div", 'class="entry"'), ("section", 'class="story text"'),
    ("div", 'id="content"'), ("div", 'class="content"'), ("div", 'id="article"'), ("div", 'class="story"'), ("div", 'role="main"'),
]

# Elements around an article that say so by their tag, as (tag, kind of filling).
AROUND_TAGS = [("nav", "links"), ("header", "line"), ("header", "links"), ("footer", "line"), ("footer", "links"), ("aside", "links"), ("aside", "text"), ("form", "form")]

# Common words in the class, id or role of elements around an article, by the kind of filling.
AROUND_NAMES = {
    "links": "nav navbar navigation menu submenu breadcrumb breadcrumbs pagination pager toolbar topbar related recommended trending popular "
    "share sharing social follow tags",
    "line": "header masthead banner footer colophon copyright legal cookie cookies consent gdpr privacy notice alert popup modal dialog overlay "
    "newsletter subscribe signup paywall toast ad ads advert advertisement sponsored sponsor promo promotion dfp adsense taboola outbrain",
    "text": "sidebar aside widget notice alert ad ads advert advertisement sponsored promo comment comments disqus replies reply respond discussion",
    "form": "search login signup subscribe newsletter form",
}


def _made_up(rng: random.Random) -> str:
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))


def _around(rng: random.Random) -> tuple[str, str, str]:
    """(tag, attributes, kind of filling) of an element that is no part of the article."""
    draw = rng.random()
    if draw < 0.3:
        tag, kind = rng.choice(AROUND_TAGS)
        return tag, rng.choice(["", f'class="{_made_up(rng)}"']), kind
    if draw < 0.37:
        # Only its links give this one away.
        return "div", f'class="{_made_up(rng)}"', "links"
    kind = rng.choice(["links", "line", "line", "text", "text", "form"])
    name = rng.choice(AROUND_NAMES[kind].split())
    name = rng.choice([name, name, f"{name}-{_made_up(rng)}", f"{_made_up(rng)}_{name}"])
    return rng.choice(["div", "div", "section", "ul" if kind == "links" else "div"]), f'{rng.choice(["class", "id"])}="{name}"', kind


def _text(rng: random.Random, least: int, most: int) -> str:
    return " ".join(rng.choices(_WORDS, k=rng.randint(least, most))).capitalize() + "."


def _filling(rng: random.Random, kind: str) -> str:
    if kind == "links" and rng.random() < 0.3:
        return " ".join(f"<a href='/'>{_text(rng, 1, 4)}</a>" for _ in range(rng.randint(1, 7)))
    if kind == "links":
        return "".join(f"<li><a href='/'>{_text(rng, 1, 4)}</a></li>" for _ in range(rng.randint(2, 7)))
    if kind == "form":
        return f"<label>{_text(rng, 1, 4)}</label><input><button>{_text(rng, 1, 2)}</button>"
    if kind == "line":
        return _text(rng, 2, 20)
    return "".join(f"<p>{_text(rng, 5, 60)}</p>" for _ in range(rng.randint(1, 4)))


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_text(rng, 2, 10)}</h1>"]
    for _ in range(rng.randint(1, 8)):
        parts.append(
            rng.choice(
                [
                    f"<p>{_text(rng, 1, 120)}</p>", f"<p>{_text(rng, 5, 90)}</p>", f"<p><b>{_text(rng, 1, 9)}</b> {_text(rng, 9, 50)}",
                    f"<h2>{_text(rng, 1, 8)}</h2>", f"<ul><li>{_text(rng, 2, 20)}</li><li>{_text(rng, 2, 20)}</li></ul>",
                    f"<blockquote>{_text(rng, 5, 40)}</blockquote>", f"<p>{_text(rng, 3, 30)} <a href='/'>{_text(rng, 1, 3)}</a></p>",
                    f"<div><p>{_text(rng, 5, 60)}</p></div>", f"<table><tr><td>{_text(rng, 1, 5)}</td></tr></table>",
                    f"<p><a href='/'>{_text(rng, 2, 12)}</a></p>", f"<h2><a href='/'>{_text(rng, 1, 8)}</a></h2>",
                    f"<ul><li><a href='/'>{_text(rng, 1, 5)}</a></li><li><a href='/'>{_text(rng, 1, 5)}</a></li></ul>",
                    f'<div class="{_made_up(rng)}"><p>{_text(rng, 5, 60)}</p></div>',
                    f"<pre><code>{_text(rng, 3, 20)}</code></pre>", f"<figure><figcaption>{_text(rng, 3, 12)}</figcaption></figure>",
                ]
            )
        )
    return "".join(parts)


def labelled_pages(count: int = 800, seed: int = 5) -> Iterator[str]:
    """Pages in which data-main="1" or "0" labels an element and all below it, down to the next label.

    What stands in the page itself counts as article, unless its element says
    otherwise: half of the articles lie in elements with telling names, the
    others in elements with made-up names or none, or in the body.
    """
    rng = random.Random(seed)
    for _ in range(count):
        around = []
        for tag, attributes, kind in (_around(rng) for _ in range(rng.randint(0, 9))):
            around.append(f'<{tag} {attributes} data-main="0">{_filling(rng, kind)}</{tag}>')
        split, inner = rng.randint(0, len(around)), rng.randint(0, 2)
        unnamed = [("div", ""), ("section", ""), *[("div", f'{rng.choice(["class", "id"])}="{_made_up(rng)}-{_made_up(rng)}"')] * 4]
        tag, attributes = rng.choice(ARTICLES if rng.random() < 0.5 else unnamed)
        inside = "".join(around[:inner])
        body = f'<{tag} {attributes} data-main="1">{_article(rng)}{inside}{_article(rng) if inner else ""}</{tag}>'
        if rng.random() < 0.4:
            body = f'<div class="{rng.choice(["container", "wrapper", "page", "row", _made_up(rng)])}">{body}</div>'
        if rng.random() < 0.15:
            body = _article(rng)
        yield f"<html><head><title>{_text(rng, 2, 9)}</title></head><body data-main='1'>" + "".join(
            [*around[inner:split], body, *around[max(split, inner) :]]
        ) + "</body></html>"
