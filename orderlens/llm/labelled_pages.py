"""Labelled pages on which the main-text model is trained.

The pages are laid out by rule from the words that web sites use for their parts, with
invented text, and labelled by ``data-main`` attributes. ``PAGES`` bounds the sample.
"""

from __future__ import annotations

import random

PAGES = 400

MAIN_NAMES = ("article-body entry-content post-content story-text main-content content text body-copy "
              "post entry story article page-content rich-text blog-post news-text hentry single-post "
              "main-article post-full").split()
OTHER_NAMES = ("ad ads advert advertisement sponsored promo banner sidebar side-column widget menu navbar "
               "navigation breadcrumb toolbar topbar masthead site-header site-footer footer copyright "
               "cookie-notice consent notice alert popup modal newsletter subscribe signup login search "
               "share social related recommended more-stories trending tags pagination pager comments "
               "comment-list comment reply respond discussion disqus reviews legal disclaimer").split()
WRAPPER_NAMES = "wrapper container page site row col layout inner outer grid".split()


def _words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice(("ba", "no", "ti", "re", "lu", "so", "en"))
                            for _ in range(rng.randint(1, 4))) for _ in range(count)) + "."


def _named(rng: random.Random, name: str) -> str:
    return f' {rng.choice(("class", "class", "id"))}="{name}"'


def _other(rng: random.Random) -> str:
    """A part that is not main text: by its element, by its name, or by both."""
    kind = rng.choice(("nav", "header", "footer", "aside", "form", "name", "name", "name", "name"))
    name = _named(rng, rng.choice(OTHER_NAMES)) if kind == "name" or rng.random() < 0.3 else ""
    tag = rng.choice(("div", "div", "section", "ul", "p", "aside")) if kind == "name" else kind
    size = rng.choice((3, 8, 20, 60))
    inside = rng.choice((
        lambda: _words(rng, size),
        lambda: "".join(f"<p>{_words(rng, size)}</p>" for _ in range(rng.randint(1, 4))),
        lambda: "<ul>" + "".join(f'<li><a href="/">{_words(rng, 2)}</a></li>'
                                 for _ in range(rng.randint(2, 7))) + "</ul>",
        lambda: f"<h1>{_words(rng, 2)}</h1><p>{_words(rng, size)}</p>",
        lambda: f"<h3>{_words(rng, 2)}</h3><div><p>{_words(rng, size)}</p></div>",
        lambda: "".join(f"<article{_named(rng, rng.choice(('comment', 'reply', 'related')))}>"
                        f"<p>{_words(rng, size)}</p></article>" for _ in range(3))))()
    return f'<{tag}{name} data-main="0">{inside}</{tag}>'


def _main(rng: random.Random) -> str:
    tag = rng.choice(("article", "article", "main", "div", "div", "section"))
    named = rng.random() < (0.85 if tag in ("div", "section") else 0.3)
    name = _named(rng, rng.choice(MAIN_NAMES)) if named else ""
    parts = [f"<h1>{_words(rng, rng.randint(1, 9))}</h1>"]
    for _ in range(rng.randint(1, 9)):
        size = rng.choice((1, 2, 6, 25, 80, 200))
        parts.append(rng.choice((
            lambda: f"<p>{_words(rng, size)}</p>", lambda: f"<p>{_words(rng, size)}</p>",
            lambda: f"<p>{_words(rng, size)}</p>", lambda: f"<h2>{_words(rng, 3)}</h2>",
            lambda: f"<blockquote><p>{_words(rng, size)}</p></blockquote>",
            lambda: f"<ul><li>{_words(rng, size)}</li><li>{_words(rng, 4)}</li></ul>",
            lambda: f"<table><tr><td>{_words(rng, 2)}</td><td>{_words(rng, 2)}</td></tr></table>",
            lambda: f"<pre>{_words(rng, size)}</pre>",
            lambda: f"<div>{_words(rng, size)}</div>"))())
        if rng.random() < 0.12:
            parts.append(_other(rng))
    return f'<{tag}{name} data-main="1">{"".join(parts)}</{tag}>'


def labelled_pages(count: int = PAGES, seed: int = 1) -> list[str]:
    """``count`` pages, always the same for a seed."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        before, main, after = ([_other(rng) for _ in range(rng.randint(0, 4))], _main(rng),
                               [_other(rng) for _ in range(rng.randint(0, 5))])
        if rng.random() < 0.08:  # the text stands in the body itself
            main = main[main.index(">") + 1:main.rindex("<")]
            pages.append(f'<html><body data-main="1">{"".join([*before, main, *after])}</body></html>')
            continue
        body = "".join([*before, main, *after])
        for _ in range(rng.randint(0, 2)):
            body = f"<div{_named(rng, rng.choice(WRAPPER_NAMES))}>{body}</div>"
        pages.append(f"<html><head></head><body>{body}</body></html>")
    return pages
