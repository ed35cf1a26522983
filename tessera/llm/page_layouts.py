"""Labelled web pages of many layouts, for training models that find a page's main text.

Pages are put together from the parts that real sites have, under the names that sites give them, with
made-up words. Some sites use telling tags, some telling class names, and some neither, so a model also
has to learn from texts, links and neighbours.
"""

from __future__ import annotations

import random

#: Names of the containers of each part of a page: tags, then classes.
PARTS = {
    "menu": ("nav ul", "menu navbar navigation nav-links breadcrumb breadcrumbs topnav toolbar pagination tabs"),
    "header": ("header", "header masthead site-header page-header topbar logo branding"),
    "footer": ("footer", "footer site-footer copyright bottom legal colophon"),
    "sidebar": ("aside", "sidebar side-column related widget recommended popular trending tags share social author-box"),
    "notice": ("div dialog", "cookie-notice consent banner notice alert warning popup modal gdpr paywall"),
    "advert": ("div aside", "ad ads advert advertisement sponsored promo promotion teaser ad-slot"),
    "form": ("form", "form search login subscribe newsletter signup contact"),
    "comments": ("section div", "comments comment comment-list replies discussion reader-comments responses reviews disqus"),
    "article": ("article main", "article content post entry story article-body post-content entry-content main-text text body"),
}

#: Containers and classes that say nothing.
PLAIN_TAGS, PLAIN_NAMES = "div section".split(), "row col wrap inner box block container module left c1 c2".split()

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo xu za on er an in est ar ie ou é ü".split()


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 3, 4)))) for _ in range(n))


def _sentences(rng: random.Random, n: int) -> str:
    return " ".join(_words(rng, rng.randrange(3, 18)).capitalize() + rng.choice("...!?") for _ in range(n))


def _boilerplate(rng: random.Random, part: str) -> str:
    link = lambda: f'<a href="/{_words(rng, 1)}">{_words(rng, rng.randrange(1, 4))}</a>'
    items = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randrange(2, 8))) + "</ul>"
    prose = lambda n: f"<p>{_sentences(rng, rng.randrange(1, n))}</p>"
    if part == "menu":
        return rng.choice((items, lambda: " | ".join(link() for _ in range(5))))()
    if part == "header":
        return f"<div>{link()}</div>" + rng.choice(("", f"<h2>{_words(rng, 3)}</h2>", items()))
    if part == "footer":
        return rng.choice(("&copy; ", "Copyright 2020 ", "")) + _sentences(rng, 1) + rng.choice(("", items()))
    if part == "form":
        return f"<label>{_words(rng, 2)}</label><input name=x><select><option>{_words(rng, 1)}</select><button>{_words(rng, 1)}</button>" + rng.choice(("", prose(2)))
    if part == "comments":
        return f"<h3>{_words(rng, 2)}</h3>" + "".join(f"<div><b>{_words(rng, 1)}</b> {prose(5)}</div>" for _ in range(rng.randrange(1, 5)))
    if part == "sidebar":
        return f"<h3>{_words(rng, 2)}</h3>" + rng.choice((items, lambda: prose(3)))()
    return rng.choice((lambda: _sentences(rng, rng.randrange(1, 4)), lambda: prose(3) + link()))()


def _article(rng: random.Random) -> list[str]:
    """Blocks of an article, each with its text between tags."""
    blocks = [("h1", _words(rng, rng.randrange(2, 9)))]
    for _ in range(rng.randrange(1, 12)):
        tag = rng.choice(("p",) * 9 + ("h2", "blockquote", "li", "pre"))
        blocks.append((tag, _words(rng, 4) if tag == "h2" else _sentences(rng, rng.choice((1, 2, 4, 8)))))
    return blocks


def _container(rng: random.Random, part: str, telling: float) -> tuple[str, str]:
    """Opening and closing tag of a part; both tag and class may or may not tell what it is."""
    tags, names = PARTS[part]
    told = rng.random() < telling
    by_tag = told and rng.random() < 0.6
    tag = rng.choice((tags if by_tag else "div section").split())
    name = rng.choice(names.split()) if told and (not by_tag or rng.random() < 0.4) else rng.choice(PLAIN_NAMES)
    attribute = rng.choice(("class", "class", "id"))
    return (f'<{tag} {attribute}="{name}">' if rng.random() < 0.9 or not by_tag else f"<{tag}>"), f"</{tag}>"


def labelled_page(rng: random.Random) -> tuple[str, str]:
    """One page and its main text, a line for each block."""
    telling = rng.choice((1.0, 1.0, 0.9, 0.3))
    part = lambda name: "".join((lambda o, c: (o, _boilerplate(rng, name), c))(*_container(rng, name, telling)))
    blocks = _article(rng)
    inner = []
    for k, (tag, text) in enumerate(blocks):
        marked = text if rng.random() < 0.8 else f'<a href="/x">{text[:5]}</a>{text[5:]}'
        inner.append(f"<{tag}>{marked}</{tag}>" if tag != "p" or rng.random() < 0.9 else f"<p>{marked}")
        if k and rng.random() < 0.06:
            inner.append(part(rng.choice(("advert", "sidebar", "form", "notice"))))
    if rng.random() < 0.15:
        inner.append(part("comments"))
    opening, closing = _container(rng, "article", telling)
    before = [part(p) for p in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5]
    after = [part(p) for p in ("comments", "sidebar", "advert", "form", "footer") if rng.random() < 0.5]
    body = "".join(before) + opening + "".join(inner) + closing + "".join(after)
    if rng.random() < 0.4:
        tag = rng.choice(PLAIN_TAGS)
        body = f'<{tag} class="{rng.choice(PLAIN_NAMES)}">{body}</{tag}>'
    return f"<html><head><title>{blocks[0][1]}</title></head><body>{body}</body></html>", "\n".join(" ".join(t.split()) for _, t in blocks)


def labelled_pages(n: int, seed: int = 0) -> list[tuple[str, str]]:
    """``n`` pages with their main texts, the same ones for each ``seed``."""
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(n)]
