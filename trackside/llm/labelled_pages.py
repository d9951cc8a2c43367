"""Labelled web pages for training: made-up layouts in which every text block is known to be article or not."""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "ba ko ri ten mu sal vo dri nep lo ga shi fer tun quo len".split()
BODY = ["article", "main", "div class=content", "div class=post-body", "div id=article", "section class=entry-content", "div class=story", "div"]
MENU = ["nav", "div class=menu", "ul class=navigation", "div id=navbar", "header", "div class=breadcrumbs", "div class=topbar"]
BESIDE = ["aside", "div class=sidebar", "div id=related", "div class=widget", "div class=recommended", "section class=trending"]
ADVERT = ["div class=ad", "div class=advert", "div class=ads", "div class=sponsored", "div class=promo", "div class=banner", "div id=advertisement"]
NOTICE = ["div class=cookie-notice", "div class=notice", "div id=consent", "div class=alert", "div class=newsletter", "div class=popup", "div class=disclaimer"]
COMMENT = ["div class=comments", "section id=comments", "ol class=comment-list", "div class=discussion", "div class=replies", "div id=disqus"]
FOOT = ["footer", "div class=footer", "div id=copyright", "div class=legal"]


def _sentence(rng: random.Random, n: int) -> str:
    names = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]
    return " ".join(names).capitalize() + rng.choice([".", ".", ".", "?", "!", ""])


def _inside(tag: str, html: str) -> str:
    return f"<{tag}>{html}</{tag.split()[0]}>"


def _text(rng: random.Random, keep: bool, long: bool) -> str:
    body = " ".join(_sentence(rng, rng.randint(2, 25)) for _ in range(rng.randint(1, 6 if long else 2)))
    return _inside(f"p data-main={int(keep)}", body)


def _extra(rng: random.Random, tag: str) -> str:
    """Anything around the article: links, short or long texts, or a form."""
    kind = rng.randrange(4)
    if kind == 0:
        items = "".join(f"<li data-main=0><a href=x>{_sentence(rng, rng.randint(1, 5))}</a></li>" for _ in range(rng.randint(2, 7)))
        return _inside(tag, items if tag[:2] in ("ul", "ol") else f"<ul>{items}</ul>")
    if kind == 1:
        return _inside(tag, f"<form data-main=0>{_sentence(rng, 3)}<input><button>{_sentence(rng, 1)}</button></form>")
    if kind == 2:
        return f"<{tag} data-main=0>{_sentence(rng, rng.randint(2, 30))}</{tag.split()[0]}>"
    return _inside(tag, "".join(_text(rng, False, rng.random() < 0.4) for _ in range(rng.randint(1, 4))))


def labelled_pages(count: int = 300, seed: int = 7) -> Iterator[str]:
    """Pages whose blocks carry ``data-main``: 1 for article text, 0 for everything else."""
    rng = random.Random(seed)
    for _ in range(count):
        heading = f"<h1 data-main=1>{_sentence(rng, rng.randint(1, 12))}</h1>"
        parts = [heading] if rng.random() < 0.85 else []
        for _ in range(rng.randint(1, 14)):
            turn = rng.random()
            if turn < 0.08:
                parts.append(f"<h2 data-main=1>{_sentence(rng, rng.randint(1, 7))}</h2>")
            elif turn < 0.14:
                parts.append("<ul>" + "".join(f"<li data-main=1>{_sentence(rng, rng.randint(2, 14))}</li>" for _ in range(3)) + "</ul>")
            elif turn < 0.18:
                parts.append(f"<blockquote data-main=1>{_sentence(rng, rng.randint(4, 20))}</blockquote>")
            elif turn < 0.22:
                parts.append(f"<table><tr><td data-main=1>{_sentence(rng, 2)}</td><td data-main=1>{_sentence(rng, 3)}</td></tr></table>")
            elif turn < 0.32:
                parts.append(_extra(rng, rng.choice(ADVERT + NOTICE + BESIDE)))
            else:
                parts.append(_text(rng, True, True))
        if rng.random() < 0.3:
            parts.append(_extra(rng, rng.choice(COMMENT)))
        page = [_extra(rng, rng.choice(MENU)) for _ in range(rng.randint(0, 2))]
        page += [_extra(rng, rng.choice(ADVERT + NOTICE)) for _ in range(rng.randint(0, 2))]
        page.append(_inside(rng.choice(BODY), "".join(parts)))
        page += [_extra(rng, rng.choice(x)) for x in (BESIDE, COMMENT, ADVERT, NOTICE, FOOT) if rng.random() < 0.5]
        html = "".join(page)
        yield f"<html><head><title>x</title></head><body>{_inside('div class=page', html) if rng.random() < 0.4 else html}</body></html>"
