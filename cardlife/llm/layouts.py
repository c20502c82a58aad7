"""Made-up page layouts with known main text, to train the block labeller on."""

from __future__ import annotations

import html

import numpy as np

#: Ways in which sites mark up each part of a page.
PARTS = {
    "main": ["article", "main", "div class=content", "div id=post-body", "section class=entry", "div class=article-text", "div class=story"],
    "menu": ["nav", "ul class=menu", "div class=navbar", "div id=navigation", "div class=breadcrumbs"],
    "header": ["header", "div id=header", "div class=masthead", "div class=top-bar"],
    "footer": ["footer", "div id=footer", "div class=site-footer", "div class=copyright"],
    "sidebar": ["aside", "div class=sidebar", "div id=side", "div class=related", "div class=widget"],
    "notice": ["div class=cookie-notice", "div class=notice", "div role=alert", "div class=newsletter", "div class=consent"],
    "advert": ["div class=ad", "div class=advert", "div class=sponsored", "div class=promo", "div id=ads"],
    "form": ["form", "form class=search", "form id=subscribe", "div class=login"],
    "comments": ["section id=comments", "div class=comments", "ol class=comment-list", "div id=disqus", "div class=replies"],
}
_BEFORE, _AFTER = ["header", "menu", "notice", "advert", "form"], ["sidebar", "comments", "advert", "form", "notice", "footer"]


def make_page(texts: list[str], rng: np.random.Generator) -> tuple[str, list[int]]:
    """A page made of ``texts``, and 1 for each block of main text, 0 for each other block, in order."""
    out, labels = ["<html><body>"], []

    def say(tag: str, main: bool, linked: bool = False, short: bool = False) -> None:
        text = texts[rng.integers(len(texts))]
        text = " ".join(text.split()[: rng.integers(1, 12)]) if short else text
        text = html.escape(text)
        out.append(f"<{tag}>" + (f'<a href="#">{text}</a>' if linked else text) + f"</{tag}>")
        labels.append(int(main))

    def part(name: str) -> None:
        opening = PARTS[name][rng.integers(len(PARTS[name]))]
        out.append(f"<{opening}>")
        if name == "main":
            say("h1", True, short=True)
            for _ in range(rng.integers(0, 14)):
                kind = rng.choice(["p", "h2", "li", "blockquote", "td", "pre"], p=[0.76, 0.08, 0.08, 0.04, 0.02, 0.02])
                say(kind, True, short=kind != "p" or rng.random() < 0.2)
                if rng.random() < 0.04:
                    part(rng.choice(["advert", "notice", "form", "sidebar"]))
        else:
            tag = {"menu": "li", "form": "label", "comments": "p"}.get(name, rng.choice(["p", "div", "li"]))
            tag = "div" if tag == "label" else tag
            for _ in range(rng.integers(1, 8 if name in ("menu", "comments", "sidebar") else 3)):
                say(tag, False, name == "menu" or rng.random() < 0.3, name != "comments" and rng.random() < 0.7)
        out.append(f"</{opening.split()[0]}>")

    for name in _BEFORE:
        if rng.random() < 0.5:
            part(name)
    part("main")
    for name in _AFTER:
        if rng.random() < 0.5:
            part(name)
    return "".join(out), labels
