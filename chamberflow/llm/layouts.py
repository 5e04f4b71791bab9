"""Labelled pages to learn from: common page layouts with random words, in which it is known of every element
whether it belongs to the article."""

from __future__ import annotations

import numpy as np

_SYLLABLES = "an be con de el for gra hin is jo ka lum mer no or pa que ri sta to un ver wo xi yo zen é ü ñ".split()
_WORDS = [a + b + c for a in _SYLLABLES for b in ("", *_SYLLABLES[::3]) for c in ("", *_SYLLABLES[::5])]


class PageWriter:
    """Writes pages element by element and notes each element's label: True for the article and all that
    holds it, False for what a reader would not count to it."""

    def __init__(self, rng: np.random.Generator):
        self.rng, self.html, self.labels = rng, [], []

    def words(self, low: int, high: int) -> str:
        n = int(self.rng.integers(low, high + 1))
        text = " ".join(_WORDS[i] for i in self.rng.integers(0, len(_WORDS), n).tolist())
        return text.capitalize() + ("." if self.rng.random() < 0.8 else "")

    def pick(self, *options: str) -> str:
        return options[int(self.rng.integers(len(options)))]

    def element(self, opening: str, label: bool, *content) -> None:
        self.html.append(f"<{opening}>")
        self.labels.append(label)
        for part in content:
            part() if callable(part) else self.html.append(part)
        self.html.append(f"</{opening.split()[0]}>")

    def links(self, low: int, high: int, item: str = "li") -> None:
        for _ in range(int(self.rng.integers(low, high + 1))):
            link = lambda: self.element('a href="/x"', False, self.words(1, 5))
            self.element(item, False, link) if item else link()

    def article(self) -> None:
        """Paragraphs of any length, headings, lists, quotes and tables, and now and then a foreign part."""
        rng = self.rng
        if rng.random() < 0.8:
            self.element(self.pick("h1", "h1 class=title", "h2"), True, self.words(2, 12))
        for _ in range(int(rng.integers(1, 14))):
            kind, long = rng.random(), (1, 6) if rng.random() < 0.25 else (8, 120)
            if kind < 0.72:
                link = (lambda: self.element('a href="/y"', True, self.words(1, 3))) if rng.random() < 0.15 else ""
                self.element("p", True, self.words(*long), link, self.words(1, 9) if link else "")
            elif kind < 0.78:
                self.element(self.pick("h2", "h3"), True, self.words(2, 8))
            elif kind < 0.84:
                self.element(self.pick("ul", "ol"), True, *[
                    lambda: self.element("li", True, self.words(3, 25)) for _ in range(rng.integers(2, 7))])
            elif kind < 0.88:
                self.element("blockquote", True, lambda: self.element("p", True, self.words(*long)))
            elif kind < 0.91:
                self.element("table", True, *[lambda: self.element("tr", True, *[
                    lambda: self.element("td", True, self.words(1, 4)) for _ in range(3)]) for _ in range(3)])
            elif kind < 0.94:
                self.element("div", True, lambda: self.element("p", True, self.words(*long)))
            else:
                self.foreign()

    def foreign(self) -> None:
        """A part that does not belong to the article, wherever it stands."""
        paragraphs = lambda: [self.element("p", False, self.words(2, 60))
                              for _ in range(self.rng.integers(1, 5))]
        line = lambda: self.html.append(self.words(3, 40))
        body = paragraphs if self.rng.random() < 0.5 else line
        kind = int(self.rng.integers(9))
        if kind == 0:
            self.element(self.pick("nav", "div class=nav", "div id=menu", "div class='breadcrumb'", "ul class=menu"),
                         False, lambda: self.links(2, 9))
        elif kind == 1:
            self.element(self.pick("aside", "div class=sidebar", "div id=sidebar-right", "section class='widget'",
                                   "div class=related-posts"), False, body, lambda: self.links(0, 6))
        elif kind == 2:
            self.element(self.pick("div class=ad", "div class='ad-slot'", "div id=advert", "div class=sponsored",
                                   "aside class=promo", "section class=advertisement"), False, body)
        elif kind == 3:
            self.element(self.pick("div class=cookie-notice", "div id=consent", "div class='alert notice'",
                                   "section class=newsletter", "div class=popup", "div role=alert"), False, body)
        elif kind == 4:
            self.element(self.pick("form", "form class=search", "form id=signup"), False, self.words(1, 12),
                         lambda: self.element("label", False, self.words(1, 3)),
                         lambda: self.element("button", False, self.words(1, 2)))
        elif kind in (5, 6):
            entry = lambda: self.element(self.pick("div class=comment", "li", "article", "div"), False, body)
            self.element(self.pick("section id=comments", "div class=comments", "ol class='comment-list'",
                                   "div id=disqus_thread", "section class='reader-comments'", "div class=replies"),
                         False, *[entry] * int(self.rng.integers(1, 8)))
        elif kind == 7:
            self.element(self.pick("div class=share", "div class='social-links'", "ul class=tags"), False,
                         lambda: self.links(2, 6, ""))
        else:
            self.element(self.pick("footer", "div class=footer", "div id=footer"), False, body)

    def page(self) -> None:
        rng, some = self.rng, lambda p: [self.foreign] * int(rng.binomial(3, p))
        heading = lambda: self.element(self.pick("header", "div class=header", "header id=top"), False,
                                       self.words(1, 9), lambda: self.links(0, 6, ""))
        menu = lambda: self.element("nav", False, lambda: self.element("ul", False, lambda: self.links(3, 8)))
        foot = lambda: self.element("footer", False, self.words(2, 40), lambda: self.links(0, 4, ""))
        holder = self.pick("article", "article", "article class=post", "main", "div class=content", "div id=article-body",
                           "section class='entry'", "div class=story", "div")
        text = lambda: self.element(holder, True, self.article)
        wrapped = (lambda: self.element(self.pick("div", "main", "div id=page", "div class=container", "section"), True,
                                        *some(0.3), text, *some(0.3))) if rng.random() < 0.5 else text
        self.element("body", True, *[heading] * (rng.random() < 0.5), *[menu] * (rng.random() < 0.7), *some(0.3),
                     wrapped, *some(0.3), *[foot] * (rng.random() < 0.8))


def labelled_pages(n: int, seed: int = 17) -> list[tuple[str, list[bool]]]:
    """``n`` pages, each with the labels of its elements below <html> in the order in which they start."""
    rng, pages = np.random.default_rng(seed), []
    for _ in range(n):
        page = PageWriter(rng)
        page.page()
        pages.append(("".join(page.html), page.labels))
    return pages
