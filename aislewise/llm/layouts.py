"""Made-up web pages of many layouts, to train the main-text model.

Each page mixes an article with menus, notices, adverts, comments and the like,
under tags and class names as sites use them.  The words are invented; only the
structure matters.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

_SYLLABLES = "ba co di fu ge ha ki lo mu ne po ra si tu ve wo ya ze".split()
#: Ways to mark up the parts around an article: tags, and names they may carry.
PARTS = {
    "menu": (("nav", "div", "ul"), ("nav", "menu", "navbar", "breadcrumbs", "")),
    "head": (("header", "div"), ("header", "masthead", "topbar", "site-header", "banner")),
    "foot": (("footer", "div"), ("footer", "site-footer", "legal", "copyright")),
    "side": (("aside", "div", "section"), ("sidebar", "widget", "related", "popular", "side")),
    "notice": (("div", "section"), ("cookie-notice", "consent", "newsletter", "alert", "popup")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "sponsored", "promo")),
    "talk": (("div", "section"), ("comments", "comment-list", "discussion", "replies")),
    "share": (("div", "ul"), ("share", "social", "tags", "follow")),
    "form": (("form",), ("search", "login", "contact", "")),
}


class _Writer:
    def __init__(self, rng: random.Random):
        self.rng, self.main = rng, set()

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice([""] * 6 + [",", "."]) for w in words).capitalize() + "."

    def element(self, tag: str, name: str, inner: str) -> str:
        key = self.rng.choice(("class", "class", "id"))
        return f"<{tag}{f' {key}="{name}"' if name else ''}>{inner}</{tag}>"

    def own(self, low: int, high: int) -> str:
        """Text that belongs to the article."""
        text = self.words(low, high)
        self.main.add(text)
        return text

    def links(self, n: int) -> str:
        items = "".join(f'<li><a href="/{i}">{self.words(1, 3)}</a></li>' for i in range(n))
        return items if self.rng.random() < 0.1 else f"<ul>{items}</ul>"

    def part(self, kind: str) -> str:
        rng, (tags, names) = self.rng, PARTS[kind]
        if kind in ("menu", "share"):
            inner = self.links(rng.randint(2, 9))
        elif kind == "form":
            inner = f"<p>{self.words(2, 12)}</p><label>{self.words(1, 2)}</label><input name=q><button>{self.words(1, 1)}</button>"
        elif kind == "talk":
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                self.element(rng.choice(("div", "li", "article")), rng.choice(("comment", "reply", "")), f"<p>{self.words(4, 70)}</p>")
                for _ in range(rng.randint(1, 6)))
        elif kind == "side":
            inner = f"<h3>{self.words(1, 4)}</h3>" + rng.choice((self.links(rng.randint(2, 8)), f"<p>{self.words(5, 60)}</p>"))
        else:
            text = self.words(2, 70)
            inner = rng.choice((text, f"<p>{text}</p>", f'<p>{text} <a href="/x">{self.words(1, 3)}</a></p>'))
        return self.element(rng.choice(tags), rng.choice(names), inner)

    def article(self) -> str:
        rng = self.rng
        blocks = [f"<h1>{self.own(1, 12)}</h1>"] if rng.random() < 0.9 else []
        for _ in range(rng.choice((1, 2, 3, 5, 8, 14))):
            kind = rng.random()
            if kind < 0.72:
                blocks.append(f"<p>{self.own(1, rng.choice((4, 20, 90, 200)))}</p>")
            elif kind < 0.78:
                blocks.append(f"<p><b>{self.own(1, 60)}<br>")
            elif kind < 0.84:
                blocks.append(f"<h2>{self.own(1, 8)}</h2>")
            elif kind < 0.89:
                blocks.append("<ul>" + "".join(f"<li>{self.own(1, 20)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>")
            elif kind < 0.92:
                blocks.append(f"<blockquote><p>{self.own(3, 40)}</p></blockquote>")
            elif kind < 0.95:
                blocks.append("<table>" + "".join(f"<tr><td>{self.own(1, 3)}</td><td>{self.own(1, 3)}</td></tr>" for _ in range(3)) + "</table>")
            else:
                blocks.append(self.part(rng.choice(("advert", "share", "notice"))))
        tag, name = rng.choice((("article", ""), ("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "post-body"),
                                ("div", "article-text"), ("section", "story"), ("div", "entry"), ("div", "")))
        return self.element(tag, name, "".join(blocks))

    def page(self) -> str:
        rng = self.rng
        before = [self.part(k) for k in ("head", "menu", "notice", "advert", "form", "side") if rng.random() < 0.45]
        after = [self.part(k) for k in ("share", "talk", "side", "advert", "form", "notice", "foot") if rng.random() < 0.45]
        rng.shuffle(before)
        body = "".join(before) + self.article() + "".join(after)
        for _ in range(rng.choice((0, 0, 1, 2))):
            body = self.element("div", rng.choice(("", "page", "wrapper", "container", "main")), body)
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 8)}</title></head><body>{body}</body></html>"


def sample_pages(n: int, seed: int = 5) -> Iterator[tuple[str, set[str]]]:
    """``n`` pages, each with the texts that belong to its article."""
    rng = random.Random(seed)
    for _ in range(n):
        writer = _Writer(rng)
        html = writer.page()
        yield html, writer.main
