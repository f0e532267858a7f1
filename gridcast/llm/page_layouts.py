"""Labelled web pages to train the main-text model on, laid out by rules in the ways that are common on the web.

All pages are made up. Elements with data-main="1" hold main text, and those
with data-main="0" inside them don't.
"""

from __future__ import annotations

import random

# Class names that sites commonly give to the parts of a page.
NAMES = {
    "main": "content main article post entry story text body page",
    "menu": "nav menu navbar navigation links tabs breadcrumb breadcrumbs",
    "header": "header masthead top branding banner topbar logo",
    "footer": "footer bottom copyright legal colophon",
    "sidebar": "sidebar side widget rail aside right left column",
    "advert": "ad ads advert advertisement sponsored sponsor promo promotion banner",
    "notice": "cookie cookies notice consent alert gdpr popup modal message",
    "comments": "comments comment responses discussion replies disqus respond",
    "related": "related recommended more share social newsletter subscribe tags popular trending",
}


class Layout:
    """Draws one page."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.named = self.draw.random() < 0.8  # does the site give its main parts telling names?

    def words(self, least: int, most: int) -> str:
        count = int(least * (most / least) ** self.draw.random())
        return " ".join("x" * self.draw.randint(1, 11) for _ in range(count))

    def sentence(self, least: int = 3, most: int = 200) -> str:
        return self.words(least, most) + self.draw.choice((".", ".", ".", "!", "?", "", " |"))

    def links(self, least: int = 2, most: int = 12) -> str:
        items = [f'<a href="/">{self.words(1, 6)}</a>' for _ in range(self.draw.randint(least, most))]
        if self.draw.random() < 0.6:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return self.draw.choice((" | ", " ", "<br>")).join(items)

    def part(self, kind: str, content: str, tags: str = "div", label: str = "", telling: bool = True) -> str:
        tag = self.draw.choice(tags.split())
        names = self.draw.choice(NAMES[kind].split()) if telling else self.draw.choice(("", "", "row", "c" * self.draw.randint(1, 3)))
        if tag != "div" and self.draw.random() < 0.6:
            names = ""
        attribute = f' {self.draw.choice(("class", "id"))}="{names}"' if names else ""
        return f"<{tag}{attribute}{label}>{content}</{tag}>"

    def outside(self, kind: str) -> str:
        """A part of the page that isn't main text."""
        some = self.draw.random
        prose = "".join(f"<p>{self.sentence(2, 60)}</p>" for _ in range(self.draw.randint(1, 4)))
        form = f"<form><label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button></form>"
        text = self.sentence(3, 25)
        content, tags = {
            "menu": (self.links(), "nav nav div"),
            "header": (f"<h1>{self.words(1, 4)}</h1>{self.words(2, 8)}" + (form if some() < 0.4 else ""), "header div"),
            "footer": (f"© {text}" + (self.links(1, 6) if some() < 0.5 else ""), "footer footer div"),
            "sidebar": (f"<h3>{self.words(1, 4)}</h3>" + (self.links() if some() < 0.6 else prose), "aside div"),
            "advert": (text if some() < 0.7 else f'<a href="/">{text}</a><p>{self.sentence(3, 25)}</p>', "div div aside section"),
            "notice": (text + form, "div section"),
            "comments": (f"<h3>{self.words(1, 3)}</h3>" + "".join(f"<div>{self.words(1, 2)}{prose}</div>" for _ in range(3)), "div section"),
            "related": (f"<h3>{self.words(1, 4)}</h3>{self.links()}", "div section aside"),
        }[kind]
        return self.part(kind, content, tags)

    def block(self) -> str:
        """One block of main text."""
        kind = self.draw.random()
        if kind < 0.72:
            text = self.sentence(1)
            if self.draw.random() < 0.2:
                text += f' <a href="/">{self.words(1, 5)}</a> {self.sentence()}'
            return f"<p>{text}" + ("</p>" if self.draw.random() < 0.8 else "")
        if kind < 0.82:
            return f"<h2>{self.words(1, 8)}</h2>"
        if kind < 0.9:
            return "<ul>" + "".join(f"<li>{self.sentence(2, 30)}</li>" for _ in range(self.draw.randint(1, 6))) + "</ul>"
        tag = self.draw.choice(("blockquote", "pre", "div", "figcaption"))
        return f"<{tag}>{self.sentence(3, 80)}</{tag}>"

    def main(self) -> str:
        blocks = [self.block() for _ in range(self.draw.choice((1, 1, 2, 4, 8, 16, 30)))]
        for kind in ("advert", "related"):
            if self.draw.random() < 0.25:
                hidden = self.outside(kind).replace(">", ' data-main="0">', 1)
                blocks.insert(self.draw.randint(0, len(blocks)), hidden)
        if self.draw.random() < 0.75:
            title = f"<h1>{self.words(1, 12)}</h1>"
            blocks.insert(0, f"<header>{title}</header>" if self.draw.random() < 0.1 else title)
        semantic = self.draw.random() < 0.55
        return self.part("main", "".join(blocks), "article article main" if semantic else "div div section td", ' data-main="1"', self.named)

    def page(self) -> str:
        before = [k for k in ("header", "menu", "notice", "advert", "sidebar") if self.draw.random() < 0.5]
        after = [k for k in ("comments", "related", "advert", "sidebar", "footer") if self.draw.random() < 0.4]
        self.draw.shuffle(before)
        main = self.main()
        for _ in range(self.draw.choice((0, 0, 1, 2))):
            main = self.part("main", main, "div main", telling=self.draw.random() < 0.3)
        body = "".join([*map(self.outside, before), main, *map(self.outside, after)])
        if self.draw.random() < 0.3:
            body = f"<div>{body}</div>"
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 9)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int = 400) -> list[str]:
    """Made-up pages with their main text marked; the same ones every time."""
    return [Layout(seed).page() for seed in range(count)]
