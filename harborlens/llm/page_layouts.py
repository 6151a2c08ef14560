"""Labelled web pages to learn from: invented texts in the layouts that sites commonly use."""

from __future__ import annotations

import random

# Stands before every text that belongs to the article.
MARK = "\ue000"

# Element and class names that sites give to the parts of a page.
ARTICLES = (
    ("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article-body"), ("div", "post-content"),
    ("div", "entry-content"), ("section", "story"), ("div", "main-text"), ("div", ""), ("div", "page-body"), ("td", ""),
)
MENUS = (("nav", ""), ("nav", "main-nav"), ("div", "menu"), ("div", "navbar"), ("ul", "navigation"), ("div", "breadcrumb"), ("div", "pagination"), ("div", "tabs"))
HEADERS = (("header", ""), ("header", "site-header"), ("div", "header"), ("div", "masthead"), ("div", "top-bar"), ("div", "logo"))
FOOTERS = (("footer", ""), ("footer", "site-footer"), ("div", "footer"), ("div", "copyright"), ("div", "bottom"), ("div", "legal"))
SIDEBARS = (("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "related"), ("div", "widget"), ("div", "recommended"), ("section", "popular"), ("div", "right-column"))
NOTICES = (("div", "cookie-notice"), ("div", "cookie-consent"), ("div", "notice"), ("div", "banner"), ("div", "alert"), ("dialog", ""), ("div", "popup"), ("div", "modal"), ("div", "paywall"), ("div", "gdpr"))
ADVERTS = (("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "advertisement"), ("aside", "ad"), ("div", "sponsored"), ("div", "promo"), ("section", "promotion"), ("ins", "adsbygoogle"))
FORMS = (("form", ""), ("form", "newsletter"), ("div", "subscribe"), ("form", "search"), ("form", "login"), ("div", "signup"), ("div", "share"), ("div", "social"))
COMMENTS = (("section", "comments"), ("div", "comments"), ("ol", "comment-list"), ("div", "discussion"), ("div", "replies"), ("section", "reader-comments"), ("div", "responses"))
SYLLABLES = "an ar be co da de el en er es fo ga he in ir ka la le li lo ma me mi na ne no on or pa pe ra re ri ro sa se si so ta te ti to tu un ur ve wa".split()


class _Page:
    """One invented page."""

    def __init__(self, draw: random.Random):
        self.draw = draw
        self.odd = draw.random() < 0.15

    def words(self, least: int, most: int) -> str:
        draw = self.draw
        words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(least, most))]
        return " ".join(w + draw.choice(("%%", "**", "##", " |")) for w in words) if self.odd else " ".join(words)

    def sentences(self, most: int) -> str:
        return " ".join(self.words(1, 18).capitalize() + self.draw.choice("....!?") for _ in range(self.draw.randint(1, most)))

    def text(self, tag: str, text: str, mark: str = "") -> str:
        end = "" if tag == "p" and self.draw.random() < 0.2 else f"</{tag}>"
        return f"<{tag}>{mark}{text}{end}"

    def part(self, kind: tuple, inside: str) -> str:
        tag, name = self.draw.choice(kind)
        names = f' {self.draw.choice(("class", "class", "id"))}="{name}"' if name else ""
        return f"<{tag}{names}>{inside}</{tag}>"

    def links(self) -> str:
        items = [f'<a href="#">{self.words(1, 4)}</a>' for _ in range(self.draw.randint(2, 8))]
        return "".join(items) if self.draw.random() < 0.2 else "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"

    def small(self) -> str:
        """What menus, sidebars, notices and the like hold."""
        draw = self.draw
        kinds = (self.links, lambda: self.text("p", self.sentences(3)), lambda: self.text("h3", self.words(1, 5)), lambda: self.sentences(2), lambda: self.text("span", self.words(1, 6)))
        return "".join(draw.choice(kinds)() for _ in range(draw.randint(1, 3)))

    def form(self) -> str:
        fields = "".join(f"<label>{self.words(1, 4)}</label><input name=q>" for _ in range(self.draw.randint(1, 3)))
        return self.part(FORMS, f"{self.small()}{fields}<button>{self.words(1, 2)}</button>")

    def comments(self) -> str:
        tag = self.draw.choice(("p", "div", "li", "article"))
        comments = [f'<{tag} class="comment">{self.text("p", self.sentences(6))}</{tag}>' for _ in range(self.draw.randint(1, 5))]
        return self.part(COMMENTS, self.text("h3", self.words(1, 3)) + "".join(comments))

    def other(self) -> str:
        """A part that may stand anywhere, within the article too."""
        kind = self.draw.choice((ADVERTS, ADVERTS, SIDEBARS, NOTICES, None, FORMS))
        return self.part(kind, self.small()) if kind else self.form()

    def article(self) -> str:
        draw = self.draw
        parts = [self.text("h1", self.words(2, 10), MARK)] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 14)):
            tag = draw.choices(("p", "h2", "li", "blockquote", "pre", "td", "figcaption", "div", ""), (60, 8, 6, 4, 2, 3, 2, 6, 3))[0]
            if tag == "li":
                items = "".join(self.text("li", self.words(1, 12), MARK) for _ in range(draw.randint(2, 5)))
                parts.append(f"<ul>{items}</ul>")
            elif tag == "td":
                parts.append("<table><tr>" + "".join(self.text("td", self.words(1, 4), MARK) for _ in range(4)) + "</tr></table>")
            elif tag == "h2":
                parts.append(self.text("h2", self.words(1, 7), MARK))
            else:
                text = f'<b>{self.words(1, 3)}</b> <a href="#">{self.words(1, 3)}</a> ' if draw.random() < 0.2 else ""
                parts.append(self.text(tag, text + self.sentences(8), MARK) if tag else f"<div>{MARK}{text}{self.sentences(8)}</div>")
            if draw.random() < 0.07:
                parts.append(self.other())
        if draw.random() < 0.15:
            parts.append(self.comments())
        return self.part(ARTICLES, "".join(parts))

    def html(self) -> str:
        draw = self.draw

        def maybe(share: float, make) -> str:
            return make() if draw.random() < share else ""

        before = [
            maybe(0.6, lambda: self.part(HEADERS, self.small())),
            maybe(0.8, lambda: self.part(MENUS, self.links())),
            maybe(0.3, lambda: self.part(NOTICES, self.small() + self.text("button", self.words(1, 2)))),
            maybe(0.5, lambda: self.part(ADVERTS, self.small())),
            maybe(0.2, self.form),
            maybe(0.2, lambda: self.part(SIDEBARS, self.small())),
        ]
        after = [
            maybe(0.4, lambda: self.part(SIDEBARS, self.small() + self.small())),
            maybe(0.4, self.comments),
            maybe(0.3, self.form),
            maybe(0.2, lambda: self.part(ADVERTS, self.small())),
            maybe(0.2, lambda: self.part(NOTICES, self.small())),
        ]
        draw.shuffle(before)
        draw.shuffle(after)
        middle = "".join(before) + self.article() + "".join(after)
        middle = f'<div class="{draw.choice(("wrapper", "container", "page", "row"))}">{middle}</div>' if draw.random() < 0.4 else middle
        footer = maybe(0.9, lambda: self.part(FOOTERS, draw.choice(("", "&copy; ")) + self.small()))
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{middle}{footer}</body></html>"


def labelled_pages(number: int, seed: int = 0) -> list[str]:
    """``number`` pages, the same for the same ``seed``; MARK stands before each text of an article."""
    draw = random.Random(seed)
    return [_Page(draw).html() for _ in range(number)]
