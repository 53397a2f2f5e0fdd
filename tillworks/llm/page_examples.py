"""Training examples for the block labeller, generated without manual annotation.

Labels are inferred from crawled pages that mark their article with `<article>` or `<main>`. Their paragraphs are
also reused in synthetic layouts, with and without semantic tags and class names, so that the network does not
overfit to one site's markup.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from tillworks.llm.html_blocks import Block, parse_blocks

Example = tuple[list[Block], list[bool]]

# Common tags and class names (prefixed with a dot) for each kind of boilerplate.
_BOILERPLATE_BY_KIND = {
    "menu": "nav menu .nav .navbar .navigation .menu .breadcrumb .breadcrumbs .pagination .pager .toolbar .skip",
    "header": "header .header .masthead .topbar .logo .banner",
    "footer": "footer .footer .foot .copyright .legal .contentinfo .colophon",
    "sidebar": "aside .sidebar .side .aside .widget .related .recommended .popular .trending .complementary .rail",
    "notice": "dialog .cookie .cookies .consent .gdpr .notice .alert .modal .popup .overlay .disclaimer .hidden",
    "advert": ".ad .ads .advert .adverts .advertisement .advertising .adsbygoogle .sponsor .sponsored .promo",
    "sharing": ".share .sharing .social .tags .byline .meta",
    "form": "form button select .newsletter .subscribe .signup .login .search .form",
    "comments": ".comment .comments .reply .replies .respond .responses .discussion .disqus",
}
_BOILERPLATE_MARKERS = frozenset(" ".join(_BOILERPLATE_BY_KIND.values()).split())
_LANDMARKS = frozenset({"article", "main"})
_ARTICLE_MARKERS = "article article article main .article .content .post .entry .story .main .text .body".split()
_NEUTRAL_MARKERS = "div div section center .container .wrapper .page .row .col .inner .site .box .content .main".split()

# The kinds of boilerplate placed before, beside and after an article.
_BOILERPLATE_PLACEMENTS = (
    "header menu menu notice advert form sidebar",
    "sidebar comments advert form sharing",
    "footer notice menu",
)

# Common phrases in menus, notices and footers.
_BOILERPLATE_PHRASES = (
    "Home|About us|Contact|Log in|Search|Read more|Share this|Advertisement|Related articles|Next page|Reply|"
    "Privacy policy|Terms of use|© All rights reserved.|We use cookies to improve your experience.|Accept cookies|"
    "Subscribe to our newsletter|Leave a comment|Posted by admin|Follow us|Sponsored links"
).split("|")

# Prefixed to every article block of a synthetic page so that its label can be recovered after parsing.
_MAIN_TEXT_SENTINEL = chr(0xE000)


def infer_labels_from_markup(blocks: list[Block]) -> Example | None:
    """Return the blocks with labels inferred from the page's markup, or None if it marks no article."""

    def is_main_content(path: frozenset[str]) -> bool:
        markers = path & _BOILERPLATE_MARKERS
        return bool(path & _LANDMARKS) and not (
            markers - {"header", ".header"} if "h1" in path else markers
        )

    labels = [is_main_content(block.path) for block in blocks]
    return (blocks, labels) if any(labels) else None


class LayoutGenerator:
    """Generates synthetic pages from the given paragraphs.

    The same paragraphs fill adverts and comments, since those also contain prose on real pages.
    """

    def __init__(self, paragraphs: Sequence[str]):
        self._paragraphs = paragraphs or [
            "This paragraph stands in for an article, and goes on for a while. " * 4
        ]
        self._random = Random(0)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _prose(self, max_words: int = 150) -> str:
        words = (
            self._random.choice(self._paragraphs)
            .replace(_MAIN_TEXT_SENTINEL, "")
            .split()[:max_words]
        )
        return escape(
            " ".join(
                words[: self._random.randint(1, 6)] if self._chance(0.15) else words
            )
        )

    def _label(self) -> str:
        return (
            self._random.choice(_BOILERPLATE_PHRASES)
            if self._chance(0.5)
            else self._prose(self._random.randint(1, 6))
        )

    def _several(self, make_fragment, max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(self._random.randint(1, max_count))
        )

    def _inside(self, markers: Sequence[str], content: str) -> str:
        marker = self._random.choice(markers)
        if marker.startswith("."):
            tag = self._random.choice(["div", "div", "section"])
            return f'<{tag} class="{marker[1:]}">{content}</{tag}>'
        return f"<{marker}>{content}</{marker}>"

    def _nested(self, content: str) -> str:
        while self._chance(0.3):
            content = self._inside(_NEUTRAL_MARKERS, content)
        return content

    def _links(self) -> str:
        if self._chance(0.3):
            return self._inside(
                ["div", "p"], self._several(lambda: f"<a>{self._label()}</a> ", 6)
            )
        return self._inside(
            ["ul", "ol"], self._several(lambda: f"<li><a>{self._label()}</a></li>", 6)
        )

    def _text_block(self, prefix: str = "") -> str:
        """Generate a random paragraph, heading, list, quotation or table."""
        text = prefix + self._prose()
        if self._chance(0.2):
            text = self._inside(["b", "i", "em", "strong", "span", "code"], text)
        if self._chance(0.15):
            text += f" <a>{self._prose(4)}</a> {self._prose(30)}"
        max_item_words = self._random.choice([1, 3, 20])
        variant_weights = {
            f"<p>{text}</p>": 16,
            f"<div>{text}</div>": 2,
            f"<br>{text}<br>": 2,
            self._inside(["h2", "h3", "h4"], prefix + self._prose(8)): 2,
            self._inside(
                ["ul", "ol"],
                self._several(
                    lambda: f"<li>{prefix}{self._prose(max_item_words)}</li>", 4
                ),
            ): 2,
            self._inside(["blockquote", "pre", "dd", "figcaption"], text): 1,
            f"<table><tr>{self._several(lambda: f'<td>{prefix}{self._prose(5)}</td>', 4)}</tr></table>": 1,
        }
        return self._random.choices(
            list(variant_weights), list(variant_weights.values())
        )[0]

    def _furniture(
        self, kinds: str, named: bool, outside_landmark: bool = False
    ) -> str:
        """Generate a boilerplate section of one of the given kinds.

        Unless `named` is set, the markup is neutral and only links and common phrases identify it as boilerplate.
        `outside_landmark` is for pages with an article landmark, where being outside it may be the only signal.
        """
        kind = self._random.choice(kinds.split())
        if not named:
            notice = f"<div>{self._random.choice(_BOILERPLATE_PHRASES)} <a>{self._label()}</a></div>"
            return self._inside(
                _NEUTRAL_MARKERS,
                notice if kind in ("footer", "notice") else self._links(),
            )
        if kind in ("menu", "sharing", "sidebar") and self._chance(0.6):
            content = self._links()
        elif kind in ("comments", "sidebar"):
            wrappers = ["div", "article", "li", *_ARTICLE_MARKERS[4:]]
            outside_landmark = False
            content = self._several(
                lambda: self._inside(wrappers, self._several(self._text_block, 2)), 4
            )
        elif kind == "header":
            content = self._inside(
                ["h1", "h2", "div", "p"], self._label()
            ) + self._text_block() * self._chance(0.3)
        else:
            content = self._random.choice(
                [self._label, self._prose, lambda: self._several(self._text_block, 3)]
            )()
        markers = (
            ["div", "div", "section", "p"]
            if outside_landmark and self._chance(0.3)
            else _BOILERPLATE_BY_KIND[kind].split()
        )
        return self._inside(markers, self._nested(content))

    def _some_furniture(
        self, kinds: str, named: bool, outside_landmark: bool = False
    ) -> str:
        return "".join(
            self._furniture(kinds, named, outside_landmark)
            for _ in range(self._random.randint(0, 3))
        )

    def _article(self, marker: str, named: bool) -> str:
        def make_passage() -> str:
            if named and self._chance(0.05):
                return self._inside(
                    ["p", "li", "h2"], f"<a>{_MAIN_TEXT_SENTINEL}{self._prose(30)}</a>"
                )
            add_boilerplate = named and self._chance(0.1)
            return self._text_block(_MAIN_TEXT_SENTINEL) + (
                self._furniture(" ".join(_BOILERPLATE_BY_KIND), True)
                if add_boilerplate
                else ""
            )

        headline = f"<h1>{_MAIN_TEXT_SENTINEL}{self._prose(12)}</h1>" * self._chance(
            0.8
        )
        if marker in _LANDMARKS and self._chance(0.2):
            headline = self._inside(["header", ".header"], headline)
        body = self._nested(
            self._several(make_passage, self._random.choice([1, 3, 8, 20]))
        )
        trailing_boilerplate = (
            self._some_furniture("sharing comments footer sidebar", True)
            if named and self._chance(0.4)
            else ""
        )
        return self._inside([marker], headline + body + trailing_boilerplate)

    def example(self) -> Example:
        """Generate a labelled example: usually a full page, sometimes a bare fragment or a page with no article."""
        named = self._chance(0.75)
        marker = self._random.choice(
            _ARTICLE_MARKERS if named and self._chance(0.9) else _NEUTRAL_MARKERS
        )
        has_article = self._chance(0.95)
        article = (
            self._article(marker, named)
            if has_article
            else self._furniture("menu advert footer", True)
        )
        has_landmark = has_article and marker in _LANDMARKS
        top, side, bottom = (
            self._some_furniture(kinds, named, has_landmark)
            for kinds in _BOILERPLATE_PLACEMENTS
        )
        html = self._nested(top + self._nested(article + side) + bottom)
        if self._chance(0.08):
            html = self._article("body", named=False)
        blocks = parse_blocks(html)
        clean_blocks = [
            block._replace(text=block.text.removeprefix(_MAIN_TEXT_SENTINEL) or "-")
            for block in blocks
        ]
        return clean_blocks, [
            block.text.startswith(_MAIN_TEXT_SENTINEL) for block in blocks
        ]
