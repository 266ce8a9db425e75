"""Web pages as trees of block elements, with features that tell main text from the rest."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import log1p

#: Elements that start a block of text of their own.
BLOCKS = ("article", "main", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "nav", "header",
          "footer", "aside", "form", "table", "tr", "td", "th", "blockquote", "pre", "figure", "figcaption", "dl", "dt", "dd",
          "address", "details", "summary", "fieldset", "dialog", "body", "center", "hgroup", "search", "caption")
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is not text of the page.
SILENT = {"script", "style", "head", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button", "title"}
#: Elements that a head may hold; any other one ends it.
HEAD = {"title", "script", "style", "template", "noscript", "meta", "link", "base"}
#: Elements that end an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in class, id and role attributes that sites use for the parts of a page.
TOKENS = ("article", "content", "post", "entry", "main", "story", "text", "body", "nav", "menu", "header", "footer", "sidebar",
          "comment", "reply", "ad", "advert", "sponsor", "promo", "banner", "cookie", "consent", "notice", "alert", "share",
          "social", "related", "widget", "newsletter", "subscribe", "login", "search", "form", "breadcrumb", "copyright",
          "modal", "popup", "toolbar", "tag", "discussion", "complementary", "navigation", "contentinfo")
ROLES = {"ads": "ad", "advertisement": "advert", "sponsored": "sponsor", "aside": "sidebar", "disqus": "discussion",
         "responses": "reply", "masthead": "header", "gdpr": "consent"}
#: The attribute that marks parts of training pages.
LABEL = "data-part"


def attribute_tokens(attributes: dict[str, str | None]) -> set[str]:
    """Known words in an element's class, id and role, plurals and some synonyms included."""
    named = " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower()) if named.strip() else []
    return {w for word in words for w in (ROLES.get(word, word), word.removesuffix("s"))}.intersection(TOKENS)


class Element:
    __slots__ = ("tag", "tokens", "parent", "depth", "place", "children", "start", "chars", "linked", "marks", "inner", "label")

    def __init__(self, tag: str, tokens: set[str], parent: int, depth: int, place: int, start: int, label: str | None):
        self.tag, self.tokens, self.parent, self.depth, self.place, self.start, self.label = \
            tag, tokens, parent, depth, place, start, label
        self.children = self.chars = self.linked = self.marks = self.inner = 0


class PageTree(HTMLParser):
    """Parses a page, however broken, into block elements and runs of text.

    ``elements`` are in page order, the page itself first. A run of text outside of all block
    elements is an element of its own, with the tag ``text``. ``runs`` has each text with the
    element that holds it and the number of its block.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", set(), -1, 0, 0, 0, None)]
        self.runs: list[tuple[int, int, str]] = []
        self.open: list[tuple[str, int]] = []
        self.block = self.chars = self.silent = self.links = 0
        self.loose: tuple[int, int] | None = None
        self.part: str | None = None
        self.feed(html)
        self.close()
        for element in reversed(self.elements[1:]):
            above = self.elements[element.parent]
            for name in ("chars", "linked", "marks"):
                setattr(above, name, getattr(above, name) + getattr(element, name))
            above.inner += element.inner + 1

    def inside(self) -> int:
        return self.open[-1][1] if self.open else 0

    def add(self, tag: str, tokens: set[str], above: int, label: str | None) -> int:
        parent = self.elements[above]
        self.elements.append(Element(tag, tokens, above, parent.depth + 1, parent.children, self.chars, label))
        parent.children += 1
        return len(self.elements) - 1

    def end_head(self) -> None:
        """Close a head without an end tag."""
        if self.open and self.open[-1][0] == "head":
            self.pop()

    def pop(self) -> str:
        tag, _ = self.open.pop()
        self.silent -= tag in SILENT
        self.links -= tag == "a"
        self.block += tag in BLOCKS
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID and tag not in ("br", "hr", "img"):
            return
        if tag not in HEAD:
            self.end_head()
        if tag in VOID:
            self.handle_data(" " * (tag != "img"))
            return
        if tag in BLOCKS:
            names = [t for t, _ in self.open]
            ended = SIBLINGS.get(tag, set()) | {"p"}
            for i in range(len(names) - 1, -1, -1):
                if names[i] in ended:
                    while len(self.open) > i:
                        self.pop()
                    break
                if names[i] in BLOCKS:
                    break
            self.block += 1
        above = self.inside()
        attributes = dict(attrs)
        if tag in BLOCKS and tag != "body" and not self.silent:
            above = self.add(tag, attribute_tokens(attributes), above, attributes.get(LABEL))
        elif above == 0:
            self.part = attributes.get(LABEL)
        self.silent += tag in SILENT
        self.links += tag == "a"
        self.open.append((tag, above))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if any(t == tag for t, _ in self.open):
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if self.silent:
            return
        at = self.inside()
        if at == 0:
            if data.strip() and (not self.loose or self.loose[0] != self.block):
                self.loose = self.block, self.add("text", set(), 0, self.part)
            if self.loose and self.loose[0] == self.block:
                at = self.loose[1]
        self.runs.append((at, self.block, data))
        size = len(data.strip())
        element = self.elements[at]
        element.chars += size
        element.linked += size if self.links else 0
        element.marks += data.count(".") + data.count(",")
        self.chars += size

    def features(self, element: Element) -> list[float]:
        """What an element looks like from outside, in the order that models are fitted to."""
        above = self.elements[element.parent]
        total = max(self.chars, 1)
        return [
            element.depth, element.place, above.children - element.place, above.children, log1p(element.chars),
            element.chars / total, element.chars / max(above.chars, 1), element.start / total, log1p(element.inner),
            element.linked / max(element.chars, 1), element.marks / max(element.chars, 1), element.chars / (element.inner + 1),
            *(element.tag == tag for tag in BLOCKS), *(token in element.tokens for token in TOKENS)]

    def text(self, kept: list[bool]) -> str:
        """The text of the kept elements: a line for each block, with single spaces inside."""
        blocks: dict[int, list[str]] = {}
        for at, block, data in self.runs:
            if kept[at]:
                blocks.setdefault(block, []).append(data)
        return "\n".join(line for parts in blocks.values() if (line := " ".join("".join(parts).split())))
