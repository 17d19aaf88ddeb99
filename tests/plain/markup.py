"""Parse HTML pages into element trees using the standard library's HTML parser."""

import re
from html.parser import HTMLParser

_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
_BLOCK_TAGS = {
    "p",
    "div",
    "h1",
    "h2",
    "h3",
    "ul",
    "li",
    "section",
    "aside",
    "footer",
    "nav",
    "main",
}


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        self.parent = parent
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def text(self):
        return "".join(
            c.text() if isinstance(c, Element) else c.strip() for c in self.children
        )

    def is_a(self, compound_selector):
        tag = re.match(r"\w*", compound_selector).group()
        matchers = {
            ".": lambda name: name in self.attributes.get("class", "").split(),
            "#": lambda name: self.attributes.get("id") == name,
            "[": lambda name: name in self.attributes,
        }
        selectors = re.findall(r"([.#\[])([\w-]+)", compound_selector)
        return tag in ("", self.tag) and all(
            matchers[prefix](name) for prefix, name in selectors
        )

    def select(self, selector):
        matches = [self]
        for compound_selector in selector.split():
            candidates = {
                element for scope in matches for element in scope.descendants()
            }
            matches = [
                element
                for element in self.descendants()
                if element in candidates and element.is_a(compound_selector)
            ]
        return matches

    def first(self, selector):
        return next(iter(self.select(selector)), None)

    def text_at(self, selector, default=""):
        element = self.first(selector)
        return default if element is None else element.text()

    def attribute_at(self, selector, name):
        element = self.first(selector)
        return "" if element is None else element.attributes.get(name, "")


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self._open = Element("", [], None)
        self.scripts = []
        self._in_text = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        enclosing_block = self._open
        while (
            enclosing_block.parent is not None
            and enclosing_block.tag not in _BLOCK_TAGS
        ):
            enclosing_block = enclosing_block.parent
        if tag == "li" == enclosing_block.tag:
            self.handle_endtag("li")
        element = Element(tag, attrs, self._open)
        self._open.children.append(element)
        self._in_text = False
        if tag not in _VOID_TAGS:
            self._open = element

    def handle_endtag(self, tag):
        self._in_text = False
        element = self._open
        while element is not None and element.tag != tag:
            element = element.parent
        if element is not None:
            self._open = element.parent

    def handle_comment(self, data):
        self._in_text = False

    def handle_data(self, data):
        if self._open.tag == "script":
            self.scripts.append(data)
        elif self._open.tag != "style":
            self._open.children.append(
                self._open.children.pop() + data if self._in_text else data
            )
            self._in_text = True
