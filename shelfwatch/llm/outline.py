"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, an element whose content is not parsed as markup, a declaration, or a tag
# (capturing its closing slash, name and attributes).
_MARKUP_RE = re.compile(
    r"<(?:!(?=--).*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*+>?"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DIGITS_RE = re.compile("[0-9]+")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "li", "dd", "dt", "blockquote", "pre"}
RICH_CONTENT_TAGS = frozenset({"blockquote", "figure", "pre", "table"})
_LANDMARK_TAGS = HEADING_TAGS | RICH_CONTENT_TAGS | {"article", "main"}
# HTML elements that delimit a text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup li main menu nav ol p pre section summary table"
    " td th tr ul".split()
)
_CONTAINER_TAGS = frozenset({"", "article", "body", "center", "div", "main", "section"})
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and ARIA roles that indicate boilerplate, and class names that indicate an advert.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "banner complementary contentinfo dialog menu navigation".split()
)
ADVERT_NAMES = frozenset("ad ads advert advertisement adverts".split())


class ElementAttributes(NamedTuple):
    """The classes, id and boilerplate flag parsed from a start tag's attributes."""

    classes: frozenset[str]
    id: str
    is_furniture: bool


@dataclass(slots=True)
class Element:
    """A subtree spanning ``blocks[first:end]``, with a digest of its tag path, tags and text.

    ``holds`` is the set of heading, rich content, article and main tags among its descendants.
    """

    tag: str
    attributes: str
    place: int
    first: int
    end: int = 0
    digest: int = 0
    holds: frozenset[str] = frozenset()

    @property
    def labels(self) -> ElementAttributes:
        return _parse_attributes(self.attributes)

    @property
    def is_furniture(self) -> bool:
        """Whether the element is hidden or has a boilerplate tag or role."""
        if self.tag in _BOILERPLATE_TAGS:
            return True
        return self.labels.is_furniture and self.tag not in ("body", "main")

    @property
    def shape(self) -> int:
        """A text-independent hash of the tag path and the digit-stripped classes and id."""
        names = " ".join([self.labels.id, *sorted(self.labels.classes)])
        return xxh3_64_intdigest(f"<{_DIGITS_RE.sub('', names)}>", self.place) >> 1


@dataclass
class Outline:
    """A page's text blocks, their link-only flags, and its elements in document order.

    ``elements`` contains block-level elements, plus inline elements that have a class or id and
    wrap an entire block.
    """

    blocks: list[str] = field(default_factory=list)
    only_links: list[bool] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def read_outline(html: str | None) -> Outline:
    """Parse a page. Unclosed elements end with their parent, and unmatched end tags are ignored."""
    parser, position = _OutlineParser(), 0
    for match in _MARKUP_RE.finditer(html := html or ""):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()


class _OutlineParser:
    def __init__(self):
        self._outline = Outline()
        self._open = [Element("", "", 0, 0)]
        self._open_tags = Counter()
        self._texts, self._has_text = [], False
        self._in_link, self._only_links = False, True
        # The inline boilerplate tag being skipped (e.g. a button) and nested tags of the same name.
        # It may contain blocks, and closes no later than the element in which it was opened.
        self._muted, self._muted_in = [], None
        # The inline element with a class or id that started the block, and its tag's nesting depth.
        self._wrapper, self._wrapper_depth = None, 0

    def text(self, raw_text: str) -> None:
        if not self._muted:
            self._texts.append(text := unescape(raw_text))
            if self._only_links and not self._in_link:
                self._only_links = not any(map(str.isalnum, text))
            if text.strip():
                self._has_text = True
                self._wrapper = self._wrapper if self._wrapper_depth else None

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            path_hash = xxh3_64_intdigest(tag, self._open[-1].place)
            element = Element(
                tag, attributes, path_hash, len(self._outline.blocks), digest=path_hash
            )
            self._outline.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            if not self._muted:
                self._end_block()
        elif tag not in _VOID_TAGS and tag != "html":
            self._in_link |= tag == "a"
            if not attributes.endswith("/"):
                self._mute_furniture(tag, attributes)
                self._note_wrapper(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            while self._open_tags[tag] and self._close() != tag:
                pass
        else:
            self._in_link &= tag != "a"
            if self._muted and tag == self._muted[0]:
                self._muted.pop()
            if self._wrapper_depth and tag == self._wrapper[0]:
                self._wrapper_depth -= 1

    def finish(self) -> Outline:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        self._outline.elements = [
            elem for elem in self._outline.elements if elem.end > elem.first
        ]
        return self._outline

    def _mute_furniture(self, tag: str, attributes: str) -> None:
        """Skip the text of inline boilerplate elements.

        Inline elements can appear mid-sentence, so advert classes are the only classes checked.
        """
        if self._muted:
            if tag == self._muted[0]:
                self._muted.append(tag)
            return
        parsed = _parse_attributes(attributes)
        if (
            tag in _BOILERPLATE_TAGS
            or parsed.is_furniture
            or parsed.classes & ADVERT_NAMES
        ):
            self._muted, self._muted_in = [tag], self._open[-1]

    def _note_wrapper(self, tag: str, attributes: str) -> None:
        if self._wrapper_depth:
            self._wrapper_depth += tag == self._wrapper[0]
        elif not self._has_text and self._open[-1].tag in _CONTAINER_TAGS:
            if (
                _parse_attributes(attributes).classes
                or _parse_attributes(attributes).id
            ):
                self._wrapper, self._wrapper_depth = (tag, attributes), 1

    def _end_block(self) -> None:
        if self._texts:
            if block := " ".join("".join(self._texts).split()):
                self._add_block(block)
            self._texts, self._has_text, self._only_links = [], False, True
        self._wrapper, self._wrapper_depth = None, 0

    def _add_block(self, block: str) -> None:
        parent = self._open[-1]
        block_index = len(self._outline.blocks)
        self._outline.blocks.append(block)
        self._outline.only_links.append(
            self._only_links and any(map(str.isalnum, block))
        )
        parent.digest = xxh3_64_intdigest(block, parent.digest)
        if self._wrapper:
            path_hash = xxh3_64_intdigest(self._wrapper[0], parent.place)
            digest = xxh3_64_intdigest(block, path_hash) >> 1
            wrapper = Element(
                *self._wrapper, path_hash, block_index, block_index + 1, digest
            )
            self._outline.elements.append(wrapper)

    def _close(self) -> str:
        element = self._open.pop()
        if element is self._muted_in:
            self._muted.clear()
        element.end = len(self._outline.blocks)
        self._open_tags[element.tag] -= 1
        parent = self._open[-1]
        parent.digest = xxh3_64_intdigest(element.digest.to_bytes(8), parent.digest)
        if element.holds or element.tag in _LANDMARK_TAGS:
            parent.holds |= element.holds | _LANDMARK_TAGS & {element.tag}
        element.digest >>= 1
        return element.tag


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> ElementAttributes:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return ElementAttributes(
        frozenset(values.get("class", "").split()),
        values.get("id", ""),
        is_hidden
        or not _BOILERPLATE_ROLES.isdisjoint(values.get("role", "").lower().split()),
    )
