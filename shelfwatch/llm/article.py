"""Separate the main article from the surrounding boilerplate in a page outline.

Semantic tags and roles are trusted, as is a container ("box") whose class or id exactly matches a
boilerplate keyword. A keyword within a longer name is only a hint, since ``related-work`` may well
be part of the article. A hint must be backed by the box's position or its recurrence on the host.
"""

import re
from collections import Counter
from itertools import accumulate, compress, pairwise

from shelfwatch.llm.outline import (
    ADVERT_NAMES,
    RICH_CONTENT_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Outline,
)

# Class and id keywords for adverts and comments (the only boilerplate whose text differs on every
# page), for all boilerplate, and for article containers.
_DYNAMIC_CONTENT_NAMES = ADVERT_NAMES | frozenset(
    "comment comments promo replies reply sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _DYNAMIC_CONTENT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs consent cookie cookies dialog footer header masthead menu nav"
    " navbar navigation newsletter notice popup related share sidebar social subscribe".split()
)
_ARTICLE_NAMES = frozenset("article body content entry post story text".split())
# Headings that mark their container as boilerplate.
_BOILERPLATE_HEADING = re.compile(
    r"(?i)(\d+ |reader )?(comments?|replies)( \(\d+\))?|leave a (comment|reply)"
    r"|related (articles|posts|stories)|advertisement"
)
_NAME_PART = re.compile("[A-Z]?[a-z]+?(?=list|box|[^a-z]|$)|[A-Z]+")

# Classes on these elements are only used for styling.
_NON_CONTAINER_TAGS = HEADING_TAGS | {"body", "caption", "main", "pre", "th", "tr"}
_TEXT_TAGS = PROSE_TAGS | RICH_CONTENT_TAGS | {"dl", "figcaption", "ol", "ul"}

# A box at least a third as long as the longest may also be part of the article. Text in no box
# other than the headline's is treated as the whole article, unless a box is over 1.5 times as long.
_PART_SHARE = 1 / 3
_UNBOXED_WEIGHT = 1.5
_MIN_ARTICLE_LENGTH = 80


class ContentSelection:
    """Track which blocks of a page are main content, starting with all non-boilerplate blocks."""

    def __init__(self, page: Outline):
        self._page = page
        self._headings = {
            el.first: el.tag for el in page.elements if el.tag in HEADING_TAGS
        }
        self.kept = [True] * len(page.blocks)
        self._measure()
        self._in_main = self.inside(self._tagged("article", "main"))
        boilerplate = [element for element in page.elements if element.is_furniture]
        boilerplate += [
            box
            for box, heading in pairwise(page.elements)
            if heading.tag in HEADING_TAGS
            and heading.first == box.first
            and _BOILERPLATE_HEADING.fullmatch(page.blocks[box.first])
        ]
        self.remove(self._without_frames(boilerplate))
        self.boxes = [el for el in page.elements if el.attributes and self._names(el)]
        self.remove(
            self._without_wrappers(list(filter(self._is_named_furniture, self.boxes)))
        )

    def remove(self, elements: list[Element]) -> None:
        if elements:
            self._keep([not is_inside for is_inside in self.inside(elements)])

    def remove_recurring(self, elements: list[Element]) -> list[Element]:
        """Remove subtrees that also appear on other pages and return the removed elements.

        If they cover the headline and most of an ``<article>``, it is a repost and is kept.
        """
        is_recurring = self.inside(elements)
        in_article = self.inside(
            list(filter(self._has_headline, self._tagged("article")))
        )
        if any(
            is_recurring[el.first] and in_article[el.first] for el in self._tagged("h1")
        ):
            sizes = [
                size * is_inside
                for size, is_inside in zip(self._prose_sizes(), in_article)
            ]
            if 2 * sum(compress(sizes, is_recurring)) > sum(sizes):
                article_cumsum = [0, *accumulate(in_article)]
                elements = [
                    el
                    for el in elements
                    if article_cumsum[el.end] == article_cumsum[el.first]
                ]
        self.remove(elements)
        return elements

    def remove_beside_story(self, boxes: list[Element]) -> list[Element]:
        """Remove boxes that usually lie outside the article and return the removed boxes.

        Boxes with body text are kept unless a title and enough prose would remain without them.
        """
        if not boxes:
            return []
        remaining = [
            is_kept and not is_inside
            for is_kept, is_inside in zip(self.kept, self.inside(boxes))
        ]
        has_article = (
            sum(compress(self._prose_sizes(), remaining)) >= _MIN_ARTICLE_LENGTH
        )
        if not (
            has_article
            and any(remaining[title.first] for title in self._tagged("h1", "h2"))
        ):
            body_cumsum = [0, *accumulate(self._body())]
            boxes = [
                box for box in boxes if body_cumsum[box.end] == body_cumsum[box.first]
            ]
        self.remove(boxes := [box for box in boxes if not self._has_headline(box)])
        return boxes

    def narrow_to_article(self) -> None:
        """Keep the tagged article, or fall back to the text around the headline without menus."""
        if articles := self._marked_articles():
            self._keep(self.inside(articles))
            return
        if main_elements := self._tagged("main"):
            self._keep(self.inside(main_elements))
        headline_mask = self.inside(self._tagged("h1"))
        self._keep(
            [
                is_headline or not is_menu
                for is_headline, is_menu in zip(headline_mask, self._page.only_links)
            ]
        )
        self.remove(
            self._outside_story([box for box in self.boxes if self._is_hinted(box)])
        )
        headline_ancestors = [
            element
            for element in self._page.elements
            if element.end - element.first > 1
            and self._has_headline(element)
            and self._is_most(self._size(element))
        ]
        if headline_ancestors:
            self._keep(self.inside(headline_ancestors[-1:]))

    def boxes_beside(self) -> list[Element]:
        """Return the boxes classified as outside the article, based on this page alone."""
        boxes = [box for box in self.boxes if self._size(box)]
        if not boxes:
            return []
        body_cumsum = [0, *accumulate(self._body())]
        non_body_boxes = [
            box for box in boxes if body_cumsum[box.end] == body_cumsum[box.first]
        ]
        outside_boxes = self._outside_story(
            [box for box in boxes if not self._is_content(box)]
        )
        return outside_boxes + list(filter(self._is_insert, non_body_boxes))

    def prose(self) -> list[bool]:
        """Return a mask of the elements that look like article prose rather than containers."""
        in_article = self.inside(self._tagged("article"))
        size_by_signature = Counter()
        for element in self._page.elements:
            size_by_signature[element.place, element.attributes] += self._size(element)

        def is_prose(element: Element) -> bool:
            if element.tag in PROSE_TAGS or self._is_most(
                size_by_signature[element.place, element.attributes]
            ):
                return True
            is_single_block = element.end - element.first == 1
            return not element.attributes and (
                is_single_block or in_article[element.first]
            )

        return [
            self._size(element) > 0 and is_prose(element)
            for element in self._page.elements
        ]

    def headline(self) -> str:
        return "\n".join(self._page.blocks[el.first] for el in self._tagged("h1"))

    def text(self) -> str:
        return "\n".join(compress(self._page.blocks, self.kept))

    def inside(self, elements: list[Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of the elements."""
        deltas = [0] * (len(self.kept) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return list(map(bool, accumulate(deltas[:-1])))

    def _names(self, element: Element) -> frozenset[str]:
        """Return a box's classes and id, ignoring anchor ids that only repeat its heading."""
        if (
            element.tag in _NON_CONTAINER_TAGS
            or element.tag == "td"
            and element.end - element.first == 1
        ):
            return frozenset()
        classes, element_id, _ = element.labels
        heading = (
            self._page.blocks[element.first] if element.first in self._headings else ""
        )
        return (
            classes | {element_id}
            if element_id and not _tokenize_name(element_id) <= _tokenize_name(heading)
            else classes
        )

    def _is_named_furniture(self, box: Element) -> bool:
        return not _BOILERPLATE_NAMES.isdisjoint(map(str.lower, self._names(box)))

    def _is_hinted(
        self, box: Element, keywords: frozenset[str] = _BOILERPLATE_NAMES
    ) -> bool:
        """Return whether a box has a keyword in its class or id, or is an ``ins`` advert slot."""
        return box.tag == "ins" or not keywords.isdisjoint(
            _tokenize_name(" ".join(self._names(box)))
        )

    def _is_insert(self, box: Element) -> bool:
        """Return whether a box looks like boilerplate even in the middle of an article."""
        link_mask = self._page.only_links[
            box.first + (box.first in self._headings) : box.end
        ]
        return self._is_hinted(
            box,
            (
                _BOILERPLATE_NAMES
                if link_mask and all(link_mask)
                else _DYNAMIC_CONTENT_NAMES
            ),
        )

    def _is_content(self, box: Element) -> bool:
        if box.tag in _TEXT_TAGS or box.holds & RICH_CONTENT_TAGS:
            return True
        return not _ARTICLE_NAMES.isdisjoint(_tokenize_name(" ".join(self._names(box))))

    def _is_section(self, box: Element) -> bool:
        if self._has_headline(box) or self._headings.get(box.first) == "h2":
            return True
        if self._in_main[box.first]:
            return box.tag == "section" or box.first in self._headings
        return box.tag == "section" and not box.labels.classes

    def _without_frames(self, boilerplate: list[Element]) -> list[Element]:
        """Exclude the article's own header and wrappers from the boilerplate candidates."""
        article_starts = {article.first for article in self._tagged("article")}

        def is_header_or_wrapper(element: Element) -> bool:
            if (
                "main" in element.holds
                or element.tag == "form"
                and "article" in element.holds
            ):
                return True
            is_header = element.tag == "header" or "header" in element.labels.classes
            if is_header and element.first in article_starts:
                return "article" not in element.holds and not element.holds.isdisjoint(
                    HEADING_TAGS
                )
            if not self._has_headline(element):
                return False
            if is_header:
                return self._in_main[element.first]
            return element.tag == "article" or self._is_most(self._size(element))

        return [element for element in boilerplate if not is_header_or_wrapper(element)]

    def _without_wrappers(self, candidates: list[Element]) -> list[Element]:
        """Like ``_without_frames``, but also exclude a box that contains most of the text.

        That box remains a candidate if there is evidence of an article outside the candidates.
        """
        candidates = self._without_frames(candidates) if candidates else []
        large_boxes = [box for box in candidates if self._is_most(self._size(box))]
        if not large_boxes:
            return candidates
        in_candidate = self.inside(candidates)
        outside_content = [
            el
            for el in self._tagged("article", "h1", "p")
            if not in_candidate[el.first]
        ]
        if any(
            el.tag != "p" or el.first < large_boxes[0].first for el in outside_content
        ):
            return candidates
        return [box for box in candidates if box is not large_boxes[0]]

    def _marked_articles(self) -> list[Element]:
        articles = self._tagged("article")
        articles_with_headline = [el for el in articles if self._has_headline(el)]
        if not articles_with_headline and self._is_most(sum(map(self._size, articles))):
            return [*articles, *self._tagged("h1")]
        return articles_with_headline

    def _outside_story(self, boxes: list[Element]) -> list[Element]:
        """Return the boxes that lie entirely before or after the article, excluding sections."""
        if not boxes:
            return []
        if articles := self._marked_articles():
            start, end = min(el.first for el in articles), max(
                el.end for el in articles
            )
        elif body_indices := list(compress(range(len(self.kept)), self._body())):
            start, end = min(body_indices[0], self._opening()), body_indices[-1] + 1
        else:
            return []
        outside_boxes = [box for box in boxes if box.end <= start or box.first >= end]
        return [box for box in outside_boxes if not self._is_section(box)]

    def _opening(self) -> int:
        """Return the index of the headline, or else the first prose with no boilerplate hint."""
        if headlines := self._tagged("h1"):
            return headlines[0].first
        has_hint = self.inside([box for box in self.boxes if self._is_hinted(box)])
        prose_indices = (
            idx
            for idx, size in enumerate(self._prose_sizes())
            if size and not has_hint[idx]
        )
        return next(prose_indices, len(self.kept))

    def _body(self) -> list[bool]:
        """Return a mask of the prose blocks in the box shape with the most text after the headline.

        If that box is separate from the headline's, shapes of comparable length are included too.
        """
        shapes = []
        box_stack = []
        sizes = self._prose_sizes()
        pending_boxes = [
            box
            for box in reversed(self.boxes)
            if (box.tag not in _TEXT_TAGS or self._is_insert(box))
            and not self._has_headline(box)
        ]
        for idx in range(len(sizes)):
            while box_stack and box_stack[-1][0] <= idx:
                box_stack.pop()
            while pending_boxes and pending_boxes[-1].first == idx:
                box_stack.append((pending_boxes[-1].end, pending_boxes.pop().shape))
            shapes.append(box_stack[-1][1] if box_stack else None)
        start = next((el.first for el in self._tagged("h1")), 0)
        scores = Counter({None: 0})
        for shape, size in zip(shapes[start:], sizes[start:]):
            scores[shape] += size * (_UNBOXED_WEIGHT if shape is None else 1)
        ((top_shape, top_score),) = scores.most_common(1)
        body_shapes = {top_shape}
        if top_shape is not None:
            hinted_shapes = {box.shape for box in self.boxes if self._is_hinted(box)}
            body_shapes |= {
                shape for shape in scores if scores[shape] >= _PART_SHARE * top_score
            } - hinted_shapes
        return [size > 0 and shape in body_shapes for shape, size in zip(shapes, sizes)]

    def _prose_sizes(self) -> list[int]:
        """Return each block's length, or 0 for removed, heading and link-only blocks."""
        blocks = enumerate(zip(self._page.blocks, self.kept, self._page.only_links))
        return [
            (
                len(block)
                if is_kept and not only_links and idx not in self._headings
                else 0
            )
            for idx, (block, is_kept, only_links) in blocks
        ]

    def _is_most(self, char_count: int) -> bool:
        return 2 * char_count > self._chars[-1]

    def _has_headline(self, element: Element) -> bool:
        return self._headlines[element.end] > self._headlines[element.first]

    def _size(self, element: Element) -> int:
        return self._chars[element.end] - self._chars[element.first]

    def _tagged(self, *tags: str) -> list[Element]:
        return [el for el in self._page.elements if el.tag in tags and self._size(el)]

    def _keep(self, mask: list[bool]) -> None:
        self.kept = list(map(min, self.kept, mask))
        self._measure()

    def _measure(self) -> None:
        sizes = [
            len(block) * is_kept for block, is_kept in zip(self._page.blocks, self.kept)
        ]
        self._chars = [0, *accumulate(sizes)]
        self._headlines = [0, *accumulate(self.inside(self._tagged("h1")))]


def _tokenize_name(name: str) -> set[str]:
    return {token.lower() for token in _NAME_PART.findall(name)}
