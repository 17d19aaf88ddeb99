"""Query HTML by CSS selector using Spark's built-in regular expression functions.

``with_markup`` first sanitizes a page so that every ``<`` opens a real tag. Selectors support
tags, classes, ids, attributes and the descendant combinator: ``div.proPrice .pro-price``.
An element is represented as the text from its tag name up to its end tag. Because this omits the
leading ``<``, searching within an element matches only its descendants.

Patterns use Java regex syntax. Their quantifiers are possessive (``*+``) to prevent catastrophic
backtracking and stack overflows.
"""

import json
import re
from collections.abc import Callable, Iterable
from functools import cache
from html.entities import html5, name2codepoint
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    concat,
    conv,
    decode,
    expr,
    from_json,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from shelfwatch.functions.evaluation import with_columns_evaluated_once, let
from shelfwatch.functions.nesting import (
    BLOCK_TAGS,
    BOUNDARY,
    VOID_TAGS,
    extract_elements,
)
from shelfwatch.functions.text import trimmed

_NAME_END = r"(?=[\s/>])"

# Tag name patterns. Raw text and void elements cannot have child elements.
_RAW_TEXT = "(?i:script|style|textarea)" + _NAME_END
_VOID = f"(?i:{'|'.join(VOID_TAGS)}){_NAME_END}"
_BLOCK = f"(?i:{'|'.join(BLOCK_TAGS)}){_NAME_END}"

# The rest of a tag after its name. A ``>`` inside a quoted value does not end the tag.
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|\z)"""

# A tag that needs no sanitizing: it opens no raw text element and has no angle bracket in a value.
_PLAIN_TAG = rf"""<(?!{_RAW_TEXT})/?[a-zA-Z](?:[^<>=]++|=\s*+(?:"[^"<>]*+"|'[^'<>]*+'|(?!["'])))*+>"""
_HTML_TOKEN = (
    rf"(?s)(?:[^<]++|{_PLAIN_TAG})++"  # the longest run of text and plain tags
    r"|<!--(?:-?>|.*?(?:-->|\z))"  # a comment
    rf"|<({_RAW_TEXT}){_TAG_REST}(?:[^<]++|<(?!/(?i:\1){_NAME_END}))*+"  # a raw text element
    r"|<[!?][^>]*+>?"  # a doctype or processing instruction
    rf"|</?[a-zA-Z]{_TAG_REST}"  # any other tag
    r"|<"  # a less-than sign in text
)

# One attribute, with a quoted value, an unquoted value or no value.
_ATTRIBUTE = (
    r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)

# The regex fast path handles well-formed elements up to this nesting depth. All others fall back
# to ``extract_elements``, which is slower but gives the same result.
_FAST_PATH_DEPTH = 6
_FAST_PATH_INLINE_DEPTH = 2
_FAST_PATH_INLINE = (
    "(?i:span|a|b|strong|del|i|em|option|button|label|small)" + _NAME_END
)

# A lookbehind must have a bounded length; this limit exceeds any page size.
_MAX_TEXT_LENGTH = 10**9

# HTML named entities as JSON. Common ones come first because Spark map lookups are linear scans.
_ENTITIES = json.dumps(
    {
        f"&{name}": html5[name]
        for name in sorted(
            html5, key=lambda name: name.rstrip(";") not in name2codepoint
        )
    }
)

# Entity names whose semicolon is optional, and longer names that have one of them as a prefix.
_BARE_ENTITIES = "|".join(name for name in html5 if not name.endswith(";"))
_LONGER_ENTITIES = "|".join(
    name for name in html5 if re.match(f"(?:{_BARE_ENTITIES})[^;]", name)
)

# HTML decodes the numeric entities 128 to 159 as Windows-1252.
_C1_CONTROLS = [
    code for code in range(128, 160) if bytes([code]).decode("cp1252", "ignore")
]


def with_markup(pages: DataFrame, scripts: bool = False) -> DataFrame:
    """Replace ``html`` with sanitized ``markup`` and, optionally, the contents of its ``scripts``."""
    pieces = regexp_extract_all("html", lit(_HTML_TOKEN), 0)
    columns = {"markup": array_join(transform("pieces", _sanitize_token), "")}
    if scripts:
        script_tag = rf"\A<(?i:script){_NAME_END}"
        columns["scripts"] = transform(
            F.filter("pieces", lambda piece: substring(piece, 1, 8).rlike(script_tag)),
            lambda script: regexp_extract(
                script, f"(?s){script_tag}{_TAG_REST}(.*+)", 1
            ),
        )
    return with_columns_evaluated_once(
        pages.withColumn("pieces", pieces), **columns
    ).drop("html", "pieces")


def _sanitize_token(piece: Column) -> Column:
    """Blank out comments, raw text elements and truncated tags; escape literal angle brackets."""
    escaped = regexp_replace(
        regexp_replace(piece, r"(?!\A)<|<\z", "&lt;"), r">(?!\z)", "&gt;"
    )
    return (
        when(piece.rlike(rf"\A(?:[^<]|{_PLAIN_TAG})"), piece)
        .when(piece.rlike(rf"(?s)\A<(?:[!?]|{_RAW_TEXT}|.*+(?<![<>]))"), "<!>")
        .otherwise(escaped)
    )


def find(scope: Column | str, selector: str) -> Column:
    """Return the first element matching the selector, or null."""
    return _first_element(_search(scope, [selector])[0])


def find_each(scope: Column | str, **selectors: str) -> Column:
    """Return a struct of ``find`` results, with a much smaller query plan than separate calls."""
    return _array_to_struct(
        transform(_search(scope, selectors.values()), _first_element), selectors
    )


def extract_texts(scope: Column | str, **selectors: str) -> Column:
    """Return a struct with the text of each selector's first match, or null where none matches."""
    matches = _search(scope, selectors.values())
    return _array_to_struct(
        transform(matches, lambda elements: text_of(_first_element(elements))),
        selectors,
    )


def find_all(scope: Column | str, selector: str) -> Column:
    """Return all elements matching the selector in document order, including nested matches."""
    return array_remove(split(_search(scope, [selector], nested=True)[0], BOUNDARY), "")


def start_tags(scope: Column | str, selector: str) -> Column:
    """Return the start tags of all matching elements, for when only attributes are needed."""
    ancestors, _, last_step = selector.rpartition(" ")
    scope = _search(scope, [ancestors])[0] if ancestors else scope
    return array_remove(
        regexp_extract_all(scope, lit(_search_pattern(last_step, "[^>]*+>"))), ""
    )


def _first_element(elements: Column) -> Column:
    return get(array_remove(split(elements, BOUNDARY), ""), 0)


def _search(
    scope: Column | str, selectors: Iterable[str], nested: bool = False
) -> Column:
    """Return each selector's ``BOUNDARY``-delimited matches, optionally including ``nested`` ones.

    The regex fast path runs first. If it is inconclusive, the fallback makes a single pass over the
    scope's tags for each selector step, regardless of the number of elements.
    """
    attempts = []
    for selector in selectors:
        *ancestors, last_step = selector.split()
        matches, steps = scope, []
        for step, include_nested in [
            *((step, False) for step in ancestors),
            (last_step, nested),
        ]:
            matches = _match_well_formed_elements(matches, step, include_nested)
            start_tag_pattern = _opening(step).replace("'", r"\x27")
            steps.append(
                f"struct(r'{start_tag_pattern}' as opening, {include_nested} as nested)"
            )
        attempts.append(
            struct(matches.alias("found"), expr(f"array({', '.join(steps)}) steps"))
        )
    scopes = array_repeat(scope, len(attempts))
    return call_function(
        "zip_with", F.array(attempts), scopes, _exact_search_fallback()
    )


@cache
def _exact_search_fallback() -> Column:
    step_sql = extract_elements("scope", "step.opening", "step.nested")
    return expr(
        f"""(attempt, scope) -> if(scope is null, null, coalesce(
        attempt.found, aggregate(attempt.steps, scope, (scope, step) -> {step_sql})))"""
    )


def _match_well_formed_elements(scope: Column | str, step: str, nested: bool) -> Column:
    """Match one selector step; return null on a malformed element or an unwanted nested match.

    The pattern captures only the first letter of a malformed element, which flags the failure.
    """
    matches = regexp_extract_all(
        scope, lit(_search_pattern(step, f"{_well_formed_element_pattern()}|."))
    )
    joined = concat(lit(BOUNDARY), array_join(matches, BOUNDARY), lit(BOUNDARY))
    reject_pattern = f"{BOUNDARY}[a-zA-Z]<" + ("" if nested else f"|{_opening(step)}")
    return get(
        regexp_extract_all(joined, lit(rf"\A(?:(?!{reject_pattern})<[^<]*+)++\z"), 0), 0
    )


def _search_pattern(step: str, capture_pattern: str) -> str:
    """Build a regex whose group 1 is ``capture_pattern`` at a matching start tag, or empty.

    Java scans for a literal much faster than it tests every tag. So if the step has a class or id,
    the regex searches for that name and checks only the nearest preceding tag.
    """
    name = _class_or_id_name(step)
    if not name:
        return f"{_opening(step)}(?=({capture_pattern}))"
    preceding_tag = (
        f"(?<=(?={_opening(step)}({capture_pattern})|<)<[^<]{{0,{_MAX_TEXT_LENGTH}}})"
    )
    return f"{name}(?:{preceding_tag}|)[^<]*"


def _class_or_id_name(step: str) -> str | None:
    return next(iter(re.findall(r"[.#]([\w-]+)", step)), None)


def _opening(step: str) -> str:
    """Build a regex for the ``<`` of start tags matching a step like ``button.like[data-id]``."""
    tag = re.match(r"\w*", step).group()
    pattern = f"<(?=(?i:{tag}){_NAME_END})" if tag else "<(?=[a-zA-Z])"
    for prefix, name in re.findall(r"([.#\[])([\w-]+)", step):
        # Most tags don't contain the name at all, so check that before parsing their attributes.
        pattern += f"(?=[^>]*?(?i:{name}))"
        if prefix == ".":
            value = rf"""(?:"(?:[^"]*\s)?{name}["\s]|'(?:[^']*\s)?{name}['\s]|{name}[\s>])"""
            pattern += rf"(?={_attribute_prefix_pattern('class')}\s*+=\s*+{value})"
        elif prefix == "#":
            pattern += rf"""(?={_attribute_prefix_pattern('id')}\s*+=\s*+(?:"{name}"|'{name}'|{name}[\s>]))"""
        else:
            pattern += f"(?={_attribute_prefix_pattern(name)})"
    return pattern


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex matching from a tag's name through the first occurrence of an attribute name."""
    name = rf"[\s/]*+(?i:{attribute})(?=[\s/>=])"
    return rf"[^\s/>]++(?:(?!{name}){_ATTRIBUTE})*+{name}"


@cache
def _well_formed_element_pattern() -> str:
    """Build a regex from a tag's name to its element's end, if earlier markup cannot affect that end.

    It fails on an unmatched end tag, on anything but common inline tags within a paragraph or
    inline element, and on a list item outside a simple list.
    """
    group_names = (f"tag{index}" for index in count())
    paragraph = f"[pP]{_NAME_END}"
    list_item = f"(?i:li){_NAME_END}"

    def element_pattern(start: str, body: str, end_template: str) -> str:
        """Build an element regex. The ``%s`` in ``end_template`` is replaced by its end tag."""
        group_name = next(group_names)
        return (
            rf"{start}(?<{group_name}>[^\s/>]++){body}"
            + end_template % rf"</(?i:\k<{group_name}>){_NAME_END}"
        )

    def content_pattern(children: list[str], terminator: str) -> str:
        return f"(?:[^<]++|<(?!/)(?:{'|'.join(['!', _VOID, *children])}))*+(?={terminator})"

    def inline_pattern(depth: int, terminator: str = f"</|<{_BLOCK}") -> str:
        if not depth:
            return content_pattern([], terminator)
        body = inline_pattern(depth - 1, f"(?!<{_FAST_PATH_INLINE})")
        return content_pattern(
            [element_pattern(f"(?={_FAST_PATH_INLINE})", body, "(?:%s)?+")], terminator
        )

    def block_pattern(depth: int) -> str:
        item_body = inline_pattern(_FAST_PATH_INLINE_DEPTH, f"</|<{list_item}")
        list_body = f"(?:[^<]++|<!|<{list_item}{item_body}(?:</{list_item})?+)*+"
        children = [
            f"{paragraph}{inline_pattern(_FAST_PATH_INLINE_DEPTH)}(?:</{paragraph})?+",
            element_pattern(f"(?=(?i:ul|ol){_NAME_END})", list_body, "%s"),
        ]
        if depth:
            children.append(
                element_pattern(
                    f"(?!{paragraph}|{list_item})", block_pattern(depth - 1), "(?:%s)?+"
                )
            )
        return content_pattern(children, "</")

    return "|".join(
        [
            f"{_VOID}[^>]*+>",
            element_pattern("", "[^<]*+", "(?=%s)"),
            paragraph
            + inline_pattern(_FAST_PATH_INLINE_DEPTH + 1, f"</{paragraph}|<{_BLOCK}"),
            element_pattern(
                f"(?!{_BLOCK})",
                inline_pattern(_FAST_PATH_INLINE_DEPTH + 1, "</"),
                "(?=%s)",
            ),
            element_pattern(
                f"(?!{paragraph})(?={_BLOCK})",
                block_pattern(_FAST_PATH_DEPTH),
                "(?=%s)",
            ),
        ]
    )


def raw_attribute(element: Column | str, name: str) -> Column:
    """Return an attribute's value without decoding entities, or null if the attribute is missing."""
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    return get(
        regexp_extract_all(
            element, lit(rf"\A{_attribute_prefix_pattern(name)}{value_pattern}")
        ),
        0,
    )


def text_of(element: Column) -> Column:
    """Decode, trim and concatenate an element's text nodes, without a separator."""
    nodes = regexp_extract_all(element, lit(">([^<]++)"))
    parts = transform(
        nodes, lambda node: trimmed(decode_entities(node, in_attribute=False))
    )
    return array_join(parts, "")


def decode_entities(text: Column, in_attribute: bool = True) -> Column:
    """Decode named and numeric HTML entities.

    Some legacy names need no semicolon, unless followed by a letter, digit or ``=`` in an attribute.
    """
    bare_pattern = f"(?:{_BARE_ENTITIES})" + (
        r"(?![\p{Alnum}=])" if in_attribute else ""
    )
    numeric_pattern = r"#[0-9]++;?|#[xX]\p{XDigit}++;?"
    token_pattern = rf"&(?:{numeric_pattern}|{_LONGER_ENTITIES}|{bare_pattern};?|\p{{Alnum}}++;)?|[^&]++"
    decoded_tokens = transform(
        regexp_extract_all(text, lit(token_pattern), 0), _decode_entity
    )
    return when(text.contains("&"), array_join(decoded_tokens, "")).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    named_value = try_element_at(from_json(lit(_ENTITIES), "map<string,string>"), piece)
    digits = regexp_extract(piece, r"#[xX]?0*(\p{XDigit}{1,7});?\z", 1)
    hex_code = when(piece.rlike("[xX]"), digits).otherwise(conv(digits, 10, 16))
    return (
        when(piece.startswith("&#"), let(lpad(hex_code, 8, "0"), _decode_code_point))
        .when(piece.startswith("&"), coalesce(named_value, piece))
        .otherwise(piece)
    )


def _decode_code_point(hex_code: Column) -> Column:
    """Decode an eight-digit hex code point. Zero, surrogates and out-of-range values give U+FFFD."""
    character = translate(
        decode(unhex(hex_code), "UTF-32"),
        "".join(map(chr, _C1_CONTROLS)),
        bytes(_C1_CONTROLS).decode("cp1252"),
    )
    is_valid = hex_code.rlike(r"(?i)\A(?!0{8}|0000d[89a-f])00(?:0|10)")
    return when(is_valid, character).otherwise("\ufffd")


def element_texts(**elements: Column) -> Column:
    """Return a struct with the text of each element, preserving nulls."""
    return _transform_columns(elements, text_of)


def values(**attributes: Column) -> Column:
    """Return a struct with the decoded value of each ``raw_attribute`` column."""
    return _transform_columns(attributes, lambda value: decode_entities(value))


def _transform_columns(
    columns: dict[str, Column], convert: Callable[[Column], Column]
) -> Column:
    """Convert several columns in one lambda so the query plan includes the entity table only once."""
    return _array_to_struct(transform(F.array(*columns.values()), convert), columns)


def _array_to_struct(array: Column, names: Iterable[str]) -> Column:
    fields = ", ".join(
        f"values[{index}] as `{name}`" for index, name in enumerate(names)
    )
    return let(array, f"values -> struct({fields})")
