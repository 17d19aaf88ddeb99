"""Find element boundaries in malformed HTML in a single pass over its tags.

The pass maintains a stack of open tags, innermost first. An end tag closes the nearest matching
element and its descendants, a block tag closes an open paragraph, and a list item closes the previous
item. An element therefore also ends when an ancestor does, and unmatched end tags are ignored.

The functions take and return SQL expressions. Every ``<`` in the markup must open a real tag.
"""

# Void tags have no end tag; block tags implicitly close an open ``p``.
VOID_TAGS = "area base br col embed hr img input link meta source track wbr".split()
BLOCK_TAGS = (
    "article aside body div dl footer form h1 h2 h3 h4 h5 h6 header li main nav ol p section table"
    " td tr ul"
).split()

# A nameless sentinel tag that closes all open elements.
BOUNDARY = "<>"

_RECENT_BYTES = 2048


def extract_elements(markup: str, start_tag_pattern: str, include_nested: str) -> str:
    """Build SQL that extracts elements whose ``<`` matches the pattern, each prefixed by ``BOUNDARY``.

    Matches nested inside another match are returned only if ``include_nested`` is true.
    """
    # Avoid ``slice``, which would copy the entire tag array for every element.
    element_sql = (
        "array_join(transform(sequence(span.start, span.end - 1), no -> tags[no]), '<')"
    )
    text_after_void = rf"\A((?i:{'|'.join(VOID_TAGS)})(?=[\s/>])[^>]*+>)[^<]*+"
    return f"""transform(array(split({markup}, '<')), tags -> array_join(transform(
        {_element_spans_sql(markup, start_tag_pattern)},
        span -> if(span.is_nested and not {include_nested}, null,
            '{BOUNDARY}' || regexp_replace({element_sql}, r'{text_after_void}', '$1'))), ''))[0]"""


def _element_spans_sql(markup: str, start_tag_pattern: str) -> str:
    """Build SQL for each match's ``start`` and ``end`` tag index and ``is_nested``, in document order.

    A matching tag is marked with ``*`` and stays ``pending`` until the stack shrinks to its previous
    size, ``outside``. Spark copies the whole accumulator at every step, except for binary values.
    Completed spans are therefore stored as binary, in a small buffer first, since appending copies too.
    """
    block_tags_sql, void_tags_sql = (
        ", ".join(f"'{tag}'" for tag in tags) for tags in (BLOCK_TAGS, VOID_TAGS)
    )
    non_paragraph_block = "|".join(tag for tag in BLOCK_TAGS if tag != "p")
    remaining_stack = f"""case
        when startswith(tag, '/') then {_outer_open_tags_sql("substr(tag, 2)")}
        when tag in ('li', '*li') and at.open rlike '^(?: (?!(?:{non_paragraph_block}) )[^ ]++)*+ li '
            then {_outer_open_tags_sql("'li'")}
        when ltrim('*', tag) in ({block_tags_sql}) then {_outer_open_tags_sql("'p'")}
        when tag = '' then ' '
        else at.open end"""
    skip_push = f"startswith(tag, '/') or ltrim('*', tag) in ('', '!', {void_tags_sql})"
    new_span = """struct(at.number as start, octet_length(kept) as outside,
        (try_element_at(at.pending, -1).outside < octet_length(kept)) <=> true as is_nested)"""
    has_closed_spans = "get(at.pending, 0).outside >= octet_length(kept)"
    closed_spans = """binary(array_join(transform(at.pending, one -> if(one.outside >= octet_length(kept),
        concat_ws(',', one.start, at.number, int(one.is_nested)) || ';', null)), ''))"""
    is_buffer_full = f"length(at.recent) > {_RECENT_BYTES}"
    return rf"""aggregate(
        regexp_extract_all(
            lower(regexp_replace({markup}, {start_tag_pattern}, '<*')) || '{BOUNDARY}', r'<(/?[^\s/>]*+)'),
        struct(
            1 as number,
            ' ' as open,
            cast(array() as array<struct<start: int, outside: int, is_nested: boolean>>) as pending,
            binary('') as recent,
            binary('') as earlier),
        (at, tag) -> transform(array({remaining_stack}), kept -> struct(
            at.number + 1 as number,
            if({skip_push}, kept, ' ' || ltrim('*', tag) || kept) as open,
            if(startswith(tag, '*') or {has_closed_spans}, concat(
                if(startswith(tag, '*'), array({new_span}), array()),
                filter(at.pending, one -> one.outside < octet_length(kept))),
                at.pending) as pending,
            if({is_buffer_full}, binary(''), at.recent) || if({has_closed_spans}, {closed_spans}, binary('')) as recent,
            if({is_buffer_full}, at.earlier || at.recent, at.earlier) as earlier))[0],
        at -> sort_array(transform(
            regexp_extract_all(string(at.earlier || at.recent), '([^;]++)'),
            note -> struct(
                int(split_part(note, ',', 1)) as start,
                int(split_part(note, ',', 2)) as end,
                endswith(note, '1') as is_nested))))"""


def _outer_open_tags_sql(tag_name: str) -> str:
    """Build SQL that pops the space-delimited stack through the nearest ``tag_name``, if present."""
    position = f"instr(at.open, ' ' || {tag_name} || ' ')"
    return f"if({position} = 0, at.open, substr(at.open, {position} + length({tag_name}) + 1))"
