"""Parse generated HTML. Tags are case-insensitive, and pages may be truncated at any point."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    flatten,
    get,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from lendscope.functions.lists import let

# Decode '&amp;' last to avoid double decoding.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&"}

# A match attempt never scans past the start of the next possible opening tag, so runtime stays
# linear in the page size even with unclosed tags.
_CODE_TAG_PATTERN = (
    r"(?ix) </(?:pre|code)> | <(?:pre|code) (?: \s (?: [^<>]++ | <(?!pre|code) )*+ )? >"
)


def plain_text(html: Column) -> Column:
    """Strip tags and decode entities once."""
    text = regexp_replace(html, "(?s)<[^>]*+>|(<.*)", "$1")
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def element_text(html: Column, tag: str) -> Column:
    """Return the plain text of the first ``<tag>`` element, or null if missing or unclosed."""
    pattern = rf"(?is)\A(?>.*?<{tag}>)(.*?)</{tag}>"
    return plain_text(get(regexp_extract_all(html, lit(pattern), 1), 0))


def code_blocks(html: Column) -> Column:
    """Extract the text of each ``code`` directly inside a ``pre``, or vice versa, in page order.

    Tags are matched by depth, so a block may contain nested ``code`` and ``pre`` elements.
    """

    def extract_blocks(page: Column) -> Column:
        def is_blank_before(tag_index: Column) -> Column:
            return get(page.gaps, tag_index).rlike(r"\A\s*+\z")

        def is_wrapped(inner: Column, index: Column) -> Column:
            outer = get(page.elements, index - 1)
            is_adjacent = (outer.opening == inner.opening - 1) & (
                outer.closing == inner.closing + 1
            )
            has_blank_gaps = is_blank_before(inner.opening) & is_blank_before(
                outer.closing
            )
            return is_adjacent & (outer.is_pre != inner.is_pre) & has_blank_gaps

        def extract_text(inner: Column) -> Column:
            segments = F.slice(
                page.gaps, inner.opening + 2, inner.closing - inner.opening
            )
            return plain_text(array_join(segments, "<>"))

        return transform(F.filter(page.elements, is_wrapped), extract_text)

    def build_sorted_elements(tags: Column) -> Column:
        def pair_by_name(is_pre: Column) -> Column:
            return _match_tag_pairs(F.filter(tags, lambda tag: tag.is_pre == is_pre))

        return sort_array(flatten(transform(lit([True, False]), pair_by_name)))

    def parse_tag(text: Column, index: Column) -> Column:
        return _named_struct(
            at=index, opens=~text.startswith("</"), is_pre=text.rlike("^</?[pP]")
        )

    raw_tags = regexp_extract_all(html, lit(_CODE_TAG_PATTERN), 0)
    elements = let(transform(raw_tags, parse_tag), build_sorted_elements)
    return let(
        struct(
            elements.alias("elements"), split(html, _CODE_TAG_PATTERN).alias("gaps")
        ),
        extract_blocks,
    )


def _match_tag_pairs(tags: Column) -> Column:
    """Pair tags of the same name and return each element's ``opening`` and ``closing`` index.

    The k-th opening (or closing) tag at overall position n follows n - k tags of the opposite kind.
    This gives its nesting depth without a stack, and sorting by depth makes matching tags adjacent.
    """

    def add_depth(tag: Column, rank: Column) -> Column:
        depth = when(tag.opens, 2 * rank - tag.rank).otherwise(tag.rank - 2 * rank - 1)
        return _named_struct(depth=depth, tag=tag)

    def compute_depths(is_opening: Column) -> Column:
        ranked = transform(tags, lambda tag, rank: tag.withField("rank", rank))
        return transform(
            F.filter(ranked, lambda tag: tag.opens == is_opening), add_depth
        )

    def pair_tags(by_depth: Column) -> Column:
        def build_element(entry: Column, index: Column) -> Column:
            tag = entry.tag
            next_entry = get(by_depth, index + 1)
            element = _named_struct(
                opening=tag.at, closing=next_entry.tag.at, is_pre=tag.is_pre
            )
            return when(tag.opens & (next_entry.depth == entry.depth), element)

        return F.filter(
            transform(by_depth, build_element), lambda element: element.isNotNull()
        )

    return let(
        sort_array(flatten(transform(lit([True, False]), compute_depths))), pair_tags
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def table_rows(html: Column, opening_tag: str) -> Column:
    """Return the trimmed cell text of each closed table row that starts with ``opening_tag``."""

    def extract_cells(row: Column) -> Column:
        return transform(
            _extract_between_tags(row, "<td>", "</td>"),
            lambda cell: trim(plain_text(cell)),
        )

    return transform(_extract_between_tags(html, opening_tag, "</tr>"), extract_cells)


def _extract_between_tags(html: Column, opening_tag: str, closing_tag: str) -> Column:
    """Extract the content between each opening tag and the next closing tag in a single pass."""
    pattern = f"(?is){re.escape(opening_tag)}(?:(.*?{closing_tag})|.*)"
    matches = array_remove(regexp_extract_all(html, lit(pattern), 1), "")
    return transform(matches, lambda text: left(text, length(text) - len(closing_tag)))


def count_tag(html: Column, opening_tag: str) -> Column:
    return regexp_count(html, lit(f"(?i){re.escape(opening_tag)}"))
