"""Extract text, links, elements and tables from stored HTML pages."""

import html
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    get,
    left,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    pandas_udf,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from millwright.columns import ColumnLike, as_column
from millwright.functions.conditional import all_of
from millwright.functions.nested import bind, evaluate_once, array_cumsum
from millwright.functions.strings import regex_group

_TAG_BODY = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_TAG = rf"<[a-zA-Z/!?]{_TAG_BODY}>"
_NON_VISIBLE_CONTENT = (
    r"(?is)<!--.*?(?:-->|$)|<(script|style)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|$)"
)
_LINK = rf"(?is)<a\s{_TAG_BODY}>.*?(?=</a\s*>|<a[\s>]|$)"
_VALUE = r""""[^"]*+"|'[^']*+'|[^\s>]*+"""
_ATTRIBUTE = rf"([^\s=/]+)(?:\s*=\s*({_VALUE}))?"
_HREF, _ROW_CLASS = (
    rf"(?is)^<{tag}(?:[\s/]*+(?!{name}\s*=)[^\s=>]++(?:\s*=\s*(?:{_VALUE}))?+)*+[\s/]*+{name}\s*=\s*({_VALUE})"
    for tag, name in (("a", "href"), ("tr", "class"))
)

# Block tags implicitly end an unclosed element; void elements never have content.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|"
    "pre|section|table|td|th|tr|ul"
)
_VOID_TAGS = "area base br col embed hr img input link meta source track wbr".split()


def _tag_pattern(names: str) -> str:
    return rf"<(?:{names})(?=[\s/>]){_TAG_BODY}>"


def _decode_entities(text: Column, source: ColumnLike) -> Column:
    """Decode HTML entities. Text is sent to the Python UDF only if its ``source`` contains an ampersand."""

    def decode(texts: pd.Series) -> pd.Series:
        return texts.map(html.unescape, na_action="ignore")

    has_ampersand = as_column(source).contains("&")
    return when(
        has_ampersand, pandas_udf(decode, "string")(when(has_ampersand, text))
    ).otherwise(text)


def _decode_entities_array(texts: Column, source: ColumnLike) -> Column:
    """Decode HTML entities in an array of strings. See ``_decode_entities``."""

    def decode(arrays: pd.Series) -> pd.Series:
        return arrays.map(
            lambda array: [html.unescape(text) for text in array], na_action="ignore"
        )

    has_ampersand = as_column(source).contains("&")
    return when(
        has_ampersand, pandas_udf(decode, "array<string>")(when(has_ampersand, texts))
    ).otherwise(texts)


def _strip_quotes(value: Column) -> Column:
    return regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def _collapse_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"\s{2,}|[\t-\r]", " "))


def html_to_text(page: ColumnLike) -> Column:
    """Extract the visible text from a page.

    Removes comments, scripts and styles, replaces tags with spaces, decodes entities and collapses whitespace.
    """
    return _collapse_whitespace(
        _decode_entities(
            regexp_replace(regexp_replace(page, _NON_VISIBLE_CONTENT, ""), _TAG, " "),
            page,
        )
    )


def html_links(df: DataFrame, page: str) -> DataFrame:
    """Add each page's link targets as ``hrefs`` and their anchor text as ``anchors``, in document order."""
    visible_html = regexp_replace(coalesce(page, lit("")), _NON_VISIBLE_CONTENT, "")
    links = F.filter(
        regexp_extract_all(visible_html, lit(_LINK), 0), lambda link: link.rlike(_HREF)
    )
    hrefs = transform("_links", lambda link: _strip_quotes(regex_group(link, _HREF)))
    anchors = _decode_entities_array(
        transform("_links", lambda link: regexp_replace(link, _TAG, " ")), page
    )
    links_df = df.withColumn("_links", links).withColumns(
        {"hrefs": _decode_entities_array(hrefs, page), "anchors": anchors}
    )
    return links_df.withColumn(
        "anchors", transform("anchors", _collapse_whitespace)
    ).drop("_links")


def _offsets(fragments: Column) -> Column:
    """Return the starting byte offset of each consecutive fragment, followed by the end offset of the last."""
    return array_cumsum(
        array_prepend(transform(fragments, lambda fragment: octet_length(fragment)), 0)
    )


def _explode_elements(
    df: DataFrame, page: str, tag: str, unclosed_run_on: bool = False
) -> DataFrame:
    """Explode the page into one row per ``tag`` element with a 0-based ``element_no``, dropping the page column.

    The page is split before each opening and closing tag of that name. ``_element`` holds the fragments (``pieces``)
    from its opening tag up to its closing tag, their nesting ``depths``, its ``offset`` and a ``closed`` flag. An
    unclosed element contains only its first fragment, or extends to the end of the page if ``unclosed_run_on`` is set.

    Sorting by nesting level makes matching tags adjacent, which avoids scanning or copying the page's arrays for
    each element.
    """
    fragments = col("_pieces")
    depths = col("_depths")
    tags = col("_tags")

    def is_closing_tag(fragment: Column) -> Column:
        return fragment.startswith("</").cast("int")

    def build_element(current_tag: Column, index: Column) -> Column:
        next_tag = get(tags, index + 1)
        is_closed = next_tag["level"].eqNullSafe(current_tag["level"])
        last_index = when(is_closed, next_tag["at"] - 1).otherwise(
            size(fragments) - 1 if unclosed_run_on else current_tag["at"]
        )
        element = struct(
            col("_offsets")[current_tag["at"]].alias("offset"),
            transform(
                sequence(current_tag["at"], last_index), lambda i: fragments[i]
            ).alias("pieces"),
            transform(
                sequence(current_tag["at"], last_index), lambda i: depths[i]
            ).alias("depths"),
            is_closed.alias("closed"),
        )
        return when(is_closing_tag(fragments[current_tag["at"]]) == 0, element)

    boundary_pattern = _tag_pattern(rf"/?\Q{tag}\E")
    fragment_pattern = rf"(?i){boundary_pattern}(?:[^<]++|(?!{boundary_pattern})<)*+"
    extracted_fragments = regexp_extract_all(
        regexp_replace(page, _NON_VISIBLE_CONTENT, ""), lit(fragment_pattern), 0
    )
    tag_levels = transform(
        fragments,
        lambda fragment, i: struct(
            (depths[i] + is_closing_tag(fragment)).alias("level"), i.alias("at")
        ),
    )
    elements = sort_array(array_compact(transform(tags, build_element)))
    return (
        df.withColumn("_pieces", evaluate_once(extracted_fragments))
        .withColumn(
            "_depths",
            evaluate_once(
                array_cumsum(
                    transform(
                        fragments, lambda fragment: 1 - 2 * is_closing_tag(fragment)
                    )
                )
            ),
        )
        .withColumn("_offsets", evaluate_once(_offsets(fragments)))
        .withColumn("_tags", evaluate_once(sort_array(tag_levels)))
        .select("*", posexplode(elements).alias("element_no", "_element"))
        .drop(page, "_pieces", "_depths", "_offsets", "_tags")
    )


def _strip_tags(markup: Column) -> Column:
    return regexp_replace(markup, _TAG, "")


def _extract_clean_text(markup: ColumnLike) -> Column:
    return trim(
        regexp_replace(_decode_entities(_strip_tags(markup), markup), r"(?U)\s+", " ")
    )


def html_select(
    df: DataFrame, page: str, tag: str, attributes: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per ``tag`` element, with its 0-based ``element_no``, ``text`` and ``attributes``.

    Unclosed elements end at the next block tag, and line breaks become spaces. Each filter in ``attributes`` must
    match either the whole attribute value or one of its whitespace-separated tokens, as with CSS classes.
    """

    def matches_attribute(name: str, expected: str) -> Column:
        value = try_element_at("attributes", lit(name))
        return (value == expected) | array_contains(split(value, r"\s+"), expected)

    first_fragment = col("_element.pieces")[0]
    unclosed_markup = (
        lit("")
        if tag.lower() in _VOID_TAGS
        else split(first_fragment, rf"(?i)(?!\A)</?({_BLOCK_TAGS})[\s/>]", 2)[0]
    )
    markup = when(col("_element.closed"), array_join("_element.pieces", "")).otherwise(
        unclosed_markup
    )
    names, values = (
        regexp_extract_all("_listed", lit(_ATTRIBUTE), group) for group in (1, 2)
    )
    keys = array_distinct("_names")
    first_values = transform(
        keys,
        lambda name: get("_values", (array_position("_names", name) - 1).cast("int")),
    )
    return (
        _explode_elements(df, page, tag)
        .withColumn(
            "_markup",
            evaluate_once(regexp_replace(markup, rf"(?i){_tag_pattern('br')}", " ")),
        )
        .withColumn(
            "_listed", regexp_extract(first_fragment, rf"\A<[^\s/>]+({_TAG_BODY})>", 1)
        )
        .withColumn("_names", transform(names, lambda name: lower(name)))
        .withColumn(
            "_values",
            _decode_entities_array(transform(values, _strip_quotes), "_listed"),
        )
        .withColumns(
            {
                "text": _extract_clean_text("_markup"),
                "attributes": map_from_arrays(keys, first_values),
            }
        )
        .where(
            all_of(
                matches_attribute(*attribute)
                for attribute in (attributes or {}).items()
            )
        )
        .drop("_element", "_markup", "_listed", "_names", "_values")
    )


def _cells(row: Column) -> Column:
    """Return the markup of each cell in a table row, including its opening tag."""
    return F.filter(
        split(row, rf"(?i)(?={_tag_pattern('/?t[dh]')})"),
        lambda fragment: fragment.rlike(rf"(?i)\A{_tag_pattern('t[dh]')}"),
    )


def _explode_table_rows(df: DataFrame, page: str) -> DataFrame:
    """Explode the page into one row per table row, dropping the page column.

    Adds ``table_no``, ``row_no``, ``row_in_page``, the ``_row`` markup and the cells of the table's ``_first_row``.
    """

    def mask_nested_tags(fragment: Column, depth: Column) -> Column:
        # Rename a nested table's row and cell tags so they are treated as cell content. Tag lengths are preserved.
        masked = regexp_replace(fragment, r"(?i)(</?)t(?=[rdh][\s/>])", "$1x")
        return when(depth > col("_element.depths")[0], masked).otherwise(fragment)

    def extract_rows(fragments: Column) -> Column:
        offsets = _offsets(fragments)
        candidate_rows = zip_with(
            fragments,
            offsets,
            lambda fragment, offset: struct(
                fragment.alias("markup"), offset.alias("offset")
            ),
        )
        return F.filter(
            candidate_rows,
            lambda row: row["markup"].rlike(rf"(?i){_tag_pattern('t[rdh]')}"),
        )

    table_markup = array_join(
        zip_with("_element.pieces", "_element.depths", mask_nested_tags), ""
    )
    row_columns = {
        "table_no": col("element_no") + 1,
        "row_no": col("_at") + 1,
        "row_in_page": col("_element.offset") + col("_row.offset"),
        "_row": col("_row.markup"),
    }
    return (
        _explode_elements(df, page, "table", unclosed_run_on=True)
        .withColumn(
            "_rows",
            evaluate_once(
                bind(
                    split(table_markup, rf"(?i)(?={_tag_pattern('/?tr')})"),
                    extract_rows,
                )
            ),
        )
        .withColumn("_first_row", _cells(get("_rows", 0)["markup"]))
        .select("*", posexplode("_rows").alias("_at", "_row"))
        .withColumns(row_columns)
        .drop("element_no", "_element", "_rows", "_at")
    )


def html_table_rows(df: DataFrame, page: str) -> DataFrame:
    """Extract table rows with ``table_no``, ``row_no`` (within the innermost table), ``row_in_page`` and ``row_class``.

    ``row_in_page`` increases in document order. Each entry in ``cells`` holds the cell's ``markup`` and its ``text``,
    which has tags stripped and entities decoded.
    """
    texts = _decode_entities_array(transform("_cells", _strip_tags), "_row")
    cells = zip_with(
        texts,
        "_cells",
        lambda text, markup: struct(text.alias("text"), markup.alias("markup")),
    )
    return (
        _explode_table_rows(df, page)
        .withColumn("_cells", evaluate_once(_cells(col("_row"))))
        .withColumn("row_class", _strip_quotes(regex_group("_row", _ROW_CLASS)))
        .withColumn("cells", evaluate_once(cells))
        .drop("_row", "_first_row", "_cells")
    )


def html_tables(df: DataFrame, page: str) -> DataFrame:
    """Return one row per cell with its ``header``, ``cell_text`` and 1-based ``table_no``, ``row_no`` and ``col_no``."""

    def attach_header(cell: Column, index: Column) -> Column:
        first_row_cell = get("_first_row", index)
        return struct(
            cell.alias("markup"),
            when(lower(left(first_row_cell, lit(3))) == "<th", first_row_cell).alias(
                "header"
            ),
        )

    text_columns = {
        "header": _extract_clean_text("_cell.header"),
        "cell_text": _extract_clean_text("_cell.markup"),
    }
    return (
        _explode_table_rows(df, page)
        .select(
            "*",
            posexplode(transform(_cells(col("_row")), attach_header)).alias(
                "_at", "_cell"
            ),
        )
        .withColumns({"col_no": col("_at") + 1, **text_columns})
        .drop("row_in_page", "_row", "_first_row", "_at", "_cell")
    )
