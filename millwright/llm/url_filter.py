"""URL allow/block filtering, with decisions propagated across redirects and canonical aliases.

Implemented entirely in Spark SQL.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    greatest,
    inline,
    isnull,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from millwright.columns import ColumnLike
from millwright.functions.nested import bind
from millwright.llm.components import star_connected_components
from millwright.runtime import checkpoint_to_parquet

# Captures the scheme, authority, path, query and fragment of a URI reference, each with its delimiter.
_URI_REFERENCE_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
)
# Also matches comments and scripts so that tags inside them are skipped.
_ALIAS_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: ColumnLike) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if missing."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: ColumnLike) -> Column:
    """Extract the path, from the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def _normalize_url(url: ColumnLike) -> Column:
    """Strip the scheme and fragment, which do not affect page identity. Return null if the URL has no host."""
    query = regexp_extract(url, r"://[^?#]*([^#]*)", 1)
    return when(
        url_host(url) != "",
        concat(url_host(url), regexp_replace(url_path(url), r"^\z", "/"), query),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    normalized = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.contains("/."), normalized).otherwise(path)


def resolve_url(base: ColumnLike, reference: ColumnLike) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL, following RFC 3986."""
    scheme, authority, path, query, fragment = (
        regexp_extract(reference, _URI_REFERENCE_PATTERN, n) for n in range(1, 6)
    )
    base_scheme, base_authority, base_path, base_query = (
        regexp_extract(base, _URI_REFERENCE_PATTERN, n) for n in range(1, 5)
    )
    origin = (
        when(scheme != "", concat(scheme, authority))
        .when(authority != "", concat(base_scheme, authority))
        .otherwise(concat(base_scheme, base_authority))
    )
    is_absolute = (concat(scheme, authority) != "") | path.startswith("/")
    base_dir = concat(lit("/"), regexp_extract(base_path, r"(?s)^/(.*/)", 1))
    merged_path = when(is_absolute, path).otherwise(concat(base_dir, path))
    same_page_target = concat(base_path, when(query != "", query).otherwise(base_query))
    resolved_target = concat(bind(merged_path, _remove_dot_segments), query)
    return concat(
        origin,
        when(is_absolute | (path != ""), resolved_target).otherwise(same_page_target),
        fragment,
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    return replace(
        trim(regexp_replace(value, r"""^["']|["']\z""", "")), lit("&amp;"), lit("&")
    )


def extract_alias_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract the ``source`` and ``target`` URL of every canonical link and meta refresh redirect in the pages' HTML.

    HTML is never truncated. Null or empty HTML yields no links, and a page without a URL yields a null source.
    Duplicate pages and tags yield duplicate links. Other columns are ignored, and empty input returns no rows.
    """
    tag = col("tag")
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|\z)"
    )
    is_refresh = tag.ilike("meta%") & (
        lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    refresh_url = regexp_extract(
        _extract_attribute(tag, "content"),
        r"""(?i)[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""",
        1,
    )
    tags = array_remove(regexp_extract_all(html_col, lit(_ALIAS_TAG_PATTERN), 1), "")
    return (
        pages.select(col(url_col).alias("source"), tags.alias("tags"))
        .select("source", explode_outer("tags").alias("tag"))
        .select(
            "source",
            when(is_canonical, _extract_attribute(tag, "href"))
            .when(is_refresh, refresh_url)
            .alias("reference"),
        )
        .filter(col("reference") != "")
        .select("source", resolve_url("source", "reference").alias("target"))
    )


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``filter_urls`` from a small list of ``(action, host, path)`` tuples."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<action: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``allows`` flag for each ``host`` and ``path`` that has a match.

    Uses two equi-joins regardless of how many rules a host has: the first on host suffixes, to look up the lengths
    of that domain's rule paths, and the second on path prefixes of those lengths.
    """
    valid_rules = checkpoint_to_parquet(
        rules.filter(col("action").isin("allow", "block") & (col("host") != ""))
        .groupBy(
            _lower_ascii(col("host")).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
        )
        .agg(bool_or(col("action") == "allow").alias("allows"))
    )
    max_labels = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*[substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    prefix_lengths = valid_rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    rule = concat("domain", "prefix")
    return (
        urls.select("host", "path", explode(domains).alias("domain"))
        .join(checkpoint_to_parquet(prefix_lengths), "domain")
        .withColumn(
            "prefix", explode(transform("lengths", lambda length: left("path", length)))
        )
        .join(valid_rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(
            F.max(
                struct(F.length(rule), "allows", F.length("domain"), rule.alias("rule"))
            ).alias("best")
        )
        .select("host", "path", "best.rule", "best.allows")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    key_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's key, ``host``, ``path``, ``rule`` and ``verdict``, plus any ``inherited_rule`` that applied.

    A rule has an ``action`` (allow or block), a ``host`` and a ``path``. It matches URLs on that host or its subdomains
    whose path starts with the rule's path. The longest match takes precedence, and ties go to the allow rule.

    ``links`` pairs ``source`` and ``target`` URLs as aliases, e.g. from ``extract_alias_links`` or redirect logs.
    Aliases are transitive, even through URLs that are not in ``pages``. A page with no matching rule is blocked if a
    rule blocks one of its aliases and no rule allows any of them. Otherwise it is allowed.

    A null or malformed URL has an empty host and path, has no aliases, and is allowed. Links with such an endpoint are
    ignored, as are rules without a host or a valid action; a rule with a null path matches every path. Each input row
    yields one output row, including duplicates and null keys. URLs are never truncated for comparison. Other columns
    are ignored, and any input may be empty.
    """

    def parse_url(column: ColumnLike) -> list[Column]:
        return [
            url_host(column).alias("host"),
            url_path(column).alias("path"),
            _normalize_url(column).alias("node"),
        ]

    page_urls = checkpoint_to_parquet(
        pages.select(col(key_col).alias("id"), *parse_url(url_col))
    )
    edges = checkpoint_to_parquet(
        links.select(
            *[
                struct(*parse_url(endpoint)).alias(endpoint)
                for endpoint in ("source", "target")
            ]
        )
    )
    all_urls = page_urls.drop("id").unionByName(
        edges.select(inline(array("source", "target")))
    )
    matched_rules = checkpoint_to_parquet(_match_rules(all_urls, rules))
    components = star_connected_components(edges.select("source.node", "target.node"))
    matched_aliases = all_urls.join(components, "node").join(
        matched_rules, ["host", "path"]
    )
    component_rules = checkpoint_to_parquet(
        matched_aliases.groupBy("component").agg(
            F.max(struct("allows", "rule")).alias("inherited")
        )
    )
    is_allowed = coalesce("allows", "inherited.allows", lit(True))
    return (
        page_urls.join(matched_rules, ["host", "path"], "left")
        .join(components.join(component_rules, "component"), "node", "left")
        .select(
            col("id").alias(key_col),
            "host",
            "path",
            "rule",
            when(is_allowed, "allow").otherwise("block").alias("verdict"),
            when(isnull("rule"), col("inherited.rule")).alias("inherited_rule"),
        )
    )
