"""URL filtering with allow/block rules, propagated through redirects and canonical links.

URLs connected by redirects or canonical links are aliases of the same page. Blocking one of them
also blocks the aliases that match no rule, unless any alias is explicitly allowed.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    explode,
    lit,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from forecourt.functions.sql import with_sql_columns, aliased_columns
from forecourt.llm.rows import temp_column_names
from forecourt.scale.components import connected_components
from forecourt.scale.joins import skew_safe_join, broadcast_if_small
from forecourt.sources.scratch import materialize_and_clean_up, materialize

# Captures the host, path and query after the first "://".
URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
ORIGIN = r"^[^?#]*?://[^/?#]*"
# Match comments and scripts first so that tags inside them are skipped.
LINKING_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_EQUALS = r"""\s*=\s*["']?\s*"""
_VALUE = r"""([^\s"']+)"""
CANONICAL_TARGET = (
    rf"(?is)^link(?=.*\srel{_EQUALS}canonical\b).*\shref{_EQUALS}{_VALUE}"
)
REFRESH_TARGET = (
    rf"(?is)^meta(?=.*\shttp-equiv{_EQUALS}refresh\b).*?\burl{_EQUALS}{_VALUE}"
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Parse rules like ("block", "example.org/ads/") into `verdict`, `host` and `path` columns."""
    parsed_rules = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = [
        (verdict, host, slash + path) for verdict, host, slash, path in parsed_rules
    ]
    return spark.createDataFrame(rows, "verdict string, host string, path string")


def classify_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `inherited_rule` columns for each `url`.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence,
    and allow rules win ties. `links` holds alias pairs as absolute `url` and `target` values.
    A URL with no matching rule inherits one from its aliases, preferring allow rules, and is
    allowed by default. Aliases need not appear in `pages`. Scheme and fragment are ignored.

    A null URL, or one without "://", has an empty host and path and no aliases. Incomplete rules
    and links are ignored, duplicates count once, and every row of `pages` is returned.
    """
    address_col, match_col, direct_col, inherited_col = temp_column_names(
        pages, "address", "other", "own", "shared"
    )
    parsed_pages = pages.withColumn(address_col, _address(col("url")))
    rules = broadcast_if_small(_rank_rules(rules))
    inherited_rules = materialize_and_clean_up(
        pages.sparkSession, lambda: _resolve_alias_rules(links, rules)
    )
    matches = _match_best_rules(parsed_pages.select(address_col), rules).join(
        inherited_rules, "address", "full"
    )
    join_condition = col(address_col).eqNullSafe(col(match_col))
    return with_sql_columns(
        parsed_pages.join(
            matches.toDF(match_col, direct_col, inherited_col), join_condition, "left"
        ),
        host=f"{address_col}.host",
        path=f"{address_col}.path",
        rule=f"{direct_col}.name",
        verdict=f"if(coalesce({direct_col}.allows, {inherited_col}.allows, true), 'allow', 'block')",
        inherited_rule=f"if({direct_col} IS NULL, {inherited_col}.name, NULL)",
    ).drop(address_col, match_col, direct_col, inherited_col)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from `html` as (`url`, `target`) rows."""
    tags = pages.select("url", explode(regexp_extract_all("html", lit(LINKING_TAG))))
    targets = (
        regexp_extract("col", pattern, 1)
        for pattern in (CANONICAL_TARGET, REFRESH_TARGET)
    )
    links = tags.select("url", replace(concat(*targets), lit("&amp;"), lit("&")))
    links = links.toDF("url", "target").filter("target != ''")
    absolute_links = links.withColumn("target", _resolve_url(col("url"), col("target")))
    return absolute_links.withColumn("target", _remove_dot_segments(col("target")))


def _resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` to an absolute URL."""

    def prepend_base(prefix_pattern: str) -> Column:
        return concat(regexp_extract(base, prefix_pattern, 0), link)

    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), prepend_base(r"^[^:/?#]*:"))
        .when(link.startswith("/"), prepend_base(ORIGIN))
        .when(link.startswith("?"), prepend_base(r"^[^?#]*"))
        .when(link.startswith("#"), base)
        .when(base.rlike(ORIGIN + "/"), prepend_base(r"^[^?#]*/"))
        .otherwise(concat(regexp_extract(base, ORIGIN, 0), lit("/"), link))
    )


def _remove_dot_segments(url: Column) -> Column:
    """Resolve "." and ".." path segments in `url` without going above the root (RFC 3986)."""
    pattern = rf"(?s)({ORIGIN})/([^?#]*)(.*)"
    origin, path, suffix = (regexp_extract(url, pattern, n) for n in (1, 2, 3))

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = split(regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    normalized_url = concat(origin, aggregate(segments, lit(""), apply_segment), suffix)
    return when(path.rlike(r"(?<![^/])\.\.?(?![^/])"), normalized_url).otherwise(url)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _address(url: Column) -> Column:
    host, path, query = (
        regexp_extract(nvl(url, lit("")), URL_PARTS, n) for n in (1, 2, 3)
    )
    return struct(
        _lower_ascii(host).alias("host"), path.alias("path"), query.alias("query")
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return valid rules as `domain`, `prefix` and a `rule` struct; the max takes precedence."""
    valid_rules = rules.filter(
        "host != '' AND path IS NOT NULL AND verdict IN ('allow', 'block')"
    )
    rule_expr = "struct(length(name) AS reach, verdict = 'allow' AS allows, name)"
    normalized = with_sql_columns(
        valid_rules.withColumn("host", _lower_ascii(col("host"))), name="host || path"
    )
    return normalized.select(
        *aliased_columns(domain="host", prefix="path", rule=rule_expr)
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` for each distinct `address` that matches one."""
    with_labels = with_sql_columns(
        addresses.toDF("address"), labels="split(address.host, '[.]')"
    )
    domains = "transform(labels, (label, n) -> array_join(slice(labels, n + 1, size(labels)), '.'))"
    return (
        with_labels.selectExpr("address", f"explode({domains}) AS domain")
        .join(rules, "domain")
        .filter("startswith(address.path, prefix)")
        .groupBy("address")
        .agg(*aliased_columns(rule="max(rule)"))
    )


def _resolve_alias_rules(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each linked `address` with the effective `rule` of its connected component."""
    edges = links.select(_address(col("url")), _address(col("target"))).toDF(
        "one", "other"
    )
    edges = materialize(edges.distinct().filter("one.host != '' AND other.host != ''"))
    addresses = edges.selectExpr("explode(array(one, other)) AS address").distinct()
    nodes = materialize(
        with_sql_columns(addresses, node="monotonically_increasing_id()")
    )
    indexed_edges = skew_safe_join(edges, nodes.toDF("one", "a"), ["one"])
    indexed_edges = skew_safe_join(indexed_edges, nodes.toDF("other", "b"), ["other"])
    members = materialize(nodes.join(connected_components(indexed_edges), "node"))
    component_rules = (
        members.join(_match_best_rules(nodes.select("address"), rules), "address")
        .groupBy("component")
        .agg(*aliased_columns(rule="max(struct(rule.allows, rule.reach, rule.name))"))
    )
    return skew_safe_join(members, component_rules, ["component"]).select(
        "address", "rule"
    )
