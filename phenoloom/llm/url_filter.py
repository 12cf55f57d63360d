"""URL allow/block rules that propagate to a page's aliases, using only built-in DataFrame functions.

Redirects and canonical links indicate that two addresses refer to the same page. The connected components of
these links form alias classes, and a block on one member propagates to the members with no matching rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoloom.llm.columns import ascii_lower, null_to_empty
from phenoloom.operators.components import connected_components
from phenoloom.operators.joins import lookup_join, materialize_for_size_estimate
from phenoloom.sources.scratch import materialize, self_cleaning

RULE_SCHEMA = "verdict string, host string, path string"

_CANONICAL_TAG = r"""(?i)<link\s[^<>]*?(?<![\w-])rel\s*=\s*["']?canonical\b[^<>]*>"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TAG = r"""(?i)<meta\s[^<>]*?(?<![\w-])http-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_REFRESH_TARGET = r"""(?i)[;,\s]url\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return ``(source, target)`` for the first canonical link and first meta refresh in each page's ``html``.

    Relative targets are resolved against the page's ``url``, and ``.`` and ``..`` segments are normalized.
    """
    targets = [
        F.regexp_extract(F.regexp_extract("html", tag_pattern, 0), target_pattern, 1)
        for tag_pattern, target_pattern in (
            (_CANONICAL_TAG, _CANONICAL_TARGET),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    ]
    links = pages.select(
        F.col("url").alias("source"), F.explode(F.array(*targets)).alias("target")
    )
    target = _resolve_url(
        F.col("source"), F.replace("target", F.lit("&amp;"), F.lit("&"))
    )
    return (
        links.filter("target != ''")
        .withColumn("target", target)
        .withColumn("target", _remove_dot_segments("target"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, allow_spreads: bool = True
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, alias_class, blocked_alias)`` for each ``(page_id, url)`` row.

    ``rules`` follows ``RULE_SCHEMA``, with a verdict of ``allow`` or ``block``. A rule matches URLs on its host
    or any subdomain whose path starts with the rule's path. The longest matching rule applies, and ties resolve
    to ``allow``.

    ``links`` has ``source`` and ``target`` URLs. Scheme and fragment are ignored when comparing addresses. A page
    with no matching rule is blocked if any of its aliases is, and ``blocked_alias`` holds one such alias. An
    explicit allow takes precedence: it always applies to its own page, and with ``allow_spreads`` it also
    propagates to that page's aliases that have no matching rule.

    A URL that is null or has no ``://`` has an empty host and path, no rule and no alias, and is allowed.
    Duplicate pages each produce a row, while duplicate links and rules have no effect. A null rule path is
    treated as empty, and a rule without a host never matches.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        _normalize_url(url),
    )
    decisions = _classify_addresses(
        parsed.select("address"), rules, links, allow_spreads
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("blocked_alias").isNull(), "allow").otherwise("block")
    )
    return lookup_join(parsed, decisions, "address", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "alias_class",
        "blocked_alias",
    )


@self_cleaning
def _classify_addresses(
    addresses: DataFrame, rules: DataFrame, links: DataFrame, allow_spreads: bool
) -> DataFrame:
    """Return the rule, verdict, alias class and blocked alias for each address with a matching rule or an alias."""
    edges = links.select(
        _normalize_url(F.col("source")), _normalize_url(F.col("target"))
    ).toDF("a", "b")
    aliases = connected_components(materialize(edges)).toDF("address", "alias_class")
    all_addresses = addresses.filter("address IS NOT NULL").unionByName(
        aliases, allowMissingColumns=True
    )
    annotated = materialize(
        _with_best_rule(all_addresses, rules).filter(
            "rule IS NOT NULL OR alias_class IS NOT NULL"
        )
    )

    matched = annotated.filter("rule IS NOT NULL")
    blocked_classes = (
        matched.filter("alias_class IS NOT NULL")
        .groupBy("alias_class")
        .agg(
            F.min(F.when(F.col("verdict") == "block", F.col("address"))).alias(
                "blocked_alias"
            ),
            F.bool_or((F.col("verdict") == "allow") & F.lit(allow_spreads)).alias(
                "cleared"
            ),
        )
        .filter("blocked_alias IS NOT NULL AND NOT cleared")
        .drop("cleared")
    )
    unmatched = lookup_join(
        annotated.filter("rule IS NULL"),
        materialize_for_size_estimate(blocked_classes),
        "alias_class",
        "left",
    )
    return unmatched.unionByName(matched, allowMissingColumns=True)


def _with_best_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per address with its highest-priority matching rule, if any.

    Rules are joined on host suffix, so this scales to any number of rules.
    """
    is_valid_verdict = F.col("verdict").isin("allow", "block")
    suffix_rules = rules.filter(F.col("host") != "").select(
        ascii_lower(F.col("host")).alias("suffix"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    max_labels, n_invalid = suffix_rules.agg(
        F.max(_count_host_labels("suffix")), F.count("*") - F.count_if(is_valid_verdict)
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have a verdict other than 'allow' or 'block'"
        )

    url = F.concat(F.lit("://"), "address")
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels or 1))
    )
    suffixes = (
        addresses.withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn("depth", F.explode(depths))
        .selectExpr(
            "address",
            "alias_class",
            "path",
            "substring_index(host, '.', -depth) AS suffix",
        )
    )
    rule = F.concat("suffix", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), "verdict"
    )
    return (
        lookup_join(suffixes, suffix_rules, "suffix", "left")
        .groupBy("address")
        .agg(
            F.max("alias_class").alias("alias_class"),
            F.max(F.when(F.col("path").startswith(F.col("prefix")), priority)).alias(
                "best"
            ),
        )
        .select("address", "alias_class", "best.rule", "best.verdict")
    )


def _count_host_labels(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment and lowercase the host. Return null if the URL has no ``://``."""
    address = F.concat(url_host(url), F.regexp_extract(url, "://[^/?#]*([^#]*)", 1))
    return F.when(url.contains("://"), address).alias("address")


def _resolve_url(base: Column, target: Column) -> Column:
    def prepend_base(pattern: str) -> Column:
        return F.concat(F.regexp_extract(base, pattern, 0), target)

    base_dir = F.regexp_replace(base, r"(?s)^(.*?://[^/?#]*(?:[^?#]*(?=/))?).*", "$1/")
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), prepend_base("^[^:]*:"))
        .when(target.startswith("/"), prepend_base("^[^:]*://[^/?#]*"))
        .when(target.startswith("?"), prepend_base("^[^?#]*"))
        .when(target.startswith("#"), prepend_base("^[^#]*"))
        .otherwise(F.concat(base_dir, target))
    )


def _remove_dot_segments(url_col: str) -> Column:
    """Resolve ``.`` and ``..`` path segments per RFC 3986, never traversing above the root."""
    origin, path, rest = (
        F.regexp_extract(url_col, "(?s)^([^:]*://[^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*"), 0
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", parent)
            .otherwise(F.concat(acc, segment))
        )

    resolved_url = F.concat(
        origin, F.aggregate(segments, F.lit(""), apply_segment), rest
    )
    return F.when(path.contains("/."), resolved_url).otherwise(F.col(url_col))
