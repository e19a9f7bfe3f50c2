"""URL filtering with allow and block rules, where blocks propagate to a page's aliases.

A rule consists of a host and a path prefix. It matches URLs on that host or its subdomains with that path prefix.
The longest matching rule takes precedence, and ties resolve to allow. A URL with no matching rule is blocked if
redirects and canonical links connect it, transitively and in either direction, to a URL that a
rule blocks. That URL need not have been crawled. An explicit allow always applies to the URLs it matches, but it
does not propagate to their aliases.

Edge cases:

- A null URL, or one without ``://``, has an empty host and path, matches no rule and has no aliases.
- Null or empty HTML has no links. Long HTML is not truncated. Non-HTTP(S) links are ignored.
- Duplicate rows and null ids each get an output row. Empty input returns no rows; with no rules, all URLs are allowed.
- A rule without a host, or with a verdict other than allow or block, is ignored; a null path matches all paths.
- Other columns are ignored, regardless of their names.
"""

from __future__ import annotations

import re
from html import unescape
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    udf,
    when,
)

from shardshift.llm.components import connected_components
from shardshift.llm.frames import text_or_empty, with_group_totals
from shardshift.workspace import materialize

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only so that tags inside them are skipped.
_LINK_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*+)>)"
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_REFRESH_TARGET = re.compile(
    r"""\s*+[\d.]+\s*+[;,]\s*+(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str | None = "html",
) -> DataFrame:
    """Return one row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    ``rule`` is the host and path of the matching rule, if any. For a page with no matching rule,
    ``blocked_alias`` is the lexicographically smallest blocked URL that it inherits its verdict from.

    :param rules: any number of ``(host, path, verdict)`` rows.
    :param redirects: ``(source, target)`` URLs, such as the 3xx responses in a crawl log.
    :param html_col: column to parse for canonical links and meta refresh redirects; None to use only ``redirects``.
    """
    tags = _extract_link_tags(html_col) if html_col else array().cast("array<string>")
    pages = pages.select(
        col(id_col).alias("id"), text_or_empty(url_col).alias("url"), tags.alias("tags")
    )
    pages = materialize(
        pages.withColumn("row_no", monotonically_increasing_id()), "urls"
    )
    matcher = _RuleMatcher(rules)

    targets = udf(_extract_link_targets, "array<string>", useArrow=True)("url", "tags")
    edges = pages.filter("size(tags) > 0").select(
        col("url").alias("source"), explode_outer(targets).alias("target")
    )
    if redirects is not None:
        edges = edges.unionByName(redirects.select("source", "target"))
    aliases = connected_components(
        edges.select(_normalize_url("source"), _normalize_url("target"))
    )

    verdicts = matcher.judge(pages.drop("tags")).withColumn(
        "node", _normalize_url("url")
    )
    blocked_alias = when(col("rule").isNull(), col("blocked_alias"))
    return verdicts.join(
        _find_blocked_aliases(aliases, matcher), "node", "left"
    ).select(
        col("id").alias(id_col),
        _extract_host("url").alias("host"),
        _extract_url_part("url", 2).alias("path"),
        "rule",
        coalesce("verdict", when(blocked_alias.isNull(), "allow"), lit("block")).alias(
            "verdict"
        ),
        blocked_alias.alias("blocked_alias"),
    )


class _RuleMatcher:
    """Finds the longest matching rule for each URL by joining the rules on its host suffixes."""

    def __init__(self, rules: DataFrame):
        self.rules = rules.filter(
            "host != '' AND verdict IN ('allow', 'block')"
        ).select(
            _lower_ascii(col("host")).alias("domain"),
            text_or_empty("path").alias("start"),
            "verdict",
        )
        self.most_labels = (
            self.rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
        )

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``rule`` and ``verdict``, both null if no rule matches. Expects distinct rows with a ``url`` column."""
        depths = sequence(lit(1), lit(self.most_labels))
        host_suffixes = transform(
            depths, lambda n: call_function("substring_index", "host", lit("."), -n)
        )
        parsed_urls = urls.withColumns(
            {"host": _extract_host("url"), "path": _extract_url_part("url", 2)}
        )
        join_condition = (col("host_end") == col("domain")) & col("path").startswith(
            col("start")
        )
        rule = concat("domain", "start")
        ranked_rule = struct(
            length(rule), col("verdict") == "allow", rule.alias("rule"), "verdict"
        )
        return (
            parsed_urls.withColumn("host_end", explode(array_distinct(host_suffixes)))
            .join(self.rules, join_condition, "left")
            .groupBy(*urls.columns)
            .agg(F.max(ranked_rule).alias("best"))
            .select(*urls.columns, "best.rule", "best.verdict")
        )


def _find_blocked_aliases(aliases: DataFrame, matcher: _RuleMatcher) -> DataFrame:
    """Return ``(node, blocked_alias)`` for every URL whose connected component contains a blocked URL."""
    verdicts = matcher.judge(aliases.withColumn("url", concat(lit("://"), "node")))
    verdicts = materialize(verdicts.select("node", "component", "verdict"), "aliases")
    blocked_node = when(col("verdict") == "block", col("node"))
    propagated = with_group_totals(
        verdicts, ["component"], "node", blocked_alias=(F.min, blocked_node)
    )
    return materialize(
        propagated.filter("blocked_alias IS NOT NULL").select("node", "blocked_alias"),
        "blocked",
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url_col: str, group_index: int) -> Column:
    return regexp_extract(url_col, _URL_PARTS, group_index)


def _extract_host(url_col: str) -> Column:
    return _lower_ascii(_extract_url_part(url_col, 1))


def _normalize_url(url_col: str) -> Column:
    """Normalize a URL to the key that identifies its page: host, path and query. Null if it has no host."""
    path = coalesce(nullif(_extract_url_part(url_col, 2), lit("")), lit("/"))
    return concat(
        nullif(_extract_host(url_col), lit("")), path, _extract_url_part(url_col, 3)
    )


def _extract_link_tags(html_col: str) -> Column:
    """Extract only the tags that may declare an alias, so that the full HTML never leaves the JVM."""
    tags = regexp_extract_all(text_or_empty(html_col), lit(_LINK_TAGS), 1)
    return F.filter(tags, lambda tag: tag.rlike("(?i)^base|canonical|refresh"))


def _extract_link_targets(url: str, tags: list[str]) -> list[str]:
    """Return the absolute target URLs of the canonical links and meta refresh redirects in ``tags``."""
    base_hrefs, targets = [], []
    for tag in tags:
        (tag_name, *_), *attr_matches = _ATTRIBUTE.findall(tag)
        attrs = {
            key.lower(): unescape("".join(value)).strip()
            for key, *value in reversed(attr_matches)
        }
        if tag_name.lower() == "base":
            base_hrefs.append(attrs.get("href"))
        elif (
            tag_name.lower() == "link"
            and "canonical" in attrs.get("rel", "").lower().split()
        ):
            targets.append(attrs.get("href"))
        elif (
            tag_name.lower() == "meta"
            and attrs.get("http-equiv", "").lower() == "refresh"
        ):
            refresh_match = _REFRESH_TARGET.match(attrs.get("content", ""))
            targets.append(refresh_match and refresh_match[1])
    base_url = _resolve_url(url, next(filter(None, base_hrefs), "")) or url
    resolved = (_resolve_url(base_url, target) for target in targets if target)
    return [
        target
        for target in resolved
        if target.lower().startswith(("http://", "https://"))
    ]


def _resolve_url(base_url: str, reference: str) -> str:
    try:
        return urljoin(base_url, reference)
    except ValueError:
        return ""
