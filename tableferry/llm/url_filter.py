"""Classify URLs with allow and block rules, falling back to the host's rank in the link graph.

The rules also seed the graph: a host's initial trust is the fraction of its URLs that they allow,
and its initial distrust is the fraction that they block. All steps use DataFrame operations.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tableferry.functions.values import or_empty
from tableferry.llm.frames import materialize, with_lookup, workspace
from tableferry.llm.host_rank import RANK_TYPES, compute_host_ranks

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_PATTERN = (
    r"""(?i)<a(?:\s[^<>]*?)?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    Both scores are scaled to a mean of 1. A host is blocked if its distrust exceeds its trust by
    more than ``margin``.
    """

    margin: float = 0.25
    damping: float = 0.85
    tolerance: float = 1e-3


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return edges from the ``host`` of each page's ``url`` to the ``target`` hosts in its ``html``."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_PATTERN), 1))
    links = pages.select(
        url_host(col("url")).alias("host"), explode(targets).alias("target")
    )
    return links.withColumn("target", _ascii_lower(col("target")))


def _match_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect each matched host's rules into a ``rule`` array, highest precedence first."""
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(_ascii_lower(col("host")).alias("domain"), or_empty("path"), "verdict")
    (max_labels,) = rules.agg(F.max(size(split("domain", r"\.")))).first()
    domains = (
        substring_index("host", ".", -count)
        for count in range(1, (max_labels or 1) + 1)
    )
    rule_name = concat("domain", "path")
    rule = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "path"
    )
    return (
        hosts.withColumn("domain", explode(array_distinct(array(*domains))))
        .join(rules, "domain")
        .groupBy("host")
        .agg(sort_array(collect_set(rule), asc=False).alias("rule"))
    )


def _first_matching_rule() -> Column:
    return get(F.filter("rule", lambda rule: col("path").startswith(rule["path"])), 0)


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, ``trust``, ``distrust`` and the ``verdict``.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches its host and all subdomains when its path is
    a prefix of the URL's path. The longest rule takes precedence, and block rules win ties.
    ``links`` has ``host`` and ``target`` columns, as returned by :func:`extract_host_links`. Links
    are deduplicated, and self-links and links with an empty endpoint are ignored.

    A URL that is null or has no ``://`` gets an empty host and path. It is allowed, as is any URL
    whose host has no matching rule and no distrust. Duplicate rows get the same verdict.
    """
    url_parts = {"host": url_host(col("url")), "path": url_path(col("url"))}
    with workspace(pages.sparkSession) as store:
        links = links.filter("host <> target AND host <> '' AND target <> ''")
        links = store(links.select("host", "target").distinct())
        # Add each linked host's root URL so that it can be a seed even if it has no pages.
        root_urls = links.selectExpr(
            "explode(array(host, target)) AS host", "'/' AS path"
        ).distinct()
        urls = pages.withColumns(url_parts).select(*url_parts).union(root_urls)
        hosts = store(urls.select("host").distinct())
        host_rules = store(_match_rules_by_host(hosts, rules))
        seeds = store(
            with_lookup(urls, host_rules, host=col("host"))
            .withColumn("verdict", _first_matching_rule()["verdict"])
            .groupBy("host")
            .agg(
                avg(col("verdict").eqNullSafe(ALLOW).cast("int")).alias("trust"),
                avg(col("verdict").eqNullSafe(BLOCK).cast("int")).alias("distrust"),
            )
        )
        ranks = compute_host_ranks(
            links, seeds, store, propagation.damping, propagation.tolerance
        )
        num_hosts = hosts.count()
        scaled_ranks = ranks.withColumns(
            {
                rank_type: F.round(col(rank_type) * num_hosts, 9)
                for rank_type in RANK_TYPES
            }
        )
        host_lookup = materialize(scaled_ranks.join(host_rules, "host", "full"))

    is_distrusted = col("distrust") - col("trust") > propagation.margin
    fallback_verdict = when(is_distrusted, BLOCK).otherwise(ALLOW)
    return (
        with_lookup(pages.withColumns(url_parts), host_lookup, host=col("host"))
        .withColumns(
            {rank_type: coalesce(rank_type, lit(0.0)) for rank_type in RANK_TYPES}
        )
        .withColumn("rule", _first_matching_rule())
        .withColumn("verdict", coalesce(col("rule")["verdict"], fallback_verdict))
        .withColumn("rule", col("rule")["name"])
    )
