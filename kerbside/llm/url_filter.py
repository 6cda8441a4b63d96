"""URL allowlist and blocklist filtering on hashed host/path expressions, using only SQL functions.

Each URL is expanded into the host suffix and path prefix combinations that could match a rule.
These are joined to the rules on a SHA-256 prefix, so the join key stays a small integer regardless
of the number of rules. The full digest then confirms each match.
"""

from pyspark.sql import DataFrame

from kerbside.functions.sql import literal, literals, to_aliased_columns
from kerbside.operators.joins import lookup_join
from kerbside.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_DIGEST = "unhex(sha2(expression, 256))"
_PRECEDENCE = f"length(expression), length(host), verdict = '{BLOCK}'"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` per distinct ``page_id`` and ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if the URL path starts with the rule path, which is empty (or null) or starts with a
    slash. The longest rule takes precedence, with ties going to the longer host and then to block
    rules. Rules without a host or verdict are ignored.

    The host is everything between the first ``://`` and the path, with ASCII letters lowercased. A
    URL that is null or has no ``://`` has an empty host and path. If no rule matches, ``rule`` is
    null and the verdict is ``default``.
    """
    rules = materialize(
        rules.filter("host != '' AND verdict IS NOT NULL")
        .selectExpr(
            f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
        )
        .distinct()
    )
    hash_prefix = (
        f"bigint(conv(hex(substring(digest, 1, {prefix_bytes})), 16, 10)) AS prefix"
    )
    hashed_rules = (
        rules.selectExpr("*", "concat(host, path) AS expression")
        .selectExpr(
            f"{_DIGEST} AS digest", f"struct({_PRECEDENCE}, expression, verdict) AS hit"
        )
        .selectExpr(hash_prefix, "digest AS listed_digest", "hit")
    )
    candidates = (
        _explode_url_expressions(pages, rules)
        .selectExpr("page_id", "url", f"{_DIGEST} AS digest")
        .selectExpr("*", hash_prefix)
    )
    best_matches = (
        lookup_join(candidates, hashed_rules, ["prefix"], "left")
        .groupBy("page_id", "url")
        .agg(*to_aliased_columns(hit="max(hit) FILTER (WHERE digest = listed_digest)"))
    )
    return _with_host_and_path(best_matches).selectExpr(
        "page_id",
        "url",
        "host",
        "path",
        "hit.expression AS rule",
        f"coalesce(hit.verdict, {literal(default)}) AS verdict",
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Drop pages whose ``url`` is blocked, preserving all columns and duplicate rows."""
    verdicts = classify_urls(pages.selectExpr("0 AS page_id", "url"), rules, default)
    blocked_urls = verdicts.filter(f"verdict = '{BLOCK}'").select("url")
    wrapped_pages = pages.selectExpr("url", "struct(*) AS row")
    return lookup_join(wrapped_pages, blocked_urls, ["url"], "left_anti").select(
        "row.*"
    )


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        f"regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', {n})"
        for n in (1, 2)
    )
    return pages.selectExpr("*", f"{_ascii_lower(host)} AS host", f"{path} AS path")


def _explode_url_expressions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each page into one row per candidate ``expression`` (null if it has none).

    Only host label counts and path lengths that occur in the rules are generated, which bounds the
    fan-out even for very long URLs.
    """
    label_counts, path_lengths = (
        f"CAST(array({literals(sorted(values))}) AS array<int>)"
        for values in rules.selectExpr(
            "collect_set(size(split(host, '[.]')))", "collect_set(length(path))"
        ).first()
    )
    suffixes = f"array_distinct(transform({label_counts}, n -> substring_index(host, '.', -n)))"
    prefixes = (
        f"transform(filter({path_lengths}, n -> n <= length(path)), n -> left(path, n))"
    )
    return (
        _with_host_and_path(pages.select("page_id", "url"))
        .selectExpr("*", f"explode_outer({suffixes}) AS host_suffix")
        .selectExpr("*", f"explode_outer({prefixes}) AS path_prefix")
        .selectExpr("page_id", "url", "concat(host_suffix, path_prefix) AS expression")
    )
