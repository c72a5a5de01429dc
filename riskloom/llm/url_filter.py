"""URL allowlist and blocklist filtering in Spark SQL.

A URL can match only a few lookup keys, each a host suffix paired with a path prefix. The keys of
the whole corpus form the universe of a Bloom filter cascade, which then gives an exact membership
test against the rules. Pages are evaluated in a projection, so they are never shuffled and a very
large site causes no skew.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from riskloom.functions.sql import with_columns, literal
from riskloom.llm.bloom_cascade import build_cascade
from riskloom.llm.tables import pack_rows, unpack_rows

_HOST_AND_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_BLOCKED_HOST = "blocked host"


def filter_urls(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a DataFrame with a ``url`` column.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path``. A rule matches its host
    and all subdomains if its path is a prefix of the URL's. The longest match wins; ties go to the
    longer host and then to block. If no rule matches, ``rule`` is null and the page is blocked only
    if its host is, or is a subdomain of, a ``host`` in ``blocked_hosts``.

    The host is parsed after the first ``://`` and ASCII-lowercased. A URL that is null or lacks
    ``://`` has an empty host and path and is allowed. Rules without a host are ignored, and a rule
    without a path matches every path. Duplicate rules count once; duplicate pages are all kept.
    """
    rule_keys_df = _build_rule_keys(rules, blocked_hosts)
    host_expr = _lower_ascii(
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH_PATTERN}, 1), '')"
    )
    path_expr = f"coalesce(regexp_extract(url, {_HOST_AND_PATH_PATTERN}, 2), '')"
    keyed_df = with_columns(
        pack_rows(pages, f"{host_expr} AS host", f"{path_expr} AS path"),
        {"keys": _url_keys_expr(rule_keys_df)},
    )
    matched_df = build_cascade(rule_keys_df, keyed_df).keep_listed(keyed_df)
    ranked_rules_expr = f"""transform(filter(keys, k -> k.kind != '{_BLOCKED_HOST}'), k -> struct(
        length(k.host || k.path), length(k.host), k.kind AS verdict, k.host || k.path AS rule))"""
    verdict_expr = "coalesce(best.verdict, IF(size(keys) > 0, 'block', 'allow'))"
    return unpack_rows(
        with_columns(matched_df, {"best": f"array_max({ranked_rules_expr})"}),
        {"host": "host", "path": "path", "rule": "best.rule", "verdict": verdict_expr},
    )


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _build_rule_keys(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    if not rules.filter("(verdict IN ('allow', 'block')) IS NOT TRUE").isEmpty():
        raise ValueError("the verdict of every rule must be 'allow' or 'block'")
    entries_df = rules.select("verdict", "host", "path")
    if blocked_hosts is not None:
        entries_df = entries_df.union(
            blocked_hosts.selectExpr(f"'{_BLOCKED_HOST}'", "host", "''")
        )
    fields = (
        f"verdict AS kind, {_lower_ascii('host')} AS host, coalesce(path, '') AS path"
    )
    return entries_df.filter("host != ''").selectExpr(f"struct({fields}) AS key")


def _url_keys_expr(rule_keys_df: DataFrame) -> str:
    """Build SQL for a URL's lookup keys, using only the rules' label counts and path lengths."""
    shapes_df = rule_keys_df.selectExpr(
        "key.kind", "size(split(key.host, '[.]'))", "length(key.path)"
    )
    shape_structs = ", ".join(
        f"struct({literal(kind)} AS kind, {n_labels} AS labels, {path_length} AS length)"
        for kind, n_labels, path_length in sorted(shapes_df.distinct().collect())
        or [(_BLOCKED_HOST, 1, 0)]
    )
    return f"""transform(array({shape_structs}), s -> struct(
        s.kind AS kind, substring_index(host, '.', -s.labels) AS host, left(path, s.length) AS path
    ))"""
