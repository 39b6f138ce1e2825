"""URL allowlist and blocklist filtering that follows redirects and canonical links, implemented in Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.llm.batches import broadcast_if_small, stored
from cartulary.operators.primitives.graph import connected_components
from cartulary.session import configure

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*+)([^?#]*+)([^#]*+)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
# (tag pattern, target URL pattern) pairs for canonical links and meta refresh tags.
_LINK_PATTERNS = (
    (
        r"""(?i)<link\s(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*>""",
        r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)""",
    ),
    (
        r"""(?i)<meta\s(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*>""",
        r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""",
    ),
)


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page (page_id, url, html) as allowed or blocked.

    A rule (action, host, path) matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest host plus path takes precedence, and ``allow`` wins ties. URLs connected by canonical links, refresh
    tags or the given ``redirects`` (url, target) are aliases, as are those that differ only in scheme or
    fragment. A page with no matching rule is blocked if a rule blocks one of its aliases and no rule allows any.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path; null if none matches), ``verdict`` (``allow`` or
    ``block``) and ``blocked_alias``, the alias from which a block was inherited.

    A null URL or one without ``://`` has an empty host and path, no aliases, and is allowed. Null html has no
    links. Every row is classified, even if its id is null or duplicated. Rules with a null host are ignored, and a
    null path is treated as empty. Other columns are ignored, and empty input produces empty output.
    """
    configure(pages.sparkSession)
    rules = _group_rules_by_host(rules)
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.union(
            redirects.select("url", resolve_url(F.col("url"), F.col("target")))
        )
    edges = stored(
        links.select(
            _normalise_url("url").alias("a"), _normalise_url("target").alias("b")
        ).where("a != b")
    )

    components = connected_components(edges)
    aliases = components.union(components.select("component", "component").distinct())
    aliases = _with_best_matching_rule(
        aliases.withColumn("url", F.concat(F.lit("://"), "node")), rules
    )
    aliases = stored(aliases.select("node", "component", "fit.allows"))
    by_component = aliases.where("allows IS NOT NULL").groupBy("component")
    component_verdicts = by_component.agg(
        F.bool_or("allows").alias("allowed"), F.min("node").alias("blocked_alias")
    )
    inherited_blocks = stored(
        aliases.join(
            stored(component_verdicts.where("NOT allowed")), "component"
        ).select("node", "blocked_alias")
    )

    pages_with_rules = _with_best_matching_rule(pages.select("page_id", "url"), rules)
    return pages_with_rules.join(
        inherited_blocks, _normalise_url("url") == F.col("node"), "left"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule",
        "IF(coalesce(fit.allows, blocked_alias IS NULL), 'allow', 'block') AS verdict",
        "IF(fit IS NULL, blocked_alias, NULL) AS blocked_alias",
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the ``url`` and absolute ``target`` of each page's first canonical link and first refresh tag."""
    stripped_html = F.regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "")
    targets = (
        F.regexp_extract(
            F.regexp_extract(stripped_html, tag_pattern, 0), url_pattern, 1
        )
        for tag_pattern, url_pattern in _LINK_PATTERNS
    )
    candidate_pages = pages.where(F.col("html").rlike("(?i)canonical|refresh"))
    links = candidate_pages.select(
        "url", F.explode(F.array(*targets)).alias("target")
    ).where("target != ''")
    return links.select(
        "url",
        resolve_url(
            F.col("url"), F.replace("target", F.lit("&amp;"), F.lit("&"))
        ).alias("target"),
    )


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against the ``base`` URL and return the absolute URL."""

    def prepend_base_prefix(prefix_pattern: str) -> Column:
        return F.concat(F.regexp_extract(base, prefix_pattern, 0), target)

    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = F.regexp_extract(
        F.regexp_extract(base, _URL_PARTS_PATTERN, 2), r"(?s)^/(.*/)", 1
    )
    segments = F.split(F.concat(base_dir, F.regexp_extract(target, r"^[^?#]*", 0)), "/")
    resolved_segments = F.aggregate(
        F.array_remove(segments, "."),
        F.array().cast("array<string>"),
        lambda acc, segment: F.when(
            segment != "..", F.array_append(acc, segment)
        ).otherwise(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))),
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), prepend_base_prefix(r"^[^:]*:"))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), prepend_base_prefix(r"^[^?#]*"))
        .when(target.startswith("#"), base)
        .otherwise(
            F.concat(
                origin,
                F.lit("/"),
                F.array_join(resolved_segments, "/"),
                F.regexp_extract(target, r"(?s)[?#].*", 0),
            )
        )
    )


def _extract_host(url_col: str) -> Column:
    return F.translate(
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PARTS_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def _normalise_url(url_col: str) -> Column:
    """Return the URL without its scheme and fragment, or null if it has no host."""
    path = F.coalesce(
        F.nullif(F.regexp_extract(url_col, _URL_PARTS_PATTERN, 2), F.lit("")),
        F.lit("/"),
    )
    return F.concat(
        F.nullif(_extract_host(url_col), F.lit("")),
        path,
        F.regexp_extract(url_col, _URL_PARTS_PATTERN, 3),
    )


def _group_rules_by_host(rules: DataFrame) -> DataFrame:
    host = F.translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    match_struct = F.struct(
        F.length(rule).alias("length"),
        F.expr("action <=> 'allow'").alias("allows"),
        rule.alias("rule"),
    )
    valid_rules = rules.select(
        host.alias("suffix"), path.alias("prefix"), match_struct.alias("fit")
    ).where("suffix != ''")
    return broadcast_if_small(stored(valid_rules))


def _with_best_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and its best matching rule.

    Host suffixes are the join key, so the lookup is an equi-join for a rule list of any size. Matches are
    grouped by host and path, which spreads the pages of a large site across partitions.
    """
    df = df.withColumns(
        {
            "host": _extract_host("url"),
            "path": F.regexp_extract(
                F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, 2
            ),
        }
    )
    suffixes = "explode(transform(split(host, '[.]'), (label, n) -> substring_index(host, '.', -n - 1))) AS suffix"
    matches = (
        df.selectExpr("host", "path", suffixes)
        .join(rules, "suffix")
        .where("startswith(path, prefix)")
    )
    # Materialise this side so that Spark can split the skewed join partition when many pages share a URL.
    best_matches = stored(
        matches.groupBy("host", "path").agg(F.max("fit").alias("fit"))
    )
    return df.join(best_matches, ["host", "path"], "left")
