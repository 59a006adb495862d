"""URL blocklist filtering that also covers aliases of blocked pages, in pure Spark SQL.

Redirects and canonical links indicate that two URLs serve the same page. Each connected component
of the link graph is a set of aliases, and a block on any member propagates to all the others,
except those that a rule explicitly allows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.llm.components import connected_components
from plangap.llm.rows import can_broadcast_rows
from plangap.operators.lookup import skew_aware_join
from plangap.sources.workspace import stage, stage_with_metrics

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Also match comments and scripts, so that tags inside them are skipped.
_LINK_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?\s*([^"'\s]+)"""

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMS = r"(?<=[?&])(?:utm_\w+|fbclid|gclid|msclkid)=[^&]*&?"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return one row per page: page_id, url, host, path, rule, verdict and `blocked_by`.

    Args:
        pages: page_id, url and html. Canonical links and refresh tags are extracted from the html.
        rules: verdict ('allow' or 'block'), host and path, in a table of any size. A rule matches
            its host and all subdomains by path prefix. The longest match takes precedence; ties
            go to an allow rule, then to the longer host.
        redirects: Optional crawler redirects, as url and target. Either may be uncrawled.

    A page that matches a rule gets that rule's verdict. An unmatched page is blocked if a rule
    blocks one of its aliases, with `blocked_by` set to the first such rule by name; otherwise it is
    allowed. URLs are also aliases if they differ only in scheme, 'www.' or 'm.', default port,
    trailing slash, tracking parameters or fragment.

    A url that is null or lacks '://' has an empty host and path, no rule and no alias. Null or
    empty html has no links, and html is never truncated. Links may form cycles. Rules with no host
    or an unknown verdict are ignored, and a null path is treated as empty. Duplicate rows and null
    ids are evaluated normally. Empty input produces no rows. Other columns are ignored.
    """
    crawled = pages.select(
        "page_id", "url", F.lit(True).alias("is_page"), _extract_link_targets()
    )
    if redirects is not None:
        redirect_rows = redirects.selectExpr(
            "url", "false AS is_page", "array(target) AS targets"
        )
        crawled = crawled.unionByName(redirect_rows, allowMissingColumns=True)
    crawled = stage(crawled)
    links = crawled.select("url", F.explode("targets").alias("target"))
    links = links.withColumn("target", _resolve_url(F.col("url"), F.col("target")))

    urls = crawled.drop("targets").unionByName(
        links.selectExpr("target AS url", "false AS is_page").distinct(),
        allowMissingColumns=True,
    )
    nodes = _match_rules(urls, rules).withColumn(
        "node", _hash_normalised_url(F.col("url"))
    )
    edges = links.select(
        _hash_normalised_url(F.col("url")), _hash_normalised_url(F.col("target"))
    ).toDF("a", "b")
    members, n_members = connected_components(edges.filter("a != '' AND b != ''"))
    clustered = stage(
        skew_aware_join(
            nodes,
            members,
            ["node"],
            "row_id",
            "left",
            is_small=can_broadcast_rows(n_members),
        )
        .withColumn("component", F.coalesce("component", "node"))
        .drop("node")
    )
    blocked = stage(
        clustered.filter("verdict = 'block' OR (verdict IS NULL AND is_page)")
        .groupBy("component")
        .agg(
            F.expr("min(rule) AS cause"),
            F.expr("bool_or(rule IS NULL) AS has_open_page"),
        )
        .filter("cause IS NOT NULL AND has_open_page")
    )
    joined = skew_aware_join(
        clustered.filter("is_page"), blocked, ["component"], "row_id", "left"
    )
    return joined.selectExpr(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "coalesce(verdict, if(cause IS NULL, 'allow', 'block')) AS verdict",
        "if(verdict IS NULL, cause, NULL) AS blocked_by",
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a unique row_id, host, path, and the best matching `rule` and its `verdict`, if any."""
    parsed = stage(
        urls.withColumns(
            {
                "row_id": F.monotonically_increasing_id(),
                "host": _extract_host(F.col("url")),
                "path": _extract_group(F.col("url"), _HOST_AND_PATH, 2),
            }
        )
    )
    prefix = F.coalesce("path", F.lit(""))
    rules, [max_depth] = stage_with_metrics(
        rules.filter("verdict IN ('allow', 'block') AND host != ''")
        .groupBy(_ascii_lower(F.col("host")).alias("domain"), prefix.alias("prefix"))
        .agg(F.expr("min(verdict) AS verdict")),
        "max(size(split(domain, '[.]')))",
    )
    domains = (
        parsed.selectExpr("row_id", "path", "split(host, '[.]') AS labels")
        .withColumn(
            "n", F.expr(f"explode(sequence(1, least(size(labels), {max_depth or 1})))")
        )
        .selectExpr("row_id", "path", "array_join(slice(labels, -n, n), '.') AS domain")
    )
    # Look up each path once per distinct prefix length in its domain's rules, not once per rule.
    prefix_lengths = rules.selectExpr("domain", "length(prefix) AS n_chars").distinct()
    prefixes = (
        skew_aware_join(domains, prefix_lengths, ["domain"], "row_id")
        .filter("n_chars <= length(path)")
        .selectExpr("row_id", "domain", "left(path, n_chars) AS prefix")
    )
    precedence = "length(domain || prefix), verdict = 'allow', length(domain)"
    best_matches = (
        skew_aware_join(prefixes, rules, ["domain", "prefix"], "row_id")
        .groupBy("row_id")
        .agg(
            F.expr(
                f"max(struct({precedence}, domain || prefix AS rule, verdict)) AS winner"
            )
        )
        .select("row_id", "winner.rule", "winner.verdict")
    )
    return parsed.join(best_matches, "row_id", "left")


def _extract_link_targets() -> Column:
    """Extract the unresolved target URLs from a page's canonical links and refresh tags."""

    def extract_target(tag: Column) -> Column:
        raw_url = F.concat(
            _extract_group(tag, _CANONICAL, 1), _extract_group(tag, _REFRESH, 1)
        )
        return F.replace(raw_url, F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all("html", F.lit(_LINK_TAGS), 1)
    return F.array_remove(F.transform(tags, extract_target), "").alias("targets")


def _resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` to an absolute URL."""
    origin = _extract_group(base, "^[^/?#]*://[^/?#]*", 0)
    dot_segments = _extract_group(link, r"^(?:\.\.?/)*+", 0)
    parts = F.split(
        F.regexp_replace(_extract_group(base, _HOST_AND_PATH, 2), "^/", ""), "/"
    )
    depth = F.greatest(
        F.size(parts) - 1 - F.regexp_count(dot_segments, F.lit(r"\.\./")), F.lit(0)
    )
    suffix = F.substr(link, F.length(dot_segments) + 1)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), F.concat(_extract_group(base, "^[^:/]*:", 0), link)
        )
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(_extract_group(base, "^[^?#]*", 0), link))
        .when(
            link.rlike("^[^#]"),
            F.concat_ws("/", origin, F.slice(parts, 1, depth), suffix),
        )
        .otherwise(base)
    )


def _hash_normalised_url(url: Column) -> Column:
    """Return a 128-bit hash of the normalised URL, or an empty string if it has no host."""
    host = F.regexp_replace(
        _extract_host(url), r"^(?:www|m)\.(?=.+\.)|:(?:80|443)$", ""
    )
    path = F.rtrim(_extract_group(url, _HOST_AND_PATH, 2), F.lit("/"))
    query = F.regexp_replace(
        _extract_group(url, r"^[^?#]*(\?[^#]*)", 1), _TRACKING_PARAMS, ""
    )
    digest = F.substring(
        F.sha2(F.concat(host, path, F.rtrim(query, F.lit("?&"))), 256), 1, 32
    )
    return F.when(_extract_host(url) != "", digest).otherwise("")


def _extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_group(url, _HOST_AND_PATH, 1))


def _extract_group(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(text, F.lit("")), pattern, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
