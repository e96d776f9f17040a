"""Apply allow and block rules to page URLs, including aliases created by redirects.

URLs connected by redirects or canonical links are treated as the same page. A block on one alias
propagates to all aliases that match no rule, unless a rule explicitly allows any of them.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logkiln.llm.frames import materialize_step
from logkiln.operators.components import connected_components
from logkiln.operators.skew import lookup, unique_column_name

ALLOW, BLOCK = "allow", "block"

# Rule sets up to this size are evaluated inline during the page scan. Larger ones use a join.
RULES_IN_SCAN = 100

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*+)([^?#]*+)([^#]*+)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[^&=]*+|gclid|fbclid)=[^&]*+&?"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG_PATTERN = (
    r"""(?i)<link\s(?=[^<>]*?\brel\s*=\s*["']?canonical\b)[^<>]*+>"""
)
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta\s(?=[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*+>"""
)


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching `rule` (if any) and the `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest match wins, and ties go to allow rules.
    Aliases come from the canonical link and meta refresh in `html`, if that column exists, and from
    the `source` and `target` of `redirects`. URL normalization drops the scheme, fragment and
    tracking parameters.

    A URL that is null or lacks `://` has an empty host and path, has no aliases, and is allowed.
    Rules and redirects containing nulls are ignored. Duplicate rows get the same verdict. Existing
    columns with the output names are overwritten. Empty `pages` returns no rows, and empty `rules`
    allows every page. Task memory is a small multiple of the size of the largest page.
    """
    url = F.col("url")
    links = _extract_url_aliases(
        pages if "html" in pages.columns else pages.withColumn("html", F.lit(""))
    )
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    edges = links.select(
        _address(F.col("source")).alias("a"), _address(F.col("target")).alias("b")
    )
    aliases = connected_components(materialize_step(edges.dropna(), "aliases").rows)

    # "allow" sorts before "block", so one allowed alias sets the verdict for its whole component.
    alias_urls = aliases.withColumn("url", F.concat(F.lit("://"), "node"))
    verdicts = (
        _match_rules(alias_urls, rules)
        .groupBy("component")
        .agg(F.min("verdict").alias("first"))
    )
    blocked_components = verdicts.filter(F.col("first") == BLOCK).select("component")
    blocked = lookup(aliases, blocked_components, ["component"], "left_semi")
    address_col = unique_column_name("_address", pages)
    inherited_col = unique_column_name("_inherited", pages)
    blocked = blocked.select(
        F.col("node").alias(address_col), F.lit(BLOCK).alias(inherited_col)
    )

    matched = _match_rules(pages, rules).withColumn(address_col, _address(url))
    joined = lookup(matched, blocked, [address_col])
    verdict = F.coalesce("verdict", inherited_col, F.lit(ALLOW))
    return joined.withColumn("verdict", verdict).drop(address_col, inherited_col)


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_idx), F.lit(""))


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _address(url: Column) -> Column:
    """Normalize a URL so that equivalent forms compare equal. Returns null if it has no host."""
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        "[?&]$",
        "",
    )
    path = F.regexp_replace(_extract_url_part(url, 2), "^$", "/")
    return F.when(
        _extract_url_part(url, 1) != "",
        F.concat(_lowercase_ascii(_extract_url_part(url, 1)), path, query),
    )


def _match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and its `verdict`."""
    url = F.col("url")
    parsed_urls = rows.drop("rule", "verdict").withColumns(
        {
            "host": _lowercase_ascii(_extract_url_part(url, 1)),
            "path": _extract_url_part(url, 2),
        }
    )
    valid_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).dropna(
        subset=["host", "path"]
    )
    valid_rules = valid_rules.select(
        _lowercase_ascii(F.col("host")).alias("domain"),
        F.col("path").alias("start"),
        "verdict",
    )
    rule_rows = valid_rules.take(RULES_IN_SCAN + 1)
    return (
        _scan_rules(parsed_urls, rule_rows)
        if len(rule_rows) <= RULES_IN_SCAN
        else _join_rules(parsed_urls, valid_rules)
    )


def _scan_rules(parsed_urls: DataFrame, rules: list[Row]) -> DataFrame:
    """Match rules with a single column expression, in descending order of priority."""

    def get_priority(rule: Row) -> tuple:
        return (
            len(rule.domain + rule.start),
            rule.verdict == ALLOW,
            rule.domain + rule.start,
        )

    def build_match_expr(rule: Row) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.domain}")
        is_match = in_domain & F.col("path").startswith(rule.start)
        return F.when(is_match, F.lit([rule.domain + rule.start, rule.verdict]))

    sorted_rules = sorted(rules, key=get_priority, reverse=True)
    best_match = F.coalesce(
        *map(build_match_expr, sorted_rules), F.lit(None).cast("array<string>")
    )
    return parsed_urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _join_rules(parsed_urls: DataFrame, valid_rules: DataFrame) -> DataFrame:
    """Match rules with joins, evaluating each distinct (host, path) once."""
    labels = F.split("domain", r"\.")
    max_labels = valid_rules.agg(F.max(F.size(labels))).first()[0] or 1
    prefix_lengths = valid_rules.groupBy("domain").agg(
        F.collect_set(F.length("start")).alias("lengths")
    )
    verdicts = valid_rules.groupBy("domain", "start").agg(
        F.min("verdict").alias("verdict")
    )

    # Build one join key per domain suffix of the host and per prefix length in that domain's rules.
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    host_paths = (
        parsed_urls.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(domains))
    )
    candidates = lookup(host_paths, prefix_lengths, ["domain"], "inner").withColumn(
        "length", F.explode("lengths")
    )
    candidates = candidates.withColumn("start", F.left("path", "length"))
    rule = F.concat("domain", "start")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    matches = lookup(candidates, verdicts, ["domain", "start"], "inner")
    best_matches = matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    return lookup(
        parsed_urls,
        best_matches.select("host", "path", "best.rule", "best.verdict"),
        ["host", "path"],
    )


def _extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return (`source`, `target`) pairs from each page's canonical link and meta refresh."""

    def extract_attribute(tag_pattern: str, value_pattern: str) -> Column:
        tag = F.regexp_extract("markup", tag_pattern, 0)
        return F.replace(
            F.regexp_extract(tag, value_pattern, 1), F.lit("&amp;"), F.lit("&")
        )

    candidate_pages = pages.filter(F.col("html").rlike("(?i)canonical|refresh")).select(
        F.col("url").alias("source"),
        F.regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "").alias("markup"),
    )
    references = F.array(
        extract_attribute(
            _CANONICAL_TAG_PATTERN, r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]++)"""
        ),
        extract_attribute(
            _REFRESH_TAG_PATTERN, r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]++)"""
        ),
    )
    links = candidate_pages.select(
        "source", F.explode(references).alias("reference")
    ).filter("reference != ''")
    return links.select(
        "source", _resolve_url(F.col("source"), F.col("reference")).alias("target")
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a URL reference against `base`. The result may have an empty scheme."""
    host = _extract_url_part(base, 1)
    path = _extract_url_part(base, 2)
    segments = F.split(F.concat(F.regexp_replace(path, "[^/]*+$", ""), reference), "/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("/"), F.concat(F.lit("://"), host, reference))
        .when(reference.rlike("^[?#]"), F.concat(F.lit("://"), host, path, reference))
        .otherwise(
            F.concat(F.lit("://"), host, F.regexp_replace(resolved_path, "^/?", "/"))
        )
    )
