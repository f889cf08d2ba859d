"""Classify URLs using allow and block rules, falling back to host reputation from the link graph.

Good hosts rarely link to bad ones, so trust propagates forward along links from allowlisted hosts
(Gyöngyi et al., "Combating Web Spam with TrustRank", 2004), and distrust propagates backward from blocklisted
hosts to the hosts that link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tarmac.llm.frames import join_on_skewed_key, sanitize_text
from tarmac.llm.link_graph import personalised_pagerank
from tarmac.operators.lookup import Lookup
from tarmac.workspace import materialise

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Also matches comments and scripts, without capturing a host, so that links inside them are skipped.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)(?![^<>]*?\srel\s*+=\s*+["']?[\w\s]*?\b(?:nofollow|ugc|sponsored)\b)"""
    r"""[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++))"""
)
# The registered domain: one label plus the top-level domain or a suffix such as co.uk.
_REGISTERED_DOMAIN = (
    r"(?<![^.])[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*+)\z"
)
# Scores are rounded so that floating-point summation order does not affect verdicts.
_SCORE_DIGITS = 9


@dataclass(frozen=True)
class PropagationConfig:
    """Reputation propagation settings and blocking thresholds.

    A host whose pages are all listed has a seed score of 1, and by default scores halve with each hop. A host is
    blocked if its distrust is at least `min_distrust` and more than `distrust_ratio` times its trust.
    """

    damping: float = 0.5
    tolerance: float = 0.005
    min_distrust: float = 0.05
    distrust_ratio: float = 2.0


def host_of(url: Column) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, lowercasing A-Z; empty if absent."""
    return _lower_ascii(regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1))


def path_of(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment; empty if absent."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


def bare_host(host: Column) -> Column:
    """Strip user info, port and trailing dot so that variants of a host share the same reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", "")


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, config: PropagationConfig | None = None
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust) for each (page_id, url, html) row.

    Pages that match a rule get its verdict (see `apply_rules`); the rest get their host's verdict (see
    `score_hosts`). A URL that is null or has no `://` gets an empty host and path and is allowed, as is any
    host with no distrust. Null HTML has no links, and long pages are not truncated. Duplicate rows are each
    classified and each count towards their host's seed scores. Extra columns are ignored, and empty input
    produces empty output.
    """
    url = col("url")
    parsed_df = pages_df.select(
        col("page_id").cast("long"),
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        linked_hosts(col("html")).alias("targets"),
    )
    parsed_df = materialise(parsed_df)
    verdicts_df = materialise(apply_rules(parsed_df.drop("targets"), rules_df))
    hosts_df = materialise(score_hosts(verdicts_df, host_edges(parsed_df), config))
    hosts_df = hosts_df.withColumnsRenamed({"host": "node", "verdict": "by_links"})
    joined_df = join_on_skewed_key(
        verdicts_df.withColumn("node", bare_host(col("host"))), hosts_df, "node", "left"
    )
    verdict = coalesce("verdict", "by_links", lit(ALLOW)).alias("verdict")
    score_cols = ["trust", "distrust"]
    return joined_df.select(
        "page_id", "host", "path", "rule", verdict, *score_cols
    ).fillna(0.0, score_cols)


def apply_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add the matching `rule` (host + path) and `verdict` to materialised rows with a host and path; null if unmatched.

    `rules_df` has the `RULE_COLUMNS` schema and can be any size. A rule matches its host and all subdomains by path
    prefix; a null path is treated as empty. The longest rule takes precedence, and block overrides allow in a tie.
    Rules without a host are ignored, and a verdict other than allow or block raises ValueError.

    For each URL, only the domains and path prefixes that could match a rule are looked up.
    """
    rules_df = rules_df.select(
        _lower_ascii(col("host")).alias("domain"),
        sanitize_text("path").alias("prefix"),
        "verdict",
    )
    rules_df = rules_df.filter(col("domain") != "")
    invalid_count_expr = count_if(~col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True))
    max_labels, invalid_count = rules_df.agg(
        F.max(size(split("domain", r"\."))), invalid_count_expr
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules have a verdict other than {ALLOW} or {BLOCK}"
        )
    domains = array(
        *(
            substring_index("host", ".", -1 - num_dots)
            for num_dots in range(max_labels or 1)
        )
    )
    candidates_df = urls_df.select(
        "host", "path", explode(array_distinct(domains)).alias("domain")
    )
    lengths_df = rules_df.select("domain", length("prefix").alias("length")).distinct()
    candidates_df = join_on_skewed_key(candidates_df, lengths_df, "domain").filter(
        length("path") >= col("length")
    )
    matches_df = Lookup.measured(rules_df).attach(
        candidates_df.withColumn("prefix", left("path", "length")), ["domain", "prefix"]
    )
    rule = concat("domain", "prefix")
    longest = F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias("best")
    best_df = materialise(
        matches_df.groupBy("host", "path")
        .agg(longest)
        .select("host", "path", "best.rule", "best.verdict")
    )
    return Lookup.measured(best_df).attach(urls_df, ["host", "path"], "left")


def linked_hosts(html: Column) -> Column:
    """Extract the distinct hosts from a page's anchor tags, excluding nofollow, ugc and sponsored links."""
    hosts = array_remove(
        regexp_extract_all(sanitize_text(html), lit(_LINKED_HOST), 1), ""
    )
    return array_distinct(transform(hosts, _lower_ascii))


def host_edges(pages_df: DataFrame) -> DataFrame:
    """Build (node, target) edges between bare hosts from the `host` and `targets` columns, excluding self-loops.

    Each subdomain is linked to its registered domain in both directions, so a blocked site cannot reset its
    reputation with a new subdomain. Edges are deduplicated across pages.
    """
    site = regexp_extract(
        substring_index("host", ".", -3), _REGISTERED_DOMAIN, 0
    ).alias("site")
    pages_df = pages_df.withColumn("host", bare_host(col("host")))
    links_df = pages_df.select(
        col("host").alias("node"),
        explode(transform("targets", bare_host)).alias("target"),
    )
    host_sites_df = pages_df.select("host").distinct().select("host", site)
    edges_df = links_df.union(host_sites_df).union(host_sites_df.select("site", "host"))
    return edges_df.filter("node != target AND node != '' AND target != ''").distinct()


def score_hosts(
    verdicts_df: DataFrame, edges_df: DataFrame, config: PropagationConfig | None = None
) -> DataFrame:
    """Return (host, trust, distrust, verdict) for each `bare_host` with nonzero trust or distrust.

    `verdicts_df` has one row per page, with its `host` and rule `verdict` (null if unmatched). A host's trust
    and distrust seed scores are the fractions of its pages that are allowed and blocked, respectively.
    """
    config = config or PropagationConfig()
    edges_df = materialise(edges_df)
    forward_df = edges_df.select(lit(ALLOW).alias("signal"), "node", "target")
    signal_edges_df = forward_df.union(edges_df.select(lit(BLOCK), "target", "node"))
    fractions = [
        avg(col("verdict").eqNullSafe(signal).cast("double")).alias(signal)
        for signal in (ALLOW, BLOCK)
    ]
    by_host = verdicts_df.groupBy(bare_host(col("host")).alias("node"))
    seeds_df = by_host.agg(*fractions).unpivot(
        "node", [ALLOW, BLOCK], "signal", "score"
    )
    scores_df = personalised_pagerank(
        signal_edges_df, seeds_df, config.damping, config.tolerance
    )

    def sum_scores(signal: str) -> Column:
        return F.round(
            F.sum(when(col("signal") == signal, col("score")).otherwise(0.0)),
            _SCORE_DIGITS,
        )

    hosts_df = scores_df.groupBy(col("node").alias("host")).agg(
        sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
    )
    distrust = col("distrust")
    is_blocked = (distrust >= config.min_distrust) & (
        distrust > config.distrust_ratio * col("trust")
    )
    return hosts_df.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
