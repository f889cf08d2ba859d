"""All hosts and pages in these tests are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tarmac.llm import url_filter
from tarmac.llm.link_graph import personalised_pagerank
from tarmac.workspace import create_local_dataframe
from tests.llm.corpus import collect_by_id, lower_ascii
from tests.support import rows_of


def reference_rule_match(url, rules):
    """Return a URL's host and path, its longest matching rule and that rule's verdict."""
    _, separator, rest = (url or "").partition("://")
    host, slash, path = (
        re.split("[?#]", rest)[0].partition("/") if separator else ("", "", "")
    )
    host, path = lower_ascii(host), slash + path
    matches = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matches, default=(0, None, None))
    return host, path, rule, verdict


def solve_reference_scores(edges, seeds, damping):
    """Solve the personalised PageRank linear system for every node in the distinct edges and the seeds."""
    nodes = sorted({*seeds, *(node for edge in edges for node in edge)})
    adjacency = np.array(
        [[(source, target) in edges for source in nodes] for target in nodes], float
    )
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(
        axis=0
    ).clip(min=1)
    return dict(
        zip(
            nodes,
            np.linalg.solve(coefficients, [seeds.get(node, 0) for node in nodes]),
            strict=True,
        )
    )


def run_url_filter(spark, pages, rules, **settings):
    schema = "page_id long, url string, html string, host string, verdict string, targets long"
    pages_df = create_local_dataframe(
        spark, [(*page, "clash", "clash", -1) for page in pages], schema
    ).repartition(3)
    rules = create_local_dataframe(spark, rules, url_filter.RULE_COLUMNS)
    return url_filter.classify_urls(
        pages_df, rules, url_filter.PropagationConfig(**settings)
    )


def make_links_html(*hosts):
    return "".join(
        f'<p><a class=x href="https://{host}/page">link</a>' for host in hosts
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_rule_lookup_matches_reference(spark, monkeypatch, may_broadcast):
    if not may_broadcast:
        monkeypatch.setattr("tarmac.operators.lookup.BROADCAST_LIMIT_BYTES", 0)
    rules = [
        ("org", "/", "allow"),
        ("b.org", "/es/", "block"),
        ("b.org", "/en/1", "block"),
        ("a.b.org", "/e", "allow"),
    ]
    rules += [
        ("org", "/long/path/", "block"),
        ("com", "", "allow"),
        ("com", "", "allow"),
        ("b.org", "/é", "block"),
    ]
    hosts = [
        "org",
        "b.org",
        "A.B.ORG",
        "ab.org",
        "xorg",
        "b.org:80",
        "u@b.org",
        "b.org.",
        ".org",
        "É.com",
        "",
        "a.net",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/x",
        "/ES/",
        "/en/12?q=/es/",
        "?/es/",
        "#/",
        "/long/path/x",
        "/é\n",
        "/?x://b.org/es/",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        "",
        "b.org/es/",
        "://b.org/es/",
        "x?y://b.org/",
        "http://" + "a." * 50_000 + "org/",
    ]
    results = collect_by_id(
        run_url_filter(
            spark, [(n, url, None) for n, url in enumerate(urls)], rules, tolerance=0.3
        ),
        "page_id",
    )
    for page_id, url in enumerate(urls):
        host, path, rule, verdict = reference_rule_match(url, rules)
        row = results[page_id]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ([verdict] if rule else ["allow", "block"])


def test_pagerank_matches_exact_solution(spark):
    rng, num_nodes = random.Random(13), 40
    edges = {
        (rng.randrange(num_nodes - 5), rng.randrange(num_nodes)) for _ in range(90)
    } | {(0, i) for i in range(num_nodes)}
    graphs = {"on": edges, "back": {(b, a) for a, b in edges}}
    seeds = {"on": {0: 1.0, 3: 0.5}, "back": {39: 2.0}}
    edge_rows = [(signal, *edge) for signal in graphs for edge in graphs[signal]]
    seed_rows = [(signal, *seed) for signal in seeds for seed in seeds[signal].items()]
    scores = personalised_pagerank(
        create_local_dataframe(spark, edge_rows, "signal string, node int, target int"),
        create_local_dataframe(
            spark, seed_rows, "signal string, node int, score double"
        ),
        damping=0.5,
        lane_edges=4,
    )
    actual = {(signal, node): score for signal, node, score in rows_of(scores)}
    for signal, graph in graphs.items():
        expected = solve_reference_scores(graph, seeds[signal], 0.5)
        error = sum(
            abs(actual.get((signal, node), 0) - score)
            for node, score in expected.items()
        )
        assert error <= 1e-3 * sum(seeds[signal].values())


def test_distrust_propagates_backward_and_trust_forward(spark):
    sites = {
        "spam.test": make_links_html("victim.test"),
        "farm.test": make_links_html("spam.test"),
        "feeder.test": make_links_html("farm.test", "feeder.test"),
        "library.test": make_links_html("news.test"),
        "news.test": make_links_html("spam.test", "paper.test"),
        "paper.test": "",
        "victim.test": "",
        "forum.test": '<a href="http://spam.test" rel="ugc nofollow">a reader wrote this</a>',
    }
    pages = [
        (n, f"http://{host}/", html) for n, (host, html) in enumerate(sites.items())
    ]
    rules = [("spam.test", "/", "block"), ("library.test", None, "allow")]
    results = collect_by_id(run_url_filter(spark, pages, rules, damping=0.85), "host")
    blocked = {host for host, row in results.items() if row["verdict"] == "block"}
    assert blocked == {"spam.test", "farm.test", "feeder.test"}
    assert results["feeder.test"]["distrust"] == pytest.approx(0.85 * 0.85 / 2)
    assert (results["news.test"]["trust"], results["news.test"]["distrust"]) == (
        0.85,
        0.425,
    )
    assert results["paper.test"]["trust"] == pytest.approx(0.85 * 0.85 / 2)
    assert results["victim.test"]["distrust"] == results["forum.test"]["distrust"] == 0


def test_subdomain_is_linked_only_to_its_registered_domain(spark):
    hosts = [
        "a.b.shop.test",
        "shop.test",
        "www.firm.co.uk",
        "co.uk",
        "10.0.0.1",
        "localhost",
        "",
    ]
    pages = create_local_dataframe(
        spark, [(host, []) for host in hosts], "host string, targets array<string>"
    )
    edges = [("a.b.shop.test", "shop.test"), ("www.firm.co.uk", "firm.co.uk")]
    assert rows_of(url_filter.host_edges(pages)) == sorted(
        [*edges, *(edge[::-1] for edge in edges)]
    )


def test_extracts_hosts_only_from_followable_anchors(spark):
    html = (
        "<A\nHREF = 'HTTP://One.test:8/x'><a href=//two.test><a href=\"/local\"><a href='https://one.test:8'>"
        "<!-- <a href='http://hidden.test'> --><script>'<a href=\"http://code.test\">'</script>"
        "<area href='http://area.test'><a data-href='http://data.test'><a rel=nofollow href='http://paid.test'>"
        + "<a " * 100_000
        + "<a rel='noopener' href='http://three.test?q'>"
    )
    (hosts,) = (
        create_local_dataframe(spark, [(html,)], "html string")
        .select(url_filter.linked_hosts(col("html")))
        .first()
    )
    assert hosts == ["one.test:8", "two.test", "three.test"]


def test_classifies_duplicate_rows_and_null_ids_without_rules(spark):
    result_df = run_url_filter(
        spark,
        [(1, "http://a.test/", make_links_html("b.test"))] * 2 + [(None, None, None)],
        [],
    )
    assert (
        rows_of(result_df)
        == [(None, "", "", None, "allow", 0, 0)]
        + [(1, "a.test", "/", None, "allow", 0, 0)] * 2
    )


def test_empty_table(spark):
    assert run_url_filter(spark, [], [("org", "/", "allow")]).count() == 0


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], [("org", "/", "deny")])


def test_userinfo_port_or_trailing_dot_does_not_bypass_blocking(spark):
    host_variants = [
        "spam.net:8080",
        "spam.net.",
        "spam.net.:",
        "good.org@spam.net",
        "a:b@www.spam.net:443",
    ]
    pages = [(page_id, "http://spam.net/", None) for page_id in range(100, 110)]
    pages += [
        (page_id, f"http://{host}/", None) for page_id, host in enumerate(host_variants)
    ]
    pages += [
        (10, "http://fan.com/", make_links_html("good.org@SPAM.net:80")),
        (11, "http://spam.net@good.org/", None),
    ]
    results = collect_by_id(
        run_url_filter(spark, pages, [("spam.net", "/", "block")], tolerance=0.3),
        "page_id",
    )
    actual = [
        (
            results[page_id]["host"],
            results[page_id]["rule"],
            results[page_id]["verdict"],
        )
        for page_id in range(5)
    ]
    assert actual == [(host, None, "block") for host in host_variants]
    assert (results[10]["verdict"], results[11]["verdict"]) == ("block", "allow")
