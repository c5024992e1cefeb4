"""Tests for URL rules on edge cases and for trust and distrust ranks against a linear solver."""

import numpy as np
import pytest

from tableferry.llm.frames import workspace
from tableferry.llm.host_rank import compute_host_ranks
from tableferry.llm.url_filter import (
    RULES_SCHEMA,
    PropagationConfig,
    extract_host_links,
    with_url_verdicts,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df

PAGES = "url string, html string"
LINKS = "host string, target string"

URL_CASES = {
    "http://A.Shop.test/de/x?q=/y#z": ("a.shop.test", "/de/x", "shop.test/", "block"),
    "ftp://shop.test/en/": ("shop.test", "/en/", "shop.test/en/", "allow"),
    "http://shop.test/EN/": ("shop.test", "/EN/", "shop.test/", "block"),
    "http://shop.test": ("shop.test", "", None, "allow"),
    "http://myshop.test/": ("myshop.test", "/", None, "allow"),
    "http://shop.test.invalid/": ("shop.test.invalid", "/", None, "allow"),
    "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
    "http://x.y.example?a=http://shop.test/": ("x.y.example", "", "example", "allow"),
    "x://Üser@É.test:80/a\nb": ("Üser@É.test:80", "/a\nb", None, "allow"),
    "http://"
    + "a." * 200_000
    + "example/": ("a." * 200_000 + "example", "/", "example", "allow"),
    "file:///etc": ("", "/etc", None, "allow"),
    "shop.test/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("shop.test", "/", "block"),
        ("shop.test", "/", "block"),
        ("SHOP.test", "/en/", "allow"),
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        ("example", None, "allow"),
        (None, "/", "block"),
        ("test", "/", None),
    ]
    pages = with_conflicting_columns(
        create_df(spark, PAGES, *((url,) for url in [*URL_CASES, *URL_CASES]))
    )
    verdicts_df = with_url_verdicts(
        pages, create_df(spark, RULES_SCHEMA, *rules), extract_host_links(pages)
    )
    assert_conflicting_columns_preserved(verdicts_df.collect(), "host", "rule")
    expected = [(url, *fields) for url, fields in URL_CASES.items()]
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"),
        *expected,
        *expected,
    )
    assert not any(
        operator in get_executed_plan(verdicts_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_extracts_links_from_anchor_tags_only(spark):
    html = """<A class=x HREF="HTTP://One.test/a">1</a> <a href='//two.test?x'>2</a>
        <a\nhref = https://three.test>3</a> <a href="/relative"> <a href="mailto:me@no.test">
        <a data-href="http://no.test/"> <link href="http://no.test/"> http://no.test/"""
    links = extract_host_links(
        create_df(spark, PAGES, ("http://a.test/", html), ("http://b.test/", None))
    )
    assert_rows_equal(
        links, *(("a.test", f"{name}.test") for name in ("one", "two", "three"))
    )


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    links = (
        "portal>news news>spam farm>spam farm>spam feeder>farm spam>victim alone>alone"
    )
    links = [tuple(link.split(">")) for link in links.split()]
    hosts = {host for link in links for host in link} - {"spam"}
    verdicts_df = with_url_verdicts(
        create_df(spark, PAGES, *((f"http://{host}/",) for host in hosts)),
        create_df(
            spark, RULES_SCHEMA, ("portal", "/", "allow"), ("spam", "/", "block")
        ),
        create_df(spark, LINKS, *links, (None, "spam"), ("", "spam")),
        PropagationConfig(damping=0.5, tolerance=0.05),
    )
    assert {row.host for row in verdicts_df.collect() if row.verdict == "block"} == {
        "farm",
        "feeder",
    }


def test_host_ranks_match_exact_pagerank_solution(spark):
    rng = np.random.default_rng(0)
    num_hosts = 30
    damping = 0.6
    is_link = rng.random((num_hosts, num_hosts)) < 0.2
    is_link[:, 0], is_link[5:9] = True, False
    np.fill_diagonal(is_link, False)
    seed_weights = rng.random((2, num_hosts)) * (rng.random((2, num_hosts)) < 0.3)

    def solve_pagerank(adjacency: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        ranks = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, seeds
        )
        return ranks / ranks.sum()

    links = create_df(
        spark, LINKS, *(tuple(map(str, link)) for link in np.argwhere(is_link))
    )
    seed_rows = zip(map(str, range(num_hosts)), *seed_weights)
    seeds = create_df(spark, "host string, trust double, distrust double", *seed_rows)
    actual = np.zeros((num_hosts, 2))
    with workspace(spark) as store:
        for host, *ranks in compute_host_ranks(
            links, seeds, store, damping, tolerance=1e-3
        ).collect():
            actual[int(host)] = ranks
    assert actual[:, 0] == pytest.approx(
        solve_pagerank(is_link, seed_weights[0]), abs=2e-4
    )
    assert actual[:, 1] == pytest.approx(
        solve_pagerank(is_link.T, seed_weights[1]), abs=2e-4
    )


def test_handles_empty_input(spark):
    pages = create_df(spark, PAGES)
    assert with_url_verdicts(
        pages, create_df(spark, RULES_SCHEMA), extract_host_links(pages)
    ).isEmpty()
