import pytest

from pulsegrid.llm import links


def test_rules_hosts_and_paths(spark):
    urls = {
        None: ("", "", None), "no scheme.net/x": ("", "", None), "http://A.Net/x?q#f": ("a.net", "/x", "net/"), "http://a.net": ("a.net", "", None),
        "x://www.example.net/en/1?u=http://b.org/fr/": ("www.example.net", "/en/1", "example.net/en/"), "http://notexample.com/de/": ("notexample.com", "/de/", None),
        "http://example.com/de/2#a": ("example.com", "/de/2", "example.com/de/"), "http://É.org/fr/": ("É.org", "/fr/", "org/fr/"), "http://?x": ("", "", None),
    }
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    found = sorted(links.judge_pages(pages).collect())
    assert [(r.host, r.path, r.rule) for r in found] == list(urls.values())
    assert [r.verdict for r in found] == ["allow", "allow", "block", "block", "allow", "allow", "block", "allow", "allow"]
    assert links.judge_pages(pages.limit(0)).collect() == []


def slow_rank(seeds, edges, steps):
    score = dict(seeds)
    for _ in range(steps):
        new = {h: (1 - links.DAMPING) * s for h, s in seeds.items()}
        for (a, b), n in edges.items():
            total = sum(m for (c, _), m in edges.items() if c == a)
            new[b] = new.get(b, 0) + links.DAMPING * score.get(a, 0) * n / total
        score = new
    return score


def test_scores_match_plain_page_rank(spark):
    edges = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 3, ("d", "c"): 1}
    graph = spark.createDataFrame([(*e, n) for e, n in edges.items()], "source string, target string, links long")
    seeds = spark.createDataFrame([("trust", "a", 1.0), ("distrust", "c", 1.0)], "kind string, host string, seed double")
    found = {(r.kind, r.host): r.score for r in links.spread(seeds, graph, 6).collect()}
    expected = {("trust", h): s for h, s in slow_rank({"a": 1.0}, edges, 6).items()}
    expected |= {("distrust", h): s for h, s in slow_rank({"c": 1.0}, {(b, a): n for (a, b), n in edges.items()}, 6).items()}
    assert found == pytest.approx(expected)


def test_links_decide_where_no_rule_fits(spark):
    good, bad = '<a href="https://good.com/x">', "<A HREF=//bad.net/y?z>"
    rows = [
        (1, "http://good.org/fr/", '<a href="http://friend.com">'), (2, "http://bad.net/", None), (3, "http://friend.com/", good),
        (4, "http://farm.com/", bad * 3), (5, "http://good.com/", "<a href='/local'>"), (6, "http://lone.com/", ""),
        (7, "http://shop.farm.com/", None),
    ]
    found = {r.page_id: r.verdict for r in links.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "allow", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "allow", 7: "block"}


def test_hosts_of_any_length_have_parent_domains(spark):
    long = ".".join(["x" * 50] * 8)
    hosts = spark.createDataFrame([("a.b.c.net",), (f"{long}.b.net",), ("y" * 300 + ".d.net",), ("net",), ("",)], "host string")
    up = {("a.b.c.net", "b.c.net"), ("b.c.net", "c.net"), ("y" * 300 + ".d.net", "d.net")}
    tails = [".".join(f"{long}.b.net".split(".")[-n:]) for n in (4, 3, 2)]
    up |= set(zip([f"{long}.b.net", *tails], tails))
    assert {(r.source, r.target) for r in links.parent_links(hosts).collect()} == up | {(b, a) for a, b in up}
