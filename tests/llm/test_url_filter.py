"""Rules by longest match; hosts without a rule by whom they link to and who links to them."""

from collections import defaultdict

import pytest

from blotter.llm import url_filter
from blotter.llm.url_filter import UrlRule

RULES = [UrlRule("allow", "org"), UrlRule("block", "bad.org", "/x/"), UrlRule("block", "spam.com")]


def judged(spark, urls, links=()):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, verdict string, n int")
    found = url_filter.judged(pages, spark.createDataFrame(list(links), "from_url string, to_url string"), RULES)
    return {r.page_id: r for r in found.collect()}


def test_hosts_paths_and_longest_rule(spark):
    urls = ["http://Bad.ORG/x/1?q", "https://a.bad.org/y#f", "http://notbad.org", None, "no scheme", "x://É.org?a/b",
            "http://a.com/?u=http://b.org/", "http://bad.org/x/1://c/"]
    found = judged(spark, urls)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(len(urls))] == [
        ("bad.org", "/x/1", "bad.org/x/", "block"), ("a.bad.org", "/y", "org/", "allow"), ("notbad.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("É.org", "", None, "allow"), ("a.com", "/", None, "allow"),
        ("bad.org", "/x/1://c/", "bad.org/x/", "block")]


def test_distrust_flows_to_those_who_link_to_blocked_hosts(spark):
    urls = ["http://good.org/", "http://spam.com/", "http://farm.net/", "http://friend.net/", "http://alone.net/"]
    links = [(urls[2], urls[1])] * 3 + [(urls[0], urls[3]), (urls[3], urls[3]), (None, urls[0])]
    assert [judged(spark, urls, links)[i].verdict for i in range(5)] == ["allow", "block", "block", "allow", "allow"]


def test_more_distrust_than_trust_blocks(spark):
    urls = ["http://good.org/", "http://spam.com/", "http://torn.net/", "http://friend.net/"]
    links = [(urls[0], urls[2]), (urls[0], urls[3]), (urls[2], urls[1])]
    found = judged(spark, urls, links)[2]
    assert 0.6 < found.distrust < 0.7 and found.verdict == "block"


def test_distrust_lost_in_dead_ends_still_counts(spark):
    """Nobody links to most blocked hosts, so half of all distrust is lost there, but no trust is."""
    urls = ["http://good.org/", "http://spam.com/", "http://torn.net/", *(f"http://{i}.spam.com/" for i in range(3))]
    links = [(urls[0], urls[2]), (urls[2], urls[0]), (urls[2], urls[1]), (urls[0], urls[0])]
    found = judged(spark, urls, links)[2]
    ranks = {r.host: r for r in url_filter.host_ranks(
        spark.createDataFrame([("trust", "good.org", 1.0), *[("distrust", h, 0.25) for h in ("spam.com", "0.spam.com", "1.spam.com", "2.spam.com")]],
                              "kind string, host string, seed double"),
        spark.createDataFrame(links, "from_url string, to_url string")).collect()}
    trust, distrust = (ranks["torn.net"][k] / sum(r[k] for r in ranks.values()) for k in ("trust", "distrust"))
    assert found.distrust == pytest.approx(distrust / (trust + distrust), abs=1e-6)


def test_ranks_equal_a_plain_loop(spark):
    hosts = [f"h{i}.net" for i in range(12)]
    links = [(f"http://{hosts[i]}/", f"http://{hosts[(i * k + 1) % 12]}/") for i in range(12) for k in (2, 3, 5)]
    seeds = [("trust", hosts[0], 1.0), ("distrust", hosts[5], 0.5), ("distrust", hosts[6], 0.5)]
    found = url_filter.host_ranks(spark.createDataFrame(seeds, "kind string, host string, seed double"),
                                  spark.createDataFrame(links, "from_url string, to_url string")).collect()
    edges = defaultdict(lambda: defaultdict(int))
    for a, b in links:
        a, b = a[7:-1], b[7:-1]
        if a != b:
            edges["trust", a]["trust", b] += 1
            edges["distrust", b]["distrust", a] += 1
    start = {(k, h): s for k, h, s in seeds}
    ranks = dict(start)
    for _ in range(200):
        new = defaultdict(float, {k: 0.15 * s for k, s in start.items()})
        for k, r in ranks.items():
            for to, n in edges[k].items():
                new[to] += 0.85 * r * n / sum(edges[k].values())
        ranks = new
    for r in found:
        assert r.trust == pytest.approx(ranks.get(("trust", r.host), 0), abs=0.01)
        assert r.distrust == pytest.approx(ranks.get(("distrust", r.host), 0), abs=0.01)


def test_links_are_read_from_html(spark):
    html = """<a href="http://b.org/1">x</a> <A HREF=https://c.org> <a href="/own"> <a href='http://d.org/'>"""
    pages = spark.createDataFrame([("http://a.org", html), (None, None)], "url string, html string")
    assert sorted(r.to_url for r in url_filter.links_in(pages).collect()) == ["http://b.org/1", "http://d.org/", "https://c.org"]


def test_no_pages(spark):
    assert judged(spark, []) == {}
