import random

import pytest

from riskloom.llm.host_trust import host_links, host_ranks, judge_urls


def plain_ranks(edges, start, steps, damping=0.85):
    nodes = {n for e in edges for n in e[:2]} | set(start)
    total, rank = sum(start.values()), None
    start = {n: start.get(n, 0) / total for n in nodes}
    out = {n: sum(e[2] for e in edges if e[0] == n) for n in nodes}
    rank = dict(start)
    for _ in range(steps):
        rank = {n: (1 - damping) * start[n] + damping * sum(rank[a] * w / out[a] for a, b, w in edges if b == n)
                for n in nodes}
    return rank


def test_ranks_are_those_of_power_iteration(spark):
    rng = random.Random(4)
    edges = [(a, b, rng.randint(1, 9)) for a in "abcdefgh" for b in "abcdefgh" if a != b and rng.random() < 0.3]
    seeds = [("a", 3, 0), ("b", 1, 1), ("h", 0, 5), ("alone", 0, 1)]
    got = {r.host: r for r in host_ranks(spark.createDataFrame(edges, "source string, target string, links long"),
                                         spark.createDataFrame(seeds, "host string, allowed long, blocked long"),
                                         iterations=7).collect()}
    trust = plain_ranks(edges, {h: a for h, a, _ in seeds}, 7)
    distrust = plain_ranks([(b, a, w) for a, b, w in edges], {h: b for h, _, b in seeds}, 7)
    assert {h: r.trust for h, r in got.items()} == pytest.approx(trust)
    assert {h: r.distrust for h, r in got.items()} == pytest.approx(distrust)


def test_rules_and_links(spark):
    link = lambda *hosts: "".join(f'<a class=x href="http://{h}/p">' for h in hosts)
    rows = [(1, "https://A.Org/x?q", link("good.net"), "v"), (2, "http://example.org/es/1", None, "v"),
            (3, "http://sub.example.org/en/12#f", link("bad.com", "bad.com"), "v"), (4, "http://good.net/", "", "v"),
            (5, "http://bad.com/de/1", link("worse.com"), "v"), (6, "http://fan.net/a", link("bad.com"), "v"),
            (7, None, None, None), (8, "/relative", link("a.org"), "v"), (9, "http://a.org", None, "v"),
            (9, "http://a.org", None, "v"), (10, "x://notorg/", None, "v")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        pages, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]).collect())
    assert got == [
        (1, "a.org", "/x", "org/", "allow"), (2, "example.org", "/es/1", "example.org/es/", "block"),
        (3, "sub.example.org", "/en/12", "example.org/en/1", "block"), (4, "good.net", "/", None, "allow"),
        (5, "bad.com", "/de/1", "com/de/", "block"), (6, "fan.net", "/a", None, "block"),
        (7, "", "", None, "allow"), (8, "", "", None, "allow"), (9, "a.org", "", None, "allow"),
        (9, "a.org", "", None, "allow"), (10, "notorg", "/", None, "allow")]
    assert ("sub.example.org", "bad.com", 2) in {tuple(r) for r in host_links(pages).collect()}
    assert judge_urls(pages.limit(0), ["org/"], []).collect() == []


def test_links_without_a_scheme_reach_their_host(spark):
    html = '<a href="//B.net/x?to=http://c.net/"><a href="https://b.net/"><a href="/own//path"><a href="//a.org/">'
    pages = spark.createDataFrame([(1, "https://a.org/", html)], "page_id long, url string, html string")
    assert [tuple(r) for r in host_links(pages).collect()] == [("a.org", "b.net", 2)]
