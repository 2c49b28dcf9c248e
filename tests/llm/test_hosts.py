"""URL rules and host reputation."""

import random
from collections import defaultdict

import pytest

from busgrid.llm import hosts

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def plain(url):
    """Host and path by plain string search."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), path


def rule_of(host, path):
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return max(fits, key=len, default=None)


def check(pages):
    urls = {r.page_id: r.url for r in pages.select("page_id", "url").collect()}
    got = hosts.judge_pages(pages, RULES).collect()
    assert len(got) == pages.count()
    for r in got:
        assert (r.host, r.path) == plain(urls[r.page_id])
        assert r.rule == rule_of(r.host, r.path)
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_stored_pages(table):
    check(table("pages"))
    check(table("pages", "sf0.1"))


def test_odd_urls(spark):
    urls = [None, "", "no scheme/x", "http://", "http://ORG/", "http://borg/", "https://É.Example.ORG/es/1?x#y", "http://example.org/es", "http://a.com/de/#x",
            "x://y://z/1", "http://a.org?x/y", "http://a.org\n/b\nc?d", "http://example.org/en/12"]
    rows = [(i, u, "h") for i, u in enumerate(urls)]
    pages = spark.createDataFrame([*rows, *rows], "page_id long, url string, host string")
    check(pages)
    assert hosts.judge_pages(pages.limit(0), RULES).count() == 0


def test_reputation_shrinks_towards_the_domain(spark):
    rows = [("a.bad.net", 1)] * 30 + [("b.bad.net", 1)] * 25 + [("new.bad.net", None)] + [("x.good.net", 0)] * 40 + [("new.good.net", None), ("y.good.net", 1)] + [("z.good.net", 0)] * 20
    rows += [("m.co.uk", 0), ("n.co.uk", 0), ("lonely", None)]
    got = {r.host: r for r in hosts.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got["a.bad.net"].risk > got["new.bad.net"].risk > got["lonely"].risk > got["new.good.net"].risk > got["x.good.net"].risk
    assert got["a.bad.net"].low > 0.5 > got["new.good.net"].low and got["y.good.net"].low < 0.5
    assert all(r.low <= r.risk <= 1 for r in got.values())


def plain_weight(groups):
    """Prior weight from (parent, known, bad): variance between groups of a parent beyond chance, as a share of the most there can be."""
    apart = most = 0.0
    families = defaultdict(list)
    for parent, known, bad in groups:
        if known:
            families[parent].append((known, bad))
    for own in families.values():
        n = sum(k for k, _ in own)
        share = sum(b for _, b in own) / n
        chance = share * (1 - share)
        apart += sum(k * (b / k - share) ** 2 for k, b in own) - chance * (len(own) - 1)
        most += chance * (n - sum(k * k for k, _ in own) / n - (len(own) - 1))
    return min(max(1 / max(apart / most, 1e-4) - 1, 0.5), 1000.0) if most > 0 else 10.0


def test_risk_equals_a_plain_version(spark):
    draw, seen = random.Random(4), []
    for suffix in ("net", "info"):
        for domain in range(6):
            risk = draw.random()
            for host in range(5):
                seen += [(f"h{host}.d{domain}.{suffix}", f"d{domain}.{suffix}", suffix, int(draw.random() < risk)) for _ in range(draw.randrange(1, 30))]
    sums = [defaultdict(lambda: [0, 0]) for _ in range(3)]
    for *names, bad in seen:
        for level, name in zip(sums, names, strict=True):
            level[name][0] += 1
            level[name][1] += bad
    by_host, by_domain, by_suffix = sums
    parent = lambda name: name.split(".", 1)[1]
    weights = [plain_weight([(up(name), *s) for name, s in level.items()]) for level, up in ((by_host, parent), (by_domain, parent), (by_suffix, lambda _: None))]
    prior = sum(bad for *_, bad in seen) / len(seen)
    want = {}
    for host in by_host:
        risk = prior
        for level, name, weight in ((by_suffix, parent(parent(host)), weights[2]), (by_domain, parent(host), weights[1]), (by_host, host, weights[0])):
            risk = (level[name][1] + risk * weight) / (level[name][0] + weight)
        want[host] = risk
    got = {r.host: r.risk for r in hosts.host_reputation(spark.createDataFrame([(h, bad) for h, *_, bad in seen], "host string, bad int")).collect()}
    assert got == pytest.approx(want)
