"""Block and allow lists against a plain reading of every address."""

import itertools
import re

from fleetwatch.llm import url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("org", "/fr/", "block"), ("a.org", "/whole.html", "block"), (None, "/", "block"), ("never.org", "/", "block")]
UNWANTED = [("spam.example.org", ""), ("x", "/y/")]


def plain(url):
    """Host, path, rule and verdict by comparing the address with every entry."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")

    def fits(entry):
        h, p = entry[0], entry[1]
        return h is not None and (host == h or host.endswith("." + h)) and (path == p if p and not p.endswith("/") else path.startswith(p))

    rules = sorted((r for r in RULES if fits(r)), key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]))
    if rules:
        return host, path, rules[-1][0] + rules[-1][1], rules[-1][2]
    return host, path, None, "block" if any(map(fits, UNWANTED)) else "allow"


def test_every_address_gets_the_verdict_of_its_longest_rule(spark):
    hosts = ["net", "a.NET", "example.net", "m.example.net", "xexample.net", "example.com", "www.example.com", "org", "a.org",
             "spam.example.org", "b.spam.example.org", "x", "", "net:80", "a.b.c.d.e.f.example.com", "example.net."]
    paths = ["", "/", "/en", "/en/", "/en/5", "/de/7?x=/en/", "/fr/a/b#c", "/whole.html", "/whole.html/a", "?a=/de/", "#/de/", "//en/", "/y/z"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "no address", "://", "a://b://net/", "http://example.com/" + "de/" * 3000, "HTTP://Example.Com/de/\n/x"] + urls[:5]
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    unwanted = spark.createDataFrame(UNWANTED, "host string, path string")
    want = [(i, *plain(u)) for i, u in enumerate(urls)]
    for most_words in (url_filter.FILTER_WORDS, 0):
        assert sorted(map(tuple, url_filter.judge(pages, rules, unwanted, most_words).collect())) == want


def test_a_long_list_needs_more_than_one_filter_and_stays_exact(spark):
    keys = spark.range(20_000).selectExpr("cast(id as string) as entry", "id % 3 = 0 as listed").repartition(4).cache()
    cascade = url_filter.Cascade(keys)
    assert len(cascade.levels) > 1
    found = cascade.attach(keys).select("listed", cascade.holds(keys["entry"]).alias("found"))
    assert found.where("listed != found").count() == 0


def test_empty_pages_and_lists(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    unwanted = spark.createDataFrame(UNWANTED, "host string, path string")
    assert url_filter.judge(pages.limit(0), rules, unwanted).count() == 0
    assert tuple(url_filter.judge(pages, rules.limit(0), unwanted.limit(0)).first()) == (1, "a.net", "/", None, "allow")


def test_unwanted_hosts(spark):
    pages = spark.createDataFrame([("http://Cheap-pills.example.com/a",), ("http://cheaper.org",), (None,)], "url string")
    assert [tuple(r) for r in url_filter.unwanted_hosts(pages).collect()] == [("cheap-pills.example.com", "")]
