import re

import numpy as np
import pytest

from ordermart.llm.url_filters import BloomFilter, FilterCascade, judge_urls

BLOCKED, ALLOWED = ["net/", "example.com/de/", "bad.org/"], ["example.net/en/", "org/fr/"]


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.DOTALL).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for rule in BLOCKED + ALLOWED:
        name, start = rule[: rule.index("/")], rule[rule.index("/") :]
        if (host == name or host.endswith("." + name)) and path.startswith(start) and len(rule) > len(best or ""):
            best = rule
    return host, path, best, "block" if best in BLOCKED else "allow"


def test_rules_equal_plain_matching(spark):
    hosts = ["a.example.net", "example.net", "badexample.net", "EXAMPLE.com", "x.y.example.com", "fr.org", "bad.org", "not-bad.org", "net", "", "É.net", "a.net:80"]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/en/1", "/en", "/de/?a=/fr/", "/fr/#x", "?/en/", "/DE/")]
    urls += [None, "", "no scheme/en/", "a://b://c.net/", "x://", *urls[:3]]
    pages = spark.createDataFrame([(n, url, "clash") for n, url in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, BLOCKED, ALLOWED).collect()}
    assert got == {n: plain_verdict(url) for n, url in enumerate(urls)}
    assert judge_urls(pages.limit(0), BLOCKED, ALLOWED).count() == 0
    assert {r.verdict for r in judge_urls(pages, [], []).collect()} == {"allow"}


def test_cascades_are_exact():
    keys = np.random.default_rng(8).integers(-(2**63), 2**63, 50_000)
    listed, rest = keys[:2000], keys[2000:]
    first = BloomFilter(listed, 0.05, 0)
    accidents = rest[first.passes(rest)]
    cascade = FilterCascade(first, listed, accidents)
    assert len(accidents) > 1000 and len(cascade.levels) > 3
    assert cascade.contains(listed).all() and not cascade.contains(rest).any()


def test_rules_need_one_verdict(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    with pytest.raises(ValueError, match="net/"):
        judge_urls(pages, ["net/"], ["net/"])
