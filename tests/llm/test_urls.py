"""Judging web addresses against a plain reading of the rules."""

from __future__ import annotations

import numpy as np
import pytest

from crmlake.llm.queries import URL_RULES
from crmlake.llm.url_rules import DigestIndex, UrlRule, judge_urls

ADDRESSES = [
    "https://www.example.net/en/1?x=/de/", "http://EXAMPLE.net/de/2#top", "http://a.b.example.com/de/", "http://example.com/de",
    "https://notexample.com/de/1", "https://x.org/fr/", "https://x.org/FR/", "http://org/fr/a", "http://example.net?q=/en/", "ftp://h.NET/",
    "no scheme", "", None, "://", "http://É.net/a", "a://b://c.net/", "http://x.net/\nline", "http://" + "a." * 5000 + "net/" + "p" * 50_000,
]


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


@pytest.mark.parametrize("rules", [URL_RULES, (), (UrlRule("net", "", "block"), UrlRule("b.example.com", "/d", "allow"), UrlRule("example.com", "/de/", "block"))])
def test_every_address_gets_the_longest_rule(spark, rules):
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(ADDRESSES)], "page_id long, url string, Host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {k: plain(url, rules) for k, url in enumerate(ADDRESSES)}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, URL_RULES).collect() == []


def test_equal_digests_are_told_apart_by_their_texts():
    index = DigestIndex(np.frombuffer(DigestIndex.pack([UrlRule("a.net", "/", "block"), UrlRule("b.net", "/", "allow")]), np.uint8))
    wanted = index.match([("a.net", "/"), ("b.net", "/")])
    assert wanted == [("a.net/", "block"), ("b.net/", "allow")]
    index.digests = np.full(2, index.digests[0])  # as if both rules had one digest
    texts = [index.text(k).decode() for k in (0, 1)]
    hits = [x for x in index.match([("a.net", "/"), ("b.net", "/")]) if x]
    assert hits and all(text in texts for text, _ in hits) and all(x in wanted for x in hits)
