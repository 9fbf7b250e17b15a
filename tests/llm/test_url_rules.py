"""Url verdicts against a plain loop over all rules."""

import random

import numpy as np

from bazaar.llm import url_rules
from bazaar.llm.url_rules import RULE_SCHEMA, candidates, digests, judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("Example.org", "", "block"), ("example.org", "/ok/é", "allow")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
        host, slash, path = rest[:end].partition("/")
        host, path = host.lower(), slash + path
    fits = [(len(h + p), h.lower() + p, v) for h, p, v in RULES
            if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p) and host]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_equals_plain_loop(spark):
    rng = random.Random(8)
    hosts = ["com", "example.com", "www.example.com", "WWW.Example.com", "notexample.com", "a.net", "net", "example.org",
             "x.example.org", "", "example.com:80", ".com", "a..com"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{host}{path}{rng.choice(['', '?a=/en/', '#x://y/'])}"
            for host in hosts for path in ["", "/", "/en", "/en/", "/en/1", "/es/2", "/ok/é", "/ok/e", "//en/"]]
    urls += [None, "", "no scheme", "example.com/en/", "a://b://com/", "http://com/" + "x" * 50_000]
    pages = spark.createDataFrame([(n, url, "clash") for n, url in enumerate(urls)], "page_id long, url string, host string")
    found = judge_urls(pages, spark.createDataFrame(RULES, RULE_SCHEMA)).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {
        n: plain_verdict(url) for n, url in enumerate(urls)}


def test_many_files_and_no_rules(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "FILE_RULES", 2)
    pages = spark.createDataFrame([("http://www.example.com/en/1",), ("http://a.net/es/",), ("http://a.b/",)], "url string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], RULE_SCHEMA)
    assert [r.verdict for r in judge_urls(pages, rules).collect()] == ["allow", "block", "allow"]
    assert [r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()] == ["block"] * 3
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_equal_digests_are_told_apart_by_their_strings():
    stored = url_rules.RuleFile.__new__(url_rules.RuleFile)
    stored.keys, stored.ends = np.array([7, 7, 9], np.uint64), np.array([2, 5, 6])
    stored.text = np.frombuffer(b"aabbbc", np.uint8)
    keys = np.array([7, 7, 7, 9, 10], np.uint64)
    assert stored.find([b"bbb", b"aa", b"zz", b"c", b"c"], keys).tolist() == [1, 0, -1, 2, -1]
    assert digests([]).tolist() == []
    assert candidates("a.com", "/x", [0, 1, 5]) == [(b"a.com", 5), (b"a.com/", 5), (b"com", 3), (b"com/", 3)]
