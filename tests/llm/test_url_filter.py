"""Url rules against a plain reading of them, on urls that the tests build."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from burdenkit.llm.url_filter import HOST_END, PAGE_RULES, Rule, RuleAutomaton, judge_urls, page_verdicts


def plain_parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def plain_glob(text: str, host: bool) -> str:
    inner = "[^/?]"
    return "".join(inner + "*" if p == "*" or (host and p[0] == "*") else "(?s:.*)" if p[0] == "*" else
                   inner if p == "?" else re.escape(p) for p in re.findall(r"\*+|.", text, re.DOTALL))


def plain_verdict(rules: list[str], host: str, path: str) -> tuple[str | None, str]:
    best = (None, "allow")
    for rule in map(Rule.parse, rules):
        fits = re.fullmatch("(?:.*[.])?" + plain_glob(rule.host, True), host, re.DOTALL) and re.match(plain_glob(rule.path, False), path)
        if fits and (best[0] is None or len(rule.target) > len(best[0])):
            best = (rule.target, rule.verdict)
    return best


URLS = ["https://www.Example.COM/en/a?x=1", "http://example.com/en/", "http://m.example.com/en/b#c", "http://example.com/de/",
        "http://notexample.com/en/", "http://example.com", "ftp://net/es/", "http://a.net/fr/../es/", "http://a.net/fr", "http://.net/fr/",
        "http://evil.org/x.net/es/", "http://a.net?/es/", "://com/", "no scheme.com/", "", None, "http://com", "x://y://net/es/",
        "http://b\u00fccher.example.com/en/\u6f22", "http://a.org/" + "net/es/" * 20_000, "HTTP://WWW.EXAMPLE.COM/EN/", "http://\u0130.net/es/"]


def test_page_rules(spark):
    rows = [(i, url, "clash", i) for i, url in enumerate([*URLS, URLS[0]])] + [(None, "http://a.net/es/", None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, Host string, rank bigint")
    judged = judge_urls(pages, PAGE_RULES)
    assert judged.columns == ["page_id", "url", "rank", "host", "path", "rule", "verdict"]
    got = {r["page_id"]: tuple(r)[3:] for r in judged.collect()}
    assert len(got) == len(rows)
    for page_id, url, *_ in rows:
        host, path = plain_parts(url)
        assert got[page_id] == (host, path, *plain_verdict(PAGE_RULES, host, path)), url
    assert got[0][2:] == ("www.example.com/en/", "allow") and got[1][2:] == ("example.com/en/", "block")
    assert judge_urls(pages.limit(0), PAGE_RULES).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, [], "block").collect()} == {"block"}


def test_wildcards_over_many_words():
    rng = random.Random(5)
    hosts = ["com", "a.com", "*.com", "a?c.net", "b*", "*a*.b", "?", "a**.com", "\u00fc?.de"]
    paths = ["", "/", "/a*/b", "/**/x", "/a?c", "/*", "/\u00e9?/", "/a**b**c"]
    rules = [f"{rng.choice(['allow', 'block'])} {h}{p}" for h in hosts for p in paths]
    automaton = RuleAutomaton([Rule.parse(r) for r in rules])
    assert automaton.words > 5
    texts = [("".join(rng.choice("abc.\u00fc") for _ in range(rng.randrange(5))) + rng.choice(["", ".com", ".net", ".b", ".de"]),
              rng.choice(["", "/"]) and "/" + "".join(rng.choice("abcx/\u00e9\n") for _ in range(rng.randrange(9)))) for _ in range(3000)]
    won = automaton.winners(pa.array([f".{h}{HOST_END}{p}" for h, p in texts]))
    for (host, path), number in zip(texts, won):
        expected = plain_verdict(rules, host, path)[0]
        got = automaton.rules[number].target if number >= 0 else None
        assert got == expected, (host, path)


def test_rules_are_checked():
    assert Rule.parse(" block  Example.com/En/ ") == Rule("block", "example.com", "/En/")
    for line in ("deny a.com/", "allow", "block /path"):
        with pytest.raises(ValueError):
            Rule.parse(line)


def test_pages_of_the_tables(spark, odd):
    got = page_verdicts(spark, odd).collect()
    assert got and got[0].__fields__ == ["page_id", "host", "path", "rule", "verdict"]
    assert all((r["rule"], r["verdict"]) == plain_verdict(PAGE_RULES, r["host"], r["path"]) for r in got)
