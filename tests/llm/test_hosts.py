"""URL parts and rules against plain string code; reputation on hosts with known outcomes."""

from __future__ import annotations

import re

from seriesforge.llm import hosts

URLS = [
    None, "", "no scheme", "http://A.Example.ORG/es/1?x#y", "https://example.org/en/12", "https://example.org/en/2", "http://badexample.org/es/",
    "http://x.com/fr/1", "http://X.COM", "http://x.com?/fr/", "http://x.com/de/", "a://b://c/d", "http:///p", "http://u@h.ÉX.com:80/fr/é\nz#", "ftp://org/", "http://com/fr",
]


def plain(url: str | None) -> tuple[str, str, str | None]:
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")
    fits = [r for r in hosts.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.text)).text if fits else None


def test_parts_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    found = {r["page_id"]: r for r in hosts.judge(pages).collect()}
    for i, url in enumerate(URLS):
        assert tuple(found[i][c] for c in ("host", "path", "rule")) == plain(url), url
    verdict = {r.text: r.verdict for r in hosts.RULES}
    assert all(r["verdict"] == verdict[r["rule"]] for r in found.values() if r["rule"])
    assert all(r["verdict"] in ("allow", "block") for r in found.values())
    assert hosts.judge(pages.limit(0)).count() == 0


def test_reputation_shrinks_towards_the_domain(spark):
    outcomes = [(f"h{i}.bad.net", 1) for i in range(8) for _ in range(20)] + [(f"h{i}.good.net", 0) for i in range(8) for _ in range(20)]
    outcomes += [("one.good.net", 1), ("one.bad.net", 0)]
    labels = spark.createDataFrame(outcomes, "host string, bad int")
    urls = ["http://h1.bad.net/", "http://new.bad.net/", "http://one.bad.net/", "http://h1.good.net/", "http://one.good.net/", "http://new.good.net/", "http://else.net/", "http://else.xyz/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in hosts.judge(pages, (), labels).collect()}
    assert [verdicts[i] for i in range(8)] == ["block"] * 3 + ["allow"] * 5
