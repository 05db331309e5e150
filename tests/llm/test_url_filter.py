"""URL verdicts against plain Python, on made-up addresses."""

from __future__ import annotations

from pyspark.sql import functions as F

from repolens.llm import url_filter
from repolens.llm.url_filter import Rule, canonical, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/es/"), Rule("allow", "a.org", "/es/ok"), Rule("block", "b.com", "")]


def test_canonical_forms(spark):
    same = [
        "http://www.Site.example/a/b/", "https://site.example:443/a/b#top", "//x://www.site.example/a/b?utm_source=f",
        "http://site.example/a/b/index.html?ref=x&",
    ]
    other = {
        "http://site.example/a/B": "site.example/a/B",
        "http://site.example/a/b?z=1&a=2&utm_id=3&reference=4": "site.example/a/b?a=2&reference=4&z=1",
        "http://site.example": "site.example",
        "http://site.example/?": "site.example",
        "ftp://site.example:8080/x\ny": "site.example:8080/x\ny",
        "": None,
        "site.example/a/b": None,
        None: None,
    }
    expected = dict.fromkeys(same, "site.example/a/b") | other
    table = spark.createDataFrame([(url,) for url in expected], "url string")
    found = {r["url"]: r["form"] for r in table.withColumn("form", canonical(F.col("url"))).collect()}
    assert found == expected


def test_longest_rule_wins_and_the_list_decides_the_rest(spark, monkeypatch):
    listed = [f"http://www.c.net/{i}/?ref=list" for i in range(0, 3000, 3)] + ["http://x.org/1", None, "no address"]
    pages = [(i, f"https://c.net/{i}#x") for i in range(3000)]
    pages += [(1, "https://c.net/3"), (None, "https://c.net/3")] + [(5000, "http://c.net/6")] * 50
    odd = {
        6000: ("http://X.ORG/1", "x.org", "/1", "org/", "allow"),
        6001: ("http://www.a.org/es/1?q", "www.a.org", "/es/1", "a.org/es/", "block"),
        6002: ("http://a.org/es/okay", "a.org", "/es/okay", "a.org/es/ok", "allow"),
        6003: ("http://ba.org/es/1", "ba.org", "/es/1", "org/", "allow"),
        6004: ("http://a.org", "a.org", "", None, "allow"),
        6005: ("x://b.com?/", "b.com", "", "b.com", "block"),
        6006: (None, "", "", None, "allow"),
        6007: ("no address", "", "", None, "allow"),
        6008: ("http:///p", "", "/p", None, "allow"),
    }
    pages += [(page_id, row[0]) for page_id, row in odd.items()]
    table = spark.createDataFrame([(*p, "x", 0) for p in pages], "page_id long, url string, host string, block int")
    urls = spark.createDataFrame([(url, 1) for url in listed], "url string, listed int")
    for most in (url_filter.MOST_BLOCKS, 1):
        # With a single block nearly every URL passes the filter; the exact join still decides.
        monkeypatch.setattr(url_filter, "MOST_BLOCKS", most)
        rows = judge_urls(table, RULES, urls).collect()
        assert len(rows) == len(pages)
        for row in rows:
            if row["page_id"] in odd:
                assert tuple(row)[1:] == odd[row["page_id"]]
            else:
                number = int(row["path"][1:])
                assert (row["host"], row["rule"], row["verdict"]) == ("c.net", None, "allow" if number % 3 else "block")


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert [r["verdict"] for r in judge_urls(pages, [], pages.limit(0)).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), RULES, pages).count() == 0
