"""Rules for pages and their aliases."""

import pytest
from pyspark.sql import functions as F

from qualivault.llm.urls import address_of, host_of, judge_pages, path_of

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def judged(spark, rules, rows, redirects=None):
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(rows)], "page_id long, url string, html string").withColumn("rule", F.lit("x"))
    return [(r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, rules, redirects).orderBy("page_id").collect()]


def test_longest_rule_wins(spark, rules):
    rows = ["http://WWW.Example.com/en/1?a#b", "https://m.example.com/en/", "http://example.com/en", "http://a.net/es/x", "http://anet/es/", "http://notexample.com/en/1",
            "no url", None, "http://example.com", "x://y://z/es/", "http://a.net?x=/es/", ""]
    assert judged(spark, rules, [(u, None) for u in rows]) == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("m.example.com", "/en/", "example.com/en/", "block"), ("example.com", "/en", "com/", "allow"),
        ("a.net", "/es/x", "net/es/", "block"), ("anet", "/es/", None, "allow"), ("notexample.com", "/en/1", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("example.com", "", None, "allow"), ("y:", "//z/es/", None, "allow"), ("a.net", "", None, "allow"), ("", "", None, "allow")]


def test_blocks_reach_aliases_unless_one_is_allowed(spark, rules):
    canonical = lambda url: f'<html><link href="{url}" rel="canonical"><p>'
    rows = [("http://a.org/1", canonical("http://b.net/es/1")), ("https://a.org/1#top", ""), ("http://c.org/1", '<meta http-equiv="refresh" content="0; url=http://a.org/1?utm_source=x">'),
            ("http://d.org/1", canonical("/2")), ("http://e.org/x", canonical("http://b.net/es/9")), ("http://f.org/", "")]
    redirects = spark.createDataFrame([("http://d.org/2", "http://b.net/es/2"), ("http://e.org/x", "http://www.example.com/en/9"), ("http://f.org/", None)], "source string, target string")
    assert [r[3] for r in judged(spark, rules, rows, redirects)] == ["block", "block", "block", "block", "allow", "allow"]


def test_parts_of_urls(spark):
    row = spark.createDataFrame([("HTTP://A.B:80/c?utm_source=x&q=1&ref=y#f",)], "u string").select(host_of(F.col("u")), path_of(F.col("u")), address_of(F.col("u"))).first()
    assert tuple(row) == ("a.b:80", "/c", "a.b:80/c?q=1")


def test_empty_tables(spark, rules):
    pages = spark.createDataFrame([("http://x.net/es/",)], "url string").selectExpr("1L page_id", "url", "'' html")
    assert judge_pages(pages.limit(0), rules).collect() == []
    assert judge_pages(pages, rules.limit(0)).first().verdict == "allow"
