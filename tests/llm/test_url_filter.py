"""Verdicts on web addresses: rules against a plain version, trees by held-out accuracy."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tidepool.llm import jobs, url_filter
from tidepool.sources.tables import read_table


def plain_rule(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda found: found[0].lower(), host)
    fitting = [(len(rule), rule, verdict) for rule, verdict in url_filter.RULES
               if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
    return (host, path, *(max(fitting)[1:] if fitting else (None, None)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_on_all_pages(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    urls = {row.page_id: row.url for row in read_table(spark, source, "pages").select("page_id", "url").collect()}
    found = jobs.url_verdicts(spark, source).collect()
    assert sorted(row.page_id for row in found) == sorted(urls)
    for row in found:
        host, path, rule, verdict = plain_rule(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.by_model == (rule is None) and row.verdict == (verdict or row.verdict) and row.verdict in ("allow", "block")


def test_odd_addresses(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x", "https://example.com/en/", "a://b://c.net/es/", "x://net/es/?q",
            "x://net/es", "x://com", "x://com?/", "x://ÄÖ.com/\n/é", "x://badexample.com/en/1", "x://sub.example.com/en/1#/", "y://" + "a" * 50_000 + ".org/"]
    pages = spark.createDataFrame([(one, url, "mine") for one, url in enumerate(urls + urls)], "page_id long, url string, host string")
    for row in url_filter.judge_urls(pages).collect():
        host, path, rule, verdict = plain_rule((urls + urls)[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule) and (verdict is None or row.verdict == verdict)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {row.verdict for row in url_filter.judge_urls(pages.where("page_id < 3")).collect()} == {"allow"}


def test_trees_tell_held_out_addresses(spark, data_dir):
    """Addresses with a query are made the blocked ones, on hosts that look alike; one host has no rule."""
    pages = read_table(spark, f"{data_dir}/sf0.1", "pages").select("page_id", "url")
    query = F.col("url").contains("?")
    known = pages.withColumn("url", F.concat(F.lit("x://"), F.when(query, "ab").otherwise("ba"), F.lit(".test/"), "url"))
    other = pages.withColumn("url", F.concat(F.lit("x://cd.test/"), "url")).withColumn("page_id", -F.col("page_id") - 1)
    found = url_filter.judge_urls(known.union(other), [("ab.test/", "block"), ("ba.test/", "allow")])
    truth = other.select("page_id", F.when(query, "block").otherwise("allow").alias("truth"))
    assert found.join(truth, "page_id").where("by_model").agg(F.avg((F.col("verdict") == F.col("truth")).cast("int"))).first()[0] > 0.9
