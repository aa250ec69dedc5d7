import re

from pyspark.sql import functions as F

from orderhouse.llm.url_filter import BloomCascade, judge_urls

ALLOW = ["com/", "www.example.com/en/", "open.org"]
BLOCK = ["example.com/en/", "net/es/", "bad.net/e"]


def plain_verdict(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = []
    for verdict, rules in (("allow", ALLOW), ("block", BLOCK)):
        for rule in rules:
            rule_host, slash, rest = rule.partition("/")
            if ("." + host).endswith("." + rule_host) and path.startswith(slash + rest):
                fits.append((len(rule), rule, verdict))
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_longest_rule_wins(spark):
    hosts = ["example.com", "www.EXAMPLE.com", "a.www.example.com", "notexample.com", "com", "b.bad.net", "x.net", "open.org", "net", ""]
    paths = ["", "/", "/en/1?q=://x", "/en", "/es/#top", "/extra", "?q", "/EN/"]
    urls = [f"http://{host}{path}" for host in hosts for path in paths] + [None, "", "example.com/en/", "://", "a\nb://com/"]
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls * 2)], "page_id long, url string, rule string")
    for row in judge_urls(pages, ALLOW, BLOCK).collect():
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == plain_verdict(row["url"]), row["url"]
    assert judge_urls(pages.where("false"), ALLOW, BLOCK).count() == 0
    assert judge_urls(pages, [], [], default="block").where("verdict = 'block'").count() == len(urls) * 2


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("hash(key) % 40 = 0")
    cascade = BloomCascade(listed, universe)
    assert len(cascade.levels) > 1
    found = universe.where(cascade.contains(F.col("key")))
    assert found.exceptAll(listed).count() == listed.exceptAll(found).count() == 0
