"""Url rules against a plain reading of them, and the character models on made-up urls."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from streamtally.llm import url_filter
from streamtally.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "org"), Rule("block", "bad.org", "/x/"), Rule("block", "bad.org", "/x/y"), Rule("allow", "bad.org", "/x/yes"), Rule("block", "com", "/de/")]


def read(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_rules_and_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.B.ORG/X?q=1", "http://bad.org/x/", "http://sub.BAD.org/x/yes/1#t", "http://bad.org/x/yep", "http://notbad.org/x/"]
    urls += ["http://worse-bad.org/x/y", "http://org", "http://a.org?x/", "http://x.com/de/1://y", "x" * 50_000 + "://ü.com/de/", "http://x.com/DE/", "ftp://İ.Org/\n/a", "http://x.com:80/de/"]
    pages = spark.createDataFrame([(i, u, "mine", 7) for i, u in enumerate(urls + urls)], "page_id long, url string, host string, score int").repartition(3)
    rows = judge_urls(pages, RULES, keep=["page_id"]).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        host, path, rule, verdict = read(urls[r["page_id"] % len(urls)])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert judge_urls(pages.where("false"), RULES, keep=["page_id"]).count() == 0


def made_up_urls(seed, n):
    """Urls of random words; those of one kind end in numbers, those of the other in words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    return [(f"{word()}.net", f"/{word()}/" + (word() if i % 2 else str(rng.randrange(10**5))), i % 2 == 1) for i in range(n)]


def test_models_part_unseen_urls_without_python_on_executors(spark):
    schema = "host string, path string, allowed boolean"
    model = url_filter.learn_urls(spark.createDataFrame(made_up_urls(1, 600), schema))
    unseen = spark.createDataFrame(made_up_urls(2, 300), schema)
    right = unseen.select(((model.score() >= model.threshold) == F.col("allowed")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97
    assert "Python" not in right._jdf.queryExecution().executedPlan().toString()


def test_probabilities_are_those_of_mixed_counts(spark):
    """One character's probability, worked out by the formula from a few counts."""
    s = url_filter.SYMBOLS
    gram = lambda text: sum((url_filter.ALPHABET.index(c) + 1) * s ** (2 - i) for i, c in enumerate(text))
    counts = Counter({gram("abc"): 3, gram("abd"): 1, gram("xbc"): 2})
    logs = url_filter._smoothed(counts)
    none = (5 + 2 / s) / 8  # c after nothing: 5 of 6, two kinds
    one = (5 + 2 * none) / 8
    two = (3 + 2 * one) / 6
    assert math.isclose(math.exp(logs[gram("abc")]), two)
    for context in ("ab", "xb", "qq", "ba"):
        at = gram(context + "a") - 1
        assert math.isclose(sum(math.exp(x) for x in logs[at : at + s]), 1)


def test_one_kind_of_examples_only(spark):
    model = url_filter.learn_urls(spark.createDataFrame([("a.b", "/c", True)], "host string, path string, allowed boolean"))
    assert set(model.differences) == {0.0} and model.threshold == 0
