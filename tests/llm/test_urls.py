"""Rules on made-up addresses against a comparison of every address with every rule."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tributary.llm.urls import judge_urls

RULES = "host string, path string, verdict string, url string"


def judged(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, verdict, rule = max(fits, default=(0, 0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("parts", ["8", "60"])
def test_nested_rules_and_a_very_common_address(spark, parts):
    rng = random.Random(1)
    host = lambda: ".".join(rng.choice(["a", "b", "-x", "org", "com", "A", "é"]) for _ in range(rng.randint(1, 4)))
    path = lambda: rng.choice(["", "/"]) + "/".join(rng.choice("ab") for _ in range(rng.randint(0, 4)))
    rules = [(host().lower(), path(), rng.choice(["allow", "block"])) for _ in range(300)]
    urls = [rng.choice(["http://", "", "x://y://"]) + host() + path() + rng.choice(["", "?a", "#/b"]) for _ in range(2000)]
    urls += ["http://a.b.com/a/b"] * 1500 + [None, "", "://", "http://?x/y", "http://A.com\n/a"]
    rows = [(i, u, "own") for i, u in enumerate(urls)] + [(None, urls[0], "own"), (0, urls[0], "own")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"),
                       spark.createDataFrame([(*r, "own") for r in rules] + [(None, "/", "block", "own")], RULES)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(map(tuple, found)) == Counter((i, *judged(u, rules)) for i, u, _ in rows)


def test_empty_tables(spark):
    rules = spark.createDataFrame([("com", "/", "block", "")], RULES)
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), "block").collect()] == [(1, "a.com", "/", None, "block")]
