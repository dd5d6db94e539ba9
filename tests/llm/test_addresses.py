"""Address rules against plain Python: rules, links between pages, odd rows."""

from __future__ import annotations

import html
import os
import random
import re
from urllib.parse import urljoin, urlsplit

from topicsift.llm import addresses


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    after = re.split("[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    name, slash, rest = after.partition("/")
    return re.sub("[A-Z]", lambda c: c[0].lower(), name), slash + rest


def ruling(name, path, rules):
    fits = []
    for rule, verdict in rules:
        rule_host, _, rule_path = rule.partition("/")
        if name and f".{name}".endswith(f".{rule_host}") and path.startswith(f"/{rule_path}"):
            fits.append((len(rule), verdict == "allow", rule, verdict))
    return max(fits)[2:] if fits else (None, None)


def test_registered_rules_on_all_pages(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect()
    expected = sorted((p["page_id"], *parts(p["url"]), *ruling(*parts(p["url"]), addresses.RULES)) for p in pages)
    found = addresses.judged_pages(spark, tables).collect()
    assert sorted((r["page_id"], r["host"], r["path"]) for r in found) == [e[:3] for e in expected]
    ruled = {e[0]: e[3:] for e in expected}
    for r in found:
        rule, verdict = ruled[r["page_id"]]
        assert r["rule"] == rule and (verdict is None or r["verdict"] == verdict)


def test_aliases_are_followed_like_in_plain_python(spark):
    # Pages made up for the test: links written in many ways between a few addresses.
    rng = random.Random(5)
    names = ["a.test", "b.test", "sub.c.test"]
    addresses_ = [f"http://{n}{p}" for n in names for p in ("/", "/x/y", "/x/z/", "/x/z/k?a=1&b=2", "/bad/1", "/good/1")]
    rules = [("b.test/bad", "block"), ("c.test/good", "allow"), ("a.test/x/z/k", "block")]
    forms = ["../y", "../../bad/1", "./", "?a=1&amp;b=2", "k?a=1&#38;b=2", "k?a=1&#x26;b=2", "/good/1", "//b.test/bad/1", "#top"]
    for _ in range(4):
        pages = []
        for i, url in enumerate(addresses_):
            links = [rng.choice([*forms, html.escape(rng.choice(addresses_))]) for _ in range(rng.choice([0, 0, 0, 1, 2]))]
            tags = ['<link rel="canonical" href="{}">', "<META http-equiv=refresh content='0; url={}'>"]
            pages.append((i, url, " ".join(rng.choice(tags).format(link) for link in links)))
        group = {}

        def find(x):
            while group.setdefault(x, x) != x:
                x = group[x]
            return x

        for _, url, text in pages:
            for link in re.findall(r"(?:href=\"|url=)([^\"']+)", text):
                group[find(urljoin(url, html.unescape(link)).split("#")[0])] = find(url)
        verdicts = {}
        for url in list(group):
            verdicts.setdefault(find(url), set()).add(ruling(urlsplit(url).netloc, urlsplit(url).path, rules)[1])
        frame = spark.createDataFrame(pages, "page_id long, url string, html string")
        listed = spark.createDataFrame(rules, "rule string, verdict string")
        found = addresses.judge_addresses(frame, listed, addresses.page_links(frame))
        for row in found.collect():
            url = addresses_[row["page_id"]]
            own, others = ruling(*parts(url), rules)[1], verdicts.get(find(url), set())
            assert row["verdict"] == (own or ("allow" if "allow" in others else "block" if "block" in others else "allow"))


def test_odd_rows(spark):
    far = "http://long.test/" + "d/" * 50_000
    blocked = '<link href="http://bad.test/" rel=canonical>'
    rows = [(1, None, blocked), (2, "no address", blocked), (3, "http://x.test", None), (3, "http://x.test", None)]
    rows += [(4, far, blocked), (None, "http://bad.test/1", ""), (5, "HTTP://OK.test/%?q#f", "<link rel=canonical href='&#1114112;&#0;'>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS host", "1 AS spread")
    rules = spark.createDataFrame([("bad.test/", "block")], "rule string, verdict string")
    found = addresses.judge_addresses(pages, rules, addresses.page_links(pages)).collect()
    assert len(found) == len(rows)
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "allow", 2: "allow", 3: "allow", 4: "block", None: "block", 5: "allow"}
    none = pages.limit(0)
    assert addresses.judge_addresses(none, rules, addresses.page_links(none)).count() == 0
