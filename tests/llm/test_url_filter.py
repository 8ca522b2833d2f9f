"""URL rules and character models against plain versions of themselves."""

from __future__ import annotations

import math
import re
from collections import Counter

from llm.conftest import save_documents
from pyspark.sql import functions as F

from siteward.llm import url_filter

URLS = [
    None, "", "://", "no scheme example.com/en/", "http://", "HTTP://WWW.Example.COM/en/1", "http://www.example.com/en/",
    "http://a.example.com/en/x?y#z", "http://example.com/EN/x", "http://example.com", "http://example.com?/en/", "x://a.net/es/://b.com/",
    "http://notexample.com/en/x", "http://net/es/", "http://a.b.net/fr", "http://a.b.net/fr/#x", "http://com/", "http://é.com/é\n/x",
    "http://u:p@host.com:80/a b", "http://x.org/" + "long/" * 5000, "http://x.org/en/", "http://x.org/en/", "http://a.com.net/es/",
]


def plain_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    best = (None, None)
    for verdict, rule in url_filter.RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start) and len(rule) > len(best[0] or ""):
            best = (rule, verdict)
    return (host, path, *best)


def pages(spark, urls):
    """Pages with further columns whose names the filter uses itself."""
    rows = [(i, url, "h", "p", "r", 1, 2.0) for i, url in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id bigint, url string, host string, path string, rule string, row int, score double").repartition(3)


def test_rules(spark, tmp_path):
    got = {r.page_id: r for r in url_filter.judged_pages(spark, save_documents(pages(spark, URLS), tmp_path, "pages")).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain_verdict(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict or (verdict is None and got[i].verdict in ("allow", "block"))


def characters(url: str) -> list[str]:
    text = "^^^" + re.sub("[0-9]", "0", re.sub("[^a-z0-9./-]", "_", url.lower())) + "$"
    return [text[i : i + 4] for i in range(len(text) - 3)]


def plain_chance(seen: Counter, gram: str) -> float:
    """The chance of the last character after the others, worked out from all counts each time."""
    if not gram:
        return 1 / url_filter.SYMBOLS
    shorter = plain_chance(seen, gram[1:])
    after: Counter = Counter()
    for other, n in seen.items():
        if other[-len(gram) : -1] == gram[:-1]:
            after[other[-1]] += n
    return (after[gram[-1]] + len(after) * shorter) / (after.total() + len(after)) if after else shorter


def test_character_ratios(spark):
    allowed, blocked, open_ = ["http://a.com/x1", "http://ab.com/"], ["http://bad.net/99", "http://bad.net/99"], ["ftp://Bé"]
    rows = [(u, kind) for urls, kind in ((allowed, "allow"), (blocked, "block"), (open_, None)) for u in urls]
    got = url_filter.character_ratios(spark.createDataFrame(rows, "url string, example_of string")).collect()
    seen = [Counter(g for url in urls for g in characters(url)) for urls in (allowed, blocked)]
    assert {r.gram for r in got} == {g for url, _ in rows for g in characters(url)}
    for r in got:
        assert math.isclose(r.ratio, math.log(plain_chance(seen[0], r.gram) / plain_chance(seen[1], r.gram)), abs_tol=1e-9)


def test_limit(spark):
    def limit(allow, block):
        rows = [(x, "allow") for x in allow] + [(x, "block") for x in block]
        return url_filter.score_limit(spark.createDataFrame(rows, "score double, example_of string"))

    assert 0.2 < limit([0.5, 0.7, 0.9], [-1.0, 0.2]) < 0.5
    assert 0.4 < limit([0.1, 0.5, 0.6, 0.7], [0.0, 0.2, 0.4]) < 0.5
    assert limit([0.5], []) == limit([], [0.5]) == limit([], []) == -math.inf


def test_models_judge_urls_like_their_examples(spark):
    # Made-up hosts: blocked ones advertise, allowed ones don't.
    rules = [("allow", "good.test/"), ("block", "bad.test/")]
    urls = [f"http://{name}{i}.good.test/{name}" for i in range(60) for name in ("garden", "library")]
    urls += [f"http://{name}{i}.bad.test/{name}" for i in range(60) for name in ("casino", "jackpot")]
    unknown = ["http://library.other/garden", "http://casino.other/jackpot"]
    got = url_filter.judge_urls(pages(spark, urls + unknown), rules)
    assert [r.verdict for r in got.where(F.col("rule").isNull()).orderBy("page_id").collect()] == ["allow", "block"]


def test_repeated_rows_and_empty_tables(spark):
    twice = pages(spark, URLS[:6])
    got = url_filter.judge_urls(twice.unionAll(twice)).groupBy("page_id").count().collect()
    assert sorted((r.page_id, r["count"]) for r in got) == [(i, 2) for i in range(6)]
    assert url_filter.judge_urls(pages(spark, URLS).limit(0)).collect() == []
