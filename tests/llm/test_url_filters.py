"""Address rules, and decisions carried over redirects and canonical links."""

from __future__ import annotations

import random
import time

from tillroll.llm.url_filters import judge_pages

SCHEMA = "page_id long, url string, html string"


def judged(spark, rows, **more):
    return {r.page_id: tuple(r)[1:] for r in judge_pages(spark.createDataFrame(rows, SCHEMA), **more).collect()}


def test_rules_fit_hosts_subdomains_and_paths(spark):
    got = judged(spark, [
        (1, "http://a.Example.ORG/es/1?x", None), (2, "http://example.org/es", None), (3, "x://example.org/en/17", None),
        (4, "https://badexample.org/es/1", ""), (5, "https://a.com/de/1", ""), (6, "https://a.com/fr/1", ""),
        (7, "https://a.net", ""), (8, None, None), (9, "no scheme", ""), (10, "https://a.com?de/", ""),
        (11, "http://a.com/x?u=://b.com/de/", ""),
    ])
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/es", "org/", "allow"),
        3: ("example.org", "/en/17", "example.org/en/1", "block"), 4: ("badexample.org", "/es/1", "org/", "allow"),
        5: ("a.com", "/de/1", "com/de/", "block"), 6: ("a.com", "/fr/1", "com/fr/", "allow"),
        7: ("a.net", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("a.com", "", None, "allow"), 11: ("a.com", "/x", None, "allow"),
    }


def test_blocks_reach_aliases_and_allow_wins(spark):
    page = '<link rel="canonical" href="{}">'
    got = judged(spark, [
        (1, "http://a.net/1", page.format("https://a.net/2")), (2, "https://a.net/2", page.format("http://b.com/de/9")),
        (3, "http://b.com/de/9", ""), (4, "http://c.net/1", '<meta http-equiv="refresh" content="0; url=http://c.net/2">'),
        (5, "http://c.net/2", page.format("http://d.com/de/1")), (6, "http://d.com/de/1", page.format("http://e.org/1")),
        (7, "http://e.org/1", ""), (8, "http://f.net/", ""), (9, "http://g.com/de", ""), (10, "http://g.com/de/", ""),
    ], redirects=spark.createDataFrame([("http://f.net", "http://b.com/de/9")], "a string, b string"))
    verdicts = {k: v[-1] for k, v in got.items()}
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow",
                        8: "block", 9: "block", 10: "block"}


def test_relative_targets_are_resolved(spark):
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    targets = ["/de/x", "//b.com/de/x", "../de/x", "./../../de/./x", "?de", "#de", "mailto:x@b.com", "/de/x?u=http://c.net/"]
    rows = [(i, f"http://a{i}.net/p/q?r", (refresh if i % 2 else link).format(t)) for i, t in enumerate(targets)]
    rows += [(8, "no host", link.format("/de/x")), (9, "http://a9.net", link.format("de/x"))]
    aliases = [(10 + i, f"http://a{i}.net/de/x", "") for i in (0, 2, 3, 9)] + [
        (11, "http://b.com/de/x", ""), (14, "http://a4.net/p/q?de", ""), (17, "http://a7.net/de/x?u=http://c.net/", ""),
    ]
    rules = [("block", f"a{i}.net", "/de/") for i in range(10)] + [("block", "b.com", "/de/")]
    got = judged(spark, rows + aliases, rules=rules)
    assert {k for k, v in got.items() if k < 10 and v[-1] == "block"} == {0, 1, 2, 3, 7, 9}


def test_random_sites_match_a_plain_search(spark):
    """Hosts, paths, rules and links at random, with repeated pages, against a walk from page to page."""
    draw = random.Random(5)
    hosts, paths = ["a.com", "x.a.com", "b.org", "c.net", "www2.c.net"], ["/", "/p/1", "/p/2", "/q/1", "/q/r/1"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths]
    rules = [("allow", "a.com", "/p/"), ("block", "com", "/"), ("block", "c.net", "/q/"), ("allow", "b.org", "/q/r"), ("block", "b.org", "/q")]
    target = {u: draw.choice(urls) for u in draw.sample(urls, 12)}
    rows = [(i, u, f'<link href="{target[u]}" rel=canonical>' if u in target else None) for i, u in enumerate(urls + urls[:5])]

    def own(url):
        host, path = url[7:].split("/", 1)
        fits = [(len(h + p), v == "allow") for v, h, p in rules if f".{host}".endswith(f".{h}") and f"/{path}".startswith(p)]
        return max(fits)[1] if fits else None

    def same(url):
        seen, left = {url}, [url]
        while left:
            at = left.pop()
            near = {b for a, b in target.items() if a == at} | {a for a, b in target.items() if b == at}
            left += near - seen
            seen |= near
        return seen

    def plain(url):
        if own(url) is not None:
            return own(url)
        found = {own(u) for u in same(url)} - {None}
        return True in found or not found

    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS host", "'x' AS verdict", "1 AS component")
    got = {r.page_id: r.verdict for r in judge_pages(frame, rules).collect()}
    assert got == {i: "allow" if plain(u) else "block" for i, u, _ in rows}
    assert set(got.values()) == {"allow", "block"}


def test_long_pages_of_unclosed_tags_take_one_pass(spark):
    rows = [(i, f"http://a{i}.net/", tag * (1_000_000 // len(tag))) for i, tag in enumerate(["<link ", "<meta ", "<link rel=canonical "])]
    started = time.monotonic()
    assert len(judged(spark, rows)) == 3
    assert time.monotonic() - started < 60  # mostly the session's own work; a rescan at every tag takes hours


def test_empty_table(spark):
    assert judged(spark, []) == {}
