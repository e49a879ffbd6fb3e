"""Web addresses judged by rules, and by trees where no rule fits."""

from __future__ import annotations

import pytest

from gridshare.llm import urls
from gridshare.llm.urls import ALLOW, BLOCK, Rule, judge_urls

PAGE = "page_id bigint, url string, host string, verdict string"


def pages(spark, addresses):
    return spark.createDataFrame([(i, a, "mine", "mine") for i, a in enumerate(addresses)], PAGE)


CASES = [
    # address, host, path, rule
    ("http://a.EXAMPLE.Net/en/1?x=1", "a.example.net", "/en/1", "example.net/en/"),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/"),
    ("https://example.net/de/1#top", "example.net", "/de/1", "net/"),
    ("https://notexample.com/de/1", "notexample.com", "/de/1", None),
    ("https://www.example.com/de/", "www.example.com", "/de/", "example.com/de/"),
    ("https://www.example.com/de", "www.example.com", "/de", None),
    ("https://planet/x", "planet", "/x", None),
    ("https://net/x", "net", "/x", "net/"),
    ("https://x.net", "x.net", "", None),
    ("https://x.net?next=http://y.org/fr/", "x.net", "", None),
    ("//y.org/fr/", "", "", None),
    ("http://x.org/fr/\n2", "x.org", "/fr/\n2", "org/fr/"),
    ("", "", "", None), (None, "", "", None),
    ("http://" + "a" * 50_000 + ".org/fr/" + "b/" * 20_000, "a" * 50_000 + ".org",
     "/fr/" + "b/" * 20_000, "org/fr/"),
]


def test_hosts_paths_and_the_longest_rule(spark):
    found = {r.page_id: r for r in judge_urls(pages(spark, [c[0] for c in CASES])).collect()}
    verdicts = {r.name: r.verdict for r in urls.RULES}
    for i, (_, host, path, rule) in enumerate(CASES):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict in ((verdicts[rule],) if rule else (ALLOW, BLOCK))


def test_entropy_of_characters(spark):
    rows = spark.createDataFrame([("abab",), ("aaaa",), ("",), ("abcdéfgh",)], "t string")
    assert [r[0] for r in rows.select(urls.entropy(rows.t)).collect()] == pytest.approx([1, 0, 0, 3])


def test_trees_judge_unseen_addresses_by_their_looks(spark):
    """Blocked addresses here are long and full of digits; the hosts say nothing."""
    def address(i, bad, host):
        return (f"http://s{i}.{host}/{'7391' * 6}/{i}?id={i}&u=8&v=9" if bad
                else f"http://s{i}.{host}/about/people")
    rules = [Rule("bad.test", "/", BLOCK), Rule("good.test", "/", ALLOW)]
    known = [address(i, i % 2, "bad.test" if i % 2 else "good.test") for i in range(400)]
    unseen = [address(i, i % 2, "other.test") for i in range(400, 500)]
    found = judge_urls(pages(spark, known + unseen), rules).filter("rule is null").collect()
    assert len(found) == 100
    assert all((r.verdict == BLOCK) == bool(r.page_id % 2) for r in found)


def test_without_both_labels_everything_else_is_allowed(spark):
    only_blocked = judge_urls(pages(spark, ["http://a.net/x", "http://b.com/x", None])).collect()
    assert [r.verdict for r in sorted(only_blocked, key=lambda r: r.page_id)] == [
        BLOCK, ALLOW, ALLOW]
    assert judge_urls(pages(spark, [])).count() == 0
