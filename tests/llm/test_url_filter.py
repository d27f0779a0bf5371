"""Test URL filtering against a linear scan of the rule list. All URLs are synthetic."""

import random

import pytest

from closecall.llm import queries, queries_sql
from closecall.llm.url_filter import UrlFilter, url_host, url_path
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpus import to_multiset

RULE_SCHEMA = "host string, path string, verdict string"


def classify_urls(
    spark, rules: list[tuple], urls: list[str | None], **options
) -> list[tuple]:
    url_filter = UrlFilter(spark.createDataFrame(rules, RULE_SCHEMA), **options)
    rows = [(url, "x", "y") for url in urls]
    pages_df = spark.createDataFrame(rows, "url string, host string, rule string")
    return [tuple(row[0]) for row in pages_df.select(url_filter.judge("url")).collect()]


def test_parses_host_and_path(spark):
    cases = [
        ("https://WWW.Example.ORG/En/1?x=/y#z", "www.example.org", "/En/1"),
        ("http://a.test", "a.test", ""),
        ("http://a.test?next=http://b.test/c", "a.test", ""),
        ("x://User@ÄB.test:80/p\nq#f", "user@Äb.test:80", "/p\nq"),
        ("file:///etc", "", "/etc"),
        ("a.test/no/scheme", "", ""),
        ("", "", ""),
        (None, "", ""),
    ]
    urls_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    assert to_multiset(
        urls_df.select("url", url_host("url"), url_path("url"))
    ) == to_multiset(cases)


@pytest.mark.parametrize("layout", [{}, {"digest_bits": 3, "shard_bytes": 1000}])
def test_longest_match_wins_despite_digest_collisions(spark, layout):
    rng = random.Random(2)

    def generate_host_path(max_depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_depth)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_depth)))

    verdicts = {
        generate_host_path(3): rng.choice(["allow", "block"]) for _ in range(80)
    }
    host_paths = [generate_host_path(4) for _ in range(400)]

    def reference_classify(host: str, path: str) -> tuple:
        matches = [
            r
            for r in verdicts
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            ("".join(longest_match), verdicts[longest_match])
            if longest_match
            else (None, "allow")
        )

    rules = [(*rule, verdict) for rule, verdict in verdicts.items()]
    actual = classify_urls(
        spark, rules, [f"http://{host}{path}" for host, path in host_paths], **layout
    )
    assert actual == [reference_classify(*host_path) for host_path in host_paths]


def test_edge_case_rules_and_urls(spark):
    rules = [
        (None, "/", "block"),
        ("Whole.test", None, "block"),
        ("both.test", "/", "allow"),
        ("both.test", "/", "block"),
        ("unsure.test", "/", None),
        ("unsure.test", "/é", "allow"),
    ]
    expected = {
        None: (None, "allow"),
        "": (None, "allow"),
        "http://whole.test": ("whole.test", "block"),
        "http://notwhole.test/": (None, "allow"),
        "http://"
        + "sub." * 100_000
        + "whole.test/"
        + "p" * 500_000: ("whole.test", "block"),
        "http://both.test/a": ("both.test/", "block"),
        "http://both.test": (None, "allow"),
        "http://unsure.test/è": ("unsure.test/", "block"),
        "http://unsure.test/été": ("unsure.test/é", "allow"),
    }
    assert classify_urls(spark, rules, [*expected] * 2) == [*expected.values()] * 2


def test_filter_preserves_allowed_rows(spark):
    url_filter = UrlFilter(
        spark.createDataFrame([("bad.test", "/", "block")], RULE_SCHEMA)
    )
    allowed_rows = [
        ("http://good.test/", "x"),
        ("http://good.test/", "x"),
        (None, None),
    ]
    pages_df = spark.createDataFrame(
        [*allowed_rows, ("http://bad.test/", "x")], "url string, verdict string"
    )
    assert to_multiset(pages_df.filter(url_filter.allows("url"))) == to_multiset(
        allowed_rows
    )


def test_empty_rules_and_empty_urls(spark):
    assert classify_urls(spark, [], ["http://a.test/"], default="block") == [
        (None, "block")
    ]
    assert classify_urls(spark, [("a.test", "/", "block")], []) == []


def test_rule_list_exceeding_max_bytes_raises(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        classify_urls(spark, [("a.test", "/", "block")], [], max_bytes=10)


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_sql(sample_tables, queries_sql.URL_VERDICTS)
    assert_tables_equal(queries.url_verdicts(spark, sample_tables), expected)
