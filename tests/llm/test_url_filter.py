"""Tests for the URL filter and its Bloom filter cascade, checked against brute-force rule matching."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from farepick.llm.bloom_cascade import build_cascade, contains
from farepick.llm.queries import URL_RULES, url_verdicts
from farepick.llm.queries_sql import URL_VERDICTS_SQL
from farepick.llm.url_filter import classify_urls
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import by_id, get_physical_plan, table, with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_bloom_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(60_000).selectExpr("string(id) AS key")
    cascade = build_cascade(universe_df.filter("key % 20 = 0"), universe_df)
    keys = pa.array([str(i) for i in range(60_000)])
    assert contains(cascade, keys).tolist() == [i % 20 == 0 for i in range(60_000)]
    assert cascade[0].passes(keys).sum() > 3_000 and len(cascade) > 2
    assert sum(level.words.nbytes for level in cascade) < 2 * 3_000


@pytest.mark.parametrize(
    "max_filter_bytes", [1 << 20, 1_500], ids=["whole", "in parts"]
)
def test_longest_matching_rule_takes_precedence(spark, max_filter_bytes):
    rng = random.Random(3)

    def random_host_and_path(max_labels: int) -> tuple[str, str]:
        path = "".join(rng.choices("/aé", k=rng.randint(0, 3)))
        return (
            ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))),
            path and f"/{path}",
        )

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [random_host_and_path(5) for _ in range(2_000)]
    pages_df = table(
        spark,
        [
            (page_id, f"http://{host.upper()}{path}?/a")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGES,
    )
    classified_df = classify_urls(
        pages_df, table(spark, rules, RULES), max_filter_bytes=max_filter_bytes
    )
    for row, (host, path) in zip(
        by_id(classified_df, "page_id"), url_parts, strict=True
    ):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        assert (row["verdict"], row["rule"]) == max(
            matching_rules, default=(0, 0, "allow", None)
        )[2:]


def test_url_verdicts_match_sql_without_join_or_shuffle(spark, data_dir):
    verdicts_df = url_verdicts(spark, data_dir)
    assert "Join" not in get_physical_plan(
        verdicts_df
    ) and "Exchange" not in get_physical_plan(verdicts_df)
    assert_same_rows(verdicts_df, run_sql(URL_VERDICTS_SQL, data_dir))


def test_classify_urls_handles_edge_cases(spark):
    long_host = "x." * 100_000 + "org"
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "ftp://É.EXAMPLE.org/es/\n#/": (
            "É.example.org",
            "/es/\n",
            "example.org/es/",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.net?to=http://b.com/de/": ("a.net", "", None, "allow"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://best-casino24.net:80/": ("best-casino24.net:80", "/", None, "block"),
        "http://spam@occasinot.net/": ("spam@occasinot.net", "/", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "org/", "allow"),
    }
    pages_df = with_conflicting_columns(
        table(spark, [*enumerate(cases)] * 2, PAGES), "host", "verdict", "key"
    )
    invalid_rules = [
        (None, "/", "block"),
        ("net", "/", None),
        ("", "", "block"),
        ("a.n", "et", "block"),
    ]
    rules_df = table(spark, [*URL_RULES, *URL_RULES, *invalid_rules], RULES)
    actual = by_id(classify_urls(pages_df, rules_df), "page_id")
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in actual[::2]
    ] == list(cases.values())
    assert actual[::2] == actual[1::2] and actual[0]["key"] == [("x", 1)]
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
    assert {
        row.verdict
        for row in classify_urls(
            pages_df, rules_df.limit(0), blocked_words=[]
        ).collect()
    } == {"allow"}
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages_df, table(spark, [("org", None, "maybe")], RULES))
