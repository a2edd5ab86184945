"""Test URL filtering by longest matching rule or blocklist, despite Bloom filter false positives."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.rows import table, values
from tests.support.shuffles import rows_shuffled
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    canonical_url,
    classify_urls,
    create_rule_table,
)

# All sites are synthetic test data.
RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "Example.net", "/en/"),
    (ALLOW, "tie.test", "/a"),
    (BLOCK, "tie.test", "/a"),
    (BLOCK, "whole.test", None),
    (BLOCK, None, ""),
]
CASES = [
    (
        "HTTP://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    (
        "http://example.net/en/listed",
        "example.net",
        "/en/listed",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("http://example.net?x=http://a.net/", "example.net", "", None, ALLOW),
    ("http://Ébonnet/", "Ébonnet", "/", None, ALLOW),
    ("http://tie.test/abc", "tie.test", "/abc", "tie.test/a", BLOCK),
    ("ftp://whole.test", "whole.test", "", "whole.test", BLOCK),
    (
        "https://www.spam.test:443/7/?utm_source=x",
        "www.spam.test:443",
        "/7/",
        None,
        BLOCK,
    ),
    ("https://spam.test/7?page=2", "spam.test", "/7", None, ALLOW),
    ("http://a.net/" + "x" * 100_000, "a.net", "/" + "x" * 100_000, "net/", BLOCK),
    *[(url, "", "", None, ALLOW) for url in ("a.net/", "", None, None)],
]


@pytest.mark.parametrize("max_blocks", [1_000, 1], ids=["roomy filter", "full filter"])
def test_classifies_urls_by_rules_and_blocklist(spread_spark, max_blocks):
    pages = table(
        spread_spark, "url string, _hits int, verdict int", [case[:1] for case in CASES]
    )
    blocklist_urls = [f"http://spam.test/{n}" for n in range(200)] + [
        CASES[1][0],
        None,
        "no host",
    ]
    blocklist = table(spread_spark, "url string", [(url,) for url in blocklist_urls])
    classified_df = classify_urls(
        pages, create_rule_table(spread_spark, RULES), blocklist, max_blocks
    )
    assert classified_df.columns == ["url", "_hits", "verdict", "host", "path", "rule"]
    actual = values(classified_df, "url", "host", "path", "rule", "verdict")
    assert sorted(actual, key=repr) == sorted(CASES, key=repr)


def test_empty_lists_allow_all_urls_and_empty_input_returns_no_rows(spark):
    pages = table(spark, "url string", [("http://a.net/",)])
    assert values(
        classify_urls(pages, create_rule_table(spark, []), pages.limit(0)), "verdict"
    ) == [ALLOW]
    assert (
        classify_urls(pages.limit(0), create_rule_table(spark, RULES), pages).count()
        == 0
    )


def test_equivalent_urls_have_same_canonical_url(spark):
    url_variants = [
        "http://a.test/P?a=1&b=2",
        "HTTPS://me@WWW.A.test.:443/P/?b=2&gclid=9&&a=1#top",
    ]
    urls = table(spark, "url string", [(url,) for url in url_variants])
    assert (
        values(urls.select(canonical_url(F.col("url")).alias("url")))
        == ["a.test/P?a=1&b=2"] * 2
    )


def test_bloom_filter_negatives_are_not_shuffled(spread_spark, tmp_path):
    def classify_and_check() -> None:
        classified_df = classify_urls(
            pages, create_rule_table(spread_spark, RULES), pages.filter("id < 500")
        )
        assert values(classified_df.groupBy("verdict").count()) == [
            (ALLOW, 49_500),
            (BLOCK, 500),
        ]

    pages = spread_spark.range(50_000).withColumn(
        "url", F.format_string("http://%d.test/", "id")
    )
    assert rows_shuffled(spread_spark, classify_and_check, tmp_path / "log") < 10_000


def test_plan_has_no_python_udfs_or_per_row_bloom_filter_copies(
    spread_spark, corpus_dir
):
    pages = spread_spark.read.parquet(f"{corpus_dir}/pages.parquet")
    classified_df = classify_urls(
        pages, create_rule_table(spread_spark, RULES), pages
    ).select("page_id", "verdict")
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
    assert not re.search(r"Python|Arrow|html|\[id=#\d+\] AS", plan)
