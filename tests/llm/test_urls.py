import re
from itertools import product

import pytest

from shoal.errors import DataError
from shoal.llm import plain_sql, queries
from shoal.llm.urls import apply_url_rules
from tests.llm.support import make_rng, with_conflicting_columns
from tests.support.tables import assert_result_equal

PAGE = "page_id long, url string"
RULE = "host string, path string, verdict string"


def brute_force(page_id, url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


def test_query_matches_reference_sql(spark, folder, expected):
    assert_result_equal(
        queries.url_verdicts(spark, folder), expected.sql(plain_sql.URL_VERDICTS_SQL)
    )


def test_nested_rules_across_range_partitions_and_batches(spark, spread_out, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = make_rng()
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(["a", "ab", "é"], repeat=depth)
    ]
    paths = [
        "",
        "/",
        "/a",
        "/a/",
        "/a/b",
        "/ab",
        "/😀",
        "/" + "x" * 600,
        "/" + "x" * 600 + "y",
    ]
    all_rules = list(product(hosts, paths, ["allow", "block"]))
    rules = [all_rules[i] for i in rng.integers(0, len(all_rules), 120)] + [
        ("", "/a/b", "block")
    ]
    edge_case_urls = [
        None,
        "",
        "a/ab",
        "://",
        "x://A.É:80/a",
        "x://a?u=y://ab/",
        "x://a#/a",
        "x://.a./a",
        "x://a/\n\0",
    ]
    pages = list(
        enumerate(
            [f"http://{host}{path}" for host in hosts for path in paths]
            + edge_case_urls
            + ["x://a.ab/a/"] * 200
        )
    )
    pages += [pages[3], (None, "x://a/a"), (None, "x://ab/")]
    actual = apply_url_rules(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE)),
        spark.createDataFrame(rules, RULE),
    )
    assert_result_equal(actual, [brute_force(*page, rules) for page in pages])


def test_empty_tables_null_rule_fields_and_invalid_verdicts(spark):
    pages = spark.createDataFrame([(1, "x://a.org/")], PAGE)
    rules = spark.createDataFrame([("ORG", None, "allow")], RULE)
    assert_result_equal(
        apply_url_rules(pages, rules, default="block"),
        [(1, "a.org", "/", "org", "allow")],
    )
    assert_result_equal(
        apply_url_rules(pages, rules.limit(0), default="block"),
        [(1, "a.org", "/", None, "block")],
    )
    assert_result_equal(apply_url_rules(pages.limit(0), rules), [])
    with pytest.raises(DataError, match="maybe"):
        apply_url_rules(pages, spark.createDataFrame([("org", "/", "maybe")], RULE))
