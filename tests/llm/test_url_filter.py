"""All URLs in this module are synthetic test data."""

import re
from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lit

from tests.comparison import get_physical_plan
from tests.llm.corpora import collect_row_counts, stored_rows
from tremorlake.llm import queries
from tremorlake.llm.url_filter import classify_urls, mine_rules
from tremorlake.llm.url_rules import create_rule_table


def reference_url_verdict(url):
    after_scheme = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", after_scheme)[0]
    path = re.match("[^?#]*", after_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule), rule, verdict)
        for verdict, rule in queries.URL_RULES
        if f".{host}".endswith("." + rule.partition("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def make_labeled_urls() -> dict[str, str]:
    """Generate URLs labeled "block" only if they contain "casino" or both "free" and "prize"."""
    rng, verdict_by_url = Random(1), {}
    for i in range(400):
        host = rng.choice(["free", "news", "shop", "casino"])
        path = rng.choice(["prize", "story", "help"])
        is_blocked = host == "casino" or (host, path) == ("free", "prize")
        verdict_by_url[f"http://{host}.test/{path}/{i}"] = (
            "block" if is_blocked else "allow"
        )
    return verdict_by_url


def reference_rules(rows, least: int) -> Counter:
    """Mine association rules by counting every token combination; `least` is the minimum support."""
    itemset_counts = Counter()
    for url, verdict in rows:
        parts = zip(("host", "path"), url.removeprefix("http://").split("/", 1))
        tokens = sorted(
            {
                f"{field}:{word}"
                for field, part in parts
                for word in re.findall("[a-z]+", part)
            }
        )
        for size in range(1, len(tokens) + 1):
            itemset_counts.update(product(combinations(tokens, size), (verdict, None)))
    candidate_rules = {
        (tokens, verdict): (count / itemset_counts[tokens, None], count)
        for (tokens, verdict), count in itemset_counts.items()
        if verdict and count >= least and count / itemset_counts[tokens, None] >= 0.9
    }
    return Counter(
        (" ".join(tokens), verdict, *metrics)
        for (tokens, verdict), metrics in candidate_rules.items()
        if not any(
            (subset, verdict) in candidate_rules
            for subset in combinations(tokens, len(tokens) - 1)
        )
    )


def pages(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string")
    return pages_df.withColumns(
        dict.fromkeys(["host", "rule", "verdict", "size"], lit("clash"))
    )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [
        *make_labeled_urls().items(),
        *[("http://casino.test/help/0", None), (None, "block")] * 3,
    ]
    return mine_rules(
        spark.createDataFrame(rows * 2, "url string, verdict string"), 0.02
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(mined):
    itemset_counts = Counter()
    for url, verdict in make_labeled_urls().items():
        _, host, tld, path = re.findall("[a-z]+", url)
        tokens = sorted([f"host:{host}", f"host:{tld}", f"path:{path}"])
        for itemset in (
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ):
            itemset_counts.update([(itemset, verdict), (itemset, None)])
    candidate_rules = {
        (tokens, verdict): count
        for (tokens, verdict), count in itemset_counts.items()
        if verdict and count >= 8 and count >= 0.9 * itemset_counts[tokens, None]
    }
    assert {
        (tuple(row.tokens), row.verdict): row.support for row in mined.collect()
    } == {
        (tokens, verdict): count
        for (tokens, verdict), count in candidate_rules.items()
        if not any(
            (subset, verdict) in candidate_rules
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }


def test_mined_rules_classify_unseen_urls_unless_explicit_rule_matches(spark, mined):
    expected = {
        "https://www.FREE.net/big-prize?x=1": "block",
        "https://free.net/story": "allow",
        "https://prize.net/free": "allow",
        "https://casino.net": "block",
        "https://casino.org/": "allow",
        "https://unheard.net/": "allow",
    }
    explicit_rules_df = create_rule_table(spark, queries.URL_RULES)
    classified_df = classify_urls(
        pages(spark, enumerate(expected)), explicit_rules_df, mined
    )
    assert [row.verdict for row in classified_df.orderBy("page_id").collect()] == list(
        expected.values()
    )


def test_longest_explicit_rule_takes_precedence_on_edge_case_urls(spark, mined):
    urls = [
        *(None, "", "example.org/es/", "://", "http://org", "http://ORG/"),
        "x://É.Example.ORG/es/1",
        *(
            "http://badexample.org/es/",
            "http://example.org/en/12#a",
            "http://example.org/en/2",
        ),
        *(
            "http://example.org:80/es/",
            "http://example.org?/es/",
            "http://example.org./es/",
        ),
        *(
            "http://a.com/FR/",
            "http://a.com/de/?u=http://b.com/fr/",
            "http://a.com/de/\n1",
        ),
        "http://" + "a." * 20_000 + "com/de/" + "b/" * 20_000,
    ]
    rows = [*enumerate(urls), (None, urls[5]), (6, urls[6]), (6, urls[8])]
    classified_df = classify_urls(
        pages(spark, rows), create_rule_table(spark, queries.URL_RULES), mined
    )
    expected = ((page_id, *reference_url_verdict(url)) for page_id, url in rows)
    assert collect_row_counts(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((*row[:4], row[4] or "allow") for row in expected)


def test_mining_avoids_combinatorial_explosion_on_long_urls_with_identical_tokens(
    spark,
):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    rows = [(f"http://spam.test/{path}/{i}", "block") for i in range(5)]
    rules_df = mine_rules(spark.createDataFrame(rows, "url string, verdict string"))
    assert collect_row_counts(rules_df, F.size("tokens"), "confidence", "support") == {
        (1, 1.0, 5): 66
    }
    classified_df = classify_urls(
        pages(spark, [(1, "http://spam.invalid/")]),
        create_rule_table(spark, []),
        rules_df,
    )
    assert collect_row_counts(classified_df, "verdict") == {("block",): 1}


@pytest.mark.parametrize("letters", ["abcd", "abcdefghijk"])
def test_mined_rules_match_brute_force_on_short_and_long_urls(spark, letters):
    rng = Random(3)
    paths = [rng.sample(letters, rng.randint(1, 4)) for _ in range(120)] + [letters] * 3
    rows = [(f"http://test/{i}", "allow") for i in range(600)]
    for i, path in enumerate(paths):
        is_blocked = {*"ab"} <= {*path} or {*"bcd"} <= {*path} or rng.random() < 0.1
        expanded_path = "/".join(path).replace("a", "a/twin").replace("b", "b/double")
        rows.append(
            (f"http://test/{expanded_path}/{i}", "block" if is_blocked else "allow")
        )
    # Add a path that is blocked only on a host with a high-confidence allow rule.
    rows += [(f"http://test/corner/{i}", "block") for i in range(4)]
    rows += [(f"http://invalid/corner/{i}", "allow") for i in range(4)]

    rules_df = mine_rules(spark.createDataFrame(rows, "url string, verdict string"))
    actual = collect_row_counts(
        rules_df, array_join("tokens", " "), "verdict", "confidence", "support"
    )
    assert actual == reference_rules(rows, least=2)
    assert ("host:test path:corner", "block", 1.0, 4) in actual


def test_classification_handles_empty_inputs(spark):
    empty_rules_df = mine_rules(spark.createDataFrame([], "url string, verdict string"))
    assert classify_urls(
        pages(spark, []), create_rule_table(spark, []), empty_rules_df
    ).isEmpty()
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.test/")]),
        create_rule_table(spark, []),
        empty_rules_df,
    )
    assert collect_row_counts(classified_df, "verdict") == {("allow",): 1}


def test_query_matches_explicit_rules_on_sample_without_python_operators(
    spark, sample_dir
):
    classified_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(classified_df)
    )
    rows_by_page_id = {row.page_id: row for row in classified_df.collect()}
    for page_id, url in stored_rows(sample_dir, "pages", "page_id", "url"):
        row = rows_by_page_id.pop(page_id)
        assert (
            row.host,
            row.path,
            row.rule,
            row.rule and row.verdict,
        ) == reference_url_verdict(url)
    assert not rows_by_page_id
