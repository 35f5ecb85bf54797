"""Tests for URL filtering. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import col, format_string, lit, struct, when, xxhash64

from tests.llm.support import sample, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    evaluate_column,
    frame,
    collect_sorted_tuples,
)
from tradelake.llm.association_rules import mine_rules
from tradelake.llm.queries import LISTED_URLS, url_filtering
from tradelake.llm.url_filter import (
    classify_urls,
    learn_url_rules,
    match_listed_rule,
    url_host,
    url_path,
)


def test_parses_host_and_path_and_matches_longest_listed_rule(spark):
    cases = {
        "https://WWW.Example.COM/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            ("www.example.com/en/", "allow"),
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            ("www.example.com/en/", "allow"),
        ),
        "http://wwww.example.com/en/": (
            "wwww.example.com",
            "/en/",
            ("example.com/en/", "block"),
        ),
        "http://example.com/EN/": ("example.com", "/EN/", ("com/", "allow")),
        "x://É.example.net/fr/a://b": (
            "É.example.net",
            "/fr/a://b",
            ("net/fr/", "block"),
        ),
        "http://example.net/es": ("example.net", "/es", None),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.com:80/": ("example.com:80", "/", None),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    host, path = url_host("url"), url_path("url")
    actual = evaluate_column(
        spark,
        "url string",
        zip(cases),
        struct(host, path, match_listed_rule(host, path, LISTED_URLS)),
    )
    assert actual == list(cases.values())


def test_mined_rules_match_brute_force_including_long_rows(spark):
    rng = random.Random(2)
    tokens = [f"t{n:02}" for n in range(14)]
    rows = [sorted(rng.sample(tokens, rng.randrange(14))) for _ in range(200)]
    examples = [
        (row, {"t00", "t13"} <= set(row) or {"t03", "t07", "t11"} <= set(row))
        for row in rows
    ]
    examples += [([f"long{n:02}" for n in range(40)], True)] * 12

    total_counts, bad_counts = Counter(), Counter()
    for row, is_bad in examples:
        for itemset in (
            itemset for size in (1, 2, 3) for itemset in combinations(row, size)
        ):
            total_counts[itemset] += 1
            bad_counts[itemset] += is_bad
    strong_rules = [
        rule
        for rule in total_counts
        if bad_counts[rule] >= 11 and bad_counts[rule] / total_counts[rule] >= 0.95
    ]
    short_rules = {rule for rule in strong_rules if len(rule) < 3}
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(subset) < set(rule) for subset in short_rules & _subsets(rule))
    ]

    rules_df = mine_rules(
        frame(spark, "tokens array<string>, bad boolean", examples), 0.05, 0.95
    )
    expected = [
        (list(rule), bad_counts[rule], bad_counts[rule] / total_counts[rule])
        for rule in minimal_rules
    ]
    assert_same_rows(
        collect_sorted_tuples(rules_df, "combination", "support", "confidence"),
        expected,
    )
    assert ("t03", "t07", "t11") in minimal_rules


def _subsets(rule: tuple) -> set[tuple]:
    return {*combinations(rule, 1), *combinations(rule, 2)}


def test_mined_rules_classify_holdout_urls_and_listed_rules_take_precedence(spark):
    rng = random.Random(5)
    url_parts = [
        (rng.choice(["casino", "news", "shop"]), rng.choice(["bonus", "about", "help"]))
        for _ in range(300)
    ]
    urls = [
        (
            f"https://{site}-{n}.example.org/{page}/{n}",
            (site, page) == ("casino", "bonus"),
        )
        for n, (site, page) in enumerate(url_parts)
    ]
    rules_df = learn_url_rules(
        frame(
            spark,
            "url string, bad boolean",
            [*urls[:200], (None, True), (urls[0][0], None)],
        )
    )

    long_url = f"http://casino.example.org/{'/'.join(map(str, range(5_000)))}/bonus"
    holdout = [
        *urls[200:],
        *[(long_url, True)] * 2,
        (None, False),
        ("", False),
        ("casino/bonus", False),
    ]
    holdout += [
        ("http://casino.example.com/bonus", False),
        ("http://news.example.net/es/", True),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, "url string, bad boolean", holdout)
    ).withColumn("Host", lit(1))
    classified_df = classify_urls(pages_df, rules_df, LISTED_URLS)
    assert_same_rows(
        collect_sorted_tuples(classified_df, "url", "verdict"),
        [(url, "block" if is_bad else "allow") for url, is_bad in holdout],
    )
    assert (
        dict(classified_df.dtypes)["host"] == "string"
        and "Host" not in classified_df.columns
    )


def test_mining_finds_rare_bad_host_in_large_table_and_ignores_noise(spark):
    is_rare = col("id") < 60
    host = when(is_rare, "casino").otherwise(format_string("site%d", col("id") % 2_000))
    url = format_string("https://%s.example.org/%d", host, "id")
    examples_df = spark.range(20_000).select(
        url.alias("url"), (is_rare | (xxhash64("id") % 3 == 0)).alias("bad")
    )
    assert collect_sorted_tuples(
        learn_url_rules(examples_df), "combination", "support", "confidence"
    ) == [(["host:casino"], 60, 1)]


def test_only_listed_rules_apply_without_training_examples(spark):
    empty_df = frame(spark, "url string, bad boolean", [])
    rules_df = learn_url_rules(empty_df)
    assert classify_urls(empty_df, rules_df, {}).collect() == []
    pages_df = frame(
        spark, "url string", [("http://example.org/",), ("http://example.net/fr/",)]
    )
    assert collect_sorted_tuples(
        classify_urls(pages_df, rules_df, LISTED_URLS), "rule", "verdict"
    ) == [(None, "allow"), ("net/fr/", "block")]


def test_query_classifies_every_page(spark, corpus_dir):
    classified_pages = url_filtering(spark, corpus_dir).collect()
    urls = dict(sample(corpus_dir, "pages", "page_id", "url"))
    assert sorted(page.page_id for page in classified_pages) == sorted(urls)
    for page in classified_pages:
        assert f"://{page.host}{page.path}" in urls[page.page_id]
        matching_rules = [
            rule for rule in LISTED_URLS if f".{rule}" in f".{page.host}{page.path}"
        ]
        assert page.rule == max(matching_rules, key=len, default=None)
        assert page.verdict == LISTED_URLS.get(
            page.rule, "block" if page.mined_rule else "allow"
        )
