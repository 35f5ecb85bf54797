"""URL filtering with a manual allowlist/blocklist and mined association rules. No Python runs on executors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    regexp_extract,
    sha2,
    struct,
    transform,
    when,
)

from tradelake.arguments import require_choice
from tradelake.llm.association_rules import matches, mine_rules
from tradelake.llm.rows import unwrap_rows, wrap_rows
from tradelake.llm.skew import lookup
from tradelake.llm.text import ascii_lower, null_to_empty, words
from tradelake.staging import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_URL_WORD = r"[\p{L}\p{N}]+"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the path, query or fragment. Empty if absent."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, 1))


def url_path(url: Column | str) -> Column:
    return regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, 2)


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct lowercase words, prefixed with their component, e.g. ``host:casino`` or ``path:en``."""

    def tokenize_component(component: str, group: int) -> Column:
        text = lower(regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, group))
        return transform(
            words(text, _URL_WORD), lambda word: concat(lit(f"{component}:"), word)
        )

    return array_distinct(
        concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def match_listed_rule(
    host: Column, path: Column, listed_rules: Mapping[str, str]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches.

    A rule like ``example.com/en/`` matches that host and its subdomains when the path starts with ``/en/``.
    """
    match_exprs = []
    for rule in sorted(listed_rules, key=lambda entry: (-len(entry), entry)):
        require_choice("verdict", listed_rules[rule], (ALLOW, BLOCK))
        domain, slash, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        match_exprs.append(
            when(
                is_match,
                struct(
                    lit(rule).alias("rule"), lit(listed_rules[rule]).alias("verdict")
                ),
            )
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def learn_url_rules(
    examples: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9
) -> DataFrame:
    """Mine blocking rules from rows with a ``url`` and a boolean ``bad`` label. Rows with a null label are ignored."""
    labelled = examples.filter("bad IS NOT NULL").select(
        url_tokens("url").alias("tokens"), "bad"
    )
    return mine_rules(labelled, min_support, min_confidence)


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, listed_rules: Mapping[str, str]
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, and an allow or block ``verdict``.

    A match in ``listed_rules`` takes precedence and is reported in ``rule``. Other URLs are blocked if they match
    ``mined_rules``. Either way, the highest-confidence mined match is reported in ``mined_rule`` and ``confidence``.
    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Duplicates get the same verdict.
    """
    url_key = sha2(null_to_empty("url"), 256).alias("url_key")
    urls = pages.groupBy("url").agg(
        count("*").alias("pages"), url_key, url_tokens("url").alias("tokens")
    )
    best_match = F.max(struct("confidence", "support", "combination")).alias("best")
    mined_matches = materialize(
        matches(urls, mined_rules).groupBy("url_key", "pages").agg(best_match)
    )

    parsed = wrap_rows(
        pages, url_key, url_host("url").alias("host"), url_path("url").alias("path")
    )
    joined = lookup(parsed, mined_matches, ["url_key"], "pages", "left")
    return unwrap_rows(
        joined.withColumn(
            "ruling", match_listed_rule(col("host"), col("path"), listed_rules)
        ),
        "host",
        "path",
        rule=col("ruling.rule"),
        verdict=coalesce(
            "ruling.verdict", when(col("best").isNull(), ALLOW).otherwise(BLOCK)
        ),
        mined_rule=array_join("best.combination", " "),
        confidence=col("best.confidence"),
    )
