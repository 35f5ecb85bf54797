"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import NO_BROADCASTS, frame, settings

COLUMNS = ("doc_id", "text", "lang", "source")
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "result",
    "bytes",
    "size",
    "count",
    "node",
    "uses",
    "slice",
    "kept",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of (id, text, lang, source) rows plus ``CONFLICTING_COLUMNS``. Trailing fields are optional."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(
        frame(spark, schema, [dict(zip(COLUMNS, row, strict=False)) for row in rows])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(3)


def random_text(seed: int | str, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def edge_case_rows(long_text_words: int = 20_000) -> list[tuple]:
    """Return rows with null, empty, blank, tiny and very long texts, null ids, a duplicate id and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "one"),
        (904, "ÉA\u00a0b \u2028 C\x1fd \U0001f600\x00 e"),
        (905, random_text("long", long_text_words)),
        (None, random_text("nameless", 60)),
        (None, None),
        (906, random_text("one version", 60)),
        (906, random_text("another version", 60)),
        *[(907, random_text("twice", 60))] * 2,
    ]


def count_text_shuffles(df: DataFrame) -> int:
    """Count the shuffles that include the text column when broadcast joins are disabled."""

    def count_exchanges(node) -> int:
        children = node.children()
        shuffles_text = (
            node.nodeName() == "Exchange"
            and "text:string" in node.schema().catalogString()
        )
        return shuffles_text + sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )

    with settings(
        df.sparkSession, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    ):
        return count_exchanges(df.select("*")._jdf.queryExecution().executedPlan())


def sample(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(words: Sequence[str], size: int) -> list[str]:
    return [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    ]


def brute_force_components(
    items: Iterable[Hashable], is_linked: Callable
) -> dict[Hashable, set]:
    """Map each item to its connected component by comparing all pairs."""
    components = {item: {item} for item in items}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and is_linked(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
