"""Queries that run each corpus operator on a directory of tables. Every query takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    crc32,
    format_string,
    greatest,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tradelake.llm.context_mixing import score_texts, train_context_model
from tradelake.llm.licenses import scan_licenses
from tradelake.llm.mixing import cycled_weights, mix_sources
from tradelake.llm.neighbours import build_vector_index, search
from tradelake.llm.packing import pack_documents, unpack_chunks
from tradelake.llm.paragraph_dedup import deduplicate_paragraphs
from tradelake.llm.quality import assess_quality
from tradelake.llm.simhash import cluster_near_duplicates
from tradelake.llm.suffix_dedup import mark_repeats
from tradelake.llm.text import word_count
from tradelake.llm.unigram import count_tokens, score_unigrams
from tradelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    learn_url_rules,
    match_listed_rule,
    url_host,
    url_path,
)

SOURCE_WEIGHTS = cycled_weights(1, 2, 3)
LISTED_URLS = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the byte-level tokenizer's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of the token ids to each packed chunk."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal counts and a hash of the remainder."""
    return mark_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def cost_balanced_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return one row per chunk."""
    return with_checksums(
        unpack_chunks(
            pack_documents(_read_texts(spark, data_dir), resolve_tokenizer_path())
        )
    ).drop("token_ids")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    usage = mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()
    return usage.select(
        col("doc.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "source",
    )


def url_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the allow/block list, falling back to rules learned from labelled pages.

    A page is labelled bad if it is blocklisted or its document is toxic or low quality. It is labelled good if at
    least one of these signals is known and none is bad. The last number in the URL path is the document id.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = (
        regexp_extract(url_path("url"), r"(\d+)\D*$", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    labelled = pages.select("url", doc_id).join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    is_blocklisted = (
        match_listed_rule(url_host("url"), url_path("url"), LISTED_URLS)["verdict"]
        == BLOCK
    )
    is_bad = greatest(is_blocklisted, col("toxic") == 1, col("quality") == 0)
    return classify_urls(
        pages, learn_url_rules(labelled.withColumn("bad", is_bad)), LISTED_URLS
    ).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context-mixing model and a unigram baseline.

    Both models are trained on 90% of the documents. The rest, and any with a null id, are held out.
    """
    docs = _read_texts(spark, data_dir)
    held_out = zeroifnull(crc32(col("doc_id").cast("string"))) % 10 == 0
    train_docs = docs.filter(~held_out)
    baseline_scores = score_unigrams(docs, count_tokens(train_docs)).withColumnRenamed(
        "score", "base_score"
    )
    context_scores = score_texts(docs, train_context_model(train_docs)).dropDuplicates(
        ["doc"]
    )
    scores = baseline_scores.join(context_scores, "doc").withColumn(
        "doc_id", col("doc.id")
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scores.select("doc_id", held_out.alias("held_out"), *metric_cols)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = search(
        build_vector_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )
    return neighbours.withColumnRenamed("distance", "score")


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier ones and return each document's remaining text and removal counts."""
    deduplicated = deduplicate_paragraphs(_read_texts(spark, data_dir))
    word_counts = concat(
        "removed.n_words", transform("passages", lambda passage: word_count(passage))
    )
    n_words = aggregate(
        word_counts, lit(0).cast("long"), lambda total, count: total + count
    )
    totals = size(word_counts).cast("long").alias("n_removed"), n_words.alias(
        "n_words_removed"
    )
    return deduplicated.select("doc_id", *totals, "text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed rules and those calibrated for its language."""
    verdicts = assess_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).verdicts
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return verdicts.select(
        col("doc.id").alias("doc_id"),
        *count_cols,
        "base_failed",
        "kept",
        "broken_rules",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 4)."""
    return cluster_near_duplicates(_read_texts(spark, data_dir)).select(
        col("doc.id").alias("doc_id"),
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("representative.id").alias("component_id"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their locations."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
