"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve their input columns, and each result
is written as Parquet under ``spark.checkpoint.dir`` before the next stage reads it. Every stage accepts nulls,
duplicate rows and extra columns, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tradelake.llm.mixing import mix_sources, materialize_mixture
from tradelake.llm.packing import pack_documents, unpack_chunks
from tradelake.llm.quality import assess_quality
from tradelake.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    resolve_tokenizer_path,
    with_checksums,
)
from tradelake.llm.simhash import drop_near_duplicates
from tradelake.llm.suffix_dedup import remove_repeats
from tradelake.staging import materialize, release, temporary_stages


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts always fail."""
    return assess_quality(docs, read_table(spark, sf_dir, "labels")).kept


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest document id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and recompute ``n_chars``. No rows are dropped."""
    return remove_repeats(docs, min_bytes=200).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample whole documents to each source's target word share. Texts with no words are dropped."""
    return materialize_mixture(docs, mix_sources(docs, SOURCE_WEIGHTS))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed chunk, with its token ids. Every copy of an upsampled document is packed."""
    return with_checksums(unpack_chunks(pack_documents(docs, resolve_tokenizer_path())))


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", mix_to_target_weights),
    ("cost_balanced_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, deleting each stage's output once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(PIPELINE_STAGES):
        with temporary_stages() as intermediates:
            result = materialize(stage(spark, docs, sf_dir))
            intermediates.remove(result)
        if stage_index:
            release(docs)
        docs = result
    return docs
