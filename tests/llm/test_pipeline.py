from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import frame, collect_sorted_tuples, values
from tradelake.staging import materialize

PASSAGE = random_text("passage", 70)


@pytest.fixture
def folder(spark, tmp_path):
    frame(spark, "doc_id long, quality int, toxic int", [(1, 1, 0)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_rows = [
        (n, random_text(n, 40), "en", "a" if n % 4 else "b") for n in range(40)
    ]
    dirty_rows = [
        (50, "spam " * 40, "en", "a"),
        (51, clean_rows[3][1].replace(" ", "  "), "en", "a"),
        (52, f"{random_text(52, 60)}1{PASSAGE}2", "en", "a"),
        (53, f"3{PASSAGE}4{random_text(53, 60)}", "en", "a"),
    ]
    results = [documents(spark, clean_rows + dirty_rows + edge_case_rows(400))]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    raw_df, filtered_df, near_deduped_df, suffix_deduped_df, mixed_df, packed_df = (
        results
    )

    assert all(result.dtypes == raw_df.dtypes for result in results[:-1])
    assert values(filtered_df, "doc_id") == [
        None,
        *range(40),
        51,
        52,
        53,
        905,
        906,
        906,
        907,
        907,
    ]
    assert values(near_deduped_df, "doc_id") == [
        None,
        *range(40),
        52,
        53,
        905,
        906,
        906,
        907,
    ]
    expected_texts = [row[:2] for row in clean_rows] + [
        (52, f"{random_text(52, 60)}12"),
        (53, f"34{random_text(53, 60)}"),
    ]
    assert collect_sorted_tuples(
        suffix_deduped_df.filter("doc_id < 100"), "doc_id", "text", "n_chars"
    ) == [(*row, len(row[1])) for row in expected_texts]

    assert set(collect_sorted_tuples(mixed_df)) <= set(
        collect_sorted_tuples(suffix_deduped_df)
    )
    sample_counts = Counter(values(mixed_df, "doc_id"))
    assert {sample_counts[n] for n in range(40) if n % 4} == {0, 1} and {
        sample_counts[n] for n in range(0, 40, 4)
    } <= {1, 2}
    assert Counter(values(packed_df.filter("start = 0"), "doc_id")) == sample_counts


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 905, 906, 906, 907, 907]),
        ("simhash_near_dedup", [None, 900, 903, 904, 905, 906, 906, 907]),
        (
            "suffix_array_dedup",
            [None, None, 900, 901, 902, 903, 904, 905, 906, 906, 907, 907],
        ),
        ("source_mixing", [None, 903, 904, 905, 906, 906, 907, 907]),
        (
            "cost_balanced_packing",
            [None, None, 900, 901, 902, 903, 904, 905, 906, 906, 907, 907],
        ),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, ids):
    result = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, documents(spark, edge_case_rows()), folder
    )
    assert (
        values(
            result.filter("start = 0") if "start" in result.columns else result,
            "doc_id",
        )
        == ids
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder)
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
