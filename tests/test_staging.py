from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import values
from tradelake.session import run_concurrently
from tradelake.sources.paths import Location
from tradelake.staging import (
    cached,
    materialize,
    release,
    make_scratch_path,
    temporary_stages,
)


def fake_cluster_session(**conf: str) -> SimpleNamespace:
    """Return a SparkSession stub with a YARN master and the given configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (make_scratch_path(session, "stage") for _ in range(2))
    assert first_path.startswith("hdfs:///shared/stage-") and first_path != second_path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(fake_cluster_session(), "stage")


def test_materialized_rows_are_read_from_files(spark):
    df = materialize(spark.range(3))
    assert values(df, "id") == [0, 1, 2] and df.inputFiles()


def test_only_materialized_dataframes_can_be_released(spark):
    df = materialize(spark.range(3))
    file = Location(spark, df.inputFiles()[0])
    with pytest.raises(KeyError):
        release(spark.read.parquet(file.path))
    release(df)
    assert not file.exists()


def test_temporary_stages_from_worker_threads_are_deleted_on_exit(spark):
    with temporary_stages() as staged_dfs:
        results = run_concurrently(
            spark, lambda count: materialize(spark.range(count)), [1, 2]
        )
        files = [Location(spark, df.inputFiles()[0]) for df in results]
        staged_dfs.remove(results[0])
    assert [file.exists() for file in files] == [True, False]


def test_cached_coalesces_small_results_and_restores_session_state(spark):
    original_conf = spark.conf.getAll
    with cached(spark.range(100).groupBy(col("id") % 10).count()) as counts_df:
        assert len(set(counts_df.select(spark_partition_id()).collect())) == 1
    assert spark.conf.getAll == original_conf and not counts_df.is_cached
