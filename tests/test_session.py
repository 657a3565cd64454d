"""Test shuffle partition scaling and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from farelake.session import (
    CHECKPOINT_SETTING,
    MAX_SHUFFLE_PARTITIONS,
    INITIAL_PARTITIONS_SETTING,
    STORED_BYTES_PER_PARTITION,
    materialize,
    release,
    scratch_path,
    scaled_shuffle_partitions,
)


def test_shuffle_partitions_scale_with_input_size_only_within_context(spark):
    session, partition_counts = spark.newSession(), []

    for num_partitions in (2, 50, 10 * MAX_SHUFFLE_PARTITIONS):
        with scaled_shuffle_partitions(
            session, num_partitions * STORED_BYTES_PER_PARTITION
        ):
            partition_counts.append(session.conf.get(INITIAL_PARTITIONS_SETTING, None))
        assert session.conf.get(INITIAL_PARTITIONS_SETTING, None) is None

    assert partition_counts == [None, "50", str(MAX_SHUFFLE_PARTITIONS)]


def test_release_deletes_files_only_for_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(3))
    scratch_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent

    release(spark.read.parquet(str(scratch_dir)))
    assert scratch_dir.exists()
    release(materialized_df)
    assert not scratch_dir.exists()


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        sc = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert scratch_path(
        make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "step"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(make_cluster_session({}), "step")
