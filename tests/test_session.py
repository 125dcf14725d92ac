import threading
from itertools import islice
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from orderloom import session
from orderloom.operators.ordered import add_surrogate_key
from orderloom.sources import files
from tests.support import rows, settings


def make_unconfigured_session_stub(master):
    stub = Mock()
    stub.conf.get.return_value = stub.sparkContext.getCheckpointDir.return_value = None
    stub.sparkContext.master = master
    return stub


def test_scratch_paths_are_unique_and_under_configured_shared_folder():
    cluster_session = make_unconfigured_session_stub("yarn")
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert session.new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/orderloom-job-"
    )
    assert session.new_scratch_path(cluster_session, "job") != session.new_scratch_path(
        cluster_session, "job"
    )


def test_only_local_mode_falls_back_to_temporary_folder():
    assert Path(
        session.get_shared_folder(make_unconfigured_session_stub("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(make_unconfigured_session_stub("yarn"))


def test_run_in_parallel_preserves_order_and_waits_for_all_actions_before_raising(
    spark,
):
    assert session.run_in_parallel(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    completed = []
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(2).count())
        )
    assert completed == [2]


def test_slow_action_does_not_block_queued_actions(spark):
    all_others_done = threading.Event()
    results = session.parallel_map_unordered(
        spark, lambda i: i or all_others_done.wait(60), range(600)
    )
    assert sorted(islice(results, 599)) == list(range(1, 600))
    all_others_done.set()
    assert list(results) == [True]


def test_surrogate_keys_are_stable_after_shuffle_output_loss(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        keyed_df = add_surrogate_key(
            spark.range(5000).select(F.xxhash64("id").alias("at")).repartition(7),
            "n",
            "at",
        )
        rows_before = rows(keyed_df)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert rows(keyed_df) == rows_before


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/new/record.json", "first é")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/new/record.json", "second")
    assert files.read_text(spark, f"{tmp_path}/new/record.json") == "first é"


def test_run_removes_only_its_own_folder(spark, tmp_path):
    other_folder, own_folder = (
        files.OwnedFolder(spark, str(tmp_path), "work") for _ in range(2)
    )
    own_folder.remove()
    assert files.children(spark, str(tmp_path)) == [other_folder.path]
