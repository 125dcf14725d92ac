"""Streaming tests that shuffle input rows across several files and restart each stream after a failure."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from orderloom.plans.sql import WEEKLY_DEMAND_SQL
from orderloom.plans.warehouse import Warehouse
from orderloom.session import checkpoint_to_shared_folder
from orderloom.sources.tables import read_table
from orderloom.streaming import demand, queries
from orderloom.streaming.runner import Sink, read_stream, deduplicate_within_batches
from tests.support import assert_rows, get_physical_plan, settings


class FailBeforeCommitSink(Sink):
    """Sink that fails the stream after a micro-batch is written but before it is committed."""

    def start(self, stream, write, mode="append"):
        def write_and_fail(batch_df, batch_id):
            write(batch_df, batch_id)
            raise OSError("stopped")

        return super().start(stream, write_and_fail, mode)


def run_with_restart(spark, source_dir, table_name, job, work_dir):
    """Stream the table as three files, one per micro-batch, and return the job's output.

    Each file has an older modification time than the previous one. The second batch fails
    before its commit, so it is written again on restart.
    """
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(9).sample(range(len(table)), len(table))
    input_dir = work_dir / f"{table_name}.parquet"
    input_dir.mkdir()

    def write_file_and_run(file_index, sink_cls):
        pq.write_table(
            table.take(shuffled_indices[file_index::3]),
            input_dir / f"{file_index}.parquet",
        )
        os.utime(
            input_dir / f"{file_index}.parquet",
            (0, 1_500_000_000 - file_index * 10_000_000),
        )
        stream = read_stream(spark, str(work_dir), table_name, batch_bytes=1)
        job(stream, sink=sink_cls(str(work_dir), "result")).awaitTermination()

    write_file_and_run(0, Sink)
    with pytest.raises(StreamingQueryException, match="stopped"):
        write_file_and_run(1, FailBeforeCommitSink)
    write_file_and_run(2, Sink)
    return spark.read.parquet(str(work_dir / "result.parquet"))


def test_small_batch_avoids_full_shuffle_of_orders_and_products(spark, sample_folder):
    warehouse = Warehouse.from_exports(spark, sample_folder)
    items_df = checkpoint_to_shared_folder(warehouse["stg_order_items"].limit(20))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_physical_plan(
            demand.aggregate_order_sales(
                items_df, warehouse["dim_product"], warehouse["stg_orders"]
            )
        )
    assert (plan.count("FileScan"), plan.count("SortMergeJoin")) == (1, 1)
    assert "Exchange" not in plan[plan.index("LeftSemi") : plan.index("FileScan")]


def test_deduplicates_within_partitions_without_losing_keys(spark):
    input_df = spark.range(0, 900, numPartitions=3).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    assert_rows(
        deduplicate_within_batches(input_df, "key"),
        [(None,)] * 3 + [(key,) for key in range(900) if key % 3],
    )
