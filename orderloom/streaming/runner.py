"""Read Parquet files as a stream, and start streaming queries that resume from their checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources import files
from orderloom.sources.schemas import INPUT_SCHEMAS
from orderloom.sources.tables import table_path

# Maximum micro-batch size when processing a backlog. This also bounds the number of rows per key in a batch.
BATCH_BYTES = 8 << 30

# By default Spark skips a newly arrived file whose modification time is more than a week old.
_MAX_FILE_AGE = "36500d"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream, with its schema from ``INPUT_SCHEMAS``."""
    files.require_paths(spark, table_path(folder, name))
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    # The file source requires a folder or a glob. The braces make the path a glob, so a single file works too.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def deduplicate_within_batches(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by ``key``, ahead of a ``dropDuplicates`` on the same key.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a key would be shuffled to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate, stream.schema)


@dataclass(frozen=True)
class Sink:
    """The output table of a streaming query, stored in a shared folder alongside the query's checkpoint.

    If ``every_seconds`` is set, the query triggers at that interval. Otherwise it processes available data and stops.
    """

    folder: str
    table: str
    every_seconds: int | None = None

    @property
    def path(self) -> str:
        return table_path(self.folder, self.table)

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/{self.table}.checkpoint"

    @property
    def state_folder(self) -> str:
        """The folder for state tables kept between batches. It is inside the checkpoint and shares its lifecycle."""
        return f"{self.checkpoint}/tables"

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the streaming query. Interrupted batches are replayed, so ``write_batch`` must be idempotent.

        State never expires, so it is kept off-heap in RocksDB unless the session configures a state store provider.
        """
        trigger = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(write_batch).trigger(**trigger)
        conf = stream.sparkSession.conf
        configured_provider = conf.get(_STATE_STORE_SETTING, None)
        conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_STATE_STORE)
        try:
            return writer.start(
                outputMode=output_mode, checkpointLocation=self.checkpoint
            )
        finally:
            if configured_provider is None:
                conf.unset(_STATE_STORE_SETTING)
