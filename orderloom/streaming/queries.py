"""Run the streaming jobs over all available data in a folder of Parquet tables. Each returns its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.ml.experiment import Experiment
from orderloom.ml.specs import DELAY
from orderloom.plans.warehouse import Warehouse
from orderloom.session import new_scratch_path
from orderloom.sources.merge import LAYOUT
from orderloom.sources.schemas import SOURCE_TABLES
from orderloom.sources.tables import SourceFolder
from orderloom.streaming.runner import Sink, read_stream


def _run_to_completion(
    spark: SparkSession, start_query: Callable[[Sink], StreamingQuery]
) -> str:
    sink = Sink(new_scratch_path(spark, "stream"), "result")
    start_query(sink).awaitTermination()
    return sink.path
