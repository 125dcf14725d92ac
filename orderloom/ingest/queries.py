"""Individual load steps, applied to a folder of ``raw_`` Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numeric import indicator
from orderloom.functions.text import NULL_MARKERS
from orderloom.operators.ordered import add_surrogate_key
from orderloom.operators.relational import row_counts
from orderloom.plans import staging
from orderloom.sources.schemas import FILE_POSITION, SOURCE_TABLES
from orderloom.sources.tables import SourceFolder

REVIEW_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each source table."""
    sources = SourceFolder(spark, folder)
    return row_counts({name: sources[name] for name in SOURCE_TABLES})


def number_geolocation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Add a ``geolocation_id`` surrogate key to the geolocation rows, numbered 1 to n in file order."""
    return add_surrogate_key(
        SourceFolder(spark, folder)["geolocation"], "geolocation_id", FILE_POSITION
    )
