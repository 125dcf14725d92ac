from pyspark.sql import functions as F

from orderloom.sources.tables import replace_table
from tests.support import assert_rows


def test_replace_table_compresses_string_ids(spark, tmp_path):
    ids_df = spark.range(5000, numPartitions=1).select(
        F.md5(F.col("id").cast("string")).alias("id")
    )
    assert_rows(replace_table(ids_df, str(tmp_path / "ids")), ids_df)
    assert (
        sum(file.stat().st_size for file in (tmp_path / "ids").glob("*.parquet"))
        < 0.65 * 32 * 5000
    )
