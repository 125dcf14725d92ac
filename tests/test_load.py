import pytest
from orderloom.ingest.append import append_batches, backfill_stored_translation
from orderloom.session import create_local_df
from orderloom.sources.schemas import SOURCE_TABLES
from orderloom.sources.tables import append_table, read_table, replace_table
from tests.small_shop import write_exports
from tests.support import assert_rows, rows

# Synthetic, intentionally invalid records.
INVALID_RECORDS = {
    "sellers": ["s3,12345,town,LONG", "s4,11111,twin,SP", "s4,22222,twin,SP"],
    "geolocation": ["33333,north,0,x,SP", "44444,1,1,y,SP"],
    "orders": ["o5,nobody,delivered,2017-03-01,,,,2017-03-09", "o6,c1,delivered"],
    "order_items": [
        "o1,4,p1,s3,2017-01-02,1.00,1.00",
        "o5,1,p9,s1,2017-03-02,NULL,1.00",
    ],
    "order_reviews": ["r4,o1,6,,,2017-01-05,"],
}


def snapshot_tables(spark, folder):
    return {name: rows(read_table(spark, str(folder), name)) for name in SOURCE_TABLES}


def test_load_cleans_recoverable_records(spark, shop):
    def read_source(name):
        return read_table(spark, str(shop / "sources"), name)

    assert_rows(
        read_source("category_translation"),
        [("arte", "art"), ("brinquedos", "toys"), ("jardim", "jardim")],
    )
    assert_rows(
        read_source("products").select(
            "product_category_name", "product_description_length"
        ),
        [("arte", 20), ("brinquedos", None), ("jardim", None), (None, None)],
    )
    assert_rows(
        read_source("geolocation").select(
            "geolocation_id", "geolocation_zip_code_prefix", "geolocation_city"
        ),
        [
            (1, "01037", "b"),
            (2, "01037", "a"),
            (3, "20000", "rio"),
            (4, "01037", "b"),
            (5, "01037", "a"),
        ],
    )
    assert_rows(
        read_source("order_reviews").select(
            "review_id",
            "review_score",
            "review_comment_title",
            "review_comment_message",
        ),
        [
            ("r1", 4, None, None),
            ("r2", 5, None, 'fine, "really"\nfine'),
            ("r3", 2, None, None),
        ],
    )


def test_backfill_adds_only_missing_categories_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "translation")
    replace_table(
        create_local_df(
            spark, [("a", None)], SOURCE_TABLES["category_translation"].schema
        ),
        path,
    )
    products_df = create_local_df(
        spark, [("a",), ("A",), ("A",), (None,)], "product_category_name string"
    )
    assert [backfill_stored_translation(path, products_df) for _ in range(2)] == [1, 0]
    assert_rows(spark.read.parquet(path), [("a", None), ("A", "A")])


def test_batches_are_appended_by_column_name(spark, tmp_path):
    batch_df = create_local_df(spark, [(1, 10), (2, None)], "a int, b int")
    batches = [
        batch_df.limit(0),
        batch_df,
        create_local_df(spark, [(30, 3)], "b int, a int"),
    ]
    report_df = append_batches(batches, str(tmp_path / "t"), {"total": "b"})
    assert_rows(report_df, [(1, 0, 0, None), (2, 2, 2, 10), (3, 1, 3, 40)])
    with pytest.raises(ValueError, match="extra"):
        append_table(batch_df.withColumnRenamed("b", "extra"), str(tmp_path / "t"))


def test_append_ignores_uncommitted_files_from_aborted_run(spark, tmp_path):
    spark.range(100, 103).write.parquet(
        str(tmp_path / "t/_temporary/0/task_202001010000_0001_m_000000")
    )
    assert append_table(spark.range(2), str(tmp_path / "t")) == 2
    assert_rows(spark.read.parquet(str(tmp_path / "t")), [(0,), (1,)])
