import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.ml import layout, metrics, queries, split, sql
from orderloom.ml.specs import DELAY, DEMAND, TEXT
from orderloom.session import create_local_df
from orderloom.sources.schemas import CATEGORY
from tests.support import assert_rows, rows, fetch_sql_rows

# Synthetic request body.
REQUEST_BODY = {
    name: "x" if field_type == TEXT else 1
    for name, field_type in DELAY.request_fields.items()
}


def make_payload_with_raw_field(name, raw_json):
    return json.dumps({**REQUEST_BODY, name: "@"}).replace('"@"', raw_json)


def test_reference_level_unseen_levels_and_missing_columns_encode_as_zeros(spark):
    levels = ["SP", "AC", "RJ", "\U0001f600", "\uff5e"]
    fitted_layout = layout.FeatureLayout.fit(
        create_local_df(spark, [(level,) for level in levels], f"{CATEGORY} string"),
        DEMAND,
    )
    assert fitted_layout.levels == {CATEGORY: ["RJ", "SP", "\uff5e", "\U0001f600"]}
    assert layout.FeatureLayout.from_json(fitted_layout.to_json()) == fitted_layout
    input_rows = [(level, 2) for level in ("AC", "RJ", "\U0001f600", "ZZ")]
    input_df = create_local_df(spark, input_rows, f"{CATEGORY} string, lag_1 int")
    numeric_features = [2, 0, 0, 0, 0, 0, 0]
    assert [
        row[0] for row in input_df.select(fitted_layout.encode(input_df)).collect()
    ] == [
        numeric_features + one_hot
        for one_hot in ([0, 0, 0, 0], [1, 0, 0, 0], [0, 0, 0, 1], [0, 0, 0, 0])
    ]


def test_high_cardinality_sparse_encoding_matches_dense_encoding(spark):
    train_df = spark.range(20_500).select(
        F.col("id").cast("string").alias(CATEGORY), F.col("id").alias("lag_2")
    )
    fitted_layout = layout.FeatureLayout.fit(train_df, DEMAND)
    input_df = train_df.filter("lag_2 % 4000 = 0").union(
        spark.sql("SELECT 'unseen', 1")
    )
    encoded = (
        fitted_layout.with_vector(input_df, "sparse")
        .select("sparse", fitted_layout.encode(input_df))
        .collect()
    )
    assert len(encoded) == 7
    for sparse, dense in encoded:
        assert (
            sparse.toArray().tolist() == dense
            and len(dense) == 7 + 20_499
            and len(sparse.indices) <= 2
        )


def test_split_allocation_uses_largest_remainder_and_breaks_ties_by_lowest_label():
    assert split.allocate_split_sizes({0: 90, 1: 10}) == ({0: 72, 1: 8}, {0: 18, 1: 2})
    assert split.allocate_split_sizes({1: 2, 0: 2})[1] == {0: 1}
    assert split.allocate_split_sizes({0: 2, 1: 3})[1] == {1: 1}
    assert split.balanced_weights({0: 8, 1: 2}) == {0: 0.625, 1: 2.5}


@given(st.dictionaries(st.integers(0, 4), st.integers(1, 10**15)))
def test_split_allocation_preserves_totals_and_class_proportions(sizes):
    train_sizes, test_sizes = split.allocate_split_sizes(sizes)
    total = sum(sizes.values())
    assert sum(test_sizes.values()) == -(-total // 5)
    for label, size in sizes.items():
        assert train_sizes.get(label, 0) + test_sizes.get(label, 0) == size
        assert (
            abs(test_sizes.get(label, 0) * total - sum(test_sizes.values()) * size)
            < total
        )


def test_stratified_split_is_exact_uniform_and_independent_of_partitioning(
    spark, monkeypatch
):
    labeled_df = spark.range(100_003).withColumn(
        "label", (F.col("id") % 13 == 0).cast("int")
    )
    result = split.stratified_split(labeled_df, "label", "id")
    test_df = result.rows.filter("split = 'test'")
    assert (
        dict(rows(test_df.groupBy("label").count()))
        == result.test_sizes
        == {0: 18_462, 1: 1539}
    )
    assert test_df.agg(F.avg("id")).first()[0] == pytest.approx(50_000, rel=0.02)
    monkeypatch.setattr(split, "RANKED_ROWS", 1)
    repartitioned_result = split.stratified_split(
        labeled_df.orderBy(F.desc("id")).repartition(5), "label", "id"
    )
    assert result.rows.exceptAll(repartitioned_result.rows).isEmpty()
    assert not result.rows.exceptAll(
        split.stratified_split(labeled_df, "label", "id", seed=1).rows
    ).isEmpty()


def test_orders_split_has_allocated_class_counts(spark, folder):
    split_df = queries.stratified_split(spark, folder)
    assert_rows(
        split_df.drop("split"),
        fetch_sql_rows(
            f"SELECT order_id, is_late {sql.COMPLETE_DELAY_ROWS_SQL}", folder
        ),
    )
    train_counts_df = split_df.filter("split = 'train'").groupBy("is_late").count()
    assert_rows(
        train_counts_df,
        [row[:2] for row in fetch_sql_rows(sql.CLASS_WEIGHTS_SQL, folder)],
    )


def test_roc_auc_matches_brute_force_pairwise_comparison(spark):
    rng = random.Random(5)
    data = [
        (rng.randrange(2), rng.choice([None, 0.0, -0.0, rng.randrange(40) / 7]), None)
        for _ in range(400)
    ]
    positives, negatives = (
        [score for label, score, _ in data if label == target and score is not None]
        for target in (1, 0)
    )
    expected_auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    result_df = metrics.roc_auc(
        create_local_df(spark, data, "label int, a double, b double"),
        "label",
        ["a", "b"],
    )
    assert_rows(
        result_df,
        [("a", len(positives), len(negatives), expected_auc), ("b", 0, 0, None)],
    )


def test_regression_metrics_clip_negative_forecasts_to_zero(spark):
    predictions_df = create_local_df(
        spark, [(0, -2.0), (10, 6.0)], "actual bigint, guess double"
    )
    assert_rows(
        metrics.regression_metrics(predictions_df, "actual", {"g": F.col("guess")}),
        [("g", 2, 2.0, 8**0.5, 0.4)],
    )
