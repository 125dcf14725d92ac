import random
from collections import Counter
from datetime import date, timedelta

from orderloom.operators import ordered, relational, series
from orderloom.session import create_local_df
from tests.support import assert_rows

MONDAY = date(2018, 1, 1)


def nth_week_start(week_offset):
    return MONDAY + timedelta(weeks=week_offset)


def test_deduplicate_keeps_entire_last_row_including_nulls(spark):
    records = [("a", 1, 5, "x"), ("a", 9, None, "y"), ("b", 2, 3, None)]
    df = create_local_df(spark, records, "k string, at int, n int, t string")
    assert_rows(
        relational.deduplicate_keep_last(df, ["k"], "at", "dropped"),
        [("a", 9, None, "y", 1), ("b", 2, 3, None, 0)],
    )


def test_top_k_sorts_nulls_last_in_measure_and_tiebreaker(spark):
    df = create_local_df(
        spark, [(None, 5), ("b", 5), ("a", None), ("B", 5), ("c", 1)], "k string, n int"
    )
    assert [row.k for row in relational.top_k_rows(df, "n", "k", 4).collect()] == [
        "B",
        "b",
        None,
        "c",
    ]


def test_running_sums_match_python_loop_for_skewed_and_null_groups(spark):
    rng = random.Random(1)
    sort_keys = sorted(
        {rng.lognormvariate(0, 6) * rng.choice((-1, 1)) for _ in range(3000)}
    )
    data = [
        (
            rng.choice(("hot", "hot", None, f"g{rng.randrange(300)}")),
            sort_key,
            rng.randrange(9),
        )
        for sort_key in sort_keys
    ]
    totals = Counter()
    running_totals = Counter()
    expected = []
    for group, _, amount in data:
        totals[group] += amount
    for group, sort_key, amount in data:
        running_totals[group] += amount
        expected.append((group, sort_key, amount, running_totals[group], totals[group]))
    df = create_local_df(
        spark, rng.sample(data, len(data)), "g string, at double, n bigint"
    )
    assert_rows(ordered.with_running_aggregates(df, ["g"], "at", ["n"]), expected)


def test_range_partitions_stay_balanced_for_skewed_values(spark):
    skewed_df = spark.range(50_000).selectExpr("if(id % 100 = 0, id * 1e9, id) AS v")
    sizes = [
        row["count"]
        for row in ordered.with_range_id(skewed_df, "v")
        .groupBy(ordered.RANGE)
        .count()
        .collect()
    ]
    assert max(sizes) < 2 * 50_000 / ordered.range_count(skewed_df)


def test_surrogate_keys_are_consecutive_when_sort_keys_exceed_double_precision(spark):
    sort_keys = [-(2**63), -5, 0, 7, *range(2**62, 2**62 + 200), 2**63 - 1]
    df = create_local_df(
        spark, [(sort_key,) for sort_key in reversed(sort_keys)], "at bigint"
    )
    assert_rows(
        ordered.add_surrogate_key(df, "id", "at"), list(enumerate(sort_keys, start=1))
    )


def test_volume_threshold_is_inclusive(spark):
    df = create_local_df(
        spark, [("a", 199), ("b", 150), ("b", 50)], "k string, n bigint"
    )
    assert_rows(series.keep_high_volume(df, "k", "n", 200), [("b", 150), ("b", 50)])


def test_week_gaps_are_filled_over_global_date_range(spark):
    records = [
        ("a", nth_week_start(0), 1),
        ("a", nth_week_start(3), None),
        ("b", nth_week_start(1), 7),
    ]
    df = create_local_df(spark, records, "k string, w date, n bigint")
    filled_df = series.fill_week_gaps(df, "k", "w", ["n"], series.week_span(df, "w"))
    expected = {"a": [1, 0, 0, None], "b": [0, 7, 0, 0]}
    assert_rows(
        filled_df,
        [
            (key, nth_week_start(week), n)
            for key, values in expected.items()
            for week, n in enumerate(values)
        ],
    )


def test_lags_and_trailing_mean_use_only_prior_weeks(spark):
    records = [
        ("a", nth_week_start(week), n) for week, n in enumerate([10, 0, 30, 40, 50])
    ]
    df = create_local_df(spark, records, "k string, w date, n int")
    lagged_df = series.add_lags(df, "k", "w", "n", 4).withColumn(
        "mean", series.trailing_mean(4)
    )
    assert_rows(lagged_df.dropna(), [("a", nth_week_start(4), 50, 40, 30, 0, 10, 20.0)])
